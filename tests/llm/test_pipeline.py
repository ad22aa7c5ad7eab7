from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.rows import ODD_TEXTS, documents, prose

# Invented for this test.
SECRET = 'token = "0123456789abcdef0123456789abcdef01234567"'


def test_stages_keep_clean_texts_and_drop_the_rest(spark, scratch):
    clean, copied = prose(120, 1), prose(200, 2)
    texts = [clean, copied, copied, copied + " more", f"{prose(80, 3)} {SECRET}", "too short", "again and again " * 60, *ODD_TEXTS]
    docs = documents(spark, texts)
    docs.write.parquet(f"{scratch}/documents.parquet")
    labels = spark.createDataFrame([(i, int(i != 6), 0) for i in range(7)], "doc_id bigint, quality int, toxic int")
    labels.write.parquet(f"{scratch}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        docs.write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        assert docs.columns == documents(spark, []).columns
    left = {row.doc_id: row for row in docs.collect()}
    long_text = 7 + len(ODD_TEXTS) - 1
    assert set(left) == {0, 3, 4, long_text}
    assert left[0].text == clean and left[4].text.endswith('[SECRET]"') and left[4].n_chars == len(left[4].text)
    sequences = corpus_pipeline.run(spark, scratch)
    assert {row.doc_id for row in sequences.collect()} == set(left)
    assert sequences.columns == corpus_pipeline.training_sequences(spark, docs, scratch).columns
    assert all(f"/length={row.length}/" in row.file for row in sequences.select("length", F.input_file_name().alias("file")).collect())


def test_empty_table(spark, scratch):
    documents(spark, []).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
