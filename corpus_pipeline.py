"""From raw documents to training sequences, stage by stage.

Every stage reads what the one before it kept, as committed Parquet files in the shared
folder, so a lost executor never costs more than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.byte_bpe import RANK_FILE
from flowlens.llm.exact_dedup import drop_exact_duplicates
from flowlens.llm.near_duplicates import drop_near_duplicates
from flowlens.llm.packing import pack_documents, write_length_buckets
from flowlens.llm.quality_rules import keep_good_texts
from flowlens.llm.secret_scan import redact_secrets
from flowlens.llm.tables import read_table, write_and_read
from flowlens.llm.token_counts import default_tokenizer
from flowlens.session import new_run_dir


def good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the fixed and the learned quality rules."""
    return keep_good_texts(docs, read_table(spark, data_dir, "labels"))


def distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def dissimilar_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of similar texts."""
    return drop_near_duplicates(docs)


def texts_without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with credentials replaced and the recorded length kept true."""
    columns = [F.col(f"`{name}`") for name in docs.columns]
    redacted = docs.select(F.struct(*columns).alias("whole"), redact_secrets("text").alias("new_text"))
    changed = ~F.col("whole.text").eqNullSafe(F.col("new_text"))
    new = {
        "text": F.col("new_text"),
        "n_chars": F.when(changed, F.length("new_text").cast("long")).otherwise(F.col("whole.n_chars")),
    }
    return redacted.select(*[new.get(name, F.col(f"whole.`{name}`")).alias(name) for name in docs.columns])


def training_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences that need no padding."""
    return pack_documents(docs, default_tokenizer(RANK_FILE))


STAGES = [
    ("quality rules", good_texts),
    ("exact duplicates", distinct_texts),
    ("near duplicates", dissimilar_texts),
    ("secrets", texts_without_secrets),
    ("packing", training_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the training sequences.

    These are stored in one folder per length, so that batches of one length are read alone.
    """
    docs = read_table(spark, data_dir, "documents")
    path = new_run_dir(spark, "corpus")
    *earlier, (_, pack) = STAGES
    for number, (name, stage) in enumerate(earlier):
        docs = write_and_read(stage(spark, docs, data_dir), f"{path}/{number}-{name.replace(' ', '-')}")
    sequences = pack(spark, docs, data_dir)
    write_length_buckets(sequences, f"{path}/sequences")
    return spark.read.schema(sequences.schema).parquet(f"{path}/sequences").select(sequences.columns)
