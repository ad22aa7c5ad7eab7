"""Exact duplicates by a tree merge of sorted digest runs.

Every input partition turns its texts into one run of digests sorted by digest. Runs
are then merged in rounds: a round brings the same digest from up to ``fan_in`` runs
together, keeps the preferred row and adds up the copies, so each round leaves fewer
runs until one is left. However many copies a text has, a task never receives more than
``fan_in`` rows of it, because every round reduces a digest to one row per run first.

Only Spark SQL functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.tables import read_table, small_side, write_and_read
from flowlens.session import new_run_dir

# Runs merged into one per round.
FAN_IN = 4

# A text is identified by its SHA-256 digest, verified by its length and by a second,
# unrelated hash.
DIGEST = ["digest", "n_bytes", "check"]


def whole_text(text_col: str) -> Column:
    """The text as stored, a missing one as empty text."""
    return F.coalesce(F.col(text_col), F.lit(""))


def digest_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its digest, sorted by digest within each run.

    ``row`` numbers the rows, so that rows repeating an id can be told apart.
    """
    text = whole_text(text_col)
    return docs.select(
        F.col(id_col).alias("doc_id"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        F.octet_length(text).alias("n_bytes"),
        F.xxhash64(text).alias("check"),
        F.spark_partition_id().alias("run"),
        F.monotonically_increasing_id().alias("row"),
    ).sortWithinPartitions("digest")


def merge_runs(runs: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """Merge digest runs round by round into one row per distinct text.

    Returns the digest columns, ``keep`` (id and row number of the row that stays: the
    largest id, a missing id counting as smallest) and ``group_size``.
    """
    last_run = runs.agg(F.max("run")).first()[0] or 0
    merged = runs.select(*DIGEST, "run", F.struct("doc_id", "row").alias("keep"), F.lit(1).cast("long").alias("group_size"))
    while True:
        last_run //= fan_in
        merged = (
            merged.withColumn("run", F.floor(F.col("run") / fan_in).cast("int"))
            .groupBy(*DIGEST, "run")
            .agg(F.max("keep").alias("keep"), F.sum("group_size").alias("group_size"))
        )
        if last_run == 0:
            return merged.drop("run")


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", fan_in: int = FAN_IN
) -> DataFrame:
    """Mark, for every row, which row of its group of equal texts stays.

    Texts are equal when they are identical; a missing text equals the empty text. The
    row with the largest id stays. Of rows that repeat that id too, one stays. A row
    without an id stays only if its whole group has none; an empty table gives no rows.
    Other columns of ``docs`` are not read.

    Returns doc_id, keep_id, group_size, kept, text_sha256 and text_check (a 64-bit hash
    of the text).
    """
    path = new_run_dir(docs.sparkSession, "digest-runs")
    runs = write_and_read(digest_runs(docs, id_col, text_col), path)
    merged = merge_runs(runs, fan_in)
    return runs.join(merged, DIGEST, "left").select(
        "doc_id",
        F.col("keep.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        F.col("check").alias("text_check"),
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, one per distinct text, with all their columns."""
    marked = write_and_read(
        exact_duplicates(docs, id_col, text_col).filter(~F.col("kept")),
        new_run_dir(docs.sparkSession, "exact-duplicates"),
    )
    same_id = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    dropped = marked.filter(~same_id).select(
        F.col("doc_id").alias("dropped_id"), F.col("text_check").alias("dropped_check")
    )
    left = drop_marked(docs, dropped, id_col, text_col)
    if marked.filter(same_id).isEmpty():
        return left
    # Some rows repeat both id and text: one of each stays.
    return one_row_per_text(left, text_col)


def drop_marked(docs: DataFrame, dropped: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Rows of ``docs`` whose id and text hash are not in ``dropped``, a stored table."""
    # Packed, the table's own columns cannot clash with those of ``dropped``.
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("whole"))
    text = F.coalesce(F.col(f"whole.`{text_col}`"), F.lit(""))
    same = F.col(f"whole.`{id_col}`").eqNullSafe(F.col("dropped_id")) & (F.xxhash64(text) == F.col("dropped_check"))
    return whole.join(small_side(dropped, 24), same, "left_anti").select("whole.*")


def one_row_per_text(docs: DataFrame, text_col: str) -> DataFrame:
    """One row of each text, whatever its other columns hold."""
    columns = docs.columns
    whole = F.struct(*[F.col(f"`{c}`") for c in columns]).alias("whole")
    return (
        docs.select(whole, F.sha2(whole_text(text_col), 256).alias("key"))
        .dropDuplicates(["key"])
        .select("whole.*")
    )


def exact_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the document that stands for its text."""
    return exact_duplicates(read_table(spark, data_dir, "documents")).drop("text_check")


# The same groups, stated over the documents table.
EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
