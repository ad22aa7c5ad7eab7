"""Labelled documents for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.llm.tables import small_side

# Bytes that a labelled id takes up where it is sent to all executors.
LABEL_BYTES = 16

# One document in so many is held out from fitting, by a checksum of its id.
FOLDS = 5

# Most labelled documents a model is fitted on.
SAMPLE_ROWS = 20_000


def is_held_out(doc_id: Column | str) -> Column:
    """Whether a document belongs to the fold that models are never fitted on."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(doc_id.cast("string")) % FOLDS == 0, F.lit(False))


def training_rows(docs: DataFrame, labels: DataFrame, label: str, limit: int | None = SAMPLE_ROWS, others: tuple[str, ...] = ()) -> DataFrame:
    """Whole texts of at most ``limit`` labelled documents (None: all) outside the held-out fold.

    Documents are taken in the order of a hash of their id, so the sample is random and
    the same on every run. Rows without an id or label are left out. ``docs`` has the
    columns doc_id, text and ``others``; the result has these and label.
    """
    usable = labels.select("doc_id", F.col(label).cast("int").alias("label")).dropna()
    chosen, texts = usable.filter(~is_held_out("doc_id")), docs.select("doc_id", "text", *others)
    if limit is None:
        return texts.join(small_side(chosen, LABEL_BYTES), "doc_id")
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    # The sample's ids are bounded by the limit, so every task can hold them.
    return texts.join(F.broadcast(chosen), "doc_id")
