"""Tables that are merged into, key by key, without rewriting what a merge doesn't touch.

Rows lie in buckets by a hash of their key. A merge reads and writes only the buckets that
hold keys of the new rows, into a new folder, and then commits a manifest that names the
folder of every bucket. Readers follow the latest committed manifest, so a merge counts
whole or not at all, and a merge repeated under the same version changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowlens.sources.outputs import VersionedTable, free_path, list_children

# Buckets of a table: enough that one holds few of a batch's neighbours. Large tables take
# more, so that a bucket stays near the size of a file.
BUCKETS = 64

_BUCKET = "_bucket"


class BucketedTable:
    """A table under ``root`` with rows of ``schema``, found by the columns ``keys``.

    The number of buckets is part of the stored table and must not change.
    """

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], schema: str | StructType, buckets: int = BUCKETS):
        self.spark, self.root, self.keys, self.schema, self.buckets = spark, root.rstrip("/"), list(keys), schema, buckets
        self._manifests = VersionedTable(spark, f"{self.root}/manifests")

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")

    def folders(self, below: int | None = None) -> dict[int, str]:
        """Folder of each bucket that has rows."""
        manifest = self._manifests.latest(below)
        return {} if manifest is None else {row.bucket: row.folder for row in manifest.collect()}

    def _read(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def latest(self, below: int | None = None) -> DataFrame:
        """All rows as of the latest merge, or the latest before version ``below``."""
        return self._read(sorted(self.folders(below).values()))

    def merge(
        self, updates: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame], version: int | None = None
    ) -> DataFrame:
        """Replace the buckets of the updates' keys by ``combine(stored rows, updates)``.

        ``combine`` keeps every key it is given. Without a version the next one is taken.
        """
        if version is None:
            version = (self._manifests.latest_version() or 0) + 1
        folders = self.folders(below=version)
        updates = updates.persist()
        try:
            # One number per bucket at most, whatever the size of the updates.
            touched = [row[0] for row in updates.select(self._bucket()).distinct().collect()]
            stored = self._read([folders[b] for b in touched if b in folders])
            merged = combine(stored, updates).withColumn(_BUCKET, self._bucket())
            path = free_path(self.spark, f"{self.root}/merge-{version:08d}")
            # Rebalancing gives each bucket few files and splits a bucket that is too large.
            merged.hint("rebalance", _BUCKET).write.partitionBy(_BUCKET).parquet(path)
        finally:
            updates.unpersist()
        for name in list_children(self.spark, path):
            if name.startswith(f"{_BUCKET}="):
                folders[int(name.split("=")[1])] = f"{path}/{name}"
        manifest = self.spark.createDataFrame(sorted(folders.items()), "bucket int, folder string")
        self._manifests.write(manifest.coalesce(1), version)
        return self.latest()


def replace_rows(keys: Sequence[str]) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Combine by letting new rows take the place of stored ones with the same key; a NULL
    in a key equals NULL."""

    def combine(stored: DataFrame, updates: DataFrame) -> DataFrame:
        new = updates.select(F.struct(*keys).alias("_new")).distinct()
        same = F.struct(*[stored[key] for key in keys]).eqNullSafe(F.col("_new"))
        return stored.join(new, same, "left_anti").unionByName(updates)

    return combine
