"""Output tables: Parquet folders committed with a ``_SUCCESS`` marker, and
versioned tables for upserts without a transactional table format.

A versioned table is a folder of snapshots ``v=00000001``, ``v=00000002`` ... A
snapshot counts only once its writer committed it. An upsert writes the next
snapshot from the latest committed one, so a job stopped mid-write leaves the
previous snapshot as the current state, and replaying a committed version number
changes nothing.

No function here removes or replaces a folder: where an output's folder exists, the next
attempt gets a number behind its name.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a writer finished the folder (its ``_SUCCESS`` marker exists)."""
    fs, p = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")))


def attempts(spark: SparkSession, path: str) -> Iterator[str]:
    """The existing folders of an output: ``path``, then ``path.2``, ``path.3`` ..."""
    fs, _ = _fs(spark, path)
    for number in count(1):
        attempt = path if number == 1 else f"{path}.{number}"
        if not fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(attempt)):
            return
        yield attempt


def free_path(spark: SparkSession, path: str) -> str:
    """Where to write an output next: nothing that lies there already is ever removed."""
    taken = sum(1 for _ in attempts(spark, path))
    return f"{path}.{taken + 1}" if taken else path


def committed_path(spark: SparkSession, path: str) -> str | None:
    """The complete folder of an output, if there is one."""
    return next((attempt for attempt in attempts(spark, path) if is_committed(spark, attempt)), None)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write Parquet and return a read of what was written (which also cuts lineage)."""
    path = free_path(df.sparkSession, path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_once(df: DataFrame, path: str) -> None:
    """Write an output unless it is complete already, as when a batch is replayed."""
    if committed_path(df.sparkSession, path) is None:
        df.write.parquet(free_path(df.sparkSession, path))


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def input_state(spark: SparkSession, paths: list[str]) -> str:
    """Path, size and time of change of every file under the given paths, as one text."""
    files = []
    for path in paths:
        fs, p = _fs(spark, path)
        found = fs.listFiles(p, True)
        while found.hasNext():
            status = found.next()
            files.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
    return "\n".join(sorted(files))


def _digest(source: str) -> str:
    return hashlib.sha256(source.encode()).hexdigest()


def built_from(spark: SparkSession, path: str, source: str) -> str | None:
    """The complete folder of an output that was built from ``source``, if there is one."""
    for attempt in attempts(spark, path):
        fs, note = _fs(spark, f"{attempt}.source")
        if is_committed(spark, attempt) and fs.exists(note):
            if spark.read.text(f"{attempt}.source").first()[0] == _digest(source):
                return attempt
    return None


def build_from(df: DataFrame, path: str, source: str) -> str:
    """Write an output with a note of what it was built from; return its folder."""
    path = free_path(df.sparkSession, path)
    df.write.parquet(path)
    fs, note = _fs(df.sparkSession, f"{path}.source")
    stream = fs.create(note, False)
    stream.write(bytearray(_digest(source), "ascii"))
    stream.close()
    return path


class VersionedTable:
    """Snapshots of one table under ``root``; see the module notes."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _path(self, version: int) -> str:
        return f"{self.root}/v={version:08d}"

    def versions(self) -> list[int]:
        names = [name for name in list_children(self.spark, self.root) if name.startswith("v=")]
        numbers = {int(name[2:10]) for name in names}
        return sorted(v for v in numbers if committed_path(self.spark, self._path(v)))

    def latest_version(self, below: int | None = None) -> int | None:
        vs = [v for v in self.versions() if below is None or v < below]
        return vs[-1] if vs else None

    def latest(self, below: int | None = None) -> DataFrame | None:
        """The latest committed snapshot, or the latest before version ``below``; None if
        there is none. A replayed first batch thus never reads its own snapshot."""
        version = self.latest_version(below)
        return None if version is None else self.read(version)

    def read(self, version: int) -> DataFrame:
        return self.spark.read.parquet(committed_path(self.spark, self._path(version)))

    def write(self, df: DataFrame, version: int) -> DataFrame:
        """Write a snapshot. A replayed batch writes its version again, as its stream needs
        all rows read; the two hold the same rows."""
        df.write.parquet(free_path(self.spark, self._path(version)))
        return self.read(version)
