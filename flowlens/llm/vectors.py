"""Search a stated set of query vectors against all rows of a table of vectors.

Rows are dealt over shards by a hash of their id, so no value, however frequent, fills one
task. Every shard gets its rows first and then the queries, batch by batch: a task holds the
rows of one shard and one batch of queries, whatever the size of the table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Fewest shards, and most rows of one: these must fit in memory, and each further shard
# repeats all queries.
FEWEST_SHARDS, SHARD_ROWS = 16, 250_000

# Builds what answers queries from the rows of a shard. Both are tables with the columns
# id, vector and those that the search adds.
Search = Callable[[pa.Table], Iterator[pa.RecordBatch]]


def is_usable(vector: Column | str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite, F.lit(False))


def matrix(table: pa.Table) -> np.ndarray:
    """The vectors of a table as the rows of a matrix."""
    return table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(table), -1)


def search_shards(rows: DataFrame, queries: DataFrame, prepare: Callable[[pa.Table], Search], schema: str) -> DataFrame:
    """What all queries find in each shard.

    ``rows`` and ``queries`` have the same columns: a bigint id, a usable vector and any
    others. Shorter vectors are filled up with zeros. ``prepare`` gets the rows of a shard
    and returns the function that is called with each batch of queries.
    """
    n, shortest, longest = rows.union(queries).agg(
        F.count("*"), F.min(F.size("vector")), F.max(F.size("vector"))
    ).first()
    shards = max(FEWEST_SHARDS, -(-n // SHARD_ROWS))
    dealt = rows.select(F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"), F.lit(False).alias("asks"), "*")
    asked = queries.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(True).alias("asks"), "*")
    both = dealt.union(asked)
    if shortest != longest:
        filled = F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(longest) - F.size("vector")))
        both = both.withColumn("vector", filled)
    in_order = both.repartition(shards, "shard").sortWithinPartitions("shard", "asks", "id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, search, current = [], None, None
        for batch in batches:
            for shard, asks, part in _runs(batch):
                if shard != current:
                    held, search, current = [], None, shard
                if not asks:
                    held.append(part)
                elif held or search:
                    if search is None:
                        search, held = prepare(pa.concat_tables(held)), []
                    yield from search(part)

    return in_order.mapInArrow(run, schema)


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[int, bool, pa.Table]]:
    """Parts of a batch that belong to one shard and are all rows or all queries."""
    table = pa.Table.from_batches([batch])
    shard, asks = table["shard"].to_numpy(), table["asks"].to_numpy()
    edges = np.flatnonzero((np.diff(shard) != 0) | (asks[1:] != asks[:-1])) + 1
    for start, end in zip([0, *edges], [*edges, len(table)]):
        if start < end:
            yield int(shard[start]), bool(asks[start]), table.slice(start, end - start)


def unique_ids(rows: DataFrame) -> DataFrame:
    """One row per id: of rows sharing an id, the one with the greatest other columns."""
    others = [name for name in rows.columns if name != "id"]
    return rows.groupBy("id").agg(F.max(F.struct(*others)).alias("row")).select("id", "row.*")


def first_of_each_id(table: pa.Table) -> pa.Table:
    """The same within a shard, where all rows of an id are; the table is in order of ids."""
    ids = table["id"].to_numpy()
    if (ids[1:] != ids[:-1]).all():
        return table
    others = [name for name in table.column_names if name not in ("shard", "asks", "id")]
    best: dict[int, tuple] = {}
    again = np.append(ids[1:] == ids[:-1], False) | np.insert(ids[1:] == ids[:-1], 0, False)
    for at in np.flatnonzero(again):
        key = tuple(_with_nulls_first(table[name][int(at)].as_py()) for name in others)
        best[ids[at]] = max(best.get(ids[at], ((), -1)), (key, int(at)))
    keep = ~again
    keep[[at for _, at in best.values()]] = True
    return table.filter(pa.array(keep))


def _with_nulls_first(value: object) -> tuple:
    return (value is not None, value)
