"""CSV sources and sink with explicit rules for malformed records and missing values.

A record with more fields than the header is malformed. ``csv_scan`` fails on it,
``csv_scan_skip_bad_lines`` skips it; both pad short records with NULL and map the
missing-value tokens (and the empty field) to NULL, keeping all other text as is.

Spark's PERMISSIVE parser marks both short and long records in the corrupt-record
column, so the field count is recomputed from the raw text (quoted spans removed,
separators counted). The filtered rows are staged to Parquet with every column, then
read back: queries that select only some columns would otherwise let column pruning
re-parse the file and bring skipped records back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from flowlens.settings import NULL_TOKENS
from flowlens.sources.outputs import write_table

# Rows of one written file at most. One task reads a whole file, as records may hold line breaks.
ROWS_PER_FILE = 500_000

_CORRUPT = "_corrupt_record"


def _field_count(raw: Column, sep: str = ",") -> Column:
    """Number of fields in a raw CSV record: quoted spans removed, separators counted."""
    unquoted = F.regexp_replace(raw, r'"[^"]*"', "")
    return F.size(F.split(unquoted, sep, -1))


def _to_null(c: Column, tokens: Sequence[str]) -> Column:
    return F.when(c.isNull() | (c == "") | c.isin(list(tokens)), F.lit(None).cast("string")).otherwise(c)


def _read(
    spark: SparkSession,
    path: str,
    schema: StructType,
    staging_dir: str,
    null_tokens: Sequence[str],
    multiline: bool,
    skip_bad: bool,
) -> DataFrame:
    text_schema = StructType(
        [StructField(f.name, StringType(), True) for f in schema.fields]
        + [StructField(_CORRUPT, StringType(), True)]
    )
    raw = (
        spark.read.schema(text_schema)
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", _CORRUPT)
        .option("multiLine", multiline)
        .option("escape", '"')
        .option("quote", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    width = len(schema.fields)
    too_long = F.col(_CORRUPT).isNotNull() & (_field_count(F.col(_CORRUPT)) > width)
    if skip_bad:
        kept = raw.where(~too_long | F.col(_CORRUPT).isNull())
    else:
        # A filter, not a projection: the check must survive column pruning.
        kept = raw.where(
            F.when(
                too_long,
                F.raise_error(F.concat(F.lit("record with too many fields: "), F.col(_CORRUPT))).cast("boolean"),
            ).otherwise(F.lit(True))
        )
    cleaned = kept.select(
        *[_to_null(F.col(f.name), null_tokens).cast(f.dataType).alias(f.name) for f in schema.fields]
    )
    return write_table(cleaned, staging_dir)


def csv_scan(
    spark: SparkSession,
    path: str,
    staging_dir: str,
    schema: StructType,
    null_tokens: Sequence[str] = NULL_TOKENS,
    multiline: bool = True,
) -> DataFrame:
    """Strict read of a header-first CSV: a record with too many fields fails the job.

    ``multiline=True`` keeps quoted line breaks inside one record but makes each
    file unsplittable; deliver large inputs as many files.
    """
    return _read(spark, path, schema, staging_dir, null_tokens, multiline, skip_bad=False)


def csv_scan_skip_bad_lines(
    spark: SparkSession,
    path: str,
    staging_dir: str,
    schema: StructType,
    null_tokens: Sequence[str] = NULL_TOKENS,
    multiline: bool = True,
) -> DataFrame:
    """Tolerant read: records with too many fields are skipped, short ones padded."""
    return _read(spark, path, schema, staging_dir, null_tokens, multiline, skip_bad=True)


# Numbers as text: whole ones, and those with a decimal part or an exponent.
_WHOLE = r"\A[+-]?[0-9]+\z"
_NUMBER = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def csv_import(
    spark: SparkSession,
    path: str,
    staging_dir: str,
    table_dir: str,
    null_tokens: Sequence[str] = NULL_TOKENS,
    multiline: bool = True,
) -> tuple[DataFrame, DataFrame]:
    """Load a header-first CSV without declared types: write it as a table, choosing each
    column's type from all its values, and say what was loaded.

    A column is ``bigint`` if all its values are whole numbers within 64 bits, else ``double``
    if all are numbers, else ``string``, as is a column without values. The records are read
    once, as text; one aggregate over them decides, so neither their order nor a sample
    matters. A record with too many fields fails the job.

    Returns the table and its profile: position (from 1), column_name, data_type, row_count
    and non_null_count.
    """
    header = spark.read.option("header", True).option("multiLine", multiline).option("quote", '"').option("escape", '"')
    names = header.csv(path).columns
    text = csv_scan(
        spark, path, staging_dir, StructType([StructField(n, StringType()) for n in names]), null_tokens, multiline
    )

    def found(name: str) -> Column:
        c = F.col(f"`{name}`")
        whole = F.when(c.isNotNull(), c.rlike(_WHOLE) & c.try_cast("bigint").isNotNull())
        return F.struct(
            F.count(c).alias("values"),
            F.coalesce(F.bool_and(whole), F.lit(False)).alias("whole"),
            F.coalesce(F.bool_and(c.rlike(_NUMBER)), F.lit(False)).alias("number"),
        ).alias(name)

    # One row, whatever the size of the file.
    *columns, rows = text.agg(*[found(name) for name in names], F.count(F.lit(1))).first()
    types = ["bigint" if c["whole"] else "double" if c["number"] else "string" for c in columns]
    table = write_table(text.select(*[F.col(f"`{n}`").cast(t).alias(n) for n, t in zip(names, types)]), table_dir)
    profile = [
        (position, name, data_type, rows, column["values"])
        for position, (name, data_type, column) in enumerate(zip(names, types, columns), start=1)
    ]
    schema = "position bigint, column_name string, data_type string, row_count bigint, non_null_count bigint"
    return table, spark.createDataFrame(profile, schema)


def csv_read_back(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read what ``csv_sink`` wrote: an empty field is NULL, a quoted empty one is empty text."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "\0")
        .option("emptyValue", "")
        .csv(path)
    )


def csv_sink(df: DataFrame, path: str) -> None:
    """Write a header-first CSV folder: values unchanged (no trimming), quotes doubled
    inside quoted fields, NULL as an empty field, no row index. Rows keep their order by
    file name; no file has more than ``ROWS_PER_FILE``."""
    (
        df.write
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("maxRecordsPerFile", ROWS_PER_FILE)
        .csv(path)
    )
