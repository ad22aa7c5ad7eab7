"""Declared schemas of the raw tables.

Jobs never infer types: every text column arrives as text, the way a CSV export
delivers it, and counts stay text until the cleaning step casts them.
"""

from __future__ import annotations

from pyspark.sql.types import StringType, StructField, StructType, TimestampType


def _text(*names: str) -> list[StructField]:
    return [StructField(n, StringType(), True) for n in names]


SITE_REGISTER = StructType(
    _text(
        "site_id",
        "site_name",
        "site_kind",
        "country_code",
        "country_name",
        "region",
        "city",
        "address",
        "social_links",
    )
    + [StructField("recorded_at", TimestampType(), True)]
)

SITE_SECTIONS = StructType(
    _text("site_id", "section_type", "section_name", "email", "phone")
    + [StructField("recorded_at", TimestampType(), True)]
)

MIGRATION_STOCK = StructType(
    _text(
        "origin_name",
        "origin_code",
        "sex",
        "dest_name",
        "dest_code",
        "p1960",
        "p1970",
        "p1980",
        "p1990",
        "p2000",
    )
)

SCHEMAS = {
    "site_register": SITE_REGISTER,
    "site_sections": SITE_SECTIONS,
    "migration_stock": MIGRATION_STOCK,
}


def all_text(schema: StructType) -> StructType:
    """The same columns, every one typed as text (for CSV reads)."""
    return StructType([StructField(f.name, StringType(), True) for f in schema.fields])
