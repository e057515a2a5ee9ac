"""Predicates that distinguish countries from aggregate areas. Summing over both would double-count."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

from granary.warehouse import codes

IS_COUNTRY = "is_aggregate = 0 AND region IS NOT NULL"


def is_country() -> Column:
    """Match present-day countries in the area dimension. Former states have a null region."""
    return expr(IS_COUNTRY)


def is_world() -> Column:
    """Match the world aggregate."""
    return col("area_code") == codes.WORLD


def is_continent() -> Column:
    """Match the five continent aggregates."""
    return col("area_code").isin(*codes.CONTINENTS)


def is_region() -> Column:
    """Match the world and continent aggregates."""
    return col("area_code").isin(*codes.REGIONS)


def has_aggregate_code() -> Column:
    """Match area codes that represent an aggregate of other areas."""
    return col("area_code").between(*codes.AGGREGATE_CODE_RANGE) | col(
        "area_code"
    ).isin(*codes.COMPOSITE_AREAS)
