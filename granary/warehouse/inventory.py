"""Exact summary statistics for the contents of a warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from granary.functions import alias_columns
from granary.warehouse import Warehouse, warehouse_query


def summarize_domains(facts: DataFrame) -> DataFrame:
    """Return each domain's fact, area and item counts, year range, and sum of absolute values as a checksum.

    Multiple exact distinct counts expand their input rows, so the facts are pre-aggregated by area and item.
    """
    summary_aggs = alias_columns(
        first_year=F.min("first_year"),
        last_year=F.max("last_year"),
        abs_value_sum=F.sum("abs_value_sum"),
    )
    count_aggs = alias_columns(
        n_facts=F.sum("n"),
        n_areas=count_distinct("area_code"),
        n_items=count_distinct("item_code"),
    )
    return (
        facts.withColumns(
            {
                "first_year": col("year"),
                "last_year": col("year"),
                "abs_value_sum": F.abs("value"),
            }
        )
        .groupBy("domain", "area_code", "item_code")
        .agg(count("*").alias("n"), *summary_aggs)
        .groupBy("domain")
        .agg(*count_aggs, *summary_aggs)
    )


@warehouse_query
def warehouse_inventory(wh: Warehouse) -> DataFrame:
    """Return the counts and year range of each domain, for reconciling warehouse copies or releases."""
    return summarize_domains(wh.observation)
