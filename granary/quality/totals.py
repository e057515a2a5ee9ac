"""Reconcile published world and continent totals against the sums of their countries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    count,
    explode,
    expr,
    lit,
)

from granary.functions import alias_columns
from granary.functions.text import recode
from granary.operators.joins import broadcast_if_small
from granary.warehouse import Warehouse, codes, warehouse_query
from granary.warehouse.areas import is_region
from granary.warehouse.measures import Measure, build_measures_predicate

# The publisher's quantity elements, which can be summed across areas. Yields, prices and shares are not additive.
ADDITIVE_MEASURES = (
    Measure(
        "QCL", elements=(codes.TONNES, codes.HECTARES, codes.HEAD, codes.THOUSAND_HEAD)
    ),
    Measure("OA", elements=(511, 551, 561)),
    Measure("RL", elements=(5110,)),
    Measure("RFN", elements=(5157,)),
    Measure("GT", elements=(723113,)),
)
_QUANTITY_KEY = ["domain", "item_code", "element_code", "year"]


@warehouse_query
def reconcile_regional_totals(wh: Warehouse) -> DataFrame:
    """Return the country sum, published value and coverage percentage for each region and additive measure.

    ``total`` is the published value, falling back to the country sum. Only country rows contribute to the sums. They
    are partially aggregated by continent within each task, and the world total is rolled up from the continent sums
    to avoid a hot key.
    """
    additive_facts_df = wh.observation.filter(
        build_measures_predicate(ADDITIVE_MEASURES)
    )
    continent_code = recode(
        "region", dict(zip(codes.CONTINENT_NAMES, codes.CONTINENTS))
    ).cast("bigint")
    countries_df = wh.countries("region").select(
        "area_code", continent_code.alias("continent")
    )
    continent_sums_df = (
        additive_facts_df.join(
            broadcast_if_small(countries_df, countries_df.count()), "area_code"
        )
        .groupBy("continent", *_QUANTITY_KEY)
        .agg(*alias_columns(n=count("*"), added=F.sum("value")))
        .withColumn(
            "area_code", explode(array_compact(array("continent", lit(codes.WORLD))))
        )
    )
    published_df = additive_facts_df.filter(is_region()).selectExpr(
        "area_code", *_QUANTITY_KEY, "0L AS n", "value AS stored"
    )
    return (
        continent_sums_df.unionByName(published_df, allowMissingColumns=True)
        .groupBy("area_code", *_QUANTITY_KEY)
        .agg(
            *alias_columns(
                n_countries=F.sum("n"),
                country_sum=F.sum("added"),
                stored_value=F.max("stored"),
            )
        )
        .withColumn("coverage_pct", expr("try_divide(100 * country_sum, stored_value)"))
        .withColumn("total", coalesce("stored_value", "country_sum"))
    )
