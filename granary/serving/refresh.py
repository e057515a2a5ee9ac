"""Incremental refresh of the stored indicator panel after a partial release."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnotnull, isnull, lit

from granary.functions import alias_columns
from granary.functions.text import first_matching_label
from granary.ingest.releases import (
    merge_release,
    load_staged_release,
    get_or_create_fact_table,
)
from granary.operators.joins import broadcast_if_small
from granary.operators.reshape import stack_labelled_rows
from granary.serving.indicators import INDICATORS, build_indicator_panel
from granary.sources.buckets import BucketedTable
from granary.warehouse import Warehouse
from granary.warehouse.measures import resolve_base_measures
from granary.workspace import materialize, new_shared_path

# Relative differences within this tolerance are treated as rounding error, not as revisions.
CHANGE_TOLERANCE = 1e-9
_KEY = ["area_code", "year"]


def open_panel_table(spark: SparkSession, root: str) -> BucketedTable:
    """Open the indicator panel table that ``refresh_served_indicators`` maintains under ``root``."""
    schema = ", ".join(
        ["area_code bigint", "year int", *(f"{name} double" for name in INDICATORS)]
    )
    return BucketedTable(spark, f"{root}/panel", "indicator_panel", schema, _KEY)


def diff_indicator_panels(old_panel: DataFrame, new_panel: DataFrame) -> DataFrame:
    """Return the values that were ``added``, ``removed`` or ``revised`` between two indicator panels."""
    value_pairs = {
        name: alias_columns(old_value=col(f"old.{name}"), new_value=col(f"new.{name}"))
        for name in INDICATORS
    }
    change_conditions = {
        "added": isnull("old_value") & isnotnull("new_value"),
        "removed": isnotnull("old_value") & isnull("new_value"),
        "revised": F.abs(col("new_value") - col("old_value"))
        > CHANGE_TOLERANCE * F.abs("old_value"),
    }
    return (
        old_panel.alias("old")
        .join(new_panel.alias("new"), _KEY, "full")
        .select(*_KEY, stack_labelled_rows("indicator", value_pairs))
        .select(
            *_KEY,
            "indicator",
            first_matching_label(change_conditions).alias("change"),
            "old_value",
            "new_value",
        )
        .dropna(subset=["change"])
    )


def refresh_served_indicators(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the staged release to the panel under ``out_dir``, and return a change log of the served values.

    The panel and its fact table are initialized from the warehouse, then updated with each release. An indicator
    depends only on facts for its own area, across all domains, so only the areas in the release are recomputed and
    only their buckets are read and rewritten. Applying a release is idempotent.

    The change log is committed in the same version as the panel, so an interrupted run cannot lose it. It remains the
    ``changes`` companion of the panel table (see ``open_panel_table``) until another release changes a value.
    """
    wh = Warehouse.open(spark, data_dir)
    root = out_dir or new_shared_path(spark, "served-indicators")
    fact_table = get_or_create_fact_table(wh.observation, f"{root}/facts")
    panel_table = open_panel_table(spark, root)
    if not panel_table.exists:
        panel_table.write(build_indicator_panel(wh))
    release = load_staged_release(spark, data_dir)
    merge_release(fact_table, release)

    affected_areas = materialize(release.select("area_code").distinct())
    domains = sorted(
        {measure.domain for measure in resolve_base_measures(INDICATORS).values()}
    )
    bucket_facts = fact_table.read(
        fact_table.parts_of(affected_areas.withColumn("domain", explode(lit(domains))))
    )
    existing_rows = panel_table.read(panel_table.parts_of(affected_areas))
    area_keys = broadcast_if_small(affected_areas, affected_areas.count())
    updated_rows = materialize(
        build_indicator_panel(
            wh.with_facts(bucket_facts.join(area_keys, "area_code", "left_semi"))
        )
    )
    changes = materialize(
        diff_indicator_panels(
            existing_rows.join(area_keys, "area_code", "left_semi"), updated_rows
        )
    )
    companion_tables = {} if changes.isEmpty() else {"changes": changes}
    panel_table.write(
        existing_rows.join(area_keys, "area_code", "left_anti").unionByName(
            updated_rows
        ),
        **companion_tables,
    )
    fact_table.retire()
    panel_table.retire()
    return changes
