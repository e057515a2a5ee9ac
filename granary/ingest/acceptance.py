"""Incremental loading of releases into a warehouse, with per-domain validation before any data is published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, count_if, isnotnull, when

from granary.functions import alias_columns
from granary.functions.aggregates import total
from granary.functions.text import first_matching_label
from granary.ingest.dimensions import (
    build_area_dimension,
    build_item_and_element_dimensions,
)
from granary.ingest.normalize import deduplicate_facts, validate_records, usable
from granary.ingest.releases import get_fact_table, merge_release
from granary.operators.sets import create_literal_df, upsert
from granary.quality.rules import value_rules, with_known_item
from granary.sources.landing import read_geography
from granary.sources.tables import FACT_COLUMNS, SCHEMAS, read_table, write_table
from granary.warehouse import Warehouse
from granary.warehouse.areas import is_country
from granary.workspace import materialize, new_shared_path, scratch_folder

# Violating one of these rules quarantines the domain. Other value rules only warn, and referential integrity
# checks are not needed because a release supplies its own dimension rows.
BLOCKING_RULES = ("prevalence_in_0_100",)
_QUARANTINE_SCHEMA = f"{SCHEMAS['observation']}, failed_check string"
_FILE_ORDER_COLUMNS = ["row_id"]


class IncrementalWarehouse:
    """A warehouse stored under ``root`` and updated by merging releases.

    Facts, dimensions and the quarantine table are committed atomically as one version. Readers never see a partial
    release, and a failed run leaves the previous version intact.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._facts = get_fact_table(spark, root)

    def start_from(self, source: Warehouse) -> None:
        """Initialise this warehouse with a copy of ``source``, unless it already exists."""
        if not self._facts.exists:
            dimensions = {"dim_area": source.dim_area, "dim_item": source.dim_item}
            empty_quarantine_df = create_literal_df(self._spark, [], _QUARANTINE_SCHEMA)
            self._facts.write(
                source.observation, quarantine=empty_quarantine_df, **dimensions
            )

    def open(self) -> Warehouse:
        """Return the current snapshot for use with a query's ``on``. Held domains' facts are in ``quarantine``."""
        snapshot = self._facts.contents()
        wh = Warehouse(self._spark, lambda name: self._facts.companion(name, snapshot))
        return wh.with_facts(self._facts.read(contents=snapshot))

    def accept(
        self, records_df: DataFrame, specs_df: DataFrame, geography_df: DataFrame
    ) -> DataFrame:
        """Validate staged records, merge the domains that pass, and return each configured domain's ``decision``.

        If any fact violates a blocking rule, its domain is ``held``: all its new facts are quarantined until the
        domain's next release, with the rule recorded in ``failed_check`` on the failing rows. New keys from accepted
        domains are inserted into the dimensions, and existing rows are unchanged. This operation is idempotent.
        """
        wh = self.open()
        with scratch_folder(self._spark, "release") as temp_dir:
            valid_df = write_table(
                usable(validate_records(records_df, specs_df)).drop("sent"),
                temp_dir,
                "judged",
            )
            failed_check = first_matching_label(
                {name: value_rules()[name] for name in BLOCKING_RULES}
            ).alias("failed_check")
            checked_df = deduplicate_facts(valid_df, _FILE_ORDER_COLUMNS).select(
                *FACT_COLUMNS, failed_check
            )
            release_df = write_table(checked_df, temp_dir, "facts")
            decisions_df = materialize(_evaluate_release(release_df, specs_df))
            domains_by_decision = dict(
                decisions_df.groupBy("decision").agg(collect_list("domain")).collect()
            )
            is_accepted, is_held = (
                col("domain").isin(domains_by_decision.get(name, []))
                for name in ("accepted", "held")
            )

            items_df, _ = build_item_and_element_dimensions(
                valid_df.filter(is_accepted), _FILE_ORDER_COLUMNS
            )
            areas_df = build_area_dimension(
                valid_df.filter(is_accepted), _FILE_ORDER_COLUMNS, geography_df
            )
            merge_release(
                self._facts,
                release_df.filter(is_accepted).drop("failed_check"),
                dim_area=upsert(areas_df, wh.dim_area, ["area_code"]),
                dim_item=upsert(items_df, wh.dim_item, ["domain", "item_code"]),
                quarantine=wh.table("quarantine")
                .filter(~(is_accepted | is_held))
                .unionByName(release_df.filter(is_held)),
            )
        self._facts.retire()
        return decisions_df


def _evaluate_release(release_df: DataFrame, specs_df: DataFrame) -> DataFrame:
    counts_df = release_df.groupBy("domain").agg(
        *alias_columns(n_release=count("*"), n_failures=count("failed_check"))
    )
    decision = first_matching_label(
        {"absent": col("n_release") == 0, "held": col("n_failures") > 0}, "accepted"
    )
    domains_df = specs_df.select("domain").join(counts_df, "domain", "left").fillna(0)
    return domains_df.select(
        "domain", decision.alias("decision"), "n_release", "n_failures"
    )


def _summarize_domains(wh: Warehouse) -> DataFrame:
    """Compute per-domain statistics, pre-aggregating facts before joining the potentially large area dimension."""
    area_stats_df = (
        with_known_item(wh, wh.observation)
        .groupBy("domain", "area_code")
        .agg(
            *alias_columns(
                n=count("*"),
                n_labelled=count("known_item"),
                abs_value=F.sum(F.abs("value")),
            )
        )
        .join(
            wh.dim_area.select("area_code", is_country().alias("is_country")),
            "area_code",
            "left",
        )
    )
    fact_stats_df = area_stats_df.groupBy("domain").agg(
        *alias_columns(
            n_facts=F.sum("n"),
            abs_value_sum=F.sum("abs_value"),
            n_countries=count_if("is_country"),
            n_orphans=F.sum("n")
            - total(when(isnotnull("is_country"), col("n_labelled"))),
        )
    )
    summary_df = fact_stats_df.join(
        wh.dim_item.groupBy("domain").agg(count("*").alias("n_items")), "domain", "full"
    )
    return summary_df.select(
        "domain", "n_facts", "abs_value_sum", "n_items", "n_countries", "n_orphans"
    )


def accept_checked_release(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    geography_csv: str | None = None,
) -> DataFrame:
    """Validate and merge the staged release into the warehouse at ``out_dir``, initialised from ``data_dir`` if new.

    Returns each configured domain's decision and its post-merge warehouse statistics.
    """
    warehouse = IncrementalWarehouse(
        spark, out_dir or new_shared_path(spark, "rolling-warehouse")
    )
    warehouse.start_from(Warehouse.open(spark, data_dir))
    records_df, specs_df = (
        read_table(spark, data_dir, name) for name in ("staged_rows", "domain_specs")
    )
    decisions_df = warehouse.accept(
        records_df, specs_df, read_geography(spark, data_dir, geography_csv)
    )
    return decisions_df.join(
        _summarize_domains(warehouse.open()), "domain", "left"
    ).fillna(0)
