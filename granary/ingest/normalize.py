"""Normalize raw text records into typed facts, assigning a drop reason to each rejected record."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, isnull, lit, struct, when

from granary.functions.aggregates import total
from granary.functions.audit import counters_json, utc_timestamp
from granary.functions.text import (
    first_matching_label,
    parse_decimal,
    parse_integer,
    period_to_year,
    trimmed_or_empty,
)
from granary.operators.reshape import with_columns_evaluated_once
from granary.operators.sets import first_per_key
from granary.sources.editions import versioned_output
from granary.sources.tables import (
    FACT_COLUMNS,
    FACT_KEY,
    FACT_ORDER,
    read_table,
    table_path,
    write_facts,
    write_table,
)
from granary.warehouse import codes
from granary.workspace import run_in_parallel, materialize, new_shared_path

# The publisher's missing-value flags, which apply even if the record contains a number.
NO_VALUE_FLAGS = ("O", "Q", "L", "M")

DROP_REASONS = ("filter", "missing", "invalid")
COUNTERS = [
    "rows_raw",
    "rows_loaded",
    *(f"rows_dropped_{reason}" for reason in (*DROP_REASONS, "dupe")),
]

_SPEC_FILTER_SQL = f"""
    (spec.source_code IS NULL OR spec.source_code = trim(source_code))
    AND (spec.months_code IS NULL OR spec.months_code = trim(months_code))
    AND if(size(spec.elements) = 0, element_code IS NOT NULL, array_contains(spec.elements, element_code))
    AND year BETWEEN {codes.FIRST_YEAR} AND {codes.LAST_YEAR}
"""
_INCOMPLETE_KEY_SQL = "area_code IS NULL OR coalesce(item_code, '') = ''"


def validate_records(records: DataFrame, specs: DataFrame) -> DataFrame:
    """Parse records from configured domains and add ``drop_reason``, which is null for valid records.

    The first matching reason is used: ``filter`` for records excluded by the domain spec, ``missing`` for records
    without a value, and ``invalid`` for those without a valid area or item. The raw record is preserved in the ``sent``
    struct, and the domain's ``load_order`` is added. This is stateless, so it also works on streaming DataFrames.
    """
    spec = struct(
        "load_order", "item_col", "elements", "source_code", "months_code"
    ).alias("spec")
    normalized_columns = {
        "sent": struct(*records.columns),
        "load_order": col("spec.load_order"),
        "area_code": parse_integer("area_code", "bigint"),
        "item_code": expr("trim(if(spec.item_col = 'Months', months_code, item_code))"),
        "item": expr("if(spec.item_col = 'Months', months, item)"),
        "flag": trimmed_or_empty("flag"),
    }
    parsed_columns = {
        "element_code": parse_integer("element_code"),
        "year": period_to_year("year_label"),
        "value": parse_decimal("value"),
    }
    drop_conditions = {
        "filter": expr(f"({_SPEC_FILTER_SQL}) IS NOT TRUE"),
        "missing": isnull("value") | col("flag").isin(*NO_VALUE_FLAGS),
        "invalid": expr(_INCOMPLETE_KEY_SQL),
    }
    normalized = records.join(specs.select("domain", spec), "domain").withColumns(
        normalized_columns
    )
    validated = with_columns_evaluated_once(normalized, parsed_columns).withColumn(
        "drop_reason", first_matching_label(drop_conditions)
    )
    return validated.drop("spec", "months_code", "months", "source_code")


def usable(validated: DataFrame) -> DataFrame:
    """Return the records that passed validation. The result may still contain duplicate keys."""
    return validated.filter("drop_reason IS NULL")


def deduplicate_facts(validated: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Keep the first valid record per fact key. The ``order_by`` columns define file order and stay in the output."""
    return first_per_key(
        usable(validated).select(*FACT_COLUMNS, *order_by), FACT_ORDER, order_by
    )


def outcome_counts(row_count: Column) -> list[Column]:
    """Return aggregates for ``rows_raw``, ``rows_usable`` and each drop reason, weighting records by ``row_count``."""
    reason = col("drop_reason")
    return [
        total(row_count).alias("rows_raw"),
        total(when(reason.isNull(), row_count)).alias("rows_usable"),
        *(
            total(when(reason == name, row_count)).alias(f"rows_dropped_{name}")
            for name in DROP_REASONS
        ),
    ]


def build_domain_counters(specs: DataFrame, counts: DataFrame) -> DataFrame:
    """Build ``COUNTERS`` for every configured domain from ``outcome_counts`` and ``rows_loaded``, defaulting to 0."""
    extra_columns = [
        column
        for column in counts.columns
        if column not in ("domain", "rows_usable", *COUNTERS)
    ]
    return (
        specs.select("domain", "domain_name")
        .join(
            counts.withColumn("rows_dropped_dupe", expr("rows_usable - rows_loaded")),
            "domain",
            "left",
        )
        .select("domain", "domain_name", *COUNTERS, *extra_columns)
        .fillna(0)
    )


def load_log(
    counters: DataFrame, run_at: datetime | None = None, seconds: float | None = None
) -> DataFrame:
    """Build one log row per domain with the run timestamp, duration and JSON-encoded counters."""
    return counters.select(
        utc_timestamp(run_at).alias("run_at"),
        "domain",
        lit(seconds).cast("double").alias("seconds"),
        counters_json(COUNTERS).alias("counters"),
    )


def validate_staged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate a data folder's ``staged_rows`` against its ``domain_specs``. ``row_id`` defines file order."""
    return validate_records(
        read_table(spark, data_dir, "staged_rows"),
        read_table(spark, data_dir, "domain_specs"),
    )


def normalize_observations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the staged release's facts by domain, and quarantine invalid records in their raw form."""
    validated = validate_staged_rows(spark, data_dir)
    # The first filter is implied by the second, but is much cheaper and can run before the other fields are parsed.
    invalid = (
        validated.filter(_INCOMPLETE_KEY_SQL)
        .filter("drop_reason = 'invalid'")
        .select("sent.*")
    )
    with versioned_output(spark, out_dir, "normalized") as folder:
        facts, _ = run_in_parallel(
            spark,
            [
                lambda: write_facts(deduplicate_facts(validated, ["row_id"]), folder),
                lambda: write_table(invalid, folder, "quarantine"),
            ],
        )
    return facts


def load_counters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count staged records by domain and outcome, and append the counters to the load log in ``out_dir``."""
    # Dropped records share a null key, so partial aggregation collapses them and only valid keys are shuffled.
    key = when(isnull("drop_reason"), struct(*FACT_KEY[1:])).alias("key")
    counts = (
        validate_staged_rows(spark, data_dir)
        .groupBy("domain", "drop_reason", key)
        .agg(count("*").alias("copies"))
        .groupBy("domain")
        .agg(*outcome_counts(col("copies")), count("key").alias("rows_loaded"))
    )
    counters = materialize(
        build_domain_counters(read_table(spark, data_dir, "domain_specs"), counts)
    )
    load_log(counters).write.parquet(
        table_path(out_dir or new_shared_path(spark, "counters"), "load_log"),
        mode="append",
    )
    return counters
