"""Coverage, referential integrity and plausibility checks: two per configured domain, plus nine others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bround,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    format_string,
    isnull,
    lit,
    sort_array,
    try_divide,
    when,
)

from granary.functions import ColumnOrName, as_column, alias_columns
from granary.functions.aggregates import total
from granary.operators.reshape import stack_labelled_rows
from granary.operators.sets import union_all
from granary.quality.rules import (
    IDENTITY_TOLERANCE,
    evaluate_cereal_identity,
    value_rules,
    with_known_item,
)
from granary.warehouse import Warehouse, codes
from granary.warehouse.measures import Measure
from granary.workspace import materialize

CHECK_COLUMNS = ["domain", "check_name", "status", "observed", "threshold", "detail"]

# World-level series, as (domain, item, element), whose latest year is used to check a release's freshness.
HEADLINE_SERIES = (
    ("QCL", codes.CEREALS, codes.TONNES),
    ("OA", "3010", 511),
    ("GT", "6518", 723113),
)
FRESH_FROM_YEAR = 2020
MAX_IDENTITY_VIOLATION_SHARE = 0.01
MAX_UNMAPPED_AREAS = 25
UNMAPPED_NAMES_SHOWN = 40

# Rule name -> (status if any fact violates the rule, description of the count).
_FACT_RULES = {
    "orphan_area_codes": (
        "fail",
        "facts whose area is missing from the area dimension",
    ),
    "orphan_item_codes": (
        "fail",
        "facts whose item is missing from the item dimension",
    ),
    "negative_quantities": ("warn", "negative values in domains that hold amounts"),
    "prevalence_in_0_100": ("fail", "percentages of a population outside 0 to 100"),
}
_FRESHNESS_MEASURES = {
    f"world_series_{item}_{element}_latest_year": Measure(domain, (item,), (element,))
    for domain, item, element in HEADLINE_SERIES
}
_ORIGIN_CONDITIONS = {
    "official": "flag = 'A'",
    "estimated": "flag IN ('E', 'I')",
    "external": "flag = 'X'",
}


def run_checks(wh: Warehouse, specs_df: DataFrame) -> DataFrame:
    """Return one ``CHECK_COLUMNS`` row per check. Fact checks share a single scan, except for the cereal identity."""
    profile_df = materialize(_profile_domains(wh))
    result_dfs = [
        _run_domain_checks(profile_df, specs_df),
        _run_global_checks(profile_df),
        _check_cereal_identity(wh),
        _check_region_mapping(wh),
    ]
    return union_all(result_dfs).select(*CHECK_COLUMNS)


def _profile_domains(wh: Warehouse) -> DataFrame:
    """Compute per-domain check metrics. Facts are pre-aggregated by area and item before the dimension joins."""
    count_exprs = {
        "facts": count("*"),
        **{
            origin: count_if(expr(condition))
            for origin, condition in _ORIGIN_CONDITIONS.items()
        },
        **{rule: count_if(condition) for rule, condition in value_rules().items()},
    }
    latest_year_exprs = [
        expr(
            f"max(year) FILTER (WHERE area_code = {codes.WORLD} AND {measure.condition}) AS {name}"
        )
        for name, measure in _FRESHNESS_MEASURES.items()
    ]
    counts_df = wh.observation.groupBy("domain", "area_code", "item_code").agg(
        *alias_columns(**count_exprs), *latest_year_exprs
    )
    orphan_count_exprs = {
        "orphan_area_codes": total(when(isnull("known_area"), col("facts"))),
        "orphan_item_codes": total(when(isnull("known_item"), col("facts"))),
    }
    return (
        with_known_item(wh, counts_df)
        .join(
            wh.dim_area.selectExpr("area_code", "true AS known_area"),
            "area_code",
            "left",
        )
        .groupBy("domain")
        .agg(
            *(F.sum(name).alias(name) for name in count_exprs),
            *(F.max(name).alias(name) for name in _FRESHNESS_MEASURES),
            *alias_columns(**orphan_count_exprs),
        )
    )


def _build_check_columns(
    domain: Column,
    observed: ColumnOrName,
    threshold: float | None,
    detail: Column,
    **status_conditions: Column,
) -> list[Column]:
    """Build a check's columns. ``status_conditions`` maps ``warn`` or ``fail`` to a condition; the default is ``pass``."""
    return alias_columns(
        domain=domain,
        status=coalesce(
            *(
                when(condition, status)
                for status, condition in status_conditions.items()
            ),
            lit("pass"),
        ),
        observed=bround(as_column(observed).cast("double"), 4),
        threshold=lit(threshold).cast("double"),
        detail=detail,
    )


def _safe_ratio(numerator: str, denominator: str) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def _run_domain_checks(profile_df: DataFrame, specs_df: DataFrame) -> DataFrame:
    configured_domains_df = (
        specs_df.select("domain")
        .join(profile_df, "domain", "left")
        .fillna(0, ["facts"])
    )
    origin_detail = format_string(
        "estimated or imputed %.4f, external %.4f",
        _safe_ratio("estimated", "facts"),
        _safe_ratio("external", "facts"),
    )
    domain = col("domain")
    checks = {
        "domain_has_rows": _build_check_columns(
            domain, "facts", 1, lit("facts loaded"), fail=col("facts") == 0
        ),
        "share_official_flag": _build_check_columns(
            domain, _safe_ratio("official", "facts"), None, origin_detail
        ),
    }
    return configured_domains_df.select(stack_labelled_rows("check_name", checks))


def _run_global_checks(profile_df: DataFrame) -> DataFrame:
    global_metrics_df = profile_df.agg(
        *(total(rule).alias(rule) for rule in _FACT_RULES),
        *(F.max(name).alias(name) for name in _FRESHNESS_MEASURES),
    )
    checks = {
        rule: _build_check_columns(
            lit("all"), rule, 0, lit(description), **{status: col(rule) > 0}
        )
        for rule, (status, description) in _FACT_RULES.items()
    }
    for name, measure in _FRESHNESS_MEASURES.items():
        is_stale = isnull(name) | (col(name) < FRESH_FROM_YEAR)
        checks[name] = _build_check_columns(
            lit(measure.domain),
            name,
            FRESH_FROM_YEAR,
            lit("last year reported"),
            warn=is_stale,
        )
    return global_metrics_df.select(stack_labelled_rows("check_name", checks))


def _check_cereal_identity(wh: Warehouse) -> DataFrame:
    counts_df = evaluate_cereal_identity(wh).agg(
        *alias_columns(tested=count("*"), broken=count_if("broken"))
    )
    violation_share = _safe_ratio("broken", "tested")
    detail = format_string(
        f"%d of %d cereal outputs differ from area times yield by more than {IDENTITY_TOLERANCE}",
        "broken",
        "tested",
    )
    check_columns = _build_check_columns(
        lit("QCL"),
        violation_share,
        MAX_IDENTITY_VIOLATION_SHARE,
        detail,
        warn=violation_share >= MAX_IDENTITY_VIOLATION_SHARE,
    )
    return counts_df.select(
        stack_labelled_rows("check_name", {"cereal_yield_identity": check_columns})
    )


def _check_region_mapping(wh: Warehouse) -> DataFrame:
    unmapped_df = wh.dim_area.filter("is_aggregate = 0 AND region IS NULL").select(
        "area"
    )
    examples_df = unmapped_df.dropna().orderBy("area").limit(UNMAPPED_NAMES_SHOWN)
    names_df = examples_df.agg(
        array_join(sort_array(collect_list("area")), "; ").alias("names")
    )
    summary_df = names_df.withColumn("areas", unmapped_df.agg(count("*")).scalar())
    too_many_unmapped = col("areas") >= MAX_UNMAPPED_AREAS
    check_columns = _build_check_columns(
        lit("all"), "areas", MAX_UNMAPPED_AREAS, col("names"), warn=too_many_unmapped
    )
    return summary_df.select(
        stack_labelled_rows(
            "check_name", {"countries_without_m49_region": check_columns}
        )
    )
