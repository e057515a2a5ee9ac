"""Dashboard stage: build the serving data, validate it against the allowlist and export it as strict JSON."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from granary.functions import alias_columns
from granary.functions.audit import utc_timestamp
from granary.models.outputs import read_model_output
from granary.models.projections import project_cereals
from granary.operators.reshape import pack_columns
from granary.operators.sets import create_literal_df
from granary.plans.report import Report
from granary.plans.training import read_scorecard
from granary.quality.checks import run_checks
from granary.quality.gate import read_latest_checks
from granary.questions.catalogue import QUESTIONS
from granary.serving.audit import (
    META_BLOCK,
    PUBLIC,
    get_allowed_blocks,
    validate_block_export,
)
from granary.serving.indicators import (
    INDICATORS,
    build_indicator_panel,
    build_indicator_legend,
)
from granary.serving.provenance import list_sources
from granary.serving.tables import commodity_panel, flag_counts, get_served_areas
from granary.sources.editions import versioned_output, get_latest_version, new_edition
from granary.sources.exports import write_json
from granary.sources.tables import has_table, read_table
from granary.warehouse import Warehouse
from granary.workspace import run_in_parallel, materialize, new_shared_path

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DashboardBlock:
    """A section of the dashboard data. With ``pack_by``, it is written as one record of aligned arrays per series.

    ``extras`` lists optional columns. If the allowlist rejects them, they are dropped and the rest is still exported.
    """

    rows: DataFrame
    decimals: int | None = None
    pack_by: Sequence[str] = ()
    extras: Sequence[str] = ()

    def without_extras(self) -> DashboardBlock:
        pack_by = [key for key in self.pack_by if key not in self.extras]
        return DashboardBlock(self.rows.drop(*self.extras), self.decimals, pack_by)

    def write(self, path: str) -> None:
        df = self.rows
        if self.pack_by:
            measure_columns = [
                column for column in df.columns if column not in (*self.pack_by, "year")
            ]
            # Rename the array back to its allowlisted column name.
            df = pack_columns(df, self.pack_by, measure_columns).withColumnRenamed(
                "years", "year"
            )
        write_json(df, path, self.decimals)


def _build_core_blocks(
    wh: Warehouse, data_dir: str, quality_dir: str | None
) -> dict[str, DashboardBlock]:
    """Build the blocks required to publish the dashboard."""
    spark = wh.spark
    if quality_dir:
        checks_df = read_latest_checks(spark, quality_dir)
    else:
        checks_df = run_checks(wh, read_table(spark, data_dir, "domain_specs"))
    crops_df = commodity_panel.on(wh).join(wh.items("QCL"), "item_code")
    return {
        "panel": DashboardBlock(build_indicator_panel(wh), 3, ["area_code"]),
        "crops": DashboardBlock(
            crops_df, 4, ["area_code", "item_code", "item"], extras=["item"]
        ),
        "areas": DashboardBlock(get_served_areas(wh)),
        "flags": DashboardBlock(flag_counts(spark, data_dir)),
        "dq": DashboardBlock(checks_df),
        "projections": DashboardBlock(
            project_cereals(wh).select(
                "region", "year", "projected_mt", "lower_mt", "upper_mt"
            ),
            2,
        ),
    }


def _build_metadata_blocks(
    wh: Warehouse, core_blocks: Mapping[str, DashboardBlock], classification: str
) -> dict[str, DashboardBlock]:
    """Build the metadata block (build time, record counts and year coverage) and the indicator legend."""
    countries_df = (
        core_blocks["areas"]
        .rows.filter("is_aggregate = 0")
        .selectExpr("area_code", "true AS is_country")
    )
    latest_year_exprs = (
        f"'{name}', max(year) FILTER (WHERE is_country AND {name} IS NOT NULL)"
        for name in INDICATORS
    )
    panel_df = core_blocks["panel"].rows.join(countries_df, "area_code", "left")
    coverage_df = panel_df.selectExpr(
        "min(year) AS year_min",
        "max(year) AS year_max",
        f"map({', '.join(latest_year_exprs)}) AS latest_years",
    )
    metadata_columns = alias_columns(
        built_at=utc_timestamp(),
        data_classification=lit(classification),
        n_countries=countries_df.agg(count("*")).scalar(),
        n_observations=core_blocks["flags"].rows.agg(F.sum("n")).scalar(),
    )
    return {
        META_BLOCK: DashboardBlock(coverage_df.select(*metadata_columns, "*")),
        "indicators": DashboardBlock(build_indicator_legend(wh.spark)),
    }


def _build_upstream_blocks(
    spark: SparkSession, data_dir: str, report_dir: str | None, models_dir: str | None
) -> dict[str, DashboardBlock]:
    """Build blocks from the outputs of upstream stages, skipping stages that have not run."""
    blocks = {}
    if has_table(spark, data_dir, "source_files"):
        blocks["manifest"] = DashboardBlock(
            list_sources(spark, data_dir), extras=["rows_dropped_invalid"]
        )
    if report_dir and get_latest_version(spark, report_dir):
        blocks["answers"] = DashboardBlock(Report(spark, report_dir).index())
    if models_dir and (latest_models_dir := get_latest_version(spark, models_dir)):
        read_output = partial(read_model_output, spark, latest_models_dir)
        forecasts_df = read_output("yield_forecasts").withColumnRenamed(
            "last_yield_t_ha", "yield_last_t_ha"
        )
        blocks |= {
            "metrics": DashboardBlock(read_scorecard(spark, latest_models_dir)),
            "forecasts": DashboardBlock(forecasts_df.drop("area_code", "model"), 3),
            "risk": DashboardBlock(
                read_output("risk_scores").drop("area_code", "model"), 4
            ),
            "typology": DashboardBlock(read_output("typology"), 3),
            "yield_test": DashboardBlock(
                read_output("yield_predictions"), 3, ["area_code", "area", "region"]
            ),
        }
    return blocks


def _materialize_blocks(
    spark: SparkSession, blocks: Mapping[str, DashboardBlock]
) -> dict[str, DashboardBlock]:
    materialized_dfs = run_in_parallel(
        spark, (partial(materialize, block.rows) for block in blocks.values())
    )
    return {
        name: replace(blocks[name], rows=df)
        for name, df in zip(blocks, materialized_dfs)
    }


def _get_allowed_block_names(
    blocks: Mapping[str, DashboardBlock], allowlist: DataFrame
) -> set[str]:
    return get_allowed_blocks(
        {name: block.rows.columns for name, block in blocks.items()}, allowlist
    )


def publish_dashboard_data(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    quality_dir: str | None = None,
    report_dir: str | None = None,
    models_dir: str | None = None,
    allowlist: DataFrame | None = None,
    classification: str = PUBLIC,
) -> DataFrame:
    """Export dashboard data as one JSON directory per block; return each core block's row count and allowlist status.

    Nothing is written unless the data is classified as public and all six core blocks pass the allowlist. Any other
    block that fails the allowlist is skipped. The input ``*_dir`` arguments point to the outputs of upstream stages.
    """
    wh = Warehouse.open(spark, data_dir)
    core_blocks = _materialize_blocks(
        spark, _build_core_blocks(wh, data_dir, quality_dir)
    )
    blocks = {
        **core_blocks,
        **_build_metadata_blocks(wh, core_blocks, classification),
        **_build_upstream_blocks(spark, data_dir, report_dir, models_dir),
    }
    if allowlist is None:
        allowlist = read_table(spark, data_dir, "publish_allowlist")
    fully_allowed_names = _get_allowed_block_names(blocks, allowlist)
    blocks = {
        name: block if name in fully_allowed_names else block.without_extras()
        for name, block in blocks.items()
    }
    allowed_names = _get_allowed_block_names(blocks, allowlist)
    if rejected_names := blocks.keys() - allowed_names:
        log.warning(
            "The allowlist does not clear: %s", ", ".join(sorted(rejected_names))
        )

    should_publish = classification == PUBLIC and core_blocks.keys() <= allowed_names
    if should_publish:
        with versioned_output(spark, out_dir, "dashboard") as version_dir:
            run_in_parallel(
                spark,
                (
                    partial(blocks[name].write, f"{version_dir}/{name}")
                    for name in blocks
                    if name in allowed_names
                ),
            )
    row_counts = run_in_parallel(
        spark, (block.rows.count for block in core_blocks.values())
    )
    summary_rows = [
        (name, row_count, name in allowed_names, should_publish)
        for name, row_count in zip(core_blocks, row_counts)
    ]
    return create_literal_df(
        spark,
        summary_rows,
        "block string, n_records bigint, allowed boolean, published boolean",
    )


def publish_answer_headlines(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    only: Iterable[str] | None = None,
    allowlist: DataFrame | None = None,
    classification: str = PUBLIC,
) -> DataFrame:
    """Refresh the findings and headline metrics for all or selected questions, and return the featured metrics.

    Results are upserted into the report under ``out_dir``. The full report index is then exported as the dashboard's
    ``answers`` block, without rebuilding the other blocks. If ``allowlist`` is given, the export is validated first;
    on ``PublicationRefusedError`` the published block is left unchanged.
    """
    root = out_dir or new_shared_path(spark, "headlines")
    report = Report(spark, f"{root}/report")
    report.publish(Warehouse.open(spark, data_dir), only, findings=True)
    if allowlist is not None:
        validate_block_export("answers", report.index(), allowlist, classification)
    with new_edition(spark, f"{root}/dashboard_answers") as version_dir:
        DashboardBlock(report.index()).write(f"{version_dir}/answers")
    featured_keys = [key for key, question in QUESTIONS.items() if question.featured]
    return report.headlines().filter(col("question").isin(featured_keys))
