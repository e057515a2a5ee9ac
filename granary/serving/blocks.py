"""Partial dashboard exports. Each export is validated before writing and overwrites only the blocks it contains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, expr

from granary.functions.text import first_matching_label
from granary.operators.joins import broadcast_if_small
from granary.operators.ranking import with_running_totals
from granary.serving.audit import find_violations
from granary.sources.editions import new_edition
from granary.sources.exports import write_json
from granary.sources.tables import read_table
from granary.workspace import materialize, new_shared_path

_KEY = ["payload_id", "block"]


def build_block_history(drafts: DataFrame, violations: DataFrame) -> DataFrame:
    """Return the status of each block in each export, and the payload the block serves right after that export.

    Exports take effect in ``payload_id`` order but are not processed sequentially. A running count of accepted exports
    gives each block's version number, and every export is joined to the version current at that point. No single task
    has to hold a block's full history, even for the meta block, which appears in every export.
    """
    rejected_payloads = violations.selectExpr(
        "payload_id", "true AS is_refused"
    ).distinct()
    record_counts = drafts.groupBy(*_KEY).agg(
        count_distinct("record_id").alias("n_records")
    )
    exports = materialize(
        record_counts.join(rejected_payloads, "payload_id", "left").fillna(
            False, ["is_refused"]
        )
    )
    versioned_exports = with_running_totals(
        exports,
        ["block"],
        ["payload_id"],
        {"version": (~col("is_refused")).cast("int")},
    )
    accepted_versions = versioned_exports.filter("NOT is_refused").selectExpr(
        "block", "version", "payload_id AS shown_payload_id", "n_records AS n_shown"
    )
    status = first_matching_label(
        {"refused": col("is_refused"), "superseded": expr("version < version_total")},
        "live",
    )
    history = versioned_exports.join(
        accepted_versions, ["block", "version"], "left"
    ).fillna(0, ["n_shown"])
    return history.select(
        *_KEY, "n_records", status.alias("status"), "shown_payload_id", "n_shown"
    )


def apply_exports(drafts: DataFrame, allowlist: DataFrame, root: str) -> DataFrame:
    """Apply the exports, publish the resulting dashboard, and return the history from ``build_block_history``.

    An export with any violation is rejected entirely. Live records are written to a new version of ``public``,
    partitioned by block. Violations go to a new version of ``refusals``, so rejected data never reaches public output.
    """

    def publish(
        output_name: str,
        dataset_name: str,
        df: DataFrame,
        partition_by: str | None = None,
    ) -> None:
        with new_edition(drafts.sparkSession, f"{root}/{output_name}") as version_dir:
            write_json(df, f"{version_dir}/{dataset_name}", partition_by=partition_by)

    violations = materialize(find_violations(drafts, allowlist))
    history = materialize(build_block_history(drafts, violations))
    live_keys = history.filter("status = 'live'").select(*_KEY)
    live_records = drafts.join(
        broadcast_if_small(live_keys, live_keys.count()), _KEY, "left_semi"
    ).distinct()
    publish("refusals", "violations", violations)
    publish("public", "records", live_records, partition_by="block")
    return history


def update_dashboard_blocks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply all draft payloads in order to an initially empty dashboard, and return the block history."""
    drafts, allowlist = (
        read_table(spark, data_dir, name)
        for name in ("publication_drafts", "publish_allowlist")
    )
    return apply_exports(
        drafts, allowlist, out_dir or new_shared_path(spark, "dashboard-blocks")
    )
