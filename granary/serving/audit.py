"""Pre-publication audit: blocks and fields must be allowlisted, and data must be classified as public."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    bool_or,
    coalesce,
    col,
    count_distinct,
    flatten,
    from_json,
    inline,
    isnotnull,
    isnull,
    json_object_keys,
    lit,
    size,
    startswith,
    struct,
    to_json,
    transform,
    when,
)

from granary.functions import ColumnOrName, alias_columns
from granary.functions.text import is_json_object
from granary.operators.joins import broadcast_if_small
from granary.operators.sets import create_literal_df
from granary.sources.editions import versioned_output
from granary.sources.exports import JSON_OPTIONS, write_json
from granary.sources.tables import SCHEMAS, read_table
from granary.workspace import materialize

META_BLOCK = "meta"
PUBLIC = "public"


class PublicationRefusedError(Exception):
    """Raised when an export contains data that is not approved for publication."""


def unlisted_fields(fields: ColumnOrName) -> Column:
    """Return the field names that are not allowlisted. Rows must already be joined to their block's allowlist entry."""
    unlisted = array_except(fields, coalesce("allowed_fields", fields))
    return F.filter(
        unlisted, lambda name: ~coalesce(startswith(name, "allowed_prefix"), lit(False))
    )


def get_allowed_blocks(
    fields_by_block: Mapping[str, Sequence[str]], allowlist: DataFrame
) -> set[str]:
    """Return the allowlisted blocks whose fields are all allowed, without reading the blocks' data."""
    candidates = create_literal_df(
        allowlist.sparkSession,
        fields_by_block.items(),
        "block string, fields array<string>",
    )
    allowed = candidates.join(allowlist, "block").filter(
        size(unlisted_fields("fields")) == 0
    )
    return {row.block for row in allowed.select("block").collect()}


def _record_violations_expr() -> Column:
    """Build the array of ``violation, field`` structs for a draft record joined to the allowlist."""

    def build_violation(violation_type: str, field: Column) -> Column:
        return struct(*alias_columns(violation=lit(violation_type), field=field))

    classification = from_json("record_json", "data_classification string")[
        "data_classification"
    ]
    record_checks = {
        "unlisted_block": isnull("listed"),
        "unreadable_record": isnotnull("allowed_fields") & ~col("readable"),
        "not_public": (col("block") == META_BLOCK)
        & ~(col("readable") & classification.eqNullSafe(PUBLIC)),
    }
    disallowed_fields = when(
        col("readable"), unlisted_fields(json_object_keys("record_json"))
    )
    violation_arrays = array(
        *(
            when(condition, array(build_violation(violation_type, lit(""))))
            for violation_type, condition in record_checks.items()
        ),
        transform(
            disallowed_fields, lambda name: build_violation("unlisted_field", name)
        ),
    )
    return flatten(array_compact(violation_arrays))


def find_violations(drafts: DataFrame, allowlist: DataFrame) -> DataFrame:
    """Count distinct invalid records by payload, block, violation and field.

    Records are validated map-side and only the IDs of invalid records are shuffled, so one large payload costs no more
    than many small ones. A payload with no meta record is reported as ``not_public`` with a count of 0.
    """
    needs_json_check = isnotnull("allowed_fields") | (col("block") == META_BLOCK)
    record_violations = (
        drafts.join(allowlist.withColumn("listed", lit(True)), "block", "left")
        .withColumn("readable", when(needs_json_check, is_json_object("record_json")))
        .select("payload_id", "block", inline(_record_violations_expr()), "record_id")
    )
    missing_meta_violations = (
        drafts.groupBy("payload_id")
        .agg(bool_or(col("block") == META_BLOCK).alias("has_meta"))
        .filter("NOT has_meta")
        .select(
            "payload_id",
            *alias_columns(
                block=lit(META_BLOCK), violation=lit("not_public"), field=lit("")
            ),
        )
    )
    return (
        record_violations.unionByName(missing_meta_violations, allowMissingColumns=True)
        .groupBy("payload_id", "block", "violation", "field")
        .agg(count_distinct("record_id").alias("n_records"))
    )


def validate_block_export(
    block: str, df: DataFrame, allowlist: DataFrame, classification: str = PUBLIC
) -> None:
    """Raise ``PublicationRefusedError`` if exporting this block would cause any violation."""
    meta_rows = [
        (0, 0, META_BLOCK, json.dumps({"data_classification": classification}))
    ]
    records = df.select(lit(1), lit(0), lit(block), to_json(struct("*"), JSON_OPTIONS))
    export = create_literal_df(
        df.sparkSession, meta_rows, SCHEMAS["publication_drafts"]
    ).union(records)
    if (
        violations := find_violations(export, allowlist)
        .select("block", "violation", "field")
        .collect()
    ):
        raise PublicationRefusedError(
            "; ".join(" ".join(violation).strip() for violation in sorted(violations))
        )


def publication_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Audit the draft payloads, export the deduplicated records of those that pass, and return the violations."""
    drafts = read_table(spark, data_dir, "publication_drafts")
    violations = materialize(
        find_violations(drafts, read_table(spark, data_dir, "publish_allowlist"))
    )
    rejected_ids = broadcast_if_small(
        violations.select("payload_id"), violations.count()
    )
    valid_records = drafts.join(rejected_ids, "payload_id", "left_anti").distinct()
    with versioned_output(spark, out_dir, "audit") as version_dir:
        write_json(valid_records, f"{version_dir}/cleared_payloads")
    return violations
