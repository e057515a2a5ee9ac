"""Pins are hashes of reviewed releases. They prevent silently changed upstream files from being loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    create_map,
    explode,
    expr,
    from_json,
    struct,
    to_json,
)

from granary.ingest.manifest import build_manifest
from granary.operators.sets import upsert
from granary.sources.editions import versioned_output, get_latest_version
from granary.sources.exports import JSON_OPTIONS
from granary.sources.tables import read_table
from granary.workspace import materialize

_PIN_FIELDS = {
    "sha256": "string",
    "size_bytes": "bigint",
    "server_last_modified": "string",
    "catalogue_date_update": "string",
    "pinned_at": "timestamp_ntz",
}
_PINS_SCHEMA = f"map<string, struct<{', '.join(f'{name}: {data_type}' for name, data_type in _PIN_FIELDS.items())}>>"
_MAX_FILES_IN_ERROR = 5


class PinMismatchError(RuntimeError):
    """Raised when a file to be loaded does not match its pinned hash."""


def verify_pins(manifest: DataFrame) -> None:
    """Raise ``PinMismatchError`` if any current download differs from its pin."""
    mismatches = (
        manifest.filter("is_current AND pin_status = 'mismatch'")
        .select("file_name")
        .orderBy("file_name")
    )
    if examples := mismatches.take(_MAX_FILES_IN_ERROR):
        names = ", ".join(row.file_name for row in examples)
        raise PinMismatchError(
            f"Archives differ from their pins, among them {names}. Review and accept the release."
        )


def merge_pins(pins: DataFrame, manifest: DataFrame) -> DataFrame:
    """Upsert pins for new or changed current downloads, keep all other pins, and record the outcome in ``action``."""
    current = manifest.filter("is_current")
    updates = current.filter("pin_status != 'pinned'").withColumns(
        {
            "action": expr("if(pin_status = 'new', 'new', 'updated')"),
            "pinned_at": col("downloaded_at"),
        }
    )
    pinned_actions = current.selectExpr("file_name", "'pinned' AS action")
    existing = pins.join(pinned_actions, "file_name", "left").fillna("kept", ["action"])
    columns = ["file_name", "action", *_PIN_FIELDS]
    return upsert(existing.select(*columns), updates.select(*columns), ["file_name"])


def write_pins(pins: DataFrame, folder: str) -> None:
    """Write pins as JSON Lines, with each object keyed by file name."""
    pin_map = create_map("file_name", struct(*_PIN_FIELDS))
    pins.select(to_json(pin_map, JSON_OPTIONS)).write.text(f"{folder}/pins")


def read_pins(spark: SparkSession, folder: str) -> DataFrame:
    """Read pins written by ``write_pins`` into the ``release_pins`` table schema."""
    pin_map = from_json("value", _PINS_SCHEMA, {**JSON_OPTIONS, "mode": "FAILFAST"})
    entries = spark.read.text(f"{folder}/pins").select(
        explode(pin_map).alias("file_name", "pin")
    )
    return entries.select("file_name", "pin.*")


def load_current_pins(
    spark: SparkSession, data_dir: str, pins_dir: str | None
) -> DataFrame:
    """Load the latest pins version under ``pins_dir``, falling back to the ``release_pins`` table if there is none."""
    version_dir = get_latest_version(spark, pins_dir) if pins_dir else None
    return (
        read_pins(spark, version_dir)
        if version_dir
        else read_table(spark, data_dir, "release_pins")
    )


def upsert_release_pins(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Accept the releases in the landing zone and write the merged pins as a new version under ``out_dir``."""
    pins = load_current_pins(spark, data_dir, out_dir)
    merged = materialize(
        merge_pins(pins, build_manifest(spark, data_dir, pins, landing_dir))
    )
    with versioned_output(spark, out_dir, "pins") as folder:
        write_pins(merged, folder)
    return merged.select("file_name", "action").join(
        read_pins(spark, folder), "file_name"
    )
