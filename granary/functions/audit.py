"""Audit columns for log and history tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import lit, struct, to_json


def utc_timestamp(timestamp: datetime | None = None) -> Column:
    """Return ``timestamp`` (default: now) as a UTC ``timestamp_ntz`` literal, regardless of the session time zone."""
    utc_datetime = (timestamp or datetime.now(UTC)).astimezone(UTC)
    return lit(utc_datetime.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def counters_json(counters: Sequence[str]) -> Column:
    """Serialise the given counter columns as a JSON object."""
    return to_json(struct(*counters))
