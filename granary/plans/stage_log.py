"""Stage status log used to resume a build."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.functions import max_by, struct

from granary.functions.audit import utc_timestamp
from granary.operators.sets import create_literal_df
from granary.sources import filesystem
from granary.sources.tables import SCHEMAS, read_table, table_path


class StageOutcome(NamedTuple):
    """A stage's status and the size of its main output."""

    status: str
    n: int | None = None


STARTED = StageOutcome("started")


class StageLog:
    """An append-only table with one row per stage start or end event. It is read once, on initialization."""

    def __init__(self, spark: SparkSession, log_dir: str) -> None:
        self._spark, self._folder = spark, log_dir
        filesystem.make_directory(spark, table_path(log_dir, "stage_log"))
        entries_by_stage = read_table(spark, log_dir, "stage_log").groupBy("stage")
        latest_entries = entries_by_stage.agg(
            max_by(struct("basis", "status", "n"), "logged_at")
        ).collect()
        self._last = {
            stage: (input_fingerprint, StageOutcome(*outcome))
            for stage, (input_fingerprint, *outcome) in latest_entries
        }

    def record(
        self,
        stage: str,
        input_fingerprint: str,
        outcome: StageOutcome,
        seconds: float | None = None,
    ) -> None:
        """Append a log entry. ``input_fingerprint`` identifies the stage's inputs."""
        entry_df = create_literal_df(
            self._spark,
            [(stage, input_fingerprint, *outcome, seconds)],
            SCHEMAS["stage_log"],
        )
        entry_df.withColumn("logged_at", utc_timestamp()).write.parquet(
            table_path(self._folder, "stage_log"), mode="append"
        )
        self._last[stage] = input_fingerprint, outcome

    def outcome(self, stage: str, input_fingerprint: str) -> StageOutcome | None:
        """Return the outcome of the stage's latest run if it used the same inputs, otherwise ``None``.

        Earlier runs are ignored because their output may have been superseded.
        """
        last_fingerprint, outcome = self._last.get(stage, (None, None))
        return outcome if last_fingerprint == input_fingerprint else None
