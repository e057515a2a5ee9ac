"""Quality gate between loading and analysis: run the checks, record their history and report pass or fail."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from granary.functions.audit import utc_timestamp
from granary.quality.checks import CHECK_COLUMNS, run_checks
from granary.sources.tables import read_table, table_path
from granary.warehouse import Warehouse
from granary.workspace import new_shared_path


@dataclass(frozen=True)
class CheckSummary:
    """The number of checks, warnings and failures in one run."""

    checks: int
    warned: int
    failed: int

    @property
    def passed(self) -> bool:
        """Whether downstream stages may run. Warnings do not block them."""
        return self.failed == 0

    @classmethod
    def of(cls, results_df: DataFrame) -> CheckSummary:
        """Count a run's results by status."""
        return cls(
            *results_df.selectExpr(
                "count(*)", "count_if(status = 'warn')", "count_if(status = 'fail')"
            ).first()
        )


def record_checks(
    results_df: DataFrame, quality_dir: str, run_at: datetime | None = None
) -> None:
    """Append a run to the history in ``quality_dir``. Its few rows are written as one file, so the append is atomic."""
    timestamped_df = results_df.select(
        utc_timestamp(run_at).alias("run_at"), *CHECK_COLUMNS
    )
    timestamped_df.repartition(1).write.parquet(
        table_path(quality_dir, "check_history"), mode="append"
    )


def read_latest_checks(spark: SparkSession, quality_dir: str) -> DataFrame:
    """Return the results of the most recent run from the history in ``quality_dir``."""
    history_df = read_table(spark, quality_dir, "check_history")
    return history_df.filter(
        col("run_at") == history_df.agg(F.max("run_at")).scalar()
    ).select(*CHECK_COLUMNS)


def quality_gate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_at: datetime | None = None,
) -> DataFrame:
    """Check a warehouse, append the results to the history in ``out_dir`` and return them, even if checks fail.

    Pass the results to ``CheckSummary.of`` to determine whether the warehouse may be used.
    """
    quality_dir = out_dir or new_shared_path(spark, "quality")
    results_df = run_checks(
        Warehouse.open(spark, data_dir), read_table(spark, data_dir, "domain_specs")
    )
    record_checks(results_df, quality_dir, run_at)
    return read_latest_checks(spark, quality_dir)
