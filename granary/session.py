"""SparkSession setup for the CLI and tests. Library functions work with any session."""

from __future__ import annotations

import atexit
import shutil
import tempfile
from collections.abc import Mapping

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_COMMON_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A build runs several hundred distinct stages; with the default cache size of 100, many would be recompiled.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording the Python call site of every column expression costs more than planning the wide panels.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session using the master set by ``spark-submit``."""
    return (
        SparkSession.builder.appName("granary")
        .config(map={**_COMMON_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def local_session(
    num_cores: int, driver_memory: str = "8g", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a local-mode session tuned to split even files of a few megabytes across all ``num_cores`` cores."""
    local_settings = {
        "spark.master": f"local[{num_cores}]",
        "spark.driver.memory": driver_memory,
        "spark.sql.shuffle.partitions": str(num_cores),
        "spark.sql.files.openCostInBytes": "512k",
    }
    return start_session({**local_settings, **(settings or {})})


def create_local_checkpoint_dir(master: str) -> str:
    """Create a fallback checkpoint directory, deleted on exit. Raise ``RuntimeError`` if ``master`` is not local."""
    if master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    checkpoint_dir = tempfile.mkdtemp(prefix="granary-")
    atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    return checkpoint_dir
