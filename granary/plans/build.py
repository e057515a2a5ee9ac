"""End-to-end build pipeline, from landed archives to published data.

Stages exchange data through their directories under ``out_dir``. Each stage run is logged with a cache key (its
*basis*): a fingerprint of its input files, the versions of the upstream outputs it reads, and its settings. A rerun
reuses every stage whose last run finished with the current cache key, so an interrupted build resumes where it stopped
and a change reruns only the affected stages.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from granary.ingest.load import write_warehouse
from granary.ingest.manifest import build_manifest, read_manifest, write_manifest
from granary.ingest.pins import merge_pins, verify_pins, load_current_pins, write_pins
from granary.operators.sets import create_literal_df
from granary.plans.dashboard import publish_dashboard_data
from granary.plans.report import Report
from granary.plans.stage_log import STARTED, StageOutcome, StageLog
from granary.plans.training import FITTED, MODEL_SETTINGS, ModelSettings, train_models
from granary.quality.gate import CheckSummary, quality_gate
from granary.sources.editions import get_latest_version, new_edition
from granary.sources.filesystem import fingerprint_files
from granary.sources.landing import read_downloads, read_geography
from granary.sources.tables import read_table, table_path
from granary.warehouse import Warehouse
from granary.warehouse.views import register_views
from granary.workspace import new_shared_path

log = logging.getLogger(__name__)

STAGES = ("extract", "load", "quality", "analysis", "ml", "dashboard")
_GATED_STAGES = STAGES[STAGES.index("quality") + 1 :]

# Dependencies included in each stage's cache key: input tables and upstream stage outputs.
_STAGE_INPUTS = {
    "extract": ("landed_archives", "catalogue_docs", "release_pins"),
    "load": ("landed_archives", "catalogue_docs", "domain_specs", "geo_lookup"),
    "dashboard": ("publish_allowlist",),
}
_UPSTREAM_OUTPUTS = {
    "quality": ("warehouse",),
    "analysis": ("warehouse",),
    "ml": ("warehouse",),
    "dashboard": ("warehouse", "report", "models"),
}


@dataclass(frozen=True)
class BuildPipeline:
    """Pipeline that reads inputs from ``data_dir`` and writes outputs to ``out_dir``.

    ``landing_dir`` and ``geography_csv`` override the archive and geography tables with plain files.
    """

    spark: SparkSession
    data_dir: str
    out_dir: str
    accept_new_releases: bool = False
    landing_dir: str | None = None
    geography_csv: str | None = None
    models: ModelSettings = MODEL_SETTINGS

    def run(self, stages: Iterable[str] = STAGES, resume: bool = True) -> DataFrame:
        """Run the requested stages in pipeline order and return ``stage_no, stage, status, n`` for each.

        Stages after the quality gate are ``skipped`` unless the current warehouse has passed it, in this run or an
        earlier one. An unvalidated warehouse is validated first, even if the quality stage was not requested. An
        unreviewed release raises ``PinMismatchError``. ``resume=False`` reruns completed stages.
        """
        requested_stages = set(stages)
        if unknown := requested_stages - set(STAGES):
            raise ValueError(f"Unknown stages: {', '.join(sorted(unknown))}")
        numbered_stages = [
            (number, stage)
            for number, stage in enumerate(STAGES, start=1)
            if stage in requested_stages
        ]
        rows = [
            (number, stage, *self._outcome(stage, resume))
            for number, stage in numbered_stages
        ]
        return create_literal_df(
            self.spark, rows, "stage_no int, stage string, status string, n bigint"
        )

    def latest(self, output: str) -> str:
        """Return the directory of the latest version of an output, such as ``warehouse`` or ``dashboard``."""
        version_dir = get_latest_version(self.spark, self._root(output))
        if version_dir is None:
            raise FileNotFoundError(
                f"There is no {output} in {self.out_dir} yet. Run the stage that writes it."
            )
        return version_dir

    def _root(self, output: str) -> str:
        return f"{self.out_dir}/{output}"

    def _outcome(self, stage: str, resume: bool) -> StageOutcome:
        if (
            stage in _GATED_STAGES
            and self._outcome("quality", resume=True).status != "done"
        ):
            log.warning(
                "Stage %s skipped: the warehouse has not passed its quality checks",
                stage,
            )
            return StageOutcome("skipped")
        cache_key = self._basis(stage)
        if resume and (previous_outcome := self._log.outcome(stage, cache_key)) not in (
            None,
            STARTED,
        ):
            log.info("Stage %s reused from an earlier run", stage)
            return previous_outcome

        runners = dict(
            zip(
                STAGES,
                (
                    self._extract,
                    self._load,
                    self._check,
                    self._analyse,
                    self._train,
                    self._publish,
                ),
            )
        )
        self._log.record(stage, cache_key, STARTED)
        start_time = time.monotonic()
        outcome = runners[stage]()
        elapsed_seconds = time.monotonic() - start_time
        self._log.record(stage, cache_key, outcome, elapsed_seconds)
        log.info("Stage %s %s after %.1f s", stage, outcome.status, elapsed_seconds)
        return outcome

    @cached_property
    def _log(self) -> StageLog:
        return StageLog(self.spark, self.out_dir)

    def _status(self, stage: str) -> str | None:
        outcome = self._log.outcome(stage, self._basis(stage))
        return outcome.status if outcome else None

    def _basis(self, stage: str) -> str:
        versions = (
            get_latest_version(self.spark, self._root(output))
            for output in _UPSTREAM_OUTPUTS.get(stage, ())
        )
        key_parts = [
            version_dir.removeprefix(f"{self.out_dir}/")
            for version_dir in versions
            if version_dir
        ]
        overrides = {
            "landed_archives": self.landing_dir,
            "geo_lookup": self.geography_csv,
        }
        if paths := [
            overrides.get(name) or table_path(self.data_dir, name)
            for name in _STAGE_INPUTS.get(stage, ())
        ]:
            key_parts.append(fingerprint_files(self.spark, paths))
        if stage == "ml":
            key_parts.append(repr(self.models))
        return " ".join(key_parts)

    def _warehouse(self) -> Warehouse:
        return Warehouse.open(self.spark, self.latest("warehouse"))

    def _audit(self) -> tuple[DataFrame, DataFrame]:
        pins_df = load_current_pins(self.spark, self.data_dir, self._root("pins"))
        return pins_df, build_manifest(
            self.spark, self.data_dir, pins_df, self.landing_dir
        )

    def _extract(self) -> StageOutcome:
        pins_df, manifest_df = self._audit()
        # Write the manifest before verifying pins, because it is needed to review a changed release.
        with new_edition(self.spark, self._root("manifest")) as version_dir:
            write_manifest(manifest_df, version_dir)
        if not self.accept_new_releases:
            verify_pins(manifest_df)
        with new_edition(self.spark, self._root("pins")) as version_dir:
            write_pins(merge_pins(pins_df, manifest_df), version_dir)
        return StageOutcome("done", manifest_df.filter("file_status = 'sound'").count())

    def _load(self) -> StageOutcome:
        if self._status("extract") == "done":
            manifest_df = read_manifest(self.spark, self.latest("manifest"))
        else:
            _, manifest_df = self._audit()
            if not self.accept_new_releases:
                verify_pins(manifest_df)
        downloads_df = read_downloads(self.spark, self.data_dir, self.landing_dir)
        specs_df = read_table(self.spark, self.data_dir, "domain_specs")
        geography_df = read_geography(self.spark, self.data_dir, self.geography_csv)
        with new_edition(self.spark, self._root("warehouse")) as version_dir:
            domains_df = write_warehouse(
                downloads_df, manifest_df, specs_df, geography_df, version_dir
            )
        register_views(self._warehouse())
        return StageOutcome(
            "done", domains_df.selectExpr("coalesce(sum(rows_loaded), 0)").first()[0]
        )

    def _check(self) -> StageOutcome:
        summary = CheckSummary.of(
            quality_gate(self.spark, self.latest("warehouse"), self._root("quality"))
        )
        log.info(
            "Of %d checks, %d failed and %d warned",
            summary.checks,
            summary.failed,
            summary.warned,
        )
        return StageOutcome("done" if summary.passed else "failed", summary.checks)

    def _analyse(self) -> StageOutcome:
        wh = self._warehouse()
        report = Report(self.spark, self._root("report"))
        report.publish(wh, findings=True)
        return StageOutcome("done", report.index().count())

    def _train(self) -> StageOutcome:
        with new_edition(self.spark, self._root("models")) as version_dir:
            panel_df = train_models(
                self._warehouse(),
                version_dir,
                self.models,
                self._root(f"models/{FITTED}"),
            )
        return StageOutcome("done", panel_df.count())

    def _publish(self) -> StageOutcome:
        blocks_df = publish_dashboard_data(
            self.spark,
            self.latest("warehouse"),
            self._root("dashboard"),
            quality_dir=self._root("quality"),
            report_dir=(
                self._root("report") if self._status("analysis") == "done" else None
            ),
            models_dir=self._root("models") if self._status("ml") == "done" else None,
            allowlist=read_table(self.spark, self.data_dir, "publish_allowlist"),
        )
        panel_row = blocks_df.filter("block = 'panel'").first()
        return StageOutcome(
            "done" if panel_row.published else "failed", panel_row.n_records
        )


def full_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    accept_new_releases: bool = True,
) -> DataFrame:
    """Run all stages on the current landing zone, accepting new releases by default, and return each stage's outcome.

    In stage order, ``n`` counts valid downloads, loaded facts, checks, report answers, feature rows and indicator rows.
    """
    return BuildPipeline(
        spark, data_dir, out_dir or new_shared_path(spark, "build"), accept_new_releases
    ).run()
