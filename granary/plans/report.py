"""Analysis stage: write a report with one CSV table per question and a JSON index of the tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, explode, inline, lit

from granary.operators.sets import create_literal_df, union_all, upsert
from granary.questions.catalogue import Question, select_questions
from granary.sources.editions import get_latest_version, new_edition
from granary.sources.exports import read_csv, read_json, write_csv, write_json
from granary.warehouse import Warehouse
from granary.workspace import run_in_parallel, new_shared_path

INDEX_SCHEMA = (
    "question string, theme string, title string, location string, schema string, n_rows bigint, n_columns int, "
    "headlines map<string, double>, headline_subject string, "
    "findings array<struct<metric: string, subject: string, value: double>>"
)


@dataclass(frozen=True)
class Report:
    """A versioned report stored under ``root``.

    Each version contains the tables written by its run and an index of all answers. After a partial run, the index
    references older versions for the remaining answers, so they are not copied or modified and the update is atomic.
    """

    spark: SparkSession
    root: str

    def publish(
        self, wh: Warehouse, only: Iterable[str] | None = None, findings: bool = False
    ) -> None:
        """Publish answers to all or selected questions. A new answer fully replaces the old one, even if it is empty.

        Queries run in parallel and each scans only its own series, which is cheaper than building a shared extract.
        If ``findings`` is set, each answer's findings are stored in the index. Once a report has findings, every rerun
        refreshes them.
        """
        existing_index_df = self.index()
        findings = (
            findings or not existing_index_df.dropna(subset=["findings"]).isEmpty()
        )
        questions = select_questions(only)
        with new_edition(self.spark, self.root) as version_dir:
            jobs = (
                partial(self._write_answer, wh, version_dir, findings, *entry)
                for entry in questions.items()
            )
            new_entries_df = create_literal_df(
                self.spark, run_in_parallel(self.spark, jobs), INDEX_SCHEMA
            )
            merged_df = upsert(existing_index_df, new_entries_df, ["question"])
            write_json(
                merged_df.coalesce(1).sortWithinPartitions("question"),
                f"{version_dir}/index",
            )

    def _write_answer(
        self,
        wh: Warehouse,
        version_dir: str,
        findings: bool,
        key: str,
        question: Question,
    ) -> Row:
        """Write one answer table and return its index entry, computed by reading the output back."""
        path = f"{version_dir}/{key}_{question.name}"
        answer_df = write_csv(question.query.on(wh), path)
        n_rows, subject, *headline_values = question.summary(answer_df, wh).first()
        return Row(
            question=key,
            theme=question.theme,
            title=question.title,
            location=path.removeprefix(f"{self.root}/"),
            schema=answer_df.schema.toDDL(),
            n_rows=n_rows,
            n_columns=len(answer_df.columns),
            headlines=dict(zip(question.headlines, headline_values)),
            headline_subject=subject,
            findings=(
                sorted(question.findings(answer_df, wh).collect(), key=str)
                if findings
                else None
            ),
        )

    def index(self) -> DataFrame:
        """Return one ``INDEX_SCHEMA`` row per answer. Locations are relative to the report root."""
        version_dir = get_latest_version(self.spark, self.root)
        if version_dir is None:
            return create_literal_df(self.spark, [], INDEX_SCHEMA)
        return read_json(self.spark, f"{version_dir}/index", INDEX_SCHEMA)

    def _entries(self) -> dict[str, Row]:
        return {entry.question: entry for entry in self.index().collect()}

    def _table(self, entry: Row) -> DataFrame:
        return read_csv(self.spark, f"{self.root}/{entry.location}", entry.schema)

    def answer(self, key: str) -> DataFrame:
        """Read the published answer table for a question."""
        return self._table(self._entries()[key])

    def findings(self) -> DataFrame:
        """Return the stored findings as ``question, metric, subject, value``."""
        return self.index().select("question", inline("findings"))

    def headlines(self) -> DataFrame:
        """Return the stored headline metrics, with the same columns as the findings."""
        metrics_df = self.index().select(
            "question",
            "headline_subject",
            explode("headlines").alias("metric", "value"),
        )
        return metrics_df.selectExpr(
            "question", "metric", "headline_subject AS subject", "value"
        )

    def country_values(self, measures: Mapping[str, str]) -> DataFrame:
        """Return one measure per country-level question as ``question, area_code, year, value, edition``.

        ``edition`` is ``new`` for answers from the latest run and ``old`` for those carried over from earlier runs.
        """
        entries = self._entries()
        latest_version_dir = get_latest_version(self.spark, self.root)

        def read_measure(entry: Row) -> DataFrame:
            is_new = f"{self.root}/{entry.location}".startswith(
                f"{latest_version_dir}/"
            )
            return self._table(entry).select(
                lit(entry.question).alias("question"),
                "area_code",
                "year",
                col(measures[entry.question]).alias("value"),
                lit("new" if is_new else "old").alias("edition"),
            )

        return union_all(read_measure(entries[key]) for key in measures)


def answer_all_questions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    only: Iterable[str] | None = None,
) -> DataFrame:
    """Publish all answers, or upsert the selected ones into the report; return each table's row and column counts."""
    report = Report(spark, out_dir or new_shared_path(spark, "report"))
    report.publish(Warehouse.open(spark, data_dir), only)
    return report.index().select("question", "n_rows", "n_columns")
