"""Tests for report publishing, partial reruns and findings."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import col

from granary.plans.dashboard import publish_answer_headlines
from granary.plans.report import Report, answer_all_questions
from granary.questions.catalogue import QUESTIONS, question_findings
from granary.statements import statement
from granary.warehouse import Warehouse
from tests.comparison import assert_matches_sql, assert_same_rows, connect_duckdb
from tests.inputs import write_tables
from tests.outputs import edition, read_json_records


def test_published_answer_tables_match_reference_sql(spark, awkward_dir, tmp_path):
    sizes = {
        row.question: row
        for row in answer_all_questions(spark, awkward_dir, str(tmp_path)).collect()
    }
    assert list(sizes) == [f"q{number:02d}" for number in range(1, 36)]
    for key, question in QUESTIONS.items():
        answer = Report(spark, str(tmp_path)).answer(key)
        assert_matches_sql(answer, question.name, awkward_dir)
        assert (
            (sizes[key].n_rows, sizes[key].n_columns)
            == (answer.count(), len(answer.columns))
            > (1, 0)
        )
    assert all(
        entry["theme"] and entry["headlines"]
        for entry in read_json_records(edition(tmp_path) / "index")
    )
    featured = [key for key, question in QUESTIONS.items() if question.featured]
    headlines = (
        Report(spark, str(tmp_path)).headlines().filter(col("question").isin(featured))
    )
    assert_matches_sql(headlines, "publish_answer_headlines", awkward_dir)


def test_partial_rerun_overwrites_only_selected_answers(spark, sample_dir, tmp_path):
    wh = Warehouse.open(spark, sample_dir)
    report = Report(spark, str(tmp_path))
    report.publish(wh, ["q02", "q11"])
    original_mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.glob("*/q11_*/*")
    }
    report.publish(
        wh.with_facts(wh.observation.filter("domain != 'QCL'")), ["q02", "q14"]
    )

    assert report.answer("q02").isEmpty()
    assert original_mtimes == {
        path: path.stat().st_mtime_ns for path in tmp_path.glob("*/q11_*/*")
    }
    values = report.country_values(
        {"q02": "production_mt", "q11": "pou_pct", "q14": "cereal_import_dep_pct"}
    )
    assert dict(values.select("question", "edition").collect()) == {
        "q11": "old",
        "q14": "new",
    }
    with pytest.raises(ValueError, match="q99"):
        report.publish(wh, ["q99"])


@pytest.fixture(scope="module")
def findings(spark, sample_dir):
    rows = question_findings(spark, sample_dir).collect()
    by_key = {row[:3]: row.value for row in rows}
    assert len(by_key) == len(rows)
    return by_key


@pytest.fixture(scope="module")
def answer(sample_dir):
    with connect_duckdb(sample_dir) as connection:
        yield lambda key: connection.sql(statement(QUESTIONS[key].name)).df()


def test_every_question_has_findings(findings):
    assert {question for question, _, _ in findings} == QUESTIONS.keys()
    assert np.isfinite(list(findings.values())).all()


def test_series_findings_match_reference(findings, answer):
    production = answer("q01").set_index("year").production_mt.dropna().sort_index()
    multiple = production.iloc[-1] / production.iloc[0]
    years = production.index[-1] - production.index[0]
    assert findings["q01", "production_mt_multiple", "World"] == pytest.approx(multiple)
    assert findings["q01", "production_mt_annual_growth_pct", "World"] == pytest.approx(
        100 * (multiple ** (1 / years) - 1)
    )
    temp_change = answer("q21").pivot(
        index="year", columns="region", values="temp_change_c"
    )
    assert (
        findings["q21", "temp_change_c_peak_year", "World"]
        == temp_change.World.idxmax()
    )
    nitrogen = (
        answer("q16")
        .pivot(index="year", columns="region", values="n_kg_per_ha")
        .iloc[-1]
        .drop("World")
    )
    assert findings["q16", "n_kg_per_ha_highest_1", nitrogen.idxmax()] == nitrogen.max()
    assert findings["q16", "asia_to_africa", "all"] == pytest.approx(
        nitrogen.Asia / nitrogen.Africa
    )


def test_country_findings_match_reference(findings, answer):
    growth = answer("q30").sort_values("gap_pp")
    third_lowest = growth.iloc[2]
    assert findings[
        "q30", "gap_pp_lowest_3", f"{third_lowest.area} [{third_lowest.area_code}]"
    ] == pytest.approx(third_lowest.gap_pp)
    assert findings["q30", "lagging", "Africa"] == len(
        growth.query("gap_pp < 0 and region == 'Africa'")
    )
    assert findings["q31", "score_median", "Asia"] == pytest.approx(
        answer("q31").query("region == 'Asia'").score.median()
    )
    hunger = answer("q11").query("gdp_cap_ppp > 0 and pou_pct > 0")
    assert findings["q11", "r", "income_hunger"] == pytest.approx(
        np.log(hunger.gdp_cap_ppp).corr(np.log(hunger.pou_pct))
    )
    assert findings["q11", "median_value", "income_low"] == pytest.approx(
        hunger.query("gdp_cap_ppp < 3000").pou_pct.median()
    )


def test_report_and_dashboard_contain_latest_findings_and_headlines(
    spark, sample_dir, findings, tmp_path
):
    headlines = publish_answer_headlines(spark, sample_dir, str(tmp_path))
    assert_matches_sql(headlines, "publish_answer_headlines", sample_dir)
    report = Report(spark, f"{tmp_path}/report")
    assert_same_rows(
        report.findings().collect(), ((*key, value) for key, value in findings.items())
    )

    def read_exported_answers():
        return {
            row["question"]: row
            for row in read_json_records(
                edition(tmp_path / "dashboard_answers") / "answers"
            )
        }

    before = read_exported_answers()
    publish_answer_headlines(
        spark, write_tables(tmp_path / "empty"), str(tmp_path), only=["q02"]
    )
    after = read_exported_answers()
    updated_answer = after.pop("q02")
    assert before.pop("q02")["findings"] and before == after
    assert (updated_answer["findings"], updated_answer["headlines"]) == (
        [],
        {"top_share_pct": None},
    )
    answer_all_questions(spark, sample_dir, report.root, only=["q02"])
    assert report.findings().count() == len(findings)
