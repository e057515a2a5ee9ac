"""Tests for public exports and the checks that block publication."""

from __future__ import annotations

import pytest

from granary.analysis.relations import RELATIONS, cross_country_fits
from granary.plans.dashboard import publish_answer_headlines, publish_dashboard_data
from granary.serving.audit import PublicationRefusedError, publication_audit
from granary.serving.blocks import update_dashboard_blocks
from granary.serving.indicators import packed_indicator_series
from granary.sources.tables import read_table
from granary.statements import statement
from tests.comparison import assert_same_rows, connect_duckdb
from tests.inputs import write_tables
from tests.outputs import read_csv_records, edition, read_json_records


def test_unlisted_block_or_field_aborts_entire_export(spark, tiny_dir, tmp_path):
    allowlist = read_table(spark, tiny_dir, "publish_allowlist").filter(
        "block != 'crops'"
    )
    restricted_allowlist = allowlist.selectExpr(
        "block",
        "array_except(allowed_fields, array('detail', 'is_ldc')) AS allowed_fields",
        "'is_' AS allowed_prefix",
    )
    result = publish_dashboard_data(
        spark, tiny_dir, str(tmp_path), allowlist=restricted_allowlist
    ).collect()
    assert {row.block for row in result if not row.allowed} == {"crops", "dq"}
    assert not any(row.published for row in result) and not any(tmp_path.iterdir())


def test_non_public_data_is_not_exported(spark, empty_dir, tiny_dir, tmp_path):
    allowlist = read_table(spark, tiny_dir, "publish_allowlist")
    result = publish_dashboard_data(
        spark, empty_dir, str(tmp_path), allowlist=allowlist, classification="internal"
    )
    assert result.filter("published OR NOT allowed").isEmpty() and not any(
        tmp_path.iterdir()
    )


def test_audit_exports_only_valid_payloads_without_duplicate_records(
    spark, awkward_dir, tmp_path
):
    publication_audit(spark, awkward_dir, str(tmp_path))
    assert [
        record["payload_id"]
        for record in read_json_records(edition(tmp_path) / "cleared_payloads")
    ] == [1, 1, 1]


def test_export_replaces_only_its_own_blocks_and_none_if_refused(spark, tmp_path):
    public_meta = '{"data_classification": "public"}'
    exports = {
        1: [("areas", '{"area": "unclassified"}')],
        2: [
            ("meta", public_meta),
            ("areas", '{"area": "A"}'),
            ("areas", '{"area": "B"}'),
            ("Areas ", '{ "x":\n1}'),
        ],
        3: [("meta", public_meta), ("areas", '{"area": "C", "salary": 1}')],
        4: [("meta", public_meta), ("areas", '{"area": "D"}')],
    }
    records = [
        (payload_id, *record)
        for payload_id, payload_records in exports.items()
        for record in payload_records
    ]
    drafts = [
        dict(zip(("payload_id", "block", "record_json"), row), record_id=n)
        for n, row in enumerate(records)
    ]
    allowlist = [
        {"block": "meta"},
        {"block": "Areas "},
        {"block": "areas", "allowed_fields": ["area"]},
    ]
    data_dir = write_tables(
        tmp_path, publication_drafts=drafts * 2, publish_allowlist=allowlist
    )
    assert_same_rows(
        update_dashboard_blocks(spark, data_dir, f"{tmp_path}/out")
        .filter("block != 'meta'")
        .collect(),
        [
            (1, "areas", 1, "refused", None, 0),
            (2, "areas", 2, "superseded", 2, 2),
            (2, "Areas ", 1, "live", 2, 1),
            (3, "areas", 1, "refused", 2, 2),
            (4, "areas", 1, "live", 4, 1),
        ],
    )
    published = spark.read.json(str(edition(tmp_path / "out/public") / "records"))
    assert_same_rows(
        published.select("payload_id", "block", "record_json").collect(),
        [records[4], *records[-2:]],
    )
    violations = read_json_records(edition(tmp_path / "out/refusals") / "violations")
    assert {record["payload_id"]: record["violation"] for record in violations} == {
        1: "not_public",
        3: "unlisted_field",
    }


def test_answers_block_is_audited_before_replacement(spark, tiny_dir, tmp_path):
    def publish(allowlist, **options):
        publish_answer_headlines(
            spark, tiny_dir, str(tmp_path), ["q01"], allowlist, **options
        )

    default_allowlist = read_table(spark, tiny_dir, "publish_allowlist")
    publish(default_allowlist)
    fields_expr = (
        "if(block = 'answers', array('question'), allowed_fields) AS allowed_fields"
    )
    refusal_cases = {
        "answers unlisted_block": (default_allowlist.filter("block != 'answers'"), {}),
        "answers unlisted_field findings": (
            default_allowlist.selectExpr("block", fields_expr, "allowed_prefix"),
            {},
        ),
        "meta not_public": (default_allowlist, {"classification": "internal"}),
    }
    for reason, (allowlist, options) in refusal_cases.items():
        with pytest.raises(PublicationRefusedError, match=reason):
            publish(allowlist, **options)
    assert [path.name for path in (tmp_path / "dashboard_answers").iterdir()] == [
        "edition-000001"
    ]


def test_chart_series_are_rounded_on_write_and_returned_unrounded(
    spark, tiny_dir, tmp_path
):
    unrounded = {
        row.area_code: row.agrifood_t_per_cap
        for row in packed_indicator_series(spark, tiny_dir, str(tmp_path)).collect()
    }
    written = {
        record["area_code"]: record["agrifood_t_per_cap"]
        for record in read_json_records(edition(tmp_path) / "indicator_series")
    }
    assert (
        written
        == {
            code: [value and round(value, 3) for value in values]
            for code, values in unrounded.items()
        }
        != unrounded
    )


def test_each_fitted_line_is_written_as_fifty_points(spark, sample_dir, tmp_path):
    cross_country_fits(spark, sample_dir, str(tmp_path))
    assert sorted(
        row["fit"] for row in read_csv_records(edition(tmp_path) / "fitted_lines")
    ) == sorted([*RELATIONS] * 50)
