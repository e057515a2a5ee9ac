"""Test the pipeline end to end on a corpus with one synthetic case per stage."""

from __future__ import annotations

import corpus_pipeline
from granary.operators.sets import create_literal_df
from granary.sources.tables import write_tables
from tests.inputs import read_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, prose, reworded


def write_data_dir(spark, data_dir, rows):
    write_tables(
        spark,
        str(data_dir),
        documents=make_documents_df(spark, rows),
        labels=create_literal_df(
            spark,
            [(1, 1, 0), (None, None, None)],
            "doc_id bigint, quality int, toxic int",
        ),
        benchmark=create_literal_df(
            spark, [(1, prose(50, 20))], "item_id bigint, text string"
        ),
    )
    return str(data_dir)


def test_each_stage_processes_output_of_previous_stage(spark, tmp_path):
    words = reworded(prose(4, 120), 0).split()
    rows = [
        (0, f"Shared footer\nyou idiot {prose(0, 20)}"),
        (1, f"{prose(1)}\nShared footer"),
        (2, f"{prose(2)}\nshared FOOTER!"),
        (3, prose(1)),
        (4, prose(4, 120)),
        (
            5,
            "\n".join(
                " ".join(words[start : start + 10]) for start in range(0, 120, 10)
            ),
        ),
        (6, f"{prose(6)} {prose(50, 12)}"),
        *EDGE_CASE_ROWS,
    ]
    tokens_df = corpus_pipeline.run(
        spark, write_data_dir(spark, tmp_path / "in", rows), f"{tmp_path}/out"
    )
    stage_outputs = {
        name: read_rows(f"{tmp_path}/out", name) for name, _ in corpus_pipeline.STAGES
    }

    ids_by_stage = [
        sorted(row["doc_id"] for row in stage_rows if row["doc_id"] in range(7))
        for stage_rows in stage_outputs.values()
    ]
    assert ids_by_stage == [
        [1, 2, 3, 4, 5, 6],
        [1, 2, 4, 5, 6],
        [1, 2, 4, 6],
        [1, 2, 4],
        [1, 2, 4],
    ]
    assert all(
        list(stage_rows[0]) == make_documents_df(spark, []).columns
        for stage_rows in list(stage_outputs.values())[:-1]
    )
    deduped_row = next(row for row in stage_outputs["line_dedup"] if row["doc_id"] == 2)
    assert (deduped_row["text"], deduped_row["n_chars"]) == (prose(2), len(prose(2)))
    edge_case_ids = sorted(
        row.doc_id or 0
        for row in tokens_df.filter("doc_id > 9000 OR doc_id IS NULL").collect()
    )
    assert (
        edge_case_ids == [0, 9001, 9004, 9005, 9006, 9007, 9008, 9009, 9009]
        and tokens_df.filter("NOT round_trip").isEmpty()
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, [])).isEmpty()


def test_tokenize_preserves_columns_that_collide_with_intermediate_names(spark):
    docs = create_literal_df(
        spark,
        [("a", "mine", "too", 7)] * 2,
        "text string, decoded string, row string, n_tokens int",
    )
    tokens_df = corpus_pipeline.tokenize(spark, docs, "").drop("token_ids")
    expected = {"decoded": "mine", "row": "too", "n_tokens": 1, "round_trip": True}
    assert [row.asDict() for row in tokens_df.collect()] == [expected] * 2
