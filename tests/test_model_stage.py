"""Tests for the model stage's use of driver resources."""

from __future__ import annotations

import threading

import pytest

from granary.models.importance import shuffled_variants
from granary.sources.tables import write_table


def test_shuffled_variants_of_stored_table_are_not_broadcast(spark, tmp_path, capsys):
    stored_df = write_table(
        spark.range(200).selectExpr("id", "sin(id) AS a", "cos(id) AS b"),
        str(tmp_path),
        "rows",
    )
    variants_df = shuffled_variants(
        stored_df, 200, ["id"], ["a", "b"], repeats=15, seed=1
    )
    assert len(variants_df.collect()) == 200 * 15 * 2
    variants_df.explain()
    assert "Broadcast" not in capsys.readouterr().out
