"""Tests for summing a NumPy statistic over all rows of a DataFrame."""

from __future__ import annotations

import numpy as np
import pytest

from granary.operators.arrays import sum_over_batches


@pytest.mark.parametrize(("size", "collected"), [(10, 12), (1_000_000, 1)])
def test_large_partial_sums_are_reduced_on_executors(
    spark, monkeypatch, size, collected
):
    df = spark.range(120, numPartitions=12)
    arrow_tables = []
    to_arrow = type(df).toArrow
    monkeypatch.setattr(
        type(df),
        "toArrow",
        lambda self: arrow_tables.append(to_arrow(self)) or arrow_tables[-1],
    )
    total = sum_over_batches(df, lambda batch: np.arange(size) * len(batch), (size,))
    assert np.array_equal(total, np.arange(size) * 120) and list(
        map(len, arrow_tables)
    ) == [collected]


@pytest.mark.parametrize(("tasks", "collected"), [(4, 4), (12, 1), (40, 1)])
def test_collected_histogram_count_stays_bounded_as_tasks_increase(
    spark, monkeypatch, tasks, collected
):
    df = spark.range(120, numPartitions=tasks)
    arrow_tables = []
    size = 300_000
    to_arrow = type(df).toArrow
    monkeypatch.setattr(
        type(df),
        "toArrow",
        lambda self: arrow_tables.append(to_arrow(self)) or arrow_tables[-1],
    )
    total = sum_over_batches(df, lambda batch: np.arange(size) * len(batch), (size,))
    assert np.array_equal(total, np.arange(size) * 120) and list(
        map(len, arrow_tables)
    ) == [collected]
