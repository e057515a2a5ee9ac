"""Tests for validating releases and loading them into the warehouse per domain, against hand-computed results."""

from __future__ import annotations

import pytest

from granary.ingest.acceptance import IncrementalWarehouse, accept_checked_release
from granary.sources import filesystem
from granary.warehouse import Warehouse
from granary.warehouse.views import production_view
from tests.comparison import assert_same_rows
from tests.inputs import (
    area,
    make_fact,
    make_item,
    make_domain_spec,
    make_staged_row,
    write_tables,
)

UNDERNOURISHMENT_SERIES = {
    "domain": "FS",
    "item_code": "210041",
    "element_code": "6121",
}
RELEASE = [
    make_staged_row(1, value="60", area="Renamed", item="Renamed"),
    make_staged_row(
        2,
        area_code="3",
        m49_code="8",
        area="Beland",
        item_code="56",
        item="Maize",
        value="-4",
    ),
    make_staged_row(
        3,
        area_code="4",
        m49_code="8",
        area="Celand",
        value="12",
        **UNDERNOURISHMENT_SERIES,
    ),
    make_staged_row(4, value="101", **UNDERNOURISHMENT_SERIES),
]


def write_release_inputs(data_dir, records):
    return write_tables(
        data_dir,
        staged_rows=records,
        domain_specs=[
            make_domain_spec("QCL"),
            make_domain_spec("FS"),
            make_domain_spec("OA"),
            make_domain_spec("RL"),
        ],
        observation=[
            make_fact("QCL/15/5510", 2, 2019, 5.0),
            make_fact("QCL/15/5510", 2, 2020, 6.0),
            make_fact("FS/210041/6121", 4, 2019, 150.0),
            make_fact("OA/3010/511", 2, 2020, 7.0),
        ],
        dim_area=[area(2, "Aland", "Asia")],
        dim_item=[
            make_item("QCL", "15"),
            make_item("FS", "210041"),
            make_item("RL", "6601"),
        ],
        geo_lookup=[{"line_no": 1, "m49_code": "008", "region": "Europe"}],
    )


def collect_warehouse_tables(spark, root):
    warehouse = IncrementalWarehouse(spark, root).open()
    return [
        sorted(warehouse.table(name).collect())
        for name in ("observation", "dim_area", "dim_item", "quarantine")
    ]


def test_quarantines_failing_domain_until_corrected_and_publishes_others(
    spark, tmp_path
):
    data_dir = write_release_inputs(tmp_path / "first", RELEASE)
    root = f"{tmp_path}/out"
    expected = [
        ("QCL", "accepted", 2, 0, 3, 69.0, 2, 2, 0),
        ("FS", "held", 2, 1, 1, 150.0, 1, 0, 1),
        ("OA", "absent", 0, 0, 1, 7.0, 0, 1, 1),
        ("RL", "absent", 0, 0, 0, 0.0, 1, 0, 0),
    ]
    assert_same_rows(accept_checked_release(spark, data_dir, root).collect(), expected)
    warehouse = IncrementalWarehouse(spark, root).open()
    published_tables = collect_warehouse_tables(spark, root)
    assert_same_rows(
        production_view.on(warehouse)
        .filter("year = 2020")
        .select("area", "region", "item", "production_t")
        .collect(),
        [("Aland", "Asia", "QCL item 15", 60.0), ("Beland", "Europe", "Maize", -4.0)],
    )
    quarantined = dict(
        warehouse.table("quarantine").select("value", "failed_check").collect()
    )
    assert quarantined == {12.0: None, 101.0: "prevalence_in_0_100"}
    first_edition = tmp_path / "out/edition-000001"
    assert not list(first_edition.glob("*/domain=QCL/*")) and not list(
        first_edition.glob("dim_*")
    )

    assert_same_rows(accept_checked_release(spark, data_dir, root).collect(), expected)
    accept_checked_release(
        spark, write_release_inputs(tmp_path / "without", RELEASE[:1]), root
    )
    assert collect_warehouse_tables(spark, root) == published_tables

    corrected_df = accept_checked_release(
        spark, write_release_inputs(tmp_path / "corrected", RELEASE[2:3]), root
    )
    assert tuple(corrected_df.filter("domain = 'FS'").first()) == (
        "FS",
        "accepted",
        1,
        0,
        2,
        162.0,
        1,
        1,
        0,
    )
    assert collect_warehouse_tables(spark, root)[-1] == []


def test_interruption_before_commit_leaves_previous_warehouse_intact(
    spark, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    data_dir = write_release_inputs(tmp_path, RELEASE)
    root = f"{tmp_path}/out"
    IncrementalWarehouse(spark, root).start_from(Warehouse.open(spark, data_dir))
    tables_before = collect_warehouse_tables(spark, root)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(filesystem, "touch", raise_interrupted)
        accept_checked_release(spark, data_dir, root)
    assert collect_warehouse_tables(spark, root) == tables_before
    assert (
        accept_checked_release(spark, data_dir, root)
        .filter("domain = 'QCL'")
        .first()
        .n_facts
        == 3
    )
