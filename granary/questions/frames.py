"""Shared query helpers for selecting region-level and country-level rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from granary.warehouse import Warehouse


def select_region_rows(wh: Warehouse, df: DataFrame) -> DataFrame:
    """Return world and continent rows, with ``area_code, region`` first. The area filter is pushed down to the scan."""
    return wh.regions().join(df, "area_code")


def select_country_rows(wh: Warehouse, df: DataFrame) -> DataFrame:
    """Return country rows, with ``area_code, area, region`` as the first columns."""
    return wh.countries("area", "region").join(df, "area_code")
