"""The fact and dimension tables of the star schema, and the accessors shared by all analyses."""

from __future__ import annotations

import inspect
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import cache, cached_property, partial
from typing import Any, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from granary.operators.reshape import pivot_measures
from granary.sources import filesystem
from granary.sources.catalog import is_clustered
from granary.sources.tables import read_table
from granary.warehouse.areas import is_country, is_region
from granary.warehouse.measures import (
    CROP,
    FORMULAS,
    Measure,
    build_measures_predicate,
    resolve_base_measures,
)

TABLES = ("observation", "dim_area", "dim_item")
# Holds up to about two million facts, which take roughly 200 MB of task memory once pivoted.
FILE_BYTES_PER_PIVOT = 8 << 20


class Warehouse:
    """A long-format fact table with its area and item dimensions. Tables are loaded lazily.

    Labels are joined after aggregation. The area dimension grows with the data, so joins to it have no broadcast hint
    and Spark broadcasts it only while it is small enough.
    """

    def __init__(self, spark: SparkSession, table: Callable[[str], DataFrame]) -> None:
        """``table`` loads each of the ``TABLES`` by name, as ``spark.table`` does for catalog tables."""
        self.spark, self.table = spark, cache(table)

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str) -> Warehouse:
        """Open the warehouse stored in a data directory."""
        return cls(spark, partial(read_table, spark, data_dir))

    def with_facts(self, observation: DataFrame) -> Warehouse:
        """Return a warehouse with the given fact table and the same dimensions."""
        return Warehouse(
            self.spark,
            lambda name: observation if name == "observation" else self.table(name),
        )

    @property
    def observation(self) -> DataFrame:
        """The fact table, with one row per domain, area, item, element and year."""
        return self.table("observation")

    @property
    def dim_area(self) -> DataFrame:
        """The area dimension, with one row per country, former state or aggregate."""
        return self.table("dim_area")

    @property
    def dim_item(self) -> DataFrame:
        """The item dimension, with one row per domain and item."""
        return self.table("dim_item")

    def countries(self, *columns: str) -> DataFrame:
        """Return ``area_code`` and the given dimension columns for every country."""
        return self.dim_area.filter(is_country()).select("area_code", *columns)

    def regions(self) -> DataFrame:
        """Return ``area_code`` for the world and continents, with the area name aliased as ``region``."""
        return self.dim_area.filter(is_region()).selectExpr(
            "area_code", "area AS region"
        )

    def items(self, domain: str) -> DataFrame:
        """Return ``item_code`` and the ``item`` label for a domain. Item codes are only unique within a domain."""
        return self.dim_item.filter(col("domain") == domain).select("item_code", "item")

    def facts(
        self, domain: str, items: Sequence[str] = (), elements: Sequence[int] = ()
    ) -> DataFrame:
        """Return a domain's facts in long format, optionally filtered by item and element."""
        facts = self.observation.filter(
            Measure(domain, tuple(items), tuple(elements)).condition
        )
        return facts.select("area_code", "item_code", "element_code", "year", "value")

    def measures(self, *names: str, required: Sequence[str] = ()) -> DataFrame:
        """Return one row per area and year, with a column for each measure in ``required`` and ``names``.

        A row is kept if all required measures are non-null or, when none are required, if any measure has an underlying
        fact. This takes one filtered scan and one shuffle for any number of domains, rather than joining subject views.
        """
        columns = dict.fromkeys((*required, *names))
        base_measures = resolve_base_measures(columns)
        return (
            self._pivot(["area_code", "year"], base_measures)
            .withColumns(
                {
                    name: expr(f"{name} * {m.scale}")
                    for name, m in base_measures.items()
                    if m.scale != 1
                }
            )
            .selectExpr(
                "area_code",
                "year",
                *(f"{FORMULAS.get(name, name)} AS {name}" for name in columns),
            )
            .dropna(subset=list(required))
        )

    def crops(self, *items: str) -> DataFrame:
        """Return harvested area, yield and production per area, item and year. Defaults to all items."""
        crop_measures = {
            name: replace(measure, items=items) for name, measure in CROP.items()
        }
        return self._pivot(["area_code", "item_code", "year"], crop_measures)

    @cached_property
    def _is_clustered(self) -> bool:
        return is_clustered(self.observation)

    @cached_property
    def _pivot_tasks(self) -> int:
        """The pivot's partition count. Spark sizes tasks by compressed input, which is far smaller than pivoted rows."""
        return math.ceil(
            filesystem.estimate_total_bytes(self.spark, self.observation.inputFiles())
            / FILE_BYTES_PER_PIVOT
        )

    def _pivot(self, keys: Sequence[str], measures: Mapping[str, Measure]) -> DataFrame:
        facts = self.observation.filter(build_measures_predicate(measures.values()))
        if not self._is_clustered:
            # Repartition first: each file holds a few measures for many areas, so a map-side partial aggregation would
            # keep a full wide row in task memory for every area and year in the file.
            is_large = self._pivot_tasks > self.spark.sparkContext.defaultParallelism
            facts = (
                facts.repartition(self._pivot_tasks, "area_code")
                if is_large
                else facts.repartition("area_code")
            )
        return pivot_measures(
            facts, keys, {name: measure.condition for name, measure in measures.items()}
        )


class WarehouseQuery(Protocol):
    """A query that runs against a data directory, or against an existing ``Warehouse`` via ``on``."""

    on: Callable[..., DataFrame]

    def __call__(
        self, spark: SparkSession, data_dir: str, **options: Any
    ) -> DataFrame: ...


def warehouse_query(query: Callable[..., DataFrame]) -> WarehouseQuery:
    """Make ``query(warehouse, **options)`` callable as ``query(spark, data_dir, **options)``, like every other job.

    The undecorated function is exposed as ``query.on`` so that queries can be composed.
    """

    def wrapper(
        spark: SparkSession, data_dir: str, *args: Any, **options: Any
    ) -> DataFrame:
        return query(Warehouse.open(spark, data_dir), *args, **options)

    for attribute in ("__module__", "__name__", "__qualname__", "__doc__"):
        setattr(wrapper, attribute, getattr(query, attribute))
    wrapper_params, query_params = (
        list(inspect.signature(func).parameters.values()) for func in (wrapper, query)
    )
    wrapper.__signature__ = inspect.signature(query).replace(
        parameters=[*wrapper_params[:2], *query_params[1:]]
    )
    wrapper.on = query
    return wrapper
