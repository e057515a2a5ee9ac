"""Connected components by iterative graph contraction, using only joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, min_by, when, xxhash64

from granary.llm.staging import MaterializeFn, skew_safe_join


def connected_components(edges: DataFrame, store: MaterializeFn) -> DataFrame:
    """Return the ``id`` and ``component`` of every node in a materialized edge list (``id``, ``other``).

    Each iteration maps a node to whichever of itself and its neighbours has the smallest hash, then relabels the edges.
    Ordering by hash rather than id makes even a long chain of consecutive ids shrink by a steady fraction per
    iteration. Once no edges remain, the mappings are composed in reverse. A component is labelled with a member's id.
    """
    mappings = []
    edges = edges.select("id", "other")
    while not mappings or not edges.isEmpty():
        mappings.append(store(_select_contraction_targets(edges)))
        edges = store(_contract_edges(edges, mappings[-1]))
    components = mappings.pop().withColumnRenamed("target", "component")
    for mapping in reversed(mappings):
        joined = skew_safe_join(
            mapping, components.withColumnRenamed("id", "target"), "target", "left"
        )
        components = store(
            joined.select("id", coalesce("component", "target").alias("component"))
        )
    return components


def _select_contraction_targets(edges: DataFrame) -> DataFrame:
    lower_hash_node = when(xxhash64("id") < xxhash64("other"), col("id")).otherwise(
        col("other")
    )
    candidates = edges.select(
        lower_hash_node.alias("target"), explode(array("id", "other")).alias("id")
    )
    return candidates.groupBy("id").agg(
        min_by("target", xxhash64("target")).alias("target")
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    source_mapped = skew_safe_join(edges, mapping, "id").selectExpr(
        "other AS id", "target AS other"
    )
    contracted = skew_safe_join(source_mapped, mapping, "id").filter("target <> other")
    return contracted.selectExpr(
        "greatest(target, other) AS id", "least(target, other) AS other"
    ).distinct()
