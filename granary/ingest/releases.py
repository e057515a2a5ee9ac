"""Preview the changes in a partial release and upsert it into the stored facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    expr,
    isnull,
    lit,
    when,
)

from granary.functions import alias_columns
from granary.functions.numeric import revision_pct
from granary.functions.text import first_matching_label
from granary.ingest.normalize import deduplicate_facts, validate_staged_rows
from granary.operators.joins import broadcast_if_small
from granary.operators.sets import union_all, upsert
from granary.sources.buckets import BucketedTable
from granary.sources.tables import FACT_KEY, FACT_ORDER, SCHEMAS, read_table
from granary.workspace import materialize, new_shared_path

_SCOPE_COLUMNS = ["domain", "area_code"]


class ReleaseScope:
    """The (domain, area) pairs covered by a set of incoming facts.

    A release or micro-batch is usually much smaller than the warehouse. Filtering the stored facts to its scope
    first makes a join on the fact key scale with the incoming data rather than the whole warehouse.
    """

    def __init__(self, facts: DataFrame) -> None:
        scope_keys = materialize(facts.select(*_SCOPE_COLUMNS).distinct())
        summary = scope_keys.agg(
            count("*"), collect_set("domain"), F.min("area_code"), F.max("area_code")
        )
        key_count, self._domains, *self._area_range = summary.first()
        self._reporters = broadcast_if_small(scope_keys, key_count)

    def inside(self, stored: DataFrame) -> DataFrame:
        """Return the stored facts in scope. The domain and area range filters let the scan skip most other rows."""
        candidates = stored.filter(
            col("domain").isin(self._domains)
            & col("area_code").between(*self._area_range)
        )
        return candidates.join(self._reporters, _SCOPE_COLUMNS, "left_semi")

    def outside(self, stored: DataFrame) -> DataFrame:
        """Return the stored facts that are out of scope."""
        return stored.join(self._reporters, _SCOPE_COLUMNS, "left_anti")


def compare_release(stored: DataFrame, release: DataFrame) -> DataFrame:
    """Return the keys that a release adds, withdraws, revises or reflags.

    Only (domain, area) pairs present in the release are compared, so facts outside them are never marked withdrawn.
    """

    def select_with_prefix(facts: DataFrame, prefix: str) -> DataFrame:
        return facts.selectExpr(
            *FACT_KEY,
            f"value AS {prefix}_value",
            f"coalesce(flag, '') AS {prefix}_flag",
        )

    new = materialize(select_with_prefix(release, "new"))
    old = ReleaseScope(new).inside(select_with_prefix(stored, "old"))
    change_conditions = {
        "added": isnull("old_value"),
        "withdrawn": isnull("new_value"),
        "revised": expr("old_value != new_value"),
        "reflagged": expr("old_flag != new_flag"),
    }
    return (
        old.join(new, FACT_KEY, "full")
        .select(
            *FACT_KEY,
            first_matching_label(change_conditions).alias("change"),
            "old_value",
            "new_value",
        )
        .dropna(subset=["change"])
        .withColumn("change_pct", revision_pct("old_value", "new_value"))
    )


def release_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the changes the staged release would make to the warehouse, for review before it is accepted."""
    release = deduplicate_facts(validate_staged_rows(spark, data_dir), ["row_id"])
    return compare_release(read_table(spark, data_dir, "observation"), release)


def load_staged_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, deduplicate and materialize the staged release's facts."""
    return materialize(
        deduplicate_facts(validate_staged_rows(spark, data_dir), ["row_id"]).drop(
            "row_id"
        )
    )


def get_fact_table(spark: SparkSession, root: str) -> BucketedTable:
    """Return the fact table under ``root``, partitioned by domain and area bucket."""
    return BucketedTable(
        spark,
        root,
        "observation",
        SCHEMAS["observation"],
        FACT_ORDER,
        group_by="domain",
    )


def get_or_create_fact_table(initial_facts: DataFrame, root: str) -> BucketedTable:
    """Return the fact table under ``root``, creating it from ``initial_facts`` if it does not exist."""
    fact_table = get_fact_table(initial_facts.sparkSession, root)
    if not fact_table.exists:
        fact_table.write(initial_facts)
    return fact_table


def upsert_facts(stored: DataFrame, release: DataFrame) -> DataFrame:
    """Return the stored facts with a release upserted by key. Facts outside the release's scope are not shuffled."""
    scope = ReleaseScope(release)
    return upsert(scope.inside(stored), release, FACT_KEY).unionByName(
        scope.outside(stored)
    )


def merge_release(
    facts: BucketedTable, release: DataFrame, **extra_tables: DataFrame
) -> None:
    """Upsert a release by key, reading and rewriting only the buckets for its domains and areas.

    The buckets and any ``extra_tables`` are committed atomically as one version, so an interrupted merge has no
    visible effect. The merge is idempotent: applying the same release again produces the same facts.
    """
    stored = facts.read(facts.parts_of(release))
    facts.write(
        upsert_facts(stored, release), stored.unionByName(release), **extra_tables
    )


def _compute_merge_metrics(
    stored: DataFrame, release: DataFrame, merged: DataFrame
) -> DataFrame:
    """Compute merge metrics per domain and area. Keys are unique, so three counts give the overlap without a join."""
    sources = {"stored": stored, "release": release, "merged": merged}
    rows = union_all(
        df.select(*FACT_KEY, "value", lit(name).alias("source"))
        for name, df in sources.items()
    )
    is_merged = col("source") == "merged"
    counts = rows.groupBy(*_SCOPE_COLUMNS).agg(
        *(count_if(col("source") == name).alias(f"n_{name}") for name in sources),
        *alias_columns(
            abs_value_sum=F.sum(when(is_merged, F.abs("value"))),
            last_year=F.max(when(is_merged, col("year"))),
        ),
    )
    return counts.selectExpr(
        *_SCOPE_COLUMNS,
        "n_merged AS n_facts",
        "n_merged - n_stored AS n_inserted",
        "n_stored + n_release - n_merged AS n_replaced",
        "n_merged - n_release AS n_kept",
        "abs_value_sum",
        "last_year",
    )


def upsert_release_facts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the staged release into a copy of the warehouse's facts under ``out_dir``, keeping unmatched facts."""
    fact_table = get_or_create_fact_table(
        read_table(spark, data_dir, "observation"),
        out_dir or new_shared_path(spark, "facts"),
    )
    previous_facts = fact_table.read()
    release = load_staged_release(spark, data_dir)
    merge_release(fact_table, release)
    metrics = materialize(
        _compute_merge_metrics(previous_facts, release, fact_table.read())
    )
    fact_table.retire()
    return metrics
