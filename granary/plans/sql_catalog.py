"""Register a stored warehouse in the Spark SQL catalog, as session-scoped or permanent views."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import NumericType, StructType

from granary.ingest.load import load_warehouse
from granary.operators.sets import create_literal_df
from granary.quality.checks import CHECK_COLUMNS
from granary.quality.gate import read_latest_checks, quality_gate
from granary.sources import filesystem
from granary.sources.buckets import choose_bucket_count
from granary.sources.catalog import ExternalTableSpec
from granary.sources.editions import get_latest_version, new_edition
from granary.sources.tables import (
    SCHEMAS,
    has_table,
    read_table,
    table_path,
    write_bucketed_facts,
    write_tables,
)
from granary.warehouse import Warehouse
from granary.warehouse.views import VIEW_DEFINITIONS, register_views
from granary.workspace import run_in_parallel, new_shared_path

STORED_TABLES = (
    "observation",
    "dim_area",
    "dim_item",
    "dim_element",
    "dim_flag",
    "dim_domain",
)
CATALOG_SCRIPT_NAME = "catalog.sql"
_END_OF_STATEMENT = ";\n\n"
_PROFILE_SCHEMA = (
    "name string, column_name string, n_rows bigint, n_values bigint, min_value double, max_value double, "
    "first_year int, last_year int"
)


def register_catalog(
    spark: SparkSession, warehouse_dir: str, quality_dir: str | None = None
) -> None:
    """Register a warehouse's tables, subject views and latest check results (``dq_check``) as temporary views."""
    for name in _list_existing_tables(spark, warehouse_dir):
        read_table(spark, warehouse_dir, name).createOrReplaceTempView(name)
    if quality_dir:
        read_latest_checks(spark, quality_dir).createOrReplaceTempView("dq_check")
    register_views(Warehouse.open(spark, warehouse_dir))


def publish_catalog(
    spark: SparkSession,
    warehouse_dir: str,
    root: str,
    quality_dir: str | None = None,
    database: str | None = None,
) -> dict[str, str]:
    """Publish the ``register_catalog`` names as permanent views in ``database`` or the current database.

    Each stored table gets its own external table, and the public names are permanent views over those. Publishing
    another warehouse therefore drops nothing, takes effect even in open sessions, and never mixes two warehouses
    within a view. If an existing table has one of the names, it is left unchanged and the job fails.

    The DDL is also saved as a SQL script under ``root``. Returns each name's kind, ``table`` or ``view``.
    """
    paths = {
        name: table_path(warehouse_dir, name)
        for name in _list_existing_tables(spark, warehouse_dir)
    }
    table_specs = {
        name: ExternalTableSpec.of(spark, path, SCHEMAS[name])
        for name, path in paths.items()
    }
    external_names = {name: spec.name for name, spec in table_specs.items()}
    table_queries = {
        name: _build_select_sql(StructType.fromDDL(SCHEMAS[name]).names, external_name)
        for name, external_name in external_names.items()
    }
    if quality_dir:
        history_spec = ExternalTableSpec.of(
            spark, table_path(quality_dir, "check_history"), SCHEMAS["check_history"]
        )
        latest_checks_query = f"{_build_select_sql(CHECK_COLUMNS, history_spec.name)} WHERE run_at = (SELECT max(run_at) FROM {history_spec.name})"
        table_specs["dq_check"], table_queries["dq_check"] = (
            history_spec,
            latest_checks_query,
        )
    view_queries = {
        name: definition.format_map(external_names)
        for name, definition in VIEW_DEFINITIONS.items()
    }

    target_database = _quote_identifier(database or spark.catalog.currentDatabase())
    statements = [
        *dict.fromkeys(
            statement for spec in table_specs.values() for statement in spec.statements
        ),
        f"CREATE DATABASE IF NOT EXISTS {target_database}",
        *(
            f"CREATE OR REPLACE VIEW {target_database}.{name} AS {query}"
            for name, query in (table_queries | view_queries).items()
        ),
    ]
    with new_edition(spark, root) as version_dir:
        for statement in statements:
            spark.sql(statement)
        filesystem.write_text(
            spark,
            f"{version_dir}/{CATALOG_SCRIPT_NAME}",
            _END_OF_STATEMENT.join([*statements, ""]),
        )
    for name in table_queries | view_queries:
        # A temporary view from an earlier warehouse would shadow the published view in this session.
        spark.catalog.dropTempView(name)
    return dict.fromkeys(table_queries, "table") | dict.fromkeys(view_queries, "view")


def restore_catalog(spark: SparkSession, root: str) -> None:
    """Replay the latest ``publish_catalog`` script in an application that does not share the publisher's metastore."""
    version_dir = get_latest_version(spark, root)
    if version_dir is None:
        raise FileNotFoundError(f"No catalog has been published in {root}.")
    for statement in filter(
        None,
        filesystem.read_text(spark, f"{version_dir}/{CATALOG_SCRIPT_NAME}").split(
            _END_OF_STATEMENT
        ),
    ):
        spark.sql(statement)


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's row count, non-null count, numeric min/max and first/last non-null year in one scan."""
    year_expr = "year" if "year" in df.columns else "int(NULL)"
    profile_exprs = []
    for field in df.schema:
        numeric_expr = f"double({field.name if isinstance(field.dataType, NumericType) else 'NULL'})"
        non_null_year_expr = f"if({field.name} IS NULL, NULL, {year_expr})"
        profile_exprs.append(
            f"struct('{field.name}' AS column_name, count(*) AS n_rows, count({field.name}) AS n_values, "
            f"min({numeric_expr}) AS min_value, max({numeric_expr}) AS max_value, "
            f"min({non_null_year_expr}) AS first_year, max({non_null_year_expr}) AS last_year)"
        )
    return df.selectExpr(f"array({', '.join(profile_exprs)}) AS profiles").selectExpr(
        "inline(profiles)"
    )


def warehouse_sql_catalog(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Load, check and publish a new warehouse, even if checks fail; return each relation's row count and columns."""
    root = out_dir or new_shared_path(spark, "catalog")
    load_warehouse(spark, data_dir, f"{root}/warehouse")
    warehouse_dir = get_latest_version(spark, f"{root}/warehouse")
    quality_gate(spark, warehouse_dir, f"{root}/quality")
    relation_kinds = publish_catalog(
        spark, warehouse_dir, f"{root}/catalog", f"{root}/quality", database
    )
    relation_dfs = list(
        map(_create_fresh_session(spark, database).table, relation_kinds)
    )
    row_counts = run_in_parallel(spark, (df.count for df in relation_dfs))
    rows = zip(
        relation_kinds,
        relation_kinds.values(),
        row_counts,
        (df.columns for df in relation_dfs),
    )
    return create_literal_df(
        spark,
        rows,
        "name string, kind string, n_rows bigint, column_names array<string>",
    )


def reopen_warehouse(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Write and publish the warehouse from ``data_dir``, and return column profiles for its tables and views.

    Profiling runs in a fresh session that resolves relations by name only, as a downstream SQL user would.
    """
    wh = Warehouse.open(spark, data_dir)
    root = out_dir or new_shared_path(spark, "catalog")
    with new_edition(spark, f"{root}/warehouse") as version_dir:
        write_facts = partial(
            write_bucketed_facts,
            wh.observation,
            version_dir,
            choose_bucket_count(wh.observation.count()),
        )
        write_dimensions = partial(
            write_tables, spark, version_dir, dim_area=wh.dim_area, dim_item=wh.dim_item
        )
        run_in_parallel(spark, [write_facts, write_dimensions])
    relation_kinds = publish_catalog(
        spark, version_dir, f"{root}/catalog", database=database
    )
    fresh_session = _create_fresh_session(spark, database)

    def collect_profile(name: str) -> list[Row]:
        return profile_columns(fresh_session.table(name)).collect()

    profiles = run_in_parallel(
        spark, (partial(collect_profile, name) for name in relation_kinds)
    )
    return create_literal_df(
        spark,
        ((name, *row) for name, rows in zip(relation_kinds, profiles) for row in rows),
        _PROFILE_SCHEMA,
    )


def _create_fresh_session(spark: SparkSession, database: str | None) -> SparkSession:
    session = spark.newSession()
    session.sql(f"USE {_quote_identifier(database or spark.catalog.currentDatabase())}")
    return session


def _list_existing_tables(spark: SparkSession, warehouse_dir: str) -> list[str]:
    return [name for name in STORED_TABLES if has_table(spark, warehouse_dir, name)]


def _build_select_sql(columns: Iterable[str], table: str) -> str:
    return f"SELECT {', '.join(columns)} FROM {table}"


def _quote_identifier(name: str) -> str:
    return "`{}`".format(name.replace("`", "``"))
