"""Column expressions composed of Spark built-ins. None of them raises on malformed input, even in ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value


def alias_columns(**expressions: Column) -> list[Column]:
    """Alias each expression with its keyword name, for use in ``select`` or ``agg``."""
    return [expression.alias(name) for name, expression in expressions.items()]
