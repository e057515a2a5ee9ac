"""Helper for building column expressions over the words or lines of a text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body``.

    Without this, an array expression indexed inside a lambda would be recomputed for every element.
    """
    return transform(array(value), lambda bound: body(bound))[0]
