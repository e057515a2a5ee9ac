"""Window expressions over annual time series."""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, last, when

from granary.functions import ColumnOrName, as_column
from granary.functions.numeric import percent, ratio, row_sum


class SeriesWindow:
    """Window functions over time series partitioned by ``keys``, each with at most one row per year.

    Window partition size is therefore bounded by the number of years, regardless of skew. Offsets count rows, not
    years, so a lag across a gap returns the last row before it. All expressions from one ``SeriesWindow`` share a
    single shuffle and sort.
    """

    def __init__(self, *keys: str) -> None:
        self._ordered = Window.partitionBy(*keys).orderBy("year")
        self._so_far = self._ordered.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        self._whole = self._ordered.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

    def overall(self, aggregate: Column) -> Column:
        """Evaluate an aggregate over the entire series, repeating the result on each row."""
        return aggregate.over(self._whole)

    def lag(self, value: ColumnOrName, offset: int = 1) -> Column:
        """Return the value ``offset`` rows earlier, without skipping nulls."""
        return F.lag(value, offset).over(self._ordered)

    def first(self, value: ColumnOrName) -> Column:
        """Return the value in the first row of the series."""
        return F.first(value).over(self._so_far)

    def carried(self, value: ColumnOrName) -> Column:
        """Forward-fill nulls with the most recent non-null value."""
        return last(value, ignorenulls=True).over(self._so_far)

    def rebased(
        self, value: ColumnOrName, base_year: int | Column, scale: float = 100
    ) -> Column:
        """Rebase the series so that its ``base_year`` value equals ``scale``; all null if that year is missing."""
        return ratio(
            value,
            self.overall(F.max(when(col("year") == base_year, as_column(value)))),
            scale,
        )

    def mean_since(self, value: ColumnOrName, first_year: int | Column) -> Column:
        """Return the series mean over the calendar years from ``first_year`` onwards."""
        return self.overall(avg(when(col("year") >= first_year, as_column(value))))

    def rolling_mean(
        self, value: ColumnOrName, window_size: int = 5, min_periods: int = 3
    ) -> Column:
        """Average the ``window_size`` rows ending at the current row; null with fewer than ``min_periods`` values."""
        trailing_window = self._ordered.rowsBetween(1 - window_size, Window.currentRow)
        return when(
            count(value).over(trailing_window) >= min_periods,
            avg(value).over(trailing_window),
        )

    def rolling_slope(
        self, value: ColumnOrName, window_size: int = 5, lag: int = 0
    ) -> Column:
        """Return the OLS slope per row over ``window_size`` rows ending ``lag`` rows back; null if any is missing."""
        weights = {
            lag + offset: (window_size - 1) / 2 - offset
            for offset in range(window_size)
        }
        sum_of_squares = sum(weight**2 for weight in weights.values())
        return (
            row_sum(
                self.lag(value, offset) * weight for offset, weight in weights.items()
            )
            / sum_of_squares
        )


def share_of_group(value: ColumnOrName, *keys: str) -> Column:
    """Return the value as a percentage of its group total. Intended for small groups of pre-aggregated rows."""
    return percent(value, F.sum(value).over(Window.partitionBy(*keys)))
