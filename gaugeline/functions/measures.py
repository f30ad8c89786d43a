"""Numeric checks for measures, and summary statistics that merge without averaging averages."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import count, covar_pop, isnan, stddev_pop, try_divide, when

from gaugeline.functions.columns import ColumnOrName, as_column

# Partial aggregates of measures. Merging summaries of disjoint sets summarizes their union.
SUMS_SCHEMA = "reading_count BIGINT, ordinary_sum DOUBLE, outsized_sum DOUBLE"
SUMMARY_SCHEMA = f"maximum_measure FLOAT, minimum_measure FLOAT, {SUMS_SCHEMA}"

# Faulty sensors report values such as +/-3.4e38. Normal measures added to those are lost to
# rounding, depending on row order, so values of at least this magnitude are summed separately.
_LARGE_VALUE_THRESHOLD = 2.0**32


def is_finite(col: ColumnOrName) -> Column:
    """Check that the value is neither NaN nor infinite. Returns null for null input."""
    return F.abs(col) < float("inf")


def nan_as_null(col: ColumnOrName) -> Column:
    """Replace NaN with null, preserving the data type."""
    return when(~isnan(col), as_column(col))


def summary_aggs(measure: ColumnOrName = "measure") -> list[Column]:
    """Return aggregate expressions that compute the :data:`SUMMARY_SCHEMA` columns."""
    measure = as_column(measure)
    measure_double = measure.cast("double")
    is_below_threshold = F.abs(measure_double) < _LARGE_VALUE_THRESHOLD
    return [
        F.max(measure).alias("maximum_measure"),
        F.min(measure).alias("minimum_measure"),
        count(measure).alias("reading_count"),
        F.sum(when(is_below_threshold, measure_double).otherwise(0.0)).alias(
            "ordinary_sum"
        ),
        F.sum(when(is_below_threshold, 0.0).otherwise(measure_double)).alias(
            "outsized_sum"
        ),
    ]


def merge_summary_aggs() -> list[Column]:
    """Return aggregate expressions that merge multiple summaries into one."""
    return [
        F.max("maximum_measure").alias("maximum_measure"),
        F.min("minimum_measure").alias("minimum_measure"),
        *(
            F.sum(name).alias(name)
            for name in ("reading_count", "ordinary_sum", "outsized_sum")
        ),
    ]


def summary_mean(decimals: int | None = None) -> Column:
    """Compute a summary's mean, rounding half away from zero if ``decimals`` is given."""
    mean = (F.col("ordinary_sum") + F.col("outsized_sum")) / F.col("reading_count")
    return mean if decimals is None else F.round(mean, decimals)


def window_mean(window: WindowSpec) -> Column:
    """Compute the mean over a window of summaries, weighted by reading count."""
    total = F.sum("ordinary_sum").over(window) + F.sum("outsized_sum").over(window)
    return total / F.sum("reading_count").over(window)


def stable_stddev_pop(col: ColumnOrName) -> Column:
    """Compute a group's population standard deviation, returning exactly zero if it is constant.

    Spark's ``stddev_pop`` can introduce rounding error when merging partial aggregates.
    """
    return when(F.min(col) == F.max(col), 0.0).otherwise(stddev_pop(col))


def safe_corr(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Compute a group's Pearson correlation, returning null if either column is constant."""
    stddev_product = stable_stddev_pop(left) * stable_stddev_pop(right)
    return clamp(try_divide(covar_pop(left, right), stddev_product), -1.0, 1.0)


def clamp(col: Column, low: float, high: float) -> Column:
    """Clamp values to ``[low, high]``, preserving nulls."""
    return when(col < low, low).when(col > high, high).otherwise(col)
