"""Derive each series' normal operating range from its readings by sigma clipping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least, lit, sqrt

from gaugeline.operators.cleaning import filter_finite_readings
from gaugeline.operators.partitioning import join_lookup
from gaugeline.schemas import SERIES_KEY, column_names
from gaugeline.sources.folders import materialize

_RANGE_SCHEMA = (
    "reading_count BIGINT, kept_count BIGINT, rounds INT, mean_measure DOUBLE, deviation DOUBLE, "
    "low_measure FLOAT, high_measure FLOAT"
)
# If nine of ten values are equal, the tenth lies at exactly 3 sigma. Rounding must not clip it.
_TIE_MARGIN = 1 + 1e-9


def sigma_clipped_ranges(readings: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Return each series' range and statistics after iteratively removing all outliers.

    An outlier is more than ``sigmas`` standard deviations from the mean of the remaining values.
    The inliers always form an interval, so each iteration aggregates the distinct measures of the
    series that have not converged and tightens their bounds.
    """
    series_key = list(SERIES_KEY)
    sigma_threshold = sigmas * _TIE_MARGIN
    histograms = materialize(
        filter_finite_readings(readings).groupBy(*series_key, "measure").count()
    )
    measure = col("measure").cast("double")
    count = col("count")
    unconverged = histograms.groupBy(series_key).agg(
        F.sum(count).alias("reading_count"),
        lit(0).alias("rounds"),
        F.min(measure).alias("floor"),
        F.max(measure).alias("ceiling"),
    )
    state_columns = unconverged.columns
    converged = None
    while True:
        inliers = join_lookup(histograms, unconverged, series_key).filter(
            "measure BETWEEN floor AND ceiling"
        )
        means = inliers.groupBy(series_key).agg(
            (F.sum(measure * count) / F.sum(count)).alias("mean_measure")
        )
        variance = F.sum(count * (measure - col("mean_measure")) ** 2) / F.sum(count)
        stats = (
            join_lookup(inliers, means, series_key)
            .groupBy(*state_columns, "mean_measure")
            .agg(
                F.sum(count).alias("kept_count"),
                sqrt(variance).alias("deviation"),
                F.min("measure").alias("low_measure"),
                F.max("measure").alias("high_measure"),
            )
        )
        margin = sigma_threshold * col("deviation")
        stats = stats.withColumns(
            {
                "floor": greatest("floor", col("mean_measure") - margin),
                "ceiling": least("ceiling", col("mean_measure") + margin),
            }
        )
        stats = materialize(
            stats if converged is None else stats.unionByName(converged)
        )
        is_converged = expr("low_measure >= floor AND high_measure <= ceiling")
        converged = stats.filter(is_converged)
        next_state = stats.withColumn("rounds", col("rounds") + 1)
        unconverged = next_state.filter(~is_converged).select(state_columns)
        if unconverged.isEmpty():
            return converged.select(*series_key, *column_names(_RANGE_SCHEMA))
