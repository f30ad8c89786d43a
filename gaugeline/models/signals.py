"""Standardise signals from different sensors to a common scale."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile, percentile_approx, try_divide, when

from gaugeline.functions.measures import clamp
from gaugeline.functions.times import slot_index
from gaugeline.operators.machines import QUARTER_HOUR

# The interdecile range of a normal distribution, in standard deviations.
_INTERDECILE_RANGE_SIGMAS = 2.563
_MAX_Z_SCORE = 4.0


def compute_quarter_hour_z_scores(
    readings: DataFrame, keys: Sequence[str], min_relative_range: float = 0.0
) -> DataFrame:
    """Compute a robust z-score ``z`` for each series and quarter hour (``slot``).

    Medians and deciles keep spikes and faults from distorting the scale. ``z`` is null for a series
    whose interdecile range is at most ``min_relative_range`` times the magnitude of its median.
    """
    slot_medians = readings.groupBy(
        *keys, slot_index("timestamp_rx", QUARTER_HOUR).alias("slot")
    ).agg(percentile_approx(col("measure").cast("double"), 0.5).alias("level"))
    deciles = percentile("level", [0.1, 0.5, 0.9]).over(Window.partitionBy(*keys))
    p10, median, p90 = (col("deciles")[index] for index in range(3))
    z = try_divide(col("level") - median, (p90 - p10) / _INTERDECILE_RANGE_SIGMAS)
    z = when(
        p90 - p10 > min_relative_range * F.abs(median),
        clamp(z, -_MAX_Z_SCORE, _MAX_Z_SCORE),
    )
    return slot_medians.withColumn("deciles", deciles).select(
        *keys, "slot", z.alias("z")
    )
