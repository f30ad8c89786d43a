"""Forecast each series' next hourly mean.

A single linear model covers the whole fleet. It predicts the change from the last hourly mean using
other differences within the series, so it is unit-independent and applies to unseen series.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, when, zeroifnull

from gaugeline.functions.columns import all_not_null
from gaugeline.functions.measures import clamp, stable_stddev_pop
from gaugeline.functions.times import HOUR, bucket_start, to_micros, micros_between
from gaugeline.operators.cleaning import filter_finite_readings
from gaugeline.schemas import SERIES_KEY
from gaugeline.sources.folders import materialize

# The previous hour's exponentially weighted mean, its trimmed mean (min and max excluded) and the
# mean of the hour before it, each expressed as a difference from the previous hour's mean.
FEATURES = ("closing", "trimmed", "earlier")

_CLOSING_HALF_LIFE = timedelta(minutes=7)
# Training targets are clipped to this multiple of the series' recent spread.
_MAX_SURPRISE = 2.0


def build_forecast_features(readings: DataFrame) -> DataFrame:
    """Return the ``actual`` mean and lag features of series-hours with both preceding hours."""
    measure = col("measure").cast("double")
    count = F.count("*")
    recency_weight = F.pow(
        2.0,
        micros_between("hour_start", "timestamp_rx") / to_micros(_CLOSING_HALF_LIFE),
    )
    trimmed_mean = when(
        count > 2, (F.sum(measure) - F.min(measure) - F.max(measure)) / (count - 2)
    )
    hourly_stats = (
        filter_finite_readings(readings)
        .withColumn("hour_start", bucket_start("timestamp_rx", "hour"))
        .groupBy(*SERIES_KEY, "hour_start")
        .agg(
            avg(measure).alias("actual"),
            (F.sum(measure * recency_weight) / F.sum(recency_weight)).alias("closing"),
            coalesce(trimmed_mean, avg(measure)).alias("trimmed"),
            stable_stddev_pop(measure).alias("deviation"),
        )
    )

    def lag(name: str, offset: int = 1) -> Column:
        return F.lag(name, offset).over(
            Window.partitionBy(*SERIES_KEY).orderBy("hour_start")
        )

    previous_mean = lag("actual")
    lag2_diff = lag("actual", 2) - previous_mean
    is_consecutive = micros_between(
        lag("hour_start", 2), "hour_start"
    ) == 2 * to_micros(HOUR)
    examples = hourly_stats.select(
        *SERIES_KEY,
        "hour_start",
        "actual",
        when(is_consecutive, previous_mean).alias("previous"),
        (lag("closing") - previous_mean).alias("closing"),
        (lag("trimmed") - previous_mean).alias("trimmed"),
        lag2_diff.alias("earlier"),
        (lag("deviation") + F.abs(lag2_diff) / 2).alias("scale"),
    )
    return examples.filter(all_not_null("previous"))


def fit_forecaster(examples: DataFrame) -> list[float]:
    """Fit one weight per feature by ridge regression on examples scaled by their recent spread.

    A single aggregation builds the normal equations. With no examples all weights are zero, which
    gives a naive forecast of the last mean.
    """
    scale = col("scale")
    features = [col(name) / scale for name in FEATURES]
    target = clamp(
        (col("actual") - col("previous")) / scale, -_MAX_SURPRISE, _MAX_SURPRISE
    )
    product_sums = [
        zeroifnull(F.sum(left * right))
        for left in features
        for right in (*features, target)
    ]
    equations = np.reshape(
        examples.filter(scale > 0).agg(*product_sums).first()[:], (len(features), -1)
    )
    return np.linalg.solve(
        equations[:, :-1] + np.eye(len(features)), equations[:, -1]
    ).tolist()


def with_forecast(examples: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Add the model's ``forecast`` and drop the feature and scale columns."""
    predicted_change = sum(
        weight * col(name) for weight, name in zip(weights, FEATURES, strict=True)
    )
    return examples.withColumn("forecast", col("previous") + predicted_change).drop(
        *FEATURES, "scale"
    )


def backtest(readings: DataFrame, split_at: datetime) -> DataFrame:
    """Train on the hours that end by ``split_at``, and forecast those starting at or after it."""
    examples = materialize(build_forecast_features(readings))
    weights = fit_forecaster(examples.filter(col("hour_start") <= split_at - HOUR))
    return with_forecast(examples.filter(col("hour_start") >= split_at), weights)
