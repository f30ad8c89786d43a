"""Estimate each edge node's clock offset and drift rate.

The model is a linear regression with Huber loss. A delayed delivery looks like a clock that is far
behind, and Huber loss gives such an outlier no more influence than a moderate error.
"""

from datetime import timedelta
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    ceil,
    col,
    count,
    greatest,
    least,
    lit,
    pmod,
    struct,
    try_divide,
    xxhash64,
    zeroifnull,
)

from gaugeline.functions.times import DAY, HOUR, to_micros, micros_between
from gaugeline.operators.partitioning import join_lookup
from gaugeline.operators.topics import with_node
from gaugeline.schemas import NODE_KEY
from gaugeline.sources.folders import materialize

# The loss is quadratic for residuals up to this many milliseconds and linear beyond that.
HUBER_DELTA_MS = 500.0

_FIT_COLUMNS = ("offset_ms", "drift_ms_per_day", "mean_loss")
# A node's fit has converged once an iteration's relative loss improvement is at most this.
_TOLERANCE = 1e-7
# Tolerance for the initial fits. In-task iterations are cheap and save distributed ones.
_START_TOLERANCE = 1e-12
# Step sizes that the line search evaluates in a single aggregation.
_LINE_SEARCH_STEPS = (0, 1, 2, *(4**power for power in range(1, 10)))


def clock_drift(
    readings: DataFrame, max_error: timedelta = HOUR, max_task_rows: int = 500_000
) -> DataFrame:
    """Return each node's clock offset at its first reading, drift per day and mean fit loss.

    Each node's readings are hash-partitioned into groups of about ``max_task_rows``. The average
    of the per-partition fits is the initial estimate, which is then refined on all its readings.

    Args:
        readings: Input readings; only the topic and the two timestamps are used.
        max_error: Readings whose timestamps differ by more than this are excluded.
        max_task_rows: Approximate number of readings a task may hold in memory.
    """
    node_key = list(NODE_KEY)
    clock_error = micros_between("timestamp_rx", "timestamp")
    valid_readings = with_node(
        readings.filter(F.abs(clock_error) <= to_micros(max_error))
    )
    node_stats = materialize(
        valid_readings.groupBy(node_key)
        .agg(
            count("*").alias("reading_count"),
            F.min("timestamp_rx").alias("first_rx"),
            F.max("timestamp_rx").alias("last_rx"),
        )
        .filter("first_rx < last_rx")
        .drop("last_rx")
    )
    x = micros_between("first_rx", "timestamp_rx") / to_micros(DAY)
    y = clock_error / 1000
    samples = materialize(
        join_lookup(valid_readings, node_stats, node_key).select(
            *node_key, "reading_count", x.alias("x"), y.alias("y")
        )
    )
    partition_id = pmod(xxhash64("x", "y"), ceil(col("reading_count") / max_task_rows))
    initial_fits = (
        _fit_partitions(samples, partition_id)
        .groupBy(node_key)
        .agg(*(avg(name).alias(name) for name in _FIT_COLUMNS))
    )
    return node_stats.join(_refine_fits(samples, initial_fits), node_key)


def _fit_partitions(samples: DataFrame, partition_id: Column) -> DataFrame:
    def fit_partition(table: pa.Table) -> pa.Table:
        fit = dict(
            zip(
                _FIT_COLUMNS,
                _fit_huber_line(
                    *(table[name].to_numpy() for name in ("x", "y", "count"))
                ),
            )
        )
        return pa.Table.from_pylist(
            [{name: table[name][0].as_py() for name in NODE_KEY} | fit]
        )

    schema = ", ".join(
        [
            *(f"{name} STRING" for name in NODE_KEY),
            *(f"{name} DOUBLE" for name in _FIT_COLUMNS),
        ]
    )
    partitions = (
        samples.groupBy(*NODE_KEY, "x", "y", partition_id.alias("part"))
        .count()
        .groupBy(*NODE_KEY, "part")
    )
    return partitions.applyInArrow(fit_partition, schema)


def _fit_huber_line(
    x: np.ndarray, y: np.ndarray, counts: np.ndarray
) -> tuple[float, float, float]:
    """Fit a line by iteratively reweighted least squares (IRLS), accelerated by a line search."""

    def huber_loss(coeffs: np.ndarray) -> float:
        abs_error = np.abs(y - coeffs[0] - coeffs[1] * x)
        clipped_error = np.minimum(abs_error, HUBER_DELTA_MS)
        return float(
            np.average(clipped_error * (abs_error - clipped_error / 2), weights=counts)
        )

    def line_search(
        coeffs: np.ndarray, best_loss: float, step: np.ndarray
    ) -> tuple[np.ndarray, float]:
        while (trial_loss := huber_loss(coeffs + step)) < best_loss:
            coeffs = coeffs + step
            best_loss = trial_loss
            step = 2 * step
        return coeffs, best_loss

    coeffs = prev_coeffs = np.array([np.median(y), 0.0])
    best_loss = huber_loss(coeffs)
    while True:
        residual = y - coeffs[0] - coeffs[1] * x
        weight = counts * HUBER_DELTA_MS / np.maximum(np.abs(residual), HUBER_DELTA_MS)
        mean_x = np.average(x, weights=weight)
        weighted_dx = weight * (x - mean_x)
        slope_step = (
            (weighted_dx * residual).sum() / (weighted_dx * (x - mean_x)).sum()
            if np.ptp(x)
            else 0.0
        )
        step = np.array(
            [np.average(residual, weights=weight) - slope_step * mean_x, slope_step]
        )
        # A second search along the combined direction of the last two steps reduces oscillation.
        new_coeffs, new_loss = line_search(coeffs, best_loss, step)
        new_coeffs, new_loss = line_search(
            new_coeffs, new_loss, new_coeffs - prev_coeffs
        )
        if best_loss - new_loss <= _START_TOLERANCE * max(best_loss, 1.0):
            return *new_coeffs.tolist(), new_loss
        prev_coeffs, coeffs, best_loss = coeffs, new_coeffs, new_loss


def _refine_fits(samples: DataFrame, fits: DataFrame) -> DataFrame:
    """Run distributed IRLS, with one aggregation for each step's direction and one for its size."""
    node_key = list(NODE_KEY)
    residual = col("y") - col("offset_ms") - col("drift_ms_per_day") * col("x")
    weight = HUBER_DELTA_MS / greatest(F.abs(residual), lit(HUBER_DELTA_MS))
    # Centre x on the node's mean to avoid catastrophic cancellation in the variance.
    x = col("x") - col("middle")
    mean_x, mean_xx, mean_r, mean_xr = (
        F.sum(weight * term) / F.sum(weight)
        for term in (x, x * x, residual, x * residual)
    )
    slope_step = zeroifnull(
        try_divide(mean_xr - mean_x * mean_r, mean_xx - mean_x * mean_x)
    )
    intercept_step = mean_r - slope_step * (mean_x + col("middle"))

    def evaluate_step(step_size: int) -> Column:
        offset = col("offset_ms") + step_size * col("shift")
        drift = col("drift_ms_per_day") + step_size * col("slope")
        abs_error = F.abs(col("y") - offset - drift * col("x"))
        clipped_error = least(abs_error, lit(HUBER_DELTA_MS))
        loss = avg(clipped_error * (abs_error - clipped_error / 2))
        return struct(
            loss.alias("mean_loss"),
            offset.alias("offset_ms"),
            drift.alias("drift_ms_per_day"),
        )

    trial_fits = array(*map(evaluate_step, _LINE_SEARCH_STEPS))
    fits = materialize(
        fits.join(samples.groupBy(node_key).agg(avg("x").alias("middle")), node_key)
    )
    converged_fits = []
    while True:
        steps = materialize(
            join_lookup(samples, fits, node_key)
            .groupBy(*node_key, "middle", "offset_ms", "drift_ms_per_day")
            .agg(intercept_step.alias("shift"), slope_step.alias("slope"))
        )
        fits = materialize(
            join_lookup(samples, steps, node_key)
            .groupBy(steps.columns)
            .agg(
                trial_fits[0]["mean_loss"].alias("old_loss"),
                array_min(trial_fits).alias("best"),
            )
            .select(*node_key, "middle", "old_loss", "best.*")
        )
        improvement = (col("old_loss") - col("mean_loss")) / greatest(
            "mean_loss", lit(1.0)
        )
        converged_fits.append(fits.filter(improvement <= _TOLERANCE))
        if (fits := fits.filter(improvement > _TOLERANCE)).isEmpty():
            return reduce(DataFrame.union, converged_fits).select(
                *node_key, *_FIT_COLUMNS
            )
