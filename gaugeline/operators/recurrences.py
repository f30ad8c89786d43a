"""Sequential rules over a series, where each decision depends on the previous ones.

Window functions cannot express these rules, so they run as short Python loops inside tasks. Long
series are split into chunks of about :data:`CHUNK_POINTS` points, so no loop loads one in full.
"""

import json
import math
from collections.abc import Callable, Iterable, Iterator
from datetime import timedelta
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    dense_rank,
    lit,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from gaugeline.functions import measures
from gaugeline.functions.columns import ColumnOrName, as_column, floor_div
from gaugeline.functions.times import HOUR, MINUTE, to_micros
from gaugeline.operators.partitioning import join_lookup
from gaugeline.schemas import SERIES_KEY
from gaugeline.sources.folders import materialize

CHUNK_POINTS = 500_000

State = list[float]
# Scores keyed by the index of each selected point, and the state after the last point.
RuleResult = tuple[dict[int, float], State]
# Takes times in microseconds, measures, the current state (None at the start of a series) and
# the per-series parameters.
Rule = Callable[..., RuleResult]

_CHUNK_KEYS = (*SERIES_KEY, "chunk")
# Sentinel tolerances for kept points that must stay: neighbours of chunk endpoints, and interior points.
_BESIDE_END, _INSIDE = -1.0, -2.0


def apply_deadband_filter(
    points: DataFrame,
    ranges: DataFrame,
    *,
    range_fraction: float = 1 / 8,
    heartbeat: timedelta = HOUR,
    chunk_points: int = CHUNK_POINTS,
) -> DataFrame:
    """Keep points that differ from the last kept one by more than the deadband (report by exception).

    The deadband is a fraction of the series' normal range, or zero if it has none. A point is also
    kept once ``heartbeat`` has elapsed.
    """
    deadband = (col("high_bound").cast("double") - col("low_bound")) * range_fraction
    points = materialize(points)
    series_stats = _compute_series_stats(points).join(ranges, list(SERIES_KEY), "left")
    rule = partial(_apply_deadband, heartbeat=to_micros(heartbeat))
    initial_states_fn = partial(
        _propagate_deadband_states, heartbeat=to_micros(heartbeat)
    )
    return _apply_rule_in_chunks(
        points,
        series_stats,
        rule,
        [zeroifnull(deadband)],
        chunk_points,
        initial_states_fn,
    ).drop("score")


def detect_level_shifts(
    points: DataFrame,
    *,
    slack: float = 1.0,
    limit: float = 5.0,
    chunk_points: int = CHUNK_POINTS,
) -> DataFrame:
    """Return the points at which a two-sided CUSUM chart signals a sustained shift and resets.

    ``slack`` and ``limit`` are in standard deviations of the series. Constant series are skipped.
    """
    points = materialize(points)
    series_stats = _compute_series_stats(points).filter("deviation > 0")
    rule = partial(_apply_cusum, slack=slack, limit=limit)
    initial_states_fn = partial(_converge_initial_states, rule=rule)
    return _apply_rule_in_chunks(
        points,
        series_stats,
        rule,
        ["mean", "deviation"],
        chunk_points,
        initial_states_fn,
    ).select(
        *SERIES_KEY,
        "timestamp_rx",
        when(col("score") > 0, "up").otherwise("down").alias("direction"),
        F.abs("score").alias("score"),
    )


def compress_trend(points: DataFrame, *, chunk_points: int = CHUNK_POINTS) -> DataFrame:
    """Downsample each series, keeping the linear interpolation error within ``allowed_error``.

    The allowed error is the series' standard deviation. Chunks are compressed independently, then
    their endpoints are dropped where interpolating across the boundary stays within that error.
    """
    points = materialize(points)
    series_stats = materialize(_compute_series_stats(points))
    compressed = _apply_rule_in_chunks(
        points, series_stats, _compress_chunk, ["deviation"], chunk_points
    )
    compressed = materialize(
        compressed.withColumn("timestamp_rx", unix_micros("timestamp_rx"))
    )

    def compress_boundaries(table: pa.Table) -> pa.Table:
        table = table.sort_by("timestamp_rx")
        columns = table["timestamp_rx"], table["measure"], table["score"]
        return table.take(_swinging_door(*(column.to_pylist() for column in columns)))

    is_interior = col("score") == _INSIDE
    boundary_points = (
        compressed.filter(~is_interior)
        .groupBy(*SERIES_KEY)
        .applyInArrow(compress_boundaries, compressed.schema)
    )
    errors = series_stats.select(*SERIES_KEY, col("deviation").alias("allowed_error"))
    result = join_lookup(
        compressed.filter(is_interior).union(boundary_points).drop("score"),
        errors,
        SERIES_KEY,
    )
    return result.withColumn("timestamp_rx", timestamp_micros("timestamp_rx"))


def _apply_deadband(
    times: list[int],
    values: list[float],
    state: State | None,
    deadband: float,
    *,
    heartbeat: int,
) -> RuleResult:
    deadline, reference_value = state or (times[0], 0.0)
    selected = {}
    for index, (time, value) in enumerate(zip(times, values)):
        if time >= deadline or abs(value - reference_value) > deadband:
            selected[index] = reference_value = value
            deadline = time + heartbeat
    return selected, [deadline, reference_value]


def _apply_cusum(
    times: list[int],
    values: list[float],
    state: State | None,
    mean: float,
    deviation: float,
    *,
    slack: float,
    limit: float,
) -> RuleResult:
    upper_sum, lower_sum = state or (0.0, 0.0)
    signals = {}
    for index, value in enumerate(values):
        z = (value - mean) / deviation
        upper_sum = max(0.0, upper_sum + z - slack)
        lower_sum = max(0.0, lower_sum - z - slack)
        if upper_sum > limit or lower_sum > limit:
            signals[index] = upper_sum if upper_sum > limit else -lower_sum
            upper_sum = lower_sum = 0.0
    return signals, [upper_sum, lower_sum]


def _compress_chunk(
    times: list[int], values: list[float], state: State | None, error: float
) -> RuleResult:
    """Compress a chunk, scoring each kept point with its error tolerance for the boundary pass."""

    def remaining_tolerance(first: int, last: int) -> float:
        elapsed = np.subtract(times[first : last + 1], times[first])
        interpolated = np.interp(
            elapsed, elapsed[[0, -1]], [values[first], values[last]]
        )
        return max(error - np.abs(interpolated - values[first : last + 1]).max(), 0.0)

    kept_indices = _swinging_door(times, values, [error] * len(times))
    head, tail = kept_indices[:2], kept_indices[-2:]
    scores = dict.fromkeys(kept_indices, _INSIDE) | dict.fromkeys(
        head + tail, _BESIDE_END
    )
    return (
        scores
        | {
            0: remaining_tolerance(0, head[-1]),
            kept_indices[-1]: remaining_tolerance(tail[0], kept_indices[-1]),
        },
        [],
    )


def _swinging_door(
    times: list[int], values: list[float], errors: list[float]
) -> list[int]:
    """Return the indices of the points kept by swinging door compression.

    Tracks the range of feasible slopes from the last kept point. A point with a negative error
    allows no slope, so it is always kept.
    """
    kept_indices, anchor = [0, len(times) - 1], 0
    min_slope, max_slope = -math.inf, math.inf
    for index in range(1, len(times)):
        slope = (values[index] - values[anchor]) / (times[index] - times[anchor])
        if not min_slope <= slope <= max_slope:
            anchor = index - 1
            min_slope = -math.inf
            max_slope = math.inf
            kept_indices.append(anchor)
        rise = values[index] - values[anchor]
        elapsed = times[index] - times[anchor]
        min_slope = max(min_slope, (rise - errors[index]) / elapsed)
        max_slope = min(max_slope, (rise + errors[index]) / elapsed)
    return sorted(set(kept_indices))


def _compute_series_stats(points: DataFrame) -> DataFrame:
    return points.groupBy(*SERIES_KEY).agg(
        count("*").alias("size"),
        avg("measure").alias("mean"),
        measures.stable_stddev_pop("measure").alias("deviation"),
    )


def _apply_rule_in_chunks(
    points: DataFrame,
    series_stats: DataFrame,
    rule: Rule,
    parameters: list[ColumnOrName],
    chunk_points: int,
    initial_states_fn: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Apply a rule chunk by chunk and return the selected points with their ``score``.

    Args:
        points: The points of all series.
        series_stats: One row per series to process, with its ``size``.
        rule: The rule to apply.
        parameters: The rule's per-series arguments, as columns of ``series_stats``.
        chunk_points: Approximate maximum number of points that a task holds at once.
        initial_states_fn: Takes the points of the chunks that have a successor. Returns, as JSON,
            the ``state`` a sequential pass would have at the start of each chunk after the first.
    """
    parameter_columns = [
        as_column(value).alias(f"parameter_{index}")
        for index, value in enumerate(parameters)
    ]
    series_stats = materialize(
        series_stats.select(*SERIES_KEY, "size", *parameter_columns)
    )
    long_series = series_stats.filter(col("size") > chunk_points)
    points_micros = points.select(
        *SERIES_KEY, unix_micros("timestamp_rx").alias("time"), "measure"
    )
    chunks = join_lookup(
        points_micros, series_stats.drop("size"), SERIES_KEY
    ).withColumns({"chunk": lit(0), "state": lit(None).cast("string")})
    if not long_series.isEmpty():
        chunks = chunks.drop("chunk").withColumn(
            "minute", floor_div("time", to_micros(MINUTE))
        )
        later_chunks = _assign_later_chunks(
            join_lookup(chunks, long_series, SERIES_KEY, "left_semi"), chunk_points
        )
        chunks = join_lookup(
            chunks, later_chunks, [*SERIES_KEY, "minute"], "left"
        ).fillna({"chunk": 0})
        if initial_states_fn:
            predecessor_keys = later_chunks.select(
                *SERIES_KEY, (col("chunk") - 1).alias("chunk")
            ).distinct()
            states = initial_states_fn(
                chunks.drop("state").join(
                    predecessor_keys, list(_CHUNK_KEYS), "left_semi"
                )
            )
            chunks = chunks.drop("state").join(states, list(_CHUNK_KEYS), "left")

    output_columns = points_micros.columns

    def select_points(chunk: pa.Table) -> pa.Table:
        chunk = chunk.sort_by("time")
        scores, _ = _apply(rule, chunk)
        selected = chunk.select(output_columns).take(
            pa.array(scores.keys(), pa.int64())
        )
        return selected.append_column("score", pa.array(scores.values(), pa.float64()))

    return (
        chunks.groupBy(*_CHUNK_KEYS)
        .applyInArrow(select_points, f"{points_micros.schema.toDDL()}, score DOUBLE")
        .select(
            *SERIES_KEY,
            timestamp_micros("time").alias("timestamp_rx"),
            "measure",
            "score",
        )
    )


def _assign_later_chunks(points: DataFrame, chunk_points: int) -> DataFrame:
    """Assign a ``chunk`` number (1, 2, ...) to each ``minute`` after its series' first chunk."""
    minute_counts = points.groupBy(*SERIES_KEY, "minute").count()
    series_window = Window.partitionBy(*SERIES_KEY)
    points_before = F.sum("count").over(series_window.orderBy("minute")) - col("count")
    return materialize(
        minute_counts.withColumn("filled", floor_div(points_before, chunk_points))
        .filter("filled > 0")
        .select(
            *SERIES_KEY,
            "minute",
            dense_rank().over(series_window.orderBy("filled")).alias("chunk"),
        )
    )


def _converge_initial_states(chunks: DataFrame, rule: Rule) -> DataFrame:
    """Compute each chunk's initial state by fixed-point iteration, for a short-memory rule.

    All chunks run in parallel from an empty state, and each passes its final state to the next.
    Chunks whose initial state changed are rerun until none changes. The first chunk is correct
    from the start and every pass finalizes at least one more, so the result is exact. A varying
    signal needs two passes regardless of its length.
    """

    def compute_final_state(chunk: pa.Table) -> pa.Table:
        _, state = _apply(rule, chunk.sort_by("time"))
        final_state = pa.array([json.dumps(state)])
        return (
            chunk.select(_CHUNK_KEYS).slice(0, 1).append_column("closing", final_state)
        )

    keys = list(_CHUNK_KEYS)
    schema = f"{chunks.select(keys).schema.toDDL()}, closing STRING"
    materialized_chunks = materialize(chunks)
    predecessor_keys = materialized_chunks.select(keys).distinct()
    states = predecessor_keys.withColumns(
        {"state": lit(None).cast("string"), "changed": lit(True)}
    )
    while not (pending := states.filter("changed")).isEmpty():
        propagated_states = (
            materialized_chunks.join(pending, keys)
            .groupBy(keys)
            .applyInArrow(compute_final_state, schema)
            .withColumn("chunk", col("chunk") + 1)
        )
        state = coalesce("closing", "state")
        changed = ~state.eqNullSafe(col("state"))
        states = materialize(
            states.join(propagated_states, keys, "full").select(
                *keys, state.alias("state"), changed.alias("changed")
            )
        )
    return states.drop("changed")


def _propagate_deadband_states(chunks: DataFrame, heartbeat: int) -> DataFrame:
    """Compute each chunk's initial deadband state in a single pass.

    A flat series' state depends on its entire history, but a chunk's first kept point is always
    within a heartbeat of its start. Each chunk therefore maps those candidates to the resulting
    last kept point. A short scan of these summaries then propagates the state between chunks.
    """

    def summarize_chunk(chunk: pa.Table) -> pa.Table:
        chunk = chunk.sort_by("time")
        times = chunk["time"].to_numpy()
        values = chunk["measure"].to_numpy()
        head = slice(np.searchsorted(times, times[0] + heartbeat) + 1)
        last_indices = _find_last_kept_indices(
            times, values, chunk["parameter_0"][0].as_py(), heartbeat
        )[head]
        summary = chunk.select([*_CHUNK_KEYS, "parameter_0"]).slice(0, 1)
        for name, array in zip(
            array_fields,
            (times[head], values[head], times[last_indices], values[last_indices]),
        ):
            summary = summary.append_column(name, pa.array([array]))
        return summary

    def propagate_states(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            states = []
            for row_index, row in enumerate(
                batch.select(["chunk", "parameter_0"]).to_pylist()
            ):
                times, values, last_times, last_values = (
                    batch[name][row_index].values.to_numpy() for name in array_fields
                )
                if row["chunk"] == 0:
                    deadline, reference_value = times[0], 0.0
                exceeds_deadband = (
                    np.abs(values - np.float64(reference_value)) > row["parameter_0"]
                )
                for first_index in np.flatnonzero(
                    exceeds_deadband | (times >= deadline)
                )[:1]:
                    deadline = int(last_times[first_index]) + heartbeat
                    reference_value = float(last_values[first_index])
                states.append(json.dumps([deadline, reference_value]))
            yield batch.select(_CHUNK_KEYS).append_column(
                "state", pa.array(states, pa.string())
            )

    array_fields = {
        "times": "BIGINT",
        "values": "FLOAT",
        "last_times": "BIGINT",
        "last_values": "FLOAT",
    }
    key_ddl = chunks.select(*_CHUNK_KEYS).schema.toDDL()
    array_ddl = ", ".join(
        f"`{name}` ARRAY<{element_type}>" for name, element_type in array_fields.items()
    )
    return (
        chunks.groupBy(*_CHUNK_KEYS)
        .applyInArrow(summarize_chunk, f"{key_ddl}, parameter_0 DOUBLE, {array_ddl}")
        .repartition(*SERIES_KEY)
        .sortWithinPartitions(*_CHUNK_KEYS)
        .mapInArrow(propagate_states, f"{key_ddl}, state STRING")
        .withColumn("chunk", col("chunk") + 1)
        .transform(materialize)
    )


def _find_last_kept_indices(
    times: np.ndarray, values: np.ndarray, deadband: float, heartbeat: int
) -> np.ndarray:
    """For each point, assume it is kept and return the index of the resulting last kept point."""
    size = len(times)
    reference_values = values.astype(np.float64)
    # Sparse table of the min and max over 1, 2, 4, ... points starting at each index.
    sparse_table = [(values, values)]
    while (width := 2 ** (len(sparse_table) - 1)) < size:
        low, high = sparse_table[-1]
        low = np.minimum(low, np.roll(low, -width))
        high = np.maximum(high, np.roll(high, -width))
        sparse_table.append((low, high))
    next_indices, deadline_indices = np.arange(1, size + 1), np.searchsorted(
        times, times + heartbeat
    )
    while sparse_table:
        low, high = (
            extrema.take(next_indices, mode="clip") for extrema in sparse_table.pop()
        )
        width = 2 ** len(sparse_table)
        within_deadband = (high - reference_values <= deadband) & (
            reference_values - low <= deadband
        )
        next_indices += width * (
            within_deadband & (next_indices + width <= deadline_indices)
        )
    last_indices = np.where(next_indices < size, next_indices, np.arange(size))
    for _ in range(size.bit_length()):
        last_indices = last_indices[last_indices]
    return last_indices


def _apply(rule: Rule, chunk: pa.Table) -> RuleResult:
    times, values = (chunk[name].to_numpy().tolist() for name in ("time", "measure"))
    (first_row,) = chunk.slice(0, 1).to_pylist()
    parameters = [
        value for name, value in first_row.items() if name.startswith("parameter_")
    ]
    return rule(
        times,
        values,
        first_row["state"] and json.loads(first_row["state"]),
        *parameters,
    )
