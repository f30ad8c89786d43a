"""Order-dependent operations on skewed keys that are too large for one task.

A window partitioned by device sends all rows of a high-volume device to one task. This module
splits each key's rows into consecutive ranges called *slices*. Windows run per slice, and only the
boundary rows, or one summary per slice, go through a window over the whole key. The results are
identical to those of a single window.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    from_json,
    get,
    inline,
    isnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    sort_array,
    struct,
    to_json,
    try_add,
    when,
    xxhash64,
)

from gaugeline.functions.columns import with_pushdown_barrier, floor_div, all_not_null
from gaugeline.functions.times import HOUR, to_micros, micros_between, slot_index
from gaugeline.operators.partitioning import join_lookup

# An aggregate that can be reapplied to its partial results, such as ``F.sum`` or ``F.max``.
AggregateFunction = Callable[[str], Column]

_SLICE_COLUMN = "_slice"
_SLICES_PER_PARTITION = 4
_MAX_SLICES = 4096
_SAMPLES_PER_SLICE = 8


@dataclass(frozen=True)
class SlicedSequences:
    """One ordered sequence of rows per key, split into slices.

    Attributes:
        rows: The rows, with a ``_slice`` index that is non-decreasing within each sequence.
        keys: The non-null columns that identify a sequence.
        order: The non-null sort columns, which must be unique together within a sequence.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def by_time(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        time_col: str,
        width: timedelta = HOUR,
    ) -> Self:
        """Create fixed-duration slices from rows whose timestamps are unique per key.

        Message timestamps have millisecond precision, so an hour has at most 3.6 million such rows.
        """
        return cls(
            rows.withColumn(_SLICE_COLUMN, slot_index(time_col, width)),
            keys,
            [time_col],
        )

    @classmethod
    def balanced(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> Self:
        """Create slices of similar size, for sort keys where a fixed range has no row limit.

        Range boundaries come from a sample whose size depends only on the number of shuffle
        partitions. They affect how the work is distributed, never the result. The order
        columns must be integers.
        """
        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        depth = (
            min(_SLICES_PER_PARTITION * num_partitions, _MAX_SLICES) - 1
        ).bit_length()
        sort_key = struct(xxhash64(*keys).alias("_key"), *order)
        boundaries = _sample_range_boundaries(
            rows.select(inline(array(sort_key))), 2**depth
        )
        # Binary search for the number of boundaries at or before the row.
        rows = rows.withColumn("_position", with_pushdown_barrier(sort_key)).withColumn(
            _SLICE_COLUMN, lit(0)
        )
        for level in reversed(range(depth)):
            candidate = col(_SLICE_COLUMN) + 2**level
            is_at_or_after = get(boundaries, candidate - 1) <= col("_position")
            rows = rows.withColumn(
                _SLICE_COLUMN,
                when(is_at_or_after, candidate).otherwise(col(_SLICE_COLUMN)),
            )
        return cls(rows.drop("_position"), keys, order)

    def without_ties(self, tasks: int, *aggregates: Column) -> Self:
        """Repartition slices into ``tasks`` partitions and aggregate tied rows into one.

        Subsequent windows over the slices need no additional shuffle.
        """
        repartitioned = self.rows.repartition(tasks, _SLICE_COLUMN, *self.keys)
        return replace(
            self,
            rows=repartitioned.groupBy(_SLICE_COLUMN, *self.keys, *self.order).agg(
                *aggregates
            ),
        )

    def with_neighbours(
        self,
        build_columns: Callable[[WindowSpec], Mapping[str, Column]],
        *,
        before: int = 0,
        after: int = 0,
    ) -> DataFrame:
        """Add window columns that use a bounded number of preceding and following rows.

        Args:
            build_columns: Builds the columns, given the window over a sequence.
            before: Maximum number of preceding rows the columns use.
            after: Maximum number of following rows the columns use.
        """

        def is_near_boundary(head_rows: int, tail_rows: int) -> Column:
            is_near_end = lead(self.order[0], tail_rows).over(self._in_slice).isNull()
            return (row_number().over(self._in_slice) <= head_rows) | is_near_end

        # Rows whose frame crosses a slice boundary are computed per key, with the rows they need.
        margin = before + after
        flagged = self.rows.withColumns(
            {
                "_cut_off": is_near_boundary(before, after),
                "_needed": is_near_boundary(margin, margin),
            }
        )
        key_window = Window.partitionBy(*self.keys).orderBy(*self.order)
        interior_rows = flagged.withColumns(dict(build_columns(self._in_slice))).filter(
            ~col("_cut_off")
        )
        boundary_rows = (
            flagged.filter("_needed")
            .withColumns(dict(build_columns(key_window)))
            .filter("_cut_off")
        )
        return interior_rows.unionByName(boundary_rows).drop(
            _SLICE_COLUMN, "_cut_off", "_needed"
        )

    def with_running(
        self,
        *,
        totals: Mapping[str, Column] | None = None,
        latest: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add running totals and forward-filled columns per sequence, including the current row.

        Args:
            totals: Non-null values to sum cumulatively.
            latest: Values to forward-fill from the last non-null occurrence.
        """
        totals, latest = totals or {}, latest or {}
        sort_key = struct(*self.order)
        slice_summaries = self.rows.groupBy(*self.keys, _SLICE_COLUMN).agg(
            *(F.sum(value).alias(name) for name, value in totals.items()),
            *(
                max_by(value, when(value.isNotNull(), sort_key)).alias(name)
                for name, value in latest.items()
            ),
        )
        preceding_slices = (
            Window.partitionBy(*self.keys)
            .orderBy(_SLICE_COLUMN)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        initial_state = struct(
            *(
                coalesce(F.sum(name).over(preceding_slices), lit(0)).alias(name)
                for name in totals
            ),
            *(
                last(name, ignorenulls=True).over(preceding_slices).alias(name)
                for name in latest
            ),
        )
        slice_states = slice_summaries.select(
            *self.keys, _SLICE_COLUMN, initial_state.alias("_carried")
        )

        running_window = self._in_slice.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        columns = {
            name: col("_carried")[name] + F.sum(value).over(running_window)
            for name, value in totals.items()
        } | {
            name: coalesce(
                last(value, ignorenulls=True).over(running_window),
                col("_carried")[name],
            )
            for name, value in latest.items()
        }
        joined = self.rows.join(slice_states, [*self.keys, _SLICE_COLUMN], "left")
        return joined.withColumns(columns).drop(_SLICE_COLUMN, "_carried")

    def runs(
        self,
        value_col: str,
        *,
        max_gap: timedelta | None = None,
        keep: Column | None = None,
        **agg_funcs: AggregateFunction,
    ) -> DataFrame:
        """Find maximal runs of consecutive equal values in time order (gaps and islands).

        Runs are first found within each slice. Only a slice's first and last runs can continue
        into another slice, so only those are then merged per key.

        Args:
            value_col: The column that is constant within a run, using null-safe equality.
            max_gap: Maximum time between consecutive rows of a run.
            keep: Filter on the runs to return, applied as early as possible.
            agg_funcs: Aggregate functions to apply over each run, by column name.

        Returns:
            The keys, ``value_col``, ``started_at``, ``ended_at``, ``point_count`` and aggregates.
        """
        agg_funcs = {
            "started_at": F.min,
            "ended_at": F.max,
            "point_count": F.sum,
            **agg_funcs,
        }
        keep = lit(True) if keep is None else keep
        window = Window.partitionBy(_SLICE_COLUMN, *self.keys).orderBy("started_at")
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )

        def merge_adjacent_runs(runs: DataFrame, can_merge: Column) -> DataFrame:
            continues_run = can_merge & col("_last_value").eqNullSafe(col(value_col))
            if max_gap is not None:
                continues_run &= micros_between("_last_end", "started_at") <= to_micros(
                    max_gap
                )
            lag_lead_columns = {
                "_last_value": lag(value_col).over(window),
                "_last_end": lag("ended_at").over(window),
                "_next_start": lead("started_at").over(window),
            }
            return (
                runs.withColumns(lag_lead_columns)
                .withColumn(
                    "_run",
                    F.sum(when(continues_run, 0).otherwise(1)).over(running_window),
                )
                .groupBy(*self.keys, _SLICE_COLUMN, "_run", value_col)
                .agg(
                    *(
                        agg_func(name).alias(name)
                        for name, agg_func in agg_funcs.items()
                    ),
                    bool_or(isnull("_last_end")).alias("_is_first"),
                    bool_or(isnull("_next_start")).alias("_is_last"),
                )
            )

        (time_col,) = self.order
        single_row_runs = self.rows.withColumns(
            {
                "started_at": col(time_col),
                "ended_at": col(time_col),
                "point_count": lit(1),
            }
        )
        is_boundary_run = col("_is_first") | col("_is_last")
        # Move boundary runs to a shared null slice for merging; interior runs keep their slice.
        partial_runs = (
            merge_adjacent_runs(single_row_runs, lit(True))
            .filter(is_boundary_run | keep)
            .withColumn(_SLICE_COLUMN, when(~is_boundary_run, col(_SLICE_COLUMN)))
        )
        return (
            merge_adjacent_runs(partial_runs, col("_is_first"))
            .filter(keep)
            .select(*self.keys, value_col, *agg_funcs)
        )

    @property
    def _in_slice(self) -> WindowSpec:
        return Window.partitionBy(_SLICE_COLUMN, *self.keys).orderBy(*self.order)


def _sample_range_boundaries(sort_keys: DataFrame, num_slices: int) -> Column:
    """Return a constant, sorted array of boundaries for ``num_slices`` ranges of similar size.

    Sort keys are hashed into buckets, and one is sampled from each. Unlike a sort with a limit,
    this avoids sending rows from every input partition to a single task.
    """
    row_hash = xxhash64(*sort_keys.columns)
    sample = (
        sort_keys.groupBy(pmod(row_hash, num_slices * _SAMPLES_PER_SLICE))
        .agg(*(min_by(name, row_hash).alias(name) for name in sort_keys.columns))
        .agg(sort_array(collect_list(struct(*sort_keys.columns))).alias("drawn"))
    )
    boundaries = F.filter(
        "drawn", lambda _, index: (index > 0) & (index % _SAMPLES_PER_SLICE == 0)
    )
    boundaries_json = sample.select(to_json(boundaries)).first()[0]
    return from_json(lit(boundaries_json), sample.schema["drawn"].dataType)


def join_as_of(
    rows: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
) -> DataFrame:
    """Add ``value_col`` from the latest change with matching keys at or before each row's time.

    Ties on timestamp resolve to the greatest value. Each distinct key and timestamp is looked up
    once, so a hot timestamp only skews an equi-join, which Spark can split across tasks.

    Args:
        rows: Rows with the keys and ``time_col``. The result is null if any of them is null.
        changes: Rows with the keys, ``time_col`` and ``value_col``, all non-null.
    """
    join_keys = [*keys, time_col]
    timeline = (
        rows.select(*join_keys)
        .filter(all_not_null(*join_keys))
        .unionByName(changes.select(*join_keys, value_col), allowMissingColumns=True)
        .groupBy(time_col, *keys)
        .agg(F.max(value_col).alias("_change"))
    )
    filled = SlicedSequences.by_time(timeline, keys, time_col).with_running(
        latest={value_col: col("_change")}
    )
    return join_lookup(
        rows,
        filled.select(*join_keys, value_col).filter(all_not_null(value_col)),
        join_keys,
        "left",
    )


def merge_spans(
    spans: DataFrame, keys: Sequence[str], max_gap: int, **agg_funcs: AggregateFunction
) -> DataFrame:
    """Merge each key's spans that overlap or are at most ``max_gap`` apart.

    Args:
        spans: Rows with the keys and BIGINT columns ``first_at`` and ``last_at``.
        keys: Columns that identify a timeline, using null-safe equality.
        max_gap: Maximum gap to merge across, in the same unit as the spans.
        agg_funcs: Additional aggregate functions to apply over each merged span, by column name.
    """
    agg_funcs = {"first_at": F.min, "last_at": F.max, **agg_funcs}
    aggregates = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    slots = spans.groupBy(*keys, span_slot(max_gap)).agg(*aggregates)
    merged = (
        with_span_start(slots, keys, max_gap)
        .groupBy(*keys, "span_start")
        .agg(*aggregates)
    )
    return merged.drop("span_start")


def span_slot(max_gap: int) -> Column:
    """Return a ``slot`` whose spans always merge, as they start less than ``max_gap`` apart.

    Grouping by it leaves at most one row per key and ``max_gap`` interval, even for a hot key.
    """
    return floor_div("first_at", max_gap).alias("slot")


def with_span_start(slots: DataFrame, keys: Sequence[str], max_gap: int) -> DataFrame:
    """Add ``span_start``, the start of the merged span that each slot belongs to."""
    window = Window.partitionBy(*keys).orderBy("first_at")
    max_previous_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_span = isnull("_reached") | (
        col("first_at") > try_add("_reached", lit(max_gap))
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        slots.withColumn("_reached", max_previous_end)
        .withColumn(
            "span_start", F.max(when(is_new_span, col("first_at"))).over(running_window)
        )
        .drop("_reached")
    )
