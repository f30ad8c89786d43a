"""Alarms for series that stay outside their normal range."""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lead, lit, struct, unix_millis

from gaugeline.functions.columns import all_of
from gaugeline.operators.cleaning import filter_finite_readings
from gaugeline.operators.ordered import SlicedSequences
from gaugeline.operators.partitioning import join_lookup
from gaugeline.operators.sensor_health import range_side
from gaugeline.operators.series import to_sequences, select_reading_per_point
from gaugeline.schemas import SERIES_KEY
from gaugeline.sources.folders import cached
from gaugeline.streaming.monitor import Monitor
from gaugeline.streaming.timelines import (
    NUM_BUCKETS,
    MAX_TIME_MS,
    MONTH,
    Timelines,
    get_earliest_time_per_key,
)

_SERIES_KEY_SCHEMA = "device_name STRING, unit STRING"


class RangeAlarms(Monitor):
    """Raise alarms on consecutive out-of-range points and clear them on consecutive in-range ones.

    A point that completes such a run is a *trigger*, and an alarm lasts from an out-of-range
    trigger to the next in-range one. Each micro-batch recomputes a series from its earliest new
    point, which requires only the few preceding points and the alarm active at that time.

    Args:
        spark: The Spark session used for reads.
        folder: The directory for the state tables.
        ranges: ``low_bound`` and ``high_bound`` per series. Other series raise no alarms.
        patience: The number of consecutive points required to raise or clear an alarm.
        buckets: The number of storage buckets that the series are distributed across.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        ranges: DataFrame,
        patience: int = 3,
        buckets: int = NUM_BUCKETS,
    ) -> None:
        self.ranges = ranges
        self.patience = patience
        self.points = Timelines(
            spark,
            f"{folder}/points",
            f"{_SERIES_KEY_SCHEMA}, timestamp_rx TIMESTAMP, timestamp TIMESTAMP, measure FLOAT, "
            "outside BOOLEAN, needed_until TIMESTAMP",
            SERIES_KEY,
            buckets,
            _to_millis_or_max("needed_until"),
        )
        self.alarms = Timelines(
            spark,
            f"{folder}/alarms",
            f"{_SERIES_KEY_SCHEMA}, raised_at TIMESTAMP, measure FLOAT, cleared_at TIMESTAMP",
            SERIES_KEY,
            buckets,
            _to_millis_or_max("cleared_at"),
            MONTH,
        )
        self.tables = [self.points, self.alarms]

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_finite_readings(stream).select(
            *SERIES_KEY, "timestamp_rx", "timestamp", "measure"
        )

    def absorb(self, batch_df: DataFrame, label: str) -> None:
        flagged_df = join_lookup(batch_df, self.ranges, SERIES_KEY).select(
            *batch_df.columns, range_side().isNotNull().alias("outside")
        )
        with cached(
            get_earliest_time_per_key(
                flagged_df, SERIES_KEY, unix_millis("timestamp_rx")
            )
        ) as start_times:
            old_points = self.points.reopen(start_times)
            old_alarms = self.alarms.reopen(start_times)
            with cached(
                self._linked(flagged_df.union(old_points.select(flagged_df.columns)))
            ) as points:
                # Write alarms first, so a retry after a crash between writes sees unchanged points.
                self.alarms.revise(
                    old_alarms, self._alarms(points, old_alarms, start_times), label
                )
                self.points.revise(old_points, points, label)

    def result(self) -> DataFrame:
        return self.alarms.read()

    def _linked(self, readings: DataFrame) -> DataFrame:
        """Deduplicate by series and receive time, then add ``is_trigger`` and ``needed_until``."""
        points = select_reading_per_point(readings, "outside")

        def build_window_columns(window: WindowSpec) -> dict[str, Column]:
            *matches_in_run, matches_before_run = (
                lag("outside", offset).over(window).eqNullSafe(col("outside"))
                for offset in range(1, self.patience + 1)
            )
            return {
                "is_trigger": all_of([*matches_in_run, ~matches_before_run]),
                "needed_until": lead("timestamp_rx", self.patience).over(window),
            }

        return to_sequences(points).with_neighbours(
            build_window_columns, before=self.patience, after=self.patience
        )

    @staticmethod
    def _alarms(
        points: DataFrame, old_alarms: DataFrame, start_times: DataFrame
    ) -> DataFrame:
        columns = (*SERIES_KEY, "timestamp_rx", "measure", "outside")
        is_before_start = unix_millis("timestamp_rx") < col("since_ms")
        old_triggers = old_alarms.withColumns(
            {"timestamp_rx": col("raised_at"), "outside": lit(True)}
        )
        active_triggers = join_lookup(old_triggers, start_times, SERIES_KEY).filter(
            is_before_start
        )
        new_triggers = join_lookup(
            points.filter("is_trigger"), start_times, SERIES_KEY
        ).filter(~is_before_start)
        triggers = active_triggers.select(*columns).union(new_triggers.select(*columns))

        trigger_point = struct("timestamp_rx", "measure")
        runs = to_sequences(triggers.withColumn("first", trigger_point)).runs(
            "outside", first=F.min
        )
        intervals = SlicedSequences.by_time(
            runs, SERIES_KEY, "started_at"
        ).with_neighbours(
            lambda window: {"cleared_at": lead("started_at").over(window)}, after=1
        )
        return intervals.filter("outside").select(
            *SERIES_KEY,
            col("started_at").alias("raised_at"),
            "first.measure",
            "cleared_at",
        )


def _to_millis_or_max(timestamp_col: str) -> Column:
    return coalesce(unix_millis(timestamp_col), lit(MAX_TIME_MS))
