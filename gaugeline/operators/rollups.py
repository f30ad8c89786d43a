"""Maximum, mean and minimum per calendar bucket.

All grains come from one scan, so they describe the same rows even while the table grows. Rows are
either aggregated before a shuffle or shuffled in slices of at most an hour, which avoids skew from
high-volume devices.
"""

from collections.abc import Iterable, Mapping, Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnan,
    lit,
    lower,
    struct,
    when,
)
from pyspark.sql.types import TimestampNTZType

from gaugeline.functions import times
from gaugeline.functions.columns import all_not_null
from gaugeline.functions.measures import (
    SUMMARY_SCHEMA,
    merge_summary_aggs,
    summary_mean,
    summary_aggs,
)
from gaugeline.functions.times import (
    STANDARD_GRAINS,
    bucket_start,
    resolve_grains,
    utc_date,
)
from gaugeline.operators.cleaning import (
    filter_complete_readings,
    filter_finite_readings,
)
from gaugeline.operators.partitioning import small_tasks, estimate_task_count
from gaugeline.operators.topics import with_node
from gaugeline.schemas import (
    ATTRIBUTE_COLUMNS,
    BUCKETS,
    DEVICE_VARIANT_KEY,
    NODE_KEY,
    ROLLUP_COLUMNS,
    column_names,
)
from gaugeline.sources.folders import materialize

Grains = Iterable[str] | Mapping[str, bool]

MEAN_DECIMALS = 3
SUB_HOUR_GRAINS = ("second", "minute")
STATISTICS = ("maximum_measure", "mean_measure", "minimum_measure")
# The rollup key, ordered so that each partition of the rollup table is contiguous.
TABLE_SORT_COLUMNS = ("_grain", "_day", "device_name", "timestamp_rx")
SHARED_KEY_FLAG = "_shares_key"

# Maps each alternative unit that devices report to its common unit and conversion function.
UNIT_CONVERSIONS = {
    "°F": ("°C", lambda measure: (measure - 32) / 1.8),
    "bar": ("kPa", lambda measure: measure * 100),
    "mA": ("A", lambda measure: measure / 1000),
    "\N{DEGREE CELSIUS}": ("°C", lambda measure: measure),
}


def explode_grains(
    rows: DataFrame, grains: Grains, time: str, zone: str = "UTC"
) -> DataFrame:
    """Emit each row once per grain (named in ``batch``), truncating ``time`` to the bucket start."""
    buckets = [
        struct(
            lit(grain).alias("batch"), bucket_start(time, grain, zone).alias("_start")
        )
        for grain in resolve_grains(grains)
    ]
    exploded = rows.select("*", inline(array(*buckets)))
    return exploded.withColumn(time, col("_start")).drop("_start")


def summarize(
    rows: DataFrame,
    grains: Grains = STANDARD_GRAINS,
    *,
    time: str = "timestamp_rx",
    keys: Sequence[str] = DEVICE_VARIANT_KEY,
    measure: str = "measure",
    zone: str = "UTC",
) -> DataFrame:
    """Aggregate measures into a mergeable summary per grain, bucket and keys."""
    bucketed = explode_grains(rows.select(time, *keys, measure), grains, time, zone)
    return bucketed.groupBy(time, *keys, "batch").agg(*summary_aggs(measure))


def repartition_and_summarize(
    rows: DataFrame,
    grains: Grains,
    tasks: int,
    *,
    time: str = "timestamp_rx",
    keys: Sequence[str] = DEVICE_VARIANT_KEY,
    measure: str = "measure",
) -> DataFrame:
    """Compute the same result as :func:`summarize` in UTC, spread over ``tasks`` partitions.

    When most buckets hold a single row, map-side aggregation saves nothing and exhausts memory.
    Rows are therefore repartitioned by hour first, and coarser grains merged from hourly summaries.
    """
    fine_grains, coarse_grains = _split_grains(grains, (*SUB_HOUR_GRAINS, "hour"))
    hour = times.slot_index(time, times.HOUR).alias("_hour")
    repartitioned = rows.select(time, *keys, measure, hour).repartition(
        tasks, "_hour", *keys
    )

    def summarize_within_partitions(grains: Grains) -> DataFrame:
        summaries = summarize(
            repartitioned, grains, time=time, keys=["_hour", *keys], measure=measure
        )
        return summaries.drop("_hour")

    parts = [summarize_within_partitions(fine_grains)] if fine_grains else []
    if coarse_grains:
        hourly_summaries = explode_grains(
            summarize_within_partitions(["hour"])
            .drop("batch")
            .repartition(tasks, *keys),
            coarse_grains,
            time,
        )
        parts.append(
            hourly_summaries.groupBy(time, *keys, "batch").agg(*merge_summary_aggs())
        )
    return reduce(DataFrame.unionByName, parts)


def coarsen_summaries(summaries: DataFrame, grains: Grains) -> DataFrame:
    """Re-aggregate device summaries to the same or coarser grains."""
    return merge_summaries(
        explode_grains(summaries.drop("batch"), grains, "timestamp_rx")
    )


def merge_summaries(*summaries: DataFrame) -> DataFrame:
    """Merge the inputs into one summary per grain, bucket and device."""
    columns = column_names(f"{BUCKETS}, {SUMMARY_SCHEMA}")
    combined = reduce(DataFrame.union, (df.select(*columns) for df in summaries))
    return combined.groupBy(*column_names(BUCKETS)).agg(*merge_summary_aggs())


def repartition_by_table_order(
    rollups: DataFrame, tasks: int | None = None
) -> DataFrame:
    """Add the :data:`TABLE_SORT_COLUMNS` and range-partition by them.

    Grouping by them needs no further shuffle, and neither does writing to the rollup table.
    """
    keyed = rollups.withColumns(
        {"_grain": lower("batch"), "_day": utc_date("timestamp_rx")}
    )
    if tasks is None:
        return keyed.repartitionByRange(*TABLE_SORT_COLUMNS)
    return keyed.repartitionByRange(tasks, *TABLE_SORT_COLUMNS)


def merge_in_table_order(summaries: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge like :func:`merge_summaries`, adding ``extra_aggs`` and sorting for the rollup table."""
    repartitioned = repartition_by_table_order(
        summaries, estimate_task_count(summaries)
    )
    buckets = repartitioned.groupBy(
        *TABLE_SORT_COLUMNS, *ATTRIBUTE_COLUMNS, "batch"
    ).agg(*merge_summary_aggs(), *extra_aggs)
    return buckets.sortWithinPartitions(*TABLE_SORT_COLUMNS).drop("_grain", "_day")


def materialize_summaries(
    readings: DataFrame, grains: Grains, hourly_history: DataFrame | None = None
) -> DataFrame:
    """Summarize complete readings in a single scan and materialize the result for reuse.

    Second and minute summaries are nearly as numerous as readings, and their rows are wider. The
    readings are therefore shuffled instead, once, producing summaries in rollup table order.
    Coarser grains are merged from these and from ``hourly_history``, whose readings no longer exist.
    The :data:`SHARED_KEY_FLAG` column marks summaries that have the same key as another.
    """
    fine_grains, coarse_grains = _split_grains(grains, SUB_HOUR_GRAINS)
    valid_readings = filter_complete_readings(readings).select(
        "timestamp_rx", *DEVICE_VARIANT_KEY, "measure"
    )
    # Range partitioning runs extra sampling passes, which must not read from a live source.
    valid_readings = (
        materialize(valid_readings, "zstd") if fine_grains else valid_readings
    )
    tasks = estimate_task_count(valid_readings) if fine_grains else 1
    parts = []
    with small_tasks(readings.sparkSession, tasks):
        if fine_grains:
            parts.append(
                _materialize_in_table_order(
                    _summarize_minutes(valid_readings, fine_grains, tasks), "_minute"
                )
            )
            base_summaries = parts[0].filter(
                col("batch") == max(fine_grains, key=SUB_HOUR_GRAINS.index)
            )
        else:
            base_summaries = summarize(valid_readings, ["hour"])
        if coarse_grains:
            if hourly_history is not None:
                columns = column_names(f"{BUCKETS}, {SUMMARY_SCHEMA}")
                base_summaries = base_summaries.select(*columns).union(
                    hourly_history.select(*columns)
                )
            parts.append(
                _materialize_in_table_order(
                    repartition_by_table_order(
                        coarsen_summaries(base_summaries, coarse_grains)
                    )
                )
            )
    return reduce(DataFrame.unionByName, parts)


def with_mean(summaries: DataFrame, decimals: int | None = MEAN_DECIMALS) -> DataFrame:
    """Add ``mean_measure`` to summaries; unrounded if ``decimals`` is None."""
    return summaries.withColumn("mean_measure", summary_mean(decimals))


def roll_up(
    readings: DataFrame, grains: Grains = STANDARD_GRAINS, zone: str = "UTC"
) -> DataFrame:
    """Aggregate complete readings into statistics per device, grain and receive-time bucket."""
    summaries = summarize(filter_complete_readings(readings), grains, zone=zone)
    return with_mean(summaries).select(*ROLLUP_COLUMNS)


def roll_up_series(
    rows: DataFrame,
    *,
    time: str,
    keys: Sequence[str],
    measure: str,
    grains: Grains = STANDARD_GRAINS,
    decimals: int | None = MEAN_DECIMALS,
) -> DataFrame:
    """Roll up an arbitrary time series. Timestamps without a time zone are treated as UTC."""
    valid_rows = rows.filter(all_not_null(time, *keys, measure) & ~isnan(measure))
    if isinstance(rows.schema[time].dataType, TimestampNTZType):
        valid_rows = valid_rows.withColumn(time, times.ntz_as_utc(time))
    tasks = estimate_task_count(rows)
    summaries = repartition_and_summarize(
        valid_rows, grains, tasks, time=time, keys=keys, measure=measure
    )
    return with_mean(summaries, decimals).select(
        col(time).alias("bucket_start"), *keys, "batch", *STATISTICS
    )


def roll_up_in_zone(readings: DataFrame, grains: Grains, zone: str) -> DataFrame:
    """Roll up in a site's time zone, adding each bucket's local start date and length in hours."""
    grains = resolve_grains(grains)
    end = coalesce(
        *(
            when(col("batch") == grain, times.bucket_end("timestamp_rx", grain, zone))
            for grain in grains
        )
    )
    hours = times.micros_between("timestamp_rx", end) / times.to_micros(times.HOUR)
    return roll_up(readings, grains, zone).withColumns(
        {
            "local_date": times.local_date("timestamp_rx", zone),
            "bucket_hours": hours.cast("int"),
        }
    )


def roll_up_by_device_time(
    readings: DataFrame, max_clock_skew: timedelta = timedelta(days=7)
) -> DataFrame:
    """Roll up hourly by device (event) time, so late-arriving readings land in the right bucket.

    Falls back to the receive time when the two differ by more than ``max_clock_skew``.
    """
    clock_skew = F.abs(times.micros_between("timestamp", "timestamp_rx"))
    exceeds_max_skew = clock_skew > times.to_micros(max_clock_skew)
    event_time = when(exceeds_max_skew, col("timestamp_rx")).otherwise(col("timestamp"))
    is_rebucketed = col("hour_start") != bucket_start("timestamp_rx", "hour")
    summaries = (
        filter_complete_readings(readings)
        .withColumn("hour_start", bucket_start(event_time, "hour"))
        .groupBy("hour_start", *DEVICE_VARIANT_KEY)
        .agg(
            *summary_aggs(),
            count_if(is_rebucketed).alias("moved_count"),
            count_if(exceeds_max_skew).alias("wrong_clock_count"),
        )
    )
    count_columns = ("reading_count", "moved_count", "wrong_clock_count")
    return with_mean(summaries).select(
        "hour_start", *DEVICE_VARIANT_KEY, *STATISTICS, *count_columns
    )


def roll_up_hierarchy(readings: DataFrame) -> DataFrame:
    """Compute daily statistics per sensor type and unit at device, node, group and fleet level."""
    common_keys = ("receive_date", "device_type", "unit")
    hierarchy_keys = (*NODE_KEY, "device_name")
    # Pre-aggregate so that topic parsing and grouping set expansion only run on device-days.
    device_days = with_node(
        filter_complete_readings(readings)
        .withColumn("receive_date", utc_date("timestamp_rx"))
        .groupBy(*common_keys, "topic", "device_name")
        .agg(*summary_aggs())
    )
    grouping_sets = [
        [*common_keys, *hierarchy_keys[:depth]]
        for depth in range(len(hierarchy_keys) + 1)
    ]
    summaries = device_days.groupingSets(
        grouping_sets, *common_keys, *hierarchy_keys
    ).agg(*merge_summary_aggs())
    tier = (
        when(all_not_null("device_name"), "device")
        .when(all_not_null("edge_node"), "node")
        .when(all_not_null("group_id"), "group")
        .otherwise("fleet")
    )
    return with_mean(summaries).select(
        tier.alias("tier"),
        common_keys[0],
        *hierarchy_keys,
        *common_keys[1:],
        "reading_count",
        *STATISTICS,
    )


def roll_up_bare_measures(
    measures: DataFrame, devices: DataFrame, grains: Grains
) -> DataFrame:
    """Roll up measures by device time, for registered devices with no missing attributes.

    Attributes are joined after aggregation rather than onto each measure.
    """
    valid_measures = measures.filter(
        all_not_null("device_name", "timestamp", "measure") & ~isnan("measure")
    )
    summaries = summarize(
        valid_measures, grains, time="timestamp", keys=["device_name"]
    )
    device_attributes = devices.select(*DEVICE_VARIANT_KEY).filter(
        all_not_null(*ATTRIBUTE_COLUMNS)
    )
    return (
        with_mean(summaries)
        .join(device_attributes, "device_name")
        .select(
            col("timestamp").alias("bucket_start"), *ROLLUP_COLUMNS[1:], "reading_count"
        )
    )


def convert_to_common_units(readings: DataFrame) -> DataFrame:
    """Apply :data:`UNIT_CONVERSIONS` in double precision and add a ``converted`` flag."""
    unit = col("unit")
    measure = col("measure").cast("double")

    def match_unit(cases: Mapping[str, Column | str], default: Column) -> Column:
        return coalesce(
            *(when(unit == source_unit, value) for source_unit, value in cases.items()),
            default,
        )

    conversions = UNIT_CONVERSIONS.items()
    return readings.withColumns(
        {
            "converted": unit.isin(*UNIT_CONVERSIONS),
            "measure": match_unit(
                {
                    source_unit: convert(measure)
                    for source_unit, (_, convert) in conversions
                },
                measure,
            ),
            "unit": match_unit(
                {
                    source_unit: target_unit
                    for source_unit, (target_unit, _) in conversions
                },
                unit,
            ),
        }
    )


def roll_up_in_common_units(readings: DataFrame) -> DataFrame:
    """Compute unrounded daily statistics per device that stay comparable across unit changes."""
    keys = ("receive_date", "device_name", "unit")
    summaries = (
        convert_to_common_units(filter_finite_readings(readings))
        .withColumn("receive_date", utc_date("timestamp_rx"))
        .groupBy(*keys)
        .agg(*summary_aggs(), count_if("converted").alias("converted_count"))
    )
    return with_mean(summaries, None).select(
        *keys, "reading_count", "converted_count", *STATISTICS
    )


def _split_grains(
    grains: Grains, fine_grains: Sequence[str]
) -> tuple[list[str], list[str]]:
    """Split the requested grains into those in ``fine_grains`` and the rest."""
    grains = resolve_grains(grains)
    coarse_grains = [grain for grain in grains if grain not in fine_grains]
    return [grain for grain in grains if grain in fine_grains], coarse_grains


def _summarize_minutes(readings: DataFrame, grains: Grains, tasks: int) -> DataFrame:
    """Summarize at grains of up to a minute, range-partitioned by day, device and minute."""
    minute = times.slot_index("timestamp_rx", times.MINUTE)
    keyed = readings.withColumns({"_day": utc_date("timestamp_rx"), "_minute": minute})
    repartitioned = keyed.repartitionByRange(tasks, "_day", "device_name", "_minute")
    summaries = summarize(
        repartitioned, grains, keys=[*DEVICE_VARIANT_KEY, "_day", "_minute"]
    )
    return summaries.withColumn("_grain", col("batch"))


def _materialize_in_table_order(
    summaries: DataFrame, *extra_partition_keys: str
) -> DataFrame:
    """Materialize summaries already partitioned by table sort columns and any extra keys."""
    key_window = Window.partitionBy(*TABLE_SORT_COLUMNS, *extra_partition_keys)
    # The window also sorts the rows, which makes the files smaller.
    ordered = summaries.withColumn(SHARED_KEY_FLAG, count("*").over(key_window) > 1)
    return materialize(ordered.drop("_grain", "_day", *extra_partition_keys), "zstd")
