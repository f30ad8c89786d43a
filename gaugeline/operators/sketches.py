"""Approximate aggregations and sampling with bounded memory per group."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    call_function,
    col,
    count,
    element_at,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    log,
    percentile_approx,
    row_number,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
)

from gaugeline.functions.columns import all_not_null
from gaugeline.functions.times import bucket_start, utc_date
from gaugeline.operators.cleaning import (
    filter_complete_readings,
    filter_finite_readings,
)
from gaugeline.operators.rollups import explode_grains
from gaugeline.schemas import READING_COLUMNS, SERIES_KEY

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def estimate_monthly_quantiles(
    readings: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate monthly quantiles per series, with relative rank error at most ``rank_error``."""
    estimates = percentile_approx(
        "measure", list(QUANTILES.values()), int(1 / rank_error)
    )
    return (
        filter_finite_readings(readings)
        .groupBy(
            *SERIES_KEY, bucket_start("timestamp_rx", "month").alias("month_start")
        )
        .agg(
            count("*").alias("reading_count"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def estimate_active_devices(readings: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate the distinct reporting devices of each type per hour, day, month and year.

    HyperLogLog sketches are built once per hour and merged into coarser grains. The default
    precision has a standard error below 1%.
    """
    # Hash the device name because the sketch would otherwise ignore empty strings.
    sketch = hll_sketch_agg(xxhash64("device_name"), precision_bits)
    hourly_sketches = (
        readings.filter(all_not_null("timestamp_rx", "device_name", "device_type"))
        .groupBy(
            bucket_start("timestamp_rx", "hour").alias("bucket_start"), "device_type"
        )
        .agg(count("*").alias("readings"), sketch.alias("devices"))
    )
    return (
        explode_grains(
            hourly_sketches, ("hour", "day", "month", "year"), "bucket_start"
        )
        .groupBy("batch", "bucket_start", "device_type")
        .agg(
            F.sum("readings").alias("reading_count"),
            hll_sketch_estimate(hll_union_agg("devices")).alias("device_estimate"),
        )
    )


def find_frequent_topics(packets: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Find the topics that account for at least ``min_share`` of a day's packets.

    The result is approximate, but never includes a topic below half of ``min_share``. The
    frequent-items sketch is sized for an error below a tenth of ``min_share``, so a threshold of
    ``0.75 * min_share`` satisfies both bounds.
    """
    top_topics = call_function(
        "approx_top_k", col("topic"), lit(int(2 / min_share)), lit(int(40 / min_share))
    )
    return (
        packets.filter(all_not_null("topic", "received_at"))
        .groupBy(utc_date("received_at").alias("receive_date"))
        .agg(count("*").alias("day_count"), top_topics.alias("heaviest"))
        .select(
            "receive_date",
            "day_count",
            inline("heaviest").alias("topic", "packet_estimate"),
        )
        .filter(col("packet_estimate") >= 0.75 * min_share * col("day_count"))
        .select("receive_date", "topic", "day_count", "packet_estimate")
    )


def sample_per_device(
    readings: DataFrame, sample_size: int = 50, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to ``sample_size`` complete readings per device, adding ``population``.

    Each row gets an exponential waiting time derived from a hash of its content. The rows with the
    smallest times are kept, so the sample is independent of row order. Duplicate rows hash
    identically, so their smallest order statistics are drawn directly: the minimum of n exponential
    variables is exponential with n times the rate.
    """
    row_counts = filter_complete_readings(readings).groupBy(*READING_COLUMNS).count()
    population = row_counts.groupBy("device_name").agg(
        F.sum("count").alias("population")
    )

    def draw_increment(draw_index: Column) -> Column:
        hash_bits = shiftrightunsigned(
            xxhash64(*READING_COLUMNS, draw_index, lit(seed)), 11
        )
        return -log((hash_bits + 1) / 2.0**53) / (col("count") - draw_index)

    def append_draw(acc: Column, draw_index: Column) -> Column:
        return array_append(acc, element_at(acc, -1) + draw_increment(draw_index))

    num_draws = least("count", lit(sample_size)).cast("int")
    draw_indices = when(num_draws > 1, sequence(lit(1), num_draws - 1)).otherwise(
        array()
    )
    wait_times = aggregate(draw_indices, array(draw_increment(lit(0))), append_draw)
    # Spark applies the rank limit within each task before the shuffle.
    rank = row_number().over(Window.partitionBy("device_name").orderBy("wait"))
    return (
        row_counts.withColumn("wait", explode(wait_times))
        .withColumn("place", rank)
        .filter(col("place") <= sample_size)
        .join(population, "device_name")
        .select(*READING_COLUMNS, "population")
    )
