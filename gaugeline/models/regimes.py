"""Segment each machine's history into light-load, full-load and changeover regimes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lag,
    max_by,
    percentile,
    struct,
    timestamp_micros,
    try_divide,
    when,
)

from gaugeline.functions.columns import all_not_null
from gaugeline.functions.measures import safe_corr
from gaugeline.functions.times import to_micros, add_duration
from gaugeline.models.signals import compute_quarter_hour_z_scores
from gaugeline.operators.machines import QUARTER_HOUR, get_machine_readings
from gaugeline.operators.ordered import SlicedSequences
from gaugeline.operators.rollups import convert_to_common_units
from gaugeline.schemas import NODE_KEY, SERIES_KEY
from gaugeline.sources.folders import materialize

_MIN_SHARED_SLOTS = 8
_MIN_CORRELATION = 0.3
# Half-width of the changeover band around the two levels' midpoint, as a fraction of their gap.
_TRANSITION_BAND = 0.15
# A sensor that varies by less than this fraction of its level carries no load information.
_MIN_SWING = 0.005
# Clustering pure noise gives levels about 1.7 median steps apart. Real levels are further apart.
_MIN_SEPARATION_IN_STEPS = 3


def detect_operating_regimes(readings: DataFrame) -> DataFrame:
    """Return one row per contiguous run of a machine in one ``regime``, with its mean load.

    A machine without two distinct load levels is labelled ``steady`` whenever it is running.
    """
    labelled = with_regime(estimate_machine_load(readings)).withColumn(
        "slot_start", timestamp_micros(col("slot") * to_micros(QUARTER_HOUR))
    )
    regime_runs = SlicedSequences.by_time(
        labelled, NODE_KEY, "slot_start", 1000 * QUARTER_HOUR
    ).runs("regime", max_gap=QUARTER_HOUR, load=F.sum)
    return regime_runs.select(
        *NODE_KEY,
        "started_at",
        add_duration("ended_at", QUARTER_HOUR).alias("ended_at"),
        "regime",
        col("point_count").alias("quarter_hours"),
        (col("load") / col("point_count")).alias("mean_load"),
    )


def estimate_machine_load(readings: DataFrame) -> DataFrame:
    """Estimate each machine's ``load`` per quarter hour as a weighted mean of sensor z-scores.

    The reference signal, which sets the sign, is the motor current or else the sensor with the most
    slots. Each sensor correlated with it is weighted by its signed correlation, so the estimate is
    robust to a faulty or missing sensor. The load is null where no sensor contributes.
    """
    node_key = list(NODE_KEY)
    node_series_key = [*NODE_KEY, *SERIES_KEY]
    signals = materialize(
        compute_quarter_hour_z_scores(
            convert_to_common_units(get_machine_readings(readings)),
            node_series_key,
            _MIN_SWING,
        )
    )
    priority = struct(col("unit") == "A", "count", *SERIES_KEY)
    reference_series = (
        signals.filter(all_not_null("z"))
        .groupBy(node_series_key)
        .count()
        .groupBy(node_key)
        .agg(max_by(struct(*SERIES_KEY), priority).alias("series"))
        .select(*node_key, "series.*")
    )
    reference_signals = signals.join(reference_series, node_series_key).select(
        *node_key, "slot", col("z").alias("anchor")
    )
    weight = col("weight")
    weights = (
        signals.join(reference_signals, [*node_key, "slot"])
        .groupBy(node_series_key)
        .agg(safe_corr("z", "anchor").alias("weight"), count("*").alias("shared"))
        .filter(
            (col("shared") >= _MIN_SHARED_SLOTS) & (F.abs(weight) >= _MIN_CORRELATION)
        )
    )
    return (
        signals.join(weights, node_series_key, "left")
        .groupBy(*node_key, "slot")
        .agg((F.sum(weight * col("z")) / F.sum(F.abs(weight))).alias("load"))
    )


def with_regime(loads: DataFrame) -> DataFrame:
    """Add each quarter hour's ``regime``, based on its machine's light and full load levels.

    The levels are the optimal 2-means centroids of the machine's loads. In one dimension this
    reduces to the best split point of the sorted loads, which a cumulative sum finds exactly.
    """
    machine_window = Window.partitionBy(*NODE_KEY)
    cumulative_window = machine_window.orderBy("load", "slot").rowsBetween(
        Window.unboundedPreceding, 0
    )

    def split_aggregate(aggregate: Column) -> tuple[Column, Column]:
        return aggregate.over(cumulative_window), aggregate.over(
            machine_window
        ) - aggregate.over(cumulative_window)

    (light_count, full_count), (light_sum, full_sum) = split_aggregate(
        count("load")
    ), split_aggregate(F.sum("load"))
    light_mean = try_divide(light_sum, light_count)
    full_mean = try_divide(full_sum, full_count)
    separation = light_count * full_count * (full_mean - light_mean) ** 2
    candidate_split = struct(
        separation.alias("separation"),
        light_mean.alias("light"),
        full_mean.alias("full"),
    )
    load_step = F.abs(col("load") - lag("load").over(machine_window.orderBy("slot")))

    levels = col("levels")
    scaled_load = try_divide(
        col("load") - levels["light"], levels["full"] - levels["light"]
    )
    level_gap = levels["full"] - levels["light"]
    has_two_levels = level_gap > _MIN_SEPARATION_IN_STEPS * col("usual_step")
    regime = (
        when(~has_two_levels.eqNullSafe(True), "steady")
        .when(scaled_load < 0.5 - _TRANSITION_BAND, "light_load")
        .when(scaled_load <= 0.5 + _TRANSITION_BAND, "changeover")
        .otherwise("full_load")
    )
    return (
        loads.withColumns({"cut": candidate_split, "step": load_step})
        .withColumn("levels", F.max("cut").over(machine_window))
        .withColumn("usual_step", percentile("step", 0.5).over(machine_window))
        .select(*loads.columns, regime.alias("regime"))
        .filter(all_not_null("load") | (col("regime") == "steady"))
    )
