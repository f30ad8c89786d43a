"""Score device-hours for sensor faults with a classifier trained on technicians' reports."""

from datetime import datetime

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    avg,
    coalesce,
    col,
    count,
    lag,
    lit,
    stddev_pop,
    when,
    zeroifnull,
)

from gaugeline.functions.measures import safe_corr
from gaugeline.functions.times import (
    HOUR,
    bucket_start,
    to_micros,
    micros_between,
    add_duration,
)
from gaugeline.sources.folders import materialize

# Features of an hour's positions that capture each fault type: an offset moves them out of range,
# noise raises their variance, drift correlates them with time, and a stuck sensor repeats values.
SYMPTOMS = ("offset", "extreme", "outside_share", "scatter", "trend", "repeat_share")
# One-hour lags of the same features capture a fault that is just ending.
FEATURES = (*SYMPTOMS, *(f"earlier_{name}" for name in SYMPTOMS))

_DEVICE_HOUR_KEY = ["device_name", "hour_start"]
_MISSING_LAG_VALUE = -1.0


def build_hourly_features(positions: DataFrame, min_readings: int = 5) -> DataFrame:
    """Compute :data:`FEATURES` for each device-hour with enough readings, without look-ahead."""
    position = col("position")
    elapsed_hours = micros_between("hour_start", "timestamp_rx") / to_micros(HOUR)
    feature_exprs = (
        F.abs(avg(position)),
        F.max(F.abs(position)),
        avg((F.abs(position) > 1).cast("int")),
        stddev_pop(position),
        F.abs(zeroifnull(safe_corr(position, elapsed_hours))),
        1 - approx_count_distinct("measure", 0.07) / count("*"),
    )
    hourly_features = (
        positions.withColumn("hour_start", bucket_start("timestamp_rx", "hour"))
        .groupBy(_DEVICE_HOUR_KEY)
        .agg(
            count("*").alias("readings"),
            *(
                expr.alias(name)
                for name, expr in zip(SYMPTOMS, feature_exprs, strict=True)
            ),
        )
    )
    device_window = Window.partitionBy("device_name").orderBy("hour_start")
    is_consecutive = lag("hour_start").over(device_window) == add_duration(
        "hour_start", -HOUR
    )
    lag_features = {
        f"earlier_{name}": when(
            is_consecutive, lag(name).over(device_window)
        ).otherwise(_MISSING_LAG_VALUE)
        for name in SYMPTOMS
    }
    return (
        hourly_features.withColumns(lag_features)
        .filter(col("readings") >= min_readings)
        .drop("readings")
    )


def with_fault_label(hourly_features: DataFrame, reports: DataFrame) -> DataFrame:
    """Add a ``faulty`` label indicating whether a closed report overlaps the device-hour.

    To avoid a range join, reports and hours are merged into one timeline per device. An hour is
    faulty if the running maximum of the report end times is later than the hour's start.
    """
    reports_by_start_hour = (
        reports.filter(col("started_at") < col("ended_at"))
        .groupBy("device_name", bucket_start("started_at", "hour").alias("hour_start"))
        .agg(F.max("ended_at").alias("ended_at"))
    )
    latest_end = F.max("ended_at").over(
        Window.partitionBy("device_name").orderBy("hour_start")
    )
    return (
        hourly_features.withColumn("is_case", lit(True))
        .join(reports_by_start_hour, _DEVICE_HOUR_KEY, "full")
        .withColumn("faulty", coalesce(latest_end > col("hour_start"), lit(False)))
        .filter("is_case")
        .select(*hourly_features.columns, "faulty")
    )


def score_hours(examples: DataFrame, split_at: datetime, seed: int = 0) -> DataFrame:
    """Train on the hours that end by ``split_at``, and ``score`` the later ones from 0 to 1."""
    examples = materialize(examples)
    train_df = examples.filter(col("hour_start") <= split_at - HOUR)
    test_df = examples.filter(col("hour_start") >= split_at)
    label = col("faulty").cast("double")
    base_rate = train_df.agg(avg(label)).first()[0] or 0.0
    if base_rate in (0.0, 1.0):
        return test_df.select(
            *_DEVICE_HOUR_KEY, "faulty", lit(base_rate).alias("score")
        )

    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    # Bootstrap sampling depends on row order. Fix the order so later hours cannot affect the model.
    num_partitions = examples.sparkSession.sparkContext.defaultParallelism
    train_df = train_df.repartition(
        num_partitions, *_DEVICE_HOUR_KEY
    ).sortWithinPartitions(_DEVICE_HOUR_KEY)
    model = RandomForestClassifier(
        numTrees=20, maxDepth=6, minInstancesPerNode=10, seed=seed
    ).fit(assembler.transform(train_df.withColumn("label", label)))
    return model.transform(assembler.transform(test_df)).select(
        *_DEVICE_HOUR_KEY, "faulty", vector_to_array("probability")[1].alias("score")
    )
