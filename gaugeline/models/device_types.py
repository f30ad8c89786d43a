"""Predict the type of devices that have none in the registry."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    min_by,
    percentile_approx,
    struct,
    try_divide,
    zeroifnull,
)

from gaugeline.functions.columns import all_not_null
from gaugeline.operators.cleaning import filter_finite_readings
from gaugeline.sources.folders import materialize

# Quantile features are robust to occasional spikes and unit changes.
FEATURES = ("low", "median", "high", "spread", "relative_spread")


def build_device_profiles(readings: DataFrame, min_readings: int = 20) -> DataFrame:
    """Compute each device's :data:`FEATURES` and its most frequently reported type."""
    finite_readings = filter_finite_readings(readings)
    most_frequent_type = min_by("device_type", struct(-col("count"), "device_type"))
    reported_types = (
        finite_readings.groupBy("device_name", "device_type")
        .count()
        .groupBy("device_name")
        .agg(
            F.sum("count").alias("reading_count"),
            most_frequent_type.alias("reported_type"),
        )
        .filter(col("reading_count") >= min_readings)
    )
    measure = col("measure").cast("double")
    quantiles = percentile_approx(measure, [0.1, 0.3, 0.5, 0.7, 0.9], 1000)
    p10, p30, median, p70, p90 = (quantiles[index] for index in range(5))
    relative_spread = zeroifnull(try_divide(p70 - p30, F.abs(p70) + F.abs(p30)))
    feature_exprs = (p10, median, p90, p70 - p30, relative_spread)
    device_features = finite_readings.groupBy("device_name").agg(
        *(expr.alias(name) for name, expr in zip(FEATURES, feature_exprs, strict=True))
    )
    return reported_types.join(device_features, "device_name")


def predict_device_types(
    profiles: DataFrame, devices: DataFrame, seed: int = 0
) -> DataFrame:
    """Return a ``predicted_type`` for each profiled device without a registered type.

    A random forest is trained on the registered devices. Its features use only their measures, so
    the prediction is an independent check of the ``reported_type``.
    """
    registered_types = devices.select("device_name", "device_type")
    joined = materialize(profiles.join(registered_types, "device_name", "left"))
    labelled = joined.filter(all_not_null("device_type"))
    unlabelled = joined.filter(~all_not_null("device_type"))
    output_columns = ("device_name", "reading_count", "reported_type", "predicted_type")
    sample_types = labelled.select("device_type").distinct().take(2)
    if len(sample_types) < 2:
        only_type = lit(sample_types[0].device_type if sample_types else None).cast(
            "string"
        )
        return (
            unlabelled.withColumn("predicted_type", only_type)
            .select(*output_columns)
            .na.drop()
        )

    stages = [
        StringIndexer(inputCol="device_type", outputCol="label"),
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        RandomForestClassifier(
            numTrees=20, maxDepth=8, maxBins=64, bootstrap=False, seed=seed
        ),
        IndexToString(inputCol="prediction", outputCol="predicted_type"),
    ]
    model = Pipeline(stages=stages).fit(labelled)
    model.stages[-1].setLabels(model.stages[0].labels)
    return model.transform(unlabelled.drop("device_type")).select(*output_columns)
