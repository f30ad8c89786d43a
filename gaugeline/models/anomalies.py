"""Multivariate anomaly scoring of sensor values per machine-hour."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    array_size,
    avg,
    col,
    collect_list,
    count,
    isnotnull,
    lit,
    sort_array,
    stddev_pop,
    struct,
    timestamp_micros,
    try_add,
    try_divide,
    zip_with,
)

from gaugeline.functions.columns import floor_div
from gaugeline.functions.times import HOUR, to_micros
from gaugeline.operators.machines import get_machine_readings
from gaugeline.operators.partitioning import join_lookup
from gaugeline.operators.series import compute_slot_means
from gaugeline.schemas import NODE_KEY, SERIES_KEY
from gaugeline.sources.folders import materialize

_HOURS_PER_BLOCK = 2048


def anomaly_scores(
    readings: DataFrame,
    *,
    core_percent: int = 80,
    min_hours: int = 12,
    ridge: float = 0.1,
) -> DataFrame:
    """Score each complete hour by its squared Mahalanobis distance from the machine's baseline.

    An hour's vector ``z`` holds the standardised hourly means of the machine's core series. Given
    their correlation matrix ``R``, the ``score`` is ``z' (R + ridge * I)^-1 z``. Matrices are
    stored as one row per series, and are aggregated and applied in blocks of hours per machine.

    Args:
        readings: The readings table.
        core_percent: Minimum coverage for a core series, as a percentage of the machine's hours
            that have more than one series.
        min_hours: Minimum number of complete hours (all core series present) to score a machine.
        ridge: Regularisation that keeps the matrix invertible when sensors are collinear.
    """
    means = materialize(
        compute_slot_means(
            get_machine_readings(readings), [*NODE_KEY, *SERIES_KEY], HOUR
        )
    )
    vectors = _build_standardised_vectors(
        _filter_complete_hours(means, core_percent), min_hours
    )
    vectors = vectors.withColumn("block", floor_div("slot", _HOURS_PER_BLOCK))
    node_schema = vectors.select(*NODE_KEY).schema.toDDL()
    block_key = [*NODE_KEY, "block"]
    matrix_schema = f"{node_schema}, row BIGINT, hours BIGINT, cells ARRAY<DOUBLE>"

    def compute_gram_matrix(block: pa.Table) -> pa.Table:
        z = _to_matrix(block["z"])
        rows = block.select(NODE_KEY).take(np.zeros(z.shape[1], np.int64))
        rows = rows.append_column("row", [np.arange(len(rows))])
        rows = rows.append_column("hours", [np.full(len(rows), len(z))])
        return rows.append_column("cells", [list(z.T @ z)])

    def compute_precision_matrix(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("row")
        correlations = _to_matrix(rows["cells"]) / rows["hours"][0].as_py()
        inverse = np.linalg.inv(correlations + ridge * np.eye(len(rows)))
        return rows.drop_columns("cells").append_column("cells", [list(inverse)])

    def score_block(block: pa.Table, matrix_rows: pa.Table) -> pa.Table:
        z = _to_matrix(block["z"])
        precision = _to_matrix(matrix_rows.sort_by("row")["cells"])
        scored = block.select([*NODE_KEY, "slot"])
        scored = scored.append_column(
            "series_count", [np.full(len(z), len(matrix_rows), np.int32)]
        )
        return scored.append_column("score", [np.sum(z @ precision * z, axis=1)])

    zeros = array_repeat(lit(0.0), F.max(array_size("cells")))
    total = aggregate(
        collect_list("cells"), zeros, lambda acc, x: zip_with(acc, x, try_add)
    )
    precisions = (
        vectors.groupBy(block_key)
        .applyInArrow(compute_gram_matrix, matrix_schema)
        .groupBy(*NODE_KEY, "row")
        .agg(F.sum("hours").alias("hours"), total.alias("cells"))
        .groupBy(*NODE_KEY)
        .applyInArrow(compute_precision_matrix, matrix_schema)
    )
    block_precisions = materialize(
        join_lookup(precisions, vectors.select(block_key).distinct(), NODE_KEY)
    )
    cogrouped = vectors.groupBy(block_key).cogroup(block_precisions.groupBy(block_key))
    scores = cogrouped.applyInArrow(
        score_block, f"{node_schema}, slot BIGINT, series_count INT, score DOUBLE"
    )
    hour_start = timestamp_micros(col("slot") * to_micros(HOUR)).alias("hour_start")
    return scores.select(*NODE_KEY, hour_start, "series_count", "score")


def _to_matrix(rows: pa.ChunkedArray) -> np.ndarray:
    return rows.combine_chunks().flatten().to_numpy().reshape(len(rows), -1)


def _filter_complete_hours(means: DataFrame, core_percent: int) -> DataFrame:
    """Keep the core series means for hours in which all of a machine's core series are present."""
    node_key = list(NODE_KEY)
    node_hour_key = [*NODE_KEY, "slot"]
    node_series_key = [*NODE_KEY, *SERIES_KEY]
    multi_series_hours = means.groupBy(node_hour_key).count().filter("count > 1")
    core_series = (
        means.join(multi_series_hours, node_hour_key, "left_semi")
        .groupBy(node_series_key)
        .agg(count("*").alias("present"))
        .join(
            multi_series_hours.groupBy(node_key).agg(count("*").alias("possible")),
            node_key,
        )
        .filter(col("present") * 100 >= col("possible") * core_percent)
        .select(
            *node_series_key,
            count("*").over(Window.partitionBy(node_key)).alias("core_size"),
        )
    )
    return (
        means.join(core_series, node_series_key)
        .withColumn("found", count("*").over(Window.partitionBy(node_hour_key)))
        .filter("found = core_size")
    )


def _build_standardised_vectors(complete_hours: DataFrame, min_hours: int) -> DataFrame:
    window = Window.partitionBy(*NODE_KEY, *SERIES_KEY)
    z = try_divide(
        col("mean") - avg("mean").over(window), stddev_pop("mean").over(window)
    )
    return materialize(
        complete_hours.withColumns({"z": z, "hours": count("*").over(window)})
        .filter(isnotnull("z") & (col("hours") >= min_hours))
        .groupBy(*NODE_KEY, "slot")
        .agg(_collect_list_ordered("z", *SERIES_KEY).alias("z"))
        .filter(array_size("z") >= 2)
    )


def _collect_list_ordered(value_col: str, *order_cols: str) -> Column:
    return sort_array(collect_list(struct(*order_cols, value_col)))[value_col]
