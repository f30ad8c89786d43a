"""Partitioning and skew-handling helpers that balance work across tasks."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, explode, least, lit, pmod, sequence

from gaugeline.functions.columns import floor_div

_COPIES_PER_BLOCK = 10_000
_ROWS_PER_CHUNK = 4096
_ROWS_PER_TASK = 250_000
_TASK_BYTES = {
    "spark.sql.files.maxPartitionBytes": 2**23,
    "spark.sql.files.openCostInBytes": 2**18,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 2**24,
}
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def estimate_task_count(rows: DataFrame) -> int:
    """Count the rows and estimate how many tasks are needed to group or sort them in memory."""
    row_count = rows.count()
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(
        -(-row_count // _ROWS_PER_TASK), min(row_count // _ROWS_PER_CHUNK, num_cores), 2
    )


@contextmanager
def small_tasks(spark: SparkSession, shuffle_partitions: int = 1) -> Iterator[None]:
    """Temporarily cap file and shuffle partition sizes and set a minimum shuffle partition count.

    Readings are over ten times larger in memory than in Parquet, so sorting or grouping a
    default-sized partition spills to disk. The session's settings are restored on exit.
    """
    parse_bytes = (
        spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    )
    original_conf = {
        name: spark.conf.get(name) for name in (*_TASK_BYTES, _SHUFFLE_PARTITIONS)
    }
    try:
        for name, max_bytes in _TASK_BYTES.items():
            spark.conf.set(name, min(parse_bytes(original_conf[name]), max_bytes))
        num_partitions = max(
            int(original_conf[_SHUFFLE_PARTITIONS]), shuffle_partitions
        )
        spark.conf.set(_SHUFFLE_PARTITIONS, num_partitions)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    Streams and inputs that already have at least one partition per core are not shuffled.
    """
    if rows.isStreaming or not is_underpartitioned(rows):
        return rows
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)


def is_underpartitioned(rows: DataFrame) -> bool:
    """Return whether the DataFrame has fewer partitions than the cluster has cores."""
    return (
        rows.rdd.getNumPartitions() < rows.sparkSession.sparkContext.defaultParallelism
    )


def repartition_in_chunks(rows: DataFrame, position: Column) -> DataFrame:
    """Distribute chunks of consecutive rows round-robin, with one partition per core.

    Consecutive log rows mostly share a receive date. Keeping them together avoids having every
    task write a small file for every date.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    partition_id = pmod(floor_div(position, _ROWS_PER_CHUNK), num_cores)
    return rows.repartitionById(num_cores, partition_id.cast("int"))


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed rows to a lookup table that has few rows per key.

    Spark broadcasts the lookup table if its measured size is under the broadcast threshold.
    Otherwise it shuffles both sides, and adaptive query execution (AQE) splits a hot key across
    tasks. AQE skips this if a step before or after the join relies on the same partitioning, so a
    downstream window or aggregation would silently inherit the skew. Adding a hash of the keys as
    an extra join key gives the join a partitioning that no other step can reuse.
    """
    if any(dict(rows.dtypes)[key] != dict(lookup.dtypes)[key] for key in keys):
        raise TypeError(
            f"equal keys hash differently unless their types are the same: {keys}"
        )
    rows, lookup = (side.withColumn("_hash", F.hash(*keys)) for side in (rows, lookup))
    return rows.join(lookup, [*keys, "_hash"], how).drop("_hash")


def repeat_rows(rows: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row by the positive count in ``count_col``, then drop that column.

    Rows with very large counts are split into blocks that are exploded in parallel.
    """
    copies = col(count_col)
    block_offset = explode(sequence(lit(0), copies - 1, lit(_COPIES_PER_BLOCK)))
    blocks = (
        rows.filter(copies > _COPIES_PER_BLOCK)
        .withColumn("_done", block_offset)
        # Set the partition count explicitly, or AQE would coalesce these small partitions.
        .repartition(rows.sparkSession.sparkContext.defaultParallelism)
        .withColumn(count_col, least(copies - col("_done"), lit(_COPIES_PER_BLOCK)))
        .drop("_done")
    )
    return (
        rows.filter(copies <= _COPIES_PER_BLOCK)
        .union(blocks)
        .withColumn("_copy", explode(array_repeat(lit(0), copies.cast("int"))))
        .drop(count_col, "_copy")
    )
