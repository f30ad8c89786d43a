"""Incremental data lifecycle job: ingest a batch, roll it up, expire old readings and export."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from gaugeline import schemas
from gaugeline.functions.times import HOUR, slot_index
from gaugeline.jobs.rollup import GrainSettings
from gaugeline.operators.cleaning import filter_complete_readings
from gaugeline.operators.envelopes import decode_envelopes
from gaugeline.operators.partitioning import spread, estimate_task_count
from gaugeline.operators.rollup_store import as_json_records
from gaugeline.operators.rollups import (
    SUB_HOUR_GRAINS,
    Grains,
    merge_in_table_order,
    repartition_and_summarize,
    materialize_summaries,
    with_mean,
)
from gaugeline.settings import SettingsError
from gaugeline.sources.inputs import Source
from gaugeline.sources.layouts import (
    readings_table,
    filter_by_receive_date,
    rollups_table,
)
from gaugeline.sources.tables import LOAD_COLUMN, Table


@dataclass(frozen=True, kw_only=True)
class CycleSettings(GrainSettings):
    """Settings for one run of the lifecycle job.

    Attributes:
        source: The input batch. If omitted, the job only expires readings and exports rollups.
        load: The load ID for the batch. Each load is ingested only once.
        decode: Whether the batch contains envelopes instead of readings.
        readings: The path of the raw table.
        rollups: The path of the rollup table.
        exports: The output folder for gzipped JSON Lines files, with one record per rollup.
        cutoff: Readings received before this time are deleted from the raw table.
    """

    source: Source | None = None
    load: str | None = None
    decode: bool = False
    readings: str
    rollups: str
    exports: str
    cutoff: datetime

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.source and not self.load:
            raise SettingsError(
                "a delivery needs a name in load, so that it counts only once"
            )


def run_cycle(spark: SparkSession, settings: CycleSettings) -> DataFrame:
    """Append a batch, merge it into the rollups, delete expired readings and export the rollups.

    Each load is merged into the rollups exactly once, before its readings can expire. The rollups
    therefore retain their history at every grain while still accepting late-arriving readings,
    and an interrupted cycle can safely be rerun.

    Returns the rollups, with a ``raw_count`` of their readings that remain in the raw table.
    """
    raw_table = readings_table(spark, settings.readings)
    rollup_table = rollups_table(spark, settings.rollups)
    raw_table.recover()
    rollup_table.recover()
    if settings.source:
        raw_table.append(_read_delivery(spark, settings), settings.load)
    load_ids = raw_table.labels
    for load_id in sorted(set(load_ids) - set(rollup_table.labels)):
        readings = raw_table.with_partition_columns().filter(
            col(LOAD_COLUMN) == load_id
        )
        new_rollups = with_mean(materialize_summaries(readings, settings.grains))
        rollup_table.upsert(new_rollups, _merge_rollups, load_id, arranged=True)

    is_expired = col("timestamp_rx") < settings.cutoff
    candidates = filter_by_receive_date(raw_table, None, settings.cutoff).filter(
        col(LOAD_COLUMN).isin(load_ids)
    )
    if affected_partitions := raw_table.partitions_of(candidates.filter(is_expired)):
        retained = candidates.filter(
            ~is_expired & raw_table.partition_name().isin(sorted(affected_partitions))
        )
        raw_table.replace_partitions(affected_partitions, retained)

    rollups = rollup_table.read()
    output_table = Table(
        spark, settings.exports, "record STRING", file_format="text", compression="gzip"
    )
    output_table.overwrite_partitions(as_json_records(rollups), arranged=True)
    result = _with_raw_count(rollups, raw_table.read(), settings.grains)
    return settings.previewed(
        result.select(*schemas.ROLLUP_COLUMNS, "reading_count", "raw_count")
    )


def _merge_rollups(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    return with_mean(merge_in_table_order(stored.unionByName(fresh)))


def _with_raw_count(
    rollups: DataFrame, readings: DataFrame, grains: Grains
) -> DataFrame:
    join_keys = list(schemas.column_names(schemas.BUCKETS))
    num_partitions = estimate_task_count(readings)
    hour_index = slot_index("timestamp_rx", HOUR)
    counts = repartition_and_summarize(
        filter_complete_readings(readings), grains, num_partitions
    )
    counts = counts.select(*join_keys, col("reading_count").alias("raw_count"))
    # Most rows are second or minute rollups older than any raw reading, so they can skip the join.
    predates_raw = hour_index < lit(readings.agg(F.min(hour_index)).first()[0])
    skip_join = (col("batch").isin(*SUB_HOUR_GRAINS) & predates_raw).eqNullSafe(True)
    return (
        rollups.filter(~skip_join)
        .repartition(num_partitions, *join_keys)
        .join(counts.repartition(num_partitions, *join_keys), join_keys, "left")
        .unionByName(rollups.filter(skip_join), allowMissingColumns=True)
        .withColumn("raw_count", zeroifnull("raw_count"))
    )


def _read_delivery(spark: SparkSession, settings: CycleSettings) -> DataFrame:
    if settings.decode:
        return decode_envelopes(spread(settings.source.read(spark, schemas.ENVELOPES)))
    return settings.source.read(spark, schemas.READINGS)
