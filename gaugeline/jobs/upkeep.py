"""Table maintenance jobs: cleaning, deduplication and device registry updates."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gaugeline import schemas
from gaugeline.operators import cleaning, registry
from gaugeline.operators.partitioning import small_tasks, estimate_task_count
from gaugeline.settings import JobSettings
from gaugeline.sources.inputs import Source
from gaugeline.sources.layouts import readings_table
from gaugeline.sources.tables import Table


@dataclass(frozen=True, kw_only=True)
class TableSettings(JobSettings):
    """Settings for a job that reads one source and overwrites one output table.

    Attributes:
        source: Input source.
        table: Path of the output table.
    """

    source: Source
    table: str


@dataclass(frozen=True, kw_only=True)
class SplitSettings(TableSettings):
    """Settings for a job that also quarantines invalid rows.

    Attributes:
        quarantine: Path of the quarantine table.
    """

    quarantine: str


def run_clean(spark: SparkSession, settings: SplitSettings) -> DataFrame:
    """Split readings into a clean table and a quarantine table listing each row's missing fields.

    Returns the union of both written tables, with ``kept`` set to true for clean rows.
    """
    clean_table = readings_table(spark, settings.table)
    clean_table.recover()
    readings = settings.source.read(spark, schemas.READINGS)
    quarantine = Table.replaced_with(
        cleaning.find_incomplete_readings(readings), settings.quarantine
    )
    clean_table.overwrite(cleaning.filter_complete_readings(readings))
    valid = clean_table.read().withColumns({"kept": lit(True), "missing": lit("")})
    return settings.previewed(
        valid.unionByName(quarantine.read().withColumn("kept", lit(False)))
    )


def run_dedupe(spark: SparkSession, settings: TableSettings) -> DataFrame:
    """Deduplicate redelivered readings, write them to the output table and return them."""
    table = readings_table(spark, settings.table, f"{schemas.READINGS}, copies BIGINT")
    table.recover()
    readings = settings.source.read(spark, schemas.READINGS)
    # Duplicates are rare, so each task holds nearly all of its input rows in memory.
    with small_tasks(spark, estimate_task_count(readings)):
        table.overwrite(cleaning.deduplicate_readings(readings))
    return settings.previewed(table.read())


def run_discovery(spark: SparkSession, settings: TableSettings) -> DataFrame:
    """Write an inventory of the devices found in decoded birth messages."""
    devices = registry.get_announced_devices(
        settings.source.read(spark, schemas.MESSAGES)
    )
    return settings.previewed(Table.replaced_with(devices, settings.table).read())


@dataclass(frozen=True, kw_only=True)
class RegistrySettings(SplitSettings):
    """Settings for a job that requires the device registry.

    Attributes:
        devices: Device registry source.
    """

    devices: Source


def run_registry_merge(spark: SparkSession, settings: RegistrySettings) -> DataFrame:
    """Merge a change log into the device registry and return the updated registry.

    ``devices`` is only read on the initial load; later runs merge incrementally. The latest change
    for each device, including tombstones, is stored next to the table in ``<table>.edits``.
    """
    updates = settings.source.read(spark, schemas.DEVICE_UPDATES)
    quarantine = Table(spark, settings.quarantine, schemas.DEVICE_UPDATES)
    invalid = updates.filter(~registry.is_valid_update())
    quarantine.append(invalid.join(quarantine.read(), "update_id", "left_anti"))

    edits_table = Table(
        spark, f"{settings.table.rstrip('/')}.edits", schemas.DEVICE_UPDATES
    )
    edits_table.recover()
    if (existing := edits_table.read()).isEmpty():
        existing = settings.devices.read(spark, schemas.DEVICES)
    edits_table.overwrite(registry.get_latest_entries(existing, updates))
    merged = Table.replaced_with(
        registry.get_current_registry(edits_table.read()), settings.table
    )
    return settings.previewed(merged.read())
