"""Jobs that encode table rows as messages and quarantine envelopes that fail to decode."""

from pyspark.sql import DataFrame, SparkSession

from gaugeline import schemas
from gaugeline.jobs.upkeep import RegistrySettings, TableSettings
from gaugeline.operators.envelopes import encode_readings, find_invalid_envelopes
from gaugeline.operators.packets import encode_measures, find_unpublishable_measures
from gaugeline.operators.partitioning import small_tasks, spread
from gaugeline.operators.registry import join_registry
from gaugeline.schemas import ATTRIBUTE_COLUMNS, NODE_KEY
from gaugeline.sources.layouts import read_feeds
from gaugeline.sources.tables import Table


def run_publish(spark: SparkSession, settings: RegistrySettings) -> DataFrame:
    """Enrich measures with registry attributes, then write and return them as binary packets."""
    measures = settings.source.read(spark, schemas.BARE_MEASURES)
    devices = settings.devices.read(spark, schemas.DEVICES)
    enriched = join_registry(measures, devices, [*NODE_KEY, *ATTRIBUTE_COLUMNS])
    Table.replaced_with(find_unpublishable_measures(enriched), settings.quarantine)
    return settings.previewed(
        Table.replaced_with(encode_measures(enriched), settings.table).read()
    )


def run_replay_export(spark: SparkSession, settings: TableSettings) -> DataFrame:
    """Export readings as gzipped JSON Lines envelopes for re-ingestion and return the envelopes."""
    readings = settings.source.read(spark, schemas.READINGS)
    envelopes = encode_readings(spread(readings))
    # Gzip files are not splittable, so keep them small.
    with small_tasks(spark):
        table = Table.replaced_with(envelopes, settings.table, "text", "gzip")
    return settings.previewed(table.read())


def run_envelope_quarantine(spark: SparkSession, settings: TableSettings) -> DataFrame:
    """Quarantine and return envelopes that yield incomplete readings, with the failing layer."""
    source = settings.source
    envelopes = (
        read_feeds(spark, source.path)
        if source.format == "table"
        else source.read(spark)
    )
    invalid_envelopes = find_invalid_envelopes(spread(envelopes))
    return settings.previewed(
        Table.replaced_with(invalid_envelopes, settings.table).read()
    )
