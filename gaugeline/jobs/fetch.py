"""Export the stored rollups for one grain as JSON records."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gaugeline import schemas
from gaugeline.operators.rollup_store import as_json_records, of_grain
from gaugeline.settings import JobSettings
from gaugeline.sources.database import Database, DatabaseTable
from gaugeline.sources.inputs import Source
from gaugeline.sources.layouts import export_table, read_grain

logger = logging.getLogger(__name__)


@dataclass(frozen=True, kw_only=True)
class FetchSettings(JobSettings):
    """Settings for the fetch job.

    Attributes:
        rollups: The rollup table. If ``database`` is set, ``path`` is the table name.
        exports: The base output folder. Each request is written to its own subfolder.
        database: The relational database that contains the table.
    """

    rollups: Source
    exports: str
    database: Database | None = None


def run_fetch(spark: SparkSession, settings: FetchSettings, grain: str) -> DataFrame:
    """Write one JSON line per rollup of a grain, or one error record, and return the lines."""
    output_table = export_table(spark, settings.exports, grain)
    output_table.overwrite(as_json_records(fetch_grain(spark, settings, grain)))
    logger.info("exported %r to %s", grain, output_table.path)
    return settings.previewed(output_table.read())


def fetch_grain(spark: SparkSession, settings: FetchSettings, grain: str) -> DataFrame:
    """Read the stored rollups for a grain. The grain name is case-insensitive."""
    source = settings.rollups
    if settings.database:
        table = DatabaseTable(
            spark, settings.database, source.path, schemas.KEYED_ROLLUPS
        )
        rollups = table.read(batch=grain) if grain.isalpha() else table.read()
    elif source.format == "table":
        rollups = read_grain(spark, source.path, grain)
    else:
        rollups = source.read(spark)
    return of_grain(rollups, grain)
