"""End-to-end job that turns raw envelopes into exported statistics."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gaugeline.jobs.fetch import FetchSettings, fetch_grain, run_fetch
from gaugeline.jobs.ingest import IngestSettings, run_ingest
from gaugeline.jobs.rollup import GrainSettings, RollupSettings, rebuild_rollups
from gaugeline.sources.inputs import Source


@dataclass(frozen=True, kw_only=True)
class ExportSettings(GrainSettings):
    """Settings for the end-to-end export job.

    Attributes:
        source: The input envelopes.
        folder: The base folder for ``readings``, ``rollups``, ``conflicts`` and ``exports``.
        grain: The grain to export.
    """

    source: Source
    folder: str
    grain: str = "hour"


def run_export(spark: SparkSession, settings: ExportSettings) -> DataFrame:
    """Ingest envelopes, roll up the readings, then export and return the rollups for one grain.

    Every stage is idempotent, so the job can be rerun after an interruption at any point.
    """
    base_dir = settings.folder
    readings, rollups = (
        Source(format="table", path=f"{base_dir}/{name}")
        for name in ("readings", "rollups")
    )
    ingest_settings = IngestSettings(
        source=settings.source,
        table=readings.path,
        checkpoint=f"{base_dir}/checkpoint",
        drain=True,
    )
    rollup_settings = RollupSettings(
        readings=readings,
        rollups=rollups.path,
        conflicts=f"{base_dir}/conflicts",
        grains=settings.grains,
    )
    fetch_settings = FetchSettings(
        rollups=rollups, exports=f"{base_dir}/exports", verbose=settings.verbose
    )
    run_ingest(spark, ingest_settings)
    rebuild_rollups(spark, rollup_settings)
    run_fetch(spark, fetch_settings, settings.grain)
    return fetch_grain(spark, fetch_settings, settings.grain)
