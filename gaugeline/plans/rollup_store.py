"""Queries that export, upsert into and audit the keyed rollup table."""

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gaugeline import schemas
from gaugeline.jobs.fetch import FetchSettings, run_fetch
from gaugeline.jobs.lifecycle import CycleSettings, run_cycle
from gaugeline.jobs.rollup import run_upsert
from gaugeline.operators import rollup_store
from gaugeline.plans import sql_fragments as sql
from gaugeline.plans.rollups import build_rollup_settings
from gaugeline.sources.folders import create_scratch_folder
from gaugeline.sources.inputs import dataset_source, load
from gaugeline.sources.layouts import rollups_table

_STORED_ROLLUPS_CTE = """stored AS (
    SELECT * REPLACE (timestamp_rx AT TIME ZONE 'UTC' AS timestamp_rx), lower(batch) AS grain
    FROM stored_rollups
)"""


def fetch_grain_json(
    spark: SparkSession,
    data_dir: str,
    grains: tuple[str, ...] = ("hour", "DAY", "fortnight"),
) -> DataFrame:
    """Export each requested grain as JSON and return the records with their parsed fields."""
    settings = FetchSettings(
        rollups=dataset_source(data_dir, "stored_rollups"),
        exports=create_scratch_folder(spark, "exports"),
    )
    export_dfs = (
        run_fetch(spark, settings, grain).select(lit(grain).alias("request"), "record")
        for grain in grains
    )
    return rollup_store.with_record_fields(reduce(DataFrame.union, export_dfs))


def rollup_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new rollups into a copy of the stored table and return each row with its outcome."""
    settings = build_rollup_settings(spark, data_dir)
    target_table = rollups_table(spark, settings.rollups, schemas.ROLLUPS)
    target_table.overwrite_partitions(load(spark, data_dir, "stored_rollups"))
    return run_upsert(spark, settings)


MERGED_ROLLUPS_SQL = f"""{sql.WITH_READINGS}, {_STORED_ROLLUPS_CTE}, fresh AS (
    SELECT * REPLACE (mean_measure::FLOAT AS mean_measure), batch AS grain
    FROM ({sql.build_rollup_sql("complete")})
    QUALIFY count(*) OVER (PARTITION BY timestamp_rx, device_name, batch) = 1
)
SELECT * EXCLUDE (grain), 'replaced' AS outcome
FROM fresh SEMI JOIN stored USING (timestamp_rx, device_name, grain)
UNION ALL
SELECT * EXCLUDE (grain), 'inserted'
FROM fresh ANTI JOIN stored USING (timestamp_rx, device_name, grain)
UNION ALL
SELECT * EXCLUDE (grain), 'kept'
FROM stored ANTI JOIN fresh USING (timestamp_rx, device_name, grain)
"""


def rollup_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rollup key conflicts caused by a device's attributes changing within a bucket."""
    return rollup_store.key_conflicts(load(spark, data_dir, "readings"))


KEY_CONFLICTS_SQL = f"""{sql.WITH_READINGS}
SELECT date_trunc(batch, c.timestamp_rx) AS timestamp_rx, device_name, batch,
    count(DISTINCT (device_type, description, unit)) AS variant_count,
    count(DISTINCT unit) AS unit_count, count(*) AS reading_count
FROM complete c, unnest({sql.SIX_GRAINS}) grains(batch)
GROUP BY ALL HAVING variant_count > 1
"""


def rollup_store_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rollups that are missing from the store or inconsistent with the next finer grain."""
    return rollup_store.inconsistent_rollups(load(spark, data_dir, "stored_rollups"))


INCONSISTENT_ROLLUPS_SQL = f"""
WITH {_STORED_ROLLUPS_CTE}, children AS (
    SELECT {sql.SIX_GRAINS}[list_position({sql.SIX_GRAINS}, grain) + 1] AS coarser,
        date_trunc(coarser, timestamp_rx) AS start, *
    FROM stored WHERE coarser IS NOT NULL
), families AS (
    SELECT start AS timestamp_rx, device_name, coarser AS grain, count(*) AS child_count,
        max(nullif(maximum_measure, 'NaN')) AS child_maximum,
        min(nullif(minimum_measure, 'NaN')) AS child_minimum
    FROM children GROUP BY ALL
), parents AS (
    SELECT timestamp_rx, device_name, grain, true AS found,
        max(nullif(maximum_measure, 'NaN')) AS parent_maximum,
        min(nullif(minimum_measure, 'NaN')) AS parent_minimum
    FROM stored GROUP BY ALL
)
SELECT timestamp_rx, device_name, grain AS batch, if(found, 'differs', 'missing') AS problem,
    child_count, child_maximum, child_minimum, parent_maximum, parent_minimum
FROM families LEFT JOIN parents USING (timestamp_rx, device_name, grain)
WHERE found IS NULL OR child_maximum IS DISTINCT FROM parent_maximum
    OR child_minimum IS DISTINCT FROM parent_minimum
"""


def top_daily_swings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three devices per day and sensor type by stored range (max minus min)."""
    return rollup_store.widest_daily_swings(load(spark, data_dir, "stored_rollups"))


WIDEST_SWINGS_SQL = f"""
WITH {_STORED_ROLLUPS_CTE}, swings AS (
    SELECT *, maximum_measure::DOUBLE - minimum_measure::DOUBLE AS swing FROM stored
    WHERE grain = 'day' AND device_type IS NOT NULL AND unit IS NOT NULL
        AND isfinite(maximum_measure) AND isfinite(minimum_measure)
)
SELECT timestamp_rx, device_type, unit, (row_number() OVER (
    PARTITION BY timestamp_rx, device_type, unit ORDER BY swing DESC, device_name))::INT AS place,
    device_name, swing
FROM swings QUALIFY place <= 3
"""


def store_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest readings and then envelopes into a store, apply retention and return its rollups.

    ``raw_count`` is the number of each rollup's readings still in the raw table.
    """
    scratch_dir = create_scratch_folder(spark, "store")
    store_paths = {
        name: f"{scratch_dir}/{name}" for name in ("readings", "rollups", "exports")
    }
    for table, cutoff_month in (("readings", 2), ("envelopes", 3)):
        settings = CycleSettings(
            source=dataset_source(data_dir, table),
            load=table,
            decode=table == "envelopes",
            cutoff=datetime(2024, cutoff_month, 1, tzinfo=UTC),
            **store_paths,
        )
        rollups = run_cycle(spark, settings)
    return rollups


_COUNT_AGGREGATES = """, count(*) AS reading_count,
    count(*) FILTER (r.timestamp_rx >= TIMESTAMP '2024-03-01') AS raw_count"""

LIFECYCLE_ROLLUPS_SQL = sql.build_rollup_sql(
    f"""(({sql.WITH_READINGS} SELECT {sql.READING_COLUMNS} FROM complete)
    UNION ALL ({sql.WITH_DECODED} SELECT {sql.READING_COLUMNS} FROM complete))""",
    more=_COUNT_AGGREGATES,
)
