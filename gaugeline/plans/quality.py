"""Queries for cleaning, deduplication, retention and completeness checks on the readings table."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from gaugeline.jobs import retention, upkeep
from gaugeline.operators import cleaning
from gaugeline.plans import sql_fragments as sql
from gaugeline.sources.folders import create_scratch_folder
from gaugeline.sources.inputs import dataset_source, load
from gaugeline.sources.layouts import readings_table


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all clean and quarantined readings, listing the missing fields of each."""
    scratch_dir = create_scratch_folder(spark, "clean")
    settings = upkeep.SplitSettings(
        source=dataset_source(data_dir, "readings"),
        table=f"{scratch_dir}/clean",
        quarantine=f"{scratch_dir}/quarantine",
    )
    return upkeep.run_clean(spark, settings)


CLEANED_READINGS_SQL = f"""{sql.WITH_READINGS}
SELECT *, {sql.IS_COMPLETE} AS kept, concat_ws(',',
    if(timestamp IS NULL, 'timestamp', NULL), if(timestamp_rx IS NULL, 'timestamp_rx', NULL),
    if(topic IS NULL, 'topic', NULL), if(device_name IS NULL, 'device_name', NULL),
    if(device_type IS NULL, 'device_type', NULL), if(description IS NULL, 'description', NULL),
    if(measure IS NULL OR isnan(measure), 'measure', NULL), if(unit IS NULL, 'unit', NULL)
) AS missing
FROM every_reading
"""


def dedupe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings, keeping the earliest receive time and a delivery count for each."""
    settings = upkeep.TableSettings(
        source=dataset_source(data_dir, "readings"),
        table=create_scratch_folder(spark, "deduplicated"),
    )
    return upkeep.run_dedupe(spark, settings)


DEDUPLICATED_READINGS_SQL = f"""{sql.WITH_READINGS}
SELECT * REPLACE (min(timestamp_rx) AS timestamp_rx), count(*) AS copies
FROM every_reading WHERE timestamp IS NOT NULL AND device_name IS NOT NULL GROUP BY ALL
UNION ALL
SELECT *, 1 FROM every_reading WHERE timestamp IS NULL OR device_name IS NULL
"""


def retention_compaction(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2024, 3, 1, tzinfo=UTC),
) -> DataFrame:
    """Expire rows before ``cutoff`` in a copy of the readings and report outcomes per date."""
    scratch_dir = create_scratch_folder(spark, "retention")
    settings = retention.RetentionSettings(
        table=f"{scratch_dir}/readings", archive=f"{scratch_dir}/archive", cutoff=cutoff
    )
    readings_table(spark, settings.table).append(load(spark, data_dir, "readings"))
    return retention.run_retention(spark, settings)


RETENTION_REPORT_SQL = f"""{sql.WITH_READINGS}, fates AS (
    SELECT *, CASE WHEN timestamp_rx IS NULL OR timestamp_rx >= TIMESTAMP '2024-03-01' THEN 'raw'
        WHEN {sql.IS_COMPLETE} THEN 'archived' ELSE 'discarded' END AS fate
    FROM every_reading
)
SELECT timestamp_rx::DATE AS receive_date, count(*) FILTER (fate = 'raw') AS raw_rows,
    count(DISTINCT (hour(timestamp_rx), device_name, device_type, description, unit))
        FILTER (fate = 'archived') AS archive_rows,
    count(*) FILTER (fate = 'archived') AS archived_readings,
    count(*) FILTER (fate = 'discarded') AS discarded_rows
FROM fates GROUP BY ALL
"""


def completeness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per day and group how many readings the rollup drops, with null counts by column."""
    return cleaning.build_completeness_report(load(spark, data_dir, "readings"))


COMPLETENESS_SQL = f"""{sql.WITH_READINGS}
SELECT timestamp_rx::DATE AS receive_date, nullif(split_part(topic, '/', 2), '') AS group_id,
    count(*) AS row_count, count(*) FILTER ({sql.IS_COMPLETE}) AS complete_count,
    count(*) - count(timestamp) AS null_timestamp,
    count(*) - count(timestamp_rx) AS null_timestamp_rx,
    count(*) - count(topic) AS null_topic,
    count(*) - count(device_name) AS null_device_name,
    count(*) - count(device_type) AS null_device_type,
    count(*) - count(description) AS null_description,
    count(*) - count(measure) AS null_measure,
    count(*) - count(unit) AS null_unit,
    count(*) FILTER (isnan(measure)) AS nan_measure,
    count(*) FILTER (isinf(measure)) AS infinite_measure
FROM every_reading GROUP BY ALL
"""
