"""Device registry lookups, updates, and reconciliation against readings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    bool_or,
    col,
    count,
    get,
    greatest,
    lead,
    least,
    lit,
    max_by,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from gaugeline.functions.columns import any_of, with_pushdown_barrier, all_not_null
from gaugeline.functions.layers import parse_metric_value
from gaugeline.functions.measures import is_finite
from gaugeline.operators.ordered import SlicedSequences, join_as_of
from gaugeline.operators.partitioning import join_lookup
from gaugeline.operators.topics import with_node, with_segments
from gaugeline.schemas import (
    ATTRIBUTE_COLUMNS,
    DEVICE_COLUMNS,
    DEVICE_VARIANT_KEY,
    NODE_KEY,
    SERIES_KEY,
)
from gaugeline.sources.folders import materialize


def join_registry(
    measures: DataFrame, devices: DataFrame, columns: Sequence[str] = ATTRIBUTE_COLUMNS
) -> DataFrame:
    """Left join registry columns onto measures and flag whether the device is ``registered``."""
    entries = devices.select("device_name", *columns, lit(True).alias("registered"))
    return join_lookup(measures, entries, ["device_name"], "left").select(
        *measures.columns, *columns, all_not_null("registered").alias("registered")
    )


def get_normal_ranges(devices: DataFrame) -> DataFrame:
    """Return ``low_bound`` and ``high_bound`` for each series with exactly two finite bounds."""
    first_bound = get("bounds", 0)
    second_bound = get("bounds", 1)
    return devices.filter(
        all_not_null(*SERIES_KEY)
        & (array_size("bounds") == 2)
        & is_finite(first_bound)
        & is_finite(second_bound)
    ).select(
        *SERIES_KEY,
        least(first_bound, second_bound).alias("low_bound"),
        greatest(first_bound, second_bound).alias("high_bound"),
    )


def is_valid_update() -> Column:
    """Return whether an update has a device, a timestamp and a known change kind; never null."""
    is_known_kind = col("change_kind").isin("set", "remove")
    return all_not_null("device_name", "changed_at", "change_kind") & is_known_kind


def get_latest_entries(entries: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each device's latest valid update by effective time, or its entry if it has none.

    Removals are kept as tombstones, so a late-arriving older update cannot restore a device.
    The result can be passed back as ``entries``: batches are idempotent and order-independent.
    """
    value_columns = [name for name in DEVICE_COLUMNS if name != "device_name"]
    order_columns = ("changed_at", "update_id")
    latest_entry = max_by(
        struct(*value_columns, "change_kind", *order_columns), struct(*order_columns)
    )
    return (
        entries.unionByName(updates.filter(is_valid_update()), allowMissingColumns=True)
        .groupBy("device_name")
        .agg(latest_entry.alias("entry"))
        .select("device_name", "entry.*")
    )


def get_current_registry(entries: DataFrame) -> DataFrame:
    """Return the non-removed devices from :func:`get_latest_entries`, with their ``update_id``."""
    is_removed = col("change_kind").eqNullSafe("remove")
    return entries.filter(~is_removed).select(*DEVICE_COLUMNS, "update_id")


def join_registry_as_of(
    measures: DataFrame, devices: DataFrame, updates: DataFrame
) -> DataFrame:
    """Join each measure to its device's registered attributes as of its ``timestamp``.

    ``source`` gives their origin: an ``update`` (see ``update_id``) or the initial ``registry``.
    The attributes are null if the device was ``removed`` or is ``unknown``.
    """
    valid_updates = updates.filter(is_valid_update()).select(
        "device_name",
        col("changed_at").alias("timestamp"),
        struct("update_id", "change_kind", *ATTRIBUTE_COLUMNS).alias("edit"),
    )
    joined = join_as_of(measures, valid_updates, ["device_name"], "timestamp", "edit")
    update = col("edit")
    is_set = update["change_kind"] == "set"
    source = (
        when(is_set, "update")
        .when(update.isNotNull(), "removed")
        .when(col("registered"), "registry")
        .otherwise("unknown")
    )
    return join_registry(joined, devices).select(
        *measures.columns,
        *(
            when(is_set, update[name]).when(update.isNull(), col(name)).alias(name)
            for name in ATTRIBUTE_COLUMNS
        ),
        source.alias("source"),
        update["update_id"].alias("update_id"),
    )


def reconcile_devices(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Return each device's ``status``: ``unregistered``, ``silent``, ``mismatch`` or ``ok``."""
    reading_stats = (
        readings.filter(all_not_null("device_name"))
        .groupBy(*DEVICE_VARIANT_KEY)
        .agg(count("*").alias("readings"), F.max("timestamp_rx").alias("last_rx"))
    )
    entries = devices.select("device_name", struct(*ATTRIBUTE_COLUMNS).alias("entry"))
    is_mismatch = any_of(col(name) != col("entry")[name] for name in ATTRIBUTE_COLUMNS)
    totals = (
        join_lookup(reading_stats, entries, ["device_name"], "left")
        .unionByName(entries, allowMissingColumns=True)
        .groupBy("device_name")
        .agg(
            bool_or(all_not_null("entry")).alias("registered"),
            zeroifnull(F.sum("readings")).alias("reading_count"),
            zeroifnull(F.sum(when(is_mismatch, col("readings")))).alias(
                "mismatch_count"
            ),
            F.max("last_rx").alias("last_rx"),
        )
    )
    status = (
        when(~col("registered"), "unregistered")
        .when(col("reading_count") == 0, "silent")
        .when(col("mismatch_count") > 0, "mismatch")
        .otherwise("ok")
    )
    return totals.select(
        "device_name",
        status.alias("status"),
        "reading_count",
        "mismatch_count",
        "last_rx",
    )


def build_attribute_history(readings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of device attributes, as numbered versions with no gaps.

    Ties on receive time are broken by the greatest combination of attributes.
    """
    device_key = ["device_name"]
    observations = (
        readings.filter(all_not_null("timestamp_rx", *DEVICE_VARIANT_KEY))
        .groupBy("timestamp_rx", *device_key)
        .agg(F.max(struct(*ATTRIBUTE_COLUMNS)).alias("attributes"))
    )
    runs = materialize(
        SlicedSequences.by_time(observations, device_key, "timestamp_rx").runs(
            "attributes"
        )
    )
    periods = SlicedSequences.by_time(runs, device_key, "started_at").with_neighbours(
        lambda window: {"valid_to": lead("started_at").over(window)}, after=1
    )
    versions = SlicedSequences.by_time(periods, device_key, "started_at").with_running(
        totals={"version": lit(1)}
    )
    return versions.select(
        *device_key,
        "version",
        "attributes.*",
        col("started_at").alias("valid_from"),
        col("ended_at").alias("last_seen"),
        "valid_to",
    )


def get_announced_devices(
    messages: DataFrame, profile_metric: str = "ATTR/profile"
) -> DataFrame:
    """Return every device that has sent a birth message, with its latest announced attributes.

    All attributes come from the latest parseable profile. Ties go to the higher ``message_id``
    (output as ``birth_id``), then to the later metric. ``first_ms`` and ``last_ms`` span all births.
    """
    sent_ms = col("payload.timestamp")
    births = with_segments(
        with_node(messages.filter(all_not_null(sent_ms))), "message_type", "device_name"
    )
    births = births.filter(
        (col("message_type") == "DBIRTH") & all_not_null("device_name")
    )
    matching_metrics = F.filter(
        "payload.metrics", lambda metric: metric["name"] == profile_metric
    )
    parsed_profiles = array_compact(
        transform(matching_metrics, lambda metric: parse_metric_value(metric["value"]))
    )
    attributes = (col("profile")[name].alias(name) for name in ATTRIBUTE_COLUMNS)
    entry = when(all_not_null("profile"), struct(sent_ms, "message_id", *attributes))
    return (
        births.withColumn(
            "profile", with_pushdown_barrier(try_element_at(parsed_profiles, lit(-1)))
        )
        .groupBy(*NODE_KEY, "device_name")
        .agg(
            *(F.max(entry)[name].alias(name) for name in ATTRIBUTE_COLUMNS),
            F.max(entry)["message_id"].alias("birth_id"),
            F.min(sent_ms).alias("first_ms"),
            F.max(sent_ms).alias("last_ms"),
        )
    )
