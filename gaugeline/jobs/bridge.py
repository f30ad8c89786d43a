"""Jobs that route device messages to per-group feeds and launch the bridge and ingest together."""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit
from pyspark.sql.streaming import StreamingQuery

from gaugeline import schemas
from gaugeline.jobs.ingest import IngestSettings, run_ingest, start_ingest
from gaugeline.operators.envelopes import find_unroutable_messages, wrap_messages
from gaugeline.operators.packets import as_messages, with_decoded_payload
from gaugeline.operators.partitioning import spread
from gaugeline.operators.topics import filter_by_group
from gaugeline.settings import JobSettings, SettingsError
from gaugeline.sources import folders
from gaugeline.sources.database import DatabaseTable
from gaugeline.sources.inputs import Source
from gaugeline.sources.layouts import (
    RECEIVE_DATE,
    list_bridged_feeds,
    feed_partition,
    feeds_table,
)
from gaugeline.sources.tables import Table
from gaugeline.streaming.runner import (
    StreamSettings,
    start_file_sink,
    start_previews,
    start_stream,
    supervise,
)


@dataclass(frozen=True, kw_only=True)
class BridgeSettings(StreamSettings):
    """Settings for the bridge job.

    Attributes:
        group: The group whose packets to forward.
        feed: The feed location: a ``table`` folder, or ``kafka`` with a topic prefix.
            The ingest job subscribes by using the same value as its ``source``.
        quarantine: The folder for packets that cannot be decoded.
    """

    group: str
    feed: Source
    quarantine: str

    def __post_init__(self) -> None:
        _validate_feed(self.feed)


def start_bridge(
    spark: SparkSession, settings: BridgeSettings
) -> Iterator[StreamingQuery]:
    """Start the streaming queries that decode one group's packets and forward them as envelopes."""
    packets = filter_by_group(
        settings.source.stream(spark, schemas.PACKETS), settings.group
    )
    decoded = with_decoded_payload(packets)
    feed = settings.feed
    envelopes = wrap_messages(as_messages(decoded))
    if feed.format == "kafka":
        yield start_stream(
            envelopes, settings, lambda batch, _: publish_to_kafka(batch, feed)
        )
    else:
        feed_path = f"{feed.path.rstrip('/')}/{feed_partition(spark, settings.group)}"
        yield start_file_sink(envelopes.select("value"), settings, feed_path, "text")
    invalid_packets = decoded.filter(col("status") != "ok").select(
        *packets.columns, "status"
    )
    yield start_file_sink(
        invalid_packets, settings.for_side_output("quarantine"), settings.quarantine
    )
    yield from start_previews(envelopes, settings)


def run_bridge(spark: SparkSession, settings: BridgeSettings) -> None:
    """Forward one group's binary packets to its feed as envelopes, until stopped or drained."""
    supervise(settings, lambda: start_bridge(spark, settings))


@dataclass(frozen=True, kw_only=True)
class RouteSettings(JobSettings):
    """Settings for routing a table of decoded messages.

    Attributes:
        source: The decoded messages, which may span multiple groups.
        feed: The feed location, in the same format as for the bridge job.
        quarantine: The folder for messages missing a group or a payload.
        load: The load ID for this batch of messages. Table feeds append each load only once.
    """

    source: Source
    feed: Source
    quarantine: str
    load: str

    def __post_init__(self) -> None:
        _validate_feed(self.feed)


def run_route(spark: SparkSession, settings: RouteSettings) -> None:
    """Wrap decoded messages in envelopes and append each to its group's feed."""
    messages = settings.source.read(spark, schemas.MESSAGES)
    quarantine = Table(spark, settings.quarantine, f"{schemas.MESSAGES}, reason STRING")
    quarantine.append(find_unroutable_messages(messages), settings.load)
    envelopes = settings.previewed(wrap_messages(spread(messages)))
    feed = settings.feed
    if feed.format == "kafka":
        publish_to_kafka(envelopes, feed)
        return
    feeds = feeds_table(spark, feed.path)
    if (
        bridged_feeds := list_bridged_feeds(spark, feed.path)
    ) and bridged_feeds & feeds.partitions_of(envelopes):
        raise SettingsError(
            f"subscribers would not see what is added to a bridge's feed: {feed.path}"
        )
    feeds.append(envelopes, settings.load)


@dataclass(frozen=True, kw_only=True)
class LaunchSettings(JobSettings):
    """Settings for running the bridge and ingest jobs as one application.

    Attributes:
        bridge: The bridge settings. In JSON, either inline or a path to a separate settings file.
        ingest: The ingest settings, inline or as a path. Must subscribe to the bridge's feed.
    """

    bridge: BridgeSettings
    ingest: IngestSettings

    def __post_init__(self) -> None:
        bridge_output = (
            self.bridge.feed.format,
            self.bridge.feed.path,
            self.bridge.group,
        )
        if (
            self.ingest.source.format,
            self.ingest.source.path,
            self.ingest.group,
        ) != bridge_output:
            raise SettingsError(
                "the ingest must subscribe to the feed that the bridge writes"
            )
        if self.bridge.drain != self.ingest.drain:
            raise SettingsError("either both stages drain, or neither does")


def run_launch(spark: SparkSession, settings: LaunchSettings) -> None:
    """Run bridge and ingest together, from binary packets to the readings table.

    Each stage resumes from its checkpoint if one exists. Otherwise it reprocesses its input from
    the beginning with empty outputs, after any previous output is moved to ``<folder>.expired``.
    """
    bridge, ingest = settings.bridge, settings.ingest
    bridge_checkpoint_missing = not folders.exists(spark, bridge.checkpoint)
    if not folders.exists(spark, ingest.checkpoint):
        _reset_ingest_output(spark, ingest)
    elif bridge_checkpoint_missing:
        raise SettingsError(
            "a fresh bridge would forward again what the resumed ingest has stored"
        )
    if bridge_checkpoint_missing:
        _move_previous_output(spark, bridge.quarantine)
        if bridge.feed.format == "table":
            folders.archive_subfolders(
                spark, bridge.feed.path, [feed_partition(spark, bridge.group)]
            )
    if settings.bridge.drain:
        run_bridge(spark, settings.bridge)
        run_ingest(spark, settings.ingest)
    else:
        supervise(
            settings.ingest,
            lambda: start_bridge(spark, settings.bridge),
            lambda: start_ingest(spark, settings.ingest),
        )


def publish_to_kafka(envelopes: DataFrame, feed: Source) -> None:
    """Publish envelopes to per-group Kafka topics with at-least-once delivery."""
    records = envelopes.select(concat(lit(feed.path), "feed").alias("topic"), "value")
    records.write.format("kafka").options(**feed.options).save()


def _reset_ingest_output(spark: SparkSession, ingest: IngestSettings) -> None:
    """Archive previous ingest output. Database tables cannot be archived, so raise if non-empty."""
    if not ingest.database:
        _move_previous_output(spark, ingest.table)
        return
    table = DatabaseTable(spark, ingest.database, ingest.table, schemas.READINGS)
    table.create()
    if not table.is_empty():
        raise SettingsError(
            f"a fresh launch needs an empty table, but {ingest.table} has rows"
        )


def _move_previous_output(spark: SparkSession, path: str) -> None:
    names = folders.list_child_names(spark, path, (f"{RECEIVE_DATE}=", "part-", "_"))
    folders.archive_subfolders(spark, path, names)


def _validate_feed(feed: Source) -> None:
    if feed.format not in ("table", "kafka"):
        raise SettingsError(
            f"feeds are kept in a table or on kafka, not in {feed.format}"
        )
