"""Start and supervise streaming queries that can stop at any point and resume from a checkpoint."""

import logging
import time
from collections.abc import Callable, Iterable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace
from typing import Self

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gaugeline.settings import JobSettings, SettingsError
from gaugeline.sources import folders
from gaugeline.sources.inputs import Source

logger = logging.getLogger(__name__)

_MAX_RETRY_SECONDS = 300


@dataclass(frozen=True, kw_only=True)
class StreamSettings(JobSettings):
    """Settings common to all streaming jobs.

    Attributes:
        source: The streaming input source.
        checkpoint: The checkpoint directory, on shared storage, where Spark records progress.
        interval_seconds: The trigger interval between micro-batches.
        drain: Whether to stop after processing all input that was available at startup.
        retries: The maximum number of consecutive reconnection attempts after a failure.
        retry_seconds: The initial backoff delay, which doubles with each retry.
    """

    source: Source
    checkpoint: str
    interval_seconds: float = 1.0
    drain: bool = False
    retries: int = 0
    retry_seconds: float = 1.0

    def for_side_output(self, name: str) -> Self:
        """Return a copy for an additional query in the same job, which needs its own checkpoint."""
        return replace(self, checkpoint=f"{self.checkpoint.rstrip('/')}/{name}")


def start_stream(
    stream_df: DataFrame,
    settings: StreamSettings,
    process_batch: Callable[[DataFrame, str], None],
    *,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and a label that is stable across replays.

    Spark replays the micro-batch that was running when a job stopped. Using the label as an
    idempotency key gives exactly-once writes. The label includes the query ID, so a second stream
    writing to the same table, or a run from a new checkpoint, is never mistaken for a replay.
    """

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        process_batch(batch_df, f"stream-{query_id}-{batch_id}")

    return (
        _build_stream_writer(stream_df, settings)
        .outputMode(output_mode)
        .foreachBatch(on_batch)
        .start()
    )


def start_file_sink(
    stream_df: DataFrame,
    settings: StreamSettings,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append each row exactly once to a directory that only this stream writes to.

    The sink skips batch IDs already committed to its directory, so using a new checkpoint with a
    non-empty directory would silently lose rows. That case raises ``SettingsError``.
    """
    spark = stream_df.sparkSession
    if not folders.exists(spark, settings.checkpoint) and folders.list_child_names(
        spark, path, ""
    ):
        raise SettingsError(
            f"a stream with a new checkpoint needs an empty folder, not {path}"
        )
    writer = _build_stream_writer(stream_df, settings).format(file_format)
    return (writer.partitionBy(*partition_by) if partition_by else writer).start(path)


def start_previews(
    stream_df: DataFrame, settings: StreamSettings
) -> Iterable[StreamingQuery]:
    """In verbose mode, yield a query that prints the first rows of each non-empty micro-batch."""

    def preview_batch(batch_df: DataFrame, label: str) -> None:
        if not batch_df.isEmpty():
            settings.previewed(batch_df)

    if settings.verbose:
        yield start_stream(
            stream_df, settings.for_side_output("preview"), preview_batch
        )


def supervise(
    settings: StreamSettings, *query_factories: Callable[[], Iterable[StreamingQuery]]
) -> None:
    """Run queries until all are drained or one is stopped, restarting all of them if one fails.

    Startup failures, such as a source that is not available yet, are also retried. Only
    consecutive failures count against ``retries``: completing a micro-batch resets the count.
    """
    failures = 0
    while True:
        with ExitStack() as stack:
            queries, current_query = [], None
            try:
                for query in (
                    query for factory in query_factories for query in factory()
                ):
                    stack.callback(query.stop)
                    queries.append(query)
                while queries:
                    if not (current_query := queries.pop(0)).awaitTermination(1):
                        queries.append(current_query)
                    elif not settings.drain:
                        break
                return
            except (PySparkException, Py4JJavaError) as error:
                failures = (
                    1
                    if current_query and current_query.recentProgress
                    else failures + 1
                )
                if failures > settings.retries:
                    raise
                logger.warning(
                    "stream failed, attempt %d to reconnect: %s", failures, error
                )
        time.sleep(
            min(settings.retry_seconds * 2 ** (failures - 1), _MAX_RETRY_SECONDS)
        )


def _build_stream_writer(
    stream_df: DataFrame, settings: StreamSettings
) -> DataStreamWriter:
    interval = f"{round(settings.interval_seconds * 1000)} milliseconds"
    trigger = {"availableNow": True} if settings.drain else {"processingTime": interval}
    return stream_df.writeStream.option(
        "checkpointLocation", settings.checkpoint
    ).trigger(**trigger)
