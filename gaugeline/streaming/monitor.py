"""Base class for streaming jobs that incrementally maintain a result table."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gaugeline import schemas
from gaugeline.sources.tables import Table
from gaugeline.streaming.runner import StreamSettings, start_stream


class Monitor(ABC):
    """Maintains a result equal to what a batch job would compute from all rows seen so far.

    This invariant holds after every micro-batch, regardless of arrival order and across restarts.
    Subclasses take the Spark session and their tables' base directory as the first two arguments.
    Those that use :class:`~gaugeline.streaming.timelines.Timelines` also accept ``buckets``.
    """

    input_schema: str = schemas.READINGS
    output_mode: str = "append"
    tables: Sequence[Table]

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming query, before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def absorb(self, batch_df: DataFrame, label: str) -> None:
        """Update the tables with one prepared micro-batch. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current result."""

    def start(self, spark: SparkSession, settings: StreamSettings) -> StreamingQuery:
        """Start the streaming query, resuming from the checkpoint if one exists."""
        for table in self.tables:
            table.recover()
        stream_df = self.prepare(settings.source.stream(spark, self.input_schema))
        return start_stream(
            stream_df, settings, self.absorb, output_mode=self.output_mode
        )
