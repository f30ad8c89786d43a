"""Job input sources: files, gaugeline tables and Kafka."""

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, from_json, inline
from pyspark.sql.types import DataType

from gaugeline import schemas
from gaugeline.operators.partitioning import is_underpartitioned, repartition_in_chunks
from gaugeline.sources import folders
from gaugeline.sources.layouts import feed_partition
from gaugeline.sources.tables import Table

# Default micro-batch size limits for processing a backlog. Source options override them.
_FILE_DEFAULTS = {"maxBytesPerTrigger": str(64 * 2**30)}
_KAFKA_DEFAULTS = {"maxOffsetsPerTrigger": "100000000", "startingOffsets": "earliest"}
# By default Spark ignores files that are a week older than the newest one it has seen.
_NO_FILE_AGE_LIMIT = {"maxFileAge": "36500000d"}


@dataclass(frozen=True, kw_only=True)
class Source:
    """An input that supports batch and streaming reads.

    Attributes:
        format: A Spark file format such as ``text`` or ``parquet``; ``table`` for a table written
            by another gaugeline job; or ``kafka``, which requires Spark's Kafka connector.
        path: A file, directory or glob. For Kafka, the topics to subscribe to.
        options: Options for Spark's reader, such as ``kafka.bootstrap.servers``.
    """

    format: str = "parquet"
    path: str
    options: dict[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession, schema: str | None = None) -> DataFrame:
        """Read as a batch. A ``table`` requires a schema and is empty until its first write."""
        if self.format == "table":
            return Table(spark, self.path, schema).read()
        reader = spark.read.format(self.format).options(**self.options)
        if self.format == "kafka":
            return from_kafka(reader.option("subscribe", self.path).load(), schema)
        return reader.load(self.path, schema=schema)

    def stream(
        self, spark: SparkSession, schema: str, *, spread: bool = False
    ) -> DataFrame:
        """Read as a stream. Rewritten rows of a ``table`` are emitted again.

        With ``spread``, a single Parquet file is repartitioned across all cores even if it is too
        small to be split. Micro-batches from a directory or from Kafka are never shuffled.
        """
        if self.format == "kafka":
            options = _KAFKA_DEFAULTS | self.options
            records = spark.readStream.format("kafka").load(
                subscribe=self.path, **options
            )
            return from_kafka(records, schema)
        rate_limit = {} if "maxFilesPerTrigger" in self.options else _FILE_DEFAULTS
        reader = spark.readStream.schema(schema).options(
            **(rate_limit | _NO_FILE_AGE_LIMIT | self.options)
        )
        if self.format == "table":
            return reader.option("recursiveFileLookup", "true").parquet(self.path)
        path = self.path
        if is_file := folders.is_file(spark, path):
            # The file stream source rejects a single-file path, so use a glob that matches only it.
            parent, separator, name = path.rpartition("/")
            path = f"{parent}{separator}{{{name}}}"
        df = reader.load(path, format=self.format)
        is_parquet_file = is_file and self.format == "parquet"
        if spread and is_parquet_file and is_underpartitioned(self.read(spark, schema)):
            df = repartition_in_chunks(df, col("_metadata.row_index"))
        return df.select(*DataType.fromDDL(schema).names)

    def subscribe(self, spark: SparkSession, group: str) -> DataFrame:
        """Stream the envelopes of one group's feed.

        On Kafka the feed is the topic named ``path`` plus the group. In a ``table`` written by the
        bridge it is the group's partition. Other file sources are filtered on the ``feed`` column.
        """
        if self.format == "kafka":
            return replace(self, path=self.path + group).stream(
                spark, schemas.ENVELOPES
            )
        if self.format == "table":
            feed_dir = f"{self.path.rstrip('/')}/{feed_partition(spark, group)}"
            options = self.options | {"recursiveFileLookup": "true"}
            text_source = Source(format="text", path=feed_dir, options=options)
            return text_source.stream(spark, schemas.ENVELOPES)
        feeds = self.stream(spark, schemas.FEEDS, spread=True)
        return feeds.filter(col("feed") == group).drop("feed")


def from_kafka(records: DataFrame, schema: str) -> DataFrame:
    """Deserialize Kafka records into the given schema.

    Envelopes use the record value. Packets take their topic from the record key and their receive
    time from the record timestamp. For any other schema, the value is parsed as JSON.
    """
    if schema == schemas.ENVELOPES:
        return records.select(col("value").cast("string"))
    if schema == schemas.PACKETS:
        return records.select(
            col("key").cast("string").alias("topic"),
            col("value").alias("payload"),
            col("timestamp").alias("received_at"),
        )
    return records.select(inline(array(from_json(col("value").cast("string"), schema))))


def dataset_source(data_dir: str, table: str) -> Source:
    """Return the source for a dataset's ``<table>.parquet`` file or directory."""
    return Source(path=f"{str(data_dir).rstrip('/')}/{table}.parquet")


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Load one table from a dataset."""
    return dataset_source(data_dir, table).read(spark)
