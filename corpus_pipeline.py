"""Build a training corpus from raw documents: filter, deduplicate, decontaminate and mix.

Each stage takes ``(spark, docs, data_dir)`` and processes all of ``docs``. Reference data (the
labelled training documents and the benchmark) is loaded from ``data_dir``. Null text is treated as
empty, empty input yields empty output, and extra columns in ``docs`` are passed through.
"""

from pyspark.sql import DataFrame, SparkSession

from gaugeline.llm import decontamination, mixing, queries, simhash
from gaugeline.operators.partitioning import spread
from gaugeline.sources.folders import materialize
from gaugeline.sources.inputs import load


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep rows that meet the quality threshold. Duplicate rows get the same score."""
    return spread(docs).filter(
        queries.quality_model(spark, data_dir).score() >= queries.MIN_QUALITY
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop rows classified as toxic. Duplicate rows get the same score."""
    toxicity = queries.toxicity_model(spark, data_dir).score()
    return spread(docs).filter(toxicity < queries.MIN_TOXICITY)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group. Drop rows with null ids."""
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, along with all rows sharing their id."""
    return decontamination.decontaminate(docs, load(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample rows to the target source mix, adding ``size`` in words and a ``copy`` number.

    Null is treated as a separate source, and rows with no words are emitted once.
    """
    recipe = queries.source_recipe(queries.document_sizes(docs))
    mix = mixing.with_copies(docs.withColumn("size", mixing.word_count("text")), recipe)
    return mixing.repeat_documents(mix).drop("source_size", "target", "rate", "copies")


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a dataset's documents, materializing each stage's output as Parquet."""
    docs = load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
