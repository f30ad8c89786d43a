"""Predefined queries that take ``(spark, data_dir)`` and apply each operator to a full table."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, lower, lpad, octet_length

from gaugeline.llm import (
    decontamination,
    extraction,
    mixing,
    nearest,
    simhash,
    token_counts,
)
from gaugeline.llm.language_model import LanguageModel
from gaugeline.llm.quality import QualityModel
from gaugeline.llm.toxicity import ToxicityModel
from gaugeline.operators.partitioning import spread
from gaugeline.sources.folders import materialize
from gaugeline.sources.inputs import load

MIN_QUALITY = 0.5
MIN_TOXICITY = 0.7
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
SOURCE_WEIGHTS, MAX_COPIES = (1, 2, 3), 3
TOKEN_LIMIT = 1024


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text, removing navigation, ads, comments and markup."""
    pages = extraction.extract_main_text(spread(load(spark, data_dir, "pages")))
    return pages.select("page_id", "url", "text", "n_chars")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under models trained on six of seven folds."""
    docs = _load_documents(spark, data_dir)
    held_out = _in_fold(2, of=7)
    scores = LanguageModel.train(docs.filter(~held_out)).score(docs)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    docs = _load_documents(spark, data_dir)
    groups = simhash.find_near_duplicate_groups(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 100th embedding, find the top 10 other embeddings by quantized inner product."""
    vector = nearest.quantize("embedding", 1024).alias("vector")
    vectors = load(spark, data_dir, "embeddings").select("vec_id", vector)
    return nearest.top_inner_products(vectors.filter("vec_id % 100 = 0"), vectors, 10)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document with round-robin source weights 1, 2 and 3."""
    sizes = document_sizes(load(spark, data_dir, "documents"))
    sampled_words = (col("size") * col("copies")).alias("taken")
    mix = mixing.with_copies(sizes, source_recipe(sizes))
    return mix.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context length.

    ``tokenizer`` is a file path, defaulting to ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``.
    """
    tokenizer_path = tokenizer or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    vocabulary = token_counts.Vocabulary.from_file(tokenizer_path)
    return token_counts.count_tokens(
        _load_documents(spark, data_dir), vocabulary
    ).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or paraphrased."""
    docs = _load_documents(spark, data_dir)
    leaks = decontamination.find_leaks(docs, load(spark, data_dir, "benchmark"))
    return decontamination.flag_contaminated(docs.select("doc_id"), leaks)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of high quality, training on two thirds of the labels."""
    return _predict_labels(
        spark, data_dir, quality_model(spark, data_dir).score(), MIN_QUALITY
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, training on two thirds of the labels."""
    return _predict_labels(
        spark, data_dir, toxicity_model(spark, data_dir).score(), MIN_TOXICITY
    )


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train a quality classifier on the dataset, excluding the held-out labels."""
    return QualityModel.fit(
        load(spark, data_dir, "documents"), _load_training_labels(spark, data_dir)
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity classifier on the dataset, excluding the held-out labels."""
    return ToxicityModel.fit(
        load(spark, data_dir, "documents"), _load_training_labels(spark, data_dir)
    )


def document_sizes(docs: DataFrame) -> DataFrame:
    """Return each document's id, source and ``size`` in words."""
    return materialize(
        docs.select("doc_id", "source", mixing.word_count("text").alias("size"))
    )


def source_recipe(sizes: DataFrame) -> DataFrame:
    """Build a recipe with round-robin source weights 1, 2 and 3, preserving total word count."""
    weights = mixing.assign_round_robin_weights(sizes, SOURCE_WEIGHTS)
    return mixing.build_mixing_recipe(sizes, weights, max_copies=MAX_COPIES)


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(load(spark, data_dir, "documents"))


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)


def _load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "labels").filter(~_in_fold(1, of=3))


def _predict_labels(
    spark: SparkSession, data_dir: str, score: Column, threshold: float
) -> DataFrame:
    scores = _load_documents(spark, data_dir).select(
        "doc_id", _in_fold(1, of=3).alias("held_out"), score.alias("score")
    )
    return scores.withColumn("predicted", (col("score") >= threshold).cast("int"))


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id % 100 = 0 AND q.vec_id <> v.vec_id
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 10
"""
