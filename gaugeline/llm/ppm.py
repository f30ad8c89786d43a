"""Prediction by partial matching (PPM), with the byte context trie stored as a DataFrame.

A byte is predicted by the longest context in which it was seen. Each longer observed context incurs
an escape, whose count is the number of distinct bytes that followed it (method C of Moffat,
"Implementing the PPM Data Compression Scheme", 1990). After an escape those bytes are excluded.

Any byte that follows a context also follows its suffixes, so the excluded bytes depend only on the
last context escaped from. Escape and exclusion therefore reduce to one precomputed weight per node.

A node's ``key`` is a sentinel 1 bit followed by its bytes, so the root is 1 and a node's parent is
``key >> 8``.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    lit,
    log10,
    shiftright,
    struct,
    when,
)

from gaugeline.operators.partitioning import join_lookup
from gaugeline.sources.folders import materialize

MAX_ORDER = 6
_ALPHABET_SIZE = 256
# Start padding and end-of-text symbol. Neither byte occurs in valid UTF-8.
_START, _END = b"\xfe", b"\xff"


def ngram_keys(texts: Sequence[bytes], order: int) -> np.ndarray:
    """Encode each byte and end-of-text symbol, with its ``order`` preceding bytes, as a key."""
    data = b"".join(_START * 7 + text + _END for text in texts)
    byte_windows = np.ndarray(len(data) - 7, ">i8", data, strides=(1,))
    is_predicted = np.frombuffer(data, np.uint8, offset=7) != _START[0]
    sentinel_bit = _ALPHABET_SIZE ** (order + 1)
    return (byte_windows & (sentinel_bit - 1))[is_predicted] | sentinel_bit


def build_trie(ngrams: DataFrame, order: int) -> DataFrame:
    """Build the trie from the ``count`` of each full-length n-gram ``key``.

    A node has at most 256 children, so no step groups more than 256 rows.

    Returns:
        Each node's ``key``; the ``log_probability`` of its last byte given its parent context; and
        ``log_escape``, its backoff weight as a context. Logarithms are base 10.
    """
    lengths = range(1, order + 2)
    suffixes = (
        struct(_suffix_key(n).alias("key"), _suffix_key(n - 1).alias("shorter"))
        for n in lengths
    )
    context_window = Window.partitionBy("context")
    edges = (
        ngrams.select(inline(array(*suffixes)), "count")
        .groupBy("key", "shorter")
        .agg(F.sum("count").alias("count"))
        .withColumn("context", shiftright("key", 8))
        .withColumn("mass", F.sum(col("count") + 1).over(context_window))
    )
    # The root backs off to a uniform distribution: every symbol has count 1, with no escape.
    backoff = edges.select("key", "count", "mass").toDF(
        "shorter", "count_below", "mass_below"
    )
    backoff_mass = F.max(coalesce("mass_below", lit(_ALPHABET_SIZE)))
    excluded_mass = F.sum(coalesce("count_below", lit(1)))
    escape_weight = (
        count("*") / F.max("mass") * backoff_mass / (backoff_mass - excluded_mass)
    )
    escapes = (
        edges.join(backoff, "shorter", "left")
        .groupBy(col("context").alias("key"))
        .agg(log10(escape_weight).alias("log_escape"))
    )
    symbols = edges.select(
        "key", log10(col("count") / col("mass")).alias("log_probability")
    )
    return symbols.join(escapes, "key", "full")


def log_probabilities(ngrams: DataFrame, trie: DataFrame, order: int) -> DataFrame:
    """Return the last byte's ``log_probability`` for each full-length ``key``, seen or unseen."""
    lookups = ngrams.select("key").distinct().join(trie, "key", "left")
    lookups = materialize(lookups.select("key", "log_probability"))
    is_seen = isnotnull("log_probability")
    return lookups.filter(is_seen).union(
        _backoff_log_probabilities(lookups.filter(~is_seen), trie, order)
    )


def _backoff_log_probabilities(
    ngrams: DataFrame, trie: DataFrame, order: int
) -> DataFrame:
    lengths = range(1, order + 2)
    # Step n looks up the n-byte suffix, and step -n looks up that suffix's context.
    nodes = {n: _suffix_key(n) for n in lengths} | {
        -n: shiftright(_suffix_key(n), 8) for n in lengths
    }
    steps = (
        struct(lit(n).alias("step"), node.alias("node")) for n, node in nodes.items()
    )
    probes = ngrams.select("key", inline(array(*steps)))
    joined = join_lookup(
        probes, trie.withColumnRenamed("key", "node"), ["node"], "left"
    )

    def get_weight(step: int, weight_col: str) -> Column:
        return F.max(when(col("step") == step, col(weight_col)))

    log_prob = log10(lit(1 / _ALPHABET_SIZE))
    for n in lengths:
        backoff_log_prob = coalesce(get_weight(-n, "log_escape"), lit(0.0)) + log_prob
        log_prob = coalesce(get_weight(n, "log_probability"), backoff_log_prob)
    return joined.groupBy("key").agg(log_prob.alias("log_probability"))


def _suffix_key(length: int) -> Column:
    """Return the key for the last ``length`` bytes of ``key``."""
    return col("key").bitwiseAND(_ALPHABET_SIZE**length - 1) + _ALPHABET_SIZE**length
