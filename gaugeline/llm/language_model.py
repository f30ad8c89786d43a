"""Score documents with a byte-level PPM model of a corpus and a unigram baseline.

Both models keep unpruned counts in tables of unbounded size. For scoring, the most frequent
entries are broadcast and the rest are joined. This avoids shuffling hot keys and keeps the
broadcast size independent of the corpus, without affecting the scores.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    log2,
    struct,
    xxhash64,
)

from gaugeline.llm import ppm
from gaugeline.llm.batches import map_text_partitions, map_text_batches
from gaugeline.llm.words import lengths_to_offsets, whitespace_tokenize
from gaugeline.operators.partitioning import join_lookup
from gaugeline.sources.folders import materialize

_MAX_PENDING_KEYS = 2**20
_SLOT_BITS = 21
_SLOT_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PARTIAL_SUM_SCHEMA = "struct<n: long, total: double, rest: array<long>>"


@dataclass(frozen=True)
class LanguageModel:
    """PPM and unigram models trained on a corpus.

    Each text is tokenized into words, with ASCII letters lowercased, followed by an end-of-text
    token. The PPM model reads the bytes of the words joined by single spaces. Words are identified
    by a 63-bit hash.

    Attributes:
        order: The PPM model's maximum context length, in bytes.
        counts: The ``count`` per ``key``. Keys are negative for tokens, positive for byte n-grams.
        trie: The PPM model.
    """

    order: int
    counts: DataFrame
    trie: DataFrame

    @classmethod
    def train(cls, docs: DataFrame, order: int = 4) -> Self:
        """Train on the ``text`` column. With an empty corpus, all bytes are equally likely."""
        if not 0 <= order <= ppm.MAX_ORDER:
            raise ValueError(f"the order must be from 0 to {ppm.MAX_ORDER}")
        partial_counts = map_text_partitions(
            docs,
            "text",
            lambda batches: _count_keys(batches, order),
            "key long, count long",
        )
        counts = materialize(
            partial_counts.groupBy("key").agg(F.sum("count").alias("count"))
        )
        return cls(
            order, counts, materialize(ppm.build_trie(counts.filter("key > 0"), order))
        )

    def score(self, docs: DataFrame, broadcast_entries: int = 2**19) -> DataFrame:
        """Score each row's ``text``. An empty text is scored as just the end-of-text token.

        Args:
            docs: Documents with ``text`` and a ``doc_id``, which is only passed through.
            broadcast_entries: The maximum number of words, and of byte n-grams, to broadcast.

        Returns:
            ``doc_id``; ``n_tokens``, the token count including end-of-text; ``n_known``, the number
            of those seen in training; ``train_tokens``, the training corpus's token count;
            ``base_score``, the unigram log10 probability with add-one smoothing; and ``score``, the
            PPM log10 probability. The text's code length in bits is ``-score * log2(10)``.
        """
        words = self.counts.filter("key < 0").withColumn(
            "value", log10(col("count") + 1)
        )
        ngrams = self.counts.filter("key > 0").join(self.trie, "key")
        ngrams = ngrams.withColumnRenamed("log_probability", "value")
        train_tokens, vocab_size = words.agg(
            coalesce(F.sum("count"), lit(0)), count("*")
        ).first()
        top_entries = [
            _collect_top_entries(df, broadcast_entries) for df in (words, ngrams)
        ]
        partial_sums = self._sum_frequent(docs, top_entries)

        rare_words, rare_ngrams = (
            partial_sums.select("row", explode(f"{col_name}.rest").alias("key"))
            for col_name in ("words", "grams")
        )
        ngram_log_probs = ppm.log_probabilities(rare_ngrams, self.trie, self.order)
        word_sums = join_lookup(rare_words, words, ["key"]).groupBy("row")
        ngram_sums = join_lookup(rare_ngrams, ngram_log_probs, ["key"]).groupBy("row")
        word_sums = word_sums.agg(
            count("*").alias("known"), F.sum("value").alias("word_sum")
        )
        ngram_sums = ngram_sums.agg(F.sum("log_probability").alias("gram_sum"))
        joined = partial_sums.join(word_sums, "row", "left").join(
            ngram_sums, "row", "left"
        )
        log_normalizer = col("words.n") * float(np.log10(train_tokens + vocab_size + 1))
        return joined.na.fill(0, ["known", "word_sum", "gram_sum"]).select(
            "doc_id",
            col("words.n").alias("n_tokens"),
            (col("frequent_words") + col("known")).alias("n_known"),
            lit(train_tokens).cast("long").alias("train_tokens"),
            (col("words.total") + col("word_sum") - log_normalizer).alias("base_score"),
            (col("grams.total") + col("gram_sum")).alias("score"),
        )

    def _sum_frequent(self, docs: DataFrame, top_entries: list[tuple]) -> DataFrame:
        """Return each row's sums over the broadcast entries and the keys still to be looked up."""
        broadcast_tables = docs.sparkSession.sparkContext.broadcast(top_entries)
        order = self.order

        def sum_batch(texts: list[str]) -> pa.StructArray:
            lookups = zip(_extract_keys(texts, order), broadcast_tables.value)
            sums = [_LookupTable(*entries).sum_over(keys) for keys, entries in lookups]
            return pa.StructArray.from_arrays(sums, ["words", "grams"])

        sums = map_text_batches(
            "text",
            sum_batch,
            f"struct<words: {_PARTIAL_SUM_SCHEMA}, grams: {_PARTIAL_SUM_SCHEMA}>",
        )
        sums_df = materialize(
            docs.select("doc_id", sums.alias("sums")).select("doc_id", "sums.*")
        )
        # The materialized file name and row index form a row ID that is stable across task retries.
        row_id = struct(
            xxhash64("_metadata.file_name").alias("file"), "_metadata.row_index"
        )
        frequent_words = col("words.n") - F.size("words.rest")
        return sums_df.select(
            "*", row_id.alias("row"), frequent_words.alias("frequent_words")
        )


class _KeyBatch(NamedTuple):
    """Flattened keys for a batch of texts, with per-text offsets. Each has at least one key."""

    keys: np.ndarray
    offsets: np.ndarray


class _LookupTable(NamedTuple):
    """Values sorted by key. ``slots`` maps each hash slot to its most frequent entry."""

    keys: np.ndarray
    values: np.ndarray
    slots: np.ndarray

    def sum_over(self, batch: _KeyBatch) -> pa.StructArray:
        keys, offsets = batch
        indices = self.slots.take(_hash_slot(keys))
        misses = np.flatnonzero(self.keys.take(indices) != keys)
        indices[misses] = np.searchsorted(self.keys[:-1], keys[misses])
        misses = misses[self.keys[indices[misses]] != keys[misses]]
        values = self.values.take(indices)
        values[misses] = 0
        unmatched_keys = pa.ListArray.from_arrays(
            np.searchsorted(misses, offsets), keys[misses]
        )
        columns = [
            np.diff(offsets),
            np.add.reduceat(values, offsets[:-1]),
            unmatched_keys,
        ]
        return pa.StructArray.from_arrays(columns, ["n", "total", "rest"])


def _collect_top_entries(df: DataFrame, limit: int) -> tuple[np.ndarray, ...]:
    """Collect up to ``limit`` rows with the highest counts as the fields of a ``_LookupTable``."""
    bucket = floor(log2("count") * 8)
    histogram = sorted(df.groupBy(bucket).count().collect(), reverse=True)
    cutoff = np.searchsorted(
        np.cumsum([size for _, size in histogram]), limit, side="right"
    )
    top_df = (
        df if cutoff == len(histogram) else df.filter(bucket > histogram[cutoff][0])
    )
    table = top_df.select("key", "value", "count").toArrow()
    # Append the sentinel key 0, which no text produces, so the arrays are never empty.
    keys, values, counts = (np.append(column.to_numpy(), 0) for column in table.columns)
    by_key = np.argsort(keys)
    by_count = np.argsort(counts[by_key], kind="stable")
    slots = np.zeros(2**_SLOT_BITS, np.int32)
    slots[_hash_slot(keys[by_key][by_count])] = by_count
    return keys[by_key], values[by_key], slots


def _hash_slot(keys: np.ndarray) -> np.ndarray:
    return (keys.view(np.uint64) * _SLOT_MULTIPLIER >> np.uint64(64 - _SLOT_BITS)).view(
        np.int64
    )


def _extract_keys(texts: list[str], order: int) -> tuple[_KeyBatch, _KeyBatch]:
    """Return the token keys and byte n-gram keys. The end-of-text token is an empty word."""
    tokenized = [whitespace_tokenize(text) for text in texts]
    normalized = [b" ".join(words) for words in tokenized]
    tokens = chain.from_iterable([*words, b""] for words in tokenized)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64) | np.uint64(
        2**63
    )
    return (
        _KeyBatch(
            hashes.view(np.int64),
            lengths_to_offsets([len(words) + 1 for words in tokenized]),
        ),
        _KeyBatch(
            ppm.ngram_keys(normalized, order),
            lengths_to_offsets([len(text) + 1 for text in normalized]),
        ),
    )


def _count_keys(batches: Iterator[list[str]], order: int) -> Iterator[pa.RecordBatch]:
    """Yield partial key counts for a partition, flushing when the buffer exceeds its key limit."""
    pending, n_pending = [], 0
    for texts in batches:
        for keys, _ in _extract_keys(texts, order):
            pending.append(np.unique(keys, return_counts=True))
            n_pending += len(pending[-1][0])
        if n_pending > 2 * _MAX_PENDING_KEYS:
            pending = [_merge_counts(pending)]
            if (n_pending := len(pending[0][0])) > _MAX_PENDING_KEYS:
                yield pa.record_batch(list(pending.pop()), ["key", "count"])
                n_pending = 0
    if pending:
        yield pa.record_batch(list(_merge_counts(pending)), ["key", "count"])


def _merge_counts(
    partials: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = map(np.concatenate, zip(*partials))
    by_key = np.argsort(keys, kind="stable")
    keys = keys[by_key]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[starts], np.add.reduceat(counts[by_key], starts)
