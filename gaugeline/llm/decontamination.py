"""Benchmark decontamination: detect benchmark items in a corpus, including paraphrases.

Candidates are generated by cosine similarity between every document window and the benchmark
passages in a latent semantic space, then verified by word overlap. A passage has leaked if most of
its words appear in order near the window. A lower threshold applies if the answer also appears.

IDF weights are computed over the whole corpus. The space is fitted on the benchmark and a sketch of
all corpus windows. Large benchmarks are split into blocks, with one corpus scan per block.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    inline,
    isnotnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from gaugeline.llm.batches import map_text_batches
from gaugeline.llm.joins import broadcast_join_if_small
from gaugeline.llm.latent_space import (
    PAD_TERM,
    WINDOW,
    LatentSpace,
    Windows,
    compute_idf,
    build_tfidf_sketch,
    hashes_to_terms,
)
from gaugeline.llm.words import Words
from gaugeline.operators.partitioning import join_lookup
from gaugeline.sources.folders import materialize

_PASSAGE_WORDS = 2 * WINDOW
_TRAILING_WORDS = 3
# A shorter common subsequence is not evidence of a leak, unless it covers the entire passage.
_MIN_COMMON_WORDS = 8
_CELLS_AT_ONCE, _MIN_WINDOWS_AT_ONCE = 2**16, 128
_PASSAGES_SCHEMA = "array<struct<words: array<long>, terms: array<int>>>"
# Answers of any length are stored as the sum of their word hashes, so matching ignores word order.
_ANSWER_SCHEMA = "struct<length: long, total: long>"
_LEAKS_SCHEMA = """array<struct<item_id: long, cosine: double, overlap: double, has_answer: boolean,
    start: long, end: long>>"""


@dataclass(frozen=True, kw_only=True)
class LeakSearchSettings:
    """Search parameters and thresholds for leak detection.

    Attributes:
        min_words: Items with fewer words are skipped, since they could match by chance.
        min_cosine: Minimum cosine similarity for a candidate, as a fraction of the similarity of
            a verbatim copy given the passage and window lengths.
        min_coverage: Minimum fraction of a passage's IDF weight that must appear near the window.
        min_overlap: Minimum fraction of a passage's words that must appear there in order.
        min_overlap_with_answer: Replaces ``min_overlap`` when the item's answer also appears.
        rank: Number of dimensions in the latent space.
        sketch_rows: Number of rows the corpus windows are summed into for fitting the space.
        block_passages: Approximate maximum number of benchmark passages a task holds in memory.
    """

    min_words: int = 5
    min_cosine: float = 0.35
    min_coverage: float = 0.5
    min_overlap: float = 0.6
    min_overlap_with_answer: float = 0.35
    rank: int = 256
    sketch_rows: int = 256
    block_passages: int = 16_384


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: LeakSearchSettings = LeakSearchSettings(),
) -> DataFrame:
    """Return the best passage match for each pair of document row and leaked benchmark item.

    Matching ignores case and punctuation. Null or empty documents and items never match.

    Args:
        docs: Documents with ``doc_id`` and ``text`` columns.
        benchmark: Items with a BIGINT ``item_id``, ``text`` and an optional ``answer``, which
            defaults to the item's trailing words. A long item leaks if any of its passages does.
        settings: Search parameters and thresholds.

    Returns:
        ``doc_id``, ``item_id``, the latent ``cosine`` similarity, the longest common subsequence
        ``overlap``, ``has_answer``, and the ``start`` and ``end`` character offsets of the match.
    """
    passages = materialize(_build_benchmark_passages(benchmark, settings.min_words))
    num_blocks = max(1, -(-passages.count() // settings.block_passages))
    idf = compute_idf(docs)
    corpus_sketch = materialize(build_tfidf_sketch(docs, idf, settings.sketch_rows))
    block_results = []
    for block_id in range(num_blocks):
        block = passages.filter(
            pmod(xxhash64("item_id", "words"), num_blocks) == block_id
        )
        # Weight the corpus so it contributes to the fit without dominating the benchmark.
        training_rows = block.select("terms", lit(1.0).alias("weight")).unionByName(
            corpus_sketch.withColumn(
                "weight", lit(settings.rank / settings.sketch_rows / 4)
            ),
            allowMissingColumns=True,
        )
        index = _PassageIndex(
            LatentSpace.fit(training_rows, idf, settings.rank),
            block.toArrow(),
            settings,
        )
        leaks = docs.select(
            "doc_id",
            map_text_batches("text", index.leaks, _LEAKS_SCHEMA).alias("leaks"),
        )
        block_results.append(materialize(leaks.select("doc_id", inline("leaks"))))
    return reduce(DataFrame.union, block_results)


def flag_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Add a ``contaminated`` flag marking rows whose ``doc_id`` is in ``leaks`` (null-safe)."""
    join_key = struct("doc_id").alias("key")
    keyed_docs = docs.select(join_key, struct("*").alias("row"))
    contaminated_keys = leaks.select(join_key, lit(True).alias("leaks")).distinct()
    passthrough_columns = [
        name for name in docs.columns if name.lower() != "contaminated"
    ]
    return join_lookup(keyed_docs, contaminated_keys, ["key"], "left").select(
        *(col("row")[name].alias(name) for name in passthrough_columns),
        isnotnull("leaks").alias("contaminated"),
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: LeakSearchSettings = LeakSearchSettings(),
) -> DataFrame:
    """Drop contaminated documents and all rows that share their ``doc_id`` (null-safe)."""
    join_key = struct("doc_id").alias("key")
    contaminated_keys = materialize(
        find_leaks(docs, benchmark, settings).select(join_key).distinct()
    )
    keyed_docs = docs.select(join_key, struct("*").alias("row"))
    return broadcast_join_if_small(
        keyed_docs, contaminated_keys, ["key"], "left_anti"
    ).select("row.*")


def lcs_length(
    position_masks: dict[int, int], length: int, words: Sequence[int]
) -> int:
    """Return the longest common subsequence length (bit-vector method, Crochemore et al., 2001).

    Args:
        position_masks: Maps each word in the first sequence to a bitmask of its positions.
        length: Length of the first sequence.
        words: The second sequence.
    """
    row = full_mask = (1 << length) - 1
    for word_mask in filter(None, map(position_masks.get, words)):
        matches = row & word_mask
        row = ((row + matches) | (row - matches)) & full_mask
    return length - row.bit_count()


class _Leak(NamedTuple):
    item_id: int | None
    cosine: float
    overlap: float
    has_answer: bool
    start: int
    end: int


class _PassageIndex:
    """Latent-space similarity index over one block of benchmark passages."""

    def __init__(
        self, space: LatentSpace, passages: pa.Table, settings: LeakSearchSettings
    ) -> None:
        self.space = space
        self.passages = passages.combine_chunks()
        self.search = settings
        terms = np.full((len(passages), _PASSAGE_WORDS), PAD_TERM, np.int32)
        for row, passage in zip(terms, passages["terms"]):
            row[: len(passage)] = passage.values.to_numpy()
        # Rescale each vector to offset projection loss, giving it a cosine of 1 with its own
        # passage. The same threshold then works regardless of how many passages share the space.
        vectors = space.project(terms) / space.norms(terms)[:, None]
        self.vectors = (vectors.T / (np.sum(vectors**2, axis=1) + 1e-9)).astype(
            np.float32
        )
        lengths = np.sum(terms != PAD_TERM, axis=1)
        verbatim_cosines = np.sqrt(
            np.minimum(lengths, WINDOW) / np.maximum(lengths, WINDOW)
        )
        self.thresholds = (settings.min_cosine * verbatim_cosines).astype(np.float32)

    def leaks(self, texts: list[str]) -> list[list[_Leak]]:
        words = Words(texts)
        hashes = words.hashes()
        best_leaks: list[dict] = [{} for _ in texts]
        for doc_idx, start, passage_idx, cosine in self._candidates(
            Windows.of(hashes, words.offsets)
        ):
            doc_slice = slice(*words.offsets[doc_idx : doc_idx + 2])
            if match := self._match(
                passage_idx, hashes[doc_slice].view(np.int64), start
            ):
                overlap, has_answer, first, last = match
                span = words.starts[doc_slice][first], words.ends[doc_slice][last]
                span = (int(offset - words.text_offsets[doc_idx]) for offset in span)
                item_id = self.passages["item_id"][passage_idx].as_py()
                leak = _Leak(item_id, round(cosine, 3), overlap, has_answer, *span)
                current_best = best_leaks[doc_idx].setdefault(item_id, leak)
                if (leak.overlap, leak.cosine) > (
                    current_best.overlap,
                    current_best.cosine,
                ):
                    best_leaks[doc_idx][item_id] = leak
        return [list(by_item.values()) for by_item in best_leaks]

    def _candidates(self, windows: Windows) -> Iterator[tuple[int, int, int, float]]:
        """Yield (doc index, window start, passage index, cosine) for pairs meeting the threshold."""
        norms = self.space.norms(windows.terms).astype(np.float32)
        batch_size = max(
            _MIN_WINDOWS_AT_ONCE, _CELLS_AT_ONCE // max(*self.vectors.shape, 1)
        )
        min_threshold = self.thresholds.min(initial=np.inf)
        for offset in range(0, len(norms), batch_size):
            rows = windows.first_half[offset : offset + batch_size]
            batch_norms = norms[offset : offset + batch_size]
            half_products = self._products(windows.halves[rows[0] : rows[-1] + 2])
            products = half_products[:-1] + half_products[1:]
            rows = rows - rows[0]
            candidates = np.flatnonzero(
                products.max(axis=1, initial=-np.inf)[rows] / batch_norms
                >= min_threshold
            )
            cosines = products[rows[candidates]] / batch_norms[candidates, None]
            hits, passage_indices = np.nonzero(cosines >= self.thresholds)
            columns = (
                windows.text[offset + candidates[hits]],
                windows.start[offset + candidates[hits]],
                passage_indices,
            )
            yield from zip(
                *(
                    column.tolist()
                    for column in (*columns, cosines[hits, passage_indices])
                )
            )

    def _products(self, terms: np.ndarray) -> np.ndarray:
        """Compute the latent-space inner product of each row of terms with each passage."""
        if len(self.passages) <= self.space.basis.shape[1]:
            return self._passage_space.project(terms)
        return self.space.project(terms) @ self.vectors

    @cached_property
    def _passage_space(self) -> LatentSpace:
        """Precomputed product of the basis and passage vectors; cheaper when passages are few."""
        return LatentSpace(self.space.idf, self.space.basis @ self.vectors)

    def _match(
        self, passage_idx: int, doc_words: np.ndarray, start: int
    ) -> tuple | None:
        """Return (overlap, has_answer, first word index, last word index), or None if no leak."""
        passage_words = self.passages["words"][passage_idx].values.to_numpy().tolist()
        start, end = max(0, start - len(passage_words)), start + WINDOW + len(
            passage_words
        )
        context = doc_words[start:end].tolist()
        weights = self.space.idf[self.passages["terms"][passage_idx].values.to_numpy()]
        in_context = list(map(set(context).__contains__, passage_words))
        if weights[in_context].sum() < self.search.min_coverage * weights.sum():
            return None

        position_masks: dict[int, int] = {}
        for position, word in enumerate(passage_words):
            position_masks[word] = position_masks.get(word, 0) | 1 << position
        match_length = lcs_length(position_masks, len(passage_words), context)
        answer_length, answer_hash = (
            self.passages["answer"][passage_idx].as_py().values()
        )
        prefix_sums = np.cumsum(
            np.append(0, doc_words[start : end + WINDOW + answer_length])
        )
        has_answer = bool(
            np.any(
                prefix_sums[answer_length:] - prefix_sums[:-answer_length]
                == answer_hash
            )
        )
        min_overlap = (
            self.search.min_overlap_with_answer
            if has_answer
            else self.search.min_overlap
        )
        if match_length < max(
            min_overlap * len(passage_words), min(_MIN_COMMON_WORDS, len(passage_words))
        ):
            return None

        def contains_match(first: int, stop: int) -> bool:
            return (
                lcs_length(position_masks, len(passage_words), context[first:stop])
                == match_length
            )

        stop = bisect_left(
            range(len(context)), True, key=lambda stop: contains_match(0, stop)
        )
        first = (
            bisect_left(
                range(stop), True, key=lambda first: not contains_match(first, stop)
            )
            - 1
        )
        return (
            match_length / len(passage_words),
            has_answer,
            start + first,
            start + stop - 1,
        )


def _build_benchmark_passages(benchmark: DataFrame, min_words: int) -> DataFrame:
    """Split each item into evenly sized passages of word hashes and attach its answer hash."""

    def hash_words(texts: list[str]) -> list[np.ndarray]:
        words = Words(texts)
        return np.split(words.hashes().view(np.int64), words.offsets[1:-1])

    def split_passages(texts: list[str]) -> list[list[tuple]]:
        return [
            [
                (passage, hashes_to_terms(passage.view(np.uint64)))
                for passage in np.array_split(
                    hashes, max(1, -(-len(hashes) // _PASSAGE_WORDS))
                )
                if len(hashes) >= max(min_words, 1)
            ]
            for hashes in hash_words(texts)
        ]

    def hash_answers(
        texts: list[str], trailing_words: int = 0
    ) -> list[tuple[int, int]]:
        answers = (hashes[-trailing_words:] for hashes in hash_words(texts))
        return [(len(answer), int(answer.sum())) for answer in answers]

    provided_answer = col("answer") if "answer" in benchmark.columns else lit(None)
    items = benchmark.select(
        col("item_id").cast("long"),
        map_text_batches("text", split_passages, _PASSAGES_SCHEMA).alias("passages"),
        map_text_batches(provided_answer, hash_answers, _ANSWER_SCHEMA).alias("given"),
        map_text_batches(
            "text",
            partial(hash_answers, trailing_words=_TRAILING_WORDS),
            _ANSWER_SCHEMA,
        ).alias("closing"),
    )
    answer = when(col("given.length") > 0, col("given")).otherwise(col("closing"))
    return items.select(
        "item_id", answer.alias("answer"), inline("passages")
    ).distinct()
