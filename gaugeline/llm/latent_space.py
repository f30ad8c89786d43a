"""A latent semantic space for passages: TF-IDF vectors reduced by a distributed randomized SVD.

The SVD uses the subspace iteration of Halko, Martinsson and Tropp, "Finding Structure with
Randomness" (2011). Terms are hashed, so every table has a fixed size regardless of the corpus.
All windows of a corpus are accumulated into the one-pass sketch of Clarkson and Woodruff, "Low
Rank Approximation and Regression in Input Sparsity Time" (2013).
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.llm.batches import map_text_partitions
from gaugeline.llm.words import Words, counts_to_indices, lengths_to_offsets

STRIDE = 16
WINDOW = 2 * STRIDE
_NUM_TERMS = 2**18
# Padding term for short passages. Its weight is 0.
PAD_TERM = _NUM_TERMS
_DIMENSIONS = 2**13
_OVERSAMPLING, _POWER_PASSES = 16, 2
_SVD_TASKS = 6
_BATCH_ROWS = 32
# Fixed-point scale for unit vectors. Summing integers makes the sketch independent of window order.
_SKETCH_SCALE = 256


def hashes_to_terms(hashes: np.ndarray) -> np.ndarray:
    """Map word hashes to term IDs."""
    return (hashes % np.uint64(_NUM_TERMS)).astype(np.int32)


class Windows(NamedTuple):
    """Sliding windows over a batch of texts, with 50% overlap.

    Attributes:
        halves: Half-windows, as rows of ``STRIDE`` terms. Every text has at least two.
        first_half: The row index of each window's first half; the next row is its second half.
        text: The index of each window's text.
        start: The offset of each window's first word within its text.
    """

    halves: np.ndarray
    first_half: np.ndarray
    text: np.ndarray
    start: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, offsets: np.ndarray) -> Self:
        word_counts = np.diff(offsets)
        half_counts = np.maximum(-(-word_counts // STRIDE), 2)
        row_offsets = lengths_to_offsets(half_counts)
        terms = np.full(row_offsets[-1] * STRIDE, PAD_TERM, np.int32)
        text_idx, word_idx = counts_to_indices(word_counts)
        terms[row_offsets[text_idx] * STRIDE + word_idx] = hashes_to_terms(hashes)
        text_idx, window_idx = counts_to_indices(half_counts - 1)
        return cls(
            terms.reshape(-1, STRIDE),
            row_offsets[text_idx] + window_idx,
            text_idx,
            window_idx * STRIDE,
        )

    @property
    def terms(self) -> np.ndarray:
        return np.hstack(
            [self.halves[self.first_half], self.halves[self.first_half + 1]]
        )


@dataclass(frozen=True)
class LatentSpace:
    """A projection from passages, given as rows of terms, to low-dimensional vectors.

    Attributes:
        idf: The IDF weight of each term.
        basis: The right singular vectors, with one row per hashed feature dimension.
    """

    idf: np.ndarray
    basis: np.ndarray

    @classmethod
    def fit(cls, passages: DataFrame, idf: np.ndarray, rank: int) -> Self:
        """Fit the space spanned by the top singular vectors of the passages' TF-IDF matrix.

        Args:
            passages: Rows with either ``terms`` or the ``cells`` of a :func:`build_tfidf_sketch`
                row, and a ``weight`` that sets the row's squared L2 norm.
            idf: The IDF weight of each term.
            rank: The maximum number of singular vectors to keep.
        """
        passages = passages.select("terms", "cells", "weight").repartition(_SVD_TASKS)
        shape = _DIMENSIONS, rank + _OVERSAMPLING
        basis = np.random.default_rng(0).standard_normal(shape, np.float32)

        def extract_top_vectors(product: np.ndarray, basis: np.ndarray) -> np.ndarray:
            _, eigenvectors = np.linalg.eigh(basis.T @ product)
            return basis @ eigenvectors[:, ::-1][:, :rank]

        for _ in range(_POWER_PASSES):
            basis = cls(idf, basis)._next_basis(
                passages, lambda product, _: _orthonormalize(product)
            )
        return cls(idf, cls(idf, basis)._next_basis(passages, extract_top_vectors))

    def project(self, terms: np.ndarray) -> np.ndarray:
        """Project passages into the latent space. Projections are additive under concatenation."""
        vectors = np.empty((len(terms), 1, self.basis.shape[1]), np.float32)
        weights = self.idf[terms][:, None, :]
        dimensions = terms % _DIMENSIONS
        for start in range(0, len(terms), _BATCH_ROWS):
            rows = slice(start, start + _BATCH_ROWS)
            np.matmul(
                weights[rows],
                self.basis.take(dimensions[rows], axis=0),
                out=vectors[rows],
            )
        return vectors[:, 0]

    def norms(self, terms: np.ndarray) -> np.ndarray:
        """Return the L2 norms of the passages' TF-IDF vectors, plus an epsilon to avoid zeros."""
        return _tfidf_norms(terms, self.idf)

    def _next_basis(
        self,
        passages: DataFrame,
        finalize: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> np.ndarray:
        """Return ``finalize(A.T @ A @ basis, basis)`` for the row-partitioned passage matrix A."""
        broadcast_space = passages.sparkSession.sparkContext.broadcast(
            (self.idf, self.basis)
        )

        def multiply_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            space = LatentSpace(*broadcast_space.value)
            product = np.zeros_like(space.basis)
            for batch in batches:
                sketch_rows = batch.filter(batch["cells"].is_valid())
                if len(sketch_rows):
                    matrix = _as_matrix(sketch_rows["cells"])
                    row_norms = np.linalg.norm(matrix, axis=1) + 1e-9
                    matrix *= (np.sqrt(sketch_rows["weight"].to_numpy()) / row_norms)[
                        :, None
                    ]
                    product += matrix.T @ (matrix @ space.basis)
                term_rows = batch.filter(batch["cells"].is_null())
                for row, weight in zip(
                    term_rows["terms"], term_rows["weight"].to_pylist()
                ):
                    terms, counts = np.unique(row.values.to_numpy(), return_counts=True)
                    values = counts * space.idf[terms]
                    values *= np.sqrt(weight) / (np.linalg.norm(values) + 1e-9)
                    dimensions, inverse = np.unique(
                        terms % _DIMENSIONS, return_inverse=True
                    )
                    values = np.bincount(inverse, values).astype(np.float32)
                    product[dimensions] += np.outer(
                        values, values @ space.basis[dimensions]
                    )
            yield pa.record_batch([pa.array([product.tobytes()])], ["product"])

        def merge_products(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            parts = (part.as_buffer() for batch in batches for part in batch["product"])
            if arrays := [np.frombuffer(part, np.float32) for part in parts]:
                _, basis = broadcast_space.value
                result = finalize(
                    sum(arrays).reshape(basis.shape).astype(np.float64), basis
                )
                yield pa.record_batch(
                    [pa.array([np.float32(result).tobytes()])], ["product"]
                )

        schema = "product binary"
        basis_df = (
            passages.mapInArrow(multiply_partition, schema)
            .repartition(1)
            .mapInArrow(merge_products, schema)
        )
        basis_bytes = b"".join(basis_df.toArrow()["product"].to_pylist())
        broadcast_space.destroy()
        return np.frombuffer(basis_bytes, np.float32).reshape(_DIMENSIONS, -1)


def compute_idf(docs: DataFrame) -> np.ndarray:
    """Compute each term's IDF, treating every window of the ``text`` column as a document."""

    def count_terms(batches: Iterator[list[str]]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_NUM_TERMS + 1, np.int64)
        n_windows = 0
        for texts in batches:
            words = Words(texts)
            terms = np.sort(Windows.of(words.hashes(), words.offsets).terms, axis=1)
            counts += np.bincount(
                terms[_is_first_occurrence(terms)], minlength=len(counts)
            )
            n_windows += len(terms)
        counts[PAD_TERM] = n_windows
        yield pa.record_batch(
            [np.flatnonzero(counts), counts[counts > 0]], ["term", "count"]
        )

    partial_counts = map_text_partitions(
        docs, "text", count_terms, "term long, count long"
    )
    terms, totals = partial_counts.groupBy("term").agg(F.sum("count")).toArrow().columns
    counts = np.bincount(terms.to_numpy(), totals.to_numpy(), _NUM_TERMS + 1)
    # Terms found in every window keep a nonzero weight, in case the whole corpus is contaminated.
    idf = np.log1p((counts[PAD_TERM] + 1) / (counts + 1)).astype(np.float32)
    idf[PAD_TERM] = 0
    return idf


def build_tfidf_sketch(docs: DataFrame, idf: np.ndarray, n_rows: int) -> DataFrame:
    """Build a CountSketch of the TF-IDF matrix of all ``text`` windows, in at most ``n_rows`` rows.

    Each window's terms are hashed to a row and a sign, and its signed unit vector is added to that
    row's ``cells``. This preserves the dominant directions shared by many windows.
    """
    hash_coeffs = np.random.default_rng(0).integers(2**64, size=WINDOW, dtype=np.uint64)

    def serialize_nonzero_rows(sums: np.ndarray) -> pa.RecordBatch:
        rows = np.flatnonzero(sums.any(axis=1))
        cells = pa.array(
            [sums[row].astype(np.float32).tobytes() for row in rows], pa.binary()
        )
        return pa.record_batch([rows, cells], ["row", "cells"])

    def sketch_partition(batches: Iterator[list[str]]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(n_rows * _DIMENSIONS)
        for texts in batches:
            words = Words(texts)
            terms = Windows.of(words.hashes(), words.offsets).terms
            hashes = (terms.astype(np.uint64) @ hash_coeffs >> np.uint64(32)).astype(
                np.int64
            )
            scales = (hashes % 2 * 2 - 1) * _SKETCH_SCALE / _tfidf_norms(terms, idf)
            indices = (hashes // 2 % n_rows * _DIMENSIONS)[
                :, None
            ] + terms % _DIMENSIONS
            np.add.at(
                sums, indices.ravel(), np.rint(idf[terms] * scales[:, None]).ravel()
            )
        yield serialize_nonzero_rows(sums.reshape(n_rows, _DIMENSIONS))

    def merge_sketches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_rows, _DIMENSIONS))
        for batch in batches:
            for row, cells in zip(batch["row"].to_pylist(), batch["cells"]):
                sums[row] += np.frombuffer(cells.as_buffer(), np.float32)
        yield serialize_nonzero_rows(sums)

    schema = "row long, cells binary"
    return (
        map_text_partitions(docs, "text", sketch_partition, schema)
        .repartition("row")
        .mapInArrow(merge_sketches, schema)
    )


def _as_matrix(cells: pa.Array) -> np.ndarray:
    return np.stack([np.frombuffer(row.as_buffer(), np.float32) for row in cells])


def _tfidf_norms(terms: np.ndarray, idf: np.ndarray) -> np.ndarray:
    terms = np.sort(terms, axis=1)
    positions = np.arange(terms.shape[1], dtype=np.int16)
    repeats = positions - np.maximum.accumulate(
        _is_first_occurrence(terms) * positions, axis=1
    )
    # The first n odd numbers sum to n**2, which gives the squared term frequency.
    return np.sqrt(np.sum((2 * repeats + 1) * idf[terms] ** 2, axis=1)) + 1e-9


def _is_first_occurrence(sorted_terms: np.ndarray) -> np.ndarray:
    is_first = np.ones(sorted_terms.shape, bool)
    is_first[:, 1:] = sorted_terms[:, 1:] != sorted_terms[:, :-1]
    return is_first


def _orthonormalize(matrix: np.ndarray) -> np.ndarray:
    """Return an orthonormal basis of the column space, dropping directions due to round-off."""
    eigenvalues, eigenvectors = np.linalg.eigh(matrix.T @ matrix)
    nonzero = eigenvalues > eigenvalues.max(initial=0) * 1e-10
    return (matrix @ (eigenvectors[:, nonzero] / np.sqrt(eigenvalues[nonzero]))).astype(
        np.float32
    )
