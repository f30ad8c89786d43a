"""Toxicity classification by comparing compressed sizes under toxic and non-toxic dictionaries.

Toxic text consists mostly of non-toxic words, so dictionaries trained on raw text differ more from
sampling noise than from toxic content. Two steps remove that noise. First, each word and its stem
are encoded as fixed-width hash codes, so Zstandard matches those rather than arbitrary substrings.
Second, codes that would end up in only one dictionary by chance are excluded from training. The
remaining codes are either common in both classes or discriminative.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame

from gaugeline.functions.columns import ColumnOrName
from gaugeline.llm.batches import map_text_batches, batch_slices
from gaugeline.llm.sampling import LabelledSample, sigmoid, train_on_sample
from gaugeline.llm.words import Words, counts_to_indices, lengths_to_offsets

_STEM_LETTERS = 5
_WINDOW_WORDS = 16
# Zstandard stores a block uncompressed unless compression saves several bytes. Zero-padding each
# window guarantees that saving, so even a single match affects the compressed size.
_PADDING_WORDS = 2
_DICTIONARY_BYTES = 2**17
# Prevents codes that happen to be adjacent in one dictionary from compressing as one longer match.
_SEPARATOR = b"\xff" * 8
_MIN_TRAINER_SAMPLES = 8
_MIN_ENRICHMENT = 6
_COMMON_CODES = 64
_FOLDS = 5
# Per-window penalty on a passage's saving, so spurious matches do not accumulate in long texts.
_WINDOW_COST = 1.0
# Hyperparameter grids for calibration: the expected number of codes selected by chance, and the
# minimum saving in bytes that flags a window.
_EXPECTED_FALSE_POSITIVE_GRID = (1, 20)
_MIN_SAVING_GRID = (6, 8, 10, 14, 18, 22, 30)


@dataclass(frozen=True)
class CompressionDictionaries:
    """A pair of Zstandard dictionaries, one trained on each class."""

    ordinary: bytes
    toxic: bytes

    def savings(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes saved per window by the toxic dictionary, and window counts per text."""
        compressors = [_build_compressor(self.ordinary), _build_compressor(self.toxic)]
        savings, window_counts = [], []
        for batch in batch_slices([len(text) for text in texts]):
            windows, batch_window_counts = _build_windows(Words(texts[batch]))
            non_toxic_sizes, toxic_sizes = (
                np.fromiter(map(len, map(compressor.compress, windows)), np.int32)
                for compressor in compressors
            )
            savings.append(non_toxic_sizes - toxic_sizes)
            window_counts.append(batch_window_counts)
        return np.concatenate(savings), np.concatenate(window_counts)


@dataclass(frozen=True)
class ToxicityModel:
    """A classifier that scores every window, so a single toxic passage can flag a text.

    Attributes:
        dictionaries: The dictionaries used to compress each window.
        min_saving: Minimum bytes the toxic dictionary must save for a window to be flagged.
        coefficients: Logistic regression coefficients for features of a text's most toxic passage
            and its length.
    """

    dictionaries: CompressionDictionaries
    min_saving: int
    coefficients: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "toxic",
        *,
        max_documents: int = 8_000,
        max_bytes: int = 16 * 2**20,
    ) -> Self:
        """Fit the model on a sample of labelled documents.

        If either class is missing, every text is scored with the smoothed prior of label 1.

        Args:
            docs: Documents with ``doc_id`` and ``text`` columns.
            labels: Rows with ``doc_id`` and a label column: 1 for toxic, 0 for non-toxic.
            label: Name of the label column.
            max_documents: Maximum number of documents in the sample.
            max_bytes: Maximum total size of the sampled text, in bytes.
        """
        dictionaries, *calibration = train_on_sample(
            cls.from_sample, docs, labels, label, max_documents, max_bytes
        )
        return cls(CompressionDictionaries(*dictionaries), *calibration)

    @classmethod
    def from_sample(cls, sample: LabelledSample) -> Self:
        """Train the dictionaries and calibrate the model using k-fold cross-validation."""
        if not sample.has_both_labels:
            return cls(
                CompressionDictionaries(b"", b""),
                1,
                np.array([sample.prior_log_odds, 0, 0, 0]),
            )
        sample = _deduplicate_sample(sample)
        vocabulary = _Vocabulary(sample)
        folds = np.arange(len(sample.texts)) % _FOLDS
        order = np.argsort(folds, kind="stable")
        labels = sample.labels[order]
        weights = sample.weights[order]
        fits = []
        for expected_false_positives in _EXPECTED_FALSE_POSITIVE_GRID:
            fold_results = (
                vocabulary.train(folds != fold, expected_false_positives).savings(
                    sample.texts[fold::_FOLDS]
                )
                for fold in np.unique(folds)
            )
            savings, window_counts = map(np.concatenate, zip(*fold_results))
            for min_saving in _MIN_SAVING_GRID:
                loss, coefficients = _fit_logistic_regression(
                    _extract_features(savings, window_counts, min_saving),
                    labels,
                    weights,
                )
                fits.append((loss, expected_false_positives, min_saving, coefficients))
        # Among thresholds with similar loss, choose the median for the widest margins.
        best_loss, expected_false_positives, *_ = min(fits)
        best_fits = [
            fit
            for fit in fits
            if fit[1] == expected_false_positives and fit[0] <= best_loss + 1
        ]
        _, _, min_saving, coefficients = best_fits[len(best_fits) // 2]
        return cls(
            vocabulary.train(folds >= 0, expected_false_positives),
            min_saving,
            coefficients,
        )

    def score(self, text: ColumnOrName = "text") -> Column:
        """Return the probability that a text is toxic. Empty text is one unflagged window."""
        return map_text_batches(text, self.score_texts, "double")

    def score_texts(self, texts: list[str]) -> np.ndarray:
        savings, window_counts = self.dictionaries.savings(texts)
        return sigmoid(
            _extract_features(savings, window_counts, self.min_saving)
            @ self.coefficients
        )


class _Vocabulary:
    """An index of the distinct hash codes in each text of a sample."""

    def __init__(self, sample: LabelledSample) -> None:
        text_codes = []
        for batch in batch_slices([len(text) for text in sample.texts]):
            words = Words(sample.texts[batch])
            text_codes += map(
                _distinct, np.split(_hash_words(words), words.offsets[1:-1])
            )
        self.labels = sample.labels
        self.codes = _distinct(np.concatenate(text_codes))
        self.texts = [
            np.searchsorted(self.codes, codes).astype(np.int32) for codes in text_codes
        ]

    def train(
        self, train_mask: np.ndarray, expected_false_positives: int
    ) -> CompressionDictionaries:
        """Train both dictionaries on the texts selected by ``train_mask``."""
        non_toxic, toxic = (
            [
                self.texts[index]
                for index in np.flatnonzero(train_mask & (self.labels == label))
            ]
            for label in (0, 1)
        )
        non_toxic_freq = self._counts(non_toxic)
        toxic_freq = self._counts(toxic)
        shared_freq = np.minimum(non_toxic_freq, toxic_freq)
        is_common = (
            shared_freq > np.sort(np.append(shared_freq, 0))[-_COMMON_CODES - 1 :][0]
        )
        return CompressionDictionaries(
            self._dictionary(
                non_toxic,
                is_common
                | _select_discriminative_codes(
                    non_toxic_freq, toxic_freq, expected_false_positives
                ),
            ),
            self._dictionary(
                toxic,
                is_common
                | _select_discriminative_codes(
                    toxic_freq, non_toxic_freq, expected_false_positives
                ),
            ),
        )

    def _counts(self, texts: list[np.ndarray]) -> np.ndarray:
        doc_freq = np.zeros(len(self.codes), np.int64)
        for text in texts:
            doc_freq[text] += 1
        return doc_freq

    def _dictionary(self, texts: list[np.ndarray], code_mask: np.ndarray) -> bytes:
        samples, is_pending = [], code_mask.copy()
        for text in texts:
            # Add each code only once, or the trainer would favour repeated codes over rare ones.
            if len(codes := text[is_pending[text]]):
                samples.append(
                    _SEPARATOR.join([b"", *_codes_to_bytes(self.codes[codes]), b""])
                )
                is_pending[codes] = False
        if len(samples) < _MIN_TRAINER_SAMPLES:
            return b"".join(samples)[:_DICTIONARY_BYTES]
        trained = zstandard.train_dictionary(
            _DICTIONARY_BYTES, samples, k=1024, d=8, split_point=1
        )
        return trained.as_bytes()


def _select_discriminative_codes(
    target_freq: np.ndarray, other_freq: np.ndarray, expected_false_positives: int
) -> np.ndarray:
    """Return a mask of the codes that are significantly overrepresented in the target class.

    Args:
        target_freq: Document frequency of each code in the target class.
        other_freq: Document frequency of each code in the other class.
        expected_false_positives: Approximate upper bound on the number of codes selected by chance.
    """
    prior = (target_freq.sum() + 1) / (target_freq.sum() + other_freq.sum() + 2)
    selected = (target_freq >= 2) & (
        target_freq / prior >= _MIN_ENRICHMENT * other_freq / (1 - prior)
    )
    observed = np.stack([target_freq[selected], other_freq[selected]], axis=1) + 1e-9
    expected = np.outer(observed.sum(axis=1), [prior, 1 - prior])
    log_likelihood_ratios = np.sum(observed * np.log(observed / expected), axis=1)
    # Correct for multiple comparisons: testing more codes yields more false positives.
    num_tests = np.sum(target_freq + other_freq >= 4)
    selected[selected] = log_likelihood_ratios >= np.log1p(
        num_tests / expected_false_positives
    )
    return selected


def _deduplicate_sample(sample: LabelledSample) -> LabelledSample:
    """Remove near duplicates so that rare words in a reposted insult are not all learned as toxic.

    Texts are near duplicates if they have the same label and share any of three MinHash values.
    """
    seen, unique_indices = set(), []
    for index, (text, label) in enumerate(zip(sample.texts, sample.labels)):
        word_hashes = Words([text]).hashes()
        trigram_hashes = word_hashes[:-2] + 3 * word_hashes[1:-1] + 5 * word_hashes[2:]
        multipliers = (1, 2**21 + 1, 2**43 + 1) if len(trigram_hashes) else ()
        minhash_keys = {
            (label, (trigram_hashes * multiplier).min()) for multiplier in multipliers
        }
        if seen.isdisjoint(minhash_keys):
            unique_indices.append(index)
        seen |= minhash_keys
    texts = [sample.texts[index] for index in unique_indices]
    return LabelledSample.of(
        texts, sample.labels[unique_indices], np.bincount(sample.labels, sample.weights)
    )


def _hash_words(words: Words) -> np.ndarray:
    return np.stack([words.hashes(_STEM_LETTERS), words.hashes()], axis=1)


def _codes_to_bytes(codes: np.ndarray) -> np.ndarray:
    """Expand each code to 16 bytes, so a match saves much more than it costs to encode."""
    return np.stack([codes, ~codes], axis=-1)


def _distinct(codes: np.ndarray) -> np.ndarray:
    ordered = np.sort(codes, axis=None)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def _build_windows(words: Words) -> tuple[list[bytes], np.ndarray]:
    """Return the encoded windows of all texts and the window count per text (at least one)."""
    word_counts = np.diff(words.offsets)
    window_counts = np.maximum(1, -(-word_counts // _WINDOW_WORDS))
    text_index, position = counts_to_indices(word_counts)
    windows = np.zeros(
        (window_counts.sum(), _WINDOW_WORDS + _PADDING_WORDS, 2, 2), np.uint64
    )
    window_index = (
        lengths_to_offsets(window_counts)[text_index] + position // _WINDOW_WORDS
    )
    windows[window_index, 1 + position % _WINDOW_WORDS] = _codes_to_bytes(
        _hash_words(words)
    )
    return [window.tobytes() for window in windows], window_counts


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    # Setting target_length makes the fast strategy skip entropy coding, which cannot shrink hashes.
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST,
        target_length=1,
        min_match=7,
        hash_log=17,
        window_log=18,
    )
    content = zstandard.ZstdCompressionDict(
        dictionary or bytes(8), zstandard.DICT_TYPE_RAWCONTENT
    )
    content.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=content, compression_params=parameters)


def _extract_features(
    savings: np.ndarray, window_counts: np.ndarray, min_saving: int
) -> np.ndarray:
    """Build features from each text's most toxic passage: the maximum subarray of net savings."""
    flagged_savings = np.where(savings >= min_saving, savings, 0)
    net = flagged_savings - _WINDOW_COST
    starts = lengths_to_offsets(window_counts)[:-1]
    # Offset each text's prefix sums below all earlier ones, so no subarray spans two texts.
    prefix_sums = (
        np.cumsum(net)
        - np.repeat(np.arange(len(window_counts)), window_counts) * np.abs(net).sum()
    )
    max_saving = (
        np.maximum.reduceat(
            prefix_sums - np.minimum.accumulate(prefix_sums - net), starts
        )
        + _WINDOW_COST
    )
    is_flagged = max_saving > 0
    strength = np.log(np.maximum(max_saving / min_saving, 1))
    return np.stack(
        [
            np.ones(len(window_counts)),
            is_flagged,
            strength,
            is_flagged * np.log(window_counts),
        ],
        axis=1,
    )


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit a ridge logistic regression with Newton's method and return its loss and coefficients."""
    ridge = np.diag([0.01, 0.01, 0.3, 1.0])
    coefficients = np.zeros(features.shape[1])
    for _ in range(30):
        scores = sigmoid(features @ coefficients)
        gradient = features.T @ (weights * (scores - labels)) + ridge @ coefficients
        hessian = (features.T * (weights * scores * (1 - scores))) @ features + ridge
        coefficients -= np.linalg.solve(hessian, gradient)
    margins = np.where(labels == 1, 1, -1) * (features @ coefficients)
    return float(weights @ np.logaddexp(0, -margins)), coefficients
