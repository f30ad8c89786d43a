"""A quality classifier that learns passage-level attention from document-level labels.

This is multiple-instance learning with gated attention, following Ilse, Tomczak and Welling,
"Attention-based Deep Multiple Instance Learning" (2018). A document is a bag of passages. Each
passage is encoded, the encodings are pooled with learned weights, and the pooled vector is scored.
"""

import unicodedata
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import Column, DataFrame

from gaugeline.functions.columns import ColumnOrName
from gaugeline.llm.batches import map_text_batches, batch_slices
from gaugeline.llm.sampling import LabelledSample, sigmoid, train_on_sample
from gaugeline.llm.words import Words, counts_to_indices, lengths_to_offsets

_PASSAGE_CHARACTERS = 512
_WORD_BUCKETS = 128
_MAX_WORD_LENGTH = 15
_HIDDEN, _ATTENTION = 32, 16
_BAGS_PER_STEP = 64
_LEARNING_RATE, _WEIGHT_DECAY = 0.01, 0.1


def _classify_character(character: str) -> int:
    """Return the character's class index.

    The classes are newline, whitespace, period, comma, uppercase, other letter, digit, punctuation
    and other.
    """
    category = unicodedata.category(character)
    matches = [
        character == "\n",
        character.isspace(),
        character in ".。",
        character in ",，",
    ]
    matches += [
        category == "Lu",
        category[0] in "LM",
        category[0] == "N",
        category[0] == "P",
        True,
    ]
    return matches.index(True)


_CHAR_CLASS_LOOKUP = np.array(
    [_classify_character(chr(code)) for code in range(0x10000)], np.uint8
)
_NUM_CHAR_CLASSES = int(_CHAR_CLASS_LOOKUP.max()) + 1


class PassageBags(NamedTuple):
    """Passage features for a batch of texts.

    Attributes:
        features: One row per passage, ordered by text.
        counts: Number of passages in each text. An empty text has one.
    """

    features: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: list[str]) -> Self:
        """Split each text into equal-length passages and extract character and word features."""
        words = Words(texts)
        text_lengths = np.diff(words.text_offsets)
        counts = -(-text_lengths // _PASSAGE_CHARACTERS)
        text_ids, positions = counts_to_indices(counts)
        starts = (
            words.text_offsets[text_ids]
            + positions * text_lengths[text_ids] // counts[text_ids]
        )
        lengths = np.diff(starts, append=words.text_offsets[-1])
        char_to_passage = np.repeat(np.arange(len(starts)), lengths)
        word_to_passage = char_to_passage[words.starts - 1]

        def build_histograms(
            passage_ids: np.ndarray, values: np.ndarray, num_bins: int
        ) -> np.ndarray:
            flat_indices = passage_ids * num_bins + values.astype(np.int64)
            hist = np.bincount(flat_indices, minlength=len(starts) * num_bins).reshape(
                -1, num_bins
            )
            return np.sqrt(hist / np.maximum(hist.sum(axis=1, keepdims=True), 1))

        char_classes = _CHAR_CLASS_LOOKUP.take(words.characters, mode="clip")
        hashes = (words.hashes() >> np.uint64(32)).astype(np.int64)
        _, term_freqs = np.unique(word_to_passage << 32 | hashes, return_counts=True)
        feature_blocks = [
            build_histograms(
                char_to_passage,
                char_classes[:-1] * _NUM_CHAR_CLASSES + char_classes[1:],
                _NUM_CHAR_CLASSES**2,
            ),
            build_histograms(
                word_to_passage,
                np.minimum(words.ends - words.starts, _MAX_WORD_LENGTH) // 2,
                8,
            ),
            build_histograms(
                word_to_passage,
                np.repeat(np.minimum(np.log2(term_freqs), 5), term_freqs),
                6,
            ),
            build_histograms(word_to_passage, hashes % _WORD_BUCKETS, _WORD_BUCKETS)
            / 2,
            lengths[:, None] / _PASSAGE_CHARACTERS,
        ]
        return cls(np.hstack(feature_blocks, dtype=np.float32), counts)

    def take(self, text_ids: np.ndarray) -> Self:
        bag_ids, positions = counts_to_indices(self.counts[text_ids])
        rows = lengths_to_offsets(self.counts)[text_ids][bag_ids] + positions
        return type(self)(self.features[rows], self.counts[text_ids])

    def reduce(self, operation: np.ufunc, per_passage: np.ndarray) -> np.ndarray:
        return operation.reduceat(per_passage, lengths_to_offsets(self.counts)[:-1])

    def repeat(self, per_text: np.ndarray) -> np.ndarray:
        return np.repeat(per_text, self.counts, axis=0)


class Activations(NamedTuple):
    """Forward pass outputs, from passage encodings to per-text log odds."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    log_odds: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """A gated-attention quality classifier, with parameters keyed by name."""

    parameters: dict[str, np.ndarray]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        *,
        max_documents: int = 8_000,
        max_bytes: int = 16 * 2**20,
    ) -> Self:
        """Train on a sample of labelled documents.

        If either class is missing from the sample, every text scores the smoothed prior of label 1.

        Args:
            docs: Documents with ``doc_id`` and ``text``.
            labels: Rows with ``doc_id`` and a label: 1 for high quality, 0 for low quality.
            label_col: Name of the label column.
            max_documents: Maximum number of documents in the sample.
            max_bytes: Maximum bytes of text in the sample.
        """
        return cls(
            *train_on_sample(
                cls.from_sample, docs, labels, label_col, max_documents, max_bytes
            )
        )

    @classmethod
    def from_sample(cls, sample: LabelledSample, steps: int = 1000) -> Self:
        """Minimize the cross-entropy of the document labels with AdamW, using a fixed seed."""
        rng = np.random.default_rng(0)
        model = cls._untrained(rng, sample.prior_log_odds)
        if not sample.has_both_labels:
            return model
        chunks = [
            PassageBags.of(sample.texts[span])
            for span in batch_slices(list(map(len, sample.texts)))
        ]
        bags = PassageBags(*map(np.concatenate, zip(*chunks)))
        exp_avg = dict.fromkeys(model.parameters, 0.0)
        exp_avg_sq = dict.fromkeys(model.parameters, 0.0)
        for step in range(1, steps + 1):
            batch = rng.integers(len(sample.texts), size=_BAGS_PER_STEP)
            grads = model.gradients(
                bags.take(batch), sample.labels[batch], sample.weights[batch]
            )
            lr = _LEARNING_RATE * (1 - step / (steps + 1))
            for name, param in model.parameters.items():
                exp_avg[name] = 0.9 * exp_avg[name] + 0.1 * grads[name]
                exp_avg_sq[name] = 0.999 * exp_avg_sq[name] + 0.001 * grads[name] ** 2
                denom = np.sqrt(exp_avg_sq[name] / (1 - 0.999**step)) + 1e-8
                param -= lr * (
                    exp_avg[name] / (1 - 0.9**step) / denom + _WEIGHT_DECAY * param
                )
        return model

    def score(self, text: ColumnOrName = "text") -> Column:
        """Return the probability of high quality. An empty text is one passage with no words."""
        return map_text_batches(text, self.score_texts, "double")

    def attention(self, text: ColumnOrName = "text") -> Column:
        """Return the attention weights in passage order, showing which passages drive the score."""

        def compute_attention(texts: list[str]) -> list[np.ndarray]:
            bags = PassageBags.of(texts)
            return np.split(
                self.forward(bags).attention, lengths_to_offsets(bags.counts)[1:-1]
            )

        return map_text_batches(text, compute_attention, "array<double>")

    def score_texts(self, texts: list[str]) -> np.ndarray:
        # Round because the last digits of a matrix product depend on how rows are batched.
        return sigmoid(self.forward(PassageBags.of(texts)).log_odds).round(10)

    def forward(self, bags: PassageBags) -> Activations:
        weights = self.parameters
        encoded = np.maximum(
            bags.features @ weights["encoder"] + weights["encoder_bias"], 0
        )
        content = np.tanh(encoded @ weights["content"])
        gate = sigmoid(encoded @ weights["gate"])
        relevance = (content * gate) @ weights["relevance"]
        attention = np.exp(relevance - bags.repeat(bags.reduce(np.maximum, relevance)))
        attention /= bags.repeat(bags.reduce(np.add, attention))
        pooled = bags.reduce(np.add, attention[:, None] * encoded)
        log_odds = pooled @ weights["output"] + weights["output_bias"]
        return Activations(encoded, content, gate, attention, pooled, log_odds)

    def gradients(
        self, bags: PassageBags, labels: np.ndarray, sample_weights: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the gradients of the mean weighted cross-entropy, keyed by parameter name."""
        weights = self.parameters
        encoded, content, gate, attention, pooled, log_odds = self.forward(bags)
        d_log_odds = sample_weights * (sigmoid(log_odds) - labels) / len(labels)
        d_pooled = bags.repeat(np.outer(d_log_odds, weights["output"]))
        d_relevance = attention * np.sum(
            d_pooled * (encoded - bags.repeat(pooled)), axis=1
        )
        d_gated = np.outer(d_relevance, weights["relevance"])
        d_content = d_gated * gate * (1 - content**2)
        d_gate = d_gated * content * gate * (1 - gate)
        d_encoded = attention[:, None] * d_pooled
        d_encoded += d_content @ weights["content"].T + d_gate @ weights["gate"].T
        d_encoded *= encoded > 0
        return {
            "encoder": bags.features.T @ d_encoded,
            "encoder_bias": d_encoded.sum(axis=0),
            "content": encoded.T @ d_content,
            "gate": encoded.T @ d_gate,
            "relevance": (content * gate).T @ d_relevance,
            "output": pooled.T @ d_log_odds,
            "output_bias": d_log_odds.sum(keepdims=True),
        }

    @classmethod
    def _untrained(cls, rng: np.random.Generator, prior_log_odds: float) -> Self:
        num_features = PassageBags.of([""]).features.shape[1]
        return cls(
            {
                "encoder": rng.normal(0, 0.1, (num_features, _HIDDEN)),
                "encoder_bias": np.full(_HIDDEN, 0.1),
                "content": rng.normal(0, 0.2, (_HIDDEN, _ATTENTION)),
                "gate": rng.normal(0, 0.2, (_HIDDEN, _ATTENTION)),
                "relevance": rng.normal(0, 0.2, _ATTENTION),
                "output": np.zeros(_HIDDEN),
                "output_bias": np.array([prior_log_odds]),
            }
        )
