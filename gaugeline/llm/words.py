"""Vectorized word tokenization for batches of texts, avoiding a Python object per word."""

import unicodedata
from collections.abc import Sequence

import numpy as np

# Maps Basic Multilingual Plane letters, digits and marks to lowercase, and everything else to 0.
_CASE_FOLD_TABLE = np.array(
    [
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LNM" else 0
        for character in map(chr, range(0x10000))
    ],
    np.uint16,
)
# Kana and CJK ideographs are written without spaces, so each character is treated as a word.
_FIRST_UNSPACED, _LAST_UNSPACED = 0x3040, 0x9FFF
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def whitespace_tokenize(text: str) -> list[bytes]:
    """Split text on ASCII whitespace into UTF-8 tokens, lowercasing only ASCII letters."""
    return text.encode().lower().split()


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def counts_to_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group index and its position within that group."""
    group_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        group_indices,
        np.arange(len(group_indices)) - lengths_to_offsets(counts)[group_indices],
    )


class Words:
    """The alphanumeric tokens of a batch of texts, ignoring case and punctuation.

    Attributes:
        characters: The code points of all texts, with a newline before and after each text.
        text_offsets: Start offset of each text in ``characters``.
        starts: Start offset of each word in ``characters``.
        ends: Exclusive end offset of each word in ``characters``.
        offsets: Index of each text's first word, followed by the total word count.
    """

    def __init__(self, texts: Sequence[str]) -> None:
        self.characters = np.frombuffer(
            "\n".join(["", *texts, ""]).encode("utf-32-le"), "<u4"
        )
        self.text_offsets = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        letters = _CASE_FOLD_TABLE.take(self.characters, mode="clip")
        is_word_char = letters != 0
        is_joinable = is_word_char & (
            (letters < _FIRST_UNSPACED) | (letters > _LAST_UNSPACED)
        )
        is_boundary = ~(is_joinable[:-1] & is_joinable[1:])
        self.starts = np.flatnonzero(is_word_char[1:] & is_boundary) + 1
        self.ends = np.flatnonzero(is_word_char[:-1] & is_boundary) + 1
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self._powers = np.cumprod(np.full(len(letters), _HASH_MULTIPLIER, np.uint64))
        self._sums = np.cumsum(letters * self._powers)

    def hashes(self, prefix_len: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``prefix_len`` characters."""
        ends = (
            self.ends
            if prefix_len is None
            else np.minimum(self.ends, self.starts + prefix_len)
        )
        size = len(self._powers)
        # A prefix sum difference is the word's polynomial hash times a position-dependent power.
        hashes = (self._sums[ends - 1] - self._sums[self.starts - 1]) * self._powers[
            -self.starts
        ]
        hashes *= np.uint64(pow(_HASH_MULTIPLIER, -size, 2**64))
        hashes += np.uint64(prefix_len or 0)
        for _ in range(2):
            hashes ^= hashes >> np.uint64(32)
            hashes *= np.uint64(_HASH_MULTIPLIER)
        return hashes ^ (hashes >> np.uint64(32))
