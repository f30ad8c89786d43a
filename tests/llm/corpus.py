"""Synthetic test documents, either generated from syllables or written by hand."""

import random
from collections.abc import Iterable
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from tests.support.rows import create_dataframe

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING, source STRING"
_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tü wa".split()
_VOCABULARY = [
    "".join(syllables)
    for length in (1, 2, 3)
    for syllables in product(_SYLLABLES, repeat=length)
]
_FREQUENCIES = [1 / (rank + 3) for rank in range(len(_VOCABULARY))]


def prose(seed: int, words: int = 120) -> str:
    """Generate sentences of synthetic words whose frequencies follow Zipf's law."""
    tokens = random.Random(seed).choices(_VOCABULARY, _FREQUENCIES, k=words)
    sentences = (" ".join(tokens[start : start + 11]) for start in range(0, words, 11))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


LONG_TEXT = prose(-1, 60_000)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "É é E e",
    "漢字 かな 🙂\0",
    "x" * 3000,
]


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of documents with sequential IDs starting at 0."""
    return create_dataframe(spark, enumerate(texts), DOCUMENT_SCHEMA)
