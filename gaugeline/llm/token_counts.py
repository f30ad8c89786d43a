"""Exact token counting that skips unnecessary BPE merges.

Most pre-tokens in a text are vocabulary entries. Vocabulary membership does not guarantee that the
merges produce that entry, so each entry is verified once. A pre-token that matches a verified
entry counts as one token, and merges run only on the remaining pre-tokens.
"""

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import Self

from pyspark.sql import Column, DataFrame
from tokenizers import Tokenizer

from gaugeline.functions.columns import ColumnOrName
from gaugeline.llm.batches import map_text_batches

# The characters with Unicode's White_Space property.
_WHITESPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Byte-level pre-tokens never span a word and its trailing whitespace.
_WORD_PATTERN = re.compile(f"[{_WHITESPACE}]*+[^{_WHITESPACE}]+|[{_WHITESPACE}]+")
_MAX_REMEMBERED, _LONGEST_REMEMBERED = 2**19, 48


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition and the entries verified for the single-token fast path.

    Attributes:
        definition: The tokenizer JSON, in the ``tokenizers`` library's format.
        whole_tokens: The entries that the tokenizer's model encodes as one token.
    """

    definition: str
    whole_tokens: frozenset[str]

    @classmethod
    def from_file(cls, path: str | Path) -> Self:
        """Load a tokenizer and find its single-token entries. Executors do not need the file."""
        definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(definition)
        if config["model"].get("dropout"):
            raise ValueError("a tokenizer with dropout has no fixed counts")
        for token in config["added_tokens"]:
            normalized = token["normalized"] and config["normalizer"]
            if normalized or token["single_word"] or token["lstrip"] or token["rstrip"]:
                raise ValueError(
                    f"the added token {token['content']!r} is not matched literally"
                )
        tokenizer = Tokenizer.from_str(definition)
        entries = tokenizer.get_vocab(with_added_tokens=False)
        model = tokenizer.model
        return cls(
            definition, frozenset(e for e in entries if len(model.tokenize(e)) == 1)
        )


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add an ``n_tokens`` column with the token count of each ``text``."""
    return docs.withColumn("n_tokens", token_count("text", vocabulary))


def token_count(text: ColumnOrName, vocabulary: Vocabulary) -> Column:
    """Count the tokens in a text without truncation, returning 0 for null.

    No BOS or EOS tokens are added. A special token that appears in the text counts as one token.
    """
    counters: list[_TokenCounter] = []

    def count_batch(texts: list[str]) -> list[int]:
        if not counters:
            counters.append(_TokenCounter(vocabulary))
        return [counters[0].count(doc) for doc in texts]

    return map_text_batches(text, count_batch, "long")


class _TokenCounter(dict[str, int]):
    """A per-task token counter with a bounded cache of token counts by word."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        tokenizer = Tokenizer.from_str(vocabulary.definition)
        self.whole_tokens = vocabulary.whole_tokens
        self.normalizer = tokenizer.normalizer
        self.splitter = tokenizer.pre_tokenizer
        self.merge = tokenizer.model.tokenize
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        longest_first = sorted(added_tokens, key=len, reverse=True)
        self.added_token = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        self.goes_by_word = (
            self.normalizer is None
            and getattr(self.splitter, "use_regex", False)
            and not self.splitter.add_prefix_space
        )

    def count(self, text: str) -> int:
        segments = self.added_token.split(text)
        return len(segments) - 1 + sum(map(self._count_segment, filter(None, segments)))

    def _count_segment(self, segment: str) -> int:
        chunks = _WORD_PATTERN.findall(segment) if self.goes_by_word else [segment]
        return sum(map(self.__getitem__, chunks))

    def __missing__(self, chunk: str) -> int:
        count = 0
        for pre_token in self._pre_tokens(chunk):
            count += 1 if pre_token in self.whole_tokens else len(self.merge(pre_token))
        if len(chunk) <= _LONGEST_REMEMBERED and len(self) < _MAX_REMEMBERED:
            self[chunk] = count
        return count

    def _pre_tokens(self, chunk: str) -> Iterator[str]:
        if self.normalizer is not None:
            chunk = self.normalizer.normalize_str(chunk)
        if self.splitter is None:
            return iter([chunk])
        return (pre_token for pre_token, _ in self.splitter.pre_tokenize_str(chunk))
