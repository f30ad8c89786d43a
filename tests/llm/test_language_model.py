"""Test language model scores against a reference PPM implementation and unigram counts."""

import math
import re
import zlib
from collections import Counter, defaultdict

import pytest

from gaugeline.llm import ppm, queries
from gaugeline.llm.language_model import LanguageModel
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
)
from tests.support import brute_force
from tests.support.compare import assert_same_rows, to_tuples
from tests.support.rows import create_dataframe


def tokenize(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), None]


def count_ngrams(text, order):
    symbols = ["start"] * order + list(" ".join(tokenize(text)[:-1]).encode()) + ["end"]
    return Counter(
        (tuple(symbols[i - order : i]), symbols[i]) for i in range(order, len(symbols))
    )


def ppm_probability(trie, context, symbol):
    probability, excluded = 1.0, set()
    for start in range(len(context) + 1):
        if successors := trie.get(context[start:]):
            total = len(successors) + sum(
                n for successor, n in successors.items() if successor not in excluded
            )
            if symbol in successors:
                return probability * successors[symbol] / total
            probability *= len(successors) / total
            excluded |= successors.keys()
    return probability / (256 - len(excluded))


def expected_scores(training, rows, order):
    word_counts = Counter(word for text in training for word in tokenize(text))
    trie = defaultdict(Counter)
    for text in training:
        for (context, symbol), count in count_ngrams(text, order).items():
            for start in range(order + 1):
                trie[context[start:]][symbol] += count
    total = word_counts.total()
    for doc_id, text in rows:
        counts = [word_counts[word] for word in tokenize(text)]
        unigram_score = sum(
            math.log10((count + 1) / (total + len(word_counts) + 1)) for count in counts
        )
        ngram_counts = count_ngrams(text, order).items()
        ppm_score = sum(
            count * math.log10(ppm_probability(trie, *ngram))
            for ngram, count in ngram_counts
        )
        yield doc_id, len(counts), sum(
            map(bool, counts)
        ), total, unigram_score, ppm_score


@pytest.fixture(scope="module")
def training():
    return [*map(prose, range(5)), prose(0), *EDGE_CASE_TEXTS[:5]]


@pytest.fixture(scope="module")
def model(spark, training):
    return LanguageModel.train(make_documents(spark, training), order=ppm.MAX_ORDER)


@pytest.mark.parametrize("broadcast_entries", [0, 100, 10**6])
def test_scores_are_independent_of_broadcast_size(
    spark, training, model, broadcast_entries
):
    rows = [
        *enumerate([prose(0), prose(9), LONG_TEXT, *EDGE_CASE_TEXTS]),
        (1, prose(9)),
        (None, "zz"),
    ]
    docs = create_dataframe(
        spark, rows, f"{DOCUMENT_SCHEMA}, score INT, row INT, key INT"
    )
    expected = expected_scores(training, rows, model.order)
    assert_same_rows(model.score(docs, broadcast_entries), expected)


def test_probabilities_sum_to_one_for_each_context(spark, model):
    contexts = [
        ppm.ngram_keys([text], model.order)[-1] >> 8
        for text in (b"", b"ba ce ", b"qq b")
    ]
    keys = [
        (int(context) << 8 | symbol,) for context in contexts for symbol in range(256)
    ]
    totals = Counter()
    log_probs_df = ppm.log_probabilities(
        create_dataframe(spark, keys, "key BIGINT"), model.trie, model.order
    )
    for key, log_probability in to_tuples(log_probs_df):
        totals[key >> 8] += 10**log_probability
    assert list(totals.values()) == pytest.approx([1, 1, 1])


def test_untrained_model_assigns_uniform_byte_probabilities(spark):
    untrained = LanguageModel.train(make_documents(spark, []))
    expected = [(0, 2, 0, 0, 0.0, -3 * math.log10(256))]
    assert_same_rows(untrained.score(make_documents(spark, ["ab"])), expected)


def test_scores_of_recorded_documents_match_reference(spark, small_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in brute_force.table(small_dir, "documents")
    ]
    held_out = {doc_id: zlib.crc32(b"%d" % doc_id) % 7 == 2 for doc_id, _ in rows}
    scores = expected_scores(
        [text for doc_id, text in rows if not held_out[doc_id]], rows, 4
    )
    expected = [(doc_id, held_out[doc_id], *rest) for doc_id, *rest in scores]
    assert_same_rows(queries.language_model_scores(spark, small_dir), expected)
