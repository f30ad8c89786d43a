"""Test decontamination with injected leaks and a brute-force baseline. Items are synthetic."""

import random
import re

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from gaugeline.llm import queries
from gaugeline.llm.decontamination import (
    LeakSearchSettings,
    lcs_length,
    decontaminate,
    find_leaks,
)
from gaugeline.llm.latent_space import LatentSpace, hashes_to_terms
from gaugeline.llm.words import Words
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
)
from tests.support import brute_force
from tests.support.compare import assert_same_rows, to_records, to_tuples
from tests.support.rows import create_dataframe

BENCHMARK_SCHEMA = "item_id BIGINT, text STRING, answer STRING"


def perturb_text(text, fraction, seed=0):
    rng = random.Random(seed)
    words = text.split()
    for index in rng.sample(range(len(words)), int(fraction * len(words))):
        words[index] = rng.choice(["", "other", "and so"])
    return " ".join(words)


@given(
    st.lists(st.integers(0, 4), max_size=70), st.lists(st.integers(0, 5), max_size=30)
)
def test_lcs_length_matches_dynamic_programming(left, right):
    row, position_masks = [0] * (len(right) + 1), {}
    for i, left_word in enumerate(left):
        position_masks[left_word] = position_masks.get(left_word, 0) | 1 << i
        prev_row, row = row, [0]
        for j, right_word in enumerate(right):
            row.append(
                prev_row[j] + 1
                if left_word == right_word
                else max(prev_row[j + 1], row[-1])
            )
    assert lcs_length(position_masks, len(left), right) == row[-1]


def test_word_hashes_ignore_position_and_case():
    words = Words(["", "Été, “été”—ete", "漢字 ÉTÉ"])
    hashes = words.hashes().tolist()
    assert words.offsets.tolist() == [0, 0, 3, 6]
    assert hashes[0] == hashes[1] == hashes[5] == Words(["été"]).hashes()[0]
    assert len(set(hashes)) == 4


def test_flags_copies_and_paraphrases_but_not_clean_texts(spark):
    item = prose(101, 40)
    short_item = prose(102, 15)
    long_item = prose(103, 300)
    items = [
        (1, item, "Seven lanterns"),
        (2, short_item),
        (2, short_item),
        (3, long_item),
        (4, "ba"),
        (5, None),
    ]
    swapped_halves = item.split()[20:] + item.split()[:20]
    leaks = {
        f"{prose(1)} {item} {prose(2)}": 1,
        f"{LONG_TEXT} {short_item.upper().replace(' ', ',  ')}": 2,
        f"{prose(3)} {perturb_text(item, 0.25)} {prose(4)}": 1,
        " ".join([*swapped_halves, "It is seven lanterns!", prose(5)]): 1,
        " ".join([prose(6), *long_item.split()[100:220]]): 3,
    }
    clean_texts = [
        " ".join(swapped_halves),
        " ".join(sorted(item.split())),
        f"{prose(7)} seven lanterns",
        LONG_TEXT,
    ]
    docs = make_documents(
        spark, [*leaks, *clean_texts, *EDGE_CASE_TEXTS, *map(prose, range(200, 400))]
    )
    actual = to_records(
        find_leaks(docs, create_dataframe(spark, items, BENCHMARK_SCHEMA)).sort(
            "doc_id"
        )
    )
    assert [(row["doc_id"], row["item_id"]) for row in actual] == list(
        enumerate(leaks.values())
    )
    assert list(leaks)[0][actual[0]["start"] : actual[0]["end"]] == item.rstrip(".")
    assert (actual[0]["overlap"], actual[0]["has_answer"], actual[3]["has_answer"]) == (
        1,
        False,
        True,
    )


def test_recall_stays_high_when_benchmark_exceeds_rank_and_block_size(spark):
    items = [
        (item_id, prose(1000 + item_id, 15 + item_id % 45)) for item_id in range(1200)
    ]
    texts = [
        f"{prose(n, 50 + n % 16)} {perturb_text(text, 0.2, n)} {prose(-n)}"
        for n, text in items[:200]
    ]
    settings = LeakSearchSettings(rank=128, block_passages=600)
    leaks_df = find_leaks(
        make_documents(spark, texts),
        create_dataframe(spark, items, BENCHMARK_SCHEMA),
        settings,
    )
    matches = to_tuples(leaks_df.select("doc_id", "item_id"))
    assert all(doc_id == item_id for doc_id, item_id in matches) and len(
        matches
    ) >= 0.9 * len(texts)


def test_latent_space_fit_covers_all_document_endings_in_large_corpus(
    spark, monkeypatch
):
    original_fit, spaces = LatentSpace.fit, []

    def fit_spy(*args):
        spaces.append(original_fit(*args))
        return spaces[-1]

    monkeypatch.setattr(LatentSpace, "fit", fit_spy)
    endings = [" ".join(f"rare{i}x{j}" for j in range(16)) for i in range(12)]
    texts = [prose(1, 96)] * 6000 + [f"{prose(1, 96)} {ending}" for ending in endings]
    assert find_leaks(
        make_documents(spark, texts),
        create_dataframe(spark, [(1, prose(2))], BENCHMARK_SCHEMA),
    ).isEmpty()
    (space,), terms = spaces, hashes_to_terms(Words(endings).hashes()).reshape(
        len(endings), -1
    )
    assert np.all(
        np.linalg.norm(space.project(terms), axis=1) > 0.5 * space.norms(terms)
    )


def test_drops_contaminated_rows_regardless_of_id_and_extra_columns(spark):
    item = prose(101, 40)
    clean_rows = [(2, prose(2), None, 5, 6)] * 2 + [(3, None, None, None, None)]
    docs = create_dataframe(
        spark,
        [(1, item), (1, item), (None, item), *clean_rows],
        f"{DOCUMENT_SCHEMA}, key INT, row INT",
    )
    assert_same_rows(
        decontaminate(docs, create_dataframe(spark, [(None, item)], BENCHMARK_SCHEMA)),
        clean_rows,
    )
    assert_same_rows(
        decontaminate(docs, create_dataframe(spark, [], BENCHMARK_SCHEMA)), docs
    )


def test_contamination_of_recorded_documents_matches_substring_search(spark, large_dir):
    def normalize_text(row):
        return f" {' '.join(re.findall(r'\w+', row['text'].lower()))} "

    items = list(map(normalize_text, brute_force.table(large_dir, "benchmark")))
    expected = [
        (row["doc_id"], any(map(normalize_text(row).__contains__, items)))
        for row in brute_force.table(large_dir, "documents")
    ]
    assert sum(is_contaminated for _, is_contaminated in expected) > 100
    assert_same_rows(queries.benchmark_contamination(spark, large_dir), expected)
