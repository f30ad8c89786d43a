"""Test SimHash grouping against a brute-force comparison of all fingerprint pairs."""

import random
from itertools import combinations

import pytest
import xxhash

from gaugeline.llm import joins, queries, simhash
from tests.llm.corpus import DOCUMENT_SCHEMA, LONG_TEXT, EDGE_CASE_TEXTS, prose
from tests.support import brute_force
from tests.support.compare import assert_same_rows, to_tuples
from tests.support.rows import create_dataframe


def compute_simhash(text):
    words = (text or "").encode().lower().split()
    shingle_starts = range(max(len(words) - 2, bool(words)))
    hashes = [
        xxhash.xxh64(b" ".join(words[i : i + 3]), seed=42).intdigest()
        for i in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def expected_groups(rows):
    fingerprints = {doc_id: compute_simhash(text) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in fingerprints}
    for left_id, right_id in combinations(fingerprints, 2):
        if (fingerprints[left_id] ^ fingerprints[right_id]).bit_count() <= 2:
            merged = groups[left_id] | groups[right_id]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, f"{fingerprints[doc_id]:016x}", min(groups[doc_id]))
        for doc_id, _ in rows
    ]


def test_groups_match_brute_force_for_recorded_data_edge_cases_and_edit_chain(
    spark, dataset, medium_dir
):
    words = prose(1, 3000).split()
    edit_chain = [" ".join(words[3 * step :][:2800]) for step in range(30)]
    texts = [row["text"] for row in brute_force.table(medium_dir, "documents")]
    rows = [
        *enumerate(
            [*texts, *edit_chain, *EDGE_CASE_TEXTS, "ONE", "a b", LONG_TEXT], -5
        ),
        (-5, texts[0]),
    ]
    data_dir = dataset(
        documents=create_dataframe(
            spark, rows, f"{DOCUMENT_SCHEMA}, fingerprint INT, bits INT"
        )
    )
    assert_same_rows(queries.simhash_groups(spark, data_dir), expected_groups(rows))


@pytest.mark.parametrize(
    ("max_distance", "max_bucket"), [(0, 256), (2, 256), (2, 3), (3, 20)]
)
def test_splitting_oversized_buckets_preserves_all_similar_pairs(
    spark, max_distance, max_bucket
):
    rng = random.Random(1)
    fingerprints = {
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(4)))
        for centre in (0, 2**64 - 1, rng.getrandbits(64))
        for _ in range(120)
    }
    signed = sorted(
        fingerprint - 2**64 * (fingerprint >> 63) for fingerprint in fingerprints
    )
    fingerprints_df = create_dataframe(
        spark, zip(signed, signed), "vertex BIGINT, bits BIGINT"
    )
    expected = {
        pair
        for pair in combinations(signed, 2)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= max_distance
    }
    assert (
        set(
            to_tuples(
                simhash.find_similar_pairs(fingerprints_df, max_distance, max_bucket)
            )
        )
        == expected
    )


@pytest.mark.parametrize("max_broadcast_rows", [0, 10**6])
def test_deduplication_keeps_one_row_per_group(spark, monkeypatch, max_broadcast_rows):
    monkeypatch.setattr(joins, "_MAX_BROADCAST_ROWS", max_broadcast_rows)
    duplicates = [
        (doc_id, prose(1).upper() if doc_id % 2 else prose(2))
        for doc_id in range(10, 3000)
    ]
    rows = [*duplicates, (1, None), (2, ""), (3, "x"), (3, "x"), (None, "y")]
    docs = create_dataframe(
        spark, rows, "doc_id BIGINT, text STRING, row INT, component_id INT"
    )
    expected = [(*row, None, None) for row in (*duplicates[:2], (1, None), (3, "x"))]
    assert_same_rows(simhash.drop_near_duplicates(docs), expected)
