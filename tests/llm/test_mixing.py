"""Test mixing targets against exact arithmetic, and rates and copies against their definitions."""

import math
import random
from fractions import Fraction

import pytest

from gaugeline.llm import mixing, queries
from tests.llm.corpus import DOCUMENT_SCHEMA, LONG_TEXT, EDGE_CASE_TEXTS
from tests.support import brute_force
from tests.support.compare import assert_same_rows, to_records
from tests.support.rows import create_dataframe

SIZES_SCHEMA = "doc_id BIGINT, source STRING, size BIGINT, rate STRING, _cell INT"
WEIGHTS_SCHEMA = "source STRING, weight DOUBLE"


def group_by_source(rows):
    return brute_force.group_by(rows, lambda row: row["source"])


def compute_exact_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: index % 3 + 1 for index, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        scale = Fraction(
            sum(sizes.values()) - sum(targets.values()), sum(weights.values())
        )
        capped = [
            source for source in weights if scale * weights[source] > 3 * sizes[source]
        ]
        if not capped:
            return targets | {
                source: scale * weight for source, weight in weights.items()
            }
        for source in capped:
            targets[source] = 3 * sizes[source]
            del weights[source]


def test_mix_approximates_targets_for_recorded_and_edge_case_documents(
    spark, dataset, medium_dir, capsys
):
    rows = [
        (r["doc_id"], r["text"], r["source"])
        for r in brute_force.table(medium_dir, "documents")
    ]
    rows += [(-1 - index, text, None) for index, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (-20, LONG_TEXT, "\uffff"),
        (-21, "a b", "\U00010000"),
        (-22, "", "Empty"),
        rows[0],
    ]
    mix_df = queries.source_mix(
        spark, dataset(documents=create_dataframe(spark, rows, DOCUMENT_SCHEMA))
    )
    word_counts = [
        (doc_id, len((text or "").encode().split())) for doc_id, text, _ in rows
    ]
    assert_same_rows(mix_df.select("doc_id", "size"), word_counts)

    rows_by_source = group_by_source(to_records(mix_df))
    sizes = {
        source: sum(row["size"] for row in group)
        for source, group in rows_by_source.items()
    }
    for source, target in compute_exact_targets(sizes).items():
        group = rows_by_source[source]
        assert {row["source_size"] for row in group} == {sizes[source]}
        assert [row["target"] for row in group] == pytest.approx(
            [float(target)] * len(group)
        )
        assert all(
            row["taken"] in {copies * row["size"] for copies in range(4)}
            for row in group
        )
        abs_error = abs(sum(row["taken"] for row in group) - target)
        assert abs_error <= max(row["size"] for row in group) / 2 + 1
    mix_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_rates_are_exponential_in_size_and_rounding_ignores_row_order(spark):
    rng = random.Random(3)
    rows = [(n, "hot", 7) for n in range(30_000)] + [
        (None, "up", None),
        (-1, "unweighted", 5),
    ]
    for source in ("up", "down", "nearly full"):
        rows += [(n, source, int(rng.lognormvariate(4, 1.5)) + 1) for n in range(400)]
    docs = create_dataframe(spark, rows, SIZES_SCHEMA)
    sizes = {
        s: sum(row["size"] or 0 for row in group)
        for s, group in group_by_source(to_records(docs)).items()
    }
    scale_factors = {
        "hot": 1.4,
        "up": 1.7,
        "down": 0.02,
        "nearly full": 2.999,
        "unweighted": 0,
    }
    targets = {source: scale_factors[source] * sizes[source] for source in sizes}
    weights = create_dataframe(
        spark, [pair for pair in targets.items() if pair[1]], WEIGHTS_SCHEMA
    )
    recipe = mixing.build_mixing_recipe(
        docs, weights, budget=sum(targets.values()) / sum(sizes.values())
    )

    mix_df = mixing.with_copies(docs, recipe)
    for source, group in group_by_source(to_records(mix_df.filter("size > 0"))).items():
        for column, tolerance in (("rate", 1e-4), ("copies", 0.05)):
            token_count = sum(row[column] * row["size"] for row in group)
            assert token_count == pytest.approx(targets[source], rel=tolerance)
        log_rates_per_token = [
            math.log(row["rate"]) / row["size"]
            for row in group
            if 1e-99 < row["rate"] < 3
        ]
        assert log_rates_per_token == pytest.approx(
            log_rates_per_token[:1] * len(log_rates_per_token)
        )
        assert all(abs(row["copies"] - row["rate"]) < 1 for row in group)
    assert_same_rows(mixing.with_copies(docs.repartition(5), recipe), mix_df)
    assert_same_rows(mix_df.filter("doc_id IS NULL").select("copies"), [(1,)])


def test_repeats_documents_by_copy_count(spark):
    docs = create_dataframe(
        spark, [(1, 0), (2, 1), (3, 2)], "doc_id BIGINT, copies INT"
    )
    assert_same_rows(
        mixing.repeat_documents(docs).drop("copies"), [(2, 1), (3, 1), (3, 2)]
    )


def test_assigns_weights_round_robin_across_many_sources(spark):
    names = sorted(f"host{index}" for index in range(5000))
    docs = create_dataframe(
        spark, [(name,) for name in [None, *names]], "source STRING"
    )
    expected = [(name, index % 3 + 1.0) for index, name in enumerate([*names, None])]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert_same_rows(mixing.assign_round_robin_weights(docs, (1, 2, 3)), expected)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
