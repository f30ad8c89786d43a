"""Test that sliced processing exactly matches a single pass over each full sequence."""

import random
from datetime import timedelta
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, lit

from gaugeline.operators.components import find_connected_components
from gaugeline.operators.ordered import SlicedSequences, join_as_of, merge_spans
from gaugeline.operators.partitioning import repeat_rows
from tests.support.compare import assert_same_rows
from tests.support.rows import timestamp_at, create_dataframe

SCHEMA = "key STRING, time TIMESTAMP, value INT"


@pytest.fixture(scope="module")
def sequences():
    """Return dense, sparse and single-row sequences, covering pre- and post-epoch start times."""
    rng = random.Random(1)
    specs = {
        "dense": (400, 600, -28_401_400),
        "sparse": (60, 9000, 0),
        "single": (1, 1, 0),
    }
    return [
        [
            (
                key,
                timestamp_at(minutes=origin + minute),
                rng.choice([1, 1, 1, 1, 2, None, None]),
            )
            for minute in sorted(rng.sample(range(span), count))
        ]
        for key, (count, span, origin) in specs.items()
    ]


@pytest.fixture(scope="module", params=["by time", "balanced"])
def sliced(request, spark, sequences):
    df = create_dataframe(spark, sorted(sum(sequences, []), key=hash), SCHEMA)
    if request.param == "by time":
        return SlicedSequences.by_time(df, ["key"], "time", timedelta(minutes=20))
    return SlicedSequences.balanced(df, ["key"], ["time"])


def test_lag_and_lead_span_multiple_slices(sliced, sequences):
    result_df = sliced.with_neighbours(
        lambda window: {
            "back": lag("time", 3).over(window),
            "ahead": lead("time", 2).over(window),
        },
        before=3,
        after=2,
    )
    expected = []
    for rows in sequences:
        times = dict(enumerate(time for _, time, _ in rows))
        expected += [
            (*row, times.get(index - 3), times.get(index + 2))
            for index, row in enumerate(rows)
        ]
    assert_same_rows(result_df, expected)


def test_running_totals_and_forward_fill_carry_across_slices(sliced, sequences):
    result_df = sliced.with_running(
        totals={"position": lit(1)}, latest={"known": col("value")}
    )
    expected = []
    for rows in sequences:
        filled_values = accumulate(
            (row[2] for row in rows), lambda last, value: value or last
        )
        expected += [
            (*row, index + 1, value)
            for index, (row, value) in enumerate(zip(rows, filled_values))
        ]
    assert_same_rows(result_df, expected)


def test_runs_are_merged_across_slices(sliced, sequences):
    runs = [
        list(run) for rows in sequences for _, run in groupby(rows, lambda row: row[2])
    ]
    expected = [(run[0][0], run[0][2], run[0][1], run[-1][1], len(run)) for run in runs]
    assert_same_rows(sliced.runs("value"), expected)


def test_balanced_slices_split_hot_key_with_identical_timestamps(spark):
    df = spark.range(30_000).select("id", lit("hot").alias("key"), lit(5).alias("time"))
    slice_sizes_df = (
        SlicedSequences.balanced(df, ["key"], ["time", "id"])
        .rows.groupBy("_slice")
        .count()
    )
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 30_000 / 8


def test_as_of_join_takes_latest_change_and_breaks_ties_by_max_value(spark):
    changes = [
        ("a", timestamp_at(hours=1), 1),
        ("a", timestamp_at(hours=1), 2),
        ("a", timestamp_at(days=9), 0),
        ("b", timestamp_at(), 7),
    ]
    expected = [
        ("a", timestamp_at(), None),
        ("a", timestamp_at(hours=1), 2),
        ("a", timestamp_at(hours=1), 2),
        ("a", timestamp_at(days=9, microseconds=-1), 2),
        ("a", timestamp_at(days=400), 0),
        ("a", None, None),
        ("c", timestamp_at(days=1), None),
        (None, timestamp_at(days=1), None),
    ]
    left_df = create_dataframe(spark, expected, SCHEMA).drop("value")
    assert_same_rows(
        join_as_of(
            left_df, create_dataframe(spark, changes, SCHEMA), ["key"], "time", "value"
        ),
        expected,
    )


def test_merges_nested_spans_and_spans_within_max_gap(spark):
    spans = [
        (0, 100),
        (20, 21),
        (60, 61),
        (110, 110),
        (121, 121),
        (-11, -11),
        (2**63 - 1, 2**63 - 1),
    ]
    df = create_dataframe(
        spark,
        [(None, *span, 1) for span in spans],
        "key INT, first_at LONG, last_at LONG, parts INT",
    )
    assert_same_rows(
        merge_spans(df, ["key"], 10, parts=F.sum).drop("key"),
        [(-11, -11, 1), (0, 110, 4), (121, 121, 1), (2**63 - 1, 2**63 - 1, 1)],
    )


def test_connected_components_of_long_chains_in_any_vertex_order(spark):
    shuffled = random.Random(2).sample(range(1000, 1060), 60)
    chains = [list(range(40)), shuffled, [500, 501], [700, 700]]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])]
    expected = [
        (vertex, min(chain))
        for chain in chains
        for vertex in chain
        if vertex != min(chain)
    ]
    assert_same_rows(
        find_connected_components(
            create_dataframe(spark, edges * 2, "one INT, other INT")
        ),
        expected,
    )


def test_repeat_rows_handles_counts_above_block_size(spark):
    counts = [("a", 1), ("b", 10_000), ("c", 25_001)]
    repeated_df = repeat_rows(
        create_dataframe(spark, counts, "key STRING, copies BIGINT"), "copies"
    )
    assert_same_rows(repeated_df.groupBy("key").count(), counts)
