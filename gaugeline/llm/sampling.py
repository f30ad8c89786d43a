"""Bounded, repeatable samples to fit models on."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import astuple, dataclass
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    xxhash64,
)

from gaugeline.sources.folders import materialize

_HASH_BUCKETS = 2**53


def hash_sample(rows: DataFrame, key: str, size: int, row_count: int) -> DataFrame:
    """At most ``size`` of the ``row_count`` rows: those whose keys have the lowest hashes.

    A filter leaves about twice as many rows for the sort, however many partitions there are.
    """
    share = (2 * size + 32) / max(row_count, 1)
    draw = pmod(xxhash64(key), _HASH_BUCKETS) / _HASH_BUCKETS
    return rows.filter(draw < share).orderBy(draw).limit(size)


@dataclass(frozen=True)
class LabelledSample:
    """Whole texts with labels of 0 or 1.

    Attributes:
        texts: The texts. Copies with the same label are there once.
        labels: Their labels.
        weights: Weights that average 1 and give each label the share it has among all labels.
    """

    texts: list[str]
    labels: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, texts: list[str], labels: np.ndarray, totals: np.ndarray) -> Self:
        """The sample that stands for so many documents of each label in total."""
        weights = totals[labels] / np.bincount(labels, minlength=2)[labels]
        return cls(texts, labels, weights * len(weights) / max(weights.sum(), 1))

    @property
    def has_both_labels(self) -> bool:
        return len(np.unique(self.labels)) == 2

    @property
    def prior_log_odds(self) -> float:
        """The odds of label 1 for a text about which nothing is known; even without a sample."""
        zeros, ones = np.bincount(self.labels, self.weights, minlength=2) + 1
        return float(np.log(ones / zeros))


def train_on_sample(
    train: Callable[[LabelledSample], Any],
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    max_documents: int,
    max_bytes: int,
) -> tuple:
    """The fields of the dataclass that ``train`` makes, in a task, of a bounded sample.

    Each label gets half of both bounds, so that a rare one is seen. A text that would overrun the
    bytes is passed over, never cut. Labels other than 0 and 1, and rows without an id, are ignored.
    """
    marks = labels.select("doc_id", col(label).cast("int").alias("label"))
    marks = marks.filter("doc_id IS NOT NULL AND label IN (0, 1)")
    totals = np.array(marks.agg(*(count_if(col("label") == n) for n in (0, 1))).first())
    zeros, ones = (
        hash_sample(
            marks.filter(col("label") == n), "doc_id", max_documents // 2, int(total)
        )
        for n, total in enumerate(totals)
    )
    text = make_valid_utf8(coalesce("text", lit("")))
    drawn = materialize(
        docs.select("doc_id", "text")
        .join(broadcast(zeros.union(ones).distinct()), "doc_id")
        .select(xxhash64(text, "label").alias("key"), "label", text.alias("text"))
    )

    sizes = drawn.select("key", "label", octet_length("text")).distinct()
    room, keys = [max_bytes // 2] * 2, []
    for key, mark, size in sizes.orderBy("key").limit(max_documents).collect():
        if size <= room[mark]:
            room[mark] -= size
            keys.append((key,))
    if not keys:
        return astuple(train(LabelledSample.of([], np.zeros(0, np.int32), totals)))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches).sort_by("key")
        sample = LabelledSample.of(
            rows["text"].to_pylist(), rows["label"].to_numpy(), totals
        )
        yield pa.record_batch(
            [pa.array([pickle.dumps(astuple(train(sample)))])], ["fields"]
        )

    chosen = broadcast(docs.sparkSession.createDataFrame(keys, "key long"))
    sample = drawn.join(chosen, "key").dropDuplicates(["key"]).repartition(1)
    ((fields,),) = sample.mapInArrow(run, "fields binary").collect()
    return pickle.loads(fields)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """The probabilities that have these log odds."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
