"""Helpers for passing text to Python functions in batches that fit in the CPU cache."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from gaugeline.functions.columns import ColumnOrName, as_column

_BATCH_BYTES = 2**18


def map_text_batches(
    text: ColumnOrName,
    func: Callable[[list[str]], Sequence | pa.Array],
    result_type: str,
) -> Column:
    """Apply ``func`` to batches of whole texts and return a column with one value per text."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(texts: pa.Array) -> pa.Array:
        chunks = [
            pa.array(func(batch), arrow_type) for batch in _iter_text_batches(texts)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    # Mark the UDF nondeterministic so Spark doesn't re-evaluate it for each filter on its result.
    return arrow_udf(process_batch, spark_type).asNondeterministic()(
        _sanitize_text(text)
    )


def map_text_partitions(
    df: DataFrame,
    text: ColumnOrName,
    func: Callable[[Iterator[list[str]]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of text batches and return the output rows."""

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(
            texts for batch in batches for texts in _iter_text_batches(batch.column(0))
        )

    return df.select(_sanitize_text(text).alias("text")).mapInArrow(
        process_partition, schema
    )


def batch_slices(lengths: Sequence[int]) -> list[slice]:
    """Return slices that batch texts by size. Only a single long text can far exceed the target."""
    batch_ids = np.cumsum(np.add(lengths, 64)) // _BATCH_BYTES
    starts = np.flatnonzero(np.diff(batch_ids, prepend=-1)).tolist()
    return [slice(start, end) for start, end in pairwise([*starts, len(lengths)])]


def _iter_text_batches(texts: pa.Array) -> Iterator[list[str]]:
    return (
        texts[batch_slice].to_pylist()
        for batch_slice in batch_slices(pc.binary_length(texts).to_numpy())
    )


def _sanitize_text(text: ColumnOrName) -> Column:
    return make_valid_utf8(coalesce(as_column(text).cast("string"), lit("")))
