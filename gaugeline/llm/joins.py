"""Join documents to per-document decisions, avoiding a shuffle of the text where possible."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from gaugeline.operators.partitioning import join_lookup

_MAX_BROADCAST_ROWS = 500_000


def broadcast_join_if_small(
    docs: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Use a broadcast join if ``lookup_df`` has few enough rows, and a shuffle join otherwise.

    ``lookup_df`` should be narrow and materialized. Its rows are counted explicitly because
    Spark's own broadcast threshold ignores the cost of shuffling the other side.
    """
    is_small = lookup_df.count() <= _MAX_BROADCAST_ROWS
    return join_lookup(docs, broadcast(lookup_df) if is_small else lookup_df, keys, how)
