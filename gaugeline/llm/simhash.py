"""Near-duplicate detection using SimHash and the pigeonhole blocking of Manku et al. (2007).

Fingerprints within Hamming distance ``d`` match on at least two of any ``d + 2`` bit blocks. Each
fingerprint is therefore assigned to one bucket per pair of blocks and compared only within those
buckets. Oversized buckets are split recursively on the bits where their members can still differ.
This keeps the self-join buckets small without missing any pair. Exact duplicates are processed as
a single fingerprint throughout.
"""

import operator
from functools import reduce
from itertools import combinations, islice, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bitwise_not,
    bool_or,
    coalesce,
    col,
    count,
    create_map,
    explode,
    lit,
    struct,
)

from gaugeline.functions.columns import ColumnOrName
from gaugeline.llm.batches import map_text_batches
from gaugeline.llm.joins import broadcast_join_if_small
from gaugeline.llm.words import whitespace_tokenize
from gaugeline.operators.components import find_connected_components
from gaugeline.operators.partitioning import join_lookup
from gaugeline.sources.folders import materialize

_SEED = 42
_ALL_BITS = -1
_SHINGLE_BATCH_SIZE = 2**15


def fingerprint(text: ColumnOrName, shingle_size: int = 3) -> Column:
    """Compute a text's SimHash as a BIGINT: the strict bitwise majority of its shingles' XXH64s.

    Shingles are space-joined word n-grams with ASCII letters lowercased, and repeats are counted.
    A text with fewer than ``shingle_size`` words is one shingle. A text with no words hashes to 0.
    """
    if shingle_size < 1:
        raise ValueError("a shingle needs at least one word")
    return map_text_batches(
        text, lambda texts: [_simhash(doc, shingle_size) for doc in texts], "long"
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_size: int = 3,
    max_distance: int = 2,
    max_bucket_size: int = 256,
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and ``component_id`` of each row.

    ``component_id`` is the smallest id in the row's connected component of similar fingerprints,
    including its own. Texts with no words are near duplicates of each other. A row with a null id
    adds no edges and gets the component of its fingerprint, or null if there is none.

    Args:
        docs: Documents with ``doc_id`` and ``text`` columns.
        shingle_size: Number of words per shingle.
        max_distance: Maximum Hamming distance between near-duplicate fingerprints.
        max_bucket_size: Larger buckets are split to reduce skew. Does not affect the result.
    """
    fingerprints = materialize(
        docs.select("doc_id", fingerprint("text", shingle_size).alias("bits"))
    )
    vertices = materialize(
        fingerprints.filter("doc_id IS NOT NULL")
        .groupBy("bits")
        .agg(F.min("doc_id").alias("vertex"))
    )
    roots = find_connected_components(
        find_similar_pairs(vertices, max_distance, max_bucket_size)
    )
    components = vertices.join(roots, "vertex", "left").select(
        "bits", coalesce("leader", "vertex").alias("component_id")
    )
    return join_lookup(fingerprints, components, ["bits"], "left").select(
        "doc_id", col("bits").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` in each near-duplicate group.

    If several rows share a retained id, only one is kept. Rows with a null id are dropped.
    """
    groups = find_near_duplicate_groups(docs, shingle_size, max_distance)
    is_canonical = bool_or(col("doc_id") == col("component_id")).alias("leads")
    # Most ids are canonical and unique. Broadcasting the rest, if few, avoids shuffling the texts.
    duplicate_ids = materialize(
        groups.groupBy("doc_id")
        .agg(is_canonical, count("*").alias("rows"))
        .filter("NOT leads OR rows > 1")
    )
    rows = docs.filter("doc_id IS NOT NULL").select("doc_id", struct("*").alias("row"))
    deduplicated = broadcast_join_if_small(rows, duplicate_ids, ["doc_id"], "left_anti")
    if not (repeated_ids := duplicate_ids.filter("leads")).isEmpty():
        deduplicated = deduplicated.union(
            join_lookup(rows, repeated_ids, ["doc_id"], "left_semi").dropDuplicates(
                ["doc_id"]
            )
        )
    return deduplicated.select("row.*")


def find_similar_pairs(
    vertices: DataFrame, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Find ``vertex`` pairs whose ``bits`` are within ``max_distance``. Pairs may be repeated.

    Args:
        vertices: One row for each distinct value of ``bits``.
        max_distance: Maximum Hamming distance within a pair.
        max_bucket_size: Larger buckets are split as long as enough free bits remain.
    """
    if not 0 <= max_distance <= 62:
        raise ValueError("the distance must be from 0 to 62 bits")
    to_split = vertices.select(
        "vertex", "bits", lit(_ALL_BITS).cast("long").alias("free")
    )
    masks, pair_dfs = [_ALL_BITS], []
    while masks:
        bucketed = materialize(_assign_candidate_buckets(to_split, masks, max_distance))
        needs_split = (col("size") > max_bucket_size) & (
            bit_count("free") >= 2 * (max_distance + 2)
        )
        pair_dfs.append(
            _verify_candidate_pairs(bucketed.filter(~needs_split), max_distance)
        )
        to_split = bucketed.filter(needs_split)
        masks = [mask for (mask,) in to_split.select("free").distinct().collect()]
    return reduce(DataFrame.union, pair_dfs)


def _assign_candidate_buckets(
    df: DataFrame, masks: list[int], max_distance: int
) -> DataFrame:
    """Bucket rows by each pair of blocks of their ``free`` bits, dropping singleton buckets."""
    submasks = create_map(
        *(
            part
            for mask in masks
            for part in (_long_literal(mask), _refine_masks(mask, max_distance))
        )
    )
    entries = df.select("vertex", "bits", explode(submasks[col("free")]).alias("free"))
    entries = entries.withColumn("fixed", col("bits").bitwiseAND(bitwise_not("free")))
    sizes = (
        entries.groupBy("free", "fixed")
        .agg(count("*").alias("size"))
        .filter("size > 1")
    )
    return join_lookup(entries, sizes, ["free", "fixed"])


def _refine_masks(mask: int, max_distance: int) -> Column:
    """Return the remaining free-bit mask for each way of fixing two blocks of ``mask``."""
    bits = [-(2**63) if bit == 63 else 2**bit for bit in range(64) if mask >> bit & 1]
    blocks = [
        sum(bits[offset :: max_distance + 2]) for offset in range(max_distance + 2)
    ]
    subsets = combinations(blocks, max_distance)
    return array(
        *(_long_literal(reduce(operator.or_, subset, 0)) for subset in subsets)
    )


def _verify_candidate_pairs(bucketed: DataFrame, max_distance: int) -> DataFrame:
    left = bucketed.select("free", "fixed", "vertex", "bits")
    right = left.toDF("free", "fixed", "other_vertex", "other_bits")
    distance = bit_count(col("bits").bitwiseXOR(col("other_bits")))
    return (
        left.join(right, ["free", "fixed"])
        .filter((col("bits") < col("other_bits")) & (distance <= max_distance))
        .select("vertex", "other_vertex")
    )


def _simhash(text: str, shingle_size: int) -> int:
    words = whitespace_tokenize(text)
    shingles = zip(*(words[offset:] for offset in range(min(shingle_size, len(words)))))
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED))
    votes = np.zeros(64, np.int64)
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), ">u8")):
        set_bits = (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        votes += 2 * set_bits.astype(np.int64) - len(batch)
    return int.from_bytes(np.packbits(votes > 0).tobytes(), signed=True)


def _long_literal(value: int) -> Column:
    return lit(value).cast("long")
