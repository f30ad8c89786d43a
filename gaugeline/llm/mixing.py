"""Mix sources to target weights by entropy balancing, using only DataFrame operations.

Among all sampling rates that give each source its target token count, those closest in relative
entropy to sampling every document once are ``min(max_copies, exp(tilt * size))``, with one tilt per
source (Hainmueller, "Entropy Balancing for Causal Effects", 2012). The tilts minimize the convex
dual, whose gradient is the sampled token count minus the target. Newton's method solves for them on
a histogram of document sizes. Systematic rounding then converts the rates to integer copy counts.

Per-source state stays in DataFrames, so the number of sources is unbounded. A window partitioned by
source holds one row per distinct size, regardless of how many documents the source has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    exp,
    explode,
    floor,
    get,
    greatest,
    lag,
    least,
    lit,
    ln,
    nanvl,
    nullif,
    pmod,
    regexp_count,
    row_number,
    sequence,
    signum,
    spark_partition_id,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from gaugeline.functions.columns import ColumnOrName, floor_div
from gaugeline.llm.joins import broadcast_join_if_small
from gaugeline.operators.partitioning import join_lookup
from gaugeline.sources.folders import materialize

# Each (source, size) stratum is hashed into buckets ("lot"), which receive extra copies in order.
# Consecutive buckets are grouped into blocks ("shelf").
_LOTS, _LOTS_PER_SHELF = 2**16, 2**8
_TOLERANCE = 1e-5
_MAX_STEPS = 100


def word_count(text: ColumnOrName) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each distinct ``source`` a ``weight`` round-robin, in code point order, nulls last."""
    order = col("source").asc_nulls_last()
    sources = docs.select("source").distinct().repartitionByRange(order)
    partitioned = materialize(sources.withColumn("range", spark_partition_id()))
    # One row per shuffle partition.
    sizes = partitioned.groupBy("range").count()
    offset = F.sum("count").over(Window.partitionBy(lit(0)).orderBy("range")) - col(
        "count"
    )
    position = col("earlier") + row_number().over(
        Window.partitionBy("range").orderBy(order)
    )
    weight = get(
        lit(list(map(float, weights))), ((position - 1) % len(weights)).cast("int")
    )
    offsets = broadcast(sizes.select("range", offset.alias("earlier")))
    return partitioned.join(offsets, "range").select("source", weight.alias("weight"))


def build_mixing_recipe(
    docs: DataFrame, weights: DataFrame, *, budget: float = 1.0, max_copies: int = 3
) -> DataFrame:
    """Compute the sampling rate of each (source, size) stratum, for use by ``with_copies``.

    The budget is split across sources by weight. Each target is capped at ``max_copies`` times the
    source's size, and the excess is redistributed to the other sources. A source misses its target
    by at most about half of its largest document, or of its largest hash bucket of equal-sized
    documents.

    Args:
        docs: Documents with ``doc_id``, ``source`` and ``size`` in tokens. A null source is treated
            as a source of its own, and a null or negative size counts as 0.
        weights: The ``weight`` of each ``source``. Duplicates are summed; missing weights are 0.
        budget: Total tokens to sample, as a multiple of the input token count.
        max_copies: Maximum number of copies per document.
    """
    if budget < 0 or max_copies < 1:
        raise ValueError(
            "the budget must not be negative, and one copy must be allowed"
        )
    buckets = materialize(
        docs.groupBy(_stratum_key().alias("cell"), _hash_bucket().alias("lot")).count()
    )
    strata = materialize(
        buckets.groupBy("cell")
        .agg(F.sum("count").alias("documents"))
        .select("cell", "cell.origin", "cell.size", "documents")
    )
    sources = _fit_tilts(
        strata, _compute_targets(strata, weights, budget, max_copies), max_copies
    )
    rate = (
        when(col("size") == 0, 1.0)
        .when(col("target") == 0, 0.0)
        .when(col("target") >= max_copies * col("source_size"), float(max_copies))
        .otherwise(_tilted_rate(max_copies))
    )

    # Systematic rounding: accumulate fractional copies in descending size order, and give each
    # stratum its increment of the rounded running total.
    fractional_copies = (col("rate") - floor("rate")) * col("documents")
    size_window = Window.partitionBy("origin").orderBy(desc("size"))
    rounded = (
        join_lookup(strata, sources, ["origin"])
        .withColumn("rate", rate)
        .withColumn("so_far", F.round(F.sum(fractional_copies).over(size_window)))
        .withColumn(
            "extra", col("so_far") - lag("so_far", default=0.0).over(size_window)
        )
        .select("cell", "source_size", "target", "rate", "extra")
    )
    return materialize(_with_hash_cutoff(rounded, buckets))


def with_copies(docs: DataFrame, recipe: DataFrame) -> DataFrame:
    """Join documents to their recipe, adding ``source_size``, ``target``, ``rate`` and ``copies``.

    ``copies`` is the rate rounded up or down, and depends only on a row's id, source and size.
    Documents with no tokens get one copy.
    """
    output_cols = ["source_size", "target", "rate"]
    lookup = recipe.select(
        col("cell").alias("_cell"), struct(*output_cols, "last_lot").alias("_step")
    )
    params = col("_step")
    keyed_docs = docs.select(
        _stratum_key().alias("_cell"),
        struct("*").alias("_row"),
        _hash_bucket().alias("_lot"),
    )
    copies = floor(params["rate"]) + (col("_lot") <= params["last_lot"]).cast("int")
    passthrough_cols = [
        name for name in docs.columns if name.lower() not in [*output_cols, "copies"]
    ]
    return broadcast_join_if_small(keyed_docs, lookup, ["_cell"]).select(
        *(col("_row")[name].alias(name) for name in passthrough_cols),
        *(params[name].alias(name) for name in output_cols),
        copies.cast("int").alias("copies"),
    )


def repeat_documents(docs: DataFrame) -> DataFrame:
    """Explode each row into ``copies`` rows, with a 1-based ``copy`` number."""
    copy_number = explode(sequence(lit(1), col("copies")))
    return docs.filter("copies > 0").withColumn("copy", copy_number)


def _compute_targets(
    strata: DataFrame, weights: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Compute each source's size and ``target``, redistributing the excess of capped sources."""
    weight = F.sum(greatest(nanvl("weight", lit(0.0)), lit(0.0))).alias("weight")
    sources = materialize(
        strata.groupBy("origin")
        .agg(
            F.sum(col("size") * col("documents")).alias("source_size"),
            F.min(nullif("size", lit(0))).alias("smallest"),
            F.max("size").alias("largest"),
            F.sum(F.pow("size", 2) * col("documents")).alias("squares"),
        )
        .join(weights.groupBy(_source_join_key()).agg(weight), "origin", "left")
        .na.fill(0.0, "weight")
    )
    max_tokens = max_copies * col("source_size")
    tokens_per_weight = 0.0
    while True:
        is_capped = col("weight") * tokens_per_weight >= max_tokens
        remaining = F.sum(
            budget * col("source_size") - when(is_capped, max_tokens).otherwise(0)
        )
        uncapped_weight = F.sum(when(~is_capped, col("weight")))
        (new_tokens_per_weight,) = sources.agg(
            try_divide(remaining, uncapped_weight)
        ).first()
        if new_tokens_per_weight is None or new_tokens_per_weight <= tokens_per_weight:
            return sources.withColumn(
                "target", least(col("weight") * tokens_per_weight, max_tokens)
            )
        tokens_per_weight = new_tokens_per_weight


def _fit_tilts(strata: DataFrame, targets: DataFrame, max_copies: int) -> DataFrame:
    """Solve for each source's ``tilt`` with Newton's method, falling back to bisection."""
    size = col("size")
    tilt = col("tilt")
    target = col("target")
    # If all documents had the same size, the tilt would be log_ratio / size.
    log_ratio = coalesce(ln(try_divide(target, "source_size")), lit(0.0))
    bounds = [try_divide(log_ratio, "smallest"), try_divide(log_ratio, "largest")]
    fixed_cols = ["origin", "source_size", "target"]
    state = targets.select(
        *fixed_cols,
        try_divide(log_ratio * col("source_size"), "squares").alias("tilt"),
        least(*bounds).alias("low"),
        greatest(*bounds).alias("high"),
        ((target == 0) | (target >= max_copies * col("source_size"))).alias("solved"),
    )
    tokens = col("documents") * size * _tilted_rate(max_copies)
    curvature = when(_tilted_rate(max_copies) < max_copies, tokens * size)
    gradient = col("taken") - target
    converged = col("solved") | (F.abs(gradient) <= _TOLERANCE * target)
    low = when(gradient < 0, tilt).otherwise(col("low"))
    high = when(gradient > 0, tilt).otherwise(col("high"))
    newton = tilt - try_divide(gradient, "hessian")
    midpoint = signum(log_ratio) * sqrt(low * high)
    next_tilt = (
        when(converged, tilt)
        .when((low < newton) & (newton < high), newton)
        .otherwise(midpoint)
    )
    for _ in range(_MAX_STEPS):
        state = materialize(
            join_lookup(strata, state, ["origin"])
            .groupBy(*state.columns)
            .agg(F.sum(tokens).alias("taken"), F.sum(curvature).alias("hessian"))
            .select(*fixed_cols, next_tilt, low, high, converged)
            .toDF(*state.columns)
        )
        if state.filter("NOT solved").count() == 0:
            return state
    raise ArithmeticError(f"the rates did not settle in {_MAX_STEPS} steps")


def _with_hash_cutoff(strata: DataFrame, buckets: DataFrame) -> DataFrame:
    """Replace each stratum's ``extra`` with ``last_lot``, the last bucket that gets an extra copy.

    Finds the cutoff block first, then the bucket within it, so no task sees a whole skewed stratum.
    """
    count = col("count")
    passthrough_cols = strata.drop("extra").columns
    buckets = buckets.withColumn("shelf", floor_div("lot", _LOTS_PER_SHELF))
    block_offset = (
        F.sum(count).over(Window.partitionBy("cell").orderBy("shelf")) - count
    )
    cutoff_blocks = (
        buckets.groupBy("cell", "shelf")
        .agg(F.sum(count).alias("count"))
        .withColumn("before", block_offset)
        .join(strata, "cell")
        .filter("before <= extra")
        .groupBy(*strata.columns)
        .agg(F.max("shelf").alias("shelf"), F.max("before").alias("before"))
    )
    running_count = F.sum(count).over(
        Window.partitionBy("cell", "shelf").orderBy("lot")
    )
    gets_extra = col("before") + col("on_shelf") - count / 2 < col("extra")
    cutoff = when(gets_extra, col("lot")).otherwise(col("shelf") * _LOTS_PER_SHELF - 1)
    return (
        buckets.withColumn("on_shelf", running_count)
        .join(cutoff_blocks, ["cell", "shelf"])
        .groupBy(*passthrough_cols, "shelf")
        .agg(F.max(cutoff).alias("last_lot"))
        .drop("shelf")
    )


def _tilted_rate(max_copies: int) -> Column:
    return least(exp(col("tilt") * col("size")), lit(float(max_copies)))


def _source_join_key() -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return struct(col("source").cast("string").alias("source")).alias("origin")


def _stratum_key() -> Column:
    return struct(
        _source_join_key(), greatest(col("size").cast("long"), lit(0)).alias("size")
    )


def _hash_bucket() -> Column:
    return pmod(xxhash64("doc_id"), _LOTS)
