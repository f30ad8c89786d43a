"""Root cause analysis: rank sensors by how well their lagged signals explain a reported fault."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    desc,
    isnull,
    least,
    lit,
    posexplode,
    row_number,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from gaugeline.functions.columns import all_not_null
from gaugeline.functions.measures import clamp
from gaugeline.functions.times import add_duration, slot_index
from gaugeline.models.signals import compute_quarter_hour_z_scores
from gaugeline.operators.cleaning import filter_finite_readings
from gaugeline.operators.faults import filter_valid_reports
from gaugeline.operators.machines import QUARTER_HOUR
from gaugeline.operators.partitioning import join_lookup
from gaugeline.operators.rollups import convert_to_common_units
from gaugeline.schemas import NODE_KEY, SERIES_KEY
from gaugeline.sources.folders import materialize

_OPEN_END_SENTINEL = 2**62


def rank_fault_causes(
    reports: DataFrame, readings: DataFrame, devices: DataFrame, *, min_shared: int = 12
) -> DataFrame:
    """For each report, rank the machine's other sensors by how much of the fault they explain.

    The reported device's level is regressed on each candidate's level a quarter hour earlier, using
    pre-fault data; ``lead_correlation`` is their correlation. ``explained_share`` is the fraction
    of the device's squared deviation from its pre-fault mean, over the whole fault, that the
    regression explains. If no candidate scores well above zero, the sensor itself is the likely
    cause. A report with no rankable candidates yields a single row with the ``reason``.

    Args:
        reports: The fault reports.
        readings: The readings table.
        devices: The device registry, which maps devices to machines.
        min_shared: Minimum number of overlapping quarter hours required for a correlation.
    """
    reports = filter_valid_reports(reports)
    signals = materialize(
        compute_quarter_hour_z_scores(
            convert_to_common_units(filter_finite_readings(readings)), SERIES_KEY
        )
        .filter(all_not_null("z"))
        .groupBy("device_name", "slot")
        .agg(avg("z").alias("z"))
        .join(devices.select("device_name", *NODE_KEY), "device_name")
    )
    lagged_signals = signals.select(
        *NODE_KEY,
        (col("slot") + 1).alias("slot"),
        col("device_name").alias("candidate"),
        col("z").alias("lead"),
    )
    aligned_signals = materialize(
        signals.join(
            reports.select("device_name").distinct(), "device_name", "left_semi"
        )
        .join(lagged_signals, [*NODE_KEY, "slot"])
        .filter("device_name <> candidate")
    )
    correlation, explained_share = _fit_regression(col("before"), col("during"))
    rank_window = Window.partitionBy("report_id").orderBy(
        desc("explained_share"), "candidate"
    )
    ranked = (
        _compute_fault_window_sums(reports, aligned_signals)
        .filter(
            (col("before.n") >= min_shared)
            & (col("during.n") > 0)
            & all_not_null(correlation)
        )
        .select(
            "report_id",
            "candidate",
            correlation.alias("lead_correlation"),
            col("during.n").alias("quarter_hours"),
            explained_share.alias("explained_share"),
        )
        .withColumn("place", row_number().over(rank_window))
    )
    reports_with_node = join_lookup(
        reports, devices.select("device_name", *NODE_KEY), ["device_name"], "left"
    )
    reason = when(
        ~all_not_null(*NODE_KEY), "the registry places the device on no machine"
    ).when(
        isnull("place"),
        "no other sensor reported alongside it before and during the fault",
    )
    return reports_with_node.join(ranked, "report_id", "left").select(
        "report_id", "device_name", *ranked.columns[1:], reason.alias("reason")
    )


def _compute_fault_window_sums(
    reports: DataFrame, aligned_signals: DataFrame
) -> DataFrame:
    """Compute regression sums ``before`` and ``during`` the fault for each report and candidate.

    Cumulative sums limit each to two boundary rows, regardless of report count or duration.
    """
    pair_key = ["device_name", "candidate"]
    z = col("z")
    lead = col("lead")
    terms = {
        "n": lit(1),
        "z": z,
        "l": lead,
        "zz": z * z,
        "zl": z * lead,
        "ll": lead * lead,
    }
    last_slot = slot_index(
        add_duration("ended_at", -timedelta.resolution), QUARTER_HOUR
    )
    boundary_slots = array(
        slot_index("started_at", QUARTER_HOUR),
        coalesce(last_slot + 1, lit(_OPEN_END_SENTINEL)),
    )
    boundaries = join_lookup(
        reports, aligned_signals.select(pair_key).distinct(), ["device_name"]
    ).select("report_id", *pair_key, posexplode(boundary_slots).alias("is_end", "slot"))
    preceding_window = (
        Window.partitionBy(pair_key)
        .orderBy("slot")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    cumulative_sums = (
        aligned_signals.select(
            *pair_key, "slot", *(term.alias(name) for name, term in terms.items())
        )
        .unionByName(
            boundaries.select(*pair_key, "slot").distinct(), allowMissingColumns=True
        )
        .withColumn(
            "sums",
            struct(*(F.sum(name).over(preceding_window).alias(name) for name in terms)),
        )
        .filter(isnull("n"))
    )
    start_sums, end_sums = (
        F.max(when(col("is_end") == is_end, col("sums"))) for is_end in (0, 1)
    )
    fault_sums = struct(
        *((end_sums[name] - start_sums[name]).alias(name) for name in terms)
    )
    grouped = join_lookup(boundaries, cumulative_sums, [*pair_key, "slot"]).groupBy(
        "report_id", "candidate"
    )
    return grouped.agg(start_sums.alias("before"), fault_sums.alias("during"))


def _fit_regression(baseline_sums: Column, fault_sums: Column) -> tuple[Column, Column]:
    """Return the pre-fault correlation and the fraction of the fault the regression explains."""

    def centred_product_sum(sums: Column, left: str, right: str) -> Column:
        mean_left = baseline_sums[left] / baseline_sums["n"]
        mean_right = baseline_sums[right] / baseline_sums["n"]
        cross_terms = mean_left * sums[right] + mean_right * sums[left]
        return sums[left + right] - cross_terms + sums["n"] * mean_left * mean_right

    zz, zl, ll = (
        centred_product_sum(baseline_sums, *names) for names in ("zz", "zl", "ll")
    )
    correlation = when(
        least(zz, ll) > 1e-9 * baseline_sums["n"], clamp(zl / sqrt(zz * ll), -1.0, 1.0)
    )
    slope = try_divide(zl, ll)
    sse_reduction = 2 * slope * centred_product_sum(
        fault_sums, "z", "l"
    ) - slope**2 * centred_product_sum(fault_sums, "l", "l")
    return correlation, zeroifnull(
        try_divide(sse_reduction, centred_product_sum(fault_sums, "z", "z"))
    )
