"""Find each series' dominant frequency from irregularly sampled readings, without gap filling."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, pmod

from gaugeline.operators.cleaning import filter_finite_readings
from gaugeline.operators.machines import QUARTER_HOUR
from gaugeline.operators.series import compute_slot_means
from gaugeline.schemas import SERIES_KEY

_SLOTS_PER_DAY = 96
# Frequencies are whole numbers of cycles in this many days: a resolution of 0.01 cycles per day.
_DAYS = 100
_PHASES = _DAYS * _SLOTS_PER_DAY


def find_dominant_cycles(
    readings: DataFrame,
    *,
    slowest: float = 0.5,
    fastest: float = 24.0,
    min_slots: int = 48,
) -> DataFrame:
    """Return the ``cycles_per_day`` of the sinusoid that best fits each series' quarter-hour means.

    ``strength`` is the fraction of variance explained by the sinusoid, fitted with an intercept.
    Every candidate repeats after 100 days, so each series is first phase-folded onto that period.

    Args:
        readings: The readings table.
        slowest: Minimum candidate frequency, in cycles per day.
        fastest: Maximum candidate frequency, in cycles per day.
        min_slots: Minimum quarter hours per series. Shorter or constant series are omitted.
    """
    series_window = Window.partitionBy(*SERIES_KEY)
    mean = col("mean")
    has_variance = F.min(mean).over(series_window) < F.max(mean).over(series_window)
    frequency_bins = np.arange(round(slowest * _DAYS), round(fastest * _DAYS) + 1)

    def find_peak_frequency(phase_stats: pa.Table) -> pa.Table:
        phases = phase_stats["phase"].to_numpy()
        slot_count = phase_stats["slots"].to_numpy().sum()
        counts, sums = (
            np.bincount(phases, phase_stats[name], _PHASES)
            for name in ("slots", "total")
        )
        power = _explained_variance(
            counts / slot_count, sums / slot_count, frequency_bins
        )
        peak_index = power.argmax()
        result = {
            "slot_count": slot_count,
            "cycles_per_day": frequency_bins[peak_index] / _DAYS,
            "strength": min(
                power[peak_index]
                * slot_count
                / phase_stats["squares"].to_numpy().sum(),
                1.0,
            ),
        }
        return pa.Table.from_pylist(
            [phase_stats.select(SERIES_KEY).slice(0, 1).to_pylist()[0] | result]
        )

    key_ddl = readings.select(*SERIES_KEY).schema.toDDL()
    return (
        compute_slot_means(filter_finite_readings(readings), SERIES_KEY, QUARTER_HOUR)
        .withColumn("centred", mean - avg(mean).over(series_window))
        .withColumn(
            "is_usable", has_variance & (count("*").over(series_window) >= min_slots)
        )
        .filter("is_usable")
        .groupBy(*SERIES_KEY, pmod("slot", _PHASES).alias("phase"))
        .agg(
            count("*").alias("slots"),
            F.sum("centred").alias("total"),
            F.sum(F.pow("centred", 2)).alias("squares"),
        )
        .groupBy(*SERIES_KEY)
        .applyInArrow(
            find_peak_frequency,
            f"{key_ddl}, slot_count BIGINT, cycles_per_day DOUBLE, strength DOUBLE",
        )
    )


def _explained_variance(
    weights: np.ndarray, weighted_sums: np.ndarray, frequency_bins: np.ndarray
) -> np.ndarray:
    """Compute the floating-mean periodogram from per-phase sample weights and weighted sums."""
    spectral_window = np.fft.fft(weights)
    window_f = spectral_window[frequency_bins % _PHASES]
    window_2f = spectral_window[2 * frequency_bins % _PHASES]
    # Rotate the phase so that the cosine and sine terms are uncorrelated over the samples.
    total_variance = 1 - np.abs(window_f) ** 2
    pseudo_variance = window_2f - window_f**2
    rotated = np.fft.fft(weighted_sums)[frequency_bins % _PHASES] * np.exp(
        -0.5j * np.angle(pseudo_variance)
    )
    variances = (
        np.stack(
            [
                total_variance + np.abs(pseudo_variance),
                total_variance - np.abs(pseudo_variance),
            ]
        )
        / 2
    )
    squared_projections = np.stack([rotated.real, rotated.imag]) ** 2
    return np.sum(
        squared_projections / np.where(variances > 1e-12, variances, np.inf), axis=0
    )
