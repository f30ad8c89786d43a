"""Cross-sensor analysis per machine (edge node)."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from gaugeline.functions.columns import all_not_null
from gaugeline.functions.measures import safe_corr
from gaugeline.functions.times import (
    HOUR,
    MINUTE,
    bucket_start,
    to_micros,
    micros_between,
    add_duration,
    slot_index,
    utc_date,
)
from gaugeline.operators.cleaning import filter_finite_readings
from gaugeline.operators.components import find_connected_components
from gaugeline.operators.partitioning import join_lookup, repeat_rows
from gaugeline.operators.series import compute_slot_means, compute_time_weighted_means
from gaugeline.operators.topics import with_node
from gaugeline.schemas import NODE_KEY, SERIES_KEY
from gaugeline.sources.folders import materialize

QUARTER_HOUR = timedelta(minutes=15)

# The main sensors of a cooling machine, by description and unit.
MAIN_SENSORS = {
    "motor_current": ("Drive motor", "A"),
    "motor_voltage": ("Drive motor", "V"),
    "suction_pressure": ("Suction header", "kPa"),
    "discharge_pressure": ("Discharge header", "kPa"),
    "glycol_temperature": ("Glycol return", "°C"),
    "cooling_flow": ("Cooling loop", "m³ per hour"),
}
_OUTLETS_PER_SALT_BUCKET = 64


def get_machine_readings(readings: DataFrame) -> DataFrame:
    """Return finite readings whose topic identifies a machine, with its node key added."""
    return with_node(filter_finite_readings(readings))


def is_sensor(description: str, unit: str) -> Column:
    """Return whether a reading has exactly this description and unit."""
    return (col("description") == description) & (col("unit") == unit)


def build_hourly_overview(
    readings: DataFrame, sensors: Mapping[str, tuple[str, str]] = MAIN_SENSORS
) -> DataFrame:
    """Pivot readings to one row per machine and hour, with a mean column for each given sensor."""
    return (
        get_machine_readings(readings)
        .groupBy(*NODE_KEY, bucket_start("timestamp_rx", "hour").alias("hour_start"))
        .agg(
            count_distinct("device_name").alias("device_count"),
            *(
                avg(when(is_sensor(*sensor), col("measure"))).alias(name)
                for name, sensor in sensors.items()
            ),
        )
    )


def compute_apparent_power(
    readings: DataFrame, max_age: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Multiply each current reading by the latest voltage for the same machine and description.

    Voltages older than ``max_age`` or later than the current reading are ignored. Replicating each
    voltage to every hour in which it is valid lets the window be partitioned by circuit and hour.
    Duplicate readings are collapsed into one row before the window and expanded afterwards.
    """
    circuit_key = [*NODE_KEY, "description"]
    is_voltage = col("unit") == "V"
    valid_until = when(is_voltage, add_duration("timestamp_rx", max_age))
    validity_bounds = "timestamp_rx", greatest("timestamp_rx", valid_until)
    hours = sequence(*(slot_index(bound, HOUR) for bound in validity_bounds))
    voltage_reading = when(is_voltage, struct("timestamp_rx", "timestamp", "measure"))
    running_window = Window.partitionBy(*circuit_key, "hour").orderBy("timestamp_rx")
    is_recent = micros_between("voltage.timestamp_rx", "timestamp_rx") <= to_micros(
        max_age
    )
    voltage = when(is_recent, col("voltage"))
    power = (
        get_machine_readings(readings.filter(col("unit").isin("A", "V")))
        .withColumn("timestamp", when(is_voltage, col("timestamp")))
        .groupBy(
            *circuit_key, "unit", "device_name", "timestamp_rx", "timestamp", "measure"
        )
        .agg(count("*").alias("copies"))
        .withColumn("hour", explode(hours))
        .withColumn("voltage", F.max(voltage_reading).over(running_window))
        .filter(~is_voltage)
        .select(
            *NODE_KEY,
            "device_name",
            "timestamp_rx",
            col("measure").alias("amperes"),
            voltage["timestamp_rx"].alias("voltage_rx"),
            voltage["measure"].alias("volts"),
            (col("measure").cast("double") * voltage["measure"]).alias("volt_amperes"),
            "copies",
        )
    )
    return repeat_rows(power, "copies")


def compute_daily_energy(power: DataFrame) -> DataFrame:
    """Compute the total and peak-hour apparent energy drawn by each machine's motors per day.

    Each power value is forward-filled to the current clamp's next one, for at most 30 minutes.

    Args:
        power: The result of :func:`compute_apparent_power`.
    """
    device_key = [*NODE_KEY, "device_name"]
    kva_readings = (
        power.filter(all_not_null("volt_amperes"))
        .groupBy(*device_key, "timestamp_rx")
        .agg((F.max("volt_amperes") / 1000).alias("measure"))
    )
    return (
        compute_time_weighted_means(kva_readings, keys=device_key)
        .groupBy(*NODE_KEY, "hour_start")
        .agg(F.sum("measure_hours").alias("energy"))
        .groupBy(*NODE_KEY, utc_date("hour_start").alias("date"))
        .agg(
            count("*").alias("active_hours"),
            F.sum("energy").alias("kva_hours"),
            F.max("energy").alias("peak_hour_kva"),
        )
    )


def get_gauge_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate each machine's inlet and outlet gauge readings, with counts in ``copies``."""
    is_outlet = is_sensor(*MAIN_SENSORS["discharge_pressure"])
    return (
        get_machine_readings(
            readings.filter(is_outlet | is_sensor(*MAIN_SENSORS["suction_pressure"]))
        )
        .groupBy(*NODE_KEY, is_outlet.alias("is_outlet"), "timestamp_rx", "measure")
        .agg(count("*").alias("copies"))
    )


def pressure_lift(gauges: DataFrame, tolerance: timedelta = MINUTE) -> DataFrame:
    """Compute outlet minus inlet pressure for a machine's readings at most ``tolerance`` apart.

    Unmatched outlet readings are kept with nulls. Duplicate pairs are counted in ``copies``. The
    range join is binned by time slot, so each outlet is only compared with nearby inlets. To handle
    skew, the outlets of a hot slot are salted and its inlets are replicated to every salt bucket.
    """

    def select_side(prefix: str, is_outlet: bool) -> DataFrame:
        return gauges.filter(col("is_outlet") == is_outlet).select(
            *NODE_KEY,
            col("timestamp_rx").alias(f"{prefix}_rx"),
            col("measure").alias(f"{prefix}_measure"),
            col("copies").alias(f"{prefix}_copies"),
        )

    slot_width = 2 * tolerance
    first_slot = slot_index(add_duration("inlet_rx", -tolerance), slot_width)
    inlets = select_side("inlet", False).withColumn(
        "slot", explode(array(first_slot, first_slot + 1))
    )
    outlets = select_side("outlet", True).withColumn(
        "slot", slot_index("outlet_rx", slot_width)
    )
    slot_key = [*NODE_KEY, "slot"]
    salt_counts = outlets.groupBy(*slot_key).agg(
        ceil(count("*") / _OUTLETS_PER_SALT_BUCKET).alias("lots")
    )
    salt = pmod(xxhash64("outlet_rx", "outlet_measure"), "lots")
    all_salts = explode(sequence(lit(0), col("lots") - 1))
    outlets = join_lookup(outlets, salt_counts, slot_key).withColumn("lot", salt)
    inlets = join_lookup(inlets, salt_counts, slot_key).withColumn("lot", all_salts)
    join_conditions = [
        col(f"outlet.{name}") == col(f"inlet.{name}") for name in (*slot_key, "lot")
    ]
    join_conditions.append(
        F.abs(micros_between("inlet_rx", "outlet_rx")) <= to_micros(tolerance)
    )
    return (
        outlets.alias("outlet")
        .join(inlets.alias("inlet"), join_conditions, "left")
        .select(
            *(f"outlet.{name}" for name in NODE_KEY),
            "outlet_rx",
            "inlet_rx",
            "outlet_measure",
            "inlet_measure",
            (col("outlet_measure").cast("double") - col("inlet_measure")).alias("lift"),
            (col("outlet_copies") * coalesce("inlet_copies", lit(1))).alias("copies"),
        )
    )


def compute_quarter_hour_means(readings: DataFrame) -> DataFrame:
    """Compute the ``mean`` per machine, series and 15-minute ``slot`` that has readings."""
    return compute_slot_means(
        get_machine_readings(readings), [*NODE_KEY, *SERIES_KEY], QUARTER_HOUR
    )


def compute_sensor_correlations(
    means: DataFrame, min_shared_slots: int = 12
) -> DataFrame:
    """Compute pairwise correlations between a machine's series that share enough 15-minute slots.

    The self-join uses slot means rather than raw readings. The cost per pair is therefore its
    number of shared slots, and a high-volume machine's work is distributed across its slots.

    Args:
        means: The result of :func:`compute_quarter_hour_means`.
        min_shared_slots: Minimum number of shared slots for a pair to be included.
    """
    slot_count = count("*").over(Window.partitionBy(*NODE_KEY, *SERIES_KEY))
    eligible = means.withColumn("slots", slot_count).filter(
        col("slots") >= min_shared_slots
    )
    left, right = (
        eligible.select(*NODE_KEY, "slot", *SERIES_KEY, "mean").toDF(
            *NODE_KEY, "slot", f"device_{side}", f"unit_{side}", f"mean_{side}"
        )
        for side in "ab"
    )
    return (
        left.join(right, [*NODE_KEY, "slot"])
        .filter("device_a < device_b")
        .groupBy(*NODE_KEY, "device_a", "unit_a", "device_b", "unit_b")
        .agg(
            count("*").alias("shared_count"),
            safe_corr("mean_a", "mean_b").alias("correlation"),
        )
        .filter(col("shared_count") >= min_shared_slots)
    )


def find_correlated_groups(means: DataFrame, min_correlation: float = 0.8) -> DataFrame:
    """Group each machine's devices into connected components of their correlation graph.

    Each group is identified by its ``leader``, the smallest device name in it.
    """
    means = materialize(means)

    def build_vertex(device_col: str) -> Column:
        return struct(*NODE_KEY, col(device_col).alias("device_name"))

    edges = (
        compute_sensor_correlations(means)
        .filter(F.abs("correlation") >= min_correlation)
        .select(
            build_vertex("device_a").alias("one"),
            build_vertex("device_b").alias("other"),
        )
    )
    members = (
        means.select(build_vertex("device_name").alias("vertex"))
        .distinct()
        .join(find_connected_components(edges), "vertex", "left")
        .select(
            "vertex.*",
            coalesce("leader.device_name", "vertex.device_name").alias("leader"),
        )
    )
    group_sizes = members.groupBy(*NODE_KEY, "leader").agg(
        count("*").alias("member_count")
    )
    return join_lookup(members, group_sizes, [*NODE_KEY, "leader"]).select(
        *members.columns, "member_count"
    )
