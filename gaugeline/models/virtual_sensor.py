"""A virtual sensor that predicts each machine's current from its voltage and flow."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import avg, col, count, covar_pop, row_number, when

from gaugeline.functions.columns import floor_div, all_not_null
from gaugeline.functions.times import bucket_start
from gaugeline.operators.machines import get_machine_readings
from gaugeline.schemas import NODE_KEY

_UNITS = {"current": "A", "voltage": "V", "flow": "m³ per hour"}
# Features whose squared correlation is this close to 1 are collinear up to rounding error.
_COLLINEARITY_TOLERANCE = 1e-12


def predict_current(readings: DataFrame, min_hours: int = 15) -> DataFrame:
    """Return ``actual`` and ``predicted`` mean current for the last third of each machine's hours.

    ``current = a + b * voltage + c * flow`` is fitted by least squares on the first two thirds.
    With two features the fit has a closed form, so all machines are fitted by one window over their
    hourly means. Machines without a unique solution are omitted.
    """
    unit = col("unit")
    machine_window = Window.partitionBy(*NODE_KEY)
    hourly_means = (
        get_machine_readings(readings.filter(unit.isin(*_UNITS.values())))
        .groupBy(*NODE_KEY, bucket_start("timestamp_rx", "hour").alias("hour_start"))
        .agg(
            *(
                avg(when(unit == expected_unit, col("measure"))).alias(name)
                for name, expected_unit in _UNITS.items()
            )
        )
        .filter(all_not_null(*_UNITS))
        .withColumn("position", row_number().over(machine_window.orderBy("hour_start")))
        .withColumn("hours", count("*").over(machine_window))
        .filter(col("hours") >= min_hours)
        .withColumn("training_hours", floor_div(2 * col("hours"), 3))
    )
    is_training = col("position") <= col("training_hours")

    def training_covariance(left: str, right: str) -> Column:
        return covar_pop(when(is_training, col(left)), right).over(machine_window)

    def training_mean(name: str) -> Column:
        return avg(when(is_training, col(name))).over(machine_window)

    covariances = {
        "vv": training_covariance("voltage", "voltage"),
        "ff": training_covariance("flow", "flow"),
        "vf": training_covariance("voltage", "flow"),
        "vc": training_covariance("voltage", "current"),
        "fc": training_covariance("flow", "current"),
    }
    vv, ff, vf, vc, fc = map(col, covariances)
    determinant = vv * ff - vf * vf
    predicted = (
        col("mean_current")
        + (vc * ff - fc * vf) / determinant * (col("voltage") - col("mean_voltage"))
        + (fc * vv - vc * vf) / determinant * (col("flow") - col("mean_flow"))
    )
    return (
        hourly_means.withColumns(
            covariances | {f"mean_{name}": training_mean(name) for name in _UNITS}
        )
        .filter(~is_training & (determinant > _COLLINEARITY_TOLERANCE * vv * ff))
        .select(
            *NODE_KEY,
            "hour_start",
            "training_hours",
            col("current").alias("actual"),
            predicted.alias("predicted"),
        )
    )
