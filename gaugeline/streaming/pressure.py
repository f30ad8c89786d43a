"""Streaming computation of each machine's pressure lift from inlet to outlet."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unix_millis

from gaugeline.functions.times import MINUTE, add_duration
from gaugeline.operators.machines import get_gauge_readings, pressure_lift
from gaugeline.operators.partitioning import repeat_rows
from gaugeline.schemas import NODE_KEY
from gaugeline.sources.folders import cached
from gaugeline.streaming.monitor import Monitor
from gaugeline.streaming.timelines import (
    NUM_BUCKETS,
    Timelines,
    get_earliest_time_per_key,
)


class PressureLift(Monitor):
    """Joins each machine's outlet and inlet readings received within ``max_apart`` of each other.

    A micro-batch computes only the pairs that include one of its readings. An unmatched outlet
    reading is written immediately, then replaced by its pairs if a matching inlet arrives later.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_apart: timedelta = MINUTE,
        buckets: int = NUM_BUCKETS,
    ) -> None:
        self.max_apart = max_apart
        node_schema = "group_id STRING, edge_node STRING"
        self.gauges = Timelines(
            spark,
            f"{folder}/gauges",
            f"{node_schema}, is_outlet BOOLEAN, timestamp_rx TIMESTAMP, measure FLOAT, copies BIGINT",
            NODE_KEY,
            buckets,
            unix_millis(add_duration("timestamp_rx", max_apart)),
        )
        self.pairs = Timelines(
            spark,
            f"{folder}/pairs",
            f"{node_schema}, outlet_rx TIMESTAMP, inlet_rx TIMESTAMP, outlet_measure FLOAT, "
            "inlet_measure FLOAT, lift DOUBLE",
            NODE_KEY,
            buckets,
            unix_millis("outlet_rx"),
        )
        self.tables = [self.gauges, self.pairs]

    def absorb(self, batch_df: DataFrame, label: str) -> None:
        with cached(get_gauge_readings(batch_df)) as new_df:
            earliest_df = get_earliest_time_per_key(
                new_df, NODE_KEY, unix_millis("timestamp_rx")
            )
            stored_df = self.gauges.reopen(earliest_df)
            is_outlet = col("is_outlet")
            new_outlet_pairs = pressure_lift(
                new_df.union(stored_df.filter(~is_outlet)), self.max_apart
            )
            stored_outlet_pairs = pressure_lift(
                stored_df.filter(is_outlet).union(new_df.filter(~is_outlet)),
                self.max_apart,
            ).filter("inlet_rx IS NOT NULL")
            null_inlet_columns = dict.fromkeys(
                ["inlet_rx", "inlet_measure", "lift"], lit(None)
            )
            pairs = repeat_rows(new_outlet_pairs.union(stored_outlet_pairs), "copies")
            self.pairs.revise(
                stored_outlet_pairs.withColumns(null_inlet_columns).distinct(),
                pairs,
                label,
            )
            self.gauges.upsert(new_df, DataFrame.union, label)

    def result(self) -> DataFrame:
        return self.pairs.read()
