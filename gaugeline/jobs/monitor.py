"""Job that runs a streaming monitor."""

import inspect
from dataclasses import dataclass, field
from datetime import timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from gaugeline import schemas
from gaugeline.operators.registry import get_normal_ranges
from gaugeline.settings import SettingsError
from gaugeline.sources.inputs import Source
from gaugeline.streaming.alarms import RangeAlarms
from gaugeline.streaming.monitor import Monitor
from gaugeline.streaming.pressure import PressureLift
from gaugeline.streaming.runner import StreamSettings, supervise
from gaugeline.streaming.sessions import NodeSessions, RedeliveryFilter, SilenceAlerts
from gaugeline.streaming.summaries import (
    LatestReadings,
    LiveRollups,
    SlidingStats,
    OnTimeWindows,
)

MONITORS = {
    "rollups": LiveRollups,
    "sliding_stats": SlidingStats,
    "timely_windows": OnTimeWindows,
    "latest_readings": LatestReadings,
    "redeliveries": RedeliveryFilter,
    "node_sessions": NodeSessions,
    "silence_alerts": SilenceAlerts,
    "range_alarms": RangeAlarms,
    "pressure_lift": PressureLift,
}


@dataclass(frozen=True, kw_only=True)
class MonitorSettings(StreamSettings):
    """Settings for a streaming monitor.

    Attributes:
        monitor: Monitor name, one of the keys of :data:`MONITORS`.
        folder: Directory where the monitor stores its tables.
        devices: Device registry that provides the normal ranges for ``range_alarms``.
        options: Extra keyword arguments for the monitor class, with durations in seconds, such as
            ``{"max_silence": 600}`` or ``{"grains": ["hour", "day"]}``.
    """

    monitor: str
    folder: str
    devices: Source | None = None
    options: dict[str, Any] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.monitor not in MONITORS:
            raise SettingsError(
                f"unknown monitor {self.monitor!r}; choose from {list(MONITORS)}"
            )
        if MONITORS[self.monitor] is RangeAlarms and self.devices is None:
            raise SettingsError("range alarms need the devices")
        self.arguments()

    def arguments(self) -> dict[str, Any]:
        """Validate the options and convert them to keyword arguments for the monitor class."""
        parameters = inspect.signature(MONITORS[self.monitor]).parameters.values()
        defaults = {
            param.name: param.default
            for param in parameters
            if param.default is not param.empty
        }
        if unknown := self.options.keys() - defaults.keys():
            raise SettingsError(
                f"unknown options {sorted(unknown)}; choose from {list(defaults)}"
            )
        return {
            name: (
                timedelta(seconds=value)
                if isinstance(defaults[name], timedelta)
                else value
            )
            for name, value in self.options.items()
        }


def open_monitor(spark: SparkSession, settings: MonitorSettings) -> Monitor:
    """Create the configured monitor from the current state of its tables."""
    monitor_cls = MONITORS[settings.monitor]
    if monitor_cls is RangeAlarms:
        ranges = get_normal_ranges(settings.devices.read(spark, schemas.DEVICES))
        return RangeAlarms(spark, settings.folder, ranges, **settings.arguments())
    return monitor_cls(spark, settings.folder, **settings.arguments())


def run_monitor(spark: SparkSession, settings: MonitorSettings) -> DataFrame:
    """Run a monitor until it is stopped or its input is drained, then return its result."""
    supervise(settings, lambda: [open_monitor(spark, settings).start(spark, settings)])
    return settings.previewed(open_monitor(spark, settings).result())
