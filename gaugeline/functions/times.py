"""Calendar arithmetic on timestamps.

Spark's ``date_trunc`` and ``to_date`` depend on the session time zone. These helpers use epoch
offsets instead, so results are independent of the session and system time zones.
"""

from collections.abc import Iterable, Mapping
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    concat,
    concat_ws,
    date_add,
    date_format,
    date_from_unix_date,
    from_utc_timestamp,
    lit,
    lpad,
    pmod,
    timestamp_micros,
    timestamp_millis,
    timestamp_seconds,
    to_utc_timestamp,
    trunc,
    unix_date,
    unix_micros,
    when,
)

from gaugeline.functions.columns import ColumnOrName, as_column, floor_div

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

SUPPORTED_GRAINS = (
    "second",
    "minute",
    "hour",
    "day",
    "week",
    "month",
    "quarter",
    "year",
)
STANDARD_GRAINS = ("second", "minute", "hour", "day", "month", "year")

_FIXED_DURATION_GRAINS = {"second": SECOND, "minute": MINUTE, "hour": HOUR}
# The length of each calendar grain, as (months, days).
_CALENDAR_GRAINS = {
    "day": (0, 1),
    "week": (0, 7),
    "month": (1, 0),
    "quarter": (3, 0),
    "year": (12, 0),
}

# Inclusive epoch millisecond bounds for years 1 to 9999.
MIN_EPOCH_MS = -62_135_596_800_000
MAX_EPOCH_MS = 253_402_300_799_999


def resolve_grains(grains: Iterable[str] | Mapping[str, bool]) -> tuple[str, ...]:
    """Validate a list of grains, or a mapping of grains to flags, and return the enabled ones."""
    flags = dict(grains) if isinstance(grains, Mapping) else dict.fromkeys(grains, True)
    if unknown := [grain for grain in flags if grain not in SUPPORTED_GRAINS]:
        raise ValueError(
            f"unknown grains {unknown}; choose from {list(SUPPORTED_GRAINS)}"
        )
    if not all(isinstance(flag, bool) for flag in flags.values()):
        raise ValueError("grain flags must be true or false")
    if not any(flags.values()):
        raise ValueError("at least one grain must be enabled")
    return tuple(grain for grain in SUPPORTED_GRAINS if flags.get(grain))


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def to_millis(duration: timedelta) -> int:
    """Convert a duration to milliseconds, rounding down."""
    return duration // timedelta(milliseconds=1)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def add_duration(ts: ColumnOrName, duration: timedelta) -> Column:
    """Add a fixed duration of elapsed time to a timestamp."""
    return timestamp_micros(unix_micros(ts) + to_micros(duration))


def slot_index(ts: ColumnOrName, width: timedelta) -> Column:
    """Return the index of the timestamp's fixed-width time slot, counting from the epoch."""
    return floor_div(unix_micros(ts), to_micros(width))


def slot_start(ts: ColumnOrName, width: timedelta) -> Column:
    """Round a timestamp down to a multiple of ``width`` since the epoch."""
    epoch_micros = unix_micros(ts)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, to_micros(width)))


def utc_date(ts: ColumnOrName) -> Column:
    """Return the timestamp's date in UTC."""
    return date_from_unix_date(slot_index(ts, DAY).cast("int"))


def local_date(ts: ColumnOrName, tz: str) -> Column:
    """Return the timestamp's date in the given time zone."""
    return utc_date(_to_local_time(ts, tz))


def bucket_start(ts: ColumnOrName, grain: str, tz: str = "UTC") -> Column:
    """Truncate a timestamp to the start of its calendar bucket. Weeks start on Monday."""
    if grain in _FIXED_DURATION_GRAINS:
        offset_micros = pmod(
            unix_micros(_to_local_time(ts, tz)),
            to_micros(_FIXED_DURATION_GRAINS[grain]),
        )
        return timestamp_micros(unix_micros(ts) - offset_micros)
    date = local_date(ts, tz)
    return _start_of_day(date if grain == "day" else trunc(date, grain), tz)


def bucket_end(start: ColumnOrName, grain: str, tz: str = "UTC") -> Column:
    """Return the exclusive end of the bucket beginning at ``start``."""
    if grain in _FIXED_DURATION_GRAINS:
        return add_duration(start, _FIXED_DURATION_GRAINS[grain])
    months, days = _CALENDAR_GRAINS[grain]
    return _start_of_day(date_add(add_months(local_date(start, tz), months), days), tz)


def from_epoch_ms(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, or null if outside years 1 to 9999."""
    return when(
        epoch_ms.between(MIN_EPOCH_MS, MAX_EPOCH_MS), timestamp_millis(epoch_ms)
    )


def ntz_as_utc(ts_ntz: ColumnOrName) -> Column:
    """Convert a TIMESTAMP_NTZ to a TIMESTAMP, interpreting it as UTC."""
    since_epoch = as_column(ts_ntz) - lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_seconds(since_epoch.cast("decimal(20, 6)"))


def format_http_date(ts: ColumnOrName) -> Column:
    """Format a timestamp as an HTTP date, e.g. ``Mon, 01 Jan 2024 00:00:00 GMT``."""
    hour, minute, second = (
        lpad(pmod(slot_index(ts, width), modulus).cast("string"), 2, "0")
        for width, modulus in ((HOUR, 24), (MINUTE, 60), (SECOND, 60))
    )
    return concat(
        date_format(utc_date(ts), "EEE, dd MMM yyyy "),
        concat_ws(":", hour, minute, second),
        lit(" GMT"),
    )


def _to_local_time(ts: ColumnOrName, tz: str) -> Column:
    return as_column(ts) if tz == "UTC" else from_utc_timestamp(ts, tz)


def _start_of_day(date: Column, tz: str) -> Column:
    utc_midnight = timestamp_micros(unix_date(date) * to_micros(DAY))
    return utc_midnight if tz == "UTC" else to_utc_timestamp(utc_midnight, tz)
