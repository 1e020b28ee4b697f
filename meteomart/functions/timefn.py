"""Time arithmetic on epoch seconds and wall-clock timestamps.

Every result is a ``timestamp_ntz`` or ``date`` computed by adding seconds
or hours to a fixed epoch, never by casting through the session time zone,
so results are the same under any ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from meteomart.schemas import DEFAULT_WAVES



def epoch() -> Column:
    """``1970-01-01 00:00:00`` as a ``timestamp_ntz``."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz_literal(value: datetime | date | str) -> Column:
    """A ``timestamp_ntz`` literal; an aware datetime is first moved to UTC."""
    if isinstance(value, datetime) and value.tzinfo is not None:
        value = value.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(value, (datetime, date)):
        value = value.isoformat(sep=" ") if isinstance(value, datetime) else value.isoformat()
    return F.lit(value).cast("timestamp_ntz")


def epoch_to_utc(sec: Column | str) -> Column:
    """Epoch seconds as a UTC wall-clock ``timestamp_ntz``."""
    return F.timestamp_add("SECOND", _col(sec).cast("long"), epoch())


def epoch_to_local(sec: Column | str, offset_sec: Column | str) -> Column:
    """Epoch seconds shifted by the full offset (seconds east of UTC)."""
    return epoch_to_utc(_col(sec).cast("long") + _col(offset_sec).cast("long"))


def ntz_to_epoch(ts: Column | str) -> Column:
    """Epoch seconds of a UTC wall-clock ``timestamp_ntz``.

    ``unix_timestamp`` reads a ``timestamp_ntz`` without any zone, whereas
    ``timestamp_diff`` would pass it through the session zone.
    """
    return F.unix_timestamp(_col(ts).cast("timestamp_ntz"))


def to_utc_wallclock(instant: Column | str) -> Column:
    """An instant (``timestamp``) as its UTC wall-clock ``timestamp_ntz``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(instant)), epoch())


def offset_hours(offset_sec: Column | str) -> Column:
    """Whole hours of an offset, truncated toward zero: +5:30 is 5, -3:30 is -3."""
    return (_col(offset_sec).cast("long") / F.lit(3600)).cast("int")


def local_date(ts: Column | str) -> Column:
    return _col(ts).cast("date")


def day_start(d: Column | str) -> Column:
    return _col(d).cast("timestamp_ntz")


def local_today(as_of: Column, hours: Column | str) -> Column:
    """Today's date in a city ``hours`` east of UTC, at the UTC time ``as_of``."""
    return F.timestamp_add("HOUR", _col(hours).cast("long"), as_of).cast("date")


def in_previous_local_day(ts_local: Column | str, hours: Column | str, as_of: Column) -> Column:
    """``ts_local`` lies in ``[local midnight - 1 day, local midnight)``."""
    today = local_today(as_of, hours)
    ts = _col(ts_local)
    return (ts >= day_start(F.date_sub(today, 1))) & (ts < day_start(today))


def since_previous_local_day(ts_local: Column | str, hours: Column | str, as_of: Column) -> Column:
    """``ts_local`` is at or after the start of the city's previous local day."""
    return _col(ts_local) >= day_start(F.date_sub(local_today(as_of, hours), 1))


def in_wave(
    hours: Column | str,
    run_hour: int,
    waves: Mapping[int, tuple[int, int]] = DEFAULT_WAVES,
) -> Column:
    """The city's whole-hour offset is served by the publish run at ``run_hour``.

    An hour with no wave selects nothing, so such a run loads only dimensions.
    """
    if run_hour not in waves:
        return F.lit(False)
    lo, hi = waves[run_hour]
    return _col(hours).between(lo, hi)
