"""Calendar-week and time arithmetic as Spark column expressions.

Weeks start on Monday 00:00 and are labelled by that date. The week of an
instant is computed from its UTC epoch value with integer arithmetic, so the
result does not depend on the session time zone and stays inside whole-stage
codegen. A local week is the week of the instant shifted by a UTC offset.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_SECONDS_PER_DAY = 86_400

# The epoch day 0 (1970-01-01) was a Thursday; adding 3 makes Monday 0.
_EPOCH_WEEKDAY_SHIFT = 3


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_instant(value) -> Column:
    """Turn a Python datetime, an ISO string or a Column into a timestamp Column.

    Naive datetimes and strings without an offset are read as UTC, whatever the
    session time zone is.
    """
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        text = value.strip().replace("Z", "+00:00")
        value = _dt.datetime.fromisoformat(text)
    if isinstance(value, _dt.date) and not isinstance(value, _dt.datetime):
        value = _dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    return F.lit(value)


def as_date(value) -> Column:
    """Turn a date, an ISO date string or a Column into a date Column."""
    if isinstance(value, Column):
        return value
    if isinstance(value, _dt.datetime):
        value = value.date()
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value.strip()[:10])
    return F.lit(value)


def epoch_day(ts: Column | str, offset_seconds: Column | str | None = None) -> Column:
    """Whole days since 1970-01-01 of an instant, optionally shifted by seconds."""
    micros = F.unix_micros(_col(ts))
    if offset_seconds is not None:
        micros = micros + (_col(offset_seconds) * 1_000_000).cast("bigint")
    return F.floor(micros / F.lit(_MICROS_PER_DAY))


def week_start(ts: Column | str, offset_seconds: Column | str | None = None) -> Column:
    """Monday (as a date) of the UTC week holding ``ts``.

    With ``offset_seconds`` the instant is first moved to local wall time, so
    the week is the one on the athlete's own calendar.
    """
    day = epoch_day(ts, offset_seconds)
    return F.date_from_unix_date(day - F.pmod(day + _EPOCH_WEEKDAY_SHIFT, F.lit(7)))


def week_start_in_zone(ts: Column | str, tz: str) -> Column:
    """Monday of the week holding ``ts`` on the wall clock of time zone ``tz``."""
    local = F.from_utc_timestamp(_col(ts), tz)
    return week_start(local)


def date_to_instant(d: Column | str) -> Column:
    """Midnight UTC of a date, as a timestamp."""
    return F.timestamp_seconds(F.unix_date(_col(d)).cast("bigint") * _SECONDS_PER_DAY)


def lookback_cutoff_date(as_of, weeks: int) -> Column:
    """The Monday (a date) that starts the lookback of ``weeks`` weeks before ``as_of``'s week."""
    return F.date_sub(week_start(as_of_column(as_of)), 7 * int(weeks))


def lookback_cutoff(as_of, weeks: int) -> Column:
    """Monday 00:00 UTC of ``as_of``'s week minus ``7 * weeks`` days.

    Activities starting at or after the cutoff are in the lookback: ``weeks``
    full weeks plus the current one, with no upper bound.
    """
    return date_to_instant(lookback_cutoff_date(as_of, weeks))


def as_of_column(as_of) -> Column:
    """The report's instant; ``None`` means now, fixed once per plan."""
    if as_of is None:
        return F.current_timestamp()
    return as_instant(as_of)


def sample_timestamp(start: Column | str, offset_seconds: Column | str) -> Column:
    """Absolute time of a sample: its activity's start plus its offset in seconds."""
    return F.timestamp_add("SECOND", _col(offset_seconds), _col(start))


def seconds_to_hours(seconds: Column | str) -> Column:
    """Seconds as fractional hours (a double)."""
    return _col(seconds).cast("double") / F.lit(3600.0)


def week_label(week: Column | str) -> Column:
    """A week date formatted as ``YYYY-MM-DD``."""
    return F.date_format(_col(week), "yyyy-MM-dd")


def latest_week_caption(week: Column | str) -> Column:
    """The caption of the latest-week figure for a week date."""
    return F.format_string(
        "Power and heart rate distributions for the latest week (starting %s)",
        week_label(week),
    )


def day_start(ts: Column | str, offset_seconds: Column | str | None = None) -> Column:
    """The UTC date of an instant, or the local one with ``offset_seconds``."""
    return F.date_from_unix_date(epoch_day(ts, offset_seconds).cast("int"))
