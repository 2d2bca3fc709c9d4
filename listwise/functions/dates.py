"""Zone-free time expressions.

Every application timestamp is ``timestamp_ntz``; these helpers never pass a
value through the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = "1970-01-01 00:00:00"


def as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def ntz_literal(value: dt.date | dt.datetime | str) -> Column:
    """A timestamp_ntz literal; a date gives midnight at its start."""
    if isinstance(value, dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = f"{value.isoformat()} 00:00:00"
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def day_start(as_of: dt.date | str) -> Column:
    """Midnight at the start of ``as_of`` as timestamp_ntz (the "now" of a run)."""
    return ntz_literal(as_date(as_of))


def date_of(ts: Column | str) -> Column:
    """Calendar date of a timestamp_ntz exactly as stored."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return col.cast("date")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """(end - start) in seconds as decimal(24,6), exact to the microsecond.

    The difference is taken as a day-time interval, which is zone-free for
    timestamp_ntz; ``timestamp_diff`` would pass both values through the
    session time zone and shift results across daylight-saving gaps.
    """
    start_c = F.col(start) if isinstance(start, str) else start
    end_c = F.col(end) if isinstance(end, str) else end
    return (end_c - start_c).cast("interval second").cast("decimal(24,6)")


def hours_between(start: Column | str, end: Column | str) -> Column:
    """(end - start) in hours as a double, counted to the microsecond."""
    micros = (seconds_between(start, end) * F.lit(1_000_000)).cast("bigint")
    return micros.cast("double") / F.lit(3_600_000_000.0)


def plus_seconds(ts: Column, seconds: Column) -> Column:
    """A timestamp_ntz plus a whole number of seconds, by interval arithmetic."""
    return ts + seconds * F.expr("INTERVAL '1' SECOND")


def epoch_seconds_to_ntz(seconds: Column | str) -> Column:
    """1970-01-01 00:00:00 plus a number of seconds, as timestamp_ntz."""
    col = F.col(seconds) if isinstance(seconds, str) else seconds
    return plus_seconds(ntz_literal(EPOCH), col)


def ntz_to_epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 to a timestamp_ntz."""
    return F.floor(seconds_between(ntz_literal(EPOCH), ts)).cast("bigint")


def add_days_clamped(ts: Column | str, days: int, as_of: dt.date | str) -> Column:
    """``ts`` plus ``days`` times 24 hours, capped at midnight starting ``as_of``.

    NULL stays NULL: ``least`` skips NULLs, so the guard keeps a missing time
    from turning into the cap.
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    shifted = col + F.make_dt_interval(F.lit(days))
    return F.when(col.isNull(), F.lit(None).cast("timestamp_ntz")).otherwise(
        F.least(shifted, day_start(as_of)))


def week_start(day: Column | str) -> Column:
    """The Monday on or before a date."""
    col = F.col(day) if isinstance(day, str) else day
    return F.date_sub(col, ((F.dayofweek(col) + 5) % 7).cast("int"))


def months_before(as_of: dt.date | str, months: int) -> Column:
    """``as_of`` minus calendar months, clamping the day to the month's end."""
    return F.add_months(F.lit(as_date(as_of)), -months)
