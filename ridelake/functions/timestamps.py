"""Time parsing and time arithmetic on zone-less trip times."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The one accepted text layout of trip times: yyyy-MM-dd HH:mm:ss.
TIME_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time_text(text: Column | str, strict: bool = False) -> Column:
    """Read ``yyyy-MM-dd HH:mm:ss`` text as a ``timestamp_ntz``.

    Lenient (default): any other layout, an impossible date such as
    2019-02-30, empty text or ``'NULL'`` gives NULL.  Strict: such text fails
    the job with the offending value in the message; NULL stays NULL.
    """
    text = _col(text)
    parsed = F.when(text.rlike(TIME_TEXT_PATTERN), text.try_cast("timestamp_ntz"))
    if not strict:
        return parsed
    return F.when(text.isNull(), F.lit(None).cast("timestamp_ntz")).when(
        parsed.isNull(),
        F.raise_error(F.concat(F.lit("unparsable time text: '"), text, F.lit("'"))),
    ).otherwise(parsed)


def wall_epoch_micros(ts: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a zone-less time, by its fields.

    Built from the calendar date and the time-of-day fields only, so no
    session time zone (or its daylight-saving gaps) can enter the arithmetic.
    """
    ts = _col(ts)
    day_seconds = (F.hour(ts) * 3600 + F.minute(ts) * 60).cast("bigint")
    second_micros = (F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("bigint")
    return ((F.unix_date(F.to_date(ts)).cast("bigint") * 86_400 + day_seconds) * 1_000_000
            + second_micros)


def duration_seconds(start: Column | str, end: Column | str) -> Column:
    """End minus start in whole seconds (truncated); negative when end is earlier.

    Pure wall-clock arithmetic: a trip over a daylight-saving change keeps its
    written duration whatever the session time zone is.
    """
    micros = wall_epoch_micros(end) - wall_epoch_micros(start)
    # Remainder keeps the dividend's sign, so this truncates toward zero.
    return ((micros - micros % 1_000_000) / 1_000_000).cast("bigint")


def duration_hours(seconds: Column | str) -> Column:
    return _col(seconds).cast("double") / F.lit(3600.0)


def calendar_date(ts: Column | str) -> Column:
    """Calendar date of a zone-less time; no time-zone shift applies."""
    return F.to_date(_col(ts))


def month_start(ts: Column | str) -> Column:
    """Midnight of the first day of the month, still without a zone."""
    return F.trunc(F.to_date(_col(ts)), "month").cast("timestamp_ntz")


def wall_time_literal(value: dt.datetime | dt.date | str) -> Column:
    """A ``timestamp_ntz`` literal with exactly the given wall time.

    Built from ISO text, so neither the Python process's nor the session's
    time zone can shift it.
    """
    if isinstance(value, dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = f"{value.isoformat()} 00:00:00"
    else:
        text = value
    return F.lit(text).cast("timestamp_ntz")


def day_bounds(day: str | dt.date) -> tuple[Column, Column]:
    """[midnight, next midnight) of a calendar day as timestamp literals.

    Comparing the raw time column against these bounds (instead of wrapping
    the column in ``to_date``) lets the filter reach the Parquet scan.
    """
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    start = dt.datetime.combine(day, dt.time())
    end = start + dt.timedelta(days=1)
    return wall_time_literal(start), wall_time_literal(end)


def on_day(ts: Column | str, day: str | dt.date) -> Column:
    start, end = day_bounds(day)
    ts = _col(ts)
    return (ts >= start) & (ts < end)


_EPOCH = dt.datetime(1970, 1, 1)


def wall_time_as_instant(ts: Column | str) -> Column:
    """A zone-less time as the instant with the same wall time in UTC.

    Watermarks need an instant (``timestamp``) column; converting through
    epoch microseconds keeps the result independent of the session time zone.
    """
    return F.timestamp_micros(wall_epoch_micros(ts))


def instant_as_wall_time(ts: Column | str) -> Column:
    """Inverse of :func:`wall_time_as_instant`: the UTC wall time, without zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), wall_time_literal(_EPOCH))
