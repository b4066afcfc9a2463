"""Column expressions for zone-less market time.

Market stamps are TIMESTAMP_NTZ.  Interval tables are stamped at the end of
their interval; a market day runs from 04:00 to 04:00 and its first interval
is stamped 04:05.  All helpers build native Spark expressions, so they stay
inside whole-stage code generation and never shift a stamp by a time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = "1970-01-01 00:00:00"
MICROS_PER_MINUTE = 60_000_000

# The open-ended validity marker used by registration tables, and the bound
# far date that replaces it before range predicates are evaluated.
OPEN_END_MARKER = "2999-12-31 00:00:00"
OPEN_END_CLAMP = "2100-12-31 00:00:00"

# Published stamp layouts: slash, slash with a fraction, dash.
STAMP_FORMATS = ("yyyy/MM/dd HH:mm:ss", "yyyy/MM/dd HH:mm:ss.SSS", "yyyy-MM-dd HH:mm:ss")
_SLASH_STAMP = r"^\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$"
_DASH_STAMP = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
_ANY_STAMP = f"{_SLASH_STAMP}|{_DASH_STAMP}"


def to_text(value) -> str:
    if isinstance(value, dt.datetime):
        return value.strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(value, dt.date):
        return value.strftime("%Y-%m-%d 00:00:00")
    return str(value).replace("/", "-")


def ts_lit(value) -> Column:
    """A TIMESTAMP_NTZ literal from text or a naive datetime."""
    return F.lit(to_text(value)).cast("timestamp_ntz")


def as_datetime(value) -> dt.datetime:
    """Parse a window bound given as text, date or naive datetime.

    Zone-aware bounds are refused, since market time has no zone.
    """
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            raise ValueError(f"time-zone aware bound {value!r}: market time is zone-less")
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    text = str(value).strip().replace("/", "-")
    if text.endswith("Z") or "+" in text[10:] or (len(text) > 19 and "-" in text[19:]):
        raise ValueError(f"time-zone aware bound {value!r}: market time is zone-less")
    for fmt in ("%Y-%m-%d %H:%M:%S.%f", "%Y-%m-%d %H:%M:%S", "%Y-%m-%d %H:%M", "%Y-%m-%d"):
        try:
            parsed = dt.datetime.strptime(text, fmt)
        except ValueError:
            continue
        return parsed
    raise ValueError(f"malformed time bound {value!r}")


def window_end(value) -> dt.datetime:
    """The last stamp of a window whose end is given as text, date or naive datetime.

    An end without a time of day covers its whole day, up to the following midnight.
    """
    whole_day = (isinstance(value, dt.date) and not isinstance(value, dt.datetime)
                 or isinstance(value, str) and len(value.strip()) <= len("2024-07-31"))
    return as_datetime(value) + dt.timedelta(days=1 if whole_day else 0)


def minutes(n: float) -> Column:
    return F.make_dt_interval(mins=F.lit(int(n))) if float(n).is_integer() else \
        F.make_dt_interval(secs=F.lit(float(n) * 60.0))


def epoch_micros(c: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 for an NTZ stamp.

    Computed from the NTZ difference, an interval, so no session time zone
    or daylight-saving rule is applied (``timestampdiff`` would apply one).
    """
    seconds = (c - ts_lit(EPOCH)).cast("decimal(24,6)")
    return (seconds * F.lit(1_000_000)).cast("long")


def from_epoch_micros(c: Column) -> Column:
    seconds = (c / F.lit(1_000_000)).cast("decimal(18,6)")
    return ts_lit(EPOCH) + F.make_dt_interval(secs=seconds)


def bucket_of(c: Column, width_micros: int) -> Column:
    """Index of the fixed-width time bucket holding the stamp."""
    return F.floor(epoch_micros(c) / F.lit(width_micros)).cast("long")


def ceil_to(c: Column, step_minutes: int) -> Column:
    """Right-closed bin end: the first multiple of the step at or after the stamp."""
    step = step_minutes * MICROS_PER_MINUTE
    m = epoch_micros(c)
    return from_epoch_micros(F.ceil(m / F.lit(step)).cast("long") * F.lit(step))


def floor_to(c: Column, step_minutes: int) -> Column:
    step = step_minutes * MICROS_PER_MINUTE
    m = epoch_micros(c)
    return from_epoch_micros(F.floor(m / F.lit(step)).cast("long") * F.lit(step))


def on_grid(c: Column, step_minutes: int = 5) -> Column:
    """True when the stamp lies exactly on a step boundary."""
    return (epoch_micros(c) % F.lit(step_minutes * MICROS_PER_MINUTE)) == 0


def parse_stamp(text: Column) -> Column:
    """Parse one of the published stamp layouts per row; anything else is NULL.

    A shape guard comes first because a plain cast would accept truncated
    text such as ``2024/08/01``.  The cast is to TIMESTAMP_NTZ, so no zone or
    daylight-saving rule ever moves the value.
    """
    t = F.trim(text)
    return F.when(t.rlike(_ANY_STAMP), F.translate(t, "/", "-").try_cast("timestamp_ntz"))


def month_label(c: Column) -> Column:
    """yyyy-MM of the stamp; 00:00 on the 1st counts in the new month."""
    return F.date_format(c, "yyyy-MM")


def market_day(c: Column) -> Column:
    """The market day an interval stamp belongs to: date(t - 4 h)."""
    return F.to_date(c - F.make_dt_interval(hours=F.lit(4)))


def market_day_of_end(c: Column) -> Column:
    """The market day an interval lies in, by its end: the stamp at 04:00 closes the day before."""
    return F.to_date(c - F.make_dt_interval(hours=F.lit(4), secs=F.lit(0.000001)))


def market_day_start(day: Column) -> Column:
    """NTZ midnight of a market-day date."""
    return day.cast("date").cast("timestamp_ntz")


def price_from(day: Column) -> Column:
    """When a daily offer starts applying: market day + 4 h 05 min."""
    return market_day_start(day) + F.make_dt_interval(hours=F.lit(4), mins=F.lit(5))


def interval_start(c: Column, interval_minutes: int = 5) -> Column:
    return c - F.make_dt_interval(mins=F.lit(interval_minutes))


def clamp_open_end(c: Column) -> Column:
    """Replace the open-ended marker with a bound far date."""
    return F.when(c == ts_lit(OPEN_END_MARKER), ts_lit(OPEN_END_CLAMP)).otherwise(c)


def period_to_timestamp(day: Column, period: Column) -> Column:
    """Half-hour period number of a market day to its interval stamp.

    stamp = day 00:00 + 4 h + period x 30 min, so period 1 ends at 04:30.
    """
    return market_day_start(F.to_date(day)) + F.make_dt_interval(hours=F.lit(4)) + \
        F.make_dt_interval(mins=(period * 30).cast("int"))
