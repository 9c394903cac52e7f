"""Scalar column functions.

All are built from native Spark expressions, so they stay inside whole-stage
code generation and work the same in batch and streaming plans.  Parsing uses
``try_*`` forms: bad input gives NULL instead of failing a job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Minute stamp written by the ingest: date, 'T', hour and minute, no colon, no zone.
STAMP_PATTERN = "yyyy-MM-dd'T'HHmm"

# English weekday names, Sunday first, indexed by Spark's dayofweek - 1.
WEEKDAY_NAMES = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


#: A decimal number with an optional exponent; "12d", "0x1p3" or "NaN" is text.
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


#: Removed around numbers: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def _trim(c: Column) -> Column:
    return F.trim(c, F.lit(WHITE_SPACE))


def _number(c: Column) -> Column:
    """The DOUBLE that a text holds, else NULL."""
    text = _trim(c)
    return F.when(text.rlike(NUMBER), text.try_cast("double"))


def parse_int(c) -> Column:
    """Text or JSON number to INT: outer white space removed, read as a decimal
    number (exponent allowed) and truncated toward zero.  Empty, non-numeric,
    non-finite or out-of-range text gives NULL ("12.7" -> 12, "1e2" -> 100)."""
    return _number(_col(c).cast("string")).try_cast("int")


def format_stamp(ts) -> Column:
    """Wall-clock minute as ``yyyy-MM-ddTHHmm``, built from the date parts so
    that no session time zone can shift it."""
    ts = _col(ts)
    return F.format_string("%04d-%02d-%02dT%02d%02d", F.year(ts), F.month(ts),
                           F.dayofmonth(ts), F.hour(ts), F.minute(ts))


def parse_stamp(c) -> Column:
    """Inverse of :func:`format_stamp` as TIMESTAMP_NTZ; unreadable text gives NULL."""
    c = _col(c)
    valid = c.rlike(r"^\d{4}-\d{2}-\d{2}T\d{4}$") & F.try_to_timestamp(c, F.lit(STAMP_PATTERN)).isNotNull()
    return F.when(valid, F.to_timestamp_ntz(c, F.lit(STAMP_PATTERN)))


def weekday(ts) -> Column:
    """1 for Sunday to 7 for Saturday."""
    return F.dayofweek(_col(ts))


def day_of_month(ts) -> Column:
    return F.dayofmonth(_col(ts))


def free_ratio(free, capacity) -> Column:
    """Free spaces over capacity as DOUBLE, not clamped; NULL when either is NULL."""
    return F.try_divide(_col(free).cast("double"), _col(capacity).cast("double"))


def round_half_away(number) -> Column:
    """A DOUBLE rounded to INT, halves away from zero; NULL where it doesn't fit.

    ``round`` gives the same but makes a decimal of each number, which is slow.
    Twice the number is exact, so whole halves tell the result."""
    halves = (number * 2).try_cast("long")
    return ((halves + F.when(halves < 0, -1).otherwise(1)) / 2).try_cast("int")


def occupancy_decile(ratio) -> Column:
    """Ten minus the free share in tenths, rounded half away from zero."""
    return F.try_subtract(F.lit(10), round_half_away(_col(ratio) * 10))


def occupancy_class(decile) -> Column:
    """The occupancy label: decile 0 joins class 1; other values pass, so
    out-of-range deciles stay visible to the range check."""
    d = _col(decile)
    return F.when(d == 0, F.lit(1)).otherwise(d)


def half_hour(minute) -> Column:
    """Minute rounded to a multiple of 30, halves up: 0-14 -> 0, 15-44 -> 30,
    45-59 -> 60 (no carry into the hour)."""
    return round_half_away(_col(minute) / 30) * 30


def round_prediction(c) -> Column:
    """A model value narrowed to single precision and rounded, ties upward
    (2.5 -> 3, -2.5 -> -2)."""
    return F.floor(_col(c).cast("float") + F.lit(0.5)).cast("int")


def type_tag(c) -> Column:
    """Wire type tag of a value given as text: ``Integer`` when it is NULL,
    blank or numeric, else ``String``."""
    c = _col(c)
    numeric = _number(c).isNotNull()
    return F.when(c.isNull() | (_trim(c) == "") | numeric, F.lit("Integer")).otherwise(F.lit("String"))


def request_id(sent_at) -> Column:
    """``p-`` plus the epoch milliseconds of the send time (wall clock read as UTC)."""
    millis = (wall_micros(_col(sent_at)) / 1_000).cast("long")
    return F.concat(F.lit("p-"), millis.cast("string"))


def hour_label(t) -> Column:
    """``7`` -> ``7:00-7:59``; NULL stays NULL."""
    t = _col(t)
    return F.when(t.isNotNull(), F.concat(t, F.lit(":00-"), t, F.lit(":59")))


def weekday_name(n) -> Column:
    """English name of weekday ``n`` (1 Sunday .. 7 Saturday); NULL outside."""
    n = _col(n)
    names = F.array(*[F.lit(x) for x in WEEKDAY_NAMES])
    return F.when((n >= 1) & (n <= 7), F.element_at(names, n.cast("int")))


def wall_micros(ts) -> Column:
    """Microseconds from 1970-01-01 00:00 to a TIMESTAMP_NTZ value, built
    from its wall-clock fields.  Spark's own differences of NTZ values can
    move a wall time that falls into a daylight-saving gap of the session
    zone; these fields never move."""
    ts = _col(ts)
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
    seconds = F.extract(F.lit("SECOND"), ts)
    return (days * 86_400_000_000 + F.hour(ts).cast("long") * 3_600_000_000
            + F.minute(ts).cast("long") * 60_000_000 + (seconds * 1_000_000).cast("long"))


def micros_between(start, end) -> Column:
    return wall_micros(end) - wall_micros(start)


def seconds_between(start, end) -> Column:
    """Whole seconds from ``start`` to ``end``, truncated toward zero."""
    return (micros_between(start, end) / 1_000_000).cast("long")


def millis_between(start, end) -> Column:
    return (micros_between(start, end) / 1_000).cast("long")


def minutes_between(start, end) -> Column:
    return (micros_between(start, end) / 60_000_000).cast("long")


def from_wall_micros(micros) -> Column:
    """TIMESTAMP_NTZ from :func:`wall_micros`."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=_col(micros) / 1_000_000)


def event_time(ts) -> Column:
    """A zone-less wall-clock timestamp as an event-time TIMESTAMP (read as
    UTC, whatever the session zone), as watermarks require."""
    return F.timestamp_micros(wall_micros(ts))


def wall_clock(ts) -> Column:
    """Inverse of :func:`event_time`: back to TIMESTAMP_NTZ."""
    return from_wall_micros(F.unix_micros(_col(ts)))
