"""Time expressions: AIS time text, bridge wall-clock time, grid arithmetic.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'yyyy-MM-dd HH:mm:ss', an optional fraction of 1 to 9 digits, one space and
# a numeric offset, after one trailing ' UTC' has been removed.
AIS_TIME_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}:\d{2}:\d{2})(?:\.(\d{1,9}))? ([+-]\d{4})$"

# Bridge feed wall-clock text.
LOCAL_TIME_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$"

# Years a nanosecond-resolution clock can represent; others are treated as junk.
MIN_YEAR, MAX_YEAR = 1678, 2261

MICROS_PER_MINUTE = 60_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_ais_time(text: str | Column) -> Column:
    """Parse AIS time text such as ``2024-01-04 14:06:40.206825682 +0000 UTC``.

    One trailing `` UTC`` is removed; the rest must be date, time, an optional
    1-9 digit fraction and a numeric offset.  The fraction is truncated to
    microseconds and the offset applied, giving an instant.  Anything else,
    including years outside 1678-2261 such as the zero time, gives null.
    One regular-expression test guards the shape; the parse itself is a
    single datetime pattern with an optional fraction.
    """
    s = F.regexp_replace(_col(text), " UTC$", "")
    ok = s.rlike(AIS_TIME_PATTERN) & F.substring(s, 1, 4).try_cast("int").between(MIN_YEAR, MAX_YEAR)
    return F.when(ok, F.try_to_timestamp(s, F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSSSSS] Z")))


def local_to_utc(text: str | Column, zone: str) -> Column:
    """Read ``yyyy-MM-dd HH:mm:ss`` wall-clock text in ``zone`` as an instant.

    A time inside a spring-forward gap moves forward by the gap's length and
    an ambiguous autumn time takes the earlier offset (java.time rules).  The
    result does not depend on the session time zone.
    """
    t = _col(text)

    def part(i: int) -> Column:
        return F.regexp_extract(t, LOCAL_TIME_PATTERN, i).try_cast("int")

    ts = F.try_make_timestamp(part(1), part(2), part(3), part(4), part(5),
                              part(6).cast("decimal(16,6)"), F.lit(zone))
    return F.when(t.rlike(LOCAL_TIME_PATTERN) & (part(6) < 60), ts)


def floor_to_grid(ts: str | Column, minutes: int) -> Column:
    """The grid time at or before ``ts`` on an epoch-aligned grid of ``minutes``."""
    us = F.unix_micros(_col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(minutes * MICROS_PER_MINUTE)))


def ceil_to_grid(ts: str | Column, minutes: int) -> Column:
    """The grid time at or after ``ts`` on an epoch-aligned grid of ``minutes``."""
    us = F.unix_micros(_col(ts))
    return F.timestamp_micros(us + F.pmod(-us, F.lit(minutes * MICROS_PER_MINUTE)))


def minutes(n: int) -> Column:
    """A day-time interval literal of ``n`` minutes."""
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(n))


def seconds_text(text: str | Column) -> Column:
    """The time text before its first '.', the whole text when it has none."""
    return F.substring_index(_col(text), ".", 1)


def format_utc(ts: str | Column, pattern: str = "yyyy-MM-dd HH:mm:ss.SSSSSS") -> Column:
    """Format an instant as UTC text with a ``+0000`` offset.

    The instant is shifted to UTC wall-clock explicitly, so the text does not
    depend on the session time zone.
    """
    return F.concat(F.date_format(F.to_utc_timestamp(_col(ts), F.current_timezone()), pattern),
                    F.lit(" +0000"))
