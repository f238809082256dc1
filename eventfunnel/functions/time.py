"""Event-time parsing and day bucketing.

Request times arrive as text.  Only ISO date-time text counts as a time:
``yyyy-MM-dd HH:mm:ss[.fraction][Z]`` with a space or ``T`` between date and time.
Bare epoch digits, junk and impossible dates become null.  All text is read as UTC,
whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO date-time text accepted as an event time: date, space or T, time, optional
# fraction, optional Z suffix.
ISO_DATE_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(text) -> Column:
    """ISO date-time text as a UTC timestamp; null for anything else.

    The text is rewritten to ``yyyy-MM-dd HH:mm:ss[.f]Z`` so the cast reads it as UTC
    instead of in the session zone; ``try_cast`` turns impossible dates into null.
    """
    t = _col(text)
    utc_text = F.concat(F.regexp_replace(F.regexp_replace(t, "Z$", ""), "T", " "), F.lit("Z"))
    return F.when(t.rlike(ISO_DATE_TIME), utc_text.try_cast("timestamp"))


def utc_day(text, parsed) -> Column:
    """The UTC day ``yyyy-MM-dd`` of an event time, taken from its own text.

    Reading the day from the text keeps it independent of the session time zone.
    """
    return F.when(_col(parsed).isNotNull(), F.substring(_col(text), 1, 10))


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone is."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def day_bucket(ts, pattern: str = "yyyy-MM-dd") -> Column:
    """Format a timestamp's UTC day as text (``yyyy-MM-dd`` in batch, ``yyyyMMdd`` in the
    stream).  A date carries no zone, so the session time zone does not shift it."""
    return F.date_format(utc_date(ts), pattern)


def epoch_millis(ts) -> Column:
    """Epoch milliseconds of a timestamp (sub-millisecond digits are cut)."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(1000)).cast("long")
