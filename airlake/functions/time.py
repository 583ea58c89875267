"""Time expressions.

Four meanings of "day" coexist: the UTC day tables are partitioned by, the
London day statistics group by, London midnight for sheet dates, and the first
ten characters of raw time text.  Each has its own function here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LONDON = "Europe/London"

# Time text ends in an offset when it matches this pattern.
OFFSET_PATTERN = r"(Z|[+-]\d{2}:\d{2})$"

# A zone's name ends in a letter (``UTC``, ``Europe/Paris``, ``NZ``) or contains
# one of these before its digits (``GMT+1``, ``UTC+1``, ``Etc/GMT-5``).
NO_ZONE_NAME = r"^[^MU/]*[0-9]\s*$"

def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_offset(text) -> Column:
    """True when the text ends in ``Z``, ``+hh:mm``, ``+hhmm`` or ``+hh``, or
    the same with ``-`` (tested with plain character checks, which cost a
    fraction of a regex).  A date alone also has ``-`` near its end, so signs
    count only behind a time."""
    text = F.rtrim(_col(text))
    sign = lambda at: F.substring(text, at, 1).isin("+", "-")
    numeric = (F.length(text) > 13) & ((sign(-6) & (F.substring(text, -3, 1) == ":")) | sign(-5) | sign(-3))
    return text.endswith("Z") | numeric


def try_parse_instant(text, tz: str = LONDON) -> Column:
    """ISO 8601 text to an instant, NULL when it does not parse.

    Text with an offset (``Z``, ``+01:00``) is read at that offset; text with
    none is wall-clock time in ``tz``.  Zone names, which ISO 8601 doesn't have
    and a cast to wall-clock time would drop, don't parse.
    """
    text = _col(text)
    with_offset = text.try_cast("timestamp")
    wall_clock = F.to_utc_timestamp(text.try_cast("timestamp_ntz"), tz)
    return F.when(has_offset(text), with_offset).when(text.rlike(NO_ZONE_NAME), wall_clock)


def parse_instant(text, tz: str = LONDON) -> Column:
    """Like :func:`try_parse_instant` but fails the job on bad text."""
    text = _col(text)
    parsed = try_parse_instant(text, tz)
    return F.when(
        text.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit("time text is not ISO 8601: "), text)),
    ).otherwise(parsed)


def floor_minute(ts) -> Column:
    return F.date_trunc("minute", _col(ts))


def floor_hour(ts) -> Column:
    return F.date_trunc("hour", _col(ts))


def local_time(ts, tz: str = LONDON) -> Column:
    """Instant to wall-clock time in ``tz`` (a ``timestamp_ntz``).

    During the autumn change both 00:30 and 01:30 UTC give 01:30.
    Assumes the session zone is UTC (see :func:`airlake.session.prepare`).
    """
    return F.from_utc_timestamp(_col(ts), tz).cast("timestamp_ntz")


def local_day(ts, tz: str = LONDON) -> Column:
    """Calendar date of an instant in ``tz``."""
    return F.to_date(local_time(ts, tz))


def utc_day(ts) -> Column:
    return F.to_date(_col(ts))


def day_prefix(text) -> Column:
    """First ten characters of time text, whatever its offset."""
    return F.substring(_col(text), 1, 10)


def window_key(ts) -> Column:
    """``20211114T230000Z``: an instant as a name without colons."""
    return F.date_format(_col(ts), "yyyyMMdd'T'HHmmss'Z'")


UK_DATE_FORMAT = "d/M/yyyy"


def is_blank(text) -> Column:
    text = _col(text)
    return text.isNull() | (F.trim(text) == "")


def try_uk_date(text) -> Column:
    """Day/month/year text to a date; NULL for blank or bad text."""
    text = _col(text)
    return F.when(is_blank(text), F.lit(None).cast("date")).otherwise(
        F.try_to_date(text, UK_DATE_FORMAT)
    )


def bad_uk_date(text) -> Column:
    """True for text that is neither blank nor a valid d/M/yyyy date."""
    text = _col(text)
    return ~is_blank(text) & try_uk_date(text).isNull()


def uk_date_to_instant(text, tz: str = LONDON, strict: bool = True) -> Column:
    """Sheet date to the instant of midnight in ``tz``.

    Blank gives NULL; other bad text fails the job when ``strict``.
    """
    text = _col(text)
    instant = F.to_utc_timestamp(try_uk_date(text).cast("timestamp_ntz"), tz)
    if not strict:
        return instant
    return F.when(
        bad_uk_date(text), F.raise_error(F.concat(F.lit("not a d/M/yyyy date: "), text))
    ).otherwise(instant)
