"""Event-time expressions.

All of them work on epoch milliseconds with integer arithmetic, so the result
is UTC whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000

# Weekday labels indexed by Spark's dayofweek (1 = Sunday .. 7 = Saturday).
WEEKDAYS_BY_DAYOFWEEK = ["sun", "mon", "tue", "wed", "thu", "fri", "sat"]


# Years 1 to 9999.  A time beyond them comes from a wrong unit (microseconds,
# nanoseconds) and has no day and no window.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999


def in_calendar(ms: Column) -> Column:
    """``ms`` if it lies in the calendar's years, else NULL."""
    return F.when(ms.between(FIRST_MS, LAST_MS), ms)


def from_epoch_ms(ms: Column) -> Column:
    """The instant as a TIMESTAMP, millisecond precision kept; NULL beyond the
    calendar."""
    return F.timestamp_millis(in_calendar(ms))


def utc_date(ms: Column) -> Column:
    """The UTC calendar day of an epoch-ms instant (floor for negatives); NULL
    beyond the calendar."""
    return F.date_from_unix_date(F.floor(in_calendar(ms) / F.lit(MS_PER_DAY)).cast("int"))


def date_key(ms: Column) -> Column:
    """'yyyyMMdd' of the UTC day; NULL for a NULL time."""
    return F.date_format(utc_date(ms), "yyyyMMdd")


def hour_of_day(ms: Column) -> Column:
    """UTC hour 0..23."""
    return F.pmod(F.floor(ms / F.lit(MS_PER_HOUR)), F.lit(24)).cast("int")


def weekday_label(ms: Column) -> Column:
    """'mon' .. 'sun' of the UTC day."""
    names = F.array(*[F.lit(d) for d in WEEKDAYS_BY_DAYOFWEEK])
    return F.when(in_calendar(ms).isNotNull(), F.element_at(names, F.dayofweek(utc_date(ms))))


def to_epoch_seconds(ts: Column) -> Column:
    """Seconds since the epoch of a TIMESTAMP."""
    return F.unix_seconds(ts)
