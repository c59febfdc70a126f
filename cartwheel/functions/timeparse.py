"""ISO 8601 event times.

Events carry their time as text: naive (taken as UTC), with ``Z`` or with a
``±HH:MM`` offset, or a bare date. The lake is partitioned by the date as
written, while the models work on UTC instants and UTC dates. Every
expression here is independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# YYYY-MM-DD, optionally T or space and HH:MM[:SS[.fraction]], optionally Z or ±HH:MM of less than a day.
ISO_PATTERN = (
    r"\A\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?)?(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?\z"
)

_ZONE = r"(?:Z|[+-]\d{2}:\d{2})\z"
_OFFSET = r"([+-]\d{2}):(\d{2})\z"
_DATE_LENGTH, _MINUTE_LENGTH = len("2026-01-19"), len("2026-01-19T12:30")

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def _moved_instant(ts: Column) -> Column:
    """The instant of an ISO timestamp of any length and offset: the time as written, moved by its offset."""
    written = F.regexp_replace(ts, _ZONE, "")
    whole = (
        F.when(F.length(written) == _DATE_LENGTH, F.concat(written, F.lit("T00:00:00Z")))
        .when(F.length(written) == _MINUTE_LENGTH, F.concat(written, F.lit(":00Z")))
        .otherwise(F.concat(written, F.lit("Z")))
    )
    hours = F.regexp_extract(ts, _OFFSET, 1)
    minutes = F.concat(F.substring(hours, 1, 1), F.regexp_extract(ts, _OFFSET, 2)).try_cast("int")
    offset = F.coalesce(hours.try_cast("bigint") * 60 + minutes, F.lit(0))
    return F.timestamp_micros(F.unix_micros(whole.try_cast("timestamp")) - offset * F.lit(MICROS_PER_MINUTE))


def to_instant(ts: Column) -> Column:
    """The UTC instant of an ISO timestamp; NULL when it does not match the pattern or names no real time.

    Missing parts of the time are zero. Nearly all events have a full time, which
    one cast reads once it names its zone; the others take the longer way. The
    result never depends on the session time zone.
    """
    has_zone = ts.endswith("Z") | (F.substring(ts, -3, 1) == ":") & F.substring(ts, -6, 1).isin("+", "-")
    zoned = F.when(has_zone, ts).otherwise(F.concat(ts, F.lit("Z")))
    full = F.when(F.length(ts) > _MINUTE_LENGTH + 2, zoned.try_cast("timestamp"))
    return F.when(ts.rlike(ISO_PATTERN), F.coalesce(full, _moved_instant(ts)))


def is_iso_timestamp(ts: Column) -> Column:
    """True when ``ts`` matches the ISO pattern and names a real calendar date and time."""
    return F.coalesce(to_instant(ts).isNotNull(), F.lit(False))


def utc_date(instant: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(instant) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(instant: Column) -> Column:
    """The UTC hour of day (0-23) of a timestamp."""
    return F.floor(F.pmod(F.unix_micros(instant), F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("long")


def written_year(ts: Column) -> Column:
    """Four-digit year of the date as written, before any offset."""
    return F.substring(ts, 1, 4)


def written_month(ts: Column) -> Column:
    """Two-digit month of the date as written."""
    return F.substring(ts, 6, 2)


def written_day(ts: Column) -> Column:
    """Two-digit day of the date as written."""
    return F.substring(ts, 9, 2)


def partition_date(year: Column, month: Column, day: Column) -> Column:
    """The date named by lake or quarantine path values; usable as a partition filter."""
    return F.concat_ws("-", year, month, day).try_cast("date")
