"""Date and timestamp expressions that are independent of the session and system time zones."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attrsync.functions.values import integer_divide

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Accepted format: a full date with optional time, fractional seconds and time zone. Spark's cast is more lenient and
# would parse '2024' as January 1 and '10:00:00' as a time on the current date.
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d?-\d\d?"
    r"(?:[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?(?:Z| UTC|[+-](?:[01]\d|2[0-3]):[0-5]\d)?)?\z"
)
_MAX_DATE_LENGTH = len("2024-01-01")


def in_utc(moment: datetime) -> datetime:
    """Convert ``moment`` to UTC. Naive datetimes are rejected because they depend on the system time zone."""
    if moment.tzinfo is None:
        raise ValueError(f"{moment} has no time zone")
    return moment.astimezone(UTC)


def utc_midnight(moment: datetime) -> datetime:
    """Truncate ``moment`` to the start of its UTC day."""
    return in_utc(moment).replace(hour=0, minute=0, second=0, microsecond=0)


def instant(moment: datetime) -> Column:
    """Return ``moment`` as a timestamp literal."""
    return F.lit(in_utc(moment))


def parse_timestamp(column: str) -> Column:
    """Parse a string column as a timestamp, or null if invalid. The time defaults to midnight and the zone to UTC."""
    text = F.col(column)
    has_zone = F.substring(text, -1, 1).isin("Z", "C") | F.substring(text, -6, 1).isin(
        "+", "-"
    )
    utc_suffix = (
        F.when(F.octet_length(text) <= _MAX_DATE_LENGTH, "T00:00:00Z")
        .when(has_zone, "")
        .otherwise("Z")
    )
    # The cast defaults to the session time zone. In a UTC session, the optimizer prunes the suffix branch.
    normalized = F.when(F.current_timezone().isin("UTC", "Etc/UTC"), text).otherwise(
        F.concat(text, utc_suffix)
    )
    return F.when(
        text.rlike(_TIMESTAMP_PATTERN),
        F.coalesce(normalized.try_cast("timestamp"), _parse_with_offset(text)),
    )


def _parse_with_offset(text: Column) -> Column:
    """Parse a valid timestamp string by applying its UTC offset manually; the cast rejects offsets over 18 hours."""
    sign = F.when(F.substring(text, -6, 1) == "+", 1).when(
        F.substring(text, -6, 1) == "-", -1
    )
    offset_minutes = 60 * F.substring(text, -5, 2).try_cast("long") + F.substring(
        text, -2, 2
    ).try_cast("long")
    wall_clock_time = F.overlay(text, F.lit("Z"), F.length(text) - 5, 6).try_cast(
        "timestamp"
    )
    return F.timestamp_micros(
        F.unix_micros(wall_clock_time)
        - sign * offset_minutes * micros(timedelta(minutes=1))
    )


def collect_distinct_timestamps(df: DataFrame, column: str) -> list[datetime]:
    """Collect the sorted, distinct non-null values of a low-cardinality timestamp column, such as run times."""
    rows = (
        df.select(F.unix_micros(column).alias("micros")).dropna().distinct().collect()
    )
    return sorted(
        datetime.fromtimestamp(0, UTC) + timedelta(microseconds=row.micros)
        for row in rows
    )


def pushdown_filter_since(column: str, moment: Column) -> Column:
    """Build a cheap pre-filter that keeps every valid timestamp string at or after ``moment``.

    Unlike a filter on the parsed value, it can be pushed down to the scan. Date strings sort chronologically, and
    a missing leading zero only makes a string sort later. A one-day margin covers every UTC offset.
    """
    return F.col(column) >= F.date_sub(utc_date(moment), 1).cast("string")


def period_number(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the number of whole periods of ``duration`` between the epoch and ``timestamp``."""
    return F.floor(F.unix_seconds(timestamp) / duration.total_seconds())


def period_start(timestamp: Column | str, duration: timedelta) -> Column:
    """Truncate ``timestamp`` to the start of its epoch-aligned period of ``duration``, such as the UTC hour."""
    return F.timestamp_seconds(
        period_number(timestamp, duration) * int(duration.total_seconds())
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of ``timestamp``, from 0 to 23."""
    return F.pmod(period_number(timestamp, HOUR), F.lit(24)).cast("int")


def local_date(timestamp: Column | str, zone: str) -> Column:
    """Return the date of ``timestamp`` in ``zone``."""
    return utc_date(F.from_utc_timestamp(timestamp, zone))


def local_hour(timestamp: Column | str, zone: str) -> Column:
    """Return the hour of ``timestamp`` in ``zone``, accounting for daylight saving time."""
    return utc_hour(F.from_utc_timestamp(timestamp, zone))


def micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def add_interval(timestamp: Column | str, duration: timedelta) -> Column:
    """Add ``duration`` to ``timestamp``."""
    return F.timestamp_micros(F.unix_micros(timestamp) + micros(duration))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return integer_divide(micros_between(start, end), 1_000_000)
