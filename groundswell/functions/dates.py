"""Date arithmetic in UTC, independent of the session time zone."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def today() -> date:
    """Return the current UTC date."""
    return datetime.now(UTC).date()


def latest_sunday(day: date | None = None) -> date:
    """Return the Sunday on or before `day` (default: today), used as the weekly snapshot date."""
    day = day or today()
    return day - timedelta(days=day.isoweekday() % 7)


def utc_date(timestamp: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.expr(f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))")


def utc_hour(timestamp: str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.expr(f"timestamp_seconds(floor(unix_seconds({timestamp}) / 3600) * 3600)")


def utc_week(timestamp: str) -> Column:
    """Return the Sunday on or before the UTC date of a timestamp."""
    return F.date_sub(F.next_day(utc_date(timestamp), "Sunday"), 7)
