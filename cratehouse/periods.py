"""Default dates and periods for jobs."""

from datetime import UTC, date, datetime, timedelta

WEEK = timedelta(days=7)
QUARTER = timedelta(days=91)


def today() -> date:
    """Return the current date in UTC, the time zone of all stored timestamps."""
    return datetime.now(UTC).date()
