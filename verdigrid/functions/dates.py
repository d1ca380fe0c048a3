"""UTC date and time expressions that are independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_day(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"


def period_start(period: str, timestamp: str = "instant") -> str:
    """Truncate a timestamp to the start of its 'week', 'month', 'quarter' or 'year' in UTC."""
    if period not in ("week", "month", "quarter", "year"):
        raise ValueError(f"{period!r} isn't a calendar period")
    return f"timestamp_seconds(86400L * unix_date(trunc({utc_day(timestamp)}, '{period}')))"


def utc_timestamp_literal(iso_string: str) -> Column:
    """Convert an ISO date or datetime string to a timestamp literal, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(iso_string)
    return F.lit(parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC))
