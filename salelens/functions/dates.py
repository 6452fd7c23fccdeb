"""UTC date and timestamp expressions, independent of the session time zone."""

_SECONDS_PER_DAY = 86_400

# Feed timestamp format: ISO 8601 with seconds, optional fractional seconds and an optional UTC offset.
_LOCAL_TIME = r"(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,9})?"
_ZONE = r"(Z|[+-]\d\d:\d\d)"


def parse_feed_time(text: str) -> str:
    """Parse a feed timestamp, truncated to microseconds, or return NULL if invalid. The time zone defaults to UTC."""
    return rf"""try_cast(CASE
        WHEN {text} RLIKE r'\A{_LOCAL_TIME}{_ZONE}\z' THEN {text}
        WHEN {text} RLIKE r'\A{_LOCAL_TIME}\z' THEN concat({text}, 'Z')
    END AS TIMESTAMP)"""


def truncate_to_millis(timestamp: str) -> str:
    """Truncate a timestamp to millisecond precision."""
    return f"timestamp_millis(unix_millis({timestamp}))"


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / {_SECONDS_PER_DAY})))"


def utc_midnight(date: str) -> str:
    """Return the timestamp at 00:00 UTC on the given date."""
    return f"timestamp_seconds(unix_date({date}) * {_SECONDS_PER_DAY}L)"


def month_key(date: str) -> str:
    """Return the date's month as a YYYYMM integer, such as 202601."""
    return f"(year({date}) * 100 + month({date}))"


def week_start(date: str) -> str:
    """Return the Monday on or before the given date."""
    return f"trunc({date}, 'WEEK')"


SOLD_MONTH = month_key(utc_date("sold_at"))
SOLD_WEEK = week_start(utc_date("sold_at"))
