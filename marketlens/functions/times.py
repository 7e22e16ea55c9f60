"""Expressions for timezone-naive timestamps, independent of the session time zone."""

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
SECONDS_PER_DAY = 86400

# Accept only yyyy-MM-dd HH:mm:ss; a plain cast would also accept bare dates, time zones and padding.
_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def parse_timestamp(text: str) -> str:
    """Parse the text as a `timestamp_ntz`; null if it is not a valid timestamp."""
    return f"CASE WHEN {text} RLIKE r'{_TIMESTAMP_PATTERN}' THEN try_cast({text} AS timestamp_ntz) END"


def days_between(start: str, end: str) -> str:
    """Compute the elapsed time in fractional days; negative if `end` precedes `start`."""
    return f"(CAST({end} - {start} AS bigint) / {SECONDS_PER_DAY}D)"


def days_to_seconds(days: str) -> str:
    """Convert fractional days to whole seconds, so sums are exact regardless of order."""
    return f"rint({days} * {SECONDS_PER_DAY})"


def month_label(timestamp: str) -> str:
    """Format a timestamp as yyyy-MM."""
    return f"left(string(date({timestamp})), 7)"
