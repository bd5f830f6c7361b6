"""TIMESTAMP_NTZ arithmetic that is independent of the session time zone."""

SECONDS_PER_DAY = 86_400
DAYS_PER_YEAR = 365.2425
DAYS_PER_MONTH = DAYS_PER_YEAR / 12


def seconds_between(start: str, end: str) -> str:
    return f"CAST({end} - {start} AS BIGINT)"


def days_between(start: str, end: str) -> str:
    return f"({seconds_between(start, end)} / {SECONDS_PER_DAY}D)"


def years_between(start: str, end: str) -> str:
    return f"({seconds_between(start, end)} / {DAYS_PER_YEAR * SECONDS_PER_DAY}D)"


def add_months(timestamp: str, months: int) -> str:
    """Add calendar months to a timestamp, preserving the time of day."""
    return f"({timestamp} + INTERVAL '{months}' MONTH)"
