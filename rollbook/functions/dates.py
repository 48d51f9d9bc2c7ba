"""UTC date expressions that are independent of the session time zone."""

from datetime import date

MICROS_PER_DAY = 24 * 60 * 60 * 1_000_000


def day(value: date) -> str:
    """Build a SQL date literal."""
    return f"DATE '{value.isoformat()}'"


def utc_day(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    micros = f"unix_micros({timestamp})"
    return f"date_from_unix_date(int(({micros} - pmod({micros}, {MICROS_PER_DAY})) DIV {MICROS_PER_DAY}))"


def utc_month(timestamp: str) -> str:
    """Truncate a timestamp to the first day of its UTC month."""
    return f"trunc({utc_day(timestamp)}, 'month')"
