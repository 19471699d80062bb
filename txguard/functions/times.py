"""Time arithmetic in epoch microseconds, always in UTC regardless of the session time zone."""

from datetime import datetime, timedelta, timezone

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Day-aligned sentinel bounds, far beyond any real timestamp but with headroom against overflow.
MAX_TIME_MICROS = 10_000_000 * DAY
MIN_TIME_MICROS = -MAX_TIME_MICROS

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_ZONE = r"Z|[+-]\d\d(?::?\d\d)?"
_ISO_MINUTE_PREFIX = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d"
_ISO_8601 = rf"\A({_ISO_MINUTE_PREFIX})(:\d\d(?:[.,]\d+)?)?({_ZONE})?\z"
_CASTABLE_TIMESTAMP = rf"\A{_ISO_MINUTE_PREFIX}:\d\d(?:\.\d+)?(?:{_ZONE})\z"


def to_micros(dt: datetime) -> int:
    """Convert a datetime to epoch microseconds, treating naive datetimes as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=timezone.utc)
    return (aware_dt - _EPOCH) // timedelta(microseconds=1)


def from_micros(micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime."""
    return _EPOCH + timedelta(microseconds=micros)


def timestamp(micros: int) -> str:
    """Build a timestamp literal from epoch microseconds."""
    return f"timestamp_micros({micros}L)"


def floor_div(dividend: str, divisor: int) -> str:
    """Divide integers, rounding toward negative infinity as required for pre-epoch timestamps."""
    return f"(({dividend} - pmod({dividend}, {divisor}L)) div {divisor}L)"


def period_index(timestamp_expr: str, period_micros: int) -> str:
    """Return the number of whole periods between the epoch and a timestamp."""
    return floor_div(f"unix_micros({timestamp_expr})", period_micros)


def period_start(timestamp_expr: str, period_micros: int) -> str:
    """Round a timestamp down to a multiple of ``period_micros``."""
    return f"timestamp_micros({period_index(timestamp_expr, period_micros)} * {period_micros}L)"


def utc_date(timestamp_expr: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(int({period_index(timestamp_expr, DAY)}))"


def parse_timestamp(text: str) -> str:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no offset. Return null for any other input.

    A plain cast would accept bare dates and region-based zone IDs, and would apply the session time zone.
    """
    minute_prefix, seconds, zone = (
        f"regexp_extract({text}, r'{_ISO_8601}', {group})" for group in (1, 2, 3)
    )
    seconds = f"coalesce(nullif(replace({seconds}, ',', '.'), ''), ':00')"
    normalized = f"concat(nullif({minute_prefix}, ''), {seconds}, coalesce(nullif({zone}, ''), 'Z'))"
    return f"try_cast(if({text} RLIKE r'{_CASTABLE_TIMESTAMP}', {text}, {normalized}) AS timestamp)"
