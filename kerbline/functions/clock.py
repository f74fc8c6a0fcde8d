"""Arithmetic on wall-clock timestamps (``timestamp_ntz``).

``date_trunc``, ``date_format`` and ``timestampdiff`` convert these values using the session time
zone, which shifts timestamps in the daylight saving gap. These helpers are time zone independent.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    dayofmonth,
    lit,
    month,
    pmod,
    raise_error,
    regexp_replace,
    rint,
    substring_index,
    timestamp_micros,
    to_timestamp_ltz,
    to_timestamp_ntz,
    translate,
    unix_micros,
    when,
)

from kerbline.functions import ColumnOrName, as_column

SECONDS_PER_HOUR = 3600

_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_MINUTE = 60 * _MICROS_PER_SECOND
_MICROS_PER_HOUR = 60 * _MICROS_PER_MINUTE
_MICROS_PER_DAY = 24 * _MICROS_PER_HOUR

_ISO_MINUTE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d\z"
_ISO_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d{1,6})?)?\z"

# Passing any format makes Spark convert between timestamp types without applying a time zone. This
# exposes the underlying epoch microseconds, so the arithmetic avoids calendar objects, which cost
# more per row than reading the row itself.
_PLACEHOLDER_FORMAT = "yyyy"


def _to_micros(timestamp: ColumnOrName) -> Column:
    return unix_micros(to_timestamp_ltz(timestamp, lit(_PLACEHOLDER_FORMAT)))


def _from_micros(micros: Column) -> Column:
    return to_timestamp_ntz(timestamp_micros(micros), lit(_PLACEHOLDER_FORMAT))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed difference ``end - start`` in integer microseconds."""
    return _to_micros(end) - _to_micros(start)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed difference ``end - start`` in fractional seconds."""
    return micros_between(start, end) / _MICROS_PER_SECOND


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed difference ``end - start`` in fractional hours."""
    return seconds_between(start, end) / SECONDS_PER_HOUR


def add_hours(timestamp: ColumnOrName, hours: Column) -> Column:
    """Add an integer number of hours to ``timestamp``."""
    return _from_micros(_to_micros(timestamp) + hours * _MICROS_PER_HOUR)


def floor_to_hour(timestamp: ColumnOrName) -> Column:
    """Truncate ``timestamp`` to the hour."""
    micros = _to_micros(timestamp)
    return _from_micros(micros - pmod(micros, _MICROS_PER_HOUR))


def round_to_hour(timestamp: ColumnOrName) -> Column:
    """Round to the nearest hour, with ties to even (00:30 rounds down, 01:30 rounds up)."""
    micros = _to_micros(timestamp)
    micros_since_even_hour = pmod(micros, 2 * _MICROS_PER_HOUR)
    rounded_hours = rint(micros_since_even_hour / _MICROS_PER_HOUR).cast("long")
    return _from_micros(
        micros - micros_since_even_hour + rounded_hours * _MICROS_PER_HOUR
    )


def hour_of_day(timestamp: ColumnOrName) -> Column:
    """Return the hour of the day, 0 to 23."""
    return (pmod(_to_micros(timestamp), _MICROS_PER_DAY) / _MICROS_PER_HOUR).cast("int")


def minutes_after_midnight(timestamp: ColumnOrName) -> Column:
    """Return the minute of the day, 0 to 1439, ignoring seconds."""
    return (pmod(_to_micros(timestamp), _MICROS_PER_DAY) / _MICROS_PER_MINUTE).cast(
        "int"
    )


def calendar_parts(timestamp: ColumnOrName, prefix: str) -> dict[str, Column]:
    """Return month, day of month and minute of day as float columns for ``withColumns``."""
    return {
        f"{prefix}_month": month(timestamp).cast("float"),
        f"{prefix}_day": dayofmonth(timestamp).cast("float"),
        f"{prefix}_minutes_after_midnight": minutes_after_midnight(timestamp).cast(
            "float"
        ),
    }


def format_date(timestamp: ColumnOrName) -> Column:
    """Format ``timestamp`` as ``yyyy-MM-dd``."""
    return as_column(timestamp).cast("date").cast("string")


def format_month(timestamp: ColumnOrName) -> Column:
    """Format ``timestamp`` as ``yyyy-MM``."""
    return substring_index(format_date(timestamp), "-", 2)


def format_local_timestamp(timestamp: ColumnOrName) -> Column:
    """Format as ``yyyy-MM-ddTHH:mm``, appending seconds and fractional seconds only if nonzero."""
    text = translate(as_column(timestamp).cast("string"), " ", "T")
    return regexp_replace(text, r":00\z", "")


def is_iso_minute(text: Column) -> Column:
    """Check whether ``text`` is a valid ``yyyy-MM-ddTHH:mm`` timestamp; false for null."""
    return text.try_cast("timestamp_ntz").isNotNull() & text.rlike(_ISO_MINUTE_PATTERN)


def parse_local_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO timestamp with no time zone. Any other value, including null, fails the job."""
    text = as_column(text)
    error_message = concat(lit("cannot read the time "), coalesce(text, lit("(empty)")))
    parsed = when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))
    return coalesce(parsed, raise_error(error_message))
