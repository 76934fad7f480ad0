"""Column expressions for timezone-naive UTC timestamps, independent of the session time zone."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    explode,
    hour,
    lit,
    sequence,
    trunc,
    unix_date,
    when,
)

# The timestamp format used by all feeds and exports, and the regex that validates it.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"

_EPOCH = datetime(1970, 1, 1)


def utc_now() -> datetime:
    """The current UTC time in whole seconds, without a zone."""
    return datetime.now(UTC).replace(tzinfo=None, microsecond=0)


def timestamp_literal(value: datetime | date) -> Column:
    """Create a `timestamp_ntz` literal from a naive datetime, or from a date at midnight."""
    if getattr(value, "tzinfo", None) is not None:
        raise ValueError(f"Times are UTC without a zone, got {value.isoformat()}.")
    return lit(value.isoformat()).cast("timestamp_ntz")


def parse_time(column: str) -> Column:
    """Parse a string column strictly as `TIME_FORMAT`, returning null for other formats and invalid timestamps."""
    text = col(column)
    return when(text.rlike(_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def day_of(column: str = "created_at") -> Column:
    """Return the date of a timestamp column."""
    return col(column).cast("date")


def truncate_to_week(day: Column) -> Column:
    """Return the Monday on or before the given date."""
    return trunc(day, "week")


def explode_date_range(start_date: date, end_date: date) -> Column:
    """Generate one row per day from `start_date` to `end_date`, inclusive."""
    return explode(sequence(lit(start_date), lit(end_date)))


def to_epoch_hour(timestamp: Column) -> Column:
    """Convert a timestamp to hours since the Unix epoch, rounded down."""
    return unix_date(timestamp.cast("date")) * 24 + hour(timestamp)


def from_epoch_hour(epoch_hour: Column) -> Column:
    """Convert a `to_epoch_hour` value to the timestamp at the start of that hour."""
    return timestamp_literal(_EPOCH) + epoch_hour * lit(timedelta(hours=1))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time from `start` to `end`, truncated to whole seconds."""
    return (end - start).cast("long")
