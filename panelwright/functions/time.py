"""Expressions for ``timestamp_ntz`` values. None of them depends on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelwright.functions.columns import as_column

HOURS_PER_DAY = 24

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
# The only timestamp format the feed uses: YYYY-MM-DD HH:MM:SS.
_FEED_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)


def parse_timestamp(text: Column | str) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS``; return null for other formats and invalid dates."""
    text = as_column(text)
    return F.when(text.rlike(_FEED_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def epoch_days(timestamp: Column | str) -> Column:
    """Return the number of calendar days since the Unix epoch."""
    return F.unix_date(as_column(timestamp).cast("date")).cast("long")


def epoch_hours(timestamp: Column | str) -> Column:
    """Return the number of hours since the Unix epoch, rounded down."""
    return epoch_days(timestamp) * HOURS_PER_DAY + F.hour(timestamp)


def from_epoch_hours(epoch_hour: Column | str) -> Column:
    """Convert an ``epoch_hours`` value to the timestamp at the start of that hour."""
    return F.expr(_EPOCH) + hours(epoch_hour)


def hours(count: Column | str) -> Column:
    """Return an interval of ``count`` hours."""
    return as_column(count) * F.expr("INTERVAL 1 HOUR")


def epoch_seconds(timestamp: Column | str) -> Column:
    """Return whole seconds since the Unix epoch, without time zone conversion."""
    return (as_column(timestamp) - F.expr(_EPOCH)).cast("interval second").cast("long")


def to_utc_ntz(instant: Column | str) -> Column:
    """Convert a time-zone-aware timestamp to a ``timestamp_ntz`` in UTC."""
    return F.expr(_EPOCH) + F.unix_micros(instant) * F.expr("INTERVAL 1 MICROSECOND")


def calendar_features(timestamp: Column | str) -> dict[str, Column]:
    """Extract the hour, day of month, day of week (Monday is 0) and month."""
    extractors = {
        "hour": F.hour,
        "day": F.dayofmonth,
        "day_of_week": F.weekday,
        "month": F.month,
    }
    return {
        name: extract(timestamp).cast("long") for name, extract in extractors.items()
    }
