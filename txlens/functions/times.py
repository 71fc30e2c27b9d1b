"""Timestamp arithmetic in UTC, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from txlens.functions.columns import ColumnOrName, as_column, floor_div
from txlens.model import DAY, HOUR

# Regex fragments for ISO-8601 timestamps.
_ISO_DATE = r"\d{4}-\d{2}-\d{2}"
_ISO_TIME = r"[T ]\d{2}:\d{2}:\d{2}(\.\d+)?"
_ISO_ZONE = r"(Z|[+-]\d{2}(:?\d{2})?)"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def shift_timestamp(timestamp: ColumnOrName, offset: timedelta) -> Column:
    """Shift a timestamp by a fixed `offset`. Unlike adding a day interval, this ignores daylight saving time."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(offset))


def slot(timestamp: ColumnOrName, width: timedelta) -> Column:
    """Return the index of the half-open slot containing `timestamp`, counting slots of `width` from the Unix epoch."""
    return floor_div(F.unix_micros(timestamp), to_micros(width))


def slot_start(slot_index: ColumnOrName, width: timedelta) -> Column:
    """Return the start timestamp of a slot."""
    return F.timestamp_micros(as_column(slot_index) * to_micros(width))


def epoch_day_to_date(epoch_day: ColumnOrName) -> Column:
    """Convert days since the Unix epoch to a date."""
    return F.date_from_unix_date(as_column(epoch_day).cast("int"))


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return epoch_day_to_date(slot(timestamp, DAY))


def utc_week(timestamp: ColumnOrName) -> Column:
    """Return the Monday of the UTC week containing a timestamp."""
    return F.trunc(utc_date(timestamp), "week")


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return F.pmod(slot(timestamp, HOUR), 24)


def whole_seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from `start` to `end`, after truncating each to whole seconds."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def parse_iso(text: ColumnOrName) -> Column:
    """Parse an ISO-8601 string as a timestamp, assuming UTC if it has no offset. Return null for other input."""
    text = as_column(text)
    text_with_zone = (
        F.when(text.rlike(f"^{_ISO_DATE}{_ISO_TIME}{_ISO_ZONE}$"), text)
        .when(text.rlike(f"^{_ISO_DATE}{_ISO_TIME}$"), F.concat(text, F.lit("Z")))
        .when(text.rlike(f"^{_ISO_DATE}$"), F.concat(text, F.lit("T00:00:00Z")))
    )
    return text_with_zone.try_cast("timestamp")


def format_iso(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as an ISO-8601 UTC string truncated to seconds, e.g. 2025-05-10T08:03:09Z."""
    utc_ntz = F.timestamp_add(
        "SECOND", F.unix_seconds(timestamp), F.expr("TIMESTAMP_NTZ '1970-01-01'")
    )
    return F.concat(F.translate(utc_ntz.cast("string"), " ", "T"), F.lit("Z"))
