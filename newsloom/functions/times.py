"""Timestamp parsing and date bucketing. Timestamps are UTC ``timestamp_ntz``, independent of the session time zone."""

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsloom.functions.expressions import ColumnOrName, column
from newsloom.functions.text import SPACE

ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# Feeds use either the compact format (20260219T090000Z) or an ISO date with an optional time, fraction and offset.
_COMPACT_PATTERN = r"(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)Z"
_ISO_PATTERN = r"(\d{4})-(\d\d)-(\d\d)(?:[T ](\d\d):(\d\d):(\d\d(?:\.\d{1,6})?)(?:Z|([+-]\d\d:\d\d))?)?"
_TIMESTAMP_OR_ANY_PATTERN = (
    rf"(?s)\A(?:{SPACE}*+(?!0000)(?:{_COMPACT_PATTERN}|{_ISO_PATTERN}){SPACE}*+|.*)\z"
)
# Only the matching format's capture groups are set. Any other input leaves them all empty, so the cast returns null.
_ZONED_REPLACEMENT = "$1$7-$2$8-$3$9T$4$10:$5$11:$6$12UTC$13"


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse ``text`` as a timestamp, or null if invalid. The offset defaults to UTC and must not exceed 18 hours."""
    zoned = F.regexp_replace(text, _TIMESTAMP_OR_ANY_PATTERN, _ZONED_REPLACEMENT)
    return F.replace(zoned, F.lit("T::"), F.lit("T00:00:00")).try_cast("timestamp")


def instant_to_utc_naive(instant: ColumnOrName) -> Column:
    """Convert ``instant`` to a UTC ``timestamp_ntz``."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch)


def to_utc_naive(text: ColumnOrName) -> Column:
    """Parse ``text`` as a UTC ``timestamp_ntz``, or null if invalid."""
    return instant_to_utc_naive(parse_timestamp(text))


def fetch_timestamp(fetched_at: datetime | None = None) -> Column:
    """Return one UTC timestamp for a whole batch: ``fetched_at`` (UTC if naive), or the query start time."""
    if fetched_at is None:
        return instant_to_utc_naive(F.current_timestamp())
    naive = (
        fetched_at.astimezone(timezone.utc).replace(tzinfo=None)
        if fetched_at.tzinfo
        else fetched_at
    )
    return F.lit(naive.isoformat()).cast("timestamp_ntz")


def day_of(timestamp: ColumnOrName, offset_days: int = 0) -> Column:
    """Return the date of ``timestamp``, shifted by ``offset_days``."""
    day = column(timestamp).cast("date")
    return F.date_add(day, offset_days) if offset_days else day


def week_end(timestamp: ColumnOrName) -> Column:
    """Return the last day of the Monday-to-Sunday week containing ``timestamp``."""
    day = day_of(timestamp)
    return F.date_add(day, 6 - F.weekday(day))


def within_days(
    timestamp: ColumnOrName, start: date | None, end: date | None
) -> Column:
    """Check whether ``timestamp`` falls on a date from ``start`` to ``end`` inclusive; ``None`` means unbounded.

    The column is compared directly with constants so the predicate can be pushed down to the scan.
    """
    in_range = F.lit(True)
    if start is not None:
        in_range &= column(timestamp) >= day_of(F.lit(start.isoformat())).cast(
            "timestamp_ntz"
        )
    if end is not None:
        in_range &= column(timestamp) < day_of(F.lit(end.isoformat()), 1).cast(
            "timestamp_ntz"
        )
    return in_range
