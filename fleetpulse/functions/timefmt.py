"""Time handling that does not depend on the session time zone.

Vehicle times are the feed's local wall-clock time. They are stored as
timestamps labelled UTC and never shifted, so the parse below builds the
instant in UTC explicitly, and hour truncation and elapsed seconds use epoch
arithmetic instead of the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The feed's time text: yyyyMMdd HH:mm, nothing before or after it.
FEED_TIME_PATTERN = r"^[0-9]{8} [0-9]{2}:[0-9]{2}\z"
MICROS_PER_HOUR = 3_600_000_000


def parse_feed_time(text: Column) -> Column:
    """Parse yyyyMMdd HH:mm as wall-clock time labelled UTC; NULL otherwise.

    Text with seconds, blanks or an impossible date or time gives NULL and
    never fails the job.
    """
    def part(start: int, length: int) -> Column:
        return F.substring(text, start, length).cast("int")

    parsed = F.try_make_timestamp(
        part(1, 4), part(5, 2), part(7, 2), part(10, 2), part(13, 2), F.lit(0), F.lit("UTC")
    )
    return F.when(text.rlike(FEED_TIME_PATTERN), parsed)


def hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding ts; NULL stays NULL."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def day_of(ts: Column) -> Column:
    """The UTC day holding ts, as a date; NULL stays NULL."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since the epoch, as a long."""
    return F.unix_seconds(ts)
