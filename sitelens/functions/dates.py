"""Calendar helpers that do not depend on the session time zone.

Event times are microseconds since 1970 UTC. The site's local date and hour
are computed with integer arithmetic on that number plus a fixed offset, so a
job gives the same answer whatever `spark.sql.session.timeZone` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def _local_micros(ts_us: Column, offset_us: int) -> Column:
    return ts_us.cast("long") + F.lit(offset_us)


def local_day_number(ts_us: Column, offset_us: int) -> Column:
    """Whole days since 1970-01-01 of the local date of a UTC microsecond time."""
    x = _local_micros(ts_us, offset_us)
    return ((x - F.pmod(x, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int")


def local_date(ts_us: Column, offset_us: int) -> Column:
    """Local calendar date of a UTC microsecond time."""
    return F.date_from_unix_date(local_day_number(ts_us, offset_us))


def local_hour(ts_us: Column, offset_us: int) -> Column:
    """Local hour (0-23) of a UTC microsecond time."""
    x = _local_micros(ts_us, offset_us)
    return (
        (F.pmod(x, F.lit(MICROS_PER_DAY)) - F.pmod(x, F.lit(MICROS_PER_HOUR)))
        / F.lit(MICROS_PER_HOUR)
    ).cast("long")


def valid_shard_name(event_date: Column) -> Column:
    """True when the shard name is eight digits forming a real calendar day."""
    parsed = F.try_to_timestamp(event_date, F.lit("yyyyMMdd"))
    return F.coalesce(event_date.rlike("^[0-9]{8}$") & parsed.isNotNull(), F.lit(False))


def shard_date(event_date: Column) -> Column:
    """Parse a yyyyMMdd shard name; a name that is not a real day fails the job."""
    return F.when(
        event_date.isNotNull() & ~valid_shard_name(event_date),
        F.raise_error(F.concat(F.lit("invalid event shard date: "), event_date)),
    ).otherwise(F.to_date(event_date, "yyyyMMdd"))


def week_start(day: Column) -> Column:
    """Monday on or before `day`."""
    return F.date_sub(day, F.pmod(F.dayofweek(day) + 5, F.lit(7)))


def month_start(day: Column) -> Column:
    """First day of the month of `day`."""
    return F.trunc(day, "month")
