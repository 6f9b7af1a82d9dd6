"""Wall-clock time arithmetic on TIMESTAMP_NTZ columns (no time-zone shifts)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_MINUTE = 60_000_000


MICROS_PER_DAY = 86_400_000_000
EPOCH_DATE = "1970-01-01"


def epoch_micros(t) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a wall-clock time, built from
    its calendar fields. (Timestamp functions that take TIMESTAMP would
    convert through the session time zone and shift around daylight-saving
    changes.)"""
    c = F.col(t) if isinstance(t, str) else t
    days = F.datediff(F.to_date(c), F.lit(EPOCH_DATE).cast("date")).cast("bigint")
    seconds = F.date_part(F.lit("SECOND"), c)
    return (
        days * MICROS_PER_DAY
        + F.hour(c).cast("bigint") * MICROS_PER_HOUR
        + F.minute(c).cast("bigint") * MICROS_PER_MINUTE
        + (seconds * 1_000_000).cast("bigint")
    )


def micros_between(start, end) -> Column:
    """end - start in microseconds, as a bigint; null if either is null."""
    return epoch_micros(end) - epoch_micros(start)


def hours_between(start, end) -> Column:
    return micros_between(start, end) / F.lit(float(MICROS_PER_HOUR))


def noon(date_col="date") -> Column:
    """12:00:00 of a date as TIMESTAMP_NTZ."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return d.cast("timestamp_ntz") + F.expr("INTERVAL 12 HOURS")


def from_micros(m: Column) -> Column:
    """The wall-clock time that ``epoch_micros`` gives ``m`` for."""
    day = F.floor(m / MICROS_PER_DAY)
    rest = (m - day * MICROS_PER_DAY).cast("decimal(18,0)") / 1_000_000
    return F.date_add(F.lit(EPOCH_DATE).cast("date"), day.cast("int")).cast("timestamp_ntz") + F.make_dt_interval(secs=rest.cast("decimal(18,6)"))
