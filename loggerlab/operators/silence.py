"""Loggers that stopped sending while others went on.

A logger's times are kept as one row per day: the first, the last, and the
silences in between. What lies between days follows from these rows. The season
goes on as long as any logger sends, so whether a logger is silent at the end is
only decided when the result is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loggerlab.functions.times import MICROS_PER_HOUR, micros_between
from loggerlab.operators.quality import LOGGER_KEYS


def _too_long(start: Column, end: Column, hours: float) -> Column:
    return micros_between(start, end) > F.lit(int(hours * MICROS_PER_HOUR))


def day_silences(days: DataFrame, hours: float) -> DataFrame:
    """(logger, day, first, last, silences) from ``day_times``."""
    steps = F.transform(F.sequence(F.lit(2), F.size("times")), lambda i: F.struct(
        F.element_at("times", i - 1).alias("since"), F.element_at("times", i).alias("until")))
    within = F.when(F.size("times") > 1, F.filter(steps, lambda s: _too_long(s["since"], s["until"], hours))).otherwise(
        F.array().cast("array<struct<since: timestamp_ntz, until: timestamp_ntz>>"))
    return days.select(*LOGGER_KEYS, "day", F.array_min("times").alias("first"), F.array_max("times").alias("last"), within.alias("silences"))


def logger_silences(days: DataFrame, hours: float) -> DataFrame:
    """(logger, last, silences): every silence that ended, and the last time."""
    before = F.lag("last").over(Window.partitionBy(*LOGGER_KEYS).orderBy("day"))
    gap = F.when(_too_long(F.col("_before"), F.col("first"), hours), F.array(F.struct(F.col("_before").alias("since"), F.col("first").alias("until"))))
    return days.withColumn("_before", before).groupBy(*LOGGER_KEYS).agg(
        F.max("last").alias("last"), F.flatten(F.collect_list(F.concat("silences", F.coalesce(gap, F.slice("silences", 1, 0))))).alias("silences"))


def silence_alerts(loggers: DataFrame, hours: float) -> DataFrame:
    """One row for each silence: since when, when the alert was due, and when the
    logger sent again (null if it is still silent). ``loggers`` is the whole
    table of ``logger_silences``, as its latest time is the season's clock."""
    clock = loggers.groupBy("year").agg(F.max("last").alias("_now"))
    still = F.when(_too_long(F.col("last"), F.col("_now"), hours), F.array(F.struct(
        F.col("last").alias("since"), F.lit(None).cast("timestamp_ntz").alias("until"))))
    rows = loggers.join(clock, "year").select(*LOGGER_KEYS, F.explode(F.concat("silences", F.coalesce(still, F.slice("silences", 1, 0)))).alias("s"))
    wait = F.make_dt_interval(secs=F.lit(hours * 3600).cast("decimal(18,6)"))
    return rows.select(*LOGGER_KEYS, F.col("s.since").alias("silent_since"), (F.col("s.since") + wait).alias("alert_at"), F.col("s.until").alias("resumed_at"))
