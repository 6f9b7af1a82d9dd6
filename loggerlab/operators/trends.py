"""How streams warm over the years, and when they run far warmer than usual."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loggerlab.functions.numbers import mean_half_even
from loggerlab.operators.daily import daily_parts


def warming_rates(rd: DataFrame, unit: str = "F") -> DataFrame:
    """Per station, and for all stations together (station_id null): degrees a
    year by which the daily means rise, with a level of its own for each calendar
    day of each station.

    That is least squares with many constants, solved from sums: within a
    calendar day the constant drops out when years and means are taken less
    their own mean. A station's days and the network's stations only add up, so
    nothing larger than one row per station and calendar day leaves a task."""
    parts = daily_parts(rd, unit)
    known = F.col("date").isNotNull() & (F.col("n_temp") > 0)
    # Counted from 2000, the sums keep their precision; a constant changes no slope.
    days = parts.select(
        "station_id", "year", F.when(known, F.month("date") * 100 + F.dayofmonth("date")).alias("calendar_day"),
        F.when(known, F.col("year") - 2000).cast("double").alias("x"),
        F.when(known, F.col("t_sum").cast("double") / F.col("n_temp")).alias("y"))
    x, y, n = F.col("x"), F.col("y"), F.count("x")
    alike = days.groupBy("station_id", "calendar_day").agg(
        F.when(F.min("x") < F.max("x"), n).otherwise(0).alias("n"),
        (F.sum(x * y) - F.sum(x) * F.sum(y) / n).alias("xy"), (F.sum(x * x) - F.sum(x) * F.sum(x) / n).alias("xx"),
        F.min("year").alias("first_year"), F.max("year").alias("last_year"))
    compared = lambda c: F.sum(F.when(F.col("n") > 0, F.col(c)))
    return alike.rollup("station_id").agg(
        (compared("xy") / compared("xx")).alias("rate"), F.sum("n").cast("long").alias("n_days"),
        F.min("first_year").alias("first_year"), F.max("last_year").alias("last_year"))


def heatwaves(rd: DataFrame, unit: str = "F", days_around: int = 5, least_days: int = 5) -> DataFrame:
    """Spells of at least ``least_days`` consecutive dates on which a station is
    warmer than it usually is then.

    Usual are its daily means of other years at most ``days_around`` calendar days
    away, across New Year too; a date is hot if it is above the smallest of these
    that nine tenths do not exceed. Each daily mean is compared with some dozen of a
    station's others, never with all."""
    parts = daily_parts(rd, unit).where((F.col("n_temp") > 0) & F.col("date").isNotNull())
    # February 29 has a place of its own on the ring of 366 days.
    place = F.dayofyear(F.make_date(F.lit(2020), F.month("date"), F.dayofmonth("date")))
    days = parts.select("year", "station_id", "date", place.alias("place"), mean_half_even(F.col("t_sum"), F.col("n_temp")).alias("mean"))
    near = F.transform(F.sequence(F.lit(-days_around), F.lit(days_around)), lambda d: F.pmod(F.col("place") - 1 + d, F.lit(366)) + 1)
    others = days.select("station_id", F.col("year").alias("_year"), F.col("mean").alias("_mean"), F.explode(near).alias("place"))
    keys = ["year", "station_id", "date"]
    usual = days.join(others, ["station_id", "place"]).where("year != _year").groupBy(*keys, "mean").agg(
        F.expr("percentile_disc(0.9) within group (order by _mean)").alias("limit"))
    hot = usual.where("mean > limit")
    # Date less rank is the same all along a run of dates.
    run = F.date_sub("date", F.row_number().over(Window.partitionBy("year", "station_id").orderBy("date")))
    return hot.withColumn("_run", run).groupBy("year", "station_id", "_run").agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.count(F.lit(1)).alias("n_days"),
        F.max(F.col("mean") - F.col("limit")).alias("max_excess")).where(F.col("n_days") >= least_days).drop("_run")
