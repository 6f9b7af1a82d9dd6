"""Complete summers: daily means that a station lacks, estimated from the others.

A day's weather is what all stations of a season share. It is found by taking
turns: the mean of each date over the stations' deviations, then each station's
mean deviation from the dates, so that a date does not seem warm because warm
stations happened to report. A station then follows the weather by a slope of its
own, held near one where it has few days. All steps add up one row per
station-day; only dates and stations are joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loggerlab.functions.numbers import mean_half_even
from loggerlab.operators.daily import SEASON_KEYS, daily_parts

#: Turns between dates and stations, and the weight of a slope of one (in squared degrees).
TURNS = 3
STEADINESS = 20.0


def summer_means(rd: DataFrame, unit: str = "F") -> DataFrame:
    """(year, station_id, date, mean): daily means from June 1 to August 31."""
    days = daily_parts(rd, unit).where((F.col("n_temp") > 0) & (F.year("date") == F.col("year")) & F.month("date").between(6, 8))
    return days.select(*SEASON_KEYS, "date", mean_half_even(F.col("t_sum"), F.col("n_temp")).alias("mean"))


def _weather(means: DataFrame) -> DataFrame:
    """(date, weather): the level of each date over all stations."""
    dates = means.groupBy("date").agg(F.avg("mean").alias("weather"))
    for _ in range(TURNS):
        stations = means.join(dates, "date").groupBy(*SEASON_KEYS).agg(F.avg(F.col("mean") - F.col("weather")).alias("own"))
        dates = means.join(stations, SEASON_KEYS).groupBy("date").agg(F.avg(F.col("mean") - F.col("own")).alias("weather"))
    return dates


def estimates(means: DataFrame) -> DataFrame:
    """(year, station_id, date, estimate) for every date with weather of every
    station-season in ``means``, also where it has a mean itself."""
    dates = _weather(means)
    x, y, n = F.col("weather"), F.col("mean"), F.count(F.lit(1))
    follows = means.join(dates, "date").groupBy(*SEASON_KEYS).agg(
        F.avg(x).alias("at"), F.avg(y).alias("level"), ((F.sum(x * y) - F.sum(x) * F.sum(y) / n + STEADINESS) /
                                                       (F.sum(x * x) - F.sum(x) * F.sum(x) / n + STEADINESS)).alias("slope"))
    return follows.join(dates.withColumn("year", F.year("date")), "year").select(
        *SEASON_KEYS, "date", (F.col("level") + F.col("slope") * (F.col("weather") - F.col("at"))).alias("estimate"))


def missing_day_estimates(means: DataFrame) -> DataFrame:
    """Every summer date of every station-season in ``means`` (from
    ``summer_means``), with its daily mean or else an estimate. Dates on which no
    station has one stay empty."""
    bound = lambda month, day: F.make_date("year", F.lit(month), F.lit(day))
    calendar = means.select(*SEASON_KEYS).distinct().select(*SEASON_KEYS, F.explode(F.sequence(bound(6, 1), bound(8, 31))).alias("date"))
    keys = [*SEASON_KEYS, "date"]
    return calendar.join(means, keys, "left").join(estimates(means), keys, "left").select(
        *keys, F.col("mean").alias("measured"), F.when(F.col("mean").isNull(), F.col("estimate")).alias("estimate"))


def held_out_error(means: DataFrame) -> DataFrame:
    """One row (error, error_of_own_mean, n_days): the mean absolute error when the
    days from July 16 on are hidden at stations with even ids and estimated from
    all other days, and that of guessing each station's mean instead."""
    hidden = (F.col("station_id") % 2 == 0) & (F.date_format("date", "MMdd") >= "0716")
    shown = means.where(~hidden)
    own = shown.groupBy(*SEASON_KEYS).agg(F.avg("mean").alias("own"))
    compared = means.where(hidden).join(own, SEASON_KEYS).join(estimates(shown), [*SEASON_KEYS, "date"])
    return compared.agg(F.avg(F.abs(F.col("mean") - F.col("estimate"))).alias("error"),
                        F.avg(F.abs(F.col("mean") - F.col("own"))).alias("error_of_own_mean"), F.count(F.lit(1)).alias("n_days"))
