"""Thermal classes and heat exceedance per station-season."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loggerlab.functions.bands import CLASS_LIMITS, check_unit, temp_column, thermal_class_of
from loggerlab.functions.numbers import exact
from loggerlab.operators.daily import guarded_daily, seven_day_max_average

SUMMER = (6, 7, 8)


def thermal_class(rd: DataFrame, unit: str = "F", months=SUMMER) -> DataFrame:
    """coldwater / coolwater / warmwater per (year, station_id) from the
    largest summer temperature; null without summer readings or when any
    summer temperature is null."""
    t = F.col(temp_column(unit))
    summer = F.month("date").isin(*months)
    agg = rd.groupBy("year", "station_id").agg(
        F.count(F.when(summer, F.lit(1))).alias("_n"),
        F.count(F.when(summer, t)).alias("_n_t"),
        F.max(F.when(summer, t)).alias("_max"),
    )
    smax = F.when((F.col("_n") > 0) & (F.col("_n") == F.col("_n_t")), F.col("_max"))
    return agg.select("year", "station_id", smax.alias("summer_max")).withColumn(
        "class", thermal_class_of("summer_max", unit)
    )


def thermal_class_counts(rd: DataFrame, unit: str = "F") -> DataFrame:
    """Per (year, class): station-seasons and their share of the year."""
    counts = thermal_class(rd, unit).groupBy("year", "class").agg(
        F.count(F.lit(1)).alias("n_stations")
    )
    totals = counts.groupBy("year").agg(F.sum("n_stations").alias("_total"))
    return counts.join(totals, "year").select(
        "year", "class", "n_stations", (F.col("n_stations") / F.col("_total")).alias("share")
    )


def thermal_class_changes(rd: DataFrame, unit: str = "F") -> DataFrame:
    """Each station-season beside the station's previous monitored season.

    The window holds one station's seasons, a handful of rows."""
    cls = thermal_class(rd, unit)
    w = Window.partitionBy("station_id").orderBy("year")
    prev = (
        cls.withColumn("prev_year", F.lag("year").over(w))
        .withColumn("prev_class", F.lag("class").over(w))
        .withColumn("prev_summer_max", F.lag("summer_max").over(w))
    )
    return prev.where(F.col("prev_year").isNotNull()).select(
        "station_id", "year", "class", "summer_max", "prev_year", "prev_class", "prev_summer_max",
        (~F.col("class").eqNullSafe(F.col("prev_class"))).alias("changed"),
    )


def exceedance_days(rd: DataFrame, unit: str = "F", threshold: float | None = None) -> DataFrame:
    """Days with a daily maximum above the threshold (default 72 °F or
    22.2 °C), the longest run of consecutive such dates, and days whose
    maximum is unknown (not over; they break runs)."""
    limit = CLASS_LIMITS[check_unit(unit)][0] if threshold is None else threshold
    d = guarded_daily(rd, unit)
    over = F.coalesce(F.col("max_temp") > F.lit(limit), F.lit(False))
    per_season = d.groupBy("year", "station_id").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.count(F.when(over, F.lit(1))).alias("days_over"),
        F.count(F.when(F.col("max_temp").isNull(), F.lit(1))).alias("days_unknown"),
    )
    # Runs of consecutive dates: date minus its rank among the over-days is
    # constant along a run. One station-season's days fit in one window.
    hot = d.where(over & F.col("date").isNotNull()).select("year", "station_id", "date")
    w = Window.partitionBy("year", "station_id").orderBy("date")
    runs = (
        hot.withColumn("_island", F.date_sub(F.col("date"), F.row_number().over(w)))
        .groupBy("year", "station_id", "_island").agg(F.count(F.lit(1)).alias("_len"))
        .groupBy("year", "station_id").agg(F.max("_len").alias("longest_run"))
    )
    return per_season.join(runs, ["year", "station_id"], "left").select(
        "year", "station_id", "n_days", "days_over",
        F.coalesce(F.col("longest_run"), F.lit(0)).cast("bigint").alias("longest_run"),
        "days_unknown",
    )



def summer_trends(rd: DataFrame, unit: str = "F", months=SUMMER) -> DataFrame:
    """Per station-season: summer days with a valid daily mean, the mean of
    those daily means, the maximum seven-day average of daily maxima
    (MWMT, the usual fish thermal-stress metric) over windows ending in
    summer, and the change of both from the station's previous season with
    readings. Windows and lags run over daily rows or seasons only."""
    g = guarded_daily(rd, unit)
    summer = F.month("date").isin(*months)
    means = g.where(summer & F.col("mean_temp").isNotNull()).groupBy("year", "station_id").agg(
        F.count(F.lit(1)).alias("n_summer_days"),
        (F.sum(exact("mean_temp")).cast("double") / F.count(F.lit(1))).alias("summer_mean"))
    weekly = seven_day_max_average(rd, unit).where(summer).groupBy("year", "station_id").agg(
        F.max("avg7").alias("mwmt"))
    seasons = rd.select("year", "station_id").distinct()
    j = seasons.join(means, ["year", "station_id"], "left").join(weekly, ["year", "station_id"], "left")
    w = Window.partitionBy("station_id").orderBy("year")
    return j.select(
        "station_id", "year",
        F.coalesce(F.col("n_summer_days"), F.lit(0)).cast("bigint").alias("n_summer_days"),
        "summer_mean", "mwmt",
        F.lag("year").over(w).alias("prev_year"),
        (F.col("summer_mean") - F.lag("summer_mean").over(w)).alias("summer_mean_change"),
        (F.col("mwmt") - F.lag("mwmt").over(w)).alias("mwmt_change"),
    )
