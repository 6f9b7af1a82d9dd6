"""Daily statistics and the deployment summary built from them.

The dashboard answers one station-season at a time; these operators answer
for every (year, station_id) at once. All aggregates are algebraic (count,
min, max, exact decimal sum, first-by-order), so Spark combines them on the
map side before the shuffle and a station with a huge share of the rows
costs no more than its share of the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loggerlab.functions.bands import temp_column
from loggerlab.functions.numbers import exact, mean_half_even, na_text, plain_number_text
from loggerlab.functions.times import noon

DAY_KEYS = ["year", "station_id", "date"]
SEASON_KEYS = ["year", "station_id"]

DAILY_COLUMNS = [
    "year", "station_id", "date", "n", "min_temp", "max_temp", "mean_temp",
    "latitude", "longitude", "date_time",
]
SUMMARY_COLUMNS = [
    "year", "station_id", "location", "date_deployed", "date_retrieved", "n_days",
    "n_readings", "max_temp", "min_temp", "max_daily_avg", "min_daily_avg", "avg_temp",
]


def reading_order() -> Column:
    """Sort key of the readings of a series: time (nulls last), then id."""
    return F.struct(F.col("date_time").isNull(), F.col("date_time"), F.col("reading_id"))


def noon_timestamp(df: DataFrame, date_col: str = "date", out: str = "date_time") -> DataFrame:
    """Place each daily row at 12:00:00 of its date (wall-clock time)."""
    return df.withColumn(out, noon(date_col))


def select_unit(rd: DataFrame, unit: str = "F") -> DataFrame:
    """Readings with ``temp`` set to the stored column of the unit (no conversion)."""
    return rd.withColumn("temp", F.col(temp_column(unit)))


def daily_parts(rd: DataFrame, unit: str = "F", keys=DAY_KEYS) -> DataFrame:
    """Partial daily aggregates: row count, non-null count, extremes and the
    exact decimal sum of the unit's temperature. Every other daily operator
    finishes from these, so one scan and one map-side-combined shuffle serve
    them all."""
    t = F.col(temp_column(unit))
    return rd.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(t).alias("n_temp"),
        F.min(t).alias("t_min"),
        F.max(t).alias("t_max"),
        F.sum(exact(t)).alias("t_sum"),
    )


def _guard(all_present: Column, value: Column, skip_nulls: bool) -> Column:
    return value if skip_nulls else F.when(all_present, value)


def daily_stats(rd: DataFrame, unit: str = "F", skip_nulls: bool = False) -> DataFrame:
    """One row per (year, station_id, date) present in the readings.

    n counts every row. min_temp, max_temp and mean_temp (exact decimal mean,
    half-even to 2 places) are null when any temperature of the day is null,
    unless ``skip_nulls``. latitude and longitude come from the day's first
    reading by time (nulls last), then reading_id; date_time is noon."""
    t = F.col(temp_column(unit))
    agg = rd.groupBy(*DAY_KEYS).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(t).alias("_n_temp"),
        F.min(t).alias("_min"),
        F.max(t).alias("_max"),
        F.sum(exact(t)).alias("_sum"),
        F.min_by(F.struct("latitude", "longitude"), reading_order()).alias("_first"),
    )
    present = F.col("_n_temp") == F.col("n")
    return agg.select(
        *DAY_KEYS,
        "n",
        _guard(present, F.col("_min"), skip_nulls).alias("min_temp"),
        _guard(present, F.col("_max"), skip_nulls).alias("max_temp"),
        _guard(present, mean_half_even(F.col("_sum"), F.col("_n_temp")), skip_nulls).alias(
            "mean_temp"
        ),
        F.col("_first.latitude").alias("latitude"),
        F.col("_first.longitude").alias("longitude"),
        noon("date").alias("date_time"),
    )


def location_text(lat: Column, lon: Column) -> Column:
    """'<lat>, <long>' in plain decimals, NA for a null part."""
    return F.concat(
        na_text(plain_number_text(lat)), F.lit(", "), na_text(plain_number_text(lon))
    )


def station_summary(daily: DataFrame, skip_nulls: bool = False) -> DataFrame:
    """The ten deployment statistics per (year, station_id), from daily rows.

    avg_temp is the unweighted mean of the rounded daily means, not the mean
    of the readings. The five temperatures are rounded half to even to 2
    places and are null when any daily value they use is null."""
    day_order = F.struct(F.col("date").isNull(), F.col("date"))
    agg = daily.groupBy(*SEASON_KEYS).agg(
        F.min_by(F.struct("latitude", "longitude"), day_order).alias("_first"),
        F.min("date").alias("date_deployed"),
        F.max("date").alias("date_retrieved"),
        F.count(F.lit(1)).alias("n_days"),
        F.sum("n").cast("bigint").alias("n_readings"),
        F.max("max_temp").alias("_max"),
        F.min("min_temp").alias("_min"),
        F.max("mean_temp").alias("_max_avg"),
        F.min("mean_temp").alias("_min_avg"),
        F.sum(exact("mean_temp")).alias("_sum_avg"),
        F.count("max_temp").alias("_n_max"),
        F.count("min_temp").alias("_n_min"),
        F.count("mean_temp").alias("_n_mean"),
    )
    days = F.col("n_days")

    def r2(c: str) -> Column:
        return F.bround(exact(c), 2).cast("double")

    return agg.select(
        *SEASON_KEYS,
        location_text(F.col("_first.latitude"), F.col("_first.longitude")).alias("location"),
        "date_deployed",
        "date_retrieved",
        "n_days",
        "n_readings",
        _guard(F.col("_n_max") == days, r2("_max"), skip_nulls).alias("max_temp"),
        _guard(F.col("_n_min") == days, r2("_min"), skip_nulls).alias("min_temp"),
        _guard(F.col("_n_mean") == days, r2("_max_avg"), skip_nulls).alias("max_daily_avg"),
        _guard(F.col("_n_mean") == days, r2("_min_avg"), skip_nulls).alias("min_daily_avg"),
        _guard(
            F.col("_n_mean") == days, mean_half_even(F.col("_sum_avg"), F.col("_n_mean")), skip_nulls
        ).alias("avg_temp"),
    )


SUMMARY_LABELS = [
    ("location", "Location"),
    ("date_deployed", "Date Deployed"),
    ("date_retrieved", "Date Retrieved"),
    ("n_days", "Number of Days"),
    ("n_readings", "Number of Readings"),
    ("max_temp", "Max Temperature"),
    ("min_temp", "Min Temperature"),
    ("max_daily_avg", "Max Daily Average"),
    ("min_daily_avg", "Min Daily Average"),
    ("avg_temp", "Average Temperature"),
]
TEMPERATURE_FIELDS = {"max_temp", "min_temp", "max_daily_avg", "min_daily_avg", "avg_temp"}


def summary_long(summary: DataFrame, unit: str = "F") -> DataFrame:
    """The summary as displayed: ten (position, name, value) text rows per
    station-season; temperatures read like '18 °C', a null one 'NA °C'."""
    temp_column(unit)
    sign = f" °{unit}"
    items = []
    for i, (field, label) in enumerate(SUMMARY_LABELS, start=1):
        c = F.col(field)
        if field in TEMPERATURE_FIELDS:
            value = F.concat(na_text(plain_number_text(c)), F.lit(sign))
        else:
            value = c.cast("string")
        items.append(
            F.struct(F.lit(i).alias("position"), F.lit(label).alias("name"), value.alias("value"))
        )
    return summary.select(*SEASON_KEYS, F.explode(F.array(*items)).alias("_kv")).select(
        *SEASON_KEYS, "_kv.position", "_kv.name", "_kv.value"
    )


def chart_series(rd: DataFrame, unit: str = "F") -> DataFrame:
    """The data behind the chart: one 'Hourly Temperature' row per reading
    and 'Daily Min', 'Daily Max' and 'Mean Daily Temp.' rows at noon."""
    hourly = rd.select(
        "year",
        "station_id",
        F.lit("Hourly Temperature").alias("series"),
        "date_time",
        F.col(temp_column(unit)).alias("value"),
    )
    daily = noon_timestamp(guarded_daily(rd, unit))
    stats = F.array(
        F.struct(F.lit("Daily Min").alias("series"), F.col("min_temp").alias("value")),
        F.struct(F.lit("Daily Max").alias("series"), F.col("max_temp").alias("value")),
        F.struct(F.lit("Mean Daily Temp.").alias("series"), F.col("mean_temp").alias("value")),
    )
    long = daily.select("year", "station_id", "date_time", F.explode(stats).alias("_s")).select(
        "year", "station_id", F.col("_s.series").alias("series"), "date_time",
        F.col("_s.value").alias("value"),
    )
    return hourly.unionByName(long)


def monthly_stats(rd: DataFrame, unit: str = "F") -> DataFrame:
    """Per (year, station_id, month of date): rows, null temperatures, distinct
    dates and min / max / exact mean over the non-null temperatures.

    Built on the daily partial aggregates, so distinct dates need no
    separate distinct count."""
    parts = daily_parts(rd, unit)
    agg = parts.groupBy("year", "station_id", F.month("date").alias("month")).agg(
        F.sum("n").cast("bigint").alias("n"),
        F.sum(F.col("n") - F.col("n_temp")).cast("bigint").alias("n_null"),
        F.count("date").alias("n_days"),
        F.min("t_min").alias("min_temp"),
        F.max("t_max").alias("max_temp"),
        F.sum("t_sum").alias("_sum"),
        F.sum("n_temp").alias("_n_temp"),
    )
    return agg.select(
        "year", "station_id", F.col("month").cast("int").alias("month"), "n", "n_null", "n_days",
        "min_temp", "max_temp", mean_half_even(F.col("_sum"), F.col("_n_temp")).alias("mean_temp"),
    )


def guarded_daily(rd: DataFrame, unit: str = "F") -> DataFrame:
    """Daily min, max and mean per (year, station_id, date), each null when
    any temperature of the day is null (no first-reading position)."""
    parts = daily_parts(rd, unit)
    present = F.col("n_temp") == F.col("n")
    return parts.select(
        *DAY_KEYS,
        "n",
        F.when(present, F.col("t_min")).alias("min_temp"),
        F.when(present, F.col("t_max")).alias("max_temp"),
        F.when(present, mean_half_even(F.col("t_sum"), F.col("n_temp"))).alias("mean_temp"),
    )


def county_daily_stats(rd: DataFrame, inv: DataFrame, unit: str = "F") -> DataFrame:
    """Per (county, date): station-seasons reporting, those with a valid
    daily mean, the unweighted mean of the valid daily means and the largest
    daily maximum. A station-season's county is the smallest non-null county
    of its inventory rows; readings without one fall under a null county."""
    d = guarded_daily(rd, unit)
    county = inv.groupBy("year", "station_id").agg(F.min("county").alias("county"))
    j = d.join(county, SEASON_KEYS, "left")
    agg = j.groupBy("county", "date").agg(
        F.count(F.lit(1)).alias("n_stations"),
        F.count("mean_temp").alias("n_valid"),
        F.sum(exact("mean_temp")).alias("_sum"),
        F.max("max_temp").alias("max_max"),
    )
    return agg.select(
        "county", "date", "n_stations", "n_valid",
        F.when(F.col("n_valid") > 0, F.col("_sum").cast("double") / F.col("n_valid")).alias("avg_mean"),
        "max_max",
    )


def seven_day_max_average(rd: DataFrame, unit: str = "F") -> DataFrame:
    """Per daily row: the mean of the daily maxima of the seven calendar
    dates ending on it (null unless all seven have a non-null maximum) and
    how many of those dates have a daily row. The window holds one
    station-season's days."""
    d = guarded_daily(rd, unit).select(*DAY_KEYS, F.col("max_temp").alias("daily_max"))
    day_no = F.datediff(F.col("date"), F.lit("1970-01-01").cast("date"))
    w = (
        Window.partitionBy(*SEASON_KEYS).orderBy(day_no).rangeBetween(-6, 0)
    )
    return d.select(
        *DAY_KEYS, "daily_max",
        F.count(F.lit(1)).over(w).cast("int").alias("n_days7"),
        F.when(F.count("daily_max").over(w) == 7,
               F.sum(exact("daily_max")).over(w).cast("double") / 7).alias("avg7"),
    )


def deployment_calendar(rd: DataFrame) -> DataFrame:
    """Every calendar date from each station-season's first to last reading
    date, with its readings, valid readings and whether it has data."""
    counts = rd.groupBy(*DAY_KEYS).agg(
        F.count(F.lit(1)).alias("n_readings"), F.count("temp_c").alias("n_valid")
    )
    span = counts.groupBy(*SEASON_KEYS).agg(F.min("date").alias("_lo"), F.max("date").alias("_hi"))
    days = span.where(F.col("_lo").isNotNull()).select(
        *SEASON_KEYS, F.explode(F.sequence("_lo", "_hi")).alias("date")
    )
    j = days.join(counts.where(F.col("date").isNotNull()), DAY_KEYS, "left")
    n = F.coalesce(F.col("n_readings"), F.lit(0)).cast("bigint")
    return j.select(
        *DAY_KEYS, n.alias("n_readings"),
        F.coalesce(F.col("n_valid"), F.lit(0)).cast("bigint").alias("n_valid"),
        (n > 0).alias("has_data"),
    )


# Rank accuracy of the quantile sketches: relative error 1/ACCURACY of the
# count, well inside 1 % and exact for small groups.
SKETCH_ACCURACY = 10_000


def approx_daily_median(rd: DataFrame, unit: str = "F") -> DataFrame:
    """Approximate median of the non-null temperatures per station-day from
    a mergeable quantile sketch (bounded state even for a huge day)."""
    t = F.col(temp_column(unit))
    agg = rd.where(t.isNotNull()).groupBy(*DAY_KEYS).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(t, 0.5, SKETCH_ACCURACY).alias("median"),
    )
    return agg.select(*DAY_KEYS, "n", F.col("median").cast("double").alias("median"))


def approx_temp_quantiles(rd: DataFrame, unit: str = "F") -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles per station-season."""
    t = F.col(temp_column(unit))
    agg = rd.where(t.isNotNull()).groupBy(*SEASON_KEYS).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(t, [0.1, 0.5, 0.9], SKETCH_ACCURACY).alias("_q"),
    )
    return agg.select(
        *SEASON_KEYS, "n",
        F.col("_q")[0].cast("double").alias("p10"),
        F.col("_q")[1].cast("double").alias("p50"),
        F.col("_q")[2].cast("double").alias("p90"),
    )


# HyperLogLog sketch size (log2 of buckets): about 0.8 % standard error;
# small counts are held exactly in the sketch's list mode.
HLL_LG_K = 14


def approx_distinct_stations(rd: DataFrame) -> DataFrame:
    """Approximate distinct stations and loggers per season from HLL
    sketches, and the exact reading count."""
    agg = rd.groupBy("year").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("station_id", HLL_LG_K)).alias("n_stations"),
        F.hll_sketch_estimate(F.hll_sketch_agg("logger_sn", HLL_LG_K)).alias("n_loggers"),
        F.count(F.lit(1)).alias("n_readings"),
    )
    return agg.select(
        "year", F.col("n_stations").cast("bigint"),
        F.coalesce(F.col("n_loggers"), F.lit(0)).cast("bigint").alias("n_loggers"), "n_readings",
    )
