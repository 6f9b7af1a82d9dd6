"""Loggers whose clock was set wrong, by the hour at which their water is warmest."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loggerlab.functions.geo import EARTH_RADIUS_KM, haversine_km
from loggerlab.functions.times import MICROS_PER_DAY, epoch_micros
from loggerlab.operators.quality import LOGGER_KEYS

#: A daily wave smaller than this (in °C) has no peak worth comparing.
LEAST_AMPLITUDE = 0.01


def peak_hours(rd: DataFrame) -> DataFrame:
    """(logger, latitude, longitude, peak_hour): when the 24-hour sine wave peaks that
    fits a logger's temperatures best, each day having a level of its own.

    The levels drop out when the sums of a day are taken less its mean, so one row
    per logger-day is enough. No peak if the times of day do not fix the wave."""
    known = F.col("date_time").isNotNull() & F.col("temp_c").isNotNull()
    angle = F.pmod(epoch_micros("date_time"), F.lit(MICROS_PER_DAY)) * (2 * math.pi / MICROS_PER_DAY)
    x = rd.select(
        *LOGGER_KEYS, F.to_date("date_time").alias("day"), *(F.when(known, v).alias(n) for n, v in (("c", F.cos(angle)), ("s", F.sin(angle)), ("y", F.col("temp_c")))),
        F.when(F.col("latitude").isNotNull() & F.col("longitude").isNotNull(), F.struct(
            F.col("date_time").isNull().alias("no_time"), "date_time", "reading_id", "latitude", "longitude")).alias("seen"))
    pairs = ("cc", "ss", "cs", "cy", "sy")
    days = x.groupBy(*LOGGER_KEYS, "day").agg(F.min("seen").alias("seen"), *(
        (F.sum(F.col(a) * F.col(b)) - F.sum(a) * F.sum(b) / F.count("y")).alias(a + b) for a, b in pairs))
    sums = days.groupBy(*LOGGER_KEYS).agg(F.min("seen").alias("seen"), *(F.sum(p).alias(p) for p in pairs))
    fixed = F.col("cc") * F.col("ss") - F.col("cs") * F.col("cs")
    unique = fixed > 1e-9 * F.pow(F.col("cc") + F.col("ss"), 2)
    a = (F.col("cy") * F.col("ss") - F.col("sy") * F.col("cs")) / fixed
    b = (F.col("sy") * F.col("cc") - F.col("cy") * F.col("cs")) / fixed
    waves = sums.select(*LOGGER_KEYS, "seen.latitude", "seen.longitude", F.when(unique, a).alias("a"), F.when(unique, b).alias("b"))
    return waves.select(*LOGGER_KEYS, "latitude", "longitude", F.when(
        F.hypot("a", "b") >= LEAST_AMPLITUDE, F.pmod(F.atan2("b", "a") * (12 / math.pi), F.lit(24.0))).alias("peak_hour"))


def _cells(radius_km: float) -> list[Column]:
    """Cubes around points on the sphere, as wide as the radius: points within it lie in touching cubes."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return [F.floor(v * (EARTH_RADIUS_KM / radius_km)) for v in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def clock_offsets(rd: DataFrame, radius_km: float = 100) -> DataFrame:
    """Each logger's peak hour and how many hours later that is than at the loggers
    of other stations nearby in the same season (the median). Positive means a
    fast clock; null without a peak hour or neighbours."""
    loggers = peak_hours(rd)
    placed = loggers.where("latitude is not null and longitude is not null").withColumn("cell", F.array(*_cells(radius_km)))
    around = F.array(*(F.array(*(F.lit(d) for d in (x, y, z))) for x in (-1, 0, 1) for y in (-1, 0, 1) for z in (-1, 0, 1)))
    mine = placed.withColumn("cell", F.explode(F.transform(around, lambda step: F.zip_with("cell", step, lambda a, b: a + b))))
    theirs = placed.where("peak_hour is not null").select(
        F.col("year").alias("_year"), "cell", *(F.col(c).alias(f"_{c}") for c in ("station_id", "latitude", "longitude", "peak_hour")))
    near = mine.join(theirs, (mine["year"] == theirs["_year"]) & (mine["cell"] == theirs["cell"])).where(
        (F.col("station_id") != F.col("_station_id")) & (haversine_km("latitude", "longitude", "_latitude", "_longitude") <= radius_km))
    later = F.col("peak_hour") - F.col("_peak_hour")
    offsets = near.groupBy(F.struct(*LOGGER_KEYS).alias("logger")).agg(
        F.count(F.lit(1)).alias("n"), F.median(later - 24 * F.ceil((later - 12) / 24)).alias("offset_hours"))
    return loggers.withColumn("logger", F.struct(*LOGGER_KEYS)).join(offsets, "logger", "left").select(
        *LOGGER_KEYS, "peak_hour", F.coalesce("n", F.lit(0)).alias("n_neighbours"), "offset_hours")
