"""Planted clock errors are found again; hidden days are estimated better than by a station's own mean."""

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from loggerlab.operators import clocks, completion
from loggerlab.sources import tables
from loggerlab.sources.tables import READINGS_SCHEMA


def test_planted_clock_errors(spark):
    """Made-up streams that are warmest at 16:00, with two clocks set wrong."""
    wrong, rows = {3: 5, 6: -2}, []
    for station in range(1, 8):
        for i in range(24 * 6):
            t = dt.datetime(2021, 7, 1) + dt.timedelta(hours=i)
            temp = 15 + t.day + 3 * math.cos((t.hour - wrong.get(station, 0) - 16) * math.pi / 12)
            rows.append((len(rows), 2021, station, t, t.date(), temp, None, 43 + station / 50, -89.0, f"L{station}"))
    rows += [(len(rows) + i, 2021, 9, dt.datetime(2021, 7, 1 + i, 12), None, float(i), None, None, None, None) for i in range(5)]
    rows += [(len(rows) + i, 2021, 10, dt.datetime(2021, 7, 1, i), None, 8.0, None, 70.0, 20.0, None) for i in range(24)]
    got = {r["station_id"]: r for r in clocks.clock_offsets(spark.createDataFrame(rows, READINGS_SCHEMA)).collect()}
    for station in range(1, 8):
        assert got[station]["offset_hours"] == pytest.approx(wrong.get(station, 0), abs=0.01)
        assert got[station]["n_neighbours"] == 6
        assert got[station]["peak_hour"] == pytest.approx((16 + wrong.get(station, 0)) % 24, abs=0.01)
    for station in (9, 10):  # one time of day only; no wave at all
        assert tuple(got[station])[3:] == (None, 0, None)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_hidden_days(spark, root, folder):
    means = completion.summer_means(tables.readings(spark, os.path.join(root, folder))).checkpoint()
    r = completion.held_out_error(means).first()
    assert r["n_days"] > 0 and r["error"] < 0.85 * r["error_of_own_mean"]
    out = completion.missing_day_estimates(means).checkpoint()
    seasons = means.select("year", "station_id").distinct().count()
    assert out.count() == 92 * seasons == out.select("year", "station_id", "date").distinct().count()
    assert out.where("measured is not null").count() == means.count()
    assert out.where("measured is not null and estimate is not null").isEmpty()
    assert out.where("measured is null and estimate is null").join(means, "date", "left_semi").isEmpty()


def test_estimates_follow_the_others(spark):
    """Two made-up stations with the same weather, one 4 degrees colder and lacking a day."""
    day = lambda d: dt.date(2021, 6, d)
    rows = [(2021, s, day(d), 10.0 + d - 4 * s) for s in (0, 1) for d in range(1, 21) if (s, d) != (1, 20)]
    means = spark.createDataFrame(rows, "year int, station_id long, date date, mean double")
    (missing,) = completion.missing_day_estimates(means).where(F.col("estimate").isNotNull()).collect()
    assert (missing["station_id"], missing["date"]) == (1, day(20)) and missing["estimate"] == pytest.approx(26, abs=0.3)
