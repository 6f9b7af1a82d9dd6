"""Level shifts against a plain search, and silences while readings stream in."""

import datetime as dt
import itertools
import os
import shutil
from collections import defaultdict
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from loggerlab.operators import shifts
from loggerlab.sources import tables


def cost(x, starts, penalty):
    cuts = [*starts, len(x)]
    return sum(((x[a:b] - x[a:b].mean()) ** 2).sum() + penalty for a, b in zip(cuts, cuts[1:]))


def test_splits_are_the_best_of_all():
    rng = np.random.default_rng(4)
    for penalty in (0.5, 3):
        for _ in range(30):
            x = rng.normal(size=9) + 3 * (np.arange(9) >= rng.integers(9))
            every = ((0, *rest) for n in range(9) for rest in itertools.combinations(range(1, 9), n))
            assert cost(x, shifts.level_splits(x, penalty), penalty) == pytest.approx(min(cost(x, s, penalty) for s in every))


def plain_shifts(rows, penalty):
    means = defaultdict(list)
    for year, station, logger, date, temp in rows:
        if date is not None and temp is not None:
            means[year, station, logger, date].append(temp)
    series = defaultdict(dict)
    for (year, station, logger, date), temps in means.items():
        series[year, station, logger][date] = sum(temps) / len(temps)
    steps = defaultdict(list)
    for (year, *_), days in series.items():
        for date, mean in days.items():
            if date - dt.timedelta(1) in days:
                steps[year, date].append(mean - days[date - dt.timedelta(1)])
    out = {}
    for key, days in series.items():
        dates = sorted(days)
        x = np.array([days[d] - sum(median(s) for (y, when), s in steps.items() if y == key[0] and when <= d) for d in dates])
        starts = [*shifts.level_splits(x, penalty), len(x)]
        for before, a, b in zip(starts, starts[1:], starts[2:]):
            out[*key, dates[a]] = (b - a, pytest.approx(x[a:b].mean() - x[before:a].mean()))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_shifts_equal_plain_version(spark, root, folder):
    rd = tables.readings(spark, os.path.join(root, folder))
    if folder == "odd":
        rd = rd.where("station_id % 3 = 0")
    rows = [tuple(r) for r in rd.select("year", "station_id", "logger_sn", "date", "temp_c").collect()]
    got = {tuple(r)[:4]: tuple(r)[4:] for r in shifts.level_shifts(rd, 20).collect()}
    want = plain_shifts(rows, 20)
    assert want and got == want


def test_planted_shift_alone_is_found(spark):
    start = dt.date(2021, 6, 1)
    weather = [15 + 5 * np.sin(i / 6) for i in range(60)]
    rows = [(2021, s, start + dt.timedelta(i), float(w + s + 4 * (s == 3 and i >= 40))) for s in range(7) for i, w in enumerate(weather)]
    rd = spark.createDataFrame(rows, "year int, station_id long, date date, temp_c double").withColumn("logger_sn", F.lit(None).cast("string"))
    (found,) = shifts.level_shifts(rd).collect()
    assert (found["station_id"], found["date"], found["n_days"], round(found["shift"], 3)) == (3, start + dt.timedelta(40), 20, 4.0)
