"""Repeated stretches against a plain comparison of all pairs of readings."""

import datetime as dt
import os
import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from loggerlab.operators.stretches import landmarks, repeated_stretches
from loggerlab.sources import tables
from loggerlab.sources.tables import READINGS_SCHEMA


def plain(rows, min_readings, min_values):
    """All longest matches, found from every pair of readings of two stations."""
    once = {}
    for r in sorted(rows):
        if r[3] is not None and r[5] is not None:
            once.setdefault(r[1:], r)
    series = defaultdict(list)
    for r in once.values():
        series[r[1], r[2], r[9]].append((r[3], r[0], r[5]))
    series = {k: sorted(v) for k, v in series.items()}
    out = []
    for ka, a in series.items():
        for kb, b in series.items():
            if ka[1] >= kb[1]:
                continue

            def alike(i, j, x, y):
                return 0 <= i < len(a) and 0 <= j < len(b) and a[i][2] == b[j][2] and b[j][0] - a[i][0] == b[y][0] - a[x][0]

            for i in range(len(a)):
                for j in range(len(b)):
                    if a[i][2] != b[j][2] or alike(i - 1, j - 1, i, j):
                        continue
                    n = 1
                    while alike(i + n, j + n, i, j):
                        n += 1
                    if n >= min_readings and len({x[2] for x in a[i:i + n]}) >= min_values:
                        out.append((a[i][1], b[j][1], ka[1], kb[1], (b[j][0] - a[i][0]).total_seconds() / 3600, n))
    return sorted(out)


def made_up(seed):
    """Invented series with few values, some copied to other stations, some shifted."""
    rng, rows = random.Random(seed), []
    start = dt.datetime(2021, 6, 1)
    source = [(start + dt.timedelta(hours=i + (i > 30)), float(rng.choice([0, 0, 1, 2, 3]))) for i in range(60)]
    for station in range(1, 6):
        for logger in ("a", None):
            part = source[rng.randrange(20):rng.randrange(35, 60)]
            shift = dt.timedelta(hours=rng.choice([0, 0, 24, 5]))
            series = [(t + shift, v if rng.random() > 0.04 else v + 1) for t, v in part]
            series += [(start + dt.timedelta(days=30, hours=i), 0.0) for i in range(20)]
            for t, v in series + rng.choices(series, k=2):
                rows.append((len(rows), 2021, station, t, t.date(), v, v, None, None, logger))
    return rows + [(len(rows), 2021, 1, None, None, 1.0, 1.0, None, None, "a")]


def test_equal_to_comparing_all_pairs(spark):
    for seed in (1, 2, 3):
        rows = made_up(seed)
        rd = spark.createDataFrame(rows, READINGS_SCHEMA).repartition(3)
        for least in ((6, 3), (1, 1), (12, 2)):
            want = plain(rows, *least)
            assert want and sorted(map(tuple, repeated_stretches(rd, *least).collect())) == want


def test_planted_copy_in_stored_readings(spark, root):
    rd = tables.readings(spark, os.path.join(root, "sf0.001"))
    before = {tuple(r) for r in repeated_stretches(rd).collect()}
    key = rd.where("temp_c is not null and date_time is not null").groupBy("year", "station_id", "logger_sn").agg(
        F.count("*").alias("n"), F.countDistinct("temp_c").alias("v")).where("logger_sn is not null and v > 20").orderBy(F.desc("n")).first()
    copied = rd.where((F.col("year") == key["year"]) & (F.col("station_id") == key["station_id"]) & (F.col("logger_sn") == key["logger_sn"])).withColumns({
        "reading_id": F.col("reading_id") + 10**9, "station_id": F.lit(1).cast("long"), "date_time": F.expr("date_time + interval 3 hours"), "date": F.expr("cast(date_time + interval 3 hours as date)")})
    found = {tuple(r) for r in repeated_stretches(rd.unionByName(copied)).collect()} - before
    assert {(r[2], r[3], r[4]) for r in found if r[3] == key["station_id"]} == {(1, key["station_id"], -3.0)}


def test_landmarks_are_few_and_shared_by_equal_stretches():
    """Invented series: one is a part of the other, some hours later."""
    rng = np.random.default_rng(5)
    temps, at = np.round(rng.normal(size=5000).cumsum(), 2), np.arange(5000) * 3600
    whole, part = (np.concatenate(landmarks(t, x, 48, 10)) for t, x in ((temps, at), (temps[1000:1048], at[:48])))
    assert len(part) == 2 and np.isin(part, whole).all()
    assert len(np.unique(whole)) < len(temps) / 8
