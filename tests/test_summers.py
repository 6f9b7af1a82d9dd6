"""Nearest summers equal those of a plain comparison of all pairs."""

import datetime as dt
import random

import numpy as np
import pytest

from loggerlab.operators import summers
from loggerlab.sources.tables import READINGS_SCHEMA


def plain_distance(a, b):
    """Time warping of two lists of (day, mean), cell by cell."""
    best = {}
    for i, (da, x) in enumerate(a):
        for j, (db, y) in enumerate(b):
            before = [0.0] if i == j == 0 else [best[p] for p in ((i - 1, j), (i, j - 1), (i - 1, j - 1)) if p in best]
            if before and abs(da - db) <= 7:
                best[i, j] = abs(x - y) + min(before)
    return best.get((len(a) - 1, len(b) - 1))


def made_up(seed, n):
    """Invented summers, some of them copies some days later, with missing days and late starts."""
    rng, out = random.Random(seed), {}
    for s in range(n):
        level, shift, first = rng.choice([10, 14, 20]) + rng.random(), rng.randrange(-4, 5), rng.choice([0, 0, 3, 30])
        out[2020 + s % 3, s // 3] = [(d, float(round(level + 4 * np.sin((d + shift) / 9), 2))) for d in range(first, 92) if rng.random() > 0.1]
    out[2020, 99] = out[2020, 0]
    return out


@pytest.mark.parametrize("block", [512, 6])
def test_same_neighbours_as_comparing_all(spark, block):
    curves = made_up(block, 33)
    rows = []
    for (year, station), days in curves.items():
        for d, mean in days:
            date = dt.date(year, 6, 1) + dt.timedelta(days=d)
            rows += [(len(rows) + i, year, station, None, date, mean + delta, None, None, None, None) for i, delta in enumerate((-1, 1, None)) if delta]
    rows += [(10**6, 2020, 50, None, dt.date(2020, 5, 31), 1.0, None, None, None, None), (10**6 + 1, 2020, 51, None, dt.date(2021, 7, 1), 1.0, None, None, None, None)]
    got = {(r["year"], r["station_id"], r["rank"]): (r["other_year"], r["other_station_id"], pytest.approx(r["distance"], abs=1e-6))
           for r in summers.similar_summers(spark.createDataFrame(rows, READINGS_SCHEMA), "C", 3, block).collect()}
    want = {}
    for me, days in curves.items():
        others = [(round(d, 6), *o) for o, x in curves.items() if o != me and (d := plain_distance(days, x)) is not None]
        want |= {(*me, i + 1): (year, station, d) for i, (d, year, station) in enumerate(sorted(others)[:3])}
    assert got == want


def test_bounds_hold():
    rng = np.random.default_rng(2)
    temps = rng.normal(size=(summers.DAYS, 40)).cumsum(axis=0)
    temps[rng.random(temps.shape) < 0.1] = np.nan
    low, high = summers.ranges_near(temps)
    for i in range(40):
        assert (summers.least_distances(temps[:, i], low, high) <= summers.warped_distances(temps[:, i], temps) + 1e-9).all()


def test_two_blocks_are_compared_in_few_passes(monkeypatch):
    """Invented curves: whatever the number of seasons, many pairs go through one pass, once for both sides."""
    rng, passes = np.random.default_rng(3), []
    temps = rng.normal(size=(summers.DAYS, 120)).cumsum(axis=0)
    temps[rng.random(temps.shape) < 0.1] = np.nan
    seasons, reach = np.stack([np.full(120, 2020), np.arange(120)], axis=1), np.full(120, np.inf)
    plain = summers.warped_distances
    monkeypatch.setattr(summers, "warped_distances", lambda a, b: passes.append(b.shape[1]) or plain(a, b))
    found = summers.nearest_across((seasons[:60], temps[:, :60], reach[:60]), (seasons[60:], temps[:, 60:], reach[60:]), 3).to_pylist()
    assert sum(passes) <= 60 * 60 and len(passes) <= 60 * 60 / summers.AT_ONCE + 1
    for i in range(120):
        others = range(60, 120) if i < 60 else range(60)
        want = sorted((round(float(d), 6), j) for j, d in zip(others, plain(temps[:, i], temps[:, list(others)])) if np.isfinite(d))[:3]
        assert sorted((round(r["distance"], 6), r["other_station_id"]) for r in found if r["station_id"] == i) == want
