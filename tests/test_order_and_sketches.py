"""Positions in time order and the approximate aggregates."""

import math
import os

import pytest
from pyspark.sql import functions as F

from loggerlab.operators import daily, inventory
from loggerlab.sources import tables


@pytest.fixture(scope="module")
def rd(spark, root):
    return tables.readings(spark, os.path.join(root, "odd"))


def test_station_options_positions(spark, root):
    inv = tables.deployments(spark, os.path.join(root, "odd"))
    year = inv.agg(F.max("year")).first()[0]
    rows = inventory.station_options(inv, year).orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    ids = [r.station_id for r in rows]
    assert ids == sorted(ids, key=lambda x: (x is None, x))


def test_random_station_is_repeatable_and_reachable(spark, root):
    inv = tables.deployments(spark, os.path.join(root, "sf0.01"))
    year = inv.agg(F.max("year")).first()[0]
    pool = {r[0] for r in inv.where(F.col("year") == year).select("station_id").collect()}
    picks = [inventory.random_station(inv, None, s).first() for s in range(30)]
    assert all(p.year == year and p.station_id in pool for p in picks)
    assert inventory.random_station(inv, None, 5).first() == picks[5]
    assert len({p.station_id for p in picks}) > 1
    assert inventory.random_station(inv, 1900, 0).count() == 0


def _rank_ok(values, got, q):
    vals = sorted(values)
    n = len(vals)
    target = math.ceil(q * n)
    lo, hi = target - 0.01 * n, target + 0.01 * n
    ranks = [i + 1 for i, v in enumerate(vals) if v == got]
    return any(lo <= r <= hi for r in ranks) and (n >= 100 or vals[target - 1] == got)


def test_quantiles_within_rank_error(rd):
    pdf = rd.select("year", "station_id", "temp_f").where("temp_f is not null").toPandas()
    got = daily.approx_temp_quantiles(rd, "F").toPandas()
    groups = {k: g.temp_f.tolist() for k, g in pdf.groupby(["year", "station_id"])}
    assert len(got) == len(groups)
    for r in got.itertuples():
        vals = groups[(r.year, r.station_id)]
        assert r.n == len(vals)
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert _rank_ok(vals, v, q)


def test_daily_median_within_rank_error(rd):
    pdf = rd.select("year", "station_id", F.coalesce(F.col("date").cast("string"), F.lit("-")).alias("d"),
                    "temp_c").where("temp_c is not null").toPandas()
    got = daily.approx_daily_median(rd, "C").withColumn(
        "d", F.coalesce(F.col("date").cast("string"), F.lit("-"))).toPandas()
    groups = {k: g.temp_c.tolist() for k, g in pdf.groupby(["year", "station_id", "d"])}
    assert len(got) == len(groups)
    for r in got.itertuples():
        assert r.n == len(groups[(r.year, r.station_id, r.d)])
        assert _rank_ok(groups[(r.year, r.station_id, r.d)], r.median, 0.5)


def test_distinct_counts_close(rd):
    pdf = rd.toPandas()
    got = {r.year: r for r in daily.approx_distinct_stations(rd).collect()}
    for year, g in pdf.groupby("year"):
        r = got[year]
        for est, exact in ((r.n_stations, g.station_id.nunique()), (r.n_loggers, g.logger_sn.dropna().nunique())):
            assert (est == exact) if exact < 100 else abs(est - exact) <= 0.05 * exact
        assert r.n_readings == len(g)


def test_inventory_page_past_the_end(spark, root):
    inv = tables.deployments(spark, os.path.join(root, "odd"))
    assert inventory.inventory_page(inv, "station_id", 10_000, 5).count() == 0
    with pytest.raises(ValueError):
        inventory.inventory_page(inv, "station_id", 0, 7)


def test_daily_counts_sum_to_rows(rd):
    assert daily.daily_stats(rd).agg(F.sum("n")).first()[0] == rd.count()
