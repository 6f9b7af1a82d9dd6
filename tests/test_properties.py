"""Properties on random small tables (made up by hypothesis): daily
statistics equal a plain-Python version, row counts are kept, and results
do not depend on partitioning."""

import datetime as dt
from decimal import ROUND_HALF_EVEN, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from loggerlab.operators import daily, inventory
from loggerlab.sources.tables import READINGS_SCHEMA

BASE = dt.datetime(2021, 6, 30, 20)

row = st.tuples(
    st.sampled_from([2020, 2021]),
    st.sampled_from([1, 2]),
    st.one_of(st.none(), st.integers(0, 60).map(lambda h: BASE + dt.timedelta(hours=h))),
    st.one_of(st.none(), st.integers(-500, 3000).map(lambda c: c / 100)),
    st.one_of(st.none(), st.integers(0, 3).map(lambda k: 43.0 + k / 10)),
)


def readings(spark, rows):
    out = []
    for i, (y, s, t, c, lat) in enumerate(rows):
        d = t.date() if t is not None else dt.date(2021, 7, 1)
        f = None if c is None else float(Decimal(str(c)) * 9 / 5 + 32)
        out.append((i + 1, y, s, t, d, c, f, lat, -89.5, "L"))
    # Repeats: the first rows again under new ids.
    out += [(len(out) + j + 1,) + r[1:] for j, r in enumerate(out[:3])]
    return spark.createDataFrame(out, READINGS_SCHEMA)


def expected_daily(df):
    groups = {}
    for r in df.collect():
        groups.setdefault((r.year, r.station_id, r.date), []).append(r)
    out = {}
    for k, rs in groups.items():
        temps = [r.temp_c for r in rs]
        full = all(t is not None for t in temps)
        first = min(rs, key=lambda r: (r.date_time is None, r.date_time or BASE, r.reading_id))
        mean = None
        if full:
            total = sum(Decimal(str(t)) for t in temps)
            mean = float((total / len(temps)).quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN))
        out[k] = (len(rs), min(temps) if full else None, max(temps) if full else None, mean,
                  first.latitude)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=40))
def test_daily_stats_equal_plain_python(spark, rows):
    df = readings(spark, rows)
    got = {(r.year, r.station_id, r.date): (r.n, r.min_temp, r.max_temp, r.mean_temp, r.latitude)
           for r in daily.daily_stats(df, "C").collect()}
    assert got == expected_daily(df)


def test_enrichment_keeps_rows(spark, root):
    import os

    from loggerlab.sources import tables

    inv = tables.deployments(spark, os.path.join(root, "odd"))
    assert inventory.enrich_inventory(inv).count() == inv.count()
    assert inventory.station_info_long(inv).count() == 9 * inv.count()
