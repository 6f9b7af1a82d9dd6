"""Exposure model output, regimes, station groups, and plan shape."""

import math
import os

import pytest
from pyspark.sql import functions as F
from loggerlab.operators import daily, sites
from loggerlab.sources import tables


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_plan_stays_in_the_jvm_and_prunes(spark, root):
    rd = tables.readings(spark, os.path.join(root, "sf0.001"))
    d = daily.station_summary(daily.daily_stats(rd, "C")).where(
        (F.col("year") == 2021) & (F.col("station_id") == 9990017))
    plan = _plan(d)
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "PushedFilters: [IsNotNull(year), IsNotNull(station_id), EqualTo(year,2021)" in plan
    assert "temp_f" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_station_links_use_equi_joins(spark, root):
    inv = tables.deployments(spark, os.path.join(root, "sf0.001"))
    plan = _plan(sites.links(sites.station_positions(inv), 1.0))
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


BATCH_JOBS = [
    "build_station_summaries", "summary_long", "chart_series", "monthly_stats", "county_daily_stats",
    "seven_day_max_average", "deployment_calendar", "approx_daily_median", "approx_temp_quantiles",
    "approx_distinct_stations", "years_active", "stations_for_year", "station_lookup",
    "carry_over_stations", "stations_with_data", "station_bounds", "year_counts", "inventory_counts",
    "latest_year", "station_options", "random_station", "inventory_page", "stringify_inventory",
    "filter_inventory", "search_inventory", "station_titles", "station_markers", "station_info_long",
    "download_manifest", "inventory_duplicates", "name_variants", "station_series", "series_between",
    "c_to_f", "f_to_c", "band_readings", "band_hours", "unit_band_disagreement",
    "unit_mismatch_readings", "thermal_class", "thermal_class_counts", "thermal_class_changes",
    "exceedance_days", "summer_trends", "repeated_readings", "orphan_readings", "reading_gaps", "deployment_coverage",
    "late_readings", "location_drift", "label_consensus",
]


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plans_have_no_cartesian_products_or_row_udfs(spark, root, name):
    from loggerlab.plans import catalog

    df = getattr(catalog, name)(spark, os.path.join(root, "sf0.001"))
    plan = _plan(df)
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan
    if name != "name_variants":
        assert "ArrowEvalPython" not in plan


def test_station_groups_in_a_crowded_area(spark):
    import random

    from loggerlab.sources.tables import DEPLOYMENTS_SCHEMA

    # Made-up stations: a few hundred within a few kilometres, some on one spot.
    rnd = random.Random(3)
    rows = []
    for i in range(300):
        lat = 44.0 + rnd.uniform(-0.03, 0.03) * (0.1 if i % 5 == 0 else 1)
        lon = -89.0 + rnd.uniform(-0.04, 0.04)
        rows.append((2021, 1000 + i, f"S{i}", round(lat, 6), round(lon, 6), None, None, None))
    rows += [(2021, 2000 + i, "Same spot", 44.01, -89.01, None, None, None) for i in range(20)]
    inv = spark.createDataFrame(rows, DEPLOYMENTS_SCHEMA)
    pos = [(r[1], r[3], r[4]) for r in rows]
    for radius in (0.3, 1.0):
        got = {r.station_id: (r.group_id, r.group_size)
               for r in sites.colocated_station_groups(inv, radius).collect()}
        parent = {p[0]: p[0] for p in pos}

        def find(x):
            while parent[x] != x:
                x = parent[x]
            return x

        for i, (a, alat, alon) in enumerate(pos):
            for b, blat, blon in pos[i + 1:]:
                p1, p2 = math.radians(alat), math.radians(blat)
                h = (math.sin((p2 - p1) / 2) ** 2
                     + math.cos(p1) * math.cos(p2) * math.sin(math.radians(blon - alon) / 2) ** 2)
                if 2 * 6371 * math.asin(min(1.0, math.sqrt(h))) <= radius:
                    ra, rb = find(a), find(b)
                    if ra != rb:
                        parent[max(ra, rb)] = min(ra, rb)
        comps = {}
        for s, _, _ in pos:
            comps.setdefault(find(s), []).append(s)
        assert got == {s: (min(c), len(c)) for c in comps.values() for s in c}
