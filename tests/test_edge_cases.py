"""Small hand-built tables with nulls, ties, repeats and gaps.

All rows here are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loggerlab.functions.text import wrap_words
from loggerlab.operators import daily, inventory, thermal
from loggerlab.sources.tables import DEPLOYMENTS_SCHEMA, READINGS_SCHEMA

T = dt.datetime
D = dt.date


@pytest.fixture(scope="module")
def rd(spark):
    rows = [
        (1, 2021, 9, T(2021, 7, 1, 23), D(2021, 7, 1), 12.0, 53.6, 43.2, -89.5, "A"),
        (2, 2021, 9, T(2021, 7, 1, 0), D(2021, 7, 1), 10.0, 50.0, 43.1, -89.5, "A"),
        (3, 2021, 9, T(2021, 7, 1, 12), D(2021, 7, 1), 11.0, 51.8, 43.3, -89.5, "A"),
        (4, 2021, 9, T(2021, 7, 3, 0), D(2021, 7, 3), 25.0, 77.0, 43.4, -89.5, "A"),
        (5, 2020, 9, T(2020, 5, 1, 0), D(2020, 5, 1), 10.12, 50.216, 43.1, -89.5, "A"),
        (6, 2020, 9, T(2020, 5, 1, 1), D(2020, 5, 1), 10.13, 50.234, 43.1, -89.5, "A"),
        (7, 2020, 10, T(2020, 7, 1, 0), D(2020, 7, 1), None, None, None, None, "B"),
        (8, 2020, 10, T(2020, 7, 1, 1), D(2020, 7, 1), -1.0, 30.2, 44.0, -90.25, "B"),
        (9, 2021, 77, T(2021, 8, 1, 0), D(2021, 8, 1), 22.2, 71.96, 42.75, -91.0, "C"),
        (10, 2021, 77, T(2021, 8, 1, 0), D(2021, 8, 1), 40.0, 104.0, 42.8, -91.0, "C"),
    ]
    return spark.createDataFrame(rows, READINGS_SCHEMA)


@pytest.fixture(scope="module")
def inv(spark):
    rows = [
        (2020, 9, "Mill Creek", 43.1, -89.5, None, None, None),
        (2020, 10, "Trout Run", 44.0, -90.25, None, None, None),
        (2021, 9, "Mill Creek", 43.1, -89.5, None, None, None),
        (2021, 77, 'Twin "A", East', 42.75, -91.0, None, None, None),
        (2021, 77, 'Twin "A", East', 42.75, -91.0, None, None, None),
        (2021, 10012345, "Little Example Creek upstream of County Highway Z near the old mill dam and footbridge",
         45.5, -88.0, None, None, None),
    ]
    return spark.createDataFrame(rows, DEPLOYMENTS_SCHEMA)


def test_daily_stats_celsius(rd):
    got = {(r.year, r.station_id, r.date): r for r in daily.daily_stats(rd, "C").collect()}
    a = got[(2020, 9, D(2020, 5, 1))]
    assert (a.n, a.min_temp, a.max_temp, a.mean_temp, a.latitude) == (2, 10.12, 10.13, 10.12, 43.1)
    b = got[(2020, 10, D(2020, 7, 1))]
    assert (b.n, b.min_temp, b.max_temp, b.mean_temp, b.latitude) == (2, None, None, None, None)
    c = got[(2021, 9, D(2021, 7, 1))]
    assert (c.n, c.min_temp, c.max_temp, c.mean_temp, c.latitude) == (3, 10.0, 12.0, 11.0, 43.1)
    assert c.date_time == T(2021, 7, 1, 12)
    assert (2021, 9, D(2021, 7, 2)) not in got
    e = got[(2021, 77, D(2021, 8, 1))]
    assert (e.n, e.min_temp, e.max_temp, e.mean_temp, e.latitude) == (2, 22.2, 40.0, 31.1, 42.75)


def test_summary_mean_of_daily_means(rd):
    s = {(r.year, r.station_id): r for r in daily.station_summary(daily.daily_stats(rd, "C")).collect()}
    r = s[(2021, 9)]
    assert (r.location, r.n_days, r.n_readings, r.avg_temp) == ("43.1, -89.5", 2, 4, 18.0)
    assert s[(2020, 10)].avg_temp is None
    long = {(x.year, x.station_id, x.position): x.value
            for x in daily.summary_long(daily.station_summary(daily.daily_stats(rd, "C")), "C").collect()}
    assert long[(2021, 9, 10)] == "18 °C"
    assert long[(2020, 10, 10)] == "NA °C"


def test_search_and_filter(inv):
    rows = inventory.search_inventory(inv, "creek MILL").collect()
    assert sorted(r.station_id for r in rows) == ["10012345", "9", "9"]
    assert inventory.filter_inventory(inv, {"station_name": ""}).count() == 6
    assert inventory.stringify_numeric(inv).where("station_id = '9'").first().latitude == "43.1"


def test_carry_over_and_presence(inv, rd):
    got = {r.station_id: (r.to_station_id, r.kept) for r in inventory.carry_over_stations(inv, 2020, 2021).collect()}
    assert got == {9: (9, True), 10: (9, False)}
    missing = inventory.stations_with_data(inv, rd, present=False).collect()
    assert [(r.year, r.station_id) for r in missing] == [(2021, 10012345)]
    both = inventory.stations_with_data(inv, rd, True).count() + len(missing)
    assert both == inv.count()


def test_years_counts_bounds(inv, rd):
    ya = {r.station_id: r.years_active for r in inventory.years_active(inv).collect()}
    assert ya == {9: "2020, 2021", 10: "2020", 77: "2021, 2021", 10012345: "2021"}
    b = inventory.station_bounds(inv).first()
    assert (b.min_lat, b.max_lat, b.min_lng, b.max_lng) == (42.75, 45.5, -91.0, -88.0)
    yc = {r.year: (r.n_stations, r.n_observations) for r in inventory.year_counts(inv, rd).collect()}
    assert yc == {2020: (2, 4), 2021: (4, 6)}
    c = inventory.inventory_counts(inv).first()
    assert (c.n_loggers, c.n_stations, c.n_years) == (6, 4, 2)


def test_thermal_class_edges(rd):
    got = {(r.year, r.station_id): r["class"] for r in thermal.thermal_class(rd, "F").collect()}
    assert got[(2021, 9)] == "coolwater"
    assert got[(2021, 77)] == "warmwater"
    assert got[(2020, 9)] is None
    assert got[(2020, 10)] is None


def test_titles_cut_to_width(inv):
    rows = {r.station_id: r.title for r in inventory.station_titles(inv, 40).collect()}
    assert len(rows[10012345]) == 40 and rows[10012345].endswith("...")
    assert rows[9] == "Station 9: Mill Creek"


def test_markers_wrap_like_greedy_fill(inv):
    import textwrap

    rows = inventory.station_markers(inv, 2021, 9).collect()
    for r in rows:
        name = [x for x in inv.collect() if x.station_id == r.station_id][0].station_name
        assert r.name_wrapped == "\n".join(textwrap.wrap(name.strip(), 40, break_long_words=False))
        assert r.is_selected == (r.station_id == 9)


def test_time_differences_ignore_the_session_time_zone(spark):
    from loggerlab.functions.times import epoch_micros, micros_between

    # Made-up times around a daylight-saving change in Chicago.
    df = spark.createDataFrame([(T(2021, 3, 14, 1, 30), T(2021, 3, 14, 3, 30, 0, 250))],
                               "a timestamp_ntz, b timestamp_ntz")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
        r = df.select(micros_between("a", "b").alias("d"), epoch_micros("a").alias("e")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert r.d == 2 * 3_600_000_000 + 250
    assert r.e == int((T(2021, 3, 14, 1, 30) - T(1970, 1, 1)).total_seconds()) * 1_000_000


def test_wrapped_lines_have_no_outer_spaces(spark):
    name = "x" * 38 + "  next " + "y" * 50
    row = spark.createDataFrame([(name,)], "n string").select(wrap_words(F.col("n"), 40)).first()
    assert row[0].split("\n") == ["x" * 38, "next", "y" * 50]


def test_deep_pages_are_numbered_across_tasks(spark, monkeypatch):
    rows = [(i, i * 7919 % 101, None if i % 9 == 0 else f"s{i % 50}") for i in range(400)]
    inv = spark.createDataFrame(rows, "year int, station_id long, station_name string").repartition(5)
    near = [inventory.inventory_page(inv, "station_name", page, 25).orderBy("position").collect() for page in (0, 7, 15, 16)]
    monkeypatch.setattr(inventory, "NEAR_ROWS", 0)
    deep = [inventory.inventory_page(inv, "station_name", page, 25).orderBy("position").collect() for page in (0, 7, 15, 16)]
    assert near == deep and [len(p) for p in deep] == [25, 25, 25, 0]
