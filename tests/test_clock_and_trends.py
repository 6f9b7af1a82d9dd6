"""Hourly series, sensor glitches and warming rates on rows worked out by hand."""

import pytest
from pyspark.sql import functions as F

from loggerlab.operators import trends
from loggerlab.operators.daily import select_unit

SCHEMA = "reading_id long, year int, station_id long, t string, temp_c double, logger_sn string"


def readings(spark, rows):
    """Rows (station, time, temp_c) or (station, time, temp_c, logger) as a readings table."""
    full = [(i, int(r[1][:4]) if r[1] else 2021, r[0], r[1], r[2], r[3] if len(r) > 3 else "a") for i, r in enumerate(rows)]
    t = F.col("t").cast("timestamp_ntz")
    return spark.createDataFrame(full, SCHEMA).select(
        "reading_id", "year", "station_id", t.alias("date_time"), t.cast("date").alias("date"), "temp_c",
        (F.col("temp_c") * 9 / 5 + 32).alias("temp_f"), F.lit(43.0).alias("latitude"), F.lit(-89.0).alias("longitude"), "logger_sn")


def test_rates_compare_like_dates(spark):
    rd = readings(spark, [
        # July alone warms by 1 degree a year; the warm August of 2020 has no like date.
        (1, "2019-07-01 12:00:00", 10.0), (1, "2020-07-01 12:00:00", 11.0), (1, "2020-08-15 12:00:00", 25.0), (1, "2021-07-01 12:00:00", 12.0),
        (2, "2019-07-01 12:00:00", 10.0), (2, "2020-07-02 12:00:00", 15.0), (2, "2021-07-03 12:00:00", None),
        (3, "2020-07-01 12:00:00", 10.0), (3, "2022-07-01 12:00:00", 16.0),
    ])
    got = {r["station_id"]: (r["rate"] and round(r["rate"], 9), r["n_days"], r["first_year"], r["last_year"]) for r in trends.warming_rates(rd, "C").collect()}
    # The network: both stations' sums of products (2 and 6) over their squares (2 and 2).
    assert got == {1: (1.0, 3, 2019, 2021), 2: (None, 0, 2019, 2021), 3: (3.0, 2, 2020, 2022), None: (2.0, 5, 2019, 2022)}


def test_select_unit(spark):
    rd = readings(spark, [(1, "2021-06-01 00:00:00", 10.0)])
    assert [select_unit(rd, u).first()["temp"] for u in "CF"] == [10.0, 50.0]
    with pytest.raises(ValueError):
        select_unit(rd, "K")
