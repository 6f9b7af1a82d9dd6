"""One parameter at a time, odd uploads, and chains of linked nodes."""

import datetime as dt

from pyspark.sql import functions as F

from loggerlab.operators.graph import connected_components
from loggerlab.plans import catalog, season
from loggerlab.sources.tables import UPLOAD_LINES_SCHEMA

HEADER = "Temp_C,Year,StationID,DateTime,Date,Temp_F,Latitude,Longitude"
GOOD = "12.5,2023,7,2023-06-01T13:00:00Z,2023-06-01,54.5,43.1,-89.2"
AT = dt.datetime(2023, 9, 1)


def lines_of(spark, files):
    """Upload lines from (upload_id, file_name, [line]) of made-up files."""
    rows = [{"upload_id": u, "uploaded_at": AT + dt.timedelta(hours=u), "file_name": f, "line_no": i + 1, "line": line}
            for u, f, lines in files for i, line in enumerate(lines)]
    names = spark.createDataFrame([], UPLOAD_LINES_SCHEMA).columns
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], UPLOAD_LINES_SCHEMA)


def test_long_chain_is_one_component(spark):
    n = 1000
    order = [i * 377 % n for i in range(n)]
    edges = spark.createDataFrame(list(zip(order, order[1:])), "src long, dst long")
    nodes = spark.range(n + 1)
    found = {r["id"]: r["component"] for r in connected_components(nodes, edges).collect()}
    assert found == {**dict.fromkeys(range(n), 0), n: n}


def test_merge_follows_every_upload(spark, root, tmp_path):
    rd = spark.read.parquet(f"{root}/sf0.001/readings.parquet").limit(5)
    inv = spark.read.parquet(f"{root}/sf0.001/deployments.parquet")
    name, old, new = ("Year,StationID,StationName,Latitude,Longitude", "2023,7,Old name,43.1,-89.2", "2023,7,New name,43.1,-89.2")
    first = [(1, "thermistor-data-a.csv", [HEADER, GOOD]), (2, "therm-inventory-a.csv", [name, old])]
    state = str(tmp_path / "state")
    merged = season.merge_season_readings_job(spark, rd, lines_of(spark, first), state)
    assert merged.count() == 6
    stored = str(tmp_path / "stored")
    merged.write.parquet(stored)
    season.merge_season_inventory_job(spark, inv, lines_of(spark, first), state)
    # The inventory alone is uploaded again, then the data file with nothing but its header.
    again = lines_of(spark, [*first, (3, "therm-inventory-a.csv", [name, new]), (4, "thermistor-data-a.csv", [HEADER])])
    names = season.merge_season_inventory_job(spark, inv, again, state).where("year = 2023").select("station_name").collect()
    assert [r[0] for r in names] == ["New name"]
    assert season.merge_season_readings_job(spark, spark.read.parquet(stored), again, state).count() == 5


def test_one_parameter_of_two(spark, root):
    folder = f"{root}/sf0.001"
    rd = spark.read.parquet(f"{folder}/readings.parquet")
    year = rd.agg(F.min("year")).first()[0]
    assert {r[0] for r in catalog.station_series(spark, folder, year=year).select("year").distinct().collect()} == {year}
    cut = rd.agg(F.percentile_approx("reading_id", 0.5)).first()[0]
    at = rd.where(F.col("reading_id") == cut).first()["date_time"]
    if at is not None:
        assert catalog.series_between(spark, folder, start=at).count() == rd.where(F.col("date_time") >= F.lit(str(at)).cast("timestamp_ntz")).count()
    assert not catalog.station_markers(spark, folder).where("is_selected").count()
