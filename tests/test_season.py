"""Season merge and refresh: contents, reruns and resuming after a stop."""

import os
import tempfile

from pyspark.sql import functions as F

from loggerlab.operators import daily
from loggerlab.plans import season
from loggerlab.sources import tables


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_refresh_summaries_equal_batch_on_merged(spark, root):
    folder = os.path.join(root, "sf0.001")
    rd, inv, lines = (tables.readings(spark, folder), tables.deployments(spark, folder),
                      tables.upload_lines(spark, folder))
    state = tempfile.mkdtemp(prefix="loggerlab-season-", dir="/tmp")
    got = season.season_refresh_job(spark, rd, inv, lines, state, "F")
    merged = season.merge_season_readings_job(spark, rd, lines, os.path.join(state, "check"))
    want = daily.station_summary(daily.daily_stats(merged, "F"))
    assert _same(got, want.select(*got.columns))
    assert _same(season.season_refresh_job(spark, rd, inv, lines, state, "F"), got)


def test_changed_stored_table_is_not_served_from_old_state(spark, root):
    folder = os.path.join(root, "sf0.001")
    lines = tables.upload_lines(spark, folder)
    state = tempfile.mkdtemp(prefix="loggerlab-season-", dir="/tmp")
    rd = tables.readings(spark, folder)
    first = season.merge_season_readings_job(spark, rd, lines, state)
    # The same readings stored again in other files: a changed table.
    copy = os.path.join(tempfile.mkdtemp(prefix="loggerlab-season-", dir="/tmp"), "readings")
    rd.where(F.col("year") != 2019).write.parquet(copy)
    changed = spark.read.parquet(copy)
    second = season.merge_season_readings_job(spark, changed, lines, state)
    assert second.count() == first.count() - rd.where(F.col("year") == 2019).count()
