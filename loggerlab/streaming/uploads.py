"""Continuous load of uploaded logger files.

Each batch of arriving lines is stored (partitioned by upload, so a batch
reads back only the uploads it touches), the touched uploads are parsed
from all their stored lines, and their parsed and rejected rows are
appended. A small registry records every upload's file name and time. The
current table keeps, for each data file name, only the rows of its latest
upload (greatest uploaded_at, then upload_id), so a re-upload retracts the
earlier rows without rewriting anything."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loggerlab.plans import files
from loggerlab.sources import uploads
from loggerlab.sources.tables import UPLOAD_LINES_SCHEMA
from loggerlab.streaming import changelog

PARSED_SCHEMA = (
    "upload_id bigint, line_no int, file_name string, year int, station_id bigint, "
    "date_time timestamp_ntz, date date, temp_c double, temp_f double, latitude double, "
    "longitude double, logger_sn string"
)
REGISTRY_SCHEMA = "upload_id bigint, file_name string, uploaded_at timestamp_ntz"
QUARANTINE_SCHEMA = (
    "upload_id bigint, line_no int, file_name string, reason string, column string, line string"
)


def run_upload_ingest(spark: SparkSession, source: str, state: str, once: bool = True,
                      max_files: int | None = None) -> StreamingQuery:
    lines_table = os.path.join(state, "lines")
    registry_table = os.path.join(state, "uploads")
    parsed_table = os.path.join(state, "parsed")
    quarantine_table = os.path.join(state, "quarantine")

    def sink(batch: DataFrame, epoch: int) -> None:
        changelog.write_batch(batch, lines_table, epoch, partition_by=("upload_id",))
        changelog.write_batch(
            batch.groupBy("upload_id", "file_name").agg(F.max("uploaded_at").alias("uploaded_at")),
            registry_table, epoch)
        ids = [r[0] for r in batch.select("upload_id").distinct().collect()]
        stored = changelog.finished_rows(spark, lines_table, UPLOAD_LINES_SCHEMA,
                                         where=F.col("upload_id").isin(*ids)).drop(changelog.EPOCH)
        mine = stored.dropDuplicates(["upload_id", "line_no"])
        changelog.write_batch(uploads.load_reading_uploads(mine, latest_only=False), parsed_table, epoch)
        changelog.write_batch(uploads.quarantine_upload_lines(mine, latest_only=False),
                              quarantine_table, epoch)

    reader = spark.readStream.schema(UPLOAD_LINES_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    stream = reader.parquet(files.table_glob(spark, source))
    w = (
        stream.writeStream.option("checkpointLocation", os.path.join(state, "checkpoint"))
        .foreachBatch(sink).queryName("upload_ingest")
    )
    w = w.trigger(availableNow=True) if once else w.trigger(processingTime="1 minute")
    return w.start()


def _latest(spark: SparkSession, state: str) -> DataFrame:
    """upload_id of the latest upload of each data file, from the registry."""
    known = changelog.finished_rows(spark, os.path.join(state, "uploads"), REGISTRY_SCHEMA)
    return uploads.latest_uploads(known, uploads.DATA_FILE_MARK)


def current_uploads(spark: SparkSession, state: str) -> DataFrame:
    """Parsed rows of the latest upload of each data file."""
    parsed = changelog.latest(spark, os.path.join(state, "parsed"), PARSED_SCHEMA,
                              ["upload_id", "line_no"])
    return parsed.join(_latest(spark, state), "upload_id", "left_semi")


def current_quarantine(spark: SparkSession, state: str) -> DataFrame:
    rows = changelog.latest(spark, os.path.join(state, "quarantine"), QUARANTINE_SCHEMA,
                            ["upload_id", "line_no"])
    return rows.join(_latest(spark, state), "upload_id", "left_semi")
