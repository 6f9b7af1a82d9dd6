"""The stored tables of a data folder.

A data folder holds one Parquet table per name (``<folder>/<name>.parquet``,
a file or a directory of part files). Reads are lazy: Spark prunes columns
and pushes filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

READINGS_COLUMNS = [
    "reading_id", "year", "station_id", "date_time", "date",
    "temp_c", "temp_f", "latitude", "longitude", "logger_sn",
]
DEPLOYMENT_COLUMNS = [
    "year", "station_id", "station_name", "latitude", "longitude",
    "county", "logger_sn", "notes",
]

READINGS_SCHEMA = (
    "reading_id bigint, year int, station_id bigint, date_time timestamp_ntz, date date, "
    "temp_c double, temp_f double, latitude double, longitude double, logger_sn string"
)
DEPLOYMENTS_SCHEMA = (
    "year int, station_id bigint, station_name string, latitude double, longitude double, "
    "county string, logger_sn string, notes string"
)
UPLOAD_LINES_SCHEMA = (
    "upload_id bigint, file_name string, uploaded_at timestamp_ntz, line_no int, line string"
)
EXPOSURE_LABELS_SCHEMA = (
    "reading_id bigint, exposed boolean, reviewer string, reviewed_at timestamp_ntz"
)


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "readings")


def deployments(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "deployments")


def upload_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "upload_lines")


def exposure_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "exposure_labels")
