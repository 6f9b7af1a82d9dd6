"""End-of-season jobs: merge the season's uploads into the stored tables
and rebuild what the dashboard serves.

Every step is a resumable stage (see ``loggerlab.plans.files.stage``)
under a state folder named for the job's inputs: a rerun after a stop
reuses the finished steps and redoes the rest, and nothing is written
twice. The merge is keyed by source file: stored rows that came from a file
being loaded again are replaced by that file's latest upload. Only the
seasons the uploads touch are rewritten; every other season is served from
the stored table as it is, so a refresh writes one season, not the history.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loggerlab.operators import daily, inventory
from loggerlab.plans import files
from loggerlab.sources import csv_io, uploads
from loggerlab.sources.tables import DEPLOYMENT_COLUMNS, READINGS_COLUMNS

MERGED_COLUMNS = READINGS_COLUMNS + ["source_file"]


def merge_inventory(inv: DataFrame, lines: DataFrame) -> DataFrame:
    """Stored inventory rows of seasons that no upload covers, plus every
    parsed upload row (without county, logger or notes)."""
    parsed = uploads.load_inventory_uploads(lines)
    seasons = parsed.select("year").distinct()
    kept = inv.join(seasons, "year", "left_anti").select(*DEPLOYMENT_COLUMNS)
    new = parsed.select(
        "year", "station_id", "station_name", "latitude", "longitude",
        F.lit(None).cast("string").alias("county"),
        F.lit(None).cast("string").alias("logger_sn"),
        F.lit(None).cast("string").alias("notes"),
    )
    return kept.unionByName(new)


def staged_uploads(rd: DataFrame, lines: DataFrame) -> DataFrame:
    """Parsed rows of the latest upload of each data file, with new
    reading_id values above every stored id (unique: the id encodes the
    task and the row within it) and their source file."""
    loaded = uploads.load_reading_uploads(lines)
    top = rd.select(F.max("reading_id")).scalar()
    return loaded.select(
        (F.coalesce(top, F.lit(0)) + 1 + F.monotonically_increasing_id()).alias("reading_id"),
        "year", "station_id", "date_time", "date", "temp_c", "temp_f", "latitude", "longitude",
        "logger_sn", F.col("file_name").alias("source_file"), "upload_id",
    )


def _with_source(rd: DataFrame) -> DataFrame:
    return rd if "source_file" in rd.columns else rd.withColumn("source_file", F.lit(None).cast("string"))


def uploaded_files(lines: DataFrame) -> DataFrame:
    """(_f): the data files that were uploaded, whether any line of them parses or not."""
    return lines.where(F.col("file_name").contains(uploads.DATA_FILE_MARK)).select(F.col("file_name").alias("_f")).distinct()


def merged_readings(rd: DataFrame, staged: DataFrame, replaced: DataFrame) -> DataFrame:
    """Stored rows (minus rows from the ``replaced`` files) and the staged rows."""
    stored = _with_source(rd)
    kept = stored.join(replaced, stored["source_file"] == replaced["_f"], "left_anti")
    return kept.select(*MERGED_COLUMNS).unionByName(staged.select(*MERGED_COLUMNS))


def touched_years(rd: DataFrame, staged: DataFrame, replaced: DataFrame) -> list:
    """Seasons whose rows change: those of the loaded rows, and those of
    stored rows that came from a file being loaded again."""
    years = staged.select("year")
    if "source_file" in rd.columns:
        years = years.unionByName(rd.join(replaced, rd["source_file"] == replaced["_f"], "left_semi").select("year"))
    return sorted({r[0] for r in years.distinct().collect()}, key=lambda y: (y is None, y))


def _in_years(years: list):
    known = [y for y in years if y is not None]
    cond = F.col("year").isin(*known) if known else F.lit(False)
    return cond | F.col("year").isNull() if None in years else cond


def _latest_ids(lines: DataFrame) -> str:
    """A digest of the latest uploads of all files, data and inventory, as part
    of a state name. Only the digest comes to the driver."""
    latest = uploads.latest_uploads(lines, uploads.DATA_FILE_MARK).unionByName(
        uploads.latest_uploads(lines, uploads.INVENTORY_FILE_MARK))
    wide = "decimal(38,0)"
    return "-".join(map(str, latest.agg(
        F.count("upload_id"), F.sum(F.xxhash64("upload_id").cast(wide)),
        F.sum(F.xxhash64(F.lit("second"), "upload_id").cast(wide))).first()))


def merge_season_readings_job(spark: SparkSession, rd: DataFrame, lines: DataFrame,
                              state: str, uploads_key: str | None = None) -> DataFrame:
    """Stage the uploads, record them, then write the merged readings
    partitioned by year. Returns the merged table."""
    key = files.signature(uploads_key or _latest_ids(lines), files.fingerprint(rd))
    root = os.path.join(state, key)
    staged = files.stage(spark, os.path.join(root, "staged"), lambda: staged_uploads(rd, lines))
    files.stage(
        spark, os.path.join(root, "merged_uploads"),
        lambda: staged.groupBy("upload_id", "source_file").agg(F.count(F.lit(1)).alias("n_rows")),
    )
    # Only the touched seasons are rewritten; the others are read from the
    # stored table as they are (a year filter prunes its folders).
    replaced = uploaded_files(lines)
    years = touched_years(rd, staged, replaced)
    inside = _in_years(years)
    rewritten = files.stage(
        spark, os.path.join(root, "readings"),
        lambda: merged_readings(rd.where(inside), staged, replaced),
        write=lambda df, p: df.write.partitionBy("year").parquet(p),
        # With its schema: a table without rows has no files to take one from.
        read=lambda p: spark.read.schema(merged_readings(rd, staged, replaced).schema).parquet(p),
    ).select(*MERGED_COLUMNS)
    untouched = _with_source(rd).where(~F.coalesce(inside, F.lit(False)))
    return untouched.select(*MERGED_COLUMNS).unionByName(rewritten)


def merge_season_inventory_job(spark: SparkSession, inv: DataFrame, lines: DataFrame,
                               state: str, uploads_key: str | None = None) -> DataFrame:
    key = files.signature(uploads_key or _latest_ids(lines), files.fingerprint(inv), "inventory")
    return files.stage(
        spark, os.path.join(state, key, "inventory"), lambda: merge_inventory(inv, lines)
    ).select(*DEPLOYMENT_COLUMNS)


def season_refresh_job(spark: SparkSession, rd: DataFrame, inv: DataFrame, lines: DataFrame,
                       state: str, unit: str = "F") -> DataFrame:
    """Quarantine bad lines, merge readings and inventory, rebuild the
    enriched inventory, daily statistics and summaries, and rewrite the CSV
    archives of the seasons the uploads touch. Returns the summaries."""
    ids = _latest_ids(lines)
    root = os.path.join(state, files.signature(ids, unit, files.fingerprint(rd), files.fingerprint(inv)))
    files.stage(spark, os.path.join(root, "quarantine"), lambda: uploads.quarantine_upload_lines(lines))
    merged = merge_season_readings_job(spark, rd, lines, os.path.join(root, "merge"), ids)
    merged_inv = merge_season_inventory_job(spark, inv, lines, os.path.join(root, "merge"), ids)
    files.stage(spark, os.path.join(root, "enriched_inventory"),
                lambda: inventory.enrich_inventory(merged_inv))
    day = files.stage(
        spark, os.path.join(root, "daily"),
        lambda: daily.daily_stats(merged, unit),
        write=lambda df, p: df.write.partitionBy("year").parquet(p),
    )
    summaries = files.stage(
        spark, os.path.join(root, "summaries"), lambda: daily.station_summary(day))
    seasons = merged.where(F.col("source_file").isNotNull()).select("year").distinct()
    files.stage(
        spark, os.path.join(root, "archives"),
        lambda: merged.join(seasons, "year", "left_semi").select(*READINGS_COLUMNS),
        write=lambda df, p: csv_io.export_year_archive(df, p),
        read=lambda p: csv_io.read_readings_export(spark, p),
    )
    return summaries.select(*daily.SUMMARY_COLUMNS)
