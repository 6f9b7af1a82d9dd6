"""Named jobs over a data folder.

Each function takes a SparkSession and the folder holding the stored tables
(``readings``, ``deployments``, ``upload_lines``, ``exposure_labels``) and
returns the job's result as a DataFrame. Parameters that a user picks in the
dashboard have defaults; where the dashboard derives a default from the data
(the latest season, a station of it), so do these jobs, with one small
aggregate.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loggerlab.operators import (clock, clocks, completion, daily, inventory, labels, quality, regimes, series, shifts, sites,
                                 stretches, summers, thermal, trends)
from loggerlab.plans import archive, files, season
from loggerlab.plans.exposure import ExposureRun
from loggerlab.plans.output import written
from loggerlab.session import job_dir, run_dir
from loggerlab.sources import csv_io, tables, uploads
from loggerlab.streaming import exposure as stream_exposure
from loggerlab.streaming import readings as stream_readings
from loggerlab.streaming import silence as stream_silence
from loggerlab.streaming import uploads as stream_uploads

# Part of every state folder name; changes when the layout of state changes.
STATE_VERSION = "4"
STATE_NAMESPACE_KEY = "spark.loggerlab.stateNamespace"


# ---------------------------------------------------------------- defaults
def default_year(spark: SparkSession, folder: str) -> int | None:
    """The latest season of the inventory (the dashboard's opening season)."""
    return tables.deployments(spark, folder).agg(F.max("year")).first()[0]


def default_station(spark: SparkSession, folder: str, year: int | None) -> int | None:
    """The first (smallest) station of a season's inventory."""
    inv = tables.deployments(spark, folder)
    return inv.where(F.col("year") == year).agg(F.min("station_id")).first()[0]


def busiest_station_season(spark: SparkSession, folder: str, year: int | None = None) -> tuple[int, int | None]:
    """(year, station_id) with the most readings in a season (default: the
    latest one): the heaviest single series, used as the default series."""
    rd = tables.readings(spark, folder)
    if year is None:
        year = rd.agg(F.max("year")).first()[0]
    row = (
        rd.where(F.col("year") == year).groupBy("station_id").count()
        .orderBy(F.col("count").desc(), F.col("station_id")).first()
    )
    return year, row and row["station_id"]


# ------------------------------------------------------------ daily tables
def build_daily_stats(spark: SparkSession, folder: str, unit: str = "F") -> DataFrame:
    """Daily statistics of every station and season, written as a table
    partitioned by year and sorted by station and date within files."""
    out = daily.daily_stats(tables.readings(spark, folder), unit)
    return written(out, "daily_stats", partition_by=("year",), sort_by=("station_id", "date"))


def build_station_summaries(spark: SparkSession, folder: str, unit: str = "F") -> DataFrame:
    """Deployment summary of every station and season, from the daily rows."""
    out = daily.station_summary(daily.daily_stats(tables.readings(spark, folder), unit))
    return written(out, "station_summaries", partition_by=("year",), sort_by=("station_id",))


def summary_long(spark: SparkSession, folder: str, unit: str = "F") -> DataFrame:
    """The summary as ten labelled text rows per station-season, temperatures with their unit."""
    summ = daily.station_summary(daily.daily_stats(tables.readings(spark, folder), unit))
    return daily.summary_long(summ, unit)


def chart_series(spark: SparkSession, folder: str, unit: str = "F") -> DataFrame:
    """Chart data: hourly readings plus daily min, max and mean at noon, as one long table."""
    return daily.chart_series(tables.readings(spark, folder), unit)


def monthly_stats(spark: SparkSession, folder: str, unit: str = "F") -> DataFrame:
    """Monthly temperature statistics per station-season over the non-null readings."""
    return daily.monthly_stats(tables.readings(spark, folder), unit)


def county_daily_stats(spark: SparkSession, folder: str, unit: str = "F") -> DataFrame:
    """Per county and date: stations reporting and the mean of their daily means."""
    return daily.county_daily_stats(
        tables.readings(spark, folder), tables.deployments(spark, folder), unit)


def seven_day_max_average(spark: SparkSession, folder: str, unit: str = "F") -> DataFrame:
    """Seven-day average of the daily maximum per station-season and day."""
    return daily.seven_day_max_average(tables.readings(spark, folder), unit)


def deployment_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Every calendar date of each station-season, with and without data."""
    return daily.deployment_calendar(tables.readings(spark, folder))


def approx_daily_median(spark: SparkSession, folder: str, unit: str = "F") -> DataFrame:
    """Approximate median temperature per station-day from quantile sketches."""
    return daily.approx_daily_median(tables.readings(spark, folder), unit)


def approx_temp_quantiles(spark: SparkSession, folder: str, unit: str = "F") -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles per station-season."""
    return daily.approx_temp_quantiles(tables.readings(spark, folder), unit)


def approx_distinct_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct stations and loggers per season, exact reading count."""
    return daily.approx_distinct_stations(tables.readings(spark, folder))


# --------------------------------------------------------------- inventory
def build_enriched_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """The start-up inventory with each station's active years, written."""
    out = inventory.enrich_inventory(tables.deployments(spark, folder))
    return written(out, "enriched_inventory", partition_by=("year",), sort_by=("station_id",))


def years_active(spark: SparkSession, folder: str) -> DataFrame:
    """Each station's active years, sorted with repeats, joined by ', '."""
    return inventory.years_active(tables.deployments(spark, folder))


def stations_for_year(spark: SparkSession, folder: str, year: int | None = None) -> DataFrame:
    """The enriched inventory of a season (default: the latest)."""
    y = default_year(spark, folder) if year is None else year
    return inventory.stations_for_year(tables.deployments(spark, folder), y)


def station_lookup(spark: SparkSession, folder: str, year: int | None = None,
                   station_id: int | None = None) -> DataFrame:
    """The enriched inventory rows of one station-season (default: the latest season's first station)."""
    y = default_year(spark, folder) if year is None else year
    s = default_station(spark, folder, y) if station_id is None else station_id
    return inventory.station_lookup(tables.deployments(spark, folder), y, s)


def carry_over_stations(spark: SparkSession, folder: str, from_year: int | None = None,
                        to_year: int | None = None) -> DataFrame:
    """Default: from the second-latest season to the latest one."""
    inv = tables.deployments(spark, folder)
    if to_year is None:
        to_year = default_year(spark, folder)
    if from_year is None:
        from_year = inv.where(F.col("year") < to_year).agg(F.max("year")).first()[0]
    return inventory.carry_over_stations(inv, from_year, to_year)


def stations_with_data(spark: SparkSession, folder: str, present: bool = True) -> DataFrame:
    """Inventory rows that have readings (or, with present=False, none)."""
    return inventory.stations_with_data(
        tables.deployments(spark, folder), tables.readings(spark, folder), present)


def station_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """The map extent of the inventory; a null anywhere nulls that column's bounds."""
    return inventory.station_bounds(tables.deployments(spark, folder))


def year_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per season: inventory rows and readings, as the download captions state."""
    return inventory.year_counts(tables.deployments(spark, folder), tables.readings(spark, folder))


def inventory_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Loggers, distinct stations and distinct seasons of the inventory."""
    return inventory.inventory_counts(tables.deployments(spark, folder))


def latest_year(spark: SparkSession, folder: str) -> DataFrame:
    """The most recent season of the inventory."""
    return inventory.latest_year(tables.deployments(spark, folder))


def station_options(spark: SparkSession, folder: str, year: int | None = None) -> DataFrame:
    """The station picker of a season: labels positioned by station id."""
    y = default_year(spark, folder) if year is None else year
    return inventory.station_options(tables.deployments(spark, folder), y)


def random_station(spark: SparkSession, folder: str, year: int | None = None,
                   seed: int = 0) -> DataFrame:
    """A seeded random station of a season (default: the latest)."""
    return inventory.random_station(tables.deployments(spark, folder), year, seed)


def inventory_page(spark: SparkSession, folder: str, order_by: str = "station_name",
                   page: int = 0, size: int = 5) -> DataFrame:
    """One sorted page of the inventory list (default: the first 5 rows by name)."""
    return inventory.inventory_page(tables.deployments(spark, folder), order_by, page, size)


def stringify_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """The inventory with every number as display text."""
    return inventory.stringify_numeric(tables.deployments(spark, folder))


def filter_inventory(spark: SparkSession, folder: str, filters=None) -> DataFrame:
    """Per-column case-insensitive text filters over the inventory text."""
    f = {"station_name": "creek", "county": "county"} if filters is None else filters
    return inventory.filter_inventory(tables.deployments(spark, folder), f)


def search_inventory(spark: SparkSession, folder: str, text: str = "creek 44") -> DataFrame:
    """Free-text search: every term must occur in some column of the row."""
    return inventory.search_inventory(tables.deployments(spark, folder), text)


def station_titles(spark: SparkSession, folder: str, width: int = 80) -> DataFrame:
    """Chart titles: picker labels cut to a width with '...'."""
    return inventory.station_titles(tables.deployments(spark, folder), width)


def station_markers(spark: SparkSession, folder: str, year: int | None = None,
                    selected: int | None = None) -> DataFrame:
    """The map's points of a season with wrapped and shortened names."""
    y = default_year(spark, folder) if year is None else year
    return inventory.station_markers(tables.deployments(spark, folder), y, selected)


def station_info_long(spark: SparkSession, folder: str) -> DataFrame:
    """Each enriched inventory row as nine name/value text rows."""
    return inventory.station_info_long(tables.deployments(spark, folder))


def download_manifest(spark: SparkSession, folder: str, prefix: str = "wav") -> DataFrame:
    """Every download offered, with file name and caption."""
    return inventory.download_manifest(
        tables.deployments(spark, folder), tables.readings(spark, folder), prefix)


def inventory_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Station-seasons listed more than once: exact repeats or conflicts."""
    return inventory.inventory_duplicates(tables.deployments(spark, folder))


def name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Stations whose name is spelled differently across rows."""
    return inventory.name_variants(tables.deployments(spark, folder))


# ------------------------------------------------------------------ series
def station_series(spark: SparkSession, folder: str, year: int | None = None,
                   station_id: int | None = None) -> DataFrame:
    """Default: the station with the most readings of the latest season; for a
    station alone its latest season, for a year alone its busiest station."""
    if station_id is None:
        year, station_id = busiest_station_season(spark, folder, year)
    elif year is None:
        year = tables.readings(spark, folder).where(F.col("station_id") == station_id).agg(F.max("year")).first()[0]
    return series.station_series(tables.readings(spark, folder), year, station_id)


def series_between(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """Default window: the first week of July of the latest season. With one
    bound given, the other side is open."""
    if start is None and end is None:
        y = tables.readings(spark, folder).agg(F.max("year")).first()[0]
        start, end = f"{y}-07-01 00:00:00", f"{y}-07-08 00:00:00"
    return series.series_between(tables.readings(spark, folder), start, end)


def c_to_f(spark: SparkSession, folder: str, digits: int = 1) -> DataFrame:
    """Fahrenheit computed from stored Celsius, beside the stored value."""
    return series.c_to_f(tables.readings(spark, folder), digits)


def f_to_c(spark: SparkSession, folder: str, digits: int = 1) -> DataFrame:
    """Celsius computed from stored Fahrenheit, beside the stored value."""
    return series.f_to_c(tables.readings(spark, folder), digits)


def band_readings(spark: SparkSession, folder: str, scheme: str = "btrout",
                  unit: str = "F") -> DataFrame:
    """Every reading labelled with its temperature band (scheme and unit)."""
    return series.band_readings(tables.readings(spark, folder), scheme, unit)


def band_hours(spark: SparkSession, folder: str, scheme: str = "btrout", unit: str = "F") -> DataFrame:
    """Readings per band and their share of each station-season."""
    return series.band_hours(tables.readings(spark, folder), scheme, unit)


def unit_band_disagreement(spark: SparkSession, folder: str, scheme: str = "btrout") -> DataFrame:
    """Readings whose band differs between Fahrenheit and Celsius."""
    return series.unit_band_disagreement(tables.readings(spark, folder), scheme)


def unit_mismatch_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings whose stored units disagree or lack one unit."""
    return series.unit_mismatch_readings(tables.readings(spark, folder))


# ----------------------------------------------------------------- thermal
def thermal_class(spark: SparkSession, folder: str, unit: str = "F") -> DataFrame:
    """Coldwater / coolwater / warmwater per station-season from the summer maximum."""
    return thermal.thermal_class(tables.readings(spark, folder), unit)


def thermal_class_counts(spark: SparkSession, folder: str, unit: str = "F") -> DataFrame:
    """Station-seasons per thermal class and season, with shares."""
    return thermal.thermal_class_counts(tables.readings(spark, folder), unit)


def thermal_class_changes(spark: SparkSession, folder: str, unit: str = "F") -> DataFrame:
    """Each station-season's class beside the station's previous season."""
    return thermal.thermal_class_changes(tables.readings(spark, folder), unit)


def exceedance_days(spark: SparkSession, folder: str, unit: str = "F",
                    threshold: float | None = None) -> DataFrame:
    """Days over the brook-trout limit and the longest run of them."""
    return thermal.exceedance_days(tables.readings(spark, folder), unit, threshold)


def summer_trends(spark: SparkSession, folder: str, unit: str = "F") -> DataFrame:
    """Summer mean and maximum seven-day average of daily maxima per
    station-season, with the change from the station's previous season."""
    return thermal.summer_trends(tables.readings(spark, folder), unit)


def warming_rates(spark: SparkSession, folder: str, unit: str = "F") -> DataFrame:
    """Degrees a year by which each station and the whole network warm, comparing
    like dates, so that differing deployment periods do not distort it."""
    return trends.warming_rates(tables.readings(spark, folder), unit)


def heatwaves(spark: SparkSession, folder: str, unit: str = "F") -> DataFrame:
    """Spells when a station runs far warmer than it usually does at that time of
    year, so that heat stress shows in cold streams too."""
    return trends.heatwaves(tables.readings(spark, folder), unit)


def similar_summers(spark: SparkSession, folder: str, unit: str = "F", k: int = 5) -> DataFrame:
    """For each station-season the ``k`` seasons of any station with the most similar
    summer temperatures, even if warm spells came some days earlier or later."""
    return summers.similar_summers(tables.readings(spark, folder), unit, k)


# ----------------------------------------------------------------- quality
def repeated_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings stored more than once (equal apart from reading_id)."""
    return quality.repeated_readings(tables.readings(spark, folder))


def dedupe_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The readings with repeats removed, written partitioned by year."""
    out = quality.dedupe_readings(tables.readings(spark, folder))
    return written(out, "dedupe_readings", partition_by=("year",), sort_by=("station_id", "date_time"))


def orphan_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Station-seasons with readings but no inventory row."""
    return quality.orphan_readings(tables.readings(spark, folder), tables.deployments(spark, folder))


def reading_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps longer than 1.5 recording intervals in each logger's record."""
    return quality.reading_gaps(tables.readings(spark, folder))


def deployment_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Span, counts and longest gap of each logger deployment."""
    return quality.deployment_coverage(tables.readings(spark, folder))


def hourly_series(spark: SparkSession, folder: str, unit: str = "F", max_gap_hours: float = 3) -> DataFrame:
    """Every logger's temperature on full clock hours, with short gaps filled, so
    that loggers with different intervals can be compared."""
    return clock.hourly_series(tables.readings(spark, folder), unit, max_gap_hours)


def sensor_glitches(spark: SparkSession, folder: str, jump: float = 8) -> DataFrame:
    """Readings that jump away from the values just before and after: one of them
    can decide a season's maximum and thermal class."""
    return clock.sensor_glitches(tables.readings(spark, folder), jump)


def level_shifts(spark: SparkSession, folder: str, penalty: float = 50) -> DataFrame:
    """Dates on which a logger's level changes lastingly against the other loggers,
    as when it is moved, buried or left dry, so that its record can be split."""
    return shifts.level_shifts(tables.readings(spark, folder), penalty)


def repeated_stretches(spark: SparkSession, folder: str, min_readings: int = 48, min_values: int = 10) -> DataFrame:
    """Stretches of readings stored under two stations, also with shifted times: the
    trace of a logger file saved under the wrong station."""
    return stretches.repeated_stretches(tables.readings(spark, folder), min_readings, min_values)


def clock_offsets(spark: SparkSession, folder: str, radius_km: float = 100) -> DataFrame:
    """Loggers whose clock was set wrong, by the hour at which their water is warmest
    compared with loggers nearby."""
    return clocks.clock_offsets(tables.readings(spark, folder), radius_km)


def missing_day_estimates(spark: SparkSession, folder: str, unit: str = "F") -> DataFrame:
    """Every station's whole summer: measured daily means, and estimates from other
    stations where it has none. The error on hidden days is written beside them."""
    root = run_dir(spark, "missing_day_estimates")
    means = written(completion.summer_means(tables.readings(spark, folder), unit), "summer_means", path=os.path.join(root, "summer_means"))
    error = written(completion.held_out_error(means), "held_out_error", path=os.path.join(root, "held_out_error")).first()
    logging.getLogger("loggerlab").info("error on hidden days: %s, of the stations' own means: %s", error["error"], error["error_of_own_mean"])
    return written(completion.missing_day_estimates(means), "estimates", path=os.path.join(root, "estimates"))


def late_readings(spark: SparkSession, folder: str, allowed_hours: float = 24) -> DataFrame:
    """Readings that arrived older than what their logger had delivered."""
    return quality.late_readings(tables.readings(spark, folder), allowed_hours)


def location_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Inventory coordinates against where the readings place the logger."""
    return quality.location_drift(tables.readings(spark, folder), tables.deployments(spark, folder))


def label_consensus(spark: SparkSession, folder: str) -> DataFrame:
    """One exposure label per reading from its latest review, with disagreements."""
    return labels.label_consensus(tables.exposure_labels(spark, folder))


# ----------------------------------------------------------------- uploads
def load_reading_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Typed readings of the season's latest uploads, written by year."""
    out = uploads.load_reading_uploads(tables.upload_lines(spark, folder))
    return written(out, "reading_uploads", partition_by=("year",))


def load_inventory_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Typed inventory rows of the season's latest uploads, written."""
    out = uploads.load_inventory_uploads(tables.upload_lines(spark, folder))
    return written(out, "inventory_uploads")


def quarantine_upload_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected upload lines with reason and first bad column, written."""
    out = uploads.quarantine_upload_lines(tables.upload_lines(spark, folder))
    return written(out, "quarantine")


# ----------------------------------------------------------------- exports
def export_station_csv(spark: SparkSession, folder: str, year: int | None = None,
                       station_id: int | None = None) -> DataFrame:
    """CSV download folders per station-season in time order; returns rows with file_order."""
    path = os.path.join(run_dir(spark, "station_csv"), "files")
    return csv_io.export_station_csv(tables.readings(spark, folder), path, year, station_id)


def export_year_archive(spark: SparkSession, folder: str, year: int | None = None) -> DataFrame:
    """Gzip CSV download folders per season; returns the exported rows."""
    path = os.path.join(run_dir(spark, "year_archive"), "files")
    return csv_io.export_year_archive(tables.readings(spark, folder), path, year)


def export_inventory_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The raw inventory as a CSV download; returns the rows written."""
    path = os.path.join(run_dir(spark, "inventory_csv"), "files")
    return csv_io.export_inventory_csv(tables.deployments(spark, folder), path)


# ------------------------------------------------------------ season jobs
def _state(spark: SparkSession, job: str, folder: str, *params) -> str:
    """The job's state folder for these inputs: a rerun finds its progress.
    The optional setting ``spark.loggerlab.stateNamespace`` keeps the state
    of separate environments (or separate timing runs) apart."""
    namespace = spark.conf.get(STATE_NAMESPACE_KEY, "")
    return job_dir(spark, job, files.signature(folder if "://" in folder else os.path.abspath(folder), *params, STATE_VERSION, namespace))


def merge_season_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Stored readings plus the season's latest uploads, keyed by source file."""
    return season.merge_season_readings_job(
        spark, tables.readings(spark, folder), tables.upload_lines(spark, folder),
        _state(spark, "merge_season_readings", folder))


def merge_season_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Stored inventory with the uploaded seasons replaced."""
    return season.merge_season_inventory_job(
        spark, tables.deployments(spark, folder), tables.upload_lines(spark, folder),
        _state(spark, "merge_season_inventory", folder))


def season_refresh(spark: SparkSession, folder: str, unit: str = "F") -> DataFrame:
    """The end-of-season rebuild; returns the new station summaries."""
    return season.season_refresh_job(
        spark, tables.readings(spark, folder), tables.deployments(spark, folder),
        tables.upload_lines(spark, folder), _state(spark, "season_refresh", folder, unit), unit)


# -------------------------------------------------------------- streaming
def _stream(spark: SparkSession, name: str, folder: str, params, run, current) -> DataFrame:
    state = _state(spark, name, folder, *params)
    run(state).awaitTermination()
    return current(spark, state)


def stream_daily_stats(spark: SparkSession, folder: str, unit: str = "F") -> DataFrame:
    """Daily statistics kept current by a streaming job over the readings."""
    src = tables.table_path(folder, "readings")
    return _stream(spark, "stream_daily_stats", folder, [unit],
                   lambda st: stream_readings.run_daily_stats(spark, src, st, unit),
                   stream_readings.current_daily_stats)


def stream_station_summaries(spark: SparkSession, folder: str, unit: str = "F") -> DataFrame:
    """Station summaries kept current by a streaming job."""
    src = tables.table_path(folder, "readings")
    return _stream(spark, "stream_station_summaries", folder, [unit],
                   lambda st: stream_readings.run_station_summaries(spark, src, st, unit),
                   stream_readings.current_station_summaries)


def stream_latest_reading(spark: SparkSession, folder: str) -> DataFrame:
    """The newest reading of every logger, kept current by a streaming job."""
    src = tables.table_path(folder, "readings")
    return _stream(spark, "stream_latest_reading", folder, [],
                   lambda st: stream_readings.run_latest_reading(spark, src, st),
                   stream_readings.current_latest_reading)


def stream_band_hours(spark: SparkSession, folder: str, scheme: str = "btrout",
                      unit: str = "F") -> DataFrame:
    """Band counts and shares kept current by a streaming job."""
    src = tables.table_path(folder, "readings")
    return _stream(spark, "stream_band_hours", folder, [scheme, unit],
                   lambda st: stream_readings.run_band_hours(spark, src, st, scheme, unit),
                   stream_readings.current_band_hours)


def stream_heat_alerts(spark: SparkSession, folder: str, unit: str = "F",
                       limit: float | None = None) -> DataFrame:
    """First time each station-season exceeded the coolwater limit, streaming."""
    src = tables.table_path(folder, "readings")
    return _stream(spark, "stream_heat_alerts", folder, [unit, limit],
                   lambda st: stream_readings.run_heat_alerts(spark, src, st, unit, limit),
                   stream_readings.current_heat_alerts)


def silent_logger_alerts(spark: SparkSession, folder: str, silent_hours: float = 24) -> DataFrame:
    """Loggers that stopped sending while others went on, so that they can be
    checked before more of the season is lost: kept current by a streaming job."""
    src = tables.table_path(folder, "readings")
    return _stream(spark, "silent_logger_alerts", folder, [silent_hours],
                   lambda st: stream_silence.run_silent_loggers(spark, src, st, silent_hours),
                   lambda s, st: stream_silence.current_silent_loggers(s, st, silent_hours))


def stream_upload_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Uploaded data files loaded continuously; re-uploads replace earlier rows."""
    src = tables.table_path(folder, "upload_lines")
    return _stream(spark, "stream_upload_ingest", folder, [],
                   lambda st: stream_uploads.run_upload_ingest(spark, src, st),
                   stream_uploads.current_uploads)


# ------------------------------------------------------------------ sites
def colocated_station_groups(spark: SparkSession, folder: str, radius_km: float = 1.0) -> DataFrame:
    """Groups of stations linked within a radius, directly or through a chain."""
    return sites.colocated_station_groups(tables.deployments(spark, folder), radius_km)


# ------------------------------------------------------ models and regimes
def _exposure_run(spark: SparkSession, folder: str) -> ExposureRun:
    """The exposure model's stages over this folder, shared by all jobs that use them."""
    return ExposureRun(tables.readings(spark, folder), tables.exposure_labels(spark, folder), _state(spark, "air_exposure_model", folder))


def air_exposure_model(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each reading was taken in air, by a model trained on the reviewers' labels."""
    return _exposure_run(spark, folder).scores().select("reading_id", "p_exposed", "exposed_pred")


def water_only_summaries(spark: SparkSession, folder: str, unit: str = "F") -> DataFrame:
    """Station summaries after removing readings the exposure model marks as
    air, with how many readings were removed."""
    scores = _exposure_run(spark, folder).scores()
    summ = daily.station_summary(daily.daily_stats(scores.where("not exposed_pred"), unit))
    removed = scores.where("exposed_pred").groupBy("year", "station_id").agg(F.count(F.lit(1)).alias("n_air_removed"))
    out = summ.join(removed, ["year", "station_id"], "left").withColumn(
        "n_air_removed", F.coalesce(F.col("n_air_removed"), F.lit(0)).cast("bigint"))
    return written(out, "water_only_summaries")


def publish_clean_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Publish an archive of all usable water readings by season: repeats, unusable
    values, glitches and air readings are taken out and reported with their reason."""
    return archive.publish_clean_archive(
        tables.readings(spark, folder), _exposure_run(spark, folder).scores(), _state(spark, "publish_clean_archive", folder))


def stream_exposure_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Loggers whose latest readings look like air, so that they can be put back
    into the water: kept current by a streaming job that scores arriving
    readings with the saved exposure model."""
    src, model = tables.table_path(folder, "readings"), _exposure_run(spark, folder).model_path()
    return _stream(spark, "stream_exposure_alerts", folder, [model],
                   lambda st: stream_exposure.run_exposure_alerts(spark, src, st, model),
                   stream_exposure.current_exposure_alerts)


def thermal_regime_clusters(spark: SparkSession, folder: str, k: int = 4) -> DataFrame:
    """Station-seasons clustered by their summer temperature curves."""
    return regimes.thermal_regime_clusters(tables.readings(spark, folder), k)
