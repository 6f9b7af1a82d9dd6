"""Alerts for loggers that stop sending, kept current while readings stream in.

The stream keeps each logger's times by day; after a batch, the loggers it
touched get their silences anew from their days. A late reading that falls into a
silence thus shortens, splits or withdraws its alert. Who is silent now is read
from the loggers' last times, so a batch never rewrites loggers that sent nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loggerlab.operators import silence
from loggerlab.operators.ordering import join_on_keys
from loggerlab.operators.quality import LOGGER_KEYS, day_times
from loggerlab.streaming import changelog
from loggerlab.streaming.readings import readings_stream, start_stream

_SILENCES = "silences array<struct<since: timestamp_ntz, until: timestamp_ntz>>"
DAY_SCHEMA = f"year int, station_id bigint, logger_sn string, day date, first timestamp_ntz, last timestamp_ntz, {_SILENCES}"
LOGGER_SCHEMA = f"year int, station_id bigint, logger_sn string, last timestamp_ntz, {_SILENCES}"


def run_silent_loggers(spark: SparkSession, source: str, state: str, silent_hours: float = 24, once: bool = True,
                       max_files: int | None = None, compact_every: int = changelog.COMPACT_EVERY) -> StreamingQuery:
    days, loggers = os.path.join(state, "days"), os.path.join(state, "loggers")
    keep_days = changelog.changelog_sink(days, DAY_SCHEMA, [*LOGGER_KEYS, "day"], compact_every)
    keep_loggers = changelog.changelog_sink(loggers, LOGGER_SCHEMA, LOGGER_KEYS, compact_every)

    def sink(batch: DataFrame, epoch: int) -> None:
        keep_days(silence.day_silences(batch, silent_hours), epoch)
        touched = changelog.finished_rows(spark, days, DAY_SCHEMA, after=epoch - 1).select(*LOGGER_KEYS).distinct()
        current = changelog.latest(spark, days, DAY_SCHEMA, [*LOGGER_KEYS, "day"])
        keep_loggers(silence.logger_silences(join_on_keys(current, touched, LOGGER_KEYS, "left_semi"), silent_hours), epoch)

    return start_stream(day_times(readings_stream(spark, source, max_files)), state, sink, once, "silent_loggers")


def current_silent_loggers(spark: SparkSession, state: str, silent_hours: float = 24) -> DataFrame:
    return silence.silence_alerts(changelog.latest(spark, os.path.join(state, "loggers"), LOGGER_SCHEMA, LOGGER_KEYS), silent_hours)
