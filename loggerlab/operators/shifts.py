"""Dates on which a logger's temperature level changes lastingly.

What all loggers of a season have in common is taken off first: for each date
the median change from the day before. What remains of a logger's daily means is
split where its level changes, by optimal partitioning with pruning. One row per
logger-day is all that is ever gathered, and a season bounds these.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loggerlab.functions.numbers import exact
from loggerlab.operators.ordering import ordered_position
from loggerlab.operators.quality import LOGGER_KEYS


def level_splits(levels: np.ndarray, penalty: float) -> list[int]:
    """Where segments start so that the squared deviations from their means plus
    ``penalty`` for each segment are least in total (0 is the first start)."""
    x = levels - levels.mean()
    sums, squares = np.concatenate([[0], np.cumsum(x)]), np.concatenate([[0], np.cumsum(x * x)])
    best, last = np.zeros(len(x) + 1), np.zeros(len(x) + 1, np.int64)
    starts = np.array([0])
    for end in range(1, len(x) + 1):
        cost = best[starts] + squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        at = cost.argmin()
        best[end], last[end] = cost[at] + penalty, starts[at]
        # A start that is already worse than splitting here never becomes the best again.
        starts = np.append(starts[cost <= best[end]], end)
    found, end = [], len(x)
    while end:
        end = last[end]
        found.append(int(end))
    return found[::-1]


def _segments(penalty: float):
    @F.arrow_udf("array<struct<start int, n_days bigint, shift double>>")
    def split(series: pa.Array) -> pa.Array:
        out = []
        for levels in series:
            x = levels.values.to_numpy()
            starts = [*level_splits(x, penalty), len(x)]
            means = [x[a:b].mean() for a, b in zip(starts, starts[1:])]
            out.append([{"start": a, "n_days": b - a, "shift": new - old}
                        for a, b, old, new in zip(starts[1:], starts[2:], means, means[1:])])
        return pa.array(out, pa.list_(pa.struct([("start", pa.int32()), ("n_days", pa.int64()), ("shift", pa.float64())])))

    return split


def group_median(df: DataFrame, value: str, group: list[str], bucket: Column) -> DataFrame:
    """(group, median): the mean of the middle two if even. ``bucket`` sorts like
    ``value``; a group's values are ranked within its buckets, never as a whole."""
    ranked = ordered_position(df.select(*group, value), [value], group, "_at", [bucket])
    sizes = df.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
    return ranked.join(sizes, group).where(F.col("_at").between(F.floor((F.col("_n") + 1) / 2), F.floor(F.col("_n") / 2) + 1)).groupBy(
        *group).agg(F.avg(value).alias("median"))


def level_shifts(rd: DataFrame, penalty: float = 50) -> DataFrame:
    """One row for each change of a logger's level: the first date of the new
    level, how many daily means it has, and how far it lies above the one before.
    ``penalty`` (in °C² days) is what a change must explain to count."""
    days = rd.where("date is not null and temp_c is not null").groupBy(*LOGGER_KEYS, "date").agg(
        (F.sum(exact("temp_c")).cast("double") / F.count(exact("temp_c"))).alias("mean"))
    before = Window.partitionBy(*LOGGER_KEYS).orderBy("date")
    steps = days.withColumn("step", F.when(F.lag("date").over(before) == F.date_sub("date", 1), F.col("mean") - F.lag("mean").over(before)))
    common = group_median(steps.where("step is not null"), "step", ["year", "date"], F.floor(F.col("step") * 10))
    # One row per season and date: dates without a common change carry the sum on.
    moved = days.select("year", "date").distinct().join(common, ["year", "date"], "left").select(
        "year", "date", F.coalesce(F.sum("median").over(Window.partitionBy("year").orderBy("date")), F.lit(0.0)).alias("moved"))
    series = days.join(moved, ["year", "date"]).groupBy(*LOGGER_KEYS).agg(
        F.sort_array(F.collect_list(F.struct("date", (F.col("mean") - F.col("moved")).alias("level")))).alias("days"))
    found = series.select(*LOGGER_KEYS, "days", F.explode(_segments(penalty)(F.col("days.level"))).alias("s"))
    return found.select(*LOGGER_KEYS, F.col("days")[F.col("s.start")]["date"].alias("date"), "s.n_days", "s.shift")
