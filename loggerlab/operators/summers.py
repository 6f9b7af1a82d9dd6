"""Seasons with similar summer temperatures, even if warm spells came some days apart.

Two summers are compared by time warping: their days are paired in order, at most a
week apart, so that the differences add up to as little as possible. Summers whose
first or last days lie further apart cannot be paired, so seasons are put into blocks
by these days and by their level, and only blocks with such days in reach of each
other meet. Each season first finds its nearest ones within its own block; what the
worst of these is away then rules out most of the rest: in each pairing a day meets
some day of the week before or after it, so the distance is at least that to the
range of these days. Only what passes this bound is paired day by day. Each pair of
blocks is compared once, for both, and no task needs more than one pair at a time.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loggerlab.functions.bands import temp_column
from loggerlab.functions.numbers import exact_sum
from loggerlab.operators.ordering import ordered_position
from loggerlab.plans.output import written

#: Days from June 1 to August 31, and how far apart paired days may lie.
DAYS, APART = 92, 7
BLOCK = 512
#: Pairs of seasons that are compared in one go.
AT_ONCE = 2048
#: Tasks at most into which comparisons are dealt.
TASKS = 10_000
_PAIR = "year int, station_id long, other_year int, other_station_id long, distance double"
_ENDS = ("first_from", "first_to", "last_from", "last_to")


def warped_distances(summer: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The distance of each column of ``summer`` (a value for each day, NaN where
    missing; or a single column) to the same column of ``others``; infinite where
    days cannot be paired.

    ``best[j + 1]`` is the least sum that ends at the last day a column has up to
    day j, so missing days are passed over."""
    summer = np.broadcast_to(summer.reshape(DAYS, -1), others.shape)
    has, found = ~np.isnan(summer), ~np.isnan(others)
    summer, others = np.where(has, summer, 0.0), np.where(found, others, 0.0)
    counts, passed_over = found.astype(float), np.where(found, 0.0, np.inf)
    best = np.where(np.concatenate([np.zeros((1, others.shape[1]), bool), np.logical_or.accumulate(found)]), np.inf, 0.0)
    for day in range(DAYS):
        first, end = max(0, day - APART), min(DAYS, day + APART + 1)
        cost = np.abs(summer[day] - others[first:end]) * counts[first:end]
        least = np.minimum(best[first:end], best[first + 1:end + 1]) + passed_over[first:end]
        row = np.full((end - first + 1, others.shape[1]), np.inf)
        for j in range(end - first):
            np.minimum(least[j], row[j], out=row[j + 1])
            row[j + 1] += cost[j]
        np.copyto(best[first:end + 1], row, where=has[day])
        if end < DAYS:
            best[end + 1] = np.where(found[end], np.inf, best[end])
    return best[DAYS]


def paired_distances(some: np.ndarray, others: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The distances of columns ``i`` of ``some`` to columns ``j`` of ``others``, many at a time."""
    parts = [slice(at, at + AT_ONCE) for at in range(0, len(i), AT_ONCE)]
    return np.concatenate([np.zeros(0), *(warped_distances(some[:, i[p]], others[:, j[p]]) for p in parts)])


def ranges_near(others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each day and column the least and the greatest value that the day can be paired with."""
    padded = np.pad(others, ((APART, APART), (0, 0)), constant_values=np.nan)
    windows = np.lib.stride_tricks.sliding_window_view(padded, 2 * APART + 1, axis=0)
    return np.fmin.reduce(windows, axis=-1), np.fmax.reduce(windows, axis=-1)


def least_distances(summer: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """A bound that no distance to columns with these ranges falls below."""
    x = summer[:, None]
    return np.nansum(np.fmax(np.fmax(low - x, x - high), 0.0), axis=0)


def ends(temps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first and the last day of each column."""
    has = ~np.isnan(temps)
    return has.argmax(axis=0), DAYS - 1 - has[::-1].argmax(axis=0)


def _nearest(k: int, seasons: np.ndarray, others: np.ndarray, distances: np.ndarray) -> np.ndarray:
    """Which rows hold the first ``k`` others of their season, by rounded distance, then
    year and station; in order. Seasons are rows of (year, station_id)."""
    found = np.flatnonzero(np.isfinite(distances))
    order = found[np.lexsort((*others[found].T[::-1], np.round(distances[found], 6), *seasons[found].T[::-1]))]
    new = np.ones(len(order), bool)
    new[1:] = (seasons[order[1:]] != seasons[order[:-1]]).any(axis=1)
    at = np.arange(len(order))
    return order[at - np.maximum.accumulate(np.where(new, at, 0)) < k]


def _rows(seasons: np.ndarray, others: np.ndarray, distances: np.ndarray) -> pa.Table:
    return pa.table({"year": pa.array(seasons[:, 0], pa.int32()), "station_id": seasons[:, 1],
                     "other_year": pa.array(others[:, 0], pa.int32()), "other_station_id": others[:, 1], "distance": distances})


def nearest_within(seasons: np.ndarray, temps: np.ndarray, k: int) -> pa.Table:
    """The ``k`` nearest others of each season among those given."""
    first, last = ends(temps)
    i, j = np.nonzero(np.triu((np.abs(first[:, None] - first) <= APART) & (np.abs(last[:, None] - last) <= APART), 1))
    distances = np.tile(paired_distances(temps, temps, i, j), 2)
    mine, theirs = seasons[np.concatenate([i, j])], seasons[np.concatenate([j, i])]
    kept = _nearest(k, mine, theirs, distances)
    return _rows(mine[kept], theirs[kept], distances[kept])


def nearest_across(mine: tuple[np.ndarray, ...], theirs: tuple[np.ndarray, ...], k: int) -> pa.Table:
    """For the seasons of two blocks, those of the other block that may be among their
    ``k`` nearest. A block is (seasons, temps, how far the k-th nearest is so far)."""
    (seasons, temps, reach), (other_seasons, other_temps, other_reach) = mine, theirs
    (first, last), (other_first, other_last) = ends(temps), ends(other_temps)
    low, high = ranges_near(other_temps)
    pairs = [np.zeros((2, 0), np.int64)]
    for i in range(len(seasons)):
        near = np.flatnonzero((np.abs(other_first - first[i]) <= APART) & (np.abs(other_last - last[i]) <= APART))
        near = near[least_distances(temps[:, i], low[:, near], high[:, near]) <= np.maximum(reach[i], other_reach[near]) + 1e-6]
        pairs.append(np.stack([np.full(len(near), i), near]))
    i, j = np.concatenate(pairs, axis=1)
    distances = np.tile(paired_distances(temps, other_temps, i, j), 2)
    mine, theirs = np.concatenate([seasons[i], other_seasons[j]]), np.concatenate([other_seasons[j], seasons[i]])
    distances[distances > np.concatenate([reach[i], other_reach[j]]) + 1e-6] = np.inf
    kept = _nearest(k, mine, theirs, distances)
    return _rows(mine[kept], theirs[kept], distances[kept])


def summer_curves(rd: DataFrame, unit: str = "F") -> DataFrame:
    """(year, station_id, temps, first, last, level): daily means from June 1 on, NaN where
    there is none, the first and last day that have one, and the mean of all."""
    t = temp_column(unit)
    days = rd.where(F.col(t).isNotNull() & (F.year("date") == F.col("year")) & F.month("date").between(6, 8)).groupBy(
        "year", "station_id", F.datediff("date", F.make_date("year", F.lit(6), F.lit(1))).alias("day")).agg(
        (exact_sum(t).cast("double") / F.count(F.lit(1))).alias("mean"))
    known = days.groupBy("year", "station_id").agg(F.map_from_entries(F.collect_list(F.struct("day", "mean"))).alias("known"), F.avg("mean").alias("level"),
        F.min("day").alias("first"), F.max("day").alias("last"))
    return known.select("year", "station_id", F.transform(F.sequence(F.lit(0), F.lit(DAYS - 1)), lambda d: F.coalesce(
        F.try_element_at("known", d), F.lit(float("nan")))).alias("temps"), "first", "last", "level")


def _tasks(n: float) -> int:
    return max(1, min(TASKS, math.ceil(n)))


def similar_summers(rd: DataFrame, unit: str = "F", k: int = 5, block: int = BLOCK) -> DataFrame:
    """For each station-season its ``k`` nearest others, by ``rank`` from 1."""
    curves = written(summer_curves(rd, unit), "summer_curves")
    placed = ordered_position(curves, ["first", "last", "level", "year", "station_id"], name="_place",
                              buckets=[F.col("first"), F.col("last"), F.floor("level")])

    def build(part: pa.Table) -> pa.Table:
        """One row for a block, with the nearest seasons within it."""
        seasons = np.stack([part["year"].to_numpy().astype(np.int64), part["station_id"].to_numpy()], axis=1)
        temps = part["temps"].combine_chunks().flatten().to_numpy().reshape(-1, DAYS).T
        near = nearest_within(seasons, temps, k)
        reach = {}
        for year, station, distance in zip(*(near[c].to_pylist() for c in ("year", "station_id", "distance"))):
            reach.setdefault((year, station), []).append(distance)
        farthest = np.array([d[-1] if len(d := reach.get(tuple(s), [])) == k else np.inf for s in seasons.tolist()])
        first, last = ends(temps)
        return pa.table({"block": part["block"][:1], "seasons": [seasons.tobytes()], "temps": [temps.tobytes()], "reach": [farthest.tobytes()],
                         **{name: [int(day)] for name, day in zip(_ENDS, (first.min(), first.max(), last.min(), last.max()))},
                         "near": pa.array([near.to_pylist()], pa.list_(pa.struct(near.schema)))})

    def compare(both: pa.Table) -> pa.Table:
        seasons, temps, reach = ([np.frombuffer(b) for b in both[c].to_pylist()] for c in ("seasons", "temps", "reach"))
        return nearest_across(*((s.view(np.int64).reshape(-1, 2), t.reshape(DAYS, -1), r) for s, t, r in zip(seasons, temps, reach)), k)

    # Blocks and their pairs are small but take long, so their number decides on that of the tasks, not their size.
    dealt = placed.withColumn("block", F.floor((F.col("_place") - 1) / block)).repartition(_tasks(curves.count() / block), "block")
    blocks = written(dealt.groupBy("block").applyInArrow(
        build, f"block long, seasons binary, temps binary, reach binary, {', '.join(f'{c} long' for c in _ENDS)}, near array<struct<{_PAIR}>>"), "summer_blocks")
    within = blocks.select(F.explode("near").alias("f")).select("f.*")
    one, other = blocks.select("block", *_ENDS), blocks.select(*(F.col(c).alias(f"_{c}") for c in ("block", *_ENDS)))
    in_reach = [F.col(f"{a}_from") <= F.col(f"{b}_to") + APART for end in ("first", "last") for a, b in ((end, f"_{end}"), (f"_{end}", end))]
    pairs = written(one.join(other, (F.col("block") < F.col("_block")) & in_reach[0] & in_reach[1] & in_reach[2] & in_reach[3]).select("block", "_block"), "summer_block_pairs")
    sides = pairs.select(F.col("block").alias("a"), F.col("_block").alias("b"), F.explode(F.array("block", "_block")).alias("block"))
    across = sides.join(blocks.select("block", "seasons", "temps", "reach"), "block").repartition(_tasks(pairs.count()), "a", "b").groupBy(
        "a", "b").applyInArrow(compare, _PAIR)
    order = Window.partitionBy("year", "station_id").orderBy(F.round("distance", 6), "other_year", "other_station_id")
    return within.unionByName(across).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "year", "station_id", "rank", "other_year", "other_station_id", "distance")
