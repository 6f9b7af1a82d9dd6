"""Stretches of readings that are stored under two stations.

A stretch counts if it has enough readings and enough different values, as flat
records agree by chance. From each reading of a series, the shortest stretch that
counts gets a rolling hash of its values and time steps, and so does the one that
ends at it. Where two stations have the same hash and the readings before differ, a
match begins; where they have it backwards and the readings after differ, one ends.
Matches are read off these two kinds of rows, whatever their length. Since a stretch
must have different values before it is compared, ice and other still water never
bring all loggers together under one hash.

These rows take several times the room of the readings, so they are made only where a
match is possible. Each stretch is first known by a landmark: of all short runs of
readings in it, the one with the least hash. Equal stretches have equal landmarks, and
neighbouring stretches mostly share theirs, so a series has few of them. Only stretches
whose landmark is found under several stations are looked at as a whole.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loggerlab.functions.times import MICROS_PER_HOUR, epoch_micros
from loggerlab.operators.ordering import join_on_keys
from loggerlab.operators.quality import LOGGER_KEYS, dedupe_readings
from loggerlab.plans.output import written

_STEP = 0x9E3779B97F4A7C15  # odd, so that it has an inverse among 64-bit integers
_EDGES = pa.schema([("series", pa.int64()), ("station_id", pa.int64()), ("begins", pa.bool_()), ("h1", pa.int64()), ("h2", pa.int64()),
                    ("place", pa.int64()), ("reading_id", pa.int64()), ("at", pa.int64()), ("beside", pa.float64()), ("step", pa.int64())])


def shortest_stretches(values: Sequence, min_readings: int, min_values: int) -> np.ndarray:
    """For each start, where the shortest stretch with enough readings and
    different values ends (exclusive); 0 if there is none."""
    ends, inside, end = np.zeros(len(values), np.int64), {}, 0
    for start, first in enumerate(values):
        while end < len(values) and (end - start < min_readings or len(inside) < min_values):
            inside[values[end]] = inside.get(values[end], 0) + 1
            end += 1
        if end - start < min_readings or len(inside) < min_values:
            break
        ends[start] = end
        inside[first] -= 1
        if not inside[first]:
            del inside[first]
    return ends


def _mixed(x: np.ndarray) -> np.ndarray:
    """64-bit integers with their bits well mixed."""
    x = x.view(np.uint64) + np.uint64(_STEP)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def _rolling(tokens: np.ndarray, starts: np.ndarray, ends: np.ndarray, origin: np.ndarray) -> np.ndarray:
    """The polynomial hash of each stretch of tokens, as if ``origin`` were place 0."""
    powers = np.cumprod(np.full(len(tokens) + 1, _STEP, np.uint64))
    inverse = np.cumprod(np.full(len(tokens) + 1, pow(_STEP, -1, 1 << 64), np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_mixed(tokens) * powers[:-1])])
    return ((sums[ends] - sums[starts]) * inverse[origin]).view(np.int64)


def _stretches(temps: np.ndarray, min_readings: int, min_values: int) -> list[tuple[bool, np.ndarray, np.ndarray, np.ndarray]]:
    """The shortest stretches that begin, and those that end, at each place: (begins, places, starts, ends)."""
    values, out = temps.tolist(), []
    ends = shortest_stretches(values, min_readings, min_values)
    starts = len(values) - shortest_stretches(values[::-1], min_readings, min_values)[::-1]
    for begins, a, b in ((True, np.arange(len(values)), ends), (False, starts, np.arange(len(values)) + 1)):
        found = (b > 0) & (a < len(values))
        out.append((begins, np.flatnonzero(found), a[found], b[found]))
    return out


def stretch_edges(temps: np.ndarray, at: np.ndarray, min_readings: int, min_values: int) -> list[tuple[bool, np.ndarray, np.ndarray, np.ndarray]]:
    """Hashes of the stretches that begin, and of those that end, at each place: (begins, places, values' hash, steps' hash)."""
    values, steps = (temps + 0.0).view(np.int64), np.diff(at, prepend=at[:1])
    return [(begins, places, _rolling(values, a, b, a), _rolling(steps, a + 1, b, a))
            for begins, places, a, b in _stretches(temps, min_readings, min_values)]


def _least(x: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The least of ``x[start:end]`` for each start and end, from runs of 1, 2, 4 and so on values."""
    out, levels = np.empty(len(starts), x.dtype), np.frexp(ends - starts)[1] - 1
    for level in range(levels.max(initial=-1) + 1):
        at = np.flatnonzero(levels == level)
        out[at] = np.minimum(x[starts[at]], x[ends[at] - (1 << level)])
        x = np.minimum(x[:-(1 << level)], x[1 << level:])
    return out


def landmarks(temps: np.ndarray, at: np.ndarray, min_readings: int, min_values: int) -> tuple[np.ndarray, np.ndarray]:
    """The landmarks of the stretches that begin, and of those that end, in the order of ``stretch_edges``."""
    size = (min_readings + 1) // 2
    if len(temps) < min_readings:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    a = np.arange(len(temps) - size + 1)
    runs = _mixed(_rolling((temps + 0.0).view(np.int64), a, a + size, a)) + _mixed(_rolling(np.diff(at, prepend=at[:1]), a + 1, a + size, a)) * np.uint64(_STEP)
    # Runs with few changes are alike under many stations and serve only where there is no other.
    changes = np.concatenate([[0], np.cumsum(np.diff(temps, prepend=temps[:1]) != 0)])
    flat = changes[a + size] - changes[a + 1] < (min_values - 1) // 2
    runs = (_mixed(runs) >> np.uint64(1)) | (flat.astype(np.uint64) << np.uint64(63))
    return tuple(_least(runs, starts, ends - size + 1).view(np.int64) for _, _, starts, ends in _stretches(temps, min_readings, min_values))


def repeated_stretches(rd: DataFrame, min_readings: int = 48, min_values: int = 10) -> DataFrame:
    """One row for each longest stretch with the same temperatures at the same time
    steps under two stations, also if all its times are shifted.

    Of readings stored more than once, the first counts. A logger's season is
    sorted as a whole; all else is joined by hash."""
    in_order = [("at", "ascending"), ("reading_id", "ascending")]

    def marks(key: tuple[pa.Scalar, ...], series: pa.Table) -> pa.Table:
        series = series.sort_by(in_order)
        found = np.unique(np.concatenate(landmarks(series["temp_c"].to_numpy(), series["at"].to_numpy(), min_readings, min_values)))
        return pa.table({**{c: pa.repeat(k, len(found)) for c, k in zip(LOGGER_KEYS, key)}, "landmark": found})

    def edges(key: tuple[pa.Scalar, ...], series: pa.Table, shared: pa.Table) -> pa.Table:
        series = series.sort_by(in_order)
        temps, at, ids = (series[c].to_numpy() for c in ("temp_c", "at", "reading_id"))
        station, parts = key[1].as_py(), [_EDGES.empty_table()]
        if not len(series) or not len(shared):
            return parts[0]
        marked = landmarks(temps, at, min_readings, min_values)
        for (begins, places, h1, h2), own in zip(stretch_edges(temps, at, min_readings, min_values), marked):
            known = np.isin(own, shared["landmark"].to_numpy())
            places, h1, h2 = places[known], h1[known], h2[known]
            beside = places - 1 if begins else places + 1
            outside = (beside < 0) | (beside >= len(at))
            beside = np.where(outside, 0, beside)
            n = len(places)
            parts.append(pa.Table.from_arrays([
                pa.array(np.full(n, ids.min())), pa.array(np.full(n, station)), pa.array(np.full(n, begins)), pa.array(h1), pa.array(h2),
                pa.array(places), pa.array(ids[places]), pa.array(at[places]), pa.array(temps[beside], mask=outside),
                pa.array(np.abs(at[places] - at[beside]), mask=outside)], schema=_EDGES))
        return pa.concat_tables(parts)

    usable = rd.where("date_time is not null and temp_c is not null")
    rows = lambda of: dedupe_readings(of).select(*LOGGER_KEYS, "reading_id", "temp_c", epoch_micros("date_time").alias("at"))
    marked = written(rows(usable).groupBy(*LOGGER_KEYS).applyInArrow(
        marks, "year int, station_id long, logger_sn string, landmark long"), "stretch_landmarks")
    common = marked.groupBy("landmark").agg(F.min("station_id").alias("a"), F.max("station_id").alias("b")).where("a < b").select("landmark")
    common = written(marked.join(common, "landmark", "left_semi"), "shared_landmarks")
    # Copies of a reading are in the same series, so whole series can be left out before.
    possible = join_on_keys(usable, common.select(*LOGGER_KEYS).distinct(), LOGGER_KEYS, "left_semi")
    hashed = written(rows(possible).groupBy(*LOGGER_KEYS).cogroup(common.groupBy(*LOGGER_KEYS)).applyInArrow(
        edges, "series long, station_id long, begins boolean, h1 long, h2 long, place long, reading_id long, at long, beside double, step long"), "stretch_edges")
    hashes = ["begins", "h1", "h2"]
    several = hashed.groupBy(*hashes).agg(F.min("station_id").alias("a"), F.max("station_id").alias("b")).where("a < b").select(*hashes)
    shared = written(hashed.join(several, hashes, "left_semi"), "shared_edges")
    other = shared.select(*hashes, *(F.col(c).alias(f"other_{c}") for c in shared.columns if c not in hashes))
    goes_on = F.coalesce((F.col("beside") == F.col("other_beside")) & (F.col("step") == F.col("other_step")), F.lit(False))
    pairs = shared.join(other, hashes).where((F.col("station_id") < F.col("other_station_id")) & ~goes_on)
    # Along two series at a fixed distance, beginnings and ends take turns.
    along = ["series", "other_series", "distance"]
    pairs = pairs.withColumn("distance", F.col("other_place") - F.col("place"))
    turn = F.row_number().over(Window.partitionBy(*along, "begins").orderBy("place"))
    first = lambda c: F.max(F.when(F.col("begins"), F.col(c))).alias(c)
    return pairs.withColumn("turn", turn).groupBy(*along, "turn").agg(
        *map(first, ("reading_id", "other_reading_id", "station_id", "other_station_id", "at", "other_at", "place")),
        F.max(F.when(~F.col("begins"), F.col("place"))).alias("last")).select(
        F.col("reading_id").alias("first_id"), F.col("other_reading_id").alias("other_first_id"), "station_id", "other_station_id",
        ((F.col("other_at") - F.col("at")) / float(MICROS_PER_HOUR)).alias("shift_hours"), (F.col("last") - F.col("place") + 1).alias("n_readings"))
