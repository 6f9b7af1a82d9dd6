"""Stations that sit close together: groups of linked stations.

Positions are placed on the sphere scaled to the earth (x, y, z in km).
Two points are within great-circle distance r exactly when their chord is
within c = 2R sin(r / 2R). A cubic grid of side c / sqrt(3) has cells whose
points are all within r of each other, so each cell is one clique: its
stations are linked to the cell's smallest station (a star, not all
pairs), and groups only need to know which cells are linked.

Two cells are linked when any of their points are within r. Nearby cell
pairs are decided without enumerating their points: each cell is cut into
sub-cells (halves along each axis, ``LEVELS`` times), and for a pair of
occupied sub-cells the nearest and farthest possible chords follow from
the boxes alone. A pair whose farthest chord is within c links its cells;
one whose nearest chord is beyond c is dropped; the rest are refined.
Station pairs are tested exactly (great-circle distance) only inside
sub-cell pairs that are still undecided at the finest level, and only for
cells not already linked. The groups are the connected components.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loggerlab.functions.geo import EARTH_RADIUS_KM, haversine_km
from loggerlab.operators.graph import connected_components
from loggerlab.session import work_dir

# Cell offsets (dx, dy, dz) in -2..2, lexicographically positive: each
# unordered pair of nearby cells is visited from one side only.
FORWARD_OFFSETS = [o for o in itertools.product(range(-2, 3), repeat=3) if o > (0, 0, 0)]
# Times each cell is halved along every axis when deciding cell links.
LEVELS = 3
AXES = ("x", "y", "z")


def station_positions(inv: DataFrame) -> DataFrame:
    """Each station's position: its row with both coordinates and the
    smallest year, ties by smallest latitude, then longitude."""
    rows = inv.where(
        F.col("station_id").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    )
    best = rows.groupBy("station_id").agg(
        F.min(F.struct(F.col("year").isNull().alias("n"), "year", "latitude", "longitude")).alias("_p"))
    return best.select("station_id", F.col("_p.latitude").alias("lat"), F.col("_p.longitude").alias("lon"))


def _xyz(lat, lon):
    p, l = F.radians(lat), F.radians(lon)
    r = F.lit(EARTH_RADIUS_KM)
    return r * F.cos(p) * F.cos(l), r * F.cos(p) * F.sin(l), r * F.sin(p)


def _box_chords(side: float, a: str, b: str) -> tuple[Column, Column]:
    """Nearest and farthest possible chord between two boxes of the same
    level, from their integer coordinates ``<a>_x`` .. ``<b>_z``."""
    near2 = far2 = F.lit(0.0)
    for ax in AXES:
        d = F.abs(F.col(f"{a}_{ax}") - F.col(f"{b}_{ax}"))
        near2 = near2 + F.pow(F.greatest(d - 1, F.lit(0)) * side, 2)
        far2 = far2 + F.pow((d + 1) * side, 2)
    return F.sqrt(near2), F.sqrt(far2)


def links(pos: DataFrame, radius_km: float = 1.0) -> DataFrame:
    """Edges (src, dst) whose components are the groups: stars inside grid
    cells and one edge between the leaders of each pair of linked cells."""
    if radius_km < 0:
        raise ValueError("radius_km must be >= 0")
    chord = 2 * EARTH_RADIUS_KM * math.sin(min(radius_km / (2 * EARTH_RADIUS_KM), math.pi / 2))
    side = max(chord / math.sqrt(3) * (1 - 1e-9), 1e-9)
    fine = side / 2 ** LEVELS
    x, y, z = _xyz(F.col("lat"), F.col("lon"))
    pts = pos.select(
        "station_id", "lat", "lon",
        *[F.floor(v / fine).alias(f"f_{ax}") for v, ax in zip((x, y, z), AXES)],
    )

    def at(level: int, prefix: str) -> list[Column]:
        shift = 2 ** (LEVELS - level)
        return [F.floor(F.col(f"f_{ax}") / shift).alias(f"{prefix}_{ax}") for ax in AXES]

    # Each step's small tables are checkpointed, so later levels do not
    # re-run earlier ones and the plan does not grow with the levels.
    work_dir(pos.sparkSession)
    pts = pts.select("*", *at(0, "c")).checkpoint()
    cell = [f"c_{ax}" for ax in AXES]
    leaders = pts.groupBy(*cell).agg(F.min("station_id").alias("leader")).checkpoint()
    star = pts.join(leaders, cell).select(F.col("station_id").alias("src"), F.col("leader").alias("dst"))

    # Nearby pairs of occupied cells (A, B), from the cells, not the points.
    offsets = F.array(*[F.struct(*[F.lit(v).alias(ax) for v, ax in zip(o, AXES)]) for o in FORWARD_OFFSETS])
    a_cells = leaders.select(*[F.col(c).alias(f"a{c[1:]}") for c in cell], F.col("leader").alias("a_leader"))
    probes = a_cells.select("*", F.explode(offsets).alias("_o")).select(
        "a_leader", *[F.col(f"a_{ax}") for ax in AXES],
        *[(F.col(f"a_{ax}") + F.col(f"_o.{ax}")).alias(f"b_{ax}") for ax in AXES])
    b_cells = leaders.select(*[F.col(c).alias(f"b{c[1:]}") for c in cell], F.col("leader").alias("b_leader"))
    pairs = probes.join(b_cells, [f"b_{ax}" for ax in AXES]).select("a_leader", "b_leader")

    linked = None
    undecided = pairs.select("a_leader", "b_leader").checkpoint()
    for level in range(1, LEVELS + 1):
        h = side / 2 ** level
        occ = pts.select(*at(level, "s"), *at(0, "c")).distinct().join(leaders, cell).select(
            "leader", *[f"s_{ax}" for ax in AXES])
        sa = occ.select(F.col("leader").alias("a_leader"), *[F.col(f"s_{ax}").alias(f"sa_{ax}") for ax in AXES])
        sb = occ.select(F.col("leader").alias("b_leader"), *[F.col(f"s_{ax}").alias(f"sb_{ax}") for ax in AXES])
        if level == 1:
            cand = undecided.join(sa, "a_leader").join(sb, "b_leader")
        else:
            # Children of the previous level's undecided sub-cell pairs.
            cand = undecided.join(sa, "a_leader").where(
                F.expr(" AND ".join(f"floor(sa_{ax} / 2) = pa_{ax}" for ax in AXES))
            ).join(sb, "b_leader").where(
                F.expr(" AND ".join(f"floor(sb_{ax} / 2) = pb_{ax}" for ax in AXES)))
        near, far = _box_chords(h, "sa", "sb")
        cand = cand.select("a_leader", "b_leader", *[f"sa_{ax}" for ax in AXES],
                           *[f"sb_{ax}" for ax in AXES], near.alias("_near"), far.alias("_far"))
        cand = cand.checkpoint()
        sure = cand.where(F.col("_far") <= F.lit(chord)).select("a_leader", "b_leader").distinct()
        linked = (sure if linked is None else linked.unionByName(sure).distinct()).checkpoint()
        undecided = cand.where((F.col("_near") <= F.lit(chord)) & (F.col("_far") > F.lit(chord))).join(
            linked, ["a_leader", "b_leader"], "left_anti").select(
            "a_leader", "b_leader",
            *[F.col(f"sa_{ax}").alias(f"pa_{ax}") for ax in AXES],
            *[F.col(f"sb_{ax}").alias(f"pb_{ax}") for ax in AXES]).checkpoint()

    # Exact tests only for stations inside still-undecided finest sub-cells.
    fp = pts.join(leaders, cell).select("station_id", "lat", "lon", "leader", *[f"f_{ax}" for ax in AXES])
    pa = fp.select(F.col("leader").alias("a_leader"), F.col("lat").alias("alat"), F.col("lon").alias("alon"),
                   *[F.col(f"f_{ax}").alias(f"pa_{ax}") for ax in AXES])
    pb = fp.select(F.col("leader").alias("b_leader"), F.col("lat").alias("blat"), F.col("lon").alias("blon"),
                   *[F.col(f"f_{ax}").alias(f"pb_{ax}") for ax in AXES])
    tested = undecided.join(pa, ["a_leader", *[f"pa_{ax}" for ax in AXES]]).join(
        pb, ["b_leader", *[f"pb_{ax}" for ax in AXES]]).where(
        haversine_km("alat", "alon", "blat", "blon") <= F.lit(radius_km)).select("a_leader", "b_leader")
    cells_linked = linked.unionByName(tested).distinct()
    return star.unionByName(cells_linked.select(F.col("a_leader").alias("src"), F.col("b_leader").alias("dst")))


def colocated_station_groups(inv: DataFrame, radius_km: float = 1.0) -> DataFrame:
    """(station_id, group_id, group_size) for every positioned station;
    group_id is the smallest station_id of its group."""
    pos = station_positions(inv)
    comp = connected_components(pos.select(F.col("station_id").alias("id")), links(pos, radius_km))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comp.join(sizes, "component").select(
        F.col("id").alias("station_id"), F.col("component").alias("group_id"), "group_size")
