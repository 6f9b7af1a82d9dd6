"""The station inventory: one row per logger deployment and season.

Nothing makes (year, station_id) unique and rows may repeat; every operator
keeps repeats unless it says otherwise. The inventory is small next to the
readings, so joins against it are left to adaptive execution, which
broadcasts it when its measured size allows and shuffles otherwise.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loggerlab.functions.numbers import na_text, plain_number_text
from loggerlab.functions.text import cut_with_ellipsis, normalize_name, station_label, wrap_words
from loggerlab.operators.ordering import ordered_position, sorted_slice

#: Pages that end by this row are found without sorting the table.
NEAR_ROWS = 10_000
PAGE_SIZES = (5, 10, 25, 100)
# Station ids are numbered within ranges of this many ids.
ID_RANGE = 4096


def years_active(inv: DataFrame) -> DataFrame:
    """Per station_id (null is a station of its own): its rows' years,
    ascending with repeats, joined by ', '; a null year is written NA.

    Rows are first counted per (station, year), so the list built per
    station has one entry per distinct year, not per row."""
    per_year = inv.groupBy("station_id", "year").agg(F.count(F.lit(1)).alias("_k"))
    lists = per_year.groupBy("station_id").agg(
        F.array_sort(F.collect_list(F.struct("year", "_k"))).alias("_ys")
    )
    text = F.array_join(
        F.flatten(
            F.transform(
                "_ys",
                lambda y: F.array_repeat(F.coalesce(y["year"].cast("string"), F.lit("NA")), y["_k"].cast("int")),
            )
        ),
        ", ",
    )
    return lists.select("station_id", text.alias("years_active"))


def enrich_inventory(inv: DataFrame) -> DataFrame:
    """Each inventory row with ``years_active`` of its station; columns
    ordered year, years_active, then the rest."""
    years = years_active(inv).withColumnRenamed("station_id", "_sid")
    joined = inv.join(years, inv["station_id"].eqNullSafe(years["_sid"]), "left")
    rest = [c for c in inv.columns if c != "year"]
    return joined.select("year", "years_active", *rest)


def stations_for_year(inv: DataFrame, year: int) -> DataFrame:
    """The enriched inventory rows of one season."""
    return enrich_inventory(inv).where(F.col("year") == F.lit(year))


def station_lookup(inv: DataFrame, year: int, station_id: int) -> DataFrame:
    """The enriched inventory rows of one station-season: none, one or several."""
    return enrich_inventory(inv).where(
        (F.col("year") == F.lit(year)) & (F.col("station_id") == F.lit(station_id))
    )


def carry_over_stations(inv: DataFrame, from_year: int, to_year: int) -> DataFrame:
    """For each distinct station of ``from_year``: kept when active in
    ``to_year``, else it falls back to that season's smallest station_id."""
    src = inv.where((F.col("year") == from_year) & F.col("station_id").isNotNull()).select(
        "station_id").distinct()
    dst_rows = inv.where((F.col("year") == to_year) & F.col("station_id").isNotNull())
    dst = dst_rows.select(F.col("station_id").alias("_to")).distinct()
    fallback = dst_rows.select(F.min("station_id")).scalar()
    joined = src.join(dst, src["station_id"] == dst["_to"], "left")
    kept = F.col("_to").isNotNull()
    return joined.select(
        "station_id",
        F.when(kept, F.col("station_id")).otherwise(fallback).alias("to_station_id"),
        kept.alias("kept"),
    )


def stations_with_data(inv: DataFrame, rd: DataFrame, present: bool = True) -> DataFrame:
    """Inventory rows that have readings (or, with ``present=False``, none).

    The readings are reduced to their distinct (year, station_id) first,
    combined on the map side, so the join side is small."""
    keys = rd.select("year", "station_id").distinct()
    return inv.join(keys, ["year", "station_id"], "left_semi" if present else "left_anti")


def station_bounds(inv: DataFrame) -> DataFrame:
    """Min and max latitude and longitude over all rows; a null anywhere in a
    column makes both of that column's bounds null."""
    n = F.count(F.lit(1))

    def guarded(agg, c: str) -> Column:
        return F.when(F.count(c) == n, agg(c))

    return inv.agg(
        guarded(F.min, "latitude").alias("min_lat"),
        guarded(F.max, "latitude").alias("max_lat"),
        guarded(F.min, "longitude").alias("min_lng"),
        guarded(F.max, "longitude").alias("max_lng"),
    )


def _count_by_year(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy("year").agg(F.count(F.lit(1)).alias(name))


def year_counts(inv: DataFrame, rd: DataFrame) -> DataFrame:
    """Per year in either table: inventory rows (not distinct stations) and
    readings; a missing side gives 0; a null year is a row of its own."""
    a = _count_by_year(inv, "n_stations")
    b = _count_by_year(rd, "n_observations").withColumnRenamed("year", "_y")
    j = a.join(b, a["year"].eqNullSafe(b["_y"]), "full_outer")
    return j.select(
        F.coalesce(F.col("year"), F.col("_y")).alias("year"),
        F.coalesce(F.col("n_stations"), F.lit(0)).cast("bigint").alias("n_stations"),
        F.coalesce(F.col("n_observations"), F.lit(0)).cast("bigint").alias("n_observations"),
    )


def _distinct_with_null(c: str) -> Column:
    return F.count_distinct(c) + F.max(F.col(c).isNull().cast("int"))


def inventory_counts(inv: DataFrame) -> DataFrame:
    """Rows (loggers), distinct stations and distinct years; null counts as a value."""
    return inv.agg(
        F.count(F.lit(1)).alias("n_loggers"),
        F.coalesce(_distinct_with_null("station_id"), F.lit(0)).cast("bigint").alias("n_stations"),
        F.coalesce(_distinct_with_null("year"), F.lit(0)).cast("bigint").alias("n_years"),
    )


def latest_year(inv: DataFrame) -> DataFrame:
    """The most recent non-null year, the dashboard's default season."""
    return inv.agg(F.max("year").cast("int").alias("year"))


def station_options(inv: DataFrame, year: int) -> DataFrame:
    """The station picker of a season: 'Station <id>: <name>' per row,
    positioned by station_id (nulls last)."""
    rows = inv.where(F.col("year") == F.lit(year)).select(
        station_label().alias("label"), "station_id"
    )
    # Two levels: ranges of ids, then ids, so no window holds all stations.
    ranges = F.floor(F.col("station_id") / F.lit(ID_RANGE))
    out = ordered_position(rows, ["station_id"], buckets=[ranges, F.col("station_id")], levels=[1, 1])
    return out.select("position", "label", "station_id")


def random_station(inv: DataFrame, year: int | None = None, seed: int = 0) -> DataFrame:
    """One station of a season (default: the latest), chosen by a seeded
    hash of the station ids: repeatable, and any station can be drawn. One
    pass with constant state; no sort."""
    season = F.lit(year) if year is not None else inv.select(F.max("year")).scalar()
    rows = inv.where((F.col("year") == season) & F.col("station_id").isNotNull())
    pick = rows.agg(
        F.min_by("station_id", F.xxhash64(F.lit(seed), F.col("station_id"))).alias("station_id")
    )
    return pick.where(F.col("station_id").isNotNull()).select(
        season.cast("int").alias("year"), "station_id"
    )


def inventory_page(inv: DataFrame, order_by: str, page: int = 0, size: int = 5) -> DataFrame:
    """One page of the sorted list: ordered by ``order_by`` then the other
    columns in table order, ascending, nulls last; rows at positions
    page*size+1 .. page*size+size. Of the first pages, tasks keep only the rows up
    to the page; deeper pages are cut out of the table sorted by ranges."""
    if size not in PAGE_SIZES:
        raise ValueError(f"size must be one of {PAGE_SIZES}")
    if order_by not in inv.columns:
        raise ValueError(f"unknown column {order_by!r}")
    if page < 0:
        raise ValueError("page must be >= 0")
    order = [F.col(order_by).asc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in inv.columns if c != order_by
    ]
    if (page + 1) * size > NEAR_ROWS:
        return sorted_slice(inv, order, page * size + 1, size)
    top = inv.orderBy(*order).limit((page + 1) * size)
    numbered = top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    return numbered.where(F.col("position") > page * size).select("position", *inv.columns)


def stringify_numeric(df: DataFrame) -> DataFrame:
    """Every numeric column as display text (plain digits or plain decimals,
    at most 6 fraction digits, no trailing zeros, never scientific)."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
            cols.append(plain_number_text(F.col(f.name), "bigint").alias(f.name))
        elif isinstance(f.dataType, T.NumericType):
            cols.append(plain_number_text(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def _contains_ci(c: Column, text: str) -> Column:
    return F.coalesce(F.lower(c).contains(F.lower(F.lit(text))), F.lit(False))


def filter_inventory(inv: DataFrame, filters: Mapping[str, str]) -> DataFrame:
    """Text rows whose chosen columns each contain the given text, ignoring
    case; an empty filter matches everything, a null value nothing else."""
    txt = stringify_numeric(inv)
    cond = F.lit(True)
    for c, text in filters.items():
        if c not in txt.columns:
            raise ValueError(f"unknown column {c!r}")
        if text:
            cond = cond & _contains_ci(F.col(c).cast("string"), text)
    return txt.where(cond)


def search_inventory(inv: DataFrame, text: str) -> DataFrame:
    """Text rows in which every space-separated term occurs in some column,
    ignoring case."""
    txt = stringify_numeric(inv)
    cond = F.lit(True)
    for term in [t for t in text.split(" ") if t]:
        any_col = F.lit(False)
        for c in txt.columns:
            any_col = any_col | _contains_ci(F.col(c).cast("string"), term)
        cond = cond & any_col
    return txt.where(cond)


def station_titles(inv: DataFrame, width: int = 80) -> DataFrame:
    """Chart titles: the picker label cut to ``width`` with a closing '...'."""
    label = station_label()
    return inv.select("year", "station_id", label.alias("label"),
                      cut_with_ellipsis(label, width).alias("title"))


def station_markers(inv: DataFrame, year: int, selected: int | None = None) -> DataFrame:
    """The map's points of a season with popup names cut at 50 and wrapped at 40."""
    rows = stations_for_year(inv, year)
    name = F.col("station_name")
    is_sel = F.lit(False) if selected is None else F.coalesce(
        F.col("station_id") == F.lit(selected), F.lit(False))
    return rows.select(
        "station_id", "latitude", "longitude", "years_active",
        is_sel.alias("is_selected"),
        cut_with_ellipsis(name, 50).alias("name_short"),
        wrap_words(name, 40).alias("name_wrapped"),
    )


ENRICHED_ORDER = [
    "year", "years_active", "station_id", "station_name", "latitude", "longitude",
    "county", "logger_sn", "notes",
]


def station_info_long(inv: DataFrame) -> DataFrame:
    """Each enriched row as nine (position, name, value) text rows; numbers
    as plain decimals, nulls kept."""
    enriched = enrich_inventory(inv).select(*ENRICHED_ORDER)
    items = F.array(*[
        F.struct(F.lit(i).alias("position"), F.lit(c).alias("name"),
                 text.cast("string").alias("value"))
        for i, (c, text) in enumerate(zip(ENRICHED_ORDER, _text_columns(enriched)), start=1)
    ])
    return enriched.select("year", "station_id", F.explode(items).alias("_kv")).select(
        "year", "station_id", "_kv.position", "_kv.name", "_kv.value"
    )


def _text_columns(df: DataFrame) -> list[Column]:
    types = dict(df.dtypes)
    out = []
    for c in ENRICHED_ORDER:
        t = types[c]
        if t in ("int", "bigint", "smallint", "tinyint"):
            out.append(plain_number_text(F.col(c), "bigint"))
        elif t in ("double", "float") or t.startswith("decimal"):
            out.append(plain_number_text(F.col(c)))
        else:
            out.append(F.col(c))
    return out


def download_manifest(inv: DataFrame, rd: DataFrame, prefix: str = "wav") -> DataFrame:
    """Every download offered, with its caption: one file per station-season,
    one archive per season and the inventory list."""
    stations = inv.groupBy("year", "station_id").agg(F.min("station_name").alias("_name"))
    station_rows = stations.select(
        F.lit("station").alias("scope"), "year", "station_id",
        F.concat(F.lit("Data for selected site: "), na_text(F.col("year")), F.lit(", Station #"),
                 na_text(F.col("station_id")), F.lit(": "), na_text(F.col("_name"))).alias("caption"),
        F.concat(na_text(F.col("year")), F.lit(f" {prefix} thermistor data for station "),
                 na_text(F.col("station_id")), F.lit(".csv")).alias("file_name"),
    )
    counts = year_counts(inv, rd)
    year_rows = counts.select(
        F.lit("year").alias("scope"), "year", F.lit(None).cast("bigint").alias("station_id"),
        F.concat(F.lit("Data for all sites in "), na_text(F.col("year")), F.lit(": "),
                 F.col("n_stations").cast("string"), F.lit(" stations, "),
                 F.format_number(F.col("n_observations"), 0), F.lit(" observations")).alias("caption"),
        F.concat(na_text(F.col("year")), F.lit(f" {prefix} thermistor data.zip")).alias("file_name"),
    )
    totals = inventory_counts(inv)
    inv_row = totals.select(
        F.lit("inventory").alias("scope"), F.lit(None).cast("int").alias("year"),
        F.lit(None).cast("bigint").alias("station_id"),
        F.concat(F.lit("Logger list: "), F.col("n_loggers").cast("string"), F.lit(" loggers deployed at "),
                 F.col("n_stations").cast("string"), F.lit(" stations over "),
                 F.col("n_years").cast("string"), F.lit(" years")).alias("caption"),
        F.lit(f"{prefix} thermistor list.csv").alias("file_name"),
    )
    return station_rows.unionByName(year_rows).unionByName(inv_row)


def inventory_duplicates(inv: DataFrame) -> DataFrame:
    """Station-seasons listed more than once: row count, distinct rows
    (null equal to null) and whether all rows are exact repeats."""
    per_row = inv.groupBy(*inv.columns).agg(F.count(F.lit(1)).alias("_k"))
    agg = per_row.groupBy("year", "station_id").agg(
        F.sum("_k").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct")
    )
    return agg.where(F.col("n_rows") >= 2).select(
        "year", "station_id", "n_rows", "n_distinct", (F.col("n_distinct") == 1).alias("exact_repeat")
    )


def name_variants(inv: DataFrame) -> DataFrame:
    """Stations whose name differs across rows: distinct exact names,
    distinct names after NFC, lower case and space normalization, and rows
    without a name."""
    rows = inv.where(F.col("station_id").isNotNull())
    names = rows.groupBy("station_id", "station_name").agg(F.count(F.lit(1)).alias("_k"))
    named = names.withColumn(
        "_norm", F.when(F.col("station_name").isNotNull(), normalize_name(F.col("station_name")))
    )
    agg = named.groupBy("station_id").agg(
        F.count("station_name").alias("n_names"),
        F.count_distinct("_norm").alias("n_normalized"),
        F.coalesce(F.sum(F.when(F.col("station_name").isNull(), F.col("_k"))), F.lit(0))
        .cast("bigint").alias("n_null_names"),
    )
    keep = (F.col("n_names") > 1) | ((F.col("n_null_names") > 0) & (F.col("n_names") > 0))
    return agg.where(keep).select("station_id", "n_names", "n_normalized", "n_null_names")
