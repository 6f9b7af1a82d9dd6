"""Temperature bands of the two display schemes.

Bands are half-open intervals [lo, hi). Celsius limits are the Fahrenheit
limits converted and rounded to one place, so a reading near an edge can
change band with the unit. A band is assigned with a CASE expression, which
stays inside whole-stage codegen: no join is needed for seven fixed rows.
"""

from __future__ import annotations

from decimal import ROUND_HALF_EVEN, Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Band edges per scheme in degrees Fahrenheit: (band, lo, hi), lo inclusive.
# Brook trout suitability and the stream classification of the dashboard.
BANDS_F = {
    "btrout": [
        ("too_cold", 32.0, 52.0),
        ("optimal", 52.0, 61.0),
        ("acceptable", 61.0, 72.0),
        ("too_hot", 72.0, 100.0),
    ],
    "wtemp": [
        ("coldwater", 0.0, 72.0),
        ("coolwater", 72.0, 77.0),
        ("warmwater", 77.0, 100.0),
    ],
}

# Thermal classes from the maximum summer temperature: below COLD_LIMIT is
# coldwater, above WARM_LIMIT is warmwater, the limits themselves coolwater.
CLASS_LIMITS = {"F": (72.0, 77.0), "C": (22.2, 25.0)}

UNITS = ("F", "C")
SCHEMES = tuple(BANDS_F)


def check_unit(unit: str) -> str:
    if unit not in UNITS:
        raise ValueError(f"unit must be 'F' or 'C', got {unit!r}")
    return unit


def check_scheme(scheme: str) -> str:
    if scheme not in BANDS_F:
        raise ValueError(f"scheme must be one of {SCHEMES}, got {scheme!r}")
    return scheme


def temp_column(unit: str) -> str:
    """Name of the stored column for a unit."""
    return "temp_f" if check_unit(unit) == "F" else "temp_c"


def f_to_c_limit(value: float) -> float:
    """A Fahrenheit limit in Celsius, rounded half to even to one place."""
    c = (Decimal(str(value)) - 32) * 5 / 9
    return float(c.quantize(Decimal("0.1"), rounding=ROUND_HALF_EVEN))


def band_limits(scheme: str, unit: str) -> list[tuple[str, float, float]]:
    """(band, lo, hi) of a scheme in a unit."""
    rows = BANDS_F[check_scheme(scheme)]
    if check_unit(unit) == "F":
        return list(rows)
    return [(b, f_to_c_limit(lo), f_to_c_limit(hi)) for b, lo, hi in rows]


def band_of(temp, scheme: str, unit: str) -> Column:
    """The band holding temp, null when temp is null or outside all bands."""
    t = F.col(temp) if isinstance(temp, str) else temp
    expr = None
    for band, lo, hi in band_limits(scheme, unit):
        cond = (t >= F.lit(lo)) & (t < F.lit(hi))
        expr = F.when(cond, F.lit(band)) if expr is None else expr.when(cond, F.lit(band))
    return expr.otherwise(F.lit(None).cast("string"))


def thermal_class_of(summer_max, unit: str) -> Column:
    """coldwater / coolwater / warmwater from a summer maximum; null stays null."""
    cold, warm = CLASS_LIMITS[check_unit(unit)]
    m = F.col(summer_max) if isinstance(summer_max, str) else summer_max
    return (
        F.when(m.isNull(), F.lit(None).cast("string"))
        .when(m < cold, F.lit("coldwater"))
        .when(m > warm, F.lit("warmwater"))
        .otherwise(F.lit("coolwater"))
    )


def band_table(spark: SparkSession, scheme: str | None, unit: str) -> DataFrame:
    """The bands of a scheme as rows (scheme, position, band, lo, hi).

    Scheme None has no bands and gives an empty table."""
    schema = "scheme string, position int, band string, lo double, hi double"
    if scheme is None:
        return spark.createDataFrame([], schema)
    rows = [(scheme, i + 1, b, lo, hi) for i, (b, lo, hi) in enumerate(band_limits(scheme, unit))]
    return spark.createDataFrame(rows, schema)
