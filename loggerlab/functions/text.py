"""Text expressions for labels, titles and map popups."""

from __future__ import annotations

import unicodedata

import pandas as pd

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loggerlab.functions.numbers import na_text


def station_label(station_id="station_id", station_name="station_name") -> Column:
    """'Station <id>: <name>' with NA for a null part; the name is unchanged."""
    sid = F.col(station_id) if isinstance(station_id, str) else station_id
    name = F.col(station_name) if isinstance(station_name, str) else station_name
    return F.concat(F.lit("Station "), na_text(sid), F.lit(": "), na_text(name))


def cut_with_ellipsis(text: Column, width: int) -> Column:
    """text if at most width code points, else its first width-3 followed by '...'."""
    if width < 4:
        raise ValueError("width must be at least 4")
    return F.when(
        F.char_length(text) > width, F.concat(F.substring(text, 1, width - 3), F.lit("..."))
    ).otherwise(text)


def wrap_words(text: Column, width: int) -> Column:
    """Greedy word wrap: lines of at most width characters filled with whole
    space-separated words, a longer word alone on its line, joined by a
    newline; leading and trailing spaces dropped."""
    # A line starts and ends with a non-space, has up to width characters and must
    # stand before a space or at the end; a word too long for any line is taken whole.
    pattern = rf"\S(?:.{{0,{width - 2}}}\S)?(?=\s|$)|\S+"
    trimmed = F.trim(text)
    return F.when(
        trimmed.isNotNull(),
        F.array_join(F.regexp_extract_all(trimmed, F.lit(pattern), 0), "\n"),
    )


@F.pandas_udf(T.StringType())
def _nfc(names: pd.Series) -> pd.Series:
    # Spark SQL has no Unicode normalization function; this is the only
    # Python step, run on Arrow batches of names.
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s))


def nfc(text: Column) -> Column:
    """Unicode NFC (composed) form of a string."""
    return _nfc(text)


def normalize_name(text: Column) -> Column:
    """NFC, lower case, trimmed, inner white-space runs collapsed to one space."""
    return F.trim(F.regexp_replace(F.lower(nfc(text)), r"\s+", " "))
