"""Secrets in texts: known forms, and strings that look random.

Known forms are assignments to a password-like name, access key ids and long
hexadecimal strings. Beyond them, every long unbroken string is tested: its
encoding is inferred (hexadecimal, base 32, letters and digits, base 64), and
three tests ask whether its signs could be random in that alphabet: a
chi-squared test of uniform use, a runs test of the order of high and low
signs, and a serial-correlation test of neighbours. If the whole string does
not look random, its parts between separators are tested: a key may be one
step of a path or follow a prefix. Ordinary words and names
fail them, but a short one can pass by luck. So the evidence against ordinary
text is also weighed: how much likelier the string is under the uniform
alphabet than as ordinary text, where small letters, capitals and digits keep
together. The letter frequencies of ordinary text are taken from the rest of
its document, without any string that looks random, so that a list of keys does
not pass for ordinary; where little is left, fixed ones fill in. That ratio is a valid p-value that shrinks with length, and
over all strings of a document the Benjamini-Hochberg procedure bounds the
share of false findings.

Positions count code points; ends are exclusive. A null or empty text has no
spans. Repeated rows get equal spans; an empty table gives an empty result;
extra columns pass through unchanged.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

#: The known forms, in the order in which spans with one start are listed.
KINDS = ["assign", "access", "hex", "random"]
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_NAMES = re.compile(r"passw|secret|token|api", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
#: An equals sign belongs to a string only as padding at its end.
_LONG = re.compile(r"[A-Za-z0-9+/_-]{20,}(?:=+(?![A-Za-z0-9+/_-]))?")
_PARTS = [re.compile(signs + "{20,}=*") for signs in ("[A-Za-z0-9_-]", "[A-Za-z0-9+/]", "[A-Za-z0-9]")]
ENCODINGS = {
    "hex": "0123456789abcdef", "upper hex": "0123456789ABCDEF", "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "upper": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ", "lower": "0123456789abcdefghijklmnopqrstuvwxyz",
    "alphanumeric": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "base64url": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
}
#: How often each sign stands among 1,000 letters, digits or joining signs of ordinary text, about.
_LETTERS = dict(zip("abcdefghijklmnopqrstuvwxyz", (
    80, 15, 30, 40, 140, 15, 20, 35, 75, 4, 8, 45, 27, 75, 65, 25, 4, 65, 70, 70, 35, 13, 13, 3, 12, 6)))
_USUAL = {"letter": _LETTERS, "digit": dict.fromkeys("0123456789", 100), "joint": {"-": 450, "/": 250, "_": 250, "+": 50}}
#: Those frequencies weigh as much as so many signs of the document.
_USUAL_SIGNS = 100
_PLACES = {name: {c: i for i, c in enumerate(signs)} for name, signs in ENCODINGS.items()}


def _normal_tail(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def randomness(places: np.ndarray, size: int) -> tuple[float, float, float]:
    """p-values of the three tests for signs at ``places`` of an alphabet of
    ``size`` signs; small means not random."""
    n = len(places)
    counts = np.bincount(places, minlength=size)
    chi = float(((counts - n / size) ** 2).sum() * size / n)
    # Wilson and Hilferty's cube-root form of the chi-squared tail.
    free = size - 1
    z = ((chi / free) ** (1 / 3) - (1 - 2 / (9 * free))) / math.sqrt(2 / (9 * free))
    uniform = 0.5 * math.erfc(z / math.sqrt(2))
    high = places >= size / 2
    h, low = int(high.sum()), n - int(high.sum())
    if not h or not low:
        return uniform, 0.0, 0.0
    runs, mean = 1 + int((high[1:] != high[:-1]).sum()), 1 + 2 * h * low / n
    spread = (mean - 1) * (mean - 2) / (n - 1)
    order = _normal_tail((runs - mean) / math.sqrt(spread)) if spread > 0 else 1.0
    centred = places - places.mean()
    square = float((centred ** 2).sum())
    serial = _normal_tail(float((centred[1:] * centred[:-1]).sum()) / square * math.sqrt(n)) if square else 0.0
    return uniform, order, serial


def looks_random(body: str, passing: float) -> tuple[int, bool]:
    """The size of the smallest alphabet that has all signs of the string (0 if
    none has), and whether the string passes the battery in it."""
    signs = set(body)
    encoding = next((e for e, places in _PLACES.items() if signs <= places.keys()), None)
    if encoding is None:
        return 0, False
    size, places = len(ENCODINGS[encoding]), _PLACES[encoding]
    return size, min(randomness(np.array([places[c] for c in body]), size)) >= passing / 3


def _candidates(text: str, passing: float) -> list[tuple[int, int, str, int, bool]]:
    """(start, end, signs without padding, alphabet size, random) of every long
    string, and of the parts of those that do not look random as a whole."""
    found = []
    for m in _LONG.finditer(text):
        body = m[0].rstrip("=")
        size, random = looks_random(body, passing)
        found.append((m.start(), m.end(), body, size, random))
        if random or body.isalnum():
            continue
        # Steps of a path first, then what stands between hyphens; each part once.
        parts = dict.fromkeys(p.span() for pattern in _PARTS for p in pattern.finditer(m[0]) if p[0] != m[0])
        taken: list[tuple[int, int]] = []
        for start, end in parts:
            if all(end <= a or b <= start for a, b in taken):
                part = m[0][start:end].rstrip("=")
                size, random = looks_random(part, passing)
                found.append((m.start() + start, m.start() + end, part, size, random))
                if random:
                    taken.append((start, end))
    return found


def _step(before: str, sign: str) -> float:
    """Log probability in ordinary text that a sign of this kind follows the one before."""
    if before.isupper():
        return math.log(0.45 if sign.isalpha() else 0.05)
    same = (before.islower(), before.isdigit()) == (sign.islower(), sign.isdigit()) and not sign.isupper()
    return math.log(0.9 if same else 0.1 / 3)


def _ordinary(text: str, without: list[str]) -> dict[str, float]:
    """Log share of every sign among the signs of its kind, in a text without some strings."""
    seen = Counter(text.lower())
    for string in without:
        seen.subtract(string.lower())
    shares = {}
    for usual in _USUAL.values():
        total = sum(seen[c] for c in usual) + _USUAL_SIGNS * sum(usual.values()) / 1000
        shares |= {c: math.log((seen[c] + _USUAL_SIGNS * share / 1000) / total) for c, share in usual.items()}
    return shares


def random_strings(text: str, passing: float = 0.01, false_share: float = 0.01) -> list[tuple[int, int]]:
    """Spans of strings that pass the battery and survive the false-discovery control."""
    found = _candidates(text, passing)
    if not found:
        return []
    share = _ordinary(text, [body for _, _, body, _, random in found if random])
    tested = []
    for start, end, body, size, random in found:
        ordinary = sum(share[c] for c in body.lower()) + sum(map(_step, body, body[1:]))
        tested.append((-len(body) * math.log(size) - ordinary if size else 0.0, start, end, random))
    tested.sort(reverse=True)
    bound = [-math.log(false_share * (i + 1) / len(tested)) for i in range(len(tested))]
    last = max((i for i, (x, *_) in enumerate(tested) if x >= bound[i]), default=-1)
    return sorted((start, end) for _, start, end, random in tested[:last + 1] if random)


def secret_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of everything found, by start, then in the order of KINDS."""
    spans = []
    if _NAMES.search(text):
        spans += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    spans += [("hex", *m.span()) for m in _HEX.finditer(text)]
    known = list(spans)
    spans += [("random", a, b) for a, b in random_strings(text) if all(b <= s or e <= a for _, s, e in known)]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


@F.arrow_udf(ArrayType(StructType([
    StructField("kind", StringType()), StructField("start", IntegerType()), StructField("end", IntegerType())])))
def _spans(texts: pa.Array) -> pa.Array:
    found = [[dict(zip(("kind", "start", "end"), s)) for s in secret_spans(t or "")] for t in texts.to_pylist()]
    return pa.array(found, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))


def find_secrets(text: Column) -> Column:
    """An array of (kind, start, end) for each text."""
    return _spans(text)
