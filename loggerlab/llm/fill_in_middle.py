"""Fill-in-the-middle training texts: a document's middle part is moved to its end.

A text is cut into units (a run of the letters A-Z in either case, or any one
other character). A hash of the document's id draws the two cuts, whether the
document stays plain, and the order of its parts:

    psm    <P>prefix<S>suffix<M>middle
    spm    <S>suffix<P>prefix<M>middle

Texts that contain one of the marks stay plain, so the parts can always be told
apart again. Documents are not rebuilt in memory: each part is emitted in pieces
of two thousand units or so, with the document and the place in its output as key.
One shuffle brings a document's pieces together, a sort puts them in order, and
they stream through to the reader (``texts``, ``checked``). Sorting the same
pieces by the place that their marks give them restores the original.

A null text counts as empty and stays plain, a null id counts as empty text in
the hash. Repeated rows are documents of their own with equal results. An empty
table gives an empty result. Extra columns are ignored.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = MARKS = "<P>", "<S>", "<M>"
#: Units in one piece, and characters looked at in one go.
PIECE_UNITS = 2_048
_BLOCK = 1 << 20

_DOCUMENT = "row long, id string, n_units long, form string, prefix_chars long, middle_chars long"
_PIECES = pa.schema([("row", pa.int64()), ("id", pa.string()), ("n_units", pa.int64()), ("form", pa.string()),
                     ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("place", pa.int64()), ("text", pa.string())])


def _starts(text: str, after_letter: bool = False) -> np.ndarray:
    """Where units start in ``text``; ``after_letter`` says what stands before it."""
    signs = np.frombuffer(text.encode("utf-32-le"), "<u4")
    letter = ((signs | 32) >= 97) & ((signs | 32) <= 122)
    before = np.concatenate([[after_letter], letter[:-1]])
    return np.flatnonzero(~(letter & before))


def unit_marks(text: str, step: int = PIECE_UNITS) -> tuple[int, list[int]]:
    """The number of units, and where every ``step``-th one starts."""
    n, marks = 0, []
    for at in range(0, len(text), _BLOCK):
        last = text[at - 1:at]
        starts = _starts(text[at:at + _BLOCK], last.isascii() and last.isalpha())
        marks += (at + starts[-n % step::step]).tolist()
        n += len(starts)
    return n, marks


def _place_of(text: str, unit: int, n: int, marks: list[int], step: int) -> int:
    """Where the unit of that number starts; the text's length for the one after the last."""
    if unit == n:
        return len(text)
    first = marks[unit // step]
    end = marks[unit // step + 1] if unit // step + 1 < len(marks) else len(text)
    ahead = unit % step
    for at in range(first, end, _BLOCK):
        last = text[at - 1:at] if at > first else ""
        starts = _starts(text[at:min(at + _BLOCK, end)], last.isascii() and last.isalpha())
        if ahead < len(starts):
            return at + int(starts[ahead])
        ahead -= len(starts)
    raise ValueError("no such unit")


def arrangement(text: str, doc_id: str, seed: int, plain_percent: int, spm_percent: int,
                step: int = PIECE_UNITS) -> tuple[int, str, int | None, int | None, Iterator[str]]:
    """Units, form, characters of the prefix and of the middle, and the output in pieces."""
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[at:at + 8], 16) for at in range(0, 32, 8))
    n, marks = unit_marks(text, step)

    def pieces(a: int, b: int) -> Iterator[str]:
        cuts = [a, *marks[np.searchsorted(marks, a, "right"):np.searchsorted(marks, b)], b]
        return (text[x:y] for x, y in zip(cuts, cuts[1:]) if x < y)

    if not text or any(m in text for m in MARKS) or h3 % 100 >= 100 - plain_percent:
        return n, "plain", None, None, pieces(0, len(text))
    a, b = (_place_of(text, u, n, marks, step) for u in sorted((h1 % (n + 1), h2 % (n + 1))))
    form = "spm" if h4 % 100 < spm_percent else "psm"
    parts = {PREFIX: (0, a), MIDDLE: (a, b), SUFFIX: (b, len(text))}
    order = (SUFFIX, PREFIX, MIDDLE) if form == "spm" else (PREFIX, SUFFIX, MIDDLE)
    return n, form, a, b - a, (p for mark in order for p in (mark, *pieces(*parts[mark])))


def arranged(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1, plain_percent: int = 10,
             spm_percent: int = 20) -> DataFrame:
    """The output of every document in pieces, those of a document together and in
    order: the document (row, id, n_units, form, prefix_chars, middle_chars), the
    piece's place and its text. Empty documents have one empty piece."""
    def emit(batches):
        for batch in batches:
            rows, size = [], 0
            for row, doc_id, text in zip(*(batch[c] for c in ("row", "id", "text"))):
                *head, pieces = arrangement(text.as_py() or "", doc_id.as_py() or "", seed, plain_percent, spm_percent)
                place = -1
                for place, piece in enumerate(pieces):
                    rows.append((row.as_py(), doc_id.as_py(), *head, place, piece))
                    size += len(piece)
                    if size > 4 << 20:
                        yield _batch(rows, _PIECES)
                        rows, size = [], 0
                if place < 0:
                    rows.append((row.as_py(), doc_id.as_py(), *head, 0, ""))
            if rows:
                yield _batch(rows, _PIECES)

    source = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"))
    return source.mapInArrow(emit, f"{_DOCUMENT}, place long, text string").repartition("row").sortWithinPartitions("row", "place")


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _documents(batches) -> Iterator[Iterator[tuple]]:
    """The rows of each document, in order, as they come."""
    rows = (row for b in batches for row in zip(*(c.to_pylist() if c.type != pa.string() else (v.as_py() for v in c) for c in b.columns)))
    return (group for _, group in itertools.groupby(rows, key=lambda row: row[0]))


def texts(pieces: DataFrame) -> DataFrame:
    """(id, form, text): the finished training texts, one row for each document."""
    schema = pa.schema([("id", pa.string()), ("form", pa.string()), ("text", pa.string())])

    def join(batches):
        for document in _documents(batches):
            ids, forms, parts = zip(*((piece[1], piece[3], piece[7]) for piece in document))
            yield _batch([(ids[0], forms[0], "".join(parts))], schema)

    return pieces.mapInArrow(join, "id string, form string, text string")


def checked(pieces: DataFrame) -> DataFrame:
    """One row for each document: its columns, the SHA-256 of its output
    (``output_sha256``) and that of the text restored from it (``restored_sha256``).
    Both are taken piece by piece; between them the pieces are only sorted anew."""
    routed = pa.schema([*_PIECES, ("part", pa.int64()), ("output_sha256", pa.string())])
    final = pa.schema([*list(_PIECES)[:6], ("output_sha256", pa.string()), ("restored_sha256", pa.string())])
    original = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}

    def read_output(batches):
        rows, size = [], 0
        for document in _documents(batches):
            digest, part = hashlib.sha256(), 0
            for piece in document:
                digest.update(piece[7].encode())
                if piece[3] != "plain" and piece[7] in original:
                    part = original[piece[7]]
                    continue
                rows.append((*piece, part, None))
                size += len(piece[7])
                if size > 4 << 20 or len(rows) > 10_000:
                    yield _batch(rows, routed)
                    rows, size = [], 0
            rows.append((*piece[:6], 0, "", len(original), digest.hexdigest()))
        if rows:
            yield _batch(rows, routed)

    def read_restored(batches):
        rows = []
        for document in _documents(batches):
            digest = hashlib.sha256()
            for piece in document:
                digest.update(piece[7].encode())
            rows.append((*piece[:6], piece[9], digest.hexdigest()))
            if len(rows) == 10_000:
                yield _batch(rows, final)
                rows = []
        if rows:
            yield _batch(rows, final)

    restored = pieces.mapInArrow(read_output, f"{_DOCUMENT}, place long, text string, part long, output_sha256 string")
    return restored.sortWithinPartitions("row", "part", "place").mapInArrow(
        read_restored, f"{_DOCUMENT}, output_sha256 string, restored_sha256 string")
