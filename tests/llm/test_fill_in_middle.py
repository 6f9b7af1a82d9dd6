"""Rearranged texts equal plainly built ones, and restoring gives the originals."""

import hashlib
import random
import re

from loggerlab.llm import fill_in_middle, jobs

UNITS = re.compile("[A-Za-z]+|[^A-Za-z]", re.S)


def plainly(doc_id, text):
    """(n, form, prefix_chars, middle_chars, output), built on the whole text."""
    units, digest = UNITS.findall(text), hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    n = len(units)
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in (0, 8, 16, 24))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if h4 % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def _texts():
    rng = random.Random(3)
    signs = ["a", "Zebra", "é", " ", "\n", "1", "<", "P", ">", "\U0001F600", "ḱ", "ſ", "K", "\x00", "word "]
    texts = [None, "", "<P>", "a<S", "same text", "same text", "x" * 9_000, " " * 9_000, "ab1 " * 9_000]
    return texts + ["".join(rng.choices(signs, k=rng.randrange(1, 400))) for _ in range(150)]


def test_job_equals_plain_texts(spark, tmp_path):
    rows = list(enumerate(_texts()))
    spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, form string").repartition(3).write.parquet(
        str(tmp_path / "documents.parquet"))
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    expected = []
    for i, t in rows:
        *head, output = plainly(i, t or "")
        expected.append((i, *head, sha(output), sha(t or "")))
    assert sorted(map(tuple, jobs.fill_in_middle_texts(spark, str(tmp_path)).collect())) == expected


def test_texts_come_out_whole(spark):
    rows = list(enumerate(_texts()))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = fill_in_middle.texts(fill_in_middle.arranged(docs)).collect()
    assert {int(r["id"]): (r["form"], r["text"]) for r in got} == {i: plainly(i, t or "")[1::3] for i, t in rows}
    assert fill_in_middle.checked(fill_in_middle.arranged(docs.limit(0))).count() == 0


def test_units_across_blocks(monkeypatch):
    monkeypatch.setattr(fill_in_middle, "_BLOCK", 7)
    for text in _texts():
        text = (text or "")[:2_000]
        starts = [m.start() for m in UNITS.finditer(text)]
        n, marks = fill_in_middle.unit_marks(text, 5)
        assert (n, marks) == (len(starts), starts[::5])
        assert [fill_in_middle._place_of(text, u, n, marks, 5) for u in range(n + 1)] == starts + [len(text)]
