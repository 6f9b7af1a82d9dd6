"""Near-duplicate detection with SimHash fingerprints.

A document's fingerprint has a bit set where more than half of its shingle
hashes have it. Two documents are linked if their fingerprints differ in at
most ``max_distance`` bits, and linked documents form components.

To find the links, every fingerprint becomes a point: the number of set bits
in each of its 32 two-bit segments. The Manhattan distance of two points is
never more than the Hamming distance of their fingerprints. The coordinates
are dealt into G groups; a pair within distance r differs in at most r
groups, so it falls into the same cell of the grid over some G - r groups.
Joining within the cells of every such choice finds all pairs; those whose
points are too far apart are passed over, and the others are verified on the
fingerprints themselves. G is r + 3 at every size: for r = 4 a fingerprint has
35 cells, and even a billion fingerprints put fewer than a thousand in most.

Equal fingerprints are merged first. A cell with many fingerprints is split
into blocks, every pair of blocks is compared on its own, and of the links
within a block pair only as many are returned as connect the same
fingerprints, never all pairs of a group.

A null text counts as empty. A text without words has fingerprint zero, one
with fewer words than a shingle is hashed whole. Repeated rows share a
component, of which ``drop_near_copies`` keeps one row. An empty table gives
an empty result; extra columns pass through it untouched. A row with a null id belongs to its texts'
component, but its id never names one unless all ids in it are null.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loggerlab.operators.graph import component_stars
from loggerlab.plans.output import written

#: Fingerprints compared at once; a fuller cell is split into blocks of about half this size.
BLOCK = 1_000
#: Groups of coordinates that name a cell. More make cells smaller and more numerous; no number loses a link.
KEY_GROUPS = 3
_EVEN_BITS = np.uint64(0x5555555555555555)


def shingle_hashes(text: bytes, size: int) -> np.ndarray:
    """XXH64 (seed 42) of every run of ``size`` words, joined by spaces."""
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    joined = b" ".join(words)
    ends = list(itertools.accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-1]]
    digest = xxhash.xxh64_intdigest
    if len(words) <= size:
        return np.array([digest(joined, 42)], np.uint64)
    return np.fromiter((digest(joined[a:b - 1], 42) for a, b in zip(starts, ends[size - 1:])), np.uint64, len(words) - size + 1)


def fingerprint(text: bytes, size: int = 4) -> int:
    """The 64-bit fingerprint; bytes other than A-Z keep their case."""
    hashes = shingle_hashes(text, size)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 8_192):
        part = hashes[at:at + 8_192].astype(">u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def fingerprint_of(text: Column, shingle: int = 4) -> Column:
    """Each text's fingerprint as a signed 64-bit number."""
    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        out = [fingerprint(t or b"", shingle) for t in texts.cast(pa.binary()).to_pylist()]
        return pa.array(np.array(out, np.uint64).view(np.int64))

    return of(text)


def _points(values: np.ndarray) -> np.ndarray:
    """Set bits of each two-bit segment, as 32 two-bit numbers."""
    return (values & _EVEN_BITS) + ((values >> np.uint64(1)) & _EVEN_BITS)


def _cells(groups: int, distance: int) -> np.ndarray:
    """A mask of coordinates for every choice of ``groups - distance`` groups."""
    edges = np.linspace(0, 32, groups + 1).round().astype(int)
    part = [sum(3 << 2 * i for i in range(a, b)) for a, b in zip(edges, edges[1:])]
    return np.array([sum(c) for c in itertools.combinations(part, groups - distance)], np.uint64)


def _joined(a: np.ndarray, b: np.ndarray | None, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints of ``a`` and ``b`` (or within ``a``), cut down
    to a spanning forest."""
    all_of = a if b is None else np.concatenate([a, b])
    points = _points(all_of)
    split = len(a)
    left, right = (all_of, all_of) if b is None else (a, b)
    p, q = (points, points) if b is None else (points[:split], points[split:])
    # Coordinates are 0, 1 or 2: two of them are one apart if their lowest bits differ, else two if their highest do.
    apart = p[:, None] ^ q[None, :]
    one = apart & _EVEN_BITS
    two = (apart >> np.uint64(1)) & ~apart & _EVEN_BITS
    i, j = np.nonzero(np.bitwise_count(one) + 2 * np.bitwise_count(two) <= distance)
    if b is None:
        i, j = i[i < j], j[i < j]
    close = np.bitwise_count(left[i] ^ right[j]) <= distance
    i, j = i[close], j[close] + (0 if b is None else split)
    if len(i) > len(all_of):
        i, j = _forest(i, j, len(all_of))
    return all_of[i], all_of[j]


def _forest(i: np.ndarray, j: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Each node with the smallest node of its component."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[i], label[j])
        new = label.copy()
        np.minimum.at(new, label[i], low)
        np.minimum.at(new, label[j], low)
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    tied = np.nonzero(label != np.arange(n))[0]
    return tied, label[tied]


def links(distinct: DataFrame, distance: int = 4, block: int = BLOCK) -> DataFrame:
    """(src, dst): pairs of values in column ``fingerprint`` (distinct) that
    differ in at most ``distance`` bits; enough of them to connect all that are."""
    masks = _cells(distance + KEY_GROUPS, distance)

    @F.arrow_udf("array<long>")
    def cells(values: pa.Array) -> pa.Array:
        points = _points(values.to_numpy(zero_copy_only=False).view(np.uint64))
        keys = (points[:, None] & masks).view(np.int64)
        return pa.ListArray.from_arrays(np.arange(len(points) + 1, dtype=np.int32) * len(masks), keys.ravel())

    placed = distinct.select("fingerprint", F.posexplode(cells("fingerprint")).alias("choice", "cell"))
    full = placed.groupBy("choice", "cell").count().where(F.col("count") > block).select(
        "choice", "cell", F.ceil(2 * F.col("count") / block).cast("int").alias("blocks"))
    spread = placed.join(full, ["choice", "cell"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1))).withColumn(
        "own", F.pmod(F.xxhash64("fingerprint"), "blocks").cast("int")).select(
        "choice", "cell", "fingerprint", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")).select(
        "choice", "cell", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "fingerprint")
    keys = ["choice", "cell", "low", "high"]

    def compare(batches):
        """Cells arrive sorted; the last one of a batch may go on in the next."""
        rest = None
        for batch in itertools.chain(batches, [None]):
            table = pa.Table.from_batches([b for b in (rest, batch) if b is not None]).combine_chunks() if rest or batch else None
            if table is None or not table.num_rows:
                continue
            columns = [table[k].to_numpy() for k in keys]
            own, value = table["own"].to_numpy(), table["fingerprint"].to_numpy().view(np.uint64)
            new = np.any([c[1:] != c[:-1] for c in columns], axis=0)
            edges = [0, *(np.nonzero(new)[0] + 1).tolist(), len(value)]
            if batch is not None:
                rest = table.slice(edges[-2]).to_batches()[0]
                edges.pop()
            found = []
            for a, b in zip(edges, edges[1:]):
                if b - a > 1:
                    first = own[a:b] == columns[2][a]
                    same = columns[2][a] == columns[3][a]
                    found.append(_joined(value[a:b][first], None if same else value[a:b][~first], distance))
            if found:
                src, dst = (np.concatenate(x).view(np.int64) for x in zip(*found))
                yield pa.RecordBatch.from_arrays([pa.array(src), pa.array(dst)], ["src", "dst"])

    return spread.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "src long, dst long").distinct()


def linked(marked: DataFrame, max_distance: int = 4) -> DataFrame:
    """(fingerprint, root): every fingerprint of ``marked`` and one that stands for its component."""
    distinct = written(marked.select("fingerprint").distinct(), "distinct_fingerprints")
    stars = component_stars(links(distinct, max_distance)).withColumnsRenamed({"src": "fingerprint", "dst": "root"})
    return distinct.join(stars, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))


def components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4,
               max_distance: int = 4) -> DataFrame:
    """(id_col, fingerprint, component_id) for every row of ``docs``; the
    component is named by the smallest id in it."""
    marked = written(docs.select(F.col(id_col).alias("id"), fingerprint_of(F.col(text_col), shingle).alias("fingerprint")), "fingerprints")
    rooted = linked(marked, max_distance)
    low = marked.groupBy("fingerprint").agg(F.min("id").alias("low_id"))
    names = rooted.join(low, "fingerprint").groupBy("root").agg(F.min("low_id").alias("component_id"))
    named = rooted.join(names, "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4,
                     max_distance: int = 4) -> DataFrame:
    """``docs`` with one row of every component: the one with the smallest id,
    or one of them if rows share it. Rows are numbered in a written copy, so
    repeated ids never keep or drop a row of another component."""
    rows = written(docs.select(
        F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("doc"), F.col(id_col).alias("id"),
        fingerprint_of(F.col(text_col), shingle).alias("fingerprint"), F.monotonically_increasing_id().alias("row")), "fingerprints")
    low = rows.groupBy("fingerprint").agg(F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row")).alias("low"))
    stay = linked(rows, max_distance).join(low, "fingerprint").groupBy("root").agg(F.min("low").alias("low")).select("low.row")
    return rows.join(stay, "row", "left_semi").select("doc.*")
