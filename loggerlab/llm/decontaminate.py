"""Documents that contain benchmark items, exactly or nearly.

Texts are cut into lower-case words (letters and digits) and shingles of five
words. A stretch of a document as long as an item, a window, can only be
similar to the item if they share a shingle; each shared shingle says where
the window would start. Every such window gets a SimHash fingerprint, which is
looked up among the items' fingerprints by blocks of eight bits: two
fingerprints within the radius have a block that differs in at most a few
bits, so a lookup of all blocks that close finds every one of them. What is
found is verified exactly: the similarity is the weighted Jaccard index of the
shingles, each weighted by how often it occurs.

A text of fewer than five words counts as one shingle and only equals a text
of the same words. Null texts and texts without words match nothing. Repeated
rows, documents and items, are each reported under their ids. Empty tables
give an empty result; extra columns pass through ``drop_contaminated``
untouched. Only Spark's built-in functions are used.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loggerlab.plans.output import written

SHINGLE = 5
BLOCKS = 8
#: Tables up to so many short rows are sent to every executor; larger ones are shuffled.
BROADCAST_ROWS = 500_000
_LANE = 0x0001000100010001


def shingle_hashes(text: Column) -> Column:
    """The hash of every run of five words, in order."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    def hashes(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.greatest(F.size(w) - SHINGLE, F.lit(0))),
                           lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(SHINGLE))))
    found = F.transform(F.array(words), lambda w: F.when(F.size(w) > 0, hashes(w)))[0]
    return F.coalesce(found, F.array().cast("array<long>"))


def fingerprint(hashes: Column) -> Column:
    """The SimHash of an array of hashes: a bit is set where most hashes have
    it. Sixteen sums count four bits each, in lanes of 16 bits."""
    half = F.size(hashes)
    bits = []
    for j in range(16):
        lanes = F.aggregate(hashes, F.lit(0).cast("long"), lambda total, h: total + F.shiftrightunsigned(h, j).bitwiseAND(F.lit(_LANE)))
        bits.append(F.transform(F.array(lanes), lambda s: reduce(Column.bitwiseOR, (
            F.when(F.shiftrightunsigned(s, 16 * k).bitwiseAND(F.lit(0xFFFF)) * 2 > half, F.shiftleft(F.lit(1).cast("long"), 16 * k + j))
            .otherwise(F.lit(0).cast("long")) for k in range(4))))[0])
    return reduce(Column.bitwiseOR, bits)


def _block(value: Column, i: int) -> Column:
    return F.shiftrightunsigned(value, 8 * i).bitwiseAND(F.lit(0xFF)).cast("int")


def _small(table: DataFrame) -> DataFrame:
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def benchmark_matches(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                      item_text_col: str = "text", similarity: float = 0.8, radius: int = 23) -> DataFrame:
    """(id_col, item_col, similarity, first_word): each document with each item
    that a window of it matches, the best window's similarity and where it starts."""
    item = written(items.select(F.col(item_col).alias("item"), shingle_hashes(F.col(item_text_col)).alias("shingles")).where(
        F.size("shingles") > 0).withColumn("size", F.size("shingles")), "benchmark_items")
    places = item.select("item", "size", F.posexplode("shingles").alias("at", "shingle"))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    starts = written(texts.select("id", F.posexplode(shingle_hashes(F.col("text"))).alias("pos", "shingle")).join(
        _small(places), "shingle").select("id", "item", "size", F.greatest(F.col("pos") - F.col("at"), F.lit(0)).alias("start")).distinct(),
        "benchmark_windows")
    # Each window is a row of its own, as a document may have any number of them.
    # A piece starts at every multiple of the longest item's size and is twice as long, so a window lies in one piece.
    longest = F.lit(item.agg(F.max("size")).first()[0] or 1)
    ids = _small(starts.select("id").distinct())
    pieces = texts.join(ids, "id", "left_semi").select("id", shingle_hashes(F.col("text")).alias("shingles")).where(F.size("shingles") > 0).select(
        "id", F.posexplode(F.transform(F.sequence(F.lit(1), F.size("shingles"), longest), lambda at: F.slice("shingles", at, longest * 2))).alias("piece", "shingles"))
    cut = starts.withColumn("piece", F.floor(F.col("start") / longest).cast("int")).join(pieces, ["id", "piece"]).select(
        "id", "item", "start", F.slice("shingles", F.col("start") % longest + 1, F.col("size")).alias("shingles"))
    windows = written(cut.withColumn("print", fingerprint(F.col("shingles"))), "benchmark_window_prints")

    near = F.filter(F.sequence(F.lit(0), F.lit(255)), lambda v: F.bit_count(v.bitwiseXOR(F.col("value"))) <= radius // BLOCKS)
    blocks = lambda t: F.explode(F.array(*(F.struct(F.lit(i).alias("block"), _block(F.col(t), i).alias("value")) for i in range(BLOCKS)))).alias("b")
    index = item.select("item", fingerprint(F.col("shingles")).alias("item_print")).select("item", "item_print", blocks("item_print")).select(
        "item", "item_print", "b.*").select("item", "item_print", "block", F.explode(near).alias("value"))
    within = windows.select("id", "item", "start", "print", blocks("print")).select("id", "item", "start", "print", "b.*").join(
        index, ["item", "block", "value"]).where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= radius).select(
        "id", "item", "start").distinct()

    held = windows.join(within, ["id", "item", "start"]).select("id", "item", "start", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    weights = held.groupBy("id", "item", "start", "n", "shingle").count()
    own = places.groupBy("item", "size", "shingle").agg(F.count(F.lit(1)).alias("times"))
    shared = weights.join(own, ["item", "shingle"]).groupBy("id", "item", "start").agg(
        (F.sum(F.least("count", "times")) / (F.first("n") + F.first("size") - F.sum(F.least("count", "times")))).alias("similarity"))
    best = shared.where(F.col("similarity") >= similarity).groupBy("id", "item").agg(
        F.max(F.struct("similarity", (-F.col("start")).alias("back"))).alias("best"))
    return best.select(F.col("id").alias(id_col), F.col("item").alias(item_col), "best.similarity", (-F.col("best.back")).alias("first_word"))


def drop_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` without the documents that contain an item; options as for ``benchmark_matches``."""
    found = written(benchmark_matches(docs, items, id_col, text_col, **options).select(F.col(id_col).alias("_found")).distinct(), "contaminated")
    return docs.join(_small(found), docs[id_col] == found["_found"], "left_anti")
