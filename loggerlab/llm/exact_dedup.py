"""Exact deduplication of texts with a two-pass Bloom filter.

Pass one counts how often each Bloom slot is hit and keeps the slots hit
more than once. Pass two looks every text's slots up: a text with a slot hit
only once is certainly unique and goes straight through; only the others are
shuffled by their digest and compared. Everything runs in Spark's built-in
functions.

Two texts are equal when they are the same after deleting white space
(space, tab, line feed, vertical tab, form feed, carriage return). Of equal
texts the longest original stays, then the smallest id, then the first row.
A null text counts as empty; empty texts equal each other. A null id loses
against any other id. An empty table gives an empty result. Extra columns
pass through ``drop_copies`` untouched, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loggerlab.plans.output import written

#: A filter up to this size is sent to every executor (at most one row for 64 bits).
BROADCAST_BITS = 1 << 26


def text_digest(text: Column) -> Column:
    """SHA-256 of the text without white space, in lowercase hex."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", ""), 256)


def _slots(digest: str, bits: int) -> list[Column]:
    first = F.xxhash64(digest)
    return [F.pmod(h, F.lit(bits)) for h in (first, F.xxhash64(F.lit("second"), first))]


def repeated_slots(digests: DataFrame, digest: str, bits: int) -> DataFrame:
    """(word, set_bits): the Bloom slots hit more than once, 64 to a row."""
    hits = digests.select(F.explode(F.array(*_slots(digest, bits))).alias("slot"))
    again = hits.groupBy("slot").count().where("count > 1")
    return again.groupBy(F.shiftright("slot", 6).alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(slot & 63 as int)))").alias("set_bits"))


def mark_possible_copies(rows: DataFrame, digest: str, slots: DataFrame, bits: int) -> DataFrame:
    """``rows`` with ``possible_copy``: false means that no other row has its digest."""
    small = F.broadcast(slots) if bits <= BROADCAST_BITS else slots
    hit = []
    for i, slot in enumerate(_slots(digest, bits)):
        rows = rows.withColumn(f"_slot{i}", slot)
        table = small.select(F.col("word").alias(f"_word{i}"), F.col("set_bits").alias(f"_bits{i}"))
        rows = rows.join(table, F.shiftright(f"_slot{i}", 6) == F.col(f"_word{i}"), "left")
        hit.append(F.expr(f"coalesce(shiftright(_bits{i}, cast(_slot{i} & 63 as int)) & 1, 0) = 1"))
    return rows.withColumn("possible_copy", hit[0] & hit[1]).drop(
        *(f"_{kind}{i}" for kind in ("slot", "word", "bits") for i in range(2)))


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bits: int = BROADCAST_BITS) -> DataFrame:
    """One row per row of ``docs``: its id, the id that stays for its text
    (``keep_id``), the size of its group, whether it stays, and the digest."""
    digests = written(docs.select(
        F.col(id_col).alias("id"), text_digest(F.col(text_col)).alias("digest"),
        F.char_length(F.coalesce(F.col(text_col), F.lit(""))).alias("length"),
        F.monotonically_increasing_id().alias("row")), "text_digests")
    marked = mark_possible_copies(digests, "digest", repeated_slots(digests, "digest", bits), bits)
    single = marked.where(~F.col("possible_copy")).select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "digest")
    several = marked.where("possible_copy")
    # Written first, so that Spark can split the join where one text has very many copies.
    best = written(several.groupBy("digest").agg(
        F.count(F.lit(1)).alias("group_size"),
        F.min(F.struct((-F.col("length")).alias("length"), F.col("id").isNull().alias("no_id"), "id", "row")).alias("best")), "text_groups")
    compared = several.join(best, "digest").select(
        "id", F.col("best.id").alias("keep_id"), "group_size", (F.col("row") == F.col("best.row")).alias("kept"), "digest")
    return single.unionByName(compared).withColumnsRenamed({"id": id_col, "digest": "text_sha256"})


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bits: int = BROADCAST_BITS) -> DataFrame:
    """``docs`` with one row for each distinct text, all columns as they were.
    Rows without a possible copy are never shuffled."""
    digest = text_digest(F.col(text_col))
    slots = written(repeated_slots(docs.select(digest.alias("digest")), "digest", bits), "repeated_slots")
    rows = docs.select(F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("doc"), digest.alias("digest"),
                       (-F.char_length(F.coalesce(F.col(text_col), F.lit("")))).alias("length"), F.col(id_col).alias("id"))
    marked = mark_possible_copies(rows, "digest", slots, bits)
    several = marked.where("possible_copy")
    best = written(several.groupBy("digest").agg(
        F.min(F.struct("length", F.col("id").isNull().alias("no_id"), "id")).alias("best")), "text_groups")
    stay = several.join(best, "digest").where(
        (F.col("length") == F.col("best.length")) & F.col("id").eqNullSafe(F.col("best.id"))).dropDuplicates(["digest"])
    return marked.where(~F.col("possible_copy")).select("doc.*").unionByName(stay.select("doc.*"))
