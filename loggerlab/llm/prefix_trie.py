"""The tree of shared beginnings of conversations that are built from two parts.

A rebuilt conversation is the head of a base conversation followed by what its
own conversation has behind a head of that length. Its text is never put
together. The fingerprint of a run of turns is the product of its turns'
hashes, each taken with its place in the run; products are exclusive ors, so the
fingerprint of every beginning is that of a piece of the base's head combined
with that of a piece of the own turns. Heads are multiplied out once for each
base, not for each conversation that starts with it.

Beginnings with the same length and fingerprint are one node of the tree. Every
row keeps a reference to its last turn (the SHA-256 under which the turn's role
and text are stored), and a node stands only if all its members have the same
last turn and the same beginning before it. If not, hashes met by chance, and
the tree is built anew with others.

What lies below a node is summed over its members, not over its subtree: each
node belongs to its smallest member, so a conversation owns the lower end of its
path, from the turn on at which it leaves all smaller ones. All sums are combined
before the shuffle; no task holds a group, and very long conversations are
multiplied out in blocks.

A null role or text counts as empty. Turns are in order of their number (null
first), then role, then text; repeated rows are turns of their own. Rows without
a conversation id are left out. An empty table gives no nodes. Extra columns are
ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loggerlab.plans.output import written

#: Turns that one window holds at most, but for turns of equal number.
BLOCK = 1_024
_NODE = ["depth", "f1", "f2"]


def _hashes(place: Column, turn: Column, seed: int) -> tuple[Column, Column]:
    return F.xxhash64(F.lit(2 * seed), place, turn), F.xxhash64(F.lit(2 * seed + 1), turn, place)


def _running(rows: DataFrame, key: str, place: str, sums: dict[str, Column], order: Sequence[Column] = ()) -> DataFrame:
    """``rows`` with running totals (the aggregates ``sums``) along ``place``.
    Totals run within blocks of places; only keys with several blocks need the
    totals of earlier blocks, which are added by a join."""
    block = F.floor(F.col(place) / BLOCK)
    rows = rows.withColumn("_block", block)
    inside = Window.partitionBy(key, "_block").orderBy(F.col(place).asc_nulls_first(), *order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("_key").orderBy(F.col("_at").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy(F.col(key).alias("_key"), F.col("_block").alias("_at")).agg(*(total.alias(f"_of_{name}") for name, total in sums.items()))
    before = blocks.select("_key", "_at", F.count(F.lit(1)).over(earlier).alias("_earlier"), *(
        (F.bit_xor(f"_of_{name}") if name.startswith("f") else F.sum(f"_of_{name}")).over(earlier).alias(f"_to_{name}") for name in sums)).where("_earlier > 0").drop("_earlier")
    inner = rows.select("*", *(total.over(inside).alias(f"_in_{name}") for name, total in sums.items()))
    joined = inner.join(before, (F.col(key) == F.col("_key")) & F.col("_block").eqNullSafe(F.col("_at")), "left")
    done = []
    for name in sums:
        here, there = F.col(f"_in_{name}"), F.coalesce(f"_to_{name}", F.lit(0))
        done.append((here.bitwiseXOR(there) if name.startswith("f") else here + there).alias(name))
    return joined.select(*(F.col(c) for c in rows.columns if c != "_block"), *done)


def stored_turns(conversations: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text") -> DataFrame:
    """(conv, place, turn, chars): each turn's place in its conversation, from 1,
    the reference to what it says, and its length. Texts go no further than this."""
    rows = conversations.where(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).alias("conv"), F.col(turn_col).alias("number"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    placed = _running(rows, "conv", "number", {"place": F.count(F.lit(1))}, [F.col("role"), F.col("text")])
    return placed.select("conv", "place", F.unhex(F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256)).alias("turn"),
                         F.char_length("text").cast("long").alias("chars"))


def beginnings(turns: DataFrame, base_of: Callable[[Column], Column], head_of: Callable[[Column], Column], longest_head: int,
               seed: int = 0) -> DataFrame:
    """Every beginning of every rebuilt conversation, the empty one included:
    conv, length (turns of the whole), depth, f1 and f2 (fingerprint), p1 and p2
    (that of the beginning before it), turn (its last one), before (characters
    before that one), upto (with it)."""
    h1, h2 = _hashes(F.col("place"), F.col("turn"), seed)
    totals = {"f1": F.bit_xor("x1"), "f2": F.bit_xor("x2"), "upto": F.sum("chars")}
    heads = _running(turns.where(F.col("place") <= longest_head).where(base_of(F.col("conv")) == F.col("conv"))
                     .select("*", h1.alias("x1"), h2.alias("x2")), "conv", "place", totals)
    heads = heads.groupBy(F.col("conv").alias("base")).agg(
        F.sort_array(F.collect_list(F.struct("place", "turn", "chars", "x1", "x2", "f1", "f2", "upto"))).alias("head"))
    convs = turns.groupBy("conv").agg(F.count(F.lit(1)).alias("own")).select(
        "conv", "own", head_of(F.col("conv")).cast("int").alias("cut"), base_of(F.col("conv")).alias("base")).join(heads, "base", "left")
    empty = F.slice("head", 1, 0)
    convs = convs.select("conv", "cut", F.when(F.col("head").isNotNull() & (F.col("cut") > 0), F.slice("head", 1, F.greatest("cut", F.lit(1)))).otherwise(empty).alias("head"), "own")
    convs = convs.withColumn("kept", F.coalesce(F.when(F.col("head").isNotNull(), F.size("head")), F.lit(0)).cast("long"))
    convs = convs.withColumn("length", F.col("kept") + F.greatest(F.col("own") - F.col("cut"), F.lit(0)))
    zero = F.lit(0).cast("long")
    root = convs.select("conv", "length", zero.alias("depth"), *(zero.alias(c) for c in ("f1", "f2", "p1", "p2")),
                        F.lit(None).cast("binary").alias("turn"), zero.alias("before"), zero.alias("upto"))

    def finished(rows: DataFrame) -> DataFrame:
        return rows.select("conv", "length", "depth", "f1", "f2", F.col("f1").bitwiseXOR(F.col("x1")).alias("p1"),
                           F.col("f2").bitwiseXOR(F.col("x2")).alias("p2"), "turn", (F.col("upto") - F.col("chars")).alias("before"), "upto")

    from_base = finished(convs.select("conv", "length", F.explode("head").alias("t")).select(
        "conv", "length", F.col("t.place").alias("depth"), "t.turn", "t.chars", "t.x1", "t.x2", "t.f1", "t.f2", "t.upto"))
    last = F.try_element_at("head", F.lit(-1))
    tails = convs.where("own > cut").select("conv", "length", "cut", "kept", *(F.coalesce(last[c], zero).alias(f"head_{c}") for c in totals))
    place = F.col("place") - F.col("cut") + F.col("kept")
    own = turns.join(tails, "conv").where("place > cut").withColumn("depth", place)
    h1, h2 = _hashes(F.col("depth"), F.col("turn"), seed)
    own = _running(own.select("*", h1.alias("x1"), h2.alias("x2")), "conv", "depth", totals)
    own = own.withColumns({"f1": F.col("f1").bitwiseXOR(F.col("head_f1")), "f2": F.col("f2").bitwiseXOR(F.col("head_f2")), "upto": F.col("upto") + F.col("head_upto")})
    return root.unionByName(from_base).unionByName(finished(own))


def _met_by_chance(nodes: DataFrame) -> bool:
    return not nodes.where("not same").isEmpty()


def _end_digests(ends: DataFrame) -> DataFrame:
    """For each node the SHA-256 of the ids that end there, ascending and joined by
    commas. Blocks of ids are joined first; they stream into one digest in order."""
    blocks = ends.groupBy(*_NODE, F.floor(F.col("conv") / BLOCK).alias("block")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list("conv")), lambda c: c.cast("string")), ",").alias("ids"))

    def digest(batches):
        node, running, done = None, None, []
        for batch in batches:
            for *here, ids in zip(*(batch[c].to_pylist() for c in (*_NODE, "ids"))):
                if here == node:
                    running.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, running.hexdigest()))
                node, running = here, hashlib.sha256(ids.encode())
            if done:
                yield pa.RecordBatch.from_pylist([dict(zip((*_NODE, "ends_sha256"), row)) for row in done])
                done = []
        if node:
            yield pa.RecordBatch.from_pylist([dict(zip((*_NODE, "ends_sha256"), (*node, running.hexdigest())))])

    return blocks.repartition(*_NODE).sortWithinPartitions(*_NODE, "block").mapInArrow(
        digest, "depth long, f1 long, f2 long, ends_sha256 string")


def shared_beginnings(conversations: DataFrame, base_of: Callable[[Column], Column], head_of: Callable[[Column], Column],
                      longest_head: int, **columns: str) -> DataFrame:
    """One row for each node: conv_id (its smallest member), depth, parent_conv_id,
    n_convs, n_children, n_leaves, saved_tokens and ends_sha256.

    ``base_of`` and ``head_of`` give a conversation's base and the turns taken from
    it, at most ``longest_head``; a base is its own base. ``saved_tokens`` counts the
    characters below and at a node that need not be stored or read again when shared
    turns are kept once."""
    turns = written(stored_turns(conversations, **columns), "stored_turns")
    seed = 0
    while True:
        rows = written(beginnings(turns, base_of, head_of, longest_head, seed), "beginnings")
        nodes = written(rows.groupBy(*_NODE).agg(
            F.min("conv").alias("owner"), F.max("length").alias("deepest"), F.min("before").alias("before"),
            F.coalesce((F.min("turn") == F.max("turn")) & (F.min("p1") == F.max("p1")) & (F.min("p2") == F.max("p2")), F.col("depth") == 0).alias("same")), "trie_nodes")
        if not _met_by_chance(nodes):
            break
        seed += 1
    # Where a conversation leaves all smaller ones, and what it shares with them before that.
    owners = nodes.groupBy(F.col("owner").alias("conv")).agg(
        F.min("depth").alias("leaves_at"), F.min("before").alias("shared"), F.count_if(F.col("deepest") == F.col("depth")).alias("leaf"))
    ends = rows.where("depth = length")
    paths = ends.select("conv", "upto").join(owners, "conv", "left").select(
        "conv", "leaves_at", F.coalesce("shared", "upto").alias("shared"), F.coalesce("leaf", F.lit(0)).alias("leaf"))
    owned = F.coalesce(F.col("leaves_at") <= F.col("depth"), F.lit(False))
    below = F.coalesce((F.col("leaves_at") <= F.col("depth") + 1) & (F.col("length") > F.col("depth")), F.lit(False))
    tree = written(rows.join(paths, "conv").groupBy(*_NODE).agg(
        F.min("conv").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.count_if(below).alias("n_children"),
        F.sum("leaf").alias("n_leaves"), F.sum(F.when(owned, 0).otherwise(F.col("shared") - F.col("before"))).alias("saved_tokens"),
        F.max(F.coalesce(F.col("leaves_at") == F.col("depth"), F.lit(False))).alias("branches"),
        F.min("p1").alias("p1"), F.min("p2").alias("p2")), "trie")
    # Only where a conversation leaves the others does the node above belong to another one.
    first = nodes.where("depth = 0").select("owner").scalar()
    above = nodes.where("depth > 0").select((F.col("depth") + 1).alias("depth"), F.col("f1").alias("p1"), F.col("f2").alias("p2"), "owner")
    deep = F.col("branches") & (F.col("depth") > 1)
    parented = tree.where(deep).join(above, ["depth", "p1", "p2"]).withColumnRenamed("owner", "parent_conv_id").unionByName(
        tree.where(~deep).withColumn("parent_conv_id", F.when(F.col("depth") == 1, first).when(F.col("depth") > 1, F.col("conv_id"))))
    return parented.join(_end_digests(ends.select("conv", *_NODE)), _NODE, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
