"""The tree of shared beginnings equals one built turn by turn in memory.
All conversations here are made up for the tests."""

import hashlib
import os
import random
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from loggerlab.llm import jobs, prefix_trie


def plain_tree(rows):
    own = defaultdict(list)
    for conv, turn, role, text in rows:
        own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    members = defaultdict(list)
    for c in own:
        h = zlib.crc32(str(c).encode()) % 6
        built = tuple(own.get(c - c % 100, [])[:h] + own[c][h:])
        for d in range(len(built) + 1):
            members[built[:d]].append((c, len(built) == d))
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, out = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[b] for b in below) or 1
        saved[node] = sum(saved[b] for b in below) + (len(node[-1][1]) * (len(members[node]) - 1) if node else 0)
        ends = ",".join(map(str, sorted(c for c, last in members[node] if last)))
        out.append((min(members[node])[0], len(node), min(members[node[:-1]])[0] if node else None, len(members[node]), len(below),
                    leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def result(spark, rows, folder):
    spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, depth int").repartition(3).write.parquet(
        f"{folder}/conversations.parquet")
    return sorted(map(tuple, jobs.conversation_trie(spark, str(folder)).collect()), key=str)


def made_up(seed, n=60, size=9):
    rng = random.Random(seed)
    rows = []
    for c in rng.sample(range(350), n):
        for turn in range(rng.randrange(1, size)):
            rows.append((c, rng.choice([turn, turn, turn, None]), rng.choice(["user", "assistant", None]), rng.choice(["hi", "yes", "", None, "é"])))
    return rows + rng.choices(rows, k=9)


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_plain_tree(spark, tmp_path, seed):
    rows = made_up(seed)
    assert result(spark, rows, tmp_path) == plain_tree(rows)


def test_long_conversations_run_in_blocks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(prefix_trie, "BLOCK", 3)
    rows = made_up(5, 25, 30) + [(c, t, "user", "same") for c in (100, 101, 102, 103) for t in range(20)]
    assert result(spark, rows, tmp_path) == plain_tree(rows)


def test_hashes_that_meet_by_chance_are_replaced(spark, tmp_path, monkeypatch):
    sound = prefix_trie._hashes
    tried = []

    def weak(place, turn, seed):
        tried.append(seed)
        return (F.lit(5).cast("long"),) * 2 if seed == 0 else sound(place, turn, seed)

    monkeypatch.setattr(prefix_trie, "_hashes", weak)
    rows = made_up(8, 20)
    assert result(spark, rows, tmp_path) == plain_tree(rows)
    assert max(tried) == 1


def test_empty_table(spark, tmp_path):
    assert result(spark, [], tmp_path) == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_tables(spark, root, folder):
    path = os.path.join(root, folder)
    rows = [tuple(r) for r in spark.read.parquet(f"{path}/conversations.parquet").select("conv_id", "turn", "role", "text").collect()]
    assert sorted(map(tuple, jobs.conversation_trie(spark, path).collect()), key=str) == plain_tree(rows)
