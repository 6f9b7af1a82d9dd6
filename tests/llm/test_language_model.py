"""Scores of the language model against a plain version that counts in dictionaries."""

from collections import Counter, defaultdict
from math import log10

import numpy as np
import pytest

from loggerlab.llm import language_model
from loggerlab.llm.arrays import pack_sorted, unpack_sorted


def words(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return [*(w for w in lower.translate(dict.fromkeys(b"\t\n\x0b\x0c\r", " ")).split(" ") if w), ""]


def discounts(counts):
    n = Counter(counts)
    if min(n[1], n[2], n[3]) == 0:
        return 0, 0.5, 0.75, 0.75
    y = n[1] / (n[1] + 2 * n[2])
    return 0, *(min(max(i - (i + 1) * y * n[i + 1] / n[i], 0), i) for i in (1, 2, 3))


def plain_model(texts, order):
    """A function from (two words before, word) to a probability."""
    runs = Counter()
    for text in texts:
        tokens = ["", "", *words(text)]
        runs.update(zip(tokens, tokens[1:], tokens[2:]))
    pairs = Counter()
    for (_, v, w), n in runs.items():
        pairs[v, w] += 1 if order == 3 else n
    single = Counter(w for _, w in pairs)
    levels = []
    for counts in (runs, pairs, {(w,): n for w, n in single.items()}):
        after = defaultdict(list)
        for key, n in counts.items():
            after[key[:-1]].append(n)
        levels.append((counts, after, discounts(counts.values())))

    def probability(key, level):
        if level == 3:
            return 1 / (len(single) + 1)
        counts, after, discount = levels[level]
        lower = probability(key[1:], level + 1)
        seen = after.get(key[:-1])
        if not seen:
            return lower
        n = counts.get(key, 0)
        return (max(n - discount[min(n, 3)], 0) + lower * sum(discount[min(n, 3)] for n in seen)) / sum(seen)

    return lambda *key: probability(key[3 - order:], 3 - order)


@pytest.mark.parametrize("order", [2, 3])
def test_scores_equal_a_plain_version(spark, order):
    rng = np.random.default_rng(3)
    texts = [" ".join(f"W{i}" for i in rng.zipf(1.5, rng.integers(1, 60)) if i < 200) for _ in range(120)]
    texts += [None, "", " \n", "of the  É x", *["spam spam spam eggs"] * 300]
    asked = texts[:130] + ["w1 w2 never w1 w1 seen", "w1 w1 w1 w3 w2"]
    probability = plain_model(texts, order)
    rows = spark.createDataFrame([(t,) for t in texts], "text string").repartition(5)
    for shard_tokens in (4_000_000, 700, 60):
        model = language_model.train(rows, shard_tokens=shard_tokens, order=order)
        scores = model.score([(t or "").encode() for t in asked])[3]
        for text, score in zip(asked, scores):
            tokens = ["", "", *words(text)]
            assert score == pytest.approx(sum(log10(probability(*key)) for key in zip(tokens, tokens[1:], tokens[2:])), abs=1e-9)


def test_packed_columns_come_back():
    columns = [np.array([3, 3, 2 ** 62]), np.array([7, 0, 2 ** 40]), np.array([1, 2, 3])]
    assert (unpack_sorted(pack_sorted(columns), 3) == columns).all()
