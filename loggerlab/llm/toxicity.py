"""Toxicity from a linear model that identity terms cannot sway.

Features are the words of a text and the first letters of its words (so
that inflected forms share what is learnt). For every labelled text that
mentions a group of people, training also builds its counterfactual, the
same text with the mention swapped for another group of the same kind, and
penalises any change of the score. Neutral mentions of a group then do not
raise the score even if the group is often mentioned in toxic texts.

A null text counts as empty and gets the score of a text without any known
word. Repeated rows get equal scores; an empty table gives an empty result;
extra columns pass through unchanged. Without usable labels all scores are 0.5.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Terms in one row name groups of the same kind and can replace each other.
IDENTITY_TERMS = [
    ["women", "men", "girls", "boys"],
    ["woman", "man", "girl", "boy"],
    ["muslims", "christians", "jews", "hindus", "buddhists", "atheists"],
    ["muslim", "christian", "jewish", "hindu", "buddhist", "atheist"],
    ["black", "white", "asian", "latino", "arab"],
    ["gay", "lesbian", "straight", "bisexual", "transgender"],
    ["immigrants", "refugees", "natives", "foreigners"],
    ["disabled", "deaf", "blind", "autistic"],
    ["frauen", "männer"], ["femmes", "hommes"], ["mujeres", "hombres"],
]
#: Numbers of first letters that stand for a word's other forms.
STEMS = (4, 5)
_WORD = re.compile(r"[^\W\d_]+")


def features_of(text: str) -> set[str]:
    """Lower-case words, and the first letters of the longer ones with a star."""
    words = set(_WORD.findall(text.lower()))
    return words | {w[:n] + "*" for n in STEMS for w in words if len(w) > n}


def swap_identities(text: str, groups: list[list[str]]) -> str:
    """The text with each identity term replaced by the next one of its kind."""
    following = {t: g[(i + 1) % len(g)] for g in groups for i, t in enumerate(g)}
    return _WORD.sub(lambda m: following.get(m[0].lower(), m[0]), text)


@dataclass(frozen=True)
class LinearModel:
    weights: dict[str, float] = field(default_factory=dict)
    bias: float = 0.0

    def probability(self, text: str) -> float:
        total = self.bias + sum(self.weights.get(f, 0.0) for f in features_of(text))
        return float(1 / (1 + np.exp(-np.clip(total, -40, 40))))


class Sparse:
    """A matrix given by its non-zero entries."""

    def __init__(self, entries: list[tuple[int, int, float]], rows: int, columns: int):
        table = np.array(entries, float).reshape(-1, 3)
        self.row, self.column, self.value = table[:, 0].astype(int), table[:, 1].astype(int), table[:, 2]
        self.rows, self.columns = rows, columns

    def times(self, v: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * v[self.column], self.rows)

    def transposed_times(self, v: np.ndarray) -> np.ndarray:
        return np.bincount(self.column, self.value * v[self.row], self.columns)


def fit_weights(x: Sparse, y: np.ndarray, change: Sparse, fairness: float, ridge: float = 1e-4,
                steps: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression that also keeps ``change`` times the weights near zero.
    ``change`` has a row for every counterfactual: its features less the original's."""
    weights, bias = np.zeros(x.columns), 0.0
    m, v = np.zeros(x.columns + 1), np.zeros(x.columns + 1)
    balance = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
    for step in range(1, steps + 1):
        error = balance * (1 / (1 + np.exp(-np.clip(x.times(weights) + bias, -40, 40))) - y)
        slope = np.append(x.transposed_times(error) / len(y) + ridge * weights, error.mean())
        if change.rows:
            slope[:-1] += 2 * fairness * change.transposed_times(change.times(weights)) / change.rows
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope ** 2
        move = 0.1 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return weights, bias


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", id_col: str = "doc_id", text_col: str = "text",
          max_rows: int = 20_000, fairness: float = 1.0,
          identity_terms: list[list[str]] | None = None) -> LinearModel:
    """Fit on at most ``max_rows`` labelled documents, chosen by a hash of
    their id. Every feature that tells the labels apart for certain gets a
    weight; features are counted over these documents in Spark."""
    groups = IDENTITY_TERMS if identity_terms is None else identity_terms
    terms = {t for g in groups for t in g}
    chosen = labels.where(F.col(label).isNotNull()).select(
        F.col(id_col).alias("_id"), F.col(label).cast("double").alias("_label")).orderBy(
        F.xxhash64("_id"), "_id", "_label").limit(max_rows)
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).join(
        F.broadcast(chosen), "_id").persist()

    @F.arrow_udf("array<string>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([sorted(features_of(t or "")) for t in texts.to_pylist()], pa.list_(pa.string()))

    total = rows.agg(F.count("_label"), F.sum("_label")).first()
    n, positive = total[0], total[1] or 0.0
    if positive in (0, n):
        rows.unpersist()
        return LinearModel()
    seen = rows.select("_label", F.explode(features("_text")).alias("feature")).groupBy("feature").agg(
        F.sum("_label").alias("p"), F.sum(1 - F.col("_label")).alias("q")).where("p + q >= 3")
    odds = F.log((F.col("p") + 0.5) / (positive + 1)) - F.log((F.col("q") + 0.5) / (n - positive + 1))
    # How far the odds differ for certain: less twice the standard error.
    strength = F.abs(odds) - 2 * F.sqrt(1 / (F.col("p") + 0.5) + 1 / (F.col("q") + 0.5))
    names = [r[0] for r in seen.where(strength > 0).select("feature").orderBy("feature").collect()]
    place = {f: i for i, f in enumerate(names)}

    @F.arrow_udf("array<array<int>>")
    def places(texts: pa.Array) -> pa.Array:
        """Known features of each text, then those of its counterfactual if it has one."""
        out = []
        for t in texts.to_pylist():
            own = features_of(t or "")
            both = [own, features_of(swap_identities(t, groups))] if own & terms else [own]
            out.append([sorted(place[f] for f in fs if f in place) for fs in both])
        return pa.array(out, pa.list_(pa.list_(pa.int32())))

    data = rows.select("_id", "_label", places("_text").alias("at")).toPandas().sort_values(["_id", "_label"])
    rows.unpersist()
    own = [(i, f, 1.0) for i, at in enumerate(data["at"]) for f in at[0]]
    swapped = [at for at in data["at"] if len(at) > 1]
    change = [(i, f, sign) for i, at in enumerate(swapped) for sign, fs in ((-1.0, at[0]), (1.0, at[1])) for f in fs]
    weights, bias = fit_weights(Sparse(own, len(data), len(names)), data["_label"].to_numpy(float),
                                Sparse(change, len(swapped), len(names)), fairness)
    return LinearModel(dict(zip(names, weights.tolist())), float(bias))


def score(docs: DataFrame, model: LinearModel, text_col: str = "text", output: str = "score") -> DataFrame:
    """``docs`` with the probability that each text is toxic in column ``output``."""
    @F.arrow_udf("double")
    def probability(texts: pa.Array) -> pa.Array:
        return pa.array([model.probability(t or "") for t in texts.to_pylist()], pa.float64())

    return docs.withColumn(output, probability(F.col(text_col)))
