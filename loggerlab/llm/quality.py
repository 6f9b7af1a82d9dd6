"""Document quality from boosted trees over statistics of the text.

Statistics are shares and averages of characters, words and lines, taken
over the whole text. A null text counts as empty; an empty text has all
statistics zero and still gets a score. Repeated rows get equal scores, and
an empty table gives an empty result. Labels are looked up by id; labels
without a document, null labels and documents without a label are not used
for training. Extra columns of the documents pass through unchanged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from loggerlab.llm import boosting

_SETS = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "lower": b"abcdefghijklmnopqrstuvwxyz", "digit": b"0123456789",
    "space": b" ", "line_feed": b"\n", "stop": b".", "comma": b",;:", "excited": b"!?", "quote": b"'\"`",
    "bracket": b"()[]{}<>", "bar": b"|", "symbol": b"#$%&*+/=@\\^_~-", "beyond_ascii": bytes(range(128, 256)),
}
_MEMBER = np.stack([np.isin(np.arange(256), list(s)) for s in _SETS.values()], axis=1).astype(float)
STATISTICS = [*_SETS, "log_length", "entropy", "word_length", "distinct_words", "distinct_pairs", "top_word",
              "line_length", "distinct_lines", "capitalised_words", "longest_word"]


def statistics_of(text: bytes) -> list[float]:
    """The values of STATISTICS for one text in UTF-8."""
    if not text:
        return [0.0] * len(STATISTICS)
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    share = counts / len(text)
    used = share[share > 0]
    words, lines = text.split(), text.split(b"\n")
    n = max(len(words), 1)
    seen: dict[bytes, int] = {}
    for w in words:
        seen[w] = seen.get(w, 0) + 1
    pairs = len(set(zip(words, words[1:])))
    return [*(share @ _MEMBER), np.log1p(len(text)), float(-(used * np.log(used)).sum()),
            sum(map(len, seen)) / max(len(seen), 1), len(seen) / n, pairs / max(n - 1, 1), max(seen.values(), default=0) / n,
            np.log1p(len(text) / len(lines)), len(set(lines)) / len(lines),
            sum(c for w, c in seen.items() if w[:1].isupper()) / n, np.log1p(max(map(len, seen), default=0))]


def _matrix(texts: pa.Array) -> np.ndarray:
    return np.array([statistics_of(t or b"") for t in texts.cast(pa.binary()).to_pylist()]).reshape(-1, len(STATISTICS))


@F.arrow_udf(ArrayType(DoubleType()))
def document_statistics(texts: pa.Array) -> pa.Array:
    x = _matrix(texts)
    return pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * len(STATISTICS), x.ravel())


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", id_col: str = "doc_id", text_col: str = "text",
          max_rows: int = 20_000) -> boosting.Trees:
    """Trees for P(label = 1), fitted on at most ``max_rows`` labelled
    documents, chosen by a hash of their id."""
    chosen = labels.where(F.col(label).isNotNull()).select(
        F.col(id_col).alias("_id"), F.col(label).cast("double").alias("_label")).orderBy(
        F.xxhash64("_id"), "_id", "_label").limit(max_rows)
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).join(F.broadcast(chosen), "_id").select(
        "_id", "_label", document_statistics("_text").alias("x")).toPandas().sort_values(["_id", "_label"])
    x = np.array(rows["x"].tolist(), float).reshape(-1, len(STATISTICS))
    return boosting.fit(x, rows["_label"].to_numpy(float))


def score(docs: DataFrame, trees: boosting.Trees, text_col: str = "text", output: str = "score") -> DataFrame:
    """``docs`` with P(label = 1) of every row's text in column ``output``."""
    @F.arrow_udf("double")
    def probability(texts: pa.Array) -> pa.Array:
        return pa.array(trees.probability(_matrix(texts)))

    return docs.withColumn(output, probability(F.col(text_col)))
