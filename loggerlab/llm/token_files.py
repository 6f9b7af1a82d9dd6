"""Token ids of a corpus in flat binary files, ready to be memory-mapped.

A corpus is a list of parts in ascending id order. Each part has three files:
the token ids of its documents one after another (unsigned 16-bit integers if
the vocabulary allows, else 32-bit), the position where each document starts
within the part with the part's length at the end (unsigned 64-bit), and the
document ids (signed 64-bit). A part's base, the number of tokens in all
parts before it, is a prefix sum over the parts.

A null text counts as empty; an empty text is just the end token. Documents
with a null id are refused, as they have no place in the order. Repeated rows
are all written, next to each other. An empty table gives no parts. Extra
columns are ignored.
"""

from __future__ import annotations

import functools
import itertools
import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loggerlab.llm.arrays import map_array, text_slices, write_array
from loggerlab.plans.output import written
from loggerlab.session import run_dir

#: Different words a task remembers with their ids.
REMEMBERED = 600_000
#: Stands between words that are encoded together; encodes to a token of its own.
_BORDER = "\x01"


@functools.lru_cache(maxsize=1)
def _tokenizer(definition: str) -> tuple[Tokenizer, dict[bytes, bytes]]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use all cores
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer, {}


def _encode_new(words: set[bytes], tokenizer: Tokenizer, known: dict[bytes, bytes], dtype: str) -> None:
    """Add the ids of ``words`` to ``known``. A full stop or comma after a letter
    is always a token of its own, so the word before it is encoded without."""
    stems = {w[:-1] if w[-1:] in (b".", b",") and w[-2:-1].isalpha() else w for w in words} | {b".", b","}
    texts = [w.decode() for w in stems if w not in known]
    plain = [t for t in texts if _BORDER not in t]
    border = tokenizer.encode(_BORDER, add_special_tokens=False).ids[0]
    groups = [plain[at:at + 200] for at in range(0, len(plain), 200)]
    joined = tokenizer.encode_batch_fast([f" {_BORDER} ".join(g) for g in groups], add_special_tokens=False)
    for group, encoded in zip(groups, joined):
        ids = np.array(encoded.ids, dtype)
        raw, size = ids.tobytes(), ids.itemsize
        at = 0
        for word, end in zip(group, [*np.nonzero(ids == border)[0].tolist(), len(ids)]):
            known[word.encode()] = raw[at * size:end * size]
            at = end + 1
    for t in texts:
        if _BORDER in t:
            known[t.encode()] = np.array(tokenizer.encode(t, add_special_tokens=False).ids, dtype).tobytes()
    for w in words:
        if w not in known:
            known[w] = known[w[:-1]] + known[w[-1:]]


def encode_words(texts: list[bytes], definition: str, dtype: str) -> list[bytes]:
    """Token ids of every text (in UTF-8) as bytes. The tokenizer must ignore
    case and white space; each different word is then encoded once."""
    tokenizer, known = _tokenizer(definition)
    # Marks of special tokens are matched before the case is dropped.
    split = [(t if b"<|" in t else t.lower()).replace(b"\n", b" ").split(b" ") for t in texts]
    words = set(itertools.chain.from_iterable(split))
    new = {w for w in words if w not in known}
    if len(known) + len(new) > REMEMBERED:
        known.clear()
        new = words
    _encode_new(new, tokenizer, known, dtype)
    return [b"".join([known[w] for w in ws]) for ws in split]


def write_corpus(docs: DataFrame, tokenizer_file: str, end_token: int, id_col: str = "doc_id", text_col: str = "text",
                 part_bytes: int = 256 << 20) -> DataFrame:
    """Write the files and return the list of parts: part, base, tokens,
    documents, dtype and the addresses of the three files. ``part_bytes`` is
    the size of a part's texts to aim for."""
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    largest = max(Tokenizer.from_str(definition).get_vocab_size(with_added_tokens=True) - 1, end_token)
    dtype = "<u2" if largest < 1 << 16 else "<u4"
    shared = spark.sparkContext.broadcast(definition)
    folder = os.path.join(run_dir(spark, "token_files"), "parts")
    end = np.array([end_token], dtype).tobytes()

    def write(batches):
        ids, lengths, tokens = [], [], []
        for batch in batches:
            if batch["id"].null_count:
                raise ValueError("a document without an id has no place in the order")
            ids.append(batch["id"].to_numpy())
            for texts in text_slices(batch["text"], 4 << 20):
                encoded = encode_words(texts, shared.value, dtype)
                lengths += [len(e) // end_size + 1 for e in encoded]
                tokens.append(b"".join([x for e in encoded for x in (e, end)]))
        if ids:
            starts = np.concatenate([[0], np.cumsum(lengths)]).astype("<u8")
            yield pa.RecordBatch.from_pylist([{
                "first_id": int(ids[0][0]), "tokens": int(starts[-1]), "documents": len(lengths),
                "token_file": write_array(folder, "tokens", np.frombuffer(b"".join(tokens), dtype)),
                "offset_file": write_array(folder, "offsets", starts),
                "id_file": write_array(folder, "ids", np.concatenate(ids).astype("<i8"))}], schema)

    end_size = len(end)
    schema = pa.schema([("first_id", pa.int64()), ("tokens", pa.int64()), ("documents", pa.int64()),
                        ("token_file", pa.string()), ("offset_file", pa.string()), ("id_file", pa.string())])
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    parts = max(1, -(-size // part_bytes), min(spark.sparkContext.defaultParallelism * 4, size >> 20))
    ordered = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).repartitionByRange(
        parts, "id").sortWithinPartitions("id")
    done = written(ordered.mapInArrow(
        write, "first_id long, tokens long, documents long, token_file string, offset_file string, id_file string"), "token_parts")
    # A row for each part, not for each document, so one window task is enough.
    before = Window.orderBy("first_id")
    return done.select(
        (F.row_number().over(before) - 1).alias("part"),
        (F.sum("tokens").over(before.rowsBetween(Window.unboundedPreceding, 0)) - F.col("tokens")).alias("base"),
        "tokens", "documents", F.lit(dtype).alias("dtype"), "token_file", "offset_file", "id_file")


def read_corpus(spark: SparkSession, parts: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document, read from the
    memory-mapped files: ``start`` counts the tokens of all documents before it
    and the checksum is over its ids as little-endian unsigned 32-bit integers."""
    def read(batches):
        for batch in batches:
            for part in batch.to_pylist():
                tokens = map_array(part["token_file"], part["dtype"])
                offsets, ids = map_array(part["offset_file"], "<u8").astype(np.int64), map_array(part["id_file"], "<i8")
                for at in range(0, len(ids), 10_000):
                    here = offsets[at:at + 10_001]
                    crc = [zlib.crc32(tokens[a:b].astype("<u4").tobytes()) for a, b in zip(here.tolist(), here[1:].tolist())]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.asarray(ids[at:at + 10_000])), pa.array(here[:-1] + part["base"]),
                        pa.array(np.diff(here)), pa.array(crc, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return parts.repartition(max(1, min(parts.count(), 10_000)), "part").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")
