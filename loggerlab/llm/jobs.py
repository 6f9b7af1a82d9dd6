"""Jobs over a data folder: each applies one operator to a whole table.

A folder holds ``documents`` (doc_id, text), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``conversations`` (conv_id, turn, role, text) as
``<folder>/<name>.parquet``. Tokenizer
definitions are read from the folder in TOKENIZER_DIR unless one is given.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loggerlab.llm import (bpe, decontaminate, exact_dedup, fill_in_middle, language_model, prefix_trie, pseudonyms, quality,
                           secret_scan, simhash, token_counts, token_files, toxicity)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _remainder(divisor: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _hex(value: Column) -> Column:
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is a good one, learnt from four fifths of the labels."""
    docs = _table(spark, folder, "documents")
    trees = quality.train(docs, _table(spark, folder, "labels").where(_remainder(5) != 0))
    return quality.score(docs.select("doc_id", "text"), trees).select(
        "doc_id", (_remainder(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learnt from four fifths of the labels."""
    docs = _table(spark, folder, "documents")
    model = toxicity.train(docs, _table(spark, folder, "labels").where(_remainder(5) != 0))
    return toxicity.score(docs.select("doc_id", "text"), model).select(
        "doc_id", (_remainder(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and the similarity."""
    return decontaminate.benchmark_matches(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the one that stays for its text, and whether that is itself."""
    return exact_dedup.copy_groups(_table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document, under word frequencies and under a
    language model of six sevenths of the documents."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = language_model.train(docs.where(_remainder(7) != 2))
    return docs.select("doc_id", (_remainder(7) == 2).alias("held_out"), language_model.score(F.col("text"), model).alias("s")).select(
        "doc_id", "held_out", "s.n_tokens", "s.n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "s.base_score", "s.score")


def byte_pair_round_trip(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    codec = bpe.TextCodec(spark, _tokenizer("byte_bpe_50k.json", tokenizer_folder))
    encoded = _table(spark, folder, "documents").select("doc_id", codec.encode(F.col("text")).alias("ids"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2(codec.decode(F.col("ids")), 256).alias("decoded_sha256"))


def secret_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Where secrets are in every document, with counts of the known forms."""
    found = _table(spark, folder, "documents").select("doc_id", secret_scan.find_secrets(F.col("text")).alias("spans"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the smallest id among the documents it is linked to."""
    return simhash.components(_table(spark, folder, "documents")).withColumn("fingerprint", _hex(F.col("fingerprint")))


def pseudonymised_documents(spark: SparkSession, folder: str, key: str = "change-me") -> DataFrame:
    """Every document's text with personal data replaced, and how many values were.
    Give a secret ``key`` of your own: whoever knows it can undo the replacement."""
    return _table(spark, folder, "documents").select(
        "doc_id", pseudonyms.pseudonymised(F.col("text"), key).alias("new")).select("doc_id", "new.text", "new.replaced")


def token_file_index(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Write all documents' token ids to binary files and list where each document lies in them."""
    parts = token_files.write_corpus(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json", tokenizer_folder), end_token=2)
    return token_files.read_corpus(spark, parts)


def document_token_counts(spark: SparkSession, folder: str, tokenizer_folder: str | None = None, limit: int = 512) -> DataFrame:
    """The number of tokens of every document, and whether it is over ``limit``."""
    counts = token_counts.token_count(spark, F.col("text"), _tokenizer("byte_bpe_50k.json", tokenizer_folder))
    return _table(spark, folder, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), counts.alias("n_tokens")).withColumn(
        "over_limit", F.col("n_tokens") > limit)


def fill_in_middle_texts(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is rearranged for fill-in-the-middle training, with digests
    of the result and of the text restored from it."""
    done = fill_in_middle.checked(fill_in_middle.arranged(_table(spark, folder, "documents")))
    return done.select(F.col("id").cast("long").alias("doc_id"), F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                       "output_sha256", "restored_sha256")


def conversation_trie(spark: SparkSession, folder: str) -> DataFrame:
    """The tree of beginnings that conversations share, when each starts with up to
    five turns of the first conversation of its hundred."""
    return prefix_trie.shared_beginnings(
        _table(spark, folder, "conversations"), base_of=lambda c: c - c % 100, head_of=lambda c: F.crc32(c.cast("string")) % 6, longest_head=5)
