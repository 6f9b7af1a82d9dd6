"""Token counts spliced from overlapping pieces equal the tokenizers library's."""

import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loggerlab.llm import jobs
from loggerlab.llm.token_counts import TokenCounter, token_count

SIGNS = ["a", "b", "the", " ", "  ", "\n", "\t", "'", "'s", "'re", "7", "42", ".", "!?", "é", "ß", "中", "\U0001F600", " ", " ", "\x00",
         "<|endoftext|>", "<|endof", "text|>", "é"]


def _file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def definition():
    with open(_file(), encoding="utf-8") as f:
        return f.read()


@pytest.mark.parametrize("piece, overlap", [(20, 1), (40, 15), (300, 8)])
def test_random_texts_in_small_pieces(definition, piece, overlap):
    library, counter, rng = Tokenizer.from_str(definition), TokenCounter(definition, piece, overlap), random.Random(piece)
    for _ in range(1500):
        text = "".join(rng.choices(SIGNS, k=rng.randrange(120)))
        assert counter.count(text) == len(library.encode(text, add_special_tokens=False).ids), repr(text)


@pytest.mark.parametrize("text", ["x" * 9_000, " " * 9_000 + "y", "ab " * 3_000, "a" * 5_000 + " b" * 900 + "c" * 5_000, "^" * 9_000])
def test_overlaps_widen_where_no_place_is_stable(definition, text):
    assert TokenCounter(definition, 100, 4).count(text) == len(Tokenizer.from_str(definition).encode(text, add_special_tokens=False).ids)


def test_white_space_too_long_for_the_fast_encoder(definition):
    text = " " * 1_500_000 + "x"
    assert TokenCounter(definition).count(text) == len(Tokenizer.from_str(definition).encode(text, add_special_tokens=False).ids)


def test_column_and_job(spark, tmp_path):
    texts = [None, "", "Hello there, it's me.", "Hello there, it's me.", "word " * 600]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("n_tokens", F.lit("kept"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    library = Tokenizer.from_file(_file())
    expected = [len(library.encode(t or "", add_special_tokens=False).ids) for t in texts]
    got = sorted(jobs.document_token_counts(spark, str(tmp_path)).collect())
    assert [tuple(r) for r in got] == [(i, len((t or "").encode()), n, n > 512) for i, (t, n) in enumerate(zip(texts, expected))]
    assert docs.limit(0).select(token_count(spark, F.col("text"), _file())).count() == 0


def test_other_tokenizers_are_refused():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        with pytest.raises(ValueError):
            TokenCounter(f.read())
