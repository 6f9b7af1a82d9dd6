"""How many tokens each text has, also for texts too long to encode at once.

A long text is encoded in overlapping pieces. Token sizes give each piece's
token borders, and two neighbouring pieces are spliced where both have a border
at the same stable place. A place is stable if no word of the tokenizer's split
can reach over it: after a letter that no letter follows, after a digit that no
digit follows, and between a visible sign and white space. The words before such
a place do not depend on what follows, nor those behind it on what came before,
so the spliced count is that of the whole text. If the overlap has no common
stable place, as within a very long word, it is doubled until it has one or
reaches the last place that was found.

A null text counts as empty and has no tokens. Strings that stand for special
tokens count as these. Repeated rows get equal counts, an empty table gives an
empty result, and other columns do not matter, as this is a column function.
"""

from __future__ import annotations

import functools
import json

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from tokenizers import Tokenizer

from loggerlab.llm.bpe import byte_letters

#: How byte-level tokenizers cut a text into words.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
STABLE = regex.compile(r"(?<=\p{L})(?!\p{L})|(?<=\p{N})(?!\p{N})|(?<=\S)(?=\s)")


class TokenCounter:
    """Counts tokens under a byte-level tokenizer definition in JSON. Texts of more
    than ``piece`` characters are encoded in pieces that overlap by ``overlap``."""

    def __init__(self, definition: str, piece: int = 1 << 18, overlap: int = 1 << 9):
        data = json.loads(definition)
        split = data["pre_tokenizer"] or {}
        if data["normalizer"] or split.get("type") != "ByteLevel" or not split.get("use_regex") or split.get("add_prefix_space"):
            raise ValueError("only byte-level tokenizers that leave texts as they are can be counted in pieces")
        special = {t["content"]: t["id"] for t in data["added_tokens"]}
        # The string of a special token must not be cut by both pieces.
        self.piece, self.overlap = piece, max([overlap, *map(len, special)])
        letters = byte_letters()
        ranks = {bytes(letters[c] for c in t): i for t, i in data["model"]["vocab"].items() if t not in special}
        self.coder = tiktoken.Encoding("counted", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)
        self.library = Tokenizer.from_str(definition)
        self.library.no_truncation()
        self.library.no_padding()
        self.sizes = np.zeros(max([*ranks.values(), *special.values()]) + 1, np.int64)
        for token, i in [*ranks.items(), *((t.encode(), i) for t, i in special.items())]:
            self.sizes[i] = len(token)

    def encode(self, text: str) -> list[int]:
        try:
            return self.coder.encode(text, allowed_special="all")
        except ValueError:  # its search gives up on very long runs of white space
            return self.library.encode(text, add_special_tokens=False).ids

    def _borders(self, text: str) -> np.ndarray:
        """Where each token of ``text`` ends, in bytes."""
        return np.cumsum(self.sizes[self.encode(text)])

    def count(self, text: str) -> int:
        if len(text) <= self.piece:
            return len(self.encode(text))
        start, end = 0, self.piece
        borders = self._borders(text[:end])
        # Tokens before ``proven``, a place where the text can be cut, are in ``total``;
        # ``passed`` of the running piece's tokens lie before it.
        total, proven, passed = 0, 0, 0
        while end < len(text):
            width, cut = self.overlap, None
            while cut is None:
                begin = max(proven, end - width)
                stop = min(len(text), end + max(self.piece, width))
                following = self._borders(text[begin:stop])
                cut = (proven, passed, 0) if begin == proven else self._common(text, start, begin, end, borders, following)
                width *= 2
            total += cut[1] - passed
            proven, passed = cut[0], cut[2]
            start, end, borders = begin, stop, following
        return total + len(borders) - passed

    @staticmethod
    def _common(text: str, start: int, begin: int, end: int, borders: np.ndarray, following: np.ndarray) -> tuple[int, int, int] | None:
        """The first stable place between ``begin`` and ``end`` that is a border of
        both pieces, with the number of tokens before it in each."""
        shared = text[begin:end]
        places = np.array([m.start() for m in STABLE.finditer(shared) if m.start() < len(shared)], np.int64)
        signs = np.frombuffer(shared.encode("utf-32-le"), "<u4")
        sizes = 1 + (signs > 0x7F) + (signs > 0x7FF) + (signs > 0xFFFF)
        later = np.concatenate([[0], np.cumsum(sizes)])[places]
        earlier = later + len(text[start:begin].encode())
        both = np.flatnonzero(np.isin(later, following) & np.isin(earlier, borders))
        if not len(both):
            return None
        at = both[0]
        return (begin + int(places[at]), int(np.searchsorted(borders, earlier[at])) + 1, int(np.searchsorted(following, later[at])) + 1)


@functools.lru_cache(maxsize=1)
def _counter(definition: str, piece: int, overlap: int) -> TokenCounter:
    return TokenCounter(definition, piece, overlap)


def token_count(spark: SparkSession, text: Column, tokenizer_file: str, piece: int = 1 << 18, overlap: int = 1 << 9) -> Column:
    """The number of tokens of ``text`` (bigint). The tokenizer file is read once and sent to the tasks."""
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())

    @F.arrow_udf(LongType())
    def count(texts: pa.Array) -> pa.Array:
        counter = _counter(definition.value, piece, overlap)
        return pa.array([counter.count(t.as_py() or "") for t in texts], pa.int64())

    return count(text)
