"""Byte-pair encoding with backtracking, and decoding by an offset table.

Plain byte-pair encoding merges the pair of the lowest rank until none is
left. This encoder finds the same tokens from left to right: an Aho-Corasick
automaton gives the longest token that starts at each byte, a token is
accepted if it can stand beside the one before it, and otherwise a shorter
one is tried or the last token taken back. Two tokens can stand side by side
if no merge would have joined pieces across their border first; the answers
are kept in a table. Each byte is given up at most once, so the time is
linear in the length of the text.

Decoding looks up where each token's bytes start in one long string and
gathers them for a whole batch at once.

A null text counts as empty and gives no ids. Repeated rows get equal ids; an
empty table gives an empty result; extra columns pass through unchanged.
"""

from __future__ import annotations

import functools
import json
import math
from array import array

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType

#: Different words a task remembers with their ids.
REMEMBERED = 700_000
#: Pairs of tokens of which it remembers whether they can stand side by side.
PAIRS_REMEMBERED = 500_000
#: Tokens that are decoded in one go.
SLICE = 1 << 20
#: How a text is cut into words before merging: English contractions, letters,
#: digits or other signs with a space before them, and white space.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                      r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a vocabulary file: printable
    bytes stand for themselves, the others for letters from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairs:
    """Encoder and decoder for a tokenizer definition in JSON."""

    def __init__(self, definition: str):
        data = json.loads(definition)
        letters = byte_letters()
        raw = {t: bytes(letters[c] for c in t) for t in data["model"]["vocab"]}
        ids = data["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.bytes_of = {i: raw[t] for t, i in ids.items()} | {i: t.encode() for t, i in self.special.items()}
        self.id_of = {raw[t]: i for t, i in ids.items()}
        self.merged: dict[int, int] = {}
        self.made_of: dict[int, tuple[int, int, int]] = {}
        for rank, pair in enumerate(data["model"]["merges"]):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            self.merged[ids[a] << 32 | ids[b]] = rank
            self.made_of.setdefault(ids[a + b], (rank, ids[a], ids[b]))
        self.beside: dict[int, bool] = {}
        self.edges: dict[int, dict[int, list[tuple[int, float]]]] = {1: {}, 2: {}}
        self.automaton = ahocorasick.Automaton()
        for i in sorted(self.id_of.values(), key=lambda i: len(self.bytes_of[i])):
            # A token that its own merges would not give can never be in a result.
            if i not in self.made_of or not self._joined_before(*self.made_of[i][1:], self.made_of[i][0]):
                self.automaton.add_word(self.bytes_of[i].decode("latin-1"), i)
        self.automaton.make_automaton()
        self.shorter: dict[int, int] = {}
        self.known: dict[str, bytes] = {}
        last = max(self.bytes_of) + 1
        self.sizes = [len(self.bytes_of.get(i, b"")) for i in range(last)]
        self.offsets = np.zeros(last + 1, np.int64)
        np.cumsum(self.sizes, out=self.offsets[1:])
        self.blob = np.frombuffer(b"".join(self.bytes_of.get(i, b"") for i in range(last)), np.uint8)
        self.pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The pieces that lie at the right (2) or left (1) edge of a token
        while it is merged, each with the rank of the merge that uses it up."""
        pieces = self.edges[side].get(token)
        if pieces is None:
            pieces, used = [(token, math.inf)], self.made_of.get(token)
            while used:
                pieces.append((used[side], used[0]))
                used = self.made_of.get(used[side])
            self.edges[side][token] = pieces
        return pieces

    def _joined_before(self, a: int, b: int, limit: float = math.inf) -> bool:
        """Whether a merge across the border of ``a`` and ``b`` comes before
        ``limit`` and before either piece is used up. Of equal ranks the left goes first."""
        left, merged = self._edge(b, 1), self.merged
        for piece, gone in self._edge(a, 2):
            start = piece << 32
            for other, other_gone in left:
                rank = merged.get(start | other)
                if rank is not None and rank < limit and rank < gone and rank <= other_gone:
                    return True
        return False

    def _can_follow(self, a: int, b: int) -> bool:
        """Work out whether ``b`` can stand behind ``a``, and remember it."""
        if len(self.beside) > PAIRS_REMEMBERED:
            self.beside.clear()
        answer = self.beside[a << 32 | b] = not self._joined_before(a, b)
        return answer

    def _next_shorter(self, token: int) -> int:
        """The longest usable token that the token starts with, or -1."""
        found = self.shorter.get(token)
        if found is None:
            text, found = self.bytes_of[token].decode("latin-1"), -1
            for n in range(len(text) - 1, 0, -1):
                if text[:n] in self.automaton:
                    found = self.automaton.get(text[:n])
                    break
            self.shorter[token] = found
        return found

    def encode_word(self, word: str) -> list[int]:
        text = word.encode().decode("latin-1")
        whole = self.automaton.get(text, None)
        if whole is not None:
            return [whole]
        sizes, beside = self.sizes, self.beside
        longest = [0] * len(text)
        for end, token in self.automaton.iter(text):
            longest[end + 1 - sizes[token]] = token
        dead_ends: set[int] = set()
        out: list[int] = []
        at, token = 0, longest[0]
        while True:
            end = at + sizes[token]
            if end not in dead_ends:
                fits = beside.get(out[-1] << 32 | token) if out else True
                if fits or fits is None and self._can_follow(out[-1], token):
                    out.append(token)
                    if end == len(text):
                        return out
                    at, token = end, longest[end]
                    continue
            token = self._next_shorter(token)
            if token < 0:
                dead_ends.add(at)
                token = out.pop()
                at -= sizes[token]

    def encode(self, text: str) -> bytes:
        """The ids of a text, as 32-bit integers one after another."""
        parts = self.pattern.split(text) if self.pattern and any(s in text for s in self.special) else [text]
        known, out = self.known, []
        for part in parts:
            if part in self.special:
                out.append(array("i", [self.special[part]]).tobytes())
                continue
            words = WORDS.findall(part)
            try:
                out.append(b"".join([known[w] for w in words]))
            except KeyError:
                if len(known) > REMEMBERED:
                    known.clear()
                for word in set(words).difference(known):
                    known[word] = array("i", self.encode_word(word)).tobytes()
                out.append(b"".join([known[w] for w in words]))
        return b"".join(out)

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> list[str]:
        """The texts of several lists of ids, laid end to end; ``ends`` has where each list ends."""
        sizes = (self.offsets[1:] - self.offsets[:-1])[ids]
        after = np.cumsum(sizes)
        moved = np.repeat(self.offsets[ids] - (after - sizes), sizes)
        moved += np.arange(len(moved))
        data, cuts = self.blob[moved].tobytes(), np.concatenate([[0], after])[ends].tolist()
        return [data[a:b].decode("utf-8", "replace") for a, b in zip([0, *cuts], cuts)]


@functools.lru_cache(maxsize=1)
def _coder(definition: str) -> BytePairs:
    return BytePairs(definition)


class TextCodec:
    """Column functions ``encode`` (text to ids) and ``decode`` (ids to text)
    for a byte-level tokenizer file. The file is read once and sent to the tasks."""

    def __init__(self, spark: SparkSession, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as f:
            definition = spark.sparkContext.broadcast(f.read())

        @F.arrow_udf(ArrayType(IntegerType()))
        def encode(texts: pa.Array) -> pa.Array:
            coder = _coder(definition.value)
            ids = [coder.encode(t.as_py() or "") for t in texts]
            ends = np.cumsum([0, *(len(i) // 4 for i in ids)])
            return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))

        @F.arrow_udf(StringType())
        def decode(ids: pa.Array) -> pa.Array:
            coder = _coder(definition.value)
            lengths = pc.fill_null(pc.list_value_length(ids), 0).to_numpy()
            # Rows that start in the same slice of tokens are decoded together.
            slices, out = (np.cumsum(lengths) - lengths) // SLICE, []
            for part in np.split(np.arange(len(ids)), np.flatnonzero(np.diff(slices)) + 1):
                if len(part):
                    rows = ids.slice(part[0], len(part))
                    out += coder.decode(rows.flatten().to_numpy(), np.cumsum(lengths[part]))
            return pa.array(out, pa.string())

        self._encode, self._decode = encode, decode

    def encode(self, text: Column) -> Column:
        return self._encode(text)

    def decode(self, ids: Column) -> Column:
        return self._decode(ids)
