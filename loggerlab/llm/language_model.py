"""An n-gram language model over words, with modified Kneser-Ney smoothing.

Spark counts words, word pairs and runs of three words; the counts are written as sorted arrays,
which the scoring tasks memory-map from the shared work folder. No process
ever loads the model as a whole, and it may be as large as the corpus makes it.

Words are runs of signs other than ASCII white space, with A-Z in lower case;
each text ends with an end token, which is also the context of a text's first
word and, twice, the context of a run. The probability of a word after two others
interpolates the discounted count of the run with that of the pair, which is the
number of different words before it; that with the share of different words the
word follows; and that with an equal share for every word and one unknown word.
With order 2 a word sees only the one before, and pairs count as often as they occur.

A word is stored by its 64-bit hash; its number is its place among the sorted
hashes. Runs are dealt into shards by their middle word, so that one task sees all
runs of a pair of words, and all words before a following pair. A word so frequent
that it would fill a shard has its runs spread by the word before it as well, and by
the whole run if both are frequent; only what these shards know in part is merged.

A null text counts as empty: it is just the end token. Repeated rows count
(and score) as often as they occur. Without training texts every probability
is 1. An empty table gives an empty result; extra columns are ignored in
training and pass through scoring unchanged.
"""

from __future__ import annotations

import itertools
import os
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from loggerlab.llm.arrays import map_array, pack_sorted, text_slices, unpack_sorted, write_array
from loggerlab.plans.output import written
from loggerlab.session import run_dir

_STATS = ["contexts", "total", "once", "twice", "more"]
#: Runs of a pair that are added up when they are looked up; sums are stored for pairs with more.
FEW = 4
_LOW = 0xFFFFFFFF
#: What a row that counting tasks pass on is about.
_FILES, _WORD, _CONTEXT, _PAIR = range(4)


def token_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every token of the texts, one after another, and the number
    of tokens of each text. The end token is the empty word."""
    words = [t.lower().split() for t in texts]
    sizes = np.array([len(w) + 1 for w in words])
    tokens = itertools.chain.from_iterable(itertools.chain(w, (b"",)) for w in words)
    return np.fromiter(map(xxhash.xxh64_intdigest, tokens), np.uint64, sizes.sum()).view(np.int64), sizes


def _mix(keys: np.ndarray) -> np.ndarray:
    mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return mixed ^ (mixed >> np.uint64(32))


def _contexts(number: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The two words before each token as one key, or -1 if one is unknown; the
    last token is an end token, which stands before every text."""
    one = np.roll(number, 1)
    one[starts] = number[-1]
    two = np.roll(one, 1)
    two[starts] = number[-1]
    return np.where((one >= 0) & (two >= 0), (two << 32) | one, -1)


def _lower_bound(stored: np.ndarray, first: np.ndarray, last: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each wanted value stands, or would stand, in its own sorted stretch of ``stored``."""
    for _ in range(int((last - first).max(initial=0)).bit_length()):
        middle = (first + last) >> 1
        less = (first < last) & (stored[np.minimum(middle, len(stored) - 1)] < wanted)
        first, last = np.where(less, middle + 1, first), np.where(less, last, middle)
    return first


def _by_shard(shard: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Each shard that occurs, with its rows in order."""
    order = np.argsort(shard, kind="stable")
    found, start = np.unique(shard[order], return_index=True)
    return list(zip(found.tolist(), np.split(order, start[1:])))


def _sums(times: np.ndarray, start: np.ndarray) -> list[np.ndarray]:
    """For each stretch: the sum of its counts, and how many of them are 1, 2 and more."""
    return [np.add.reduceat(v.astype(np.int64), start) for v in (times, times == 1, times == 2, times > 2)]


def _starts(keys: np.ndarray) -> np.ndarray:
    """Where each different one of the sorted keys starts."""
    return np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])


def _count_of_counts(times: np.ndarray) -> list[int]:
    return np.bincount(np.minimum(times, 5), minlength=6)[1:5].tolist()


def _look_up(files, keys: np.ndarray) -> np.ndarray:
    """What the merged shards hold for each key, a row for each array; 0 for missing keys."""
    out = np.zeros((len(files[0]) - 1, len(keys)), np.int64)
    for shard, rows in _by_shard(_mix(keys) % np.uint64(len(files))) if len(keys) else ():
        stored = map_array(files[shard][0], "<i8")
        if len(stored):
            at = np.minimum(np.searchsorted(stored, keys[rows]), len(stored) - 1)
            there = stored[at] == keys[rows]
            for values, name in zip(out, files[shard][1:]):
                values[rows] = np.where(there, map_array(name, "<i8")[at], 0)
    return out


def _write_counts(folder: str, name: str, times: np.ndarray) -> list[str]:
    """Store counts in a byte each; those over 254 also with their places."""
    large = np.flatnonzero(times > 254)
    return [write_array(folder, name, np.minimum(times, 255).astype(np.uint8)),
            write_array(folder, f"{name}-places", large), write_array(folder, f"{name}-large", times[large].astype("<i8"))]


def _read_counts(files, at: np.ndarray) -> np.ndarray:
    times = map_array(files[0], "u1")[at].astype(np.int64)
    large = times == 255
    if large.any():
        times[large] = map_array(files[2], "<i8")[np.searchsorted(map_array(files[1], "<i8"), at[large])]
    return times


def _table(batches) -> pa.Table | None:
    rows = [b for b in batches if b.num_rows]
    return pa.Table.from_batches(rows) if rows else None


def discounts(counts: np.ndarray) -> np.ndarray:
    """What to take off counts of 0, 1, 2 and more, from how many counts are 1 to 4."""
    n1, n2, n3, n4 = (float(c) for c in counts)
    if min(n1, n2, n3) <= 0:
        return np.array([0, 0.5, 0.75, 0.75])
    y = n1 / (n1 + 2 * n2)
    return np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], 0, [0, 1, 2, 3])


@dataclass(frozen=True)
class Model:
    """Where the arrays are, and the totals."""

    tokens: int = 0
    words: int = 0
    unknown: float = 1.0
    discount: np.ndarray = field(default_factory=lambda: np.zeros(4))
    #: Files of each range of word hashes: hash, count, total after the word, weight of the lower order, own probability.
    word_files: tuple[tuple[str, ...], ...] = ()
    word_base: tuple[int, ...] = ()
    #: Files of each shard: middle words, where the runs and the pairs of each start, the runs
    #: (word before and word after), their counts (3 files), second words of pairs, their counts (3 files).
    shard_files: tuple[tuple[str, ...], ...] = ()
    #: Files of merged sums: pairs before a third word (key, total, how many counts are 1, 2 and more) ...
    context_files: tuple[tuple[str, ...], ...] = ()
    #: ... and pairs that start with a frequent word (key, count).
    pair_files: tuple[tuple[str, ...], ...] = ()
    hot: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    order: int = 3
    run_discount: np.ndarray = field(default_factory=lambda: np.zeros(4))

    def find_words(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each of the sorted hashes, or -1, and its count."""
        number, count = np.full(len(hashes), -1), np.zeros(len(hashes), np.int64)
        ranges = len(self.word_files)
        cuts = np.searchsorted(hashes, [-(1 << 63) + i * ((1 << 64) // ranges) for i in range(ranges)]) if ranges else []
        for files, base, a, b in zip(self.word_files, self.word_base, cuts, [*cuts[1:], len(hashes)]):
            stored = map_array(files[0], "<i8")
            if a < b and len(stored):
                at = np.minimum(np.searchsorted(stored, hashes[a:b]), len(stored) - 1)
                there = stored[at] == hashes[a:b]
                number[a:b] = np.where(there, at + base, -1)
                count[a:b] = np.where(there, map_array(files[1], "<i8")[at], 0)
        return number, count

    def of_words(self, number: np.ndarray, kind: int) -> np.ndarray:
        """An array's values for sorted word numbers."""
        out = np.zeros(len(number))
        cuts = np.searchsorted(number, self.word_base).tolist()
        for files, base, a, b in zip(self.word_files, self.word_base, cuts, [*cuts[1:], len(number)]):
            if a < b:
                out[a:b] = map_array(files[kind], "<f8")[number[a:b] - base]
        return out

    def shard(self, before: np.ndarray, middle: np.ndarray, word: np.ndarray, shards: int) -> np.ndarray:
        """Where runs of three words are stored."""
        hot = np.isin(middle, self.hot)
        key = np.where(hot, _mix((before << 32) | middle), middle.astype(np.uint64))
        key = np.where(hot & (np.isin(before, self.hot) | (self.order == 2)), _mix(key) + word.astype(np.uint64), key)
        return (_mix(key) % np.uint64(shards)).astype(np.int64)

    def _stretch(self, files, starts: int, middle: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """From where to where a shard's runs (1) or pairs (2) of each middle word go."""
        heads, start = map_array(files[0], "<i4"), map_array(files[starts], "<i4")
        at = np.minimum(np.searchsorted(heads, middle.astype(np.int32)), len(heads) - 1)
        first = start[at].astype(np.int64)
        return first, np.where(heads[at] == middle, start[at + 1], first)

    def pair_counts(self, keys: np.ndarray) -> np.ndarray:
        """The count of each pair: how many different words come before it, or with order 2 how often it occurs."""
        out = np.zeros(len(keys), np.int64)
        if not self.shard_files:
            return out
        first, second = keys >> 32, keys & _LOW
        hot = np.isin(first, self.hot)
        out[hot] = _look_up(self.pair_files, keys[hot])[0]
        rest = np.flatnonzero(~hot & (keys >= 0))
        for shard, part in _by_shard(self.shard(first[rest], first[rest], second[rest], len(self.shard_files))):
            files, rows = self.shard_files[shard], rest[part]
            stored = map_array(files[7], "<i4")
            if len(stored):
                start, end = self._stretch(files, 2, first[rows])
                at = _lower_bound(stored, start, end, second[rows])
                there = np.flatnonzero(at < end)
                there = there[stored[at[there]] == second[rows[there]]]
                out[rows[there]] = _read_counts(files[8:11], at[there])
        return out

    def after_two(self, context: np.ndarray, number: np.ndarray, lower: np.ndarray) -> np.ndarray:
        """The probability of each word after two others, given its probability after one."""
        if self.order < 3 or not self.shard_files:
            return lower
        pairs, of = np.unique(context, return_inverse=True)
        runs, back = np.unique((of << 32) | (number + 1), return_inverse=True)
        of, word = runs >> 32, (runs & _LOW) - 1
        before, middle = pairs >> 32, pairs & _LOW
        seen, sums = np.zeros(len(runs), np.int64), np.zeros((4, len(pairs)), np.int64)
        spread = np.isin(middle, self.hot) & np.isin(before, self.hot)
        many = spread & (pairs >= 0)
        shards = len(self.shard_files)

        whole = np.flatnonzero(~spread & (pairs >= 0))
        for shard, part in _by_shard(self.shard(before[whole], middle[whole], middle[whole], shards)):
            files, rows = self.shard_files[shard], whole[part]
            stored = map_array(files[3], "<i8")
            if len(stored):
                start, end = self._stretch(files, 1, middle[rows])
                at = _lower_bound(stored, start, end, before[rows] << 32)
                for _ in range(FEW + 1):
                    there = at < end
                    rows, at, end = rows[there], at[there], end[there]
                    there = stored[at] >> 32 == before[rows]
                    rows, at, end = rows[there], at[there], end[there]
                    times = _read_counts(files[4:7], at)
                    sums[:, rows] += np.array([times, times == 1, times == 2, times > 2])
                    at = at + 1
                many[rows] = True  # these have more than FEW runs
        sums[:, many] = _look_up(self.context_files, pairs[many])

        known = np.flatnonzero((word >= 0) & (sums[0] > 0)[of])
        for shard, part in _by_shard(self.shard(before[of[known]], middle[of[known]], word[known], shards)):
            files, rows = self.shard_files[shard], known[part]
            stored, wanted = map_array(files[3], "<i8"), (before[of[rows]] << 32) | word[rows]
            if len(stored):
                start, end = self._stretch(files, 1, middle[of[rows]])
                at = _lower_bound(stored, start, end, wanted)
                there = np.flatnonzero(at < end)
                there = there[stored[at[there]] == wanted[there]]
                seen[rows[there]] = _read_counts(files[4:7], at[there])

        total = np.maximum(sums[0], 1)
        spare = np.where(sums[0] > 0, self.run_discount[1:] @ sums[1:] / total, 1.0)
        share = np.maximum(seen - self.run_discount[np.minimum(seen, 3)], 0) / total[of]
        return share[back] + spare[of[back]] * lower

    def score(self, texts: list[bytes]) -> list[np.ndarray]:
        """For each text: tokens, known tokens, log10 probability under add-one
        word frequencies, and under this model."""
        hashes, sizes = token_hashes(texts)
        unique, place = np.unique(hashes, return_inverse=True)
        number, count = self.find_words(unique)
        known = np.nonzero(number >= 0)[0]
        total, lower, own = np.zeros(len(unique)), np.ones(len(unique)), np.full(len(unique), self.unknown)
        total[known], lower[known], own[known] = (self.of_words(number[known], k) for k in (2, 3, 4))
        starts = np.cumsum(sizes) - sizes
        before = np.roll(place, 1)  # a text's first word follows the end of another
        before[starts] = place[-1]
        keys, back = np.unique(np.where((number[before] >= 0) & (number[place] >= 0),
                                        (number[before] << 32) | number[place], -1), return_inverse=True)
        seen = self.pair_counts(keys)
        share = np.maximum(seen - self.discount[np.minimum(seen, 3)], 0)[back] / np.maximum(total[before], 1)
        base = np.log10((count + 1) / (self.tokens + self.words + 1))[place]
        model = np.log10(self.after_two(_contexts(number[place], starts), number[place], share + lower[before] * own[place]))
        return [sizes, *(np.add.reduceat(v, starts) for v in ((count > 0)[place].astype(np.int64), base, model))]


def train(docs: DataFrame, text_col: str = "text", shard_tokens: int = 4_000_000, order: int = 3) -> Model:
    """Count and smooth the model of all texts; a shard holds the runs of
    about ``shard_tokens`` tokens. A probability sees ``order`` - 1 words of context."""
    if order not in (2, 3):
        raise ValueError("order must be 2 or 3")
    spark = docs.sparkSession
    folder = os.path.join(run_dir(spark, "language_model"), "arrays")
    texts = docs.select(F.col(text_col).cast("string").alias("text"))

    def count_words(batches):
        for batch in batches:
            for part in text_slices(batch["text"]):
                hashes, counts = np.unique(token_hashes(part)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(hashes), pa.array(counts)], ["word", "count"])

    counts = written(texts.mapInArrow(count_words, "word long, count long").groupBy("word").agg(
        F.sum("count").alias("count")), "word_counts")
    words, tokens = counts.agg(F.count("word"), F.coalesce(F.sum("count"), F.lit(0))).first()
    if not words:
        return Model()
    if words >= 1 << 31:
        raise ValueError("word numbers have 31 bits")
    ranges = 1 << max(0, (words // 2_000_000).bit_length())
    in_range = F.expr(f"cast(shiftright(word, {64 - ranges.bit_length() + 1}) + {ranges // 2} as int)") if ranges > 1 else F.lit(0)

    def write_words(batches):
        table = _table(batches)
        if table is not None:
            yield pa.RecordBatch.from_pylist([{
                "range": table["range"][0].as_py(), "words": table.num_rows,
                "hash_file": write_array(folder, "words", table["word"].to_numpy()),
                "count_file": write_array(folder, "counts", table["count"].to_numpy())}])

    made = written(counts.select(in_range.alias("range"), "word", "count").repartitionById(ranges, F.col("range")).sortWithinPartitions(
        "word").mapInArrow(write_words, "range long, words long, hash_file string, count_file string"), "word_files")
    files = {r["range"]: r for r in made.collect()}  # a row for each range
    empty = write_array(folder, "none", np.empty(0, "<i8"))
    sizes = [files[i]["words"] if i in files else 0 for i in range(ranges)]
    word_base = tuple(int(x) for x in np.cumsum([0, *sizes[:-1]]))
    word_files = tuple((files[i]["hash_file"], files[i]["count_file"]) if i in files else (empty, empty) for i in range(ranges))
    shards = max(1, -(-tokens // shard_tokens))
    frequent = np.sort(np.array([r[0] for r in counts.where(F.col("count") > tokens / (4 * shards)).select("word").collect()], np.int64))
    plain = Model(tokens, words, word_files=word_files, word_base=word_base)
    plain = Model(tokens, words, word_files=word_files, word_base=word_base, hot=np.sort(plain.find_words(frequent)[0]), order=order)

    def count_runs(batches):
        """Runs of each slice of texts, packed for each shard. With order 2 the word before the pair is left out."""
        for batch in batches:
            for part in text_slices(batch["text"]):
                hashes, lengths = token_hashes(part)
                unique, place = np.unique(hashes, return_inverse=True)
                number = plain.find_words(unique)[0][place]
                context = _contexts(number, np.cumsum(lengths) - lengths)
                pair, of = np.unique(((context & _LOW) << 32) | (context >> 32 if order == 3 else 0), return_inverse=True)
                run, times = np.unique((of << 32) | number, return_counts=True)
                middle, before, word = pair[run >> 32] >> 32, pair[run >> 32] & _LOW, run & _LOW
                dealt = _by_shard(plain.shard(before, middle, word, shards))
                yield pa.RecordBatch.from_arrays([pa.array([s for s, _ in dealt], pa.int32()), pa.array([pack_sorted(
                    [v[rows] for v in (middle, before, word, times)]) for _, rows in dealt], pa.binary())], ["shard", "runs"])

    def row(**values):
        return pa.RecordBatch.from_pylist([{"kind": _FILES, "shard": 0, "word": 0, **dict.fromkeys(_STATS, 0), **values}], schema)

    def to_merge(kind, keys, values):
        """Partial sums for pairs, packed for each shard that merges them."""
        order = np.argsort(keys)
        keys, values = keys[order], [v[order] for v in values]
        for shard, rows in _by_shard(_mix(keys) % np.uint64(shards)) if len(keys) else ():
            yield row(kind=kind, shard=shard, sums=pack_sorted([v[rows] for v in (keys, *values)]))

    def about_words(pair, times):
        """What complete counts of sorted pairs say about their first and second words."""
        if not len(pair):
            return
        start = _starts(pair >> 32)
        words, contexts = np.unique(np.append(pair[start] >> 32, pair & _LOW), return_counts=True)
        sums = np.zeros((len(_STATS), len(words)), np.int64)
        first = np.searchsorted(words, pair[start] >> 32)
        sums[0] = contexts
        sums[0, first] -= 1
        sums[1:, first] = _sums(times, start)
        for at in range(0, len(words), 100_000):
            n = len(words[at:at + 100_000])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(n, _WORD, np.int32)), pa.array(np.zeros(n, np.int32)), *(pa.array(v[at:at + n]) for v in (words, *sums)),
                 *(pa.nulls(n, schema.field(name).type) for name in ("sums", "files", "of"))], schema=schema)

    def write_shard(batches):
        shard, parts = 0, []
        for batch in batches:
            if batch.num_rows:
                shard = batch["shard"][0].as_py()
                parts += [unpack_sorted(runs.as_py(), 4) for runs in batch["runs"]]
        if not parts:
            return
        middle, before, word, times = np.concatenate(parts, axis=1)
        del parts
        pair, of = np.unique((middle << 32) | before, return_inverse=True)
        run, of = np.unique((of << 32) | word, return_inverse=True)
        times = np.bincount(of, times).astype(np.int64)
        of, word = run >> 32, run & _LOW
        del run
        middle, before = pair >> 32, pair & _LOW
        if order == 3:
            start = _starts(of)
            many = (np.diff(np.append(start, len(of))) > FEW) | (np.isin(middle, plain.hot) & np.isin(before, plain.hot))
            yield from to_merge(_CONTEXT, ((before << 32) | middle)[many], [v[many] for v in _sums(times, start)])
        middle = middle[of]
        following, at = np.unique((middle << 32) | word, return_inverse=True)
        count = np.bincount(at, None if order == 3 else times).astype(np.int64)
        part = np.isin(following >> 32, plain.hot)
        yield from to_merge(_PAIR, following[part], [count[part]])
        following, count = following[~part], count[~part]
        yield from about_words(following, count)
        heads = middle[_starts(middle)]
        ends = lambda keys: np.append(np.searchsorted(keys, heads), len(keys)).astype("<i4")
        runs = (before[of] << 32) | word if order == 3 else np.empty(0, np.int64)
        yield row(shard=shard, files=[
            write_array(folder, "middle-words", heads.astype("<i4")), write_array(folder, "run-starts", ends(middle)),
            write_array(folder, "pair-starts", ends(following >> 32)), write_array(folder, "runs", runs),
            *_write_counts(folder, "run-counts", times[:len(runs)]), write_array(folder, "pairs", (following & _LOW).astype("<i4")),
            *_write_counts(folder, "pair-counts", count)], of=_count_of_counts(times) + _count_of_counts(count))

    def write_merged(batches):
        """Add up the partial sums of each pair."""
        shard, parts = 0, {_CONTEXT: [np.empty((5, 0), np.int64)], _PAIR: [np.empty((2, 0), np.int64)]}
        for batch in batches:
            for r in batch.to_pylist():
                shard = r["shard"]
                parts[r["kind"]].append(unpack_sorted(r["sums"], len(parts[r["kind"]][0])))
        files = []
        for found in parts.values():
            found = np.concatenate(found, axis=1)
            found = found[:, np.argsort(found[0], kind="stable")]
            start = _starts(found[0])
            keys, sums = found[0, start], np.add.reduceat(found[1:], start, axis=1) if len(start) else found[1:]
            files += [write_array(folder, "merged", v.astype("<i8")) for v in (keys, *sums)]
        if len(parts[_CONTEXT]) + len(parts[_PAIR]) > 2:
            yield row(shard=shard, files=files, of=[0] * 4 + _count_of_counts(sums[0]))
            yield from about_words(keys, sums[0])

    schema = pa.schema([("kind", pa.int32()), ("shard", pa.int32()), ("word", pa.int64()), *((s, pa.int64()) for s in _STATS),
                        ("sums", pa.binary()), ("files", pa.list_(pa.string())), ("of", pa.list_(pa.int64()))])
    columns = ", ".join(["kind int, shard int, word long", *(f"{s} long" for s in _STATS), "sums binary, files array<string>, of array<long>"])
    known = written(texts.mapInArrow(count_runs, "shard int, runs binary").repartitionById(shards, F.col("shard")).mapInArrow(
        write_shard, columns), "run_statistics")
    merged = written(known.where(F.col("kind") >= _CONTEXT).select("kind", "shard", "sums").repartitionById(shards, F.col("shard")).mapInArrow(
        write_merged, columns), "merged_statistics")
    shard_rows, merged_rows = ({r["shard"]: r for r in t.where(F.col("kind") == _FILES).select("shard", "files", "of").collect()}
                               for t in (known, merged))  # a row for each shard
    of = np.sum([r["of"] for r in [*shard_rows.values(), *merged_rows.values()]], axis=0)
    run_discount, discount = discounts(of[:4]), discounts(of[4:])
    shard_files = tuple(tuple(shard_rows[i]["files"]) if i in shard_rows else (empty,) * 11 for i in range(shards))
    merged_files = [tuple(merged_rows[i]["files"]) if i in merged_rows else (empty,) * 7 for i in range(shards)]
    told = written(known.unionByName(merged).where(F.col("kind") == _WORD).groupBy("word").agg(
        *(F.sum(s).alias(s) for s in _STATS)), "word_statistics")
    level = told.agg(F.sum("contexts"), *(F.count_if(F.col("contexts") == i) for i in (1, 2, 3, 4)),
                        F.count_if(F.col("contexts") > 2)).first()
    pairs, lower_discount = level[0], discounts(level[1:5])
    spare = float(lower_discount[1:] @ [level[1], level[2], level[5]]) / pairs
    unknown = spare / (words + 1)

    def write_weights(batches):
        table = _table(batches)
        if table is not None:
            contexts, total, once, twice, more = (table[s].to_numpy() for s in _STATS)
            lower = (discount[1] * once + discount[2] * twice + discount[3] * more) / np.maximum(total, 1)
            own = (contexts - lower_discount[np.minimum(contexts, 3)]) / pairs + unknown
            yield pa.RecordBatch.from_pylist([{"range": table["range"][0].as_py(), "files": [
                write_array(folder, name, v.astype("<f8")) for name, v in (("totals", total), ("lower", lower), ("own", own))]}])

    place = F.lit(-1)
    for base in word_base:
        place = place + (F.col("word") >= base).cast("int")
    weights = written(told.select(place.alias("range"), "word", *_STATS).repartitionById(ranges, F.col("range")).sortWithinPartitions(
        "word").mapInArrow(write_weights, "range long, files array<string>"), "weight_files")
    rest = {r["range"]: tuple(r["files"]) for r in weights.collect()}  # a row for each range
    return Model(tokens, words, unknown, discount, tuple((*f, *rest.get(i, (empty,) * 3)) for i, f in enumerate(word_files)), word_base,
                 shard_files, tuple(f[:5] for f in merged_files), tuple(f[5:] for f in merged_files), plain.hot, order, run_discount)


_SCORES = StructType([StructField("n_tokens", LongType()), StructField("n_known", LongType()),
                      StructField("base_score", DoubleType()), StructField("score", DoubleType())])


def score(text: Column, model: Model) -> Column:
    """A struct of n_tokens, n_known, base_score and score (log10 probabilities) for each text."""
    @F.arrow_udf(_SCORES)
    def scores(texts: pa.Array) -> pa.Array:
        parts = [model.score(part) for part in text_slices(texts, 4 << 20)]
        columns = [np.concatenate(c) for c in zip(*parts)] if parts else [np.empty(0, t) for t in ("i8", "i8", "f8", "f8")]
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], _SCORES.names)

    return scores(text)
