"""Collocations: phrases of two to four words that occur together more often than apart.

Every task counts the phrases of its texts in weighted acyclic automata: a path of words
leads to a state that weighs as much as the phrase occurs.  An automaton is built from the
phrases in sorted order, so that each one only adds the states after the part that it shares
with the one before, and it is written down in that way.  The automata are cut by ranges of
prefixes; those of one range meet in one task, which adds up the weights.  The parts of a
phrase are then looked up as paths of their own.

Words are numbered by 64-bit hashes of the language and the word.  Two filters of fixed size
keep the automata small and even: a phrase can't be frequent if one of its words is rare, and
phrases that begin with very common words are dealt out by more of their words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from commentlens.llm.words import LOWER, mix, word_blocks
from commentlens.session import materialize
from commentlens.sources.tables import read_table

LONGEST = 4
NO_LANGUAGE = "und"
FILTER_BITS = 1 << 24
AUTOMATON_WORDS = 700_000
RANGE_WORDS = 250_000

# Bytes that end a piece of text, and those that belong to words.
ENDS = np.zeros(256, bool)
ENDS[[*range(0x0A, 0x0E), *b".,;:!?"]] = True
IN_WORDS = ~ENDS
IN_WORDS[[0x20, 0x09]] = False

_STEP = np.uint64(0x9E3779B97F4A7C15)


def _follow(path: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The number of the path that goes on with a word; a path of one word has the word's."""
    return mix(path * _STEP + word)


def _numbered_words(batch: pa.RecordBatch):
    """For each block of texts: its words, their numbers, the language of each, and whether a
    word follows the one before in the same piece."""
    langs = pc.fill_null(batch.column(0), NO_LANGUAGE).dictionary_encode()
    salts = np.array([int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little")
                      for x in langs.dictionary.to_pylist()], np.uint64)
    of_row = langs.indices.to_numpy()
    for words in word_blocks(batch.column(1), IN_WORDS, LOWER):
        lang = np.repeat(of_row[words.row:words.row + words.n_rows], np.diff(words.first))
        ends = np.concatenate([[0], np.cumsum(ENDS[words.data], dtype=np.int32)])
        follows = np.zeros(len(words.start), bool)
        follows[1:] = ends[words.start[1:]] == ends[words.end[:-1]]
        follows[words.first[:-1][np.diff(words.first) > 0]] = False
        yield words, mix(words.hashes() ^ salts[lang]), lang, langs.dictionary, follows


def count_words(texts: DataFrame) -> DataFrame:
    """(lang, word, number, n) of every word of (lang, text); a null word has the language's total."""
    def count(batches):
        for batch in batches:
            for words, numbers, lang, names, _ in _numbered_words(batch):
                found, at, n = np.unique(numbers, return_index=True, return_counts=True)
                total = np.bincount(lang, minlength=len(names))
                spelled = [words.data[a:b].tobytes() for a, b in zip(words.start[at], words.end[at])]
                yield pa.RecordBatch.from_arrays([
                    names.take(pa.array(np.concatenate([lang[at], np.arange(len(names))]))).cast(pa.string()),
                    pa.array(spelled + [None] * len(names), pa.binary()).cast(pa.string()),
                    pa.array(np.concatenate([found.view(np.int64), np.zeros(len(names), np.int64)])),
                    pa.array(np.concatenate([n, total]), pa.int64())], ["lang", "word", "number", "n"])

    counted = texts.mapInArrow(count, "lang string, word string, number long, n long")
    return counted.groupBy("lang", "word").agg(F.min("number").alias("number"), F.sum("n").alias("n"))


def _filter_of(numbers: DataFrame) -> np.ndarray:
    """A table of bits, set for each number by its low bits.  Its size is the same for any input."""
    bit = F.col("number").bitwiseAND(FILTER_BITS - 1)
    rows = numbers.groupBy(F.shiftright(bit, 6).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(number & 63 as int))")).alias("bits")).toArrow()
    out = np.zeros(FILTER_BITS // 64, np.int64)
    out[rows.column("at").to_numpy()] = rows.column("bits").to_numpy()
    return out.view(np.uint64)


def _passes(bits: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    place = numbers & np.uint64(FILTER_BITS - 1)
    return (bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def build_automata(numbers: np.ndarray, follows: np.ndarray, common: np.ndarray,
                   n_ranges: int) -> Iterator[tuple[int, bytes, bytes, bytes]]:
    """(range, shapes, weights, labels) of the phrases of two to four words in a run of words.

    Phrases are in the order of their paths.  A shape has the words shared with the phrase
    before and the phrase's length; the labels are the words after the shared ones.
    """
    n = len(numbers)
    paths, fits = [numbers], np.ones(n, bool)
    place, length, weight = [], [], []
    for size in range(2, LONGEST + 1):
        fits = fits.copy()
        fits[n - size + 1:] = False
        fits[:n - size + 1] &= follows[size - 1:]
        at = np.flatnonzero(fits)
        path = np.zeros(n, np.uint64)
        path[at] = _follow(paths[-1][at], numbers[at + size - 1])
        paths.append(path)
        _, first, count = np.unique(path[at], return_index=True, return_counts=True)
        place.append(at[first])
        length.append(np.full(len(first), size, np.uint8))
        weight.append(count)
    place, length, weight = (np.concatenate(x) for x in (place, length, weight))
    if not len(place):
        return
    # The prefix that decides the range: two words, or up to the first that is not very common.
    depth, going = np.full(len(place), 2, np.uint8), common[place] & common[np.minimum(place + 1, n - 1)]
    for size in range(3, LONGEST + 1):
        going &= length >= size
        depth[going] = size
        going &= common[np.minimum(place + size - 1, n - 1)]
    steps = [np.where(length >= size, paths[size - 1][place], 0) for size in range(2, LONGEST + 1)]
    route = np.choose(depth - 2, steps)
    of = ((route >> np.uint64(32)) * np.uint64(n_ranges) >> np.uint64(32)).astype(np.int64)
    order = np.lexsort((*steps[::-1], of))
    place, length, weight, of = place[order], length[order], weight[order], of[order]
    shared, alike = np.zeros(len(place), np.uint8), np.ones(len(place), bool)
    alike[0] = False
    alike[1:] = of[1:] == of[:-1]
    for size, step in enumerate(steps[:-1], 2):
        step = step[order]
        alike[1:] &= (step[1:] == step[:-1]) & (step[1:] != 0)
        shared[alike] = size
    added = (length - shared).astype(np.int64)
    ends = np.cumsum(added)
    labels = numbers[np.arange(ends[-1]) + np.repeat(place + shared - ends + added, added)]
    shapes, weight = shared * 8 + length, weight.astype(np.uint32)
    cuts = np.append(np.flatnonzero(np.diff(of, prepend=-1)), len(of))
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        yield int(of[a]), shapes[a:b].tobytes(), weight[a:b].tobytes(), labels[ends[a] - added[a]:ends[b - 1]].tobytes()


def union_of(shapes: bytes, weights: bytes, labels: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words (padded with 0), length and total weight of the phrases of automata laid end to end."""
    shapes, labels = np.frombuffer(shapes, np.uint8), np.frombuffer(labels, np.uint64)
    shared, length = shapes >> 3, shapes & 7
    added = (length - shared).astype(np.int64)
    start = np.cumsum(added) - added
    words = np.zeros((len(shapes), LONGEST), np.uint64)
    for k in range(LONGEST):
        # A shared word is that of the last phrase which brought one at this place.
        own = (shared <= k) & (k < length)
        last = np.maximum.accumulate(np.where(own, np.arange(len(shapes)), 0))
        has = k < length
        words[has, k] = labels[(start + k - shared)[last[has]]]
    path = words[:, 0]
    for k in range(1, LONGEST):
        path = np.where(k < length, _follow(path, words[:, k]), path)
    _, at, which = np.unique(path, return_index=True, return_inverse=True)
    total = np.bincount(which, np.frombuffer(weights, np.uint32), len(at)).astype(np.int64)
    return words[at], length[at], total


def _described(words: np.ndarray, length: np.ndarray, total: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Phrases with the paths of their parts: what stands before and after each cut, and all
    shorter phrases inside."""
    for size in range(2, LONGEST + 1):
        w, n = words[length == size], total[length == size]
        if not len(n):
            continue
        parts = {}
        for a in range(size):
            parts[a, a + 1] = w[:, a]
            for b in range(a + 2, size + 1):
                parts[a, b] = _follow(parts[a, b - 1], w[:, b - 1])
        inside = [p for (a, b), p in parts.items() if 2 <= b - a < size]

        def lists(columns: list[np.ndarray]) -> pa.Array:
            flat = np.stack(columns, 1).reshape(-1).view(np.int64) if columns else np.zeros(0, np.int64)
            return pa.ListArray.from_arrays(pa.array(np.arange(len(n) + 1) * len(columns), pa.int32()), flat)

        yield pa.RecordBatch.from_arrays([
            pa.array(parts[0, size].view(np.int64)), pa.array(n), lists(list(w.T[:size])),
            lists([parts[0, k] for k in range(1, size)]), lists([parts[k, size] for k in range(1, size)]),
            lists(inside)], ["path", "a", "words", "before", "after", "inside"])


def count_phrases(texts: DataFrame, words: DataFrame, least: int) -> DataFrame:
    """Every phrase of two to four words that occurs ``least`` times or more, with the paths of its parts."""
    n_words = words.filter("word is null").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    n_ranges = 1 + n_words // RANGE_WORDS
    frequent = _filter_of(words.filter(f"word is not null and n >= {least}"))
    common = _filter_of(words.filter(f"word is not null and n >= {RANGE_WORDS}"))

    def automata(numbers: list[np.ndarray], follows: list[np.ndarray]):
        if numbers:
            numbers = np.concatenate(numbers)
            rows = list(build_automata(numbers, np.concatenate(follows), _passes(common, numbers), n_ranges))
            for i in range(0, len(rows), 1000):
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(
                    zip(*rows[i:i + 1000]), (pa.int64(), pa.binary(), pa.binary(), pa.binary()))],
                    ["range", "shapes", "weights", "labels"])

    def build(batches):
        numbers, follows, size = [], [], 0
        for batch in batches:
            for _, found, _, _, after in _numbered_words(batch):
                known = _passes(frequent, found)
                after[1:] &= known[1:] & known[:-1]
                numbers.append(found)
                follows.append(after)
                size += len(found)
                if size >= AUTOMATON_WORDS:
                    yield from automata(numbers, follows)
                    numbers, follows, size = [], [], 0
        yield from automata(numbers, follows)

    def unite(batches):
        held, of = [], None
        for batch in batches:
            for i in range(batch.num_rows):
                now, *row = (column[i].as_py() for column in batch.columns)
                if now != of and held:
                    yield from summed(held)
                    held = []
                of = now
                held.append(row)
        if held:
            yield from summed(held)

    def summed(rows):
        words, length, total = union_of(*(b"".join(x) for x in zip(*rows)))
        kept = total >= least
        yield from _described(words[kept], length[kept], total[kept])

    sharded = texts.mapInArrow(build, "range long, shapes binary, weights binary, labels binary")
    return sharded.repartition("range").sortWithinPartitions("range").mapInArrow(
        unite, "path long, a long, words array<long>, before array<long>, after array<long>, inside array<long>")


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 30, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n and score.

    A phrase occurs ``a`` times, its two parts ``l`` and ``r`` times, and the language has
    ``n`` words.  The score is 2,000,000 * a / (l + r), rounded down, at the cut where that is
    lowest.  Phrases that mostly occur (from 80% on) within one longer phrase are left out.

    Letters A to Z are lower-cased.  A null text has no words, a null language is ``und``.
    Repeated rows count as often as they occur.  Without frequent phrases the result is empty.
    """
    texts = docs.select(F.col(f"`{lang}`").alias("lang"), F.col(f"`{text}`").alias("text"))
    words = materialize(count_words(texts).filter(f"word is null or n >= {least}"), "words")
    phrases = materialize(count_phrases(texts, words, least), "phrases")
    totals = words.filter("word is null").select("lang", F.col("n").alias("n"))
    words = words.filter("word is not null")
    weights = words.select(F.col("number").alias("path"), F.col("n").alias("weight")).union(phrases.select("path", "a"))

    longer = phrases.select(F.explode("inside").alias("path"), "a").groupBy("path").agg(F.max("a").alias("longer"))
    open_ones = phrases.join(longer, "path", "left").filter("longer is null or 100 * longer < 80 * a")
    cuts = open_ones.select("path", "a", "words", F.posexplode(F.arrays_zip("before", "after")).alias("k", "cut"))
    cuts = cuts.select("path", "a", "words", "k", "cut.before", "cut.after")
    for part, name in (("before", "l"), ("after", "r")):
        cuts = cuts.join(weights.select(F.col("path").alias(part), F.col("weight").alias(name)), part)
    score = F.expr("(2000000 * cast(a as decimal(20,0))) div (cast(l as decimal(20,0)) + r)")
    best = cuts.groupBy("path").agg(
        F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"), F.first("a").alias("a"),
        F.first("words").alias("words")).select("path", "a", "words", "cut.l", "cut.r", "cut.score")

    of_word = words.select(F.col("number").alias("first_word"), "lang")
    best = best.withColumn("first_word", F.col("words")[0]).join(of_word, "first_word").drop("first_word")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    # Phrases are spelled out only where they can still be among the first.
    near = materialize(best.withColumn("place", F.rank().over(order)).filter(F.col("place") <= top).drop("place"), "best")
    spelled = near.select("path", F.posexplode("words").alias("k", "number")).join(words.select("number", "word"), "number")
    spelled = spelled.groupBy("path").agg(F.array_sort(F.collect_list(F.struct("k", "word"))).alias("w")).select(
        "path", F.array_join("w.word", " ").alias("phrase"))
    ranked = near.join(spelled, "path").withColumn(
        "rank", F.row_number().over(order.orderBy(F.desc("score"), F.desc("a"), "phrase")).cast("long"))
    return ranked.filter(F.col("rank") <= top).join(totals, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 2,000 collocations of each language of the documents."""
    return collocations(read_table(spark, tables_dir, "documents"))
