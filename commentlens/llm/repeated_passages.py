"""Removal of passages that occur earlier in a collection, word for word.

Every window of 20 consecutive words is compared with all others, by way of super-k-mers:
consecutive windows whose smallest three-word hash (the minimiser) is the same travel to
the minimiser's bucket as one packed string.  Equal windows have equal minimisers and
meet there, where sorting finds the first of each.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField

from commentlens.llm.words import Words, add_columns, mix, split_words, window_hashes, window_rows, word_blocks
from commentlens.sources.tables import read_table

WINDOW = 20
GRAM = 3
FLUSH_BYTES = 16 << 20
BASE = 0xD1342543DE82EF95

# A place in the collection: document, hash of its text (two rows may share an id), word.
PLACE = np.dtype([("id", np.int64), ("text", np.int32), ("word", np.int32), ("end", np.int32)])
FIELDS = [StructField("n_words", LongType()), StructField("n_removed", LongType()), StructField("kept_text", StringType())]


def minimisers(words: np.ndarray, size: int = WINDOW, gram: int = GRAM) -> np.ndarray:
    """The smallest hash of a gram in every window, by the window's first word."""
    least, span, width = window_hashes(words, gram), 1, size - gram + 1
    while 2 * span <= width:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    rest = width - span
    return np.minimum(least[:len(least) - rest], least[rest:]) if rest else least


def super_kmers(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one minimiser: first window, last window, row, minimiser."""
    start, rows = window_rows(words.first, WINDOW)
    if not len(start):
        return start, start, rows, np.zeros(0, np.uint64)
    least = minimisers(hashes)[start]
    new = np.flatnonzero(np.concatenate([[True], (least[1:] != least[:-1]) | (rows[1:] != rows[:-1])]))
    last = np.append(new[1:], len(start)) - 1
    return start[new], start[last], rows[new], least[new]


def sequence_keys(hashes: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit hashes of every range of words."""
    steps = np.full(len(hashes) + 1, BASE, np.uint64), np.full(len(hashes) + 1, pow(BASE, -1, 1 << 64), np.uint64)
    steps[0][0] = steps[1][0] = 1
    up, down = (np.multiply.accumulate(s) for s in steps)

    def keys(h: np.ndarray) -> np.ndarray:
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(h * up[:-1])])
        return mix((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))
    return keys(hashes), keys(mix(hashes + np.uint64(1)))


def document_numbers(places: np.ndarray) -> np.ndarray:
    """Numbers of the documents in their order, shifted to leave room for a word's number."""
    order = np.lexsort((places["text"], places["id"]))
    p, number = places[order], np.zeros(len(places), np.int64)
    number[order[1:]] = np.cumsum((p["id"][1:] != p["id"][:-1]) | (p["text"][1:] != p["text"][:-1]))
    return number << 32


def starts_earlier(keys: tuple[np.ndarray, ...], place: np.ndarray) -> np.ndarray:
    """Whether the sequence of each entry also stands at an earlier place."""
    if not len(place):
        return np.zeros(0, bool)
    order = np.lexsort((place, *keys))
    new = np.ones(len(order), bool)
    new[1:] = np.any([k[order][1:] != k[order][:-1] for k in keys], axis=0)
    first, earlier = np.flatnonzero(new), np.zeros(len(order), bool)
    earlier[order] = place[order] != place[order][first][np.cumsum(new) - 1]
    return earlier


def _pack(batches, n_buckets: int):
    """Super-k-mers of the documents by bucket.  If a block of documents holds one several
    times, only the first travels; of the others only the places do, with a negative end."""
    codec = pa.Codec("zstd", 3)
    held, size = [], 0

    def flush() -> pa.RecordBatch:
        bucket, places = (np.concatenate([h[i] for h in held]) for i in (0, 1))
        texts = [t for h in held for t in h[2]]
        order = np.argsort(bucket, kind="stable")
        cuts = np.append(np.flatnonzero(np.diff(bucket[order], prepend=-1)), len(order))
        rows = []
        for a, b in zip(cuts[:-1], cuts[1:]):
            found, text = places[order[a:b]], b"".join([texts[i] for i in order[a:b]])
            columns = b"".join(np.ascontiguousarray(found[n]).tobytes() for n in PLACE.names)
            rows.append((int(bucket[order[a]]), int(b - a), codec.compress(columns, asbytes=True),
                         len(text), codec.compress(text, asbytes=True)))
        kinds = (pa.int32(), pa.int32(), pa.binary(), pa.int32(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)],
                                          ["bucket", "n_places", "places", "n_bytes", "texts"])

    for batch in batches:
        ids, keys = (batch.column(i).to_numpy() for i in (0, 1))
        for words in word_blocks(batch.column(2)):
            hashes = words.hashes()
            start, last, rows, least = super_kmers(words, hashes)
            if not len(start):
                continue
            places = np.zeros(len(start), PLACE)
            places["id"], places["text"] = ids[words.row + rows], keys[words.row + rows]
            places["word"], places["end"] = start - words.first[rows], last + WINDOW - words.first[rows]
            place = document_numbers(places) + places["word"]
            known = starts_earlier(sequence_keys(hashes, start, last + WINDOW), place)
            places["end"][known] *= -1
            bucket = np.where(known, mix(place.view(np.uint64)), mix(least)) % np.uint64(n_buckets)
            text, at = words.joined()
            _, used = np.unique(place, return_index=True)
            spans = zip(known[used].tolist(), at[start[used]].tolist(), at[last[used] + WINDOW].tolist())
            held.append((bucket[used].astype(np.int64), places[used],
                         [b"" if k else text[a:b - 1] + b"\n" for k, a, b in spans]))
            size += len(text)
            if size > FLUSH_BYTES:
                yield flush()
                held, size = [], 0
    if held:
        yield flush()


def _repeats(batches):
    """Word ranges covered by windows that start earlier, from all super-k-mers of a bucket."""
    codec, buckets = pa.Codec("zstd"), defaultdict(list)
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            buckets[row[0]].append(row[1:])
    while buckets:
        _, packed = buckets.popitem()
        places = []
        for n, columns, _, _ in packed:
            columns, part, at = codec.decompress(columns, n * PLACE.itemsize, asbytes=True), np.zeros(n, PLACE), 0
            for name in PLACE.names:
                part[name] = np.frombuffer(columns, PLACE[name], n, at)
                at += n * PLACE[name].itemsize
            places.append(part)
        places = np.concatenate(places)
        text = b"".join(codec.decompress(t, size, asbytes=True) for _, _, size, t in packed if size)
        known = places[places["end"] < 0]
        known["end"] *= -1
        found = np.concatenate([known, repeated_ranges(places[places["end"] > 0], np.frombuffer(text, np.uint8))])
        for a in range(0, len(found), 100_000):
            part = found[a:a + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(part[n])) for n in PLACE.names],
                                             ["id", "text_key", "first_word", "end_word"])


def repeated_ranges(places: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Ranges of words, one line of the text for each place, whose windows all start earlier."""
    words = split_words(text, np.concatenate([[0], np.flatnonzero(text == 0x0A) + 1]))
    start, rows = window_rows(words.first, WINDOW)
    place = (document_numbers(places) + places["word"])[rows] + start - words.first[rows]
    earlier = starts_earlier(sequence_keys(words.hashes(), start, start + WINDOW), place)
    edge = np.diff(np.concatenate([[False], earlier, [False]]).astype(np.int8))
    edge[1:-1][(rows[1:] != rows[:-1]) & earlier[1:] & earlier[:-1]] = 2
    begin, end = np.flatnonzero(edge > 0), np.flatnonzero((edge == -1) | (edge == 2)) - 1
    found = places[rows[begin]]
    offset = words.first[rows[begin]]
    found["end"] = found["word"] + start[end] - offset + WINDOW
    found["word"] += (start[begin] - offset).astype(np.int32)
    return found


def _cut(texts: pa.Array, ranges: pa.Array) -> list[pa.Array]:
    """Words of each text, those in its ranges, and the others joined by one space."""
    counts = np.diff(ranges.offsets.to_numpy()) * np.asarray(ranges.is_valid())
    flat = ranges.flatten()
    begin, end = (flat.field(i).to_numpy() for i in (0, 1))
    at = np.concatenate([[0], np.cumsum(counts)])
    n_words, n_removed, kept = [], [], []
    for words in word_blocks(texts):
        a, b = at[words.row], at[words.row + words.n_rows]
        offset = words.first[np.repeat(np.arange(words.n_rows), counts[words.row:words.row + words.n_rows])]
        depth = np.zeros(len(words.start) + 1, np.int64)
        np.add.at(depth, begin[a:b] + offset, 1)
        np.add.at(depth, end[a:b] + offset, -1)
        keep = np.cumsum(depth)[:-1] == 0
        text, place = words.joined(keep)
        bounds = np.concatenate([[0], np.cumsum(keep)])[words.first]
        kept += [text[x:max(x, y - 1)] for x, y in zip(place[bounds[:-1]].tolist(), place[bounds[1:]].tolist())]
        n_words.append(np.diff(words.first))
        n_removed.append(np.diff(words.first) - np.diff(bounds))
    counts = [pa.array(np.concatenate(n or [np.zeros(0, np.int64)]), pa.int64()) for n in (n_words, n_removed)]
    return [*counts, pa.array(kept, pa.binary()).cast(pa.string())]


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                             keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed`` and ``kept_text``.

    A word goes if any window of 20 words over it also starts at an earlier place: in a
    document of smaller id, or further up in the same one.  ``kept_text`` has the other
    words, joined by one space.  Null and blank texts have no words; texts of fewer than 20
    stay whole.  Documents without an id come last; among those of one id a hash of the text
    decides.  Rows with the same id and text are one document and all get its result.
    """
    n_buckets = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    own = [c for c in keep or docs.columns if c.lower() not in {f.name for f in FIELDS}]
    rows = docs.select(F.struct(F.lit(None).alias("_"), *(F.col(f"`{c}`") for c in own if c != text)).alias("doc"),
                       F.coalesce(F.col(f"`{doc_id}`").cast("long"), F.lit((1 << 63) - 1)).alias("id"),
                       F.hash(F.col(f"`{text}`")).alias("text_key"), F.col(f"`{text}`").alias("text"))
    packed = rows.select("id", "text_key", "text").mapInArrow(
        lambda batches: _pack(batches, n_buckets), "bucket int, n_places int, places binary, n_bytes int, texts binary")
    found = packed.repartition("bucket").mapInArrow(_repeats, "id long, text_key int, first_word int, end_word int")
    found = found.groupBy("id", "text_key").agg(F.collect_list(F.struct("first_word", "end_word")).alias("ranges"))
    cut = add_columns(rows.join(found, ["id", "text_key"], "left"), "text", FIELDS, _cut,
                      ["doc", "text"] if text in own else ["doc"], ("ranges",))
    return cut.select(*(F.col("text" if c == text else f"doc.`{c}`").alias(c) for c in own), *(f.name for f in FIELDS))


def passage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how many words repeat an earlier passage, and a digest of the rest."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs, keep=["doc_id"]).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
