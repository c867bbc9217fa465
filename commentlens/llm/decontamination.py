"""Removal of benchmark passages from training documents.

A window is a run of consecutive words (lower-case ASCII letters and digits, and
all non-ASCII characters) of a benchmark item.  The windows' hashes are sent to
every task as a sorted array; documents are scanned row by row, without a shuffle,
and every hit is verified against the item's words.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from commentlens.llm.words import (
    LETTERS_DIGITS, LOWER, Words, add_columns, window_hashes, window_rows, word_blocks)
from commentlens.session import materialize
from commentlens.sources.tables import read_table

SPAN = StructType([StructField("first_word", LongType()), StructField("end_word", LongType())])
FIELDS = [StructField("n_words", LongType()), StructField("hit_spans", ArrayType(SPAN)),
          StructField("item_ids", ArrayType(StringType()))]


class WindowIndex(NamedTuple):
    """Windows of one length, sorted by hash, with their words and item."""

    size: int
    hashes: np.ndarray
    start: np.ndarray
    words: list[Words]
    block: np.ndarray
    item: np.ndarray


def index_windows(item_ids: list[str | None], texts: list[str | None], window: int) -> list[WindowIndex]:
    """All windows of the items; an item of fewer words than a window is one window."""
    found: dict[int, list[tuple]] = {}
    blocks = list(word_blocks(pa.array(texts, pa.large_string()), LETTERS_DIGITS, LOWER))
    for b, words in enumerate(blocks):
        hashes, lengths = words.hashes(), np.diff(words.first)
        for size in np.unique(np.minimum(lengths, window)):
            if size == 0:
                continue
            start, rows = window_rows(words.first, int(size))
            if size < window:
                whole = lengths[rows] == size
                start, rows = start[whole], rows[whole]
            found.setdefault(int(size), []).append(
                (window_hashes(hashes, int(size))[start], start, np.full(len(start), b), rows + words.row))
    out = []
    for size, parts in found.items():
        hashes, start, block, item = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(hashes, kind="stable")
        out.append(WindowIndex(size, hashes[order], start[order], blocks, block[order], item[order]))
    return out


def _scan(texts: pa.Array, indexes: list[WindowIndex], names: list[str | None]) -> list[pa.Array]:
    n_words, spans, items = [], [], []
    for words in word_blocks(texts, LETTERS_DIGITS, LOWER):
        hashes = words.hashes()
        hits: dict[int, list[tuple[int, int]]] = {}
        seen: dict[int, set] = {}
        for index in indexes:
            start, rows = window_rows(words.first, index.size)
            if not len(start):
                continue
            at = window_hashes(hashes, index.size)[start]
            low = np.searchsorted(index.hashes, at)
            near = np.flatnonzero(index.hashes[np.minimum(low, len(index.hashes) - 1)] == at)
            for i in near:
                own, row, k = words.text(start[i], start[i] + index.size), int(rows[i]), int(low[i])
                while k < len(index.hashes) and index.hashes[k] == at[i]:
                    a = index.start[k]
                    if index.words[index.block[k]].text(a, a + index.size) == own:
                        first = int(start[i] - words.first[row])
                        hits.setdefault(row, []).append((first, first + index.size))
                        seen.setdefault(row, set()).add(names[index.item[k]])
                    k += 1
        n_words.extend(np.diff(words.first).tolist())
        for row in range(words.n_rows):
            spans.append(merge_spans(hits.get(row, [])))
            items.append(sorted(seen.get(row, set()) - {None}))
    pairs = [[{"first_word": a, "end_word": b} for a, b in x] for x in spans]
    kind = pa.struct([("first_word", pa.int64()), ("end_word", pa.int64())])
    return [pa.array(n_words, pa.int64()), pa.array(pairs, pa.list_(kind)), pa.array(items, pa.list_(pa.string()))]


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted spans without overlaps."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(set(spans)):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = 10, text: str = "text",
                        item_id: str = "item_id", item_text: str = "text", keep: list[str] | None = None,
                        block_chars: int = 8_000_000) -> DataFrame:
    """Documents with ``n_words``, ``hit_spans`` (word ranges found in the benchmark)
    and ``item_ids`` (sorted ids, as strings, of the items found).

    Null and empty texts have no words and no hits.  Items without words match
    nothing; an item without an id marks words but isn't listed.  Repeated items
    count once and repeated documents are kept.  New columns take the place of
    columns of the same name.

    The benchmark is read to the driver in blocks of at most about ``block_chars``
    characters, whatever its size; every further block is one more pass.
    """
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text"))
    items = items.filter(F.length("text") > 0).distinct()
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n_blocks = max(1, math.ceil(total / block_chars))
    out = None
    for b in range(n_blocks):
        part = items if n_blocks == 1 else items.filter(F.pmod(F.xxhash64("id", "text"), F.lit(n_blocks)) == b)
        rows = part.collect()
        names = [r["id"] for r in rows]
        indexes = index_windows(names, [r["text"] for r in rows], window)
        last = b == n_blocks - 1
        source, hold = (docs, []) if out is None else (materialize(out, "benchmark-pass"), ["_spans", "_items"])
        columns = None if keep is None and last else [*(keep or docs.columns), *hold, *([] if last else [text])]
        out = add_columns(source, text, FIELDS, lambda t, i=indexes, n=names: _scan(t, i, n), columns)
        if hold:
            out = out.withColumns({
                "hit_spans": _union_spans(F.concat("hit_spans", "_spans")),
                "item_ids": F.array_sort(F.array_union("item_ids", "_items"))}).drop(*hold)
        if not last:
            out = out.withColumnsRenamed({"hit_spans": "_spans", "item_ids": "_items"})
    return out


def _union_spans(spans):
    """Sorted spans of an array column, with overlapping ones joined."""
    return F.aggregate(F.array_sort(spans), F.array().cast(ArrayType(SPAN)), lambda done, x: F.when(
        (F.size(done) > 0) & (F.element_at(done, -1)["end_word"] >= x["first_word"]),
        F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
            F.element_at(done, -1)["first_word"].alias("first_word"),
            F.greatest(F.element_at(done, -1)["end_word"], x["end_word"]).alias("end_word"))))
    ).otherwise(F.concat(done, F.array(x))))


def n_hit_words():
    """Words of a document that lie in its hit spans."""
    return F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s["end_word"] - s["first_word"])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10, **names) -> DataFrame:
    """Documents in which no benchmark window occurs, with their own columns only."""
    marked = docs.withColumn("_doc", F.struct(*(F.col(f"`{c}`") for c in docs.columns)))
    found = find_benchmark_text(marked.select("_doc", F.col(f"`{names.pop('text', 'text')}`").alias("text")),
                                benchmark, window, keep=["_doc"], **names)
    return found.filter(F.size("hit_spans") == 0).select("_doc.*")


def cut_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = 10, text: str = "text") -> DataFrame:
    """Documents with the hit words removed; a text that loses words is its other
    words joined by single spaces, any other text stays as it is."""
    found = find_benchmark_text(docs, benchmark, window, text)
    words = F.regexp_extract_all(F.col(text), F.lit("[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"), F.lit(0))
    kept = F.filter(words, lambda w, i: ~F.exists(
        "hit_spans", lambda s: (i >= s["first_word"]) & (i < s["end_word"])))
    return found.withColumn(text, F.when(F.size("hit_spans") > 0, F.array_join(kept, " ")).otherwise(F.col(text))) \
        .select(*(f"`{c}`" for c in docs.columns))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how many of its words stand in a benchmark passage of ten
    words or more, and which items they come from."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_benchmark_text(docs, read_table(spark, tables_dir, "benchmark"), keep=["doc_id"])
    return found.select("doc_id", "n_words", n_hit_words().alias("n_hit"),
                        F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.size("hit_spans") > 0).alias("contaminated"))
