"""Words of many texts at once, as numpy arrays.

Tasks that look at every word of a corpus read the text buffers of Arrow batches
directly: words are byte ranges of a buffer with a 64-bit hash each, so no Python
object is made per word.  Texts are handled in blocks of a few megabytes, which
bounds the memory of a task; one text is never cut.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

BLOCK_BYTES = 2 << 20
_HASH_BYTES = 1 << 19

# Bytes that belong to words: all but ASCII white space, or ASCII letters and
# digits and every byte of a non-ASCII character.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
LETTERS_DIGITS = np.zeros(256, bool)
LETTERS_DIGITS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

SAME = np.arange(256, dtype=np.uint8)
LOWER = SAME.copy()
LOWER[0x41:0x5B] += 0x20

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


class Words(NamedTuple):
    """Words of the rows [row, row + n_rows) of a batch; ``first[i]`` is the number of
    row i's first word and ``first[-1]`` the count of all words."""

    row: int
    n_rows: int
    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        return _word_hashes(self.data, self.start, self.end)

    def text(self, a: int, b: int) -> bytes:
        """Words a to b (exclusive), joined by one space."""
        return b" ".join(self.data[s:e].tobytes() for s, e in zip(self.start[a:b], self.end[a:b]))

    def joined(self, used: np.ndarray | slice = slice(None)) -> tuple[bytes, np.ndarray]:
        """The words (or the chosen ones), each followed by one space, and the place of each;
        the last place is the end."""
        start, end = self.start[used], self.end[used]
        place = np.concatenate([[0], np.cumsum(end - start + 1)])
        out = np.full(place[-1], 0x20, np.uint8)
        inside = np.ones(len(out), bool)
        inside[place[1:] - 1] = False
        out[inside] = self.data[np.arange(place[-1] - len(start)) + np.repeat(
            start - place[:-1] + np.arange(len(start)), end - start)]
        return out.tobytes(), place


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets of each text, and the bytes; a null text is an empty range."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    wide = pa.types.is_large_string(texts.type)
    if texts.null_count:
        texts = texts.fill_null("")
    if len(texts) == 0:
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    return offsets, np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)


def word_blocks(texts: pa.Array, is_word: np.ndarray = NOT_SPACE,
                fold: np.ndarray = SAME) -> Iterator[Words]:
    """The words of a column, block by block; ``fold`` maps each byte, e.g. to lower case."""
    offsets, data = text_buffers(texts)
    row, n = 0, len(offsets) - 1
    while row < n:
        stop = int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1
        stop = min(n, max(stop, row + 1))
        yield split_words(fold[data[offsets[row]:offsets[stop]]], offsets[row:stop + 1] - offsets[row], is_word, row)
        row = stop


def split_words(data: np.ndarray, bounds: np.ndarray, is_word: np.ndarray = NOT_SPACE, row: int = 0) -> Words:
    """The words of the rows that lie between the ``bounds`` of the bytes."""
    inside = is_word[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cuts = bounds[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    starts[cuts] |= inside[cuts]
    ends[cuts - 1] |= inside[cuts - 1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return Words(row, len(bounds) - 1, data, start, end, np.searchsorted(start, bounds))


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(size, _BASE, np.uint64)
    down = np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, so that any of them can be used alone."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _word_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each byte range, from running sums of byte values times powers."""
    out, i = np.empty(len(start), np.uint64), 0
    while i < len(start):
        base = start[i]
        j = max(i + 1, int(np.searchsorted(end, base + _HASH_BYTES, "right")))
        part = data[base:end[j - 1]]
        up, down = _powers(max(_HASH_BYTES, 1 << int(len(part)).bit_length()))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[part] * up[:len(part)], out=sums[1:])
        a, b = start[i:j] - base, end[i:j] - base
        out[i:j] = (sums[b] - sums[a]) * down[a]
        i = j
    return mix(out)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` items, by the number of its first item."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for j in range(size):
        out = out * np.uint64(_BASE) + words[j:j + n]
    return mix(out)


def window_rows(first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the windows that lie within one row, and the row of each."""
    counts = np.maximum(np.diff(first) - size + 1, 0)
    rows = np.repeat(np.arange(len(counts)), counts)
    before = np.concatenate([[0], np.cumsum(counts)[:-1]]) if len(counts) else np.zeros(0, np.int64)
    return np.arange(len(rows)) - before[rows] + first[:-1][rows], rows


def _parts(batch: pa.RecordBatch, most_rows: int | None) -> Iterator[pa.RecordBatch]:
    step = most_rows or max(batch.num_rows, 1)
    for start in range(0, max(batch.num_rows, 1), step):
        yield batch.slice(start, step)


def add_columns(df: DataFrame, text: str, fields: list[StructField],
                compute: Callable[..., list[pa.Array]], keep: list[str] | None = None,
                also: tuple[str, ...] = (), most_rows: int | None = None) -> DataFrame:
    """``df`` with columns computed from its texts, batch by batch and row by row.

    ``keep`` names the columns to hand on (all by default), ``also`` further columns that
    the computation takes.  A new column takes the place of one of the same name.
    ``most_rows`` are computed at once (a whole Arrow batch by default).
    """
    new = {f.name.lower() for f in fields}
    kept = [f for f in df.schema if f.name.lower() not in new and (keep is None or f.name in keep)]
    source = df.select(*(f"`{n}`" for n in dict.fromkeys([*(f.name for f in kept), text, *also])))
    names = [f.name for f in kept]

    def run(batches):
        for batch in (part for whole in batches for part in _parts(whole, most_rows)):
            arrays = [batch.column(n) for n in names] + compute(*(batch.column(n) for n in (text, *also)))
            yield pa.RecordBatch.from_arrays(arrays, [*names, *(f.name for f in fields)])

    return source.mapInArrow(run, StructType([*kept, *fields]))
