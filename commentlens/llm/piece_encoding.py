"""Subword pieces of texts for vocabularies that were built by merging pairs.

A text is encoded as its characters, of which the neighbouring pair with the best score is
joined again and again.  The pairs wait in an agenda (a heap by score, then by place); a pair
whose sides have changed meanwhile is skipped.  Characters without a piece become bytes.

Two neighbouring characters that no piece has side by side are never joined.  A text is cut
there, mostly around words and marks, and each distinct part is encoded once in a task.  What
the agenda gives for a new part is compared with the sentencepiece library's own result, one
call for each block.
"""

from __future__ import annotations

import os
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField

from commentlens.llm.words import NOT_SPACE, Words, add_columns, mix, text_buffers, word_blocks
from commentlens.sources.tables import read_table

SPACE = "▁"  # stands for a space in pieces
APART = "\n"
MAX_KNOWN = 300_000
ROWS_AT_ONCE = 500
TOGETHER = 32  # characters of the longest words that are encoded many at once
NEVER = np.iinfo(np.int32).max
IDS, DECODED = StructField("ids", ArrayType(IntegerType())), StructField("decoded", StringType())


def _gather(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places of all items of the runs that begin at ``starts``, one run after the other."""
    before = np.cumsum(sizes) - sizes
    return np.arange(int(sizes.sum())) + np.repeat(starts - before, sizes)


class PieceVocabulary:
    """Pieces with their scores, read from a model file's content."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        numbers = range(self.library.vocab_size())
        pieces = [self.library.id_to_piece(i) for i in numbers]
        special = [self.library.is_control(i) or self.library.is_unknown(i) for i in numbers]
        self.bytes = {int(pieces[i][1:-1], 16): i for i in numbers if self.library.is_byte(i)}
        self.pieces = {pieces[i]: i for i in numbers if not special[i] and not self.library.is_byte(i)}
        scores = {p: self.library.get_score(i) for p, i in self.pieces.items()}
        place = {score: i for i, score in enumerate(sorted(set(scores.values()), reverse=True))}
        self.order = {p: (place[score] << 40) + len(p) for p, score in scores.items()}
        self.n_ids = len(pieces)
        pairs = sorted((self.pieces[p[:k]] << 32 | self.pieces[p[k:]], i, self.order[p] >> 40) for p, i in self.pieces.items()
                       for k in range(1, len(p)) if p[:k] in self.pieces and p[k:] in self.pieces)
        self.pairs, self.pair_piece, self.pair_score = np.array([*pairs, (1 << 62, 0, 0)]).T.copy()
        surface = [p.replace(SPACE, " ").encode() for p in pieces]
        # Whether a piece has the second byte right after the first; characters are never cut.
        self.side_by_side = np.zeros((256, 256), bool)
        self.side_by_side[:, 0x80:0xC0] = True
        for i in self.pieces.values():
            self.side_by_side[list(surface[i][:-1]), list(surface[i][1:])] = True
        if len(self.bytes) < 256 or self.side_by_side[:, ord(APART)].any() or self.side_by_side[ord(APART)][:0x80].any():
            raise ValueError("the vocabulary needs a piece for each byte, and none with a line break")
        for value, i in self.bytes.items():
            surface[i] = bytes([value])
        for i in numbers:
            if special[i]:
                surface[i] = " ⁇ ".encode() if i == self.library.unk_id() else b""
        self.surface = np.frombuffer(b"".join(surface), np.uint8)
        self.surface_size = np.array([len(s) for s in surface])
        self.surface_start = np.cumsum(self.surface_size) - self.surface_size
        self.leads = np.array([p.startswith(SPACE) for p in pieces])
        self.forget()

    def forget(self) -> None:
        self.known: dict[int, int] = {}
        self.ids, self.size, self.start = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def merge(self, word: str) -> list[int]:
        """Ids of one word, whose spaces are already written as in pieces."""
        parts, order, end = list(word), self.order, len(word)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        # An entry is one number: the place of the score, then that of the pair, then the joined length.
        agenda = [order[p] + (i << 8) for i, p in enumerate(map(add, parts, parts[1:])) if p in order]
        heapify(agenda)
        while agenda:
            entry = heappop(agenda)
            i = entry >> 8 & 0xFFFFFFFF
            j, left = after[i], parts[i]
            if j == end or not left or len(left) + len(parts[j]) != entry & 0xFF:
                continue
            parts[i] = left = left + parts[j]
            parts[j] = ""
            after[i] = k = after[j]
            if k < end:
                before[k] = i
                p = left + parts[k]
                if p in order:
                    heappush(agenda, order[p] + (i << 8))
            h = before[i]
            if h >= 0:
                p = parts[h] + left
                if p in order:
                    heappush(agenda, order[p] + (h << 8))
        out, pieces = [], self.pieces
        for part in parts:
            if part in pieces:
                out.append(pieces[part])
            elif part:
                out.extend([self.bytes[b] for b in part.encode()])
        return out

    def merge_together(self, symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same for many short words at once, one to a row of ``symbols``: in each turn every
        word joins its first pair of the best score.  Returns the rows and the length of each."""
        rows, columns = np.arange(len(symbols)), np.arange(symbols.shape[1])
        inside = columns[1:] < sizes[:, None]
        joined, score = self.look_up(symbols[:, :-1], symbols[:, 1:], inside)
        out, left = symbols.copy(), sizes.copy()
        while len(rows):
            at = score.argmin(axis=1)
            open_rows = np.flatnonzero(score[np.arange(len(rows)), at] < NEVER)
            out[rows], left[rows] = symbols, sizes
            rows, at, sizes = rows[open_rows], at[open_rows], sizes[open_rows] - 1
            own = np.arange(len(rows))
            new = joined[open_rows, at]
            # The columns after the pair move up by one.
            move = np.minimum(columns + (columns > at[:, None]), columns[-1])
            symbols = np.take_along_axis(symbols[open_rows], move, 1)
            symbols[own, at] = new
            move = np.minimum(move[:, :-1], columns[-1] - 1)
            joined, score = (np.take_along_axis(x[open_rows], move, 1) for x in (joined, score))
            for first in (at - 1, at):
                fits = (first >= 0) & (first + 1 < sizes)
                a, b = np.maximum(first, 0), np.minimum(first + 1, columns[-1])
                j, o = self.look_up(symbols[own, a], symbols[own, b], fits)
                at_edge = first == columns[-1]
                keep = (first >= 0) & ~at_edge
                joined[own[keep], first[keep]], score[own[keep], first[keep]] = j[keep], o[keep]
            score[columns[1:] >= sizes[:, None]] = NEVER
        return out, left

    def look_up(self, a: np.ndarray, b: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The piece that each pair of symbols gives, and the place of its score."""
        pair = a[wanted].astype(np.int64) << 32 | b[wanted]
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        joined, score = np.zeros(a.shape, np.int32), np.full(a.shape, NEVER, np.int32)
        joined[wanted] = self.pair_piece[at]
        score[wanted] = np.where(self.pairs[at] == pair, self.pair_score[at], NEVER)
        return joined, score

    def merge_all(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of many words, one after the other, and how many each has."""
        lengths = np.array([len(w) for w in words])
        points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        start = np.cumsum(lengths) - lengths
        chars, place = np.unique(points, return_inverse=True)
        # A character without a piece keeps its code point, beyond all ids.
        symbols = np.array([self.pieces.get(chr(c), self.n_ids + c) for c in chars.tolist()], np.int32)[place]
        found: list = [None] * len(words)
        for low, high in ((0, 8), (8, 16), (16, TOGETHER)):
            chosen = np.flatnonzero((lengths > low) & (lengths <= high))
            if not len(chosen):
                continue
            inside = np.arange(high) < lengths[chosen][:, None]
            table = np.zeros(inside.shape, np.int32)
            table[inside] = symbols[_gather(start[chosen], lengths[chosen])]
            table, sizes = self.merge_together(table, lengths[chosen])
            for i, row, size in zip(chosen.tolist(), table, sizes.tolist()):
                found[i] = row[:size]
        for i in np.flatnonzero(lengths > TOGETHER).tolist():
            found[i] = np.array(self.merge(words[i]), np.int32)
        sizes = np.array([len(x) for x in found])
        ids = np.concatenate(found)
        if (ids >= self.n_ids).any():
            spelled = [[i] if i < self.n_ids else [self.bytes[b] for b in chr(i - self.n_ids).encode()] for i in ids.tolist()]
            sizes = np.add.reduceat([len(x) for x in spelled], np.cumsum(sizes) - sizes)
            ids = np.fromiter(chain.from_iterable(spelled), np.int32)
        return ids, sizes

    def learn(self, keys: list[int], words: list[str]) -> None:
        """Encode new words and hold the results against the library's."""
        ids, sizes = self.merge_all(words)
        # The library puts a space before each text, which the line break keeps apart from the word.
        theirs = [x[2:] for x in self.library.encode([APART + w for w in words], num_threads=1)]
        if list(map(len, theirs)) != sizes.tolist() or list(chain.from_iterable(theirs)) != ids.tolist():
            raise ValueError("the library encodes some words in another way")
        self.known.update(zip(keys, range(len(self.size), len(self.size) + len(keys))))
        self.start = np.append(self.start, len(self.ids) + np.cumsum(sizes) - sizes)
        self.size, self.ids = np.append(self.size, sizes), np.append(self.ids, ids)

    def encode_block(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the rows between the ``bounds`` of the bytes, and how many each row has."""
        begins = np.ones(len(data), bool)
        begins[1:] = ~self.side_by_side[data[:-1], data[1:]]
        heads = bounds[:-1][np.diff(bounds) > 0]
        begins[heads] = True
        start = np.flatnonzero(begins)
        end = np.append(start[1:], len(data))[:len(start)]
        first = np.searchsorted(start, bounds)
        is_head = np.zeros(len(start), np.uint64)
        is_head[np.searchsorted(start, heads)] = 1
        # The first word of a text gets a space before it, so it is told from the same word elsewhere.
        keys = mix(Words(0, len(bounds) - 1, data, start, end, first).hashes() + is_head)
        keys, at, place = np.unique(keys, return_index=True, return_inverse=True)
        if len(self.known) > MAX_KNOWN:
            self.forget()
        keys = keys.tolist()
        new = [i for i, key in enumerate(keys) if key not in self.known]
        if new:
            self.learn([keys[i] for i in new], [
                (SPACE if is_head[at[i]] else "") + data[start[at[i]]:end[at[i]]].tobytes().decode().replace(" ", SPACE)
                for i in new])
        entry = np.array([self.known[key] for key in keys], np.int64)[place]
        sizes = self.size[entry]
        ids = self.ids[_gather(self.start[entry], sizes)]
        total = np.concatenate([[0], np.cumsum(sizes)])
        return ids, np.diff(total[first])

    def encode(self, texts: pa.Array) -> pa.Array:
        """Lists of ids, without marks for begin and end; a null text is an empty one."""
        texts = pc.replace_substring(texts, SPACE, " ")
        offsets, _ = text_buffers(texts)
        ids, counts = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
        for words in word_blocks(texts, NOT_SPACE):
            bounds = offsets[words.row:words.row + words.n_rows + 1]
            found, n = self.encode_block(words.data, bounds - bounds[0])
            ids.append(found)
            counts.append(n)
        return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(counts)), pa.int32()), np.concatenate(ids))

    def decode(self, ids: pa.Array) -> pa.Array:
        """Texts of lists of ids; a null list is an empty one."""
        sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        flat = ids.flatten().to_numpy(zero_copy_only=False)
        first = (np.cumsum(sizes) - sizes)[sizes > 0]
        start, size = self.surface_start[flat], self.surface_size[flat]
        led = first[self.leads[flat[first]]]  # the space that encoding put before the text
        start[led] += 1
        size[led] -= 1
        data = self.surface[_gather(start, size)]
        ends = np.concatenate([[0], np.cumsum(size)])[np.concatenate([[0], np.cumsum(sizes)])]
        texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(sizes), [
            None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data)])
        try:
            return texts.cast(pa.large_string()).cast(pa.string())
        except pa.ArrowInvalid:  # lists of ids that no text has may hold broken characters
            return pa.array([self.library.decode(x or []) for x in ids.to_pylist()], pa.string())


@lru_cache(maxsize=2)
def vocabulary(model: bytes) -> PieceVocabulary:
    return PieceVocabulary(model)


def encode_texts(docs: DataFrame, model: bytes, text: str = "text", keep: list[str] | None = None,
                 with_decoded: bool = False) -> DataFrame:
    """``docs`` with ``ids``, the pieces of each whole text, and (if asked for) ``decoded``, their text.

    ``model`` is the content of a model file whose vocabulary was built by merging pairs and
    whose texts are not normalised.  Null and empty texts have no ids; columns named like
    the new ones are replaced.  Repeated rows each keep their own.
    """
    def encode(texts: pa.Array) -> list[pa.Array]:
        ids = vocabulary(model).encode(texts)
        return [ids, vocabulary(model).decode(ids)] if with_decoded else [ids]

    return add_columns(docs, text, [IDS, DECODED] if with_decoded else [IDS], encode, keep, most_rows=ROWS_AT_ONCE)


def decode_ids(docs: DataFrame, model: bytes, ids: str = "ids", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``decoded``, the text of each list of ids; null and empty lists give an empty text."""
    return add_columns(docs, ids, [DECODED], lambda lists: [vocabulary(model).decode(lists)], keep,
                       most_rows=ROWS_AT_ONCE)


def document_pieces(spark: SparkSession, tables_dir: str, model_file: str = "piece_bpe_32k.model") -> DataFrame:
    """Number of pieces of every document, with digests of its ids and of the text they decode to.

    ``model_file`` is a path, or a file's name in the folder that TOKENIZER_DIR names.
    """
    with open(os.path.join(os.environ.get("TOKENIZER_DIR", ""), model_file), "rb") as file:
        model = file.read()
    docs = encode_texts(read_table(spark, tables_dir, "documents"), model, keep=["doc_id"], with_decoded=True)
    return docs.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
