"""Token counts that follow edits without encoding whole texts again.

A text is cut into segments of whole pre-tokens, and a segment tree holds the characters
and tokens below each node.  An edit encodes the segments that it touches, with the
characters next to it, and updates the sums above them.

A cut lies where white space follows another character.  No pre-token reaches over such
a place, whatever stands further away, so that segments can be encoded one by one.
"""

from __future__ import annotations

import base64
import re
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField

from commentlens.llm.words import add_columns

SEGMENT_CHARS = 400
CUT = re.compile(r"\S(?=[ \t\n\r])")
# Split pattern of the byte-level vocabularies.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

TREE = [StructField("char_sums", ArrayType(IntegerType())), StructField("token_sums", ArrayType(IntegerType()))]
COUNT = StructField("n_tokens", LongType())


@lru_cache(maxsize=2)
def _encoding(vocabulary: bytes, pattern: str) -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
    return tiktoken.Encoding("vocabulary", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def segments(text: str) -> list[str]:
    """The text in segments of about 400 characters, longer where no cut is possible."""
    out, at = [], 0
    while at < len(text):
        cut = CUT.search(text, at + SEGMENT_CHARS - 1)
        end = cut.end() if cut else len(text)
        out.append(text[at:end])
        at = end
    return out


class SumTree:
    """Sums over a row of segments.  Node 1 is the root, 2n and 2n + 1 lie below node n, and
    the last half are the segments."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens = chars, tokens
        self.half = len(chars) // 2

    @classmethod
    def build(cls, text: str, encoding: tiktoken.Encoding) -> SumTree:
        parts = segments(text)
        half = 1 << max(0, len(parts) - 1).bit_length()
        tree = cls([0] * (2 * half), [0] * (2 * half))
        tree.write(0, half - 1, parts, encoding)
        return tree

    def find(self, place: int) -> tuple[int, int]:
        """The segment that holds a character, and where it starts."""
        node, start = 1, 0
        while node < self.half:
            node *= 2
            if place >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node - self.half, start

    def write(self, first: int, last: int, parts: list[str], encoding: tiktoken.Encoding) -> None:
        """Encode the parts into the segments first to last, and update the sums above."""
        slots = last - first + 1
        for i in range(slots):
            part = "".join(parts[i * len(parts) // slots:(i + 1) * len(parts) // slots]) if len(parts) > slots else (
                parts[i] if i < len(parts) else "")
            self.chars[self.half + first + i] = len(part)
            self.tokens[self.half + first + i] = len(encoding.encode_ordinary(part))
        a, b = (self.half + first) // 2, (self.half + last) // 2
        while a:
            for sums in (self.chars, self.tokens):
                for node in range(a, b + 1):
                    sums[node] = sums[2 * node] + sums[2 * node + 1]
            a, b = a // 2, b // 2

    def edit(self, text: str, edits: list[tuple[int, int, str]], encoding: tiktoken.Encoding) -> tuple[str, int]:
        """Apply edits (start, end, new text), which refer to ``text``; the new text and the number
        of characters encoded for it."""
        regions: list[list] = []    # first and last segment, start and end in the text, edits
        done = 0
        for start, end, new in sorted(edits):
            start = min(max(start, done), len(text))
            end = done = min(max(end, start), len(text))
            # A cut beside the edit depends on the characters on both its sides.
            first, a = self.find(max(start - 1, 0))
            last, b = self.find(min(end, max(len(text) - 1, 0)))
            b += self.chars[self.half + last]
            if regions and first <= regions[-1][1]:
                regions[-1][1], regions[-1][3] = max(last, regions[-1][1]), max(b, regions[-1][3])
                regions[-1][4].append((start, end, new))
            else:
                regions.append([first, last, a, b, [(start, end, new)]])
        out, at, encoded = [], 0, 0
        for first, last, a, b, changes in regions:
            pieces, place = [], a
            for start, end, new in changes:
                pieces += [text[place:start], new]
                place = end
            region = "".join([*pieces, text[place:b]])
            self.write(first, last, segments(region), encoding)
            encoded += len(region)
            out += [text[at:a], region]
            at = b
        return "".join([*out, text[at:]]), encoded


def count_tokens(docs: DataFrame, vocabulary: bytes, text: str = "text", pattern: str = PRE_TOKENS,
                 keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``n_tokens`` and the segment tree (``char_sums``, ``token_sums``).

    ``vocabulary`` is the content of a rank file, one base64 token and its rank a line.  Null and
    empty texts have no tokens."""
    def count(texts: pa.Array) -> list[pa.Array]:
        encoding = _encoding(vocabulary, pattern)
        trees = [SumTree.build(t or "", encoding) for t in texts.to_pylist()]
        return [pa.array([t.tokens[1] for t in trees], pa.int64()),
                *(pa.array([getattr(t, n) for t in trees], pa.list_(pa.int32())) for n in ("chars", "tokens"))]

    return add_columns(docs, text, [COUNT, *TREE], count, keep)


def apply_edits(docs: DataFrame, edits: DataFrame, vocabulary: bytes, doc_id: str = "doc_id", text: str = "text",
                pattern: str = PRE_TOKENS) -> DataFrame:
    """Counted ``docs`` after their edits: text, ``n_tokens`` and tree are up to date, and
    ``n_encoded`` has the characters that were encoded for it.

    ``edits`` has (doc_id, start, end, new_text): characters of the text as it was, replaced by others.
    Places beyond the text mean its end, and what an earlier edit has replaced is not replaced
    again.  A null new text deletes; edits without a start or end are left out.  Rows of one id
    all get its edits.  A null text is edited like an empty one, and stays null without edits.
    """
    changes = edits.filter("start is not null and end is not null and doc_id is not null").groupBy(
        F.col("doc_id").alias("_edited")).agg(F.collect_list(F.struct(
            F.col("start").cast("long").alias("start"), F.col("end").cast("long").alias("end"),
            F.coalesce("new_text", F.lit("")).alias("new_text"))).alias("_edits"))
    new = {f.name for f in (COUNT, *TREE)} | {text, "n_encoded"}
    own = [c for c in docs.columns if c not in new]
    rows = docs.select(F.struct(F.lit(None).alias("_"), *(F.col(f"`{c}`") for c in own)).alias("_row"),
                       F.col(f"`{doc_id}`").alias("_id"), F.col(f"`{text}`").alias("_text"), *(f.name for f in TREE))

    def edit(texts: pa.Array, *columns: pa.Array) -> list[pa.Array]:
        encoding, out = _encoding(vocabulary, pattern), []
        for old, chars, tokens, changes in zip(texts.to_pylist(), *(c.to_pylist() for c in columns)):
            tree, encoded = SumTree(chars, tokens), 0
            if changes:
                old, encoded = tree.edit(old or "", [(c["start"], c["end"], c["new_text"]) for c in changes], encoding)
            out.append((old, tree.tokens[1], tree.chars, tree.tokens, encoded))
        kinds = (pa.string(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.int64())
        return [pa.array([row[i] for row in out], kind) for i, kind in enumerate(kinds)]

    fields = [StructField("_new", StringType()), COUNT, *TREE, StructField("n_encoded", LongType())]
    found = add_columns(rows.join(changes, F.col("_id") == F.col("_edited"), "left"), "_text", fields, edit,
                        ["_row"], (*(f.name for f in TREE), "_edits"))
    return found.select(*(F.col(f"_row.`{c}`") for c in own), F.col("_new").alias(text), *(f.name for f in fields[1:]))
