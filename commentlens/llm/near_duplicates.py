"""Groups of near-duplicate texts: an exact Jaccard join on word shingles.

Two texts link when the Jaccard similarity of their sets of five-word shingles is at
least 0.8.  Candidates come from PartEnum signatures: within a band of set sizes, the
shingle domain is partitioned by hash, every partition into parts, and each choice of
parts of a partition gives one signature, the hash of the shingles that fall there.
Similar sets differ in so few shingles that some choice holds none of the differences.
Parameters are computed per band so that a linked pair misses all common signatures
with a probability below 1e-12.  Every candidate pair that decides a group is then
verified on its whole texts.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations
from math import ceil, comb, exp, log, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from commentlens.operators.components import connected_components
from commentlens.llm.words import (
    LOWER, NOT_SPACE, Words, add_columns, mix, window_hashes, window_rows, word_blocks)
from commentlens.session import materialize
from commentlens.sources.tables import read_table

SHINGLE = 5
SIMILARITY = 0.8
BAND = 1.5
MISS = 1e-12
SKETCH_BITS = 512
FAMILY_CHARS = 8_000_000  # of texts compared in one place


def shingle_sets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of a block's rows, sorted by row and hash, and the row of
    each.  A text of fewer than five words has its whole sequence as one shingle."""
    hashes, lengths = words.hashes(), np.diff(words.first)
    start, rows = window_rows(words.first, SHINGLE)
    found, where = [window_hashes(hashes, SHINGLE)[start]], [rows]
    for size in range(1, SHINGLE):
        short = np.flatnonzero(lengths == size)
        if len(short):
            found.append(window_hashes(hashes, size)[words.first[short]])
            where.append(short)
    h, r = np.concatenate(found), np.concatenate(where)
    order = np.lexsort((h, r))
    h, r = h[order], r[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (r[1:] != r[:-1])
    return h[new], r[new]


def _set_keys(h: np.ndarray, r: np.ndarray, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Per row, the size of its set and a 64-bit key that equal sets share."""
    sizes, keys = np.bincount(r, minlength=n_rows), np.zeros(n_rows, np.uint64)
    np.add.at(keys, r, mix(h))
    return sizes, mix(keys + sizes.astype(np.uint64)).view(np.int64)


@lru_cache(maxsize=None)
def band_plan(band: int) -> tuple[int, int, int, int]:
    """(rounds, partitions, parts of each, parts in a signature) for sets of a size band.

    The plan with the fewest signatures of those that hold five shingles on average and miss
    a pair with less than the allowed probability.  With fewer shingles in a signature, every
    passage that many texts share would make them candidates.  Sets of at most ten shingles
    have half of them in a signature; those of three or fewer are similar to equal ones only."""
    low, high, size = max(BAND ** band, 5.0), 1.25 * BAND ** (band + 1), BAND ** (band + 0.5)
    if BAND ** (band + 1) <= 4:
        return 0, 1, 1, 1
    held, plans = min(5.0, size / 2), []
    for parts in range(1, 9):
        for take in range(1, parts + 1):
            n = max(1, int(size * take / parts / held))
            if size * take / parts / n < 0.98 * held:
                continue

            def missed(union: float) -> float:
                x = union / n
                clean = exp(-0.2 * x / parts)
                p = sum(comb(parts, k) * clean ** k * (1 - clean) ** (parts - k) for k in range(take, parts + 1))
                return n * log1p(-min(p * (1 - exp(-0.8 * x * take / parts)), 1 - 1e-12))

            rounds = ceil(log(MISS) / max(missed(low), missed(high)))
            plans.append((rounds * n * comb(parts, take), rounds, n, parts, take))
    return min(plans)[1:]


def signatures(h: np.ndarray, r: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(signature, row) for all sets of a block.  A set counts in its own size band, and in
    the next one where a set there could still be similar."""
    own = np.floor(np.log(np.maximum(sizes, 1)) / log(BAND) + 1e-9).astype(int)
    upper = np.floor(np.log(np.maximum(sizes, 1) * 1.2500001) / log(BAND) + 1e-9).astype(int)
    out, rows_out = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for band in np.unique(np.concatenate([own[sizes > 0], upper[sizes > 0]])):
        member = (sizes > 0) & ((own == band) | (upper == band))
        rounds, n, parts, take = band_plan(int(band))
        of, number = member[r], np.cumsum(member) - 1
        hh, place, where = h[of], number[r[of]] * (n * parts), np.flatnonzero(member)
        for turn in range(rounds):
            salted = mix(hh + np.uint64(1000 * turn + band + 1))
            sums = np.zeros(len(where) * n * parts, np.uint64)
            np.add.at(sums, place + (salted % np.uint64(n * parts)).astype(np.int64), mix(salted))
            sums = sums.reshape(len(where), n, parts)
            for k, chosen in enumerate(combinations(range(parts), take)):
                total = sums[:, :, list(chosen)].sum(axis=2, dtype=np.uint64)
                i, p = np.nonzero(total)
                cell = mix((p * 1000 + k * 100_000_007 + turn * 1_000_000_000_039 + int(band)).astype(np.uint64))
                out.append(mix(total[i, p] + cell))
                rows_out.append(where[i])
    return np.concatenate(out), np.concatenate(rows_out)


SET_FIELDS = [StructField("n_shingles", LongType()), StructField("set_key", LongType())]


def _describe(texts: pa.Array) -> list[pa.Array]:
    sizes, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for words in word_blocks(texts, NOT_SPACE, LOWER):
        h, r = shingle_sets(words)
        n, k = _set_keys(h, r, words.n_rows)
        sizes.append(n)
        keys.append(k)
    sizes, keys = np.concatenate(sizes), np.concatenate(keys)
    return [pa.array(sizes, pa.int64()), pa.array(keys, pa.int64(), mask=sizes == 0)]


def with_set_keys(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``n_shingles`` and ``set_key`` (null without words)."""
    return add_columns(docs, text, SET_FIELDS, _describe, keep)


def _signature_groups(docs: DataFrame, text: str, n_buckets: int) -> DataFrame:
    """(signature, set_key, n_sets) of every signature that ``n_sets`` different sets, two or
    more, share."""
    def pack(batches):
        for batch in batches:
            for words in word_blocks(batch.column(0), NOT_SPACE, LOWER):
                h, r = shingle_sets(words)
                sizes, keys = _set_keys(h, r, words.n_rows)
                first = np.zeros(words.n_rows, bool)
                first[np.unique(keys, return_index=True)[1]] = True
                of = first[r]
                sig, rows = signatures(h[of], r[of], np.where(first, sizes, 0))
                bucket = (sig % np.uint64(n_buckets)).astype(np.int32)
                order = np.argsort(bucket, kind="stable")
                cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
                short = (sig[order] >> np.uint64(16)).view(np.uint8).reshape(-1, 8)[:, :6]
                ids = keys[rows[order]].view(np.uint8).reshape(-1, 8)
                packed = np.concatenate([short, ids], axis=1)
                ends = [*cuts[1:], len(order)] if len(cuts) else []
                yield pa.RecordBatch.from_arrays([
                    pa.array(bucket[order][cuts], pa.int32()),
                    pa.array([packed[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary())],
                    ["bucket", "packed"])

    def match(batches):
        parts = [x.as_buffer() for b in batches for x in b.column(1)]
        if not parts:
            return
        rows = np.frombuffer(b"".join(parts), np.uint8).reshape(-1, 14)
        del parts
        sig = np.zeros((len(rows), 8), np.uint8)
        sig[:, :6] = rows[:, :6]
        sig, key = sig.reshape(-1).view(np.int64), np.ascontiguousarray(rows[:, 6:]).reshape(-1).view(np.int64)
        order = np.argsort(sig, kind="stable")
        sig, key = sig[order], key[order]
        shared = np.zeros(len(sig), bool)
        shared[1:] = sig[1:] == sig[:-1]
        shared[:-1] |= shared[1:]
        sig, key = sig[shared], key[shared]
        order = np.lexsort((key, sig))
        sig, key = sig[order], key[order]
        new = np.ones(len(sig), bool)
        new[1:] = (sig[1:] != sig[:-1]) | (key[1:] != key[:-1])
        sig, key = sig[new], key[new]
        start = np.flatnonzero(np.diff(sig, prepend=-1)) if len(sig) else np.zeros(0, np.int64)
        size = np.diff(np.append(start, len(sig)))
        size = np.repeat(size, size)
        many = size > 1
        for a in range(0, int(many.sum()), 100_000):
            yield pa.RecordBatch.from_arrays([pa.array(x[many][a:a + 100_000]) for x in (sig, key, size)],
                                             ["signature", "set_key", "n_sets"])

    return (docs.select(text).mapInArrow(pack, "bucket int, packed binary").repartition("bucket")
            .mapInArrow(match, "signature long, set_key long, n_sets long"))


def sketch_bits(h: np.ndarray, r: np.ndarray, n_rows: int) -> np.ndarray:
    """For each row's set, 512 bits, of which two sets share 0.5 + similarity / 2 on average:
    each is one bit of the set's smallest hash in an order of its own."""
    bits, start = np.zeros((n_rows, SKETCH_BITS), bool), np.flatnonzero(np.diff(r, prepend=-1))
    for turn in range(SKETCH_BITS if len(h) else 0):
        salt = mix(np.array([turn + 1], np.uint64))
        least = np.minimum.reduceat((h ^ salt) * (mix(salt) | np.uint64(1)), start)
        bits[r[start], turn] = mix(least) >> np.uint64(63)
    return np.packbits(bits, axis=1).view(np.int64)


def _sketches(texts: pa.Array) -> list[pa.Array]:
    rows = [np.zeros((0, SKETCH_BITS // 64), np.int64)]
    for words in word_blocks(texts, NOT_SPACE, LOWER):
        rows.append(sketch_bits(*shingle_sets(words), words.n_rows))
    return [pa.array(np.ascontiguousarray(column)) for column in np.concatenate(rows).T]


def least_shared_bits() -> int:
    """Similar sets share fewer bits of their sketches with less than the allowed probability."""
    same, below = 0.5 + SIMILARITY / 2, 0.0
    for k in range(SKETCH_BITS):
        below += comb(SKETCH_BITS, k) * same ** k * (1 - same) ** (SKETCH_BITS - k)
        if below > MISS:
            return k
    return SKETCH_BITS


def _compare(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) of set keys with the ``distance`` of their texts' shingle sets (one
    less their similarity), and whether they are ``similar``."""
    def judge(batches):
        for batch in batches:
            distance, similar = [], []
            sides = [[np.split(h, np.searchsorted(r, np.arange(1, w.n_rows))) for w in
                      word_blocks(batch.column(c), NOT_SPACE, LOWER) for h, r in [shingle_sets(w)]] for c in (2, 3)]
            for x, y in zip(*([s for block in side for s in block] for side in sides)):
                common = len(np.intersect1d(x, y, assume_unique=True))
                union = len(x) + len(y) - common
                distance.append(1 - common / union)
                similar.append(100 * common >= 80 * union)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1), pa.array(distance, pa.float64()), pa.array(similar, pa.bool_())],
                ["a", "b", "distance", "similar"])

    a = texts.select(F.col("set_key").alias("a"), F.col("text").alias("text_a"))
    b = texts.select(F.col("set_key").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(a, "a").join(b, "b").select("a", "b", "text_a", "text_b").mapInArrow(
        judge, "a long, b long, distance double, similar boolean")


def _central_pairs(shared: DataFrame) -> DataFrame:
    """(a, b): for every set b, the set a that leads most of its signature groups.

    A group is led by the set that meets most others over all groups.  Among the copies of a
    text with changes of their own, that is the text itself, which is closest to all."""
    met = shared.groupBy("set_key").agg(F.sum("n_sets").alias("met"))
    leaders = shared.join(met, "set_key").groupBy("signature").agg(
        F.max_by("set_key", F.struct("met", "set_key")).alias("leader"))
    counts = shared.join(leaders, "signature").filter("set_key != leader").groupBy("set_key", "leader").count()
    return counts.groupBy(F.col("set_key").alias("b")).agg(
        F.max_by("leader", F.struct("count", "leader")).alias("a")).select("a", "b")


def _links_within(keys: np.ndarray, groups: np.ndarray, blocks: np.ndarray, h: np.ndarray, r: np.ndarray) -> list[tuple[int, int]]:
    """Links between similar sets, enough to join all groups that such links connect.

    Set i has the hashes ``h`` where ``r`` is i, and belongs to ``groups[i]``.  Similar sets share one of the
    rarest fifth of their shingles, so that only sets which do are counted against each
    other; a passage that all have in common is never among these.  Sets of one block are
    not compared if there are two."""
    size = np.bincount(r, minlength=len(keys))
    _, token, n = np.unique(h, return_inverse=True, return_counts=True)
    by_rarity = np.lexsort((token, n[token], r))
    token, r = token[by_rarity], r[by_rarity]
    start = np.cumsum(size) - size
    n_rare = size - -(-4 * size // 5) + 1
    rare = np.arange(len(r)) - start[r] < n_rare[r]

    def holders(chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(token[chosen], kind="stable")
        return r[chosen][order], np.concatenate([[0], np.cumsum(np.bincount(token[chosen], minlength=len(n)))])

    def with_any(tokens: np.ndarray, sets: np.ndarray, first: np.ndarray) -> np.ndarray:
        many = first[tokens + 1] - first[tokens]
        before = np.cumsum(many) - many
        return sets[np.arange(int(many.sum())) + np.repeat(first[tokens] - before, many)]

    every, of_rare, groups, out = holders(np.ones(len(r), bool)), holders(rare), groups.copy(), []
    one_block = (blocks == blocks[:1]).all()
    for i in range(len(keys)):
        own = token[start[i]:start[i] + size[i]]
        near = np.unique(with_any(own[:n_rare[i]], *of_rare))
        near = near[(near > i) & (groups[near] != groups[i]) & (one_block | (blocks[near] != blocks[i]))]
        if len(near):
            common = np.bincount(with_any(own, *every), minlength=len(keys))[near]
            for j in near[100 * common >= 80 * (size[i] + size[near] - common)]:
                if groups[j] != groups[i]:
                    out.append((int(keys[i]), int(keys[j])))
                    groups[groups == groups[j]] = groups[i]
    return out


def family_links(members: DataFrame, most_chars: int = FAMILY_CHARS) -> DataFrame:
    """(a, b) of similar sets in different components of one family, from (family, component, set_key, text).

    A family of more than ``most_chars`` is cut into blocks of texts.  Each block, and each two of
    them, meet in a group of their own."""
    sizes = members.groupBy("family").agg(F.ceil(F.sum(F.length("text")) / most_chars).alias("n_blocks"))
    rows = members.join(sizes, "family")
    rows = rows.withColumn("block", F.pmod("set_key", "n_blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1))
    rows = rows.withColumn("other", other).select(
        "family", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "component", "set_key", "text")

    def compare(batches):
        held, of = [], None

        def links():
            rows = pa.concat_batches(held)
            h, r = [], []
            for words in word_blocks(rows.column("text"), NOT_SPACE, LOWER):
                hashes, of_row = shingle_sets(words)
                h.append(hashes)
                r.append(of_row + words.row)
            found = _links_within(*(rows.column(c).to_numpy() for c in ("set_key", "component", "block")),
                                  np.concatenate(h), np.concatenate(r))
            a, b = zip(*found) if found else ((), ())
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

        for batch in batches:
            groups = np.stack([batch.column(c).to_numpy() for c in ("family", "i", "j")])
            cuts = np.flatnonzero((groups[:, 1:] != groups[:, :-1]).any(0)) + 1
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
                if b > a:
                    now = tuple(groups[:, a].tolist())
                    if held and now != of:
                        yield links()
                        held = []
                    of = now
                    held.append(batch.slice(a, b - a))
        if held:
            yield links()

    keys = ["family", "i", "j"]
    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "a long, b long")


def set_components(docs: DataFrame, text: str = "text") -> DataFrame:
    """(node, component) of every shingle set that is similar to a different one.

    First each set is compared with the one that leads most of its signature groups.  Sets
    that such comparisons connect, similar or not, are a family.  Then all candidates that lie
    in different components by now are compared, so that no link that would join two is lost:
    those of one family together in one place, which returns links alone, and pairs across
    families one by one, unless their sketches rule out that they are similar.
    """
    spark = docs.sparkSession
    n_buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared = materialize(_signature_groups(docs, text, n_buckets), "signatures")
    keys = shared.select("set_key").distinct()
    texts = with_set_keys(docs.select(F.col(text).alias("text")), "text").select("set_key", "text")
    texts = materialize(texts.join(keys, "set_key", "left_semi").dropDuplicates(["set_key"]), "candidate-texts")

    first = materialize(_compare(_central_pairs(shared), texts), "compared")
    groups = connected_components(first.filter("similar").select("a", "b"))
    families = connected_components(first.select("a", "b")).withColumnRenamed("component", "family")
    # A set that leads all its groups but that no other chose was in no pair yet: it is a family of its own.
    sets = keys.withColumnRenamed("set_key", "node").join(groups, "node", "left").join(families, "node", "left")
    sets = materialize(sets.select(F.col("node").alias("set_key"), F.coalesce("component", "node").alias("component"),
                                   F.coalesce("family", "node").alias("family")), "placed-sets")

    placed = shared.select("signature", "set_key").join(sets, "set_key")
    mixed = placed.groupBy("signature").agg(*(f(c).alias(f"{f.__name__}_{c}") for c in ("component", "family") for f in (F.min, F.max)))
    mixed = mixed.filter("min_component != max_component").select("signature", F.expr("min_family != max_family").alias("across"))
    placed = materialize(placed.select("signature", "set_key").join(mixed, "signature"), "open-groups")
    open_sets = placed.select("set_key").distinct().join(sets, "set_key")
    several = open_sets.groupBy("family").agg(F.min("component").alias("x"), F.max("component").alias("y")).filter("x != y")
    within = materialize(family_links(texts.join(open_sets.join(several.select("family"), "family"), "set_key")), "family-links")
    placed = placed.filter("across").drop("across")

    parts = [StructField(f"bits{i}", LongType()) for i in range(SKETCH_BITS // 64)]
    sketches = add_columns(texts.join(placed.select("set_key").distinct(), "set_key", "left_semi"), "text", parts,
                           _sketches, ["set_key"])
    placed = placed.join(materialize(sketches.join(sets, "set_key"), "sketches"), "set_key")
    a, b = (placed.select("signature", *(F.col(c).alias(f"{c}_{side}") for c in placed.columns if c != "signature"))
            for side in "ab")
    differ = " + ".join(f"bit_count({f.name}_a ^ {f.name}_b)" for f in parts)
    rest = a.join(b, "signature").filter(
        f"component_a < component_b and family_a != family_b"
        f" and {differ} <= {SKETCH_BITS - least_shared_bits()}")
    rest = rest.select(F.col("set_key_a").alias("a"), F.col("set_key_b").alias("b")).distinct()
    more = materialize(_compare(rest, texts), "compared")
    return connected_components(first.union(more).filter("similar").select("a", "b").union(within))


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_key`` and ``component_id`` of every document.

    The component is the smallest id among the documents reachable by links.  Texts that
    are null or without words have an empty set and link with nothing.  Repeated rows are
    returned as often as they occur; a document without an id takes its group's.
    """
    docs = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    sets = materialize(with_set_keys(docs, "text", ["doc_id"]), "sets")
    groups = set_components(docs)
    smallest = sets.filter("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("least"))
    smallest = smallest.join(groups, F.col("set_key") == F.col("node"), "left").select(
        "set_key", "least", F.coalesce("component", "set_key").alias("component"))
    least = smallest.groupBy("component").agg(F.min("least").alias("component_id"))
    named = smallest.join(least, "component").select("set_key", "component_id")
    return sets.join(named, "set_key", "left").select(
        "doc_id", "n_shingles", "set_key", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_each_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each near-duplicate group, that of the smallest id.
    Documents without words are all kept."""
    groups = near_duplicate_groups(docs, doc_id, text).filter("set_key is not null")
    order = F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col("set_key"))
    kept = groups.groupBy("component_id").agg(F.min_by(F.struct("doc_id", "set_key"), order).alias("k")).select(
        F.col("k.doc_id").alias("_id"), F.col("k.set_key").alias("_set"))
    rows = with_set_keys(docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_doc"),
                                     F.col(f"`{doc_id}`").alias("_own"), F.col(f"`{text}`").alias("_text")),
                         "_text", ["_doc", "_own"])
    chosen = rows.join(kept, (F.col("set_key") == F.col("_set")) & F.col("_own").eqNullSafe(F.col("_id")), "left_semi")
    return chosen.dropDuplicates(["set_key", "_own"]).select("_doc.*").union(
        rows.filter("set_key is null").select("_doc.*"))


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its near-duplicate group."""
    docs = read_table(spark, tables_dir, "documents")
    return near_duplicate_groups(docs).select("doc_id", "n_shingles", "component_id")
