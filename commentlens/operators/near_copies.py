"""Groups of near-copies by their sets of words, none missed.

All words are ordered by rarity.  A set can differ from its near-copy in a fifth of its words
at most, so the first fifth and one more hold the rarest word that both have, the first fifth
and two more the two rarest, and so on.  Sets meet by their rarest common word; where too many
meet, by their two rarest, up to four, which is the least that different near-copies share.
Thus the number of comparisons follows the number of sets, however often a word occurs.
Equal sets are compared once.
"""

from __future__ import annotations

from functools import reduce
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commentlens.operators.components import connected_components
from commentlens.session import materialize

LEAST_SHARED = 4  # words that two different near-copies have in common
MANY = 1000  # sets that meet by one word are told apart by a further one


def sets_by_rarity(sets: DataFrame) -> DataFrame:
    """(key, size, words) with a number for each word, the rarest first."""
    words = sets.select("key", F.explode("words").alias("word"))
    counts = words.groupBy("word").count()
    # The numbers rise in the order of the sorted rows.
    numbers = materialize(counts.sort("count", "word").select("word", F.monotonically_increasing_id().alias("number")), "words")
    ranked = words.join(numbers, "word").groupBy("key").agg(F.array_sort(F.collect_list("number")).alias("words"))
    return materialize(ranked.select("key", F.size("words").alias("size"), "words"), "ranked-sets")


def _parities(words: Column, n: Column) -> Column:
    """``n`` numbers of 64 bits.  Each word flips one bit, so that sets differ in as many words as bits, or more."""
    def flipped(i: Column) -> Column:
        def flip(bits: Column, word: Column) -> Column:
            place = F.pmod(F.xxhash64(word), 64 * n)
            bit = F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))
            return F.when(F.floor(place / 64) == i, bits.bitwiseXOR(bit)).otherwise(bits)
        return F.aggregate(words, F.lit(0).cast("long"), flip)
    return F.transform(F.sequence(F.lit(0), n - 1), flipped)


def _close_pairs(rows: DataFrame, n_shared: int) -> DataFrame:
    """(a, b) of sets that meet, without those whose sizes, skipped words or bits rule out that they are similar."""
    a, b = (rows.select("meeting", *(F.col(c).alias(f"{c}_{x}") for c in ("key", "size", "last", "guest", "bits"))) for x in "ab")
    most = [f"9 * (size_{x} - last_{x} + {n_shared}) >= 4 * (size_a + size_b)" for x in "ab"]
    differ = "aggregate(zip_with(bits_a, bits_b, (x, y) -> bit_count(x ^ y)), 0, (x, y) -> x + y)"
    return a.join(b, "meeting").filter(
        f"not guest_b and (guest_a or key_a < key_b) and {most[0]} and {most[1]} and 9 * {differ} <= size_a + size_b"
    ).select(F.col("key_a").alias("a"), F.col("key_b").alias("b"))


def candidate_pairs(ranked: DataFrame, many: int = MANY) -> DataFrame:
    """(a, b) of sets (key, size, words by rarity) that may be similar, all similar ones among them.

    Sets meet among those of about their size: each in its own band of sizes, and as a guest
    in the next one, where sets may be larger by a quarter.
    """
    band = F.floor(F.log("size") / log(1.25)) + F.col("guest").cast("int")
    n_bits = F.least(F.ceil(F.pow(F.lit(1.25), F.col("band") + 1) / 64), F.lit(64)).cast("int")
    # The words that a set may have and a similar one in the same band not.
    spare = F.floor(F.col("size") / F.when(F.col("guest"), 9).otherwise(5)).cast("int")
    rows = ranked.filter(F.col("size") >= LEAST_SHARED).withColumn("guest", F.explode(F.array(F.lit(False), F.lit(True))))
    rows = rows.withColumn("band", band).select(
        "key", "size", "guest", "words", _parities(F.col("words"), n_bits).alias("bits"),
        F.col("band").alias("meeting"), F.lit(0).alias("last"))
    found = []
    for n_shared in range(1, LEAST_SHARED + 1):
        rows = rows.select("key", "size", "guest", "bits", "words", "meeting", F.explode(
            F.sequence(F.col("last") + 1, spare + n_shared)).alias("last"))
        rows = materialize(rows.select("key", "size", "guest", "bits", "last", F.xxhash64(
            "meeting", F.element_at("words", F.col("last"))).alias("meeting")), "meetings")
        sizes = rows.groupBy("meeting").agg(F.count("*").alias("n"), F.count_if(~F.col("guest")).alias("n_hosts"))
        rows = rows.join(sizes.filter("n > 1 and n_hosts > 0").select("meeting", "n"), "meeting")
        last_round = n_shared == LEAST_SHARED
        found.append(_close_pairs(rows if last_round else rows.filter(F.col("n") <= many), n_shared))
        rows = rows.filter(F.col("n") > many).drop("n").join(ranked.select("key", "words"), "key")
    return reduce(DataFrame.union, found).distinct()


def similar_sets(sets: DataFrame, key: str = "key", words: str = "words", many: int = MANY) -> DataFrame:
    """(a, b) of all pairs of different sets whose intersection is at least 4/5 of their union.

    ``sets`` has a number ``key`` and a non-empty array of distinct ``words`` in each row.
    """
    ranked = sets_by_rarity(sets.select(F.col(key).alias("key"), F.col(words).alias("words")))
    pairs = candidate_pairs(ranked, many)
    for x in "ab":
        pairs = pairs.join(ranked.select(F.col("key").alias(x), F.col("words").alias(f"words_{x}")), x)
    common = F.size(F.array_intersect("words_a", "words_b"))
    union = F.size("words_a") + F.size("words_b") - common
    return pairs.filter(5 * common >= 4 * union).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))


def near_copy_groups(texts: DataFrame, words: str, doc_id: str) -> DataFrame:
    """``texts`` with ``group_id``, the smallest ``doc_id`` among all texts that a chain of near-copies joins.

    ``words`` is an array; order and repeats don't matter.  Texts without words (or null) form one group.
    """
    own = F.array_sort(F.array_distinct(F.coalesce(words, F.array().cast("array<string>"))))
    # Two hashes of 64 bits stand for a set, so that its words are moved only once.
    texts = materialize(texts.withColumn("_set", own).withColumns(
        {"_hash": F.xxhash64("_set"), "_hash2": F.xxhash64(F.lit(1), "_set")}), "word-sets")
    same = ["_hash", "_hash2"]
    sets = texts.groupBy(*same).agg(F.min(doc_id).alias("least"), F.first("_set").alias("_set"))
    sets = materialize(sets.withColumn("key", F.monotonically_increasing_id()), "distinct-sets")
    links = similar_sets(sets.filter(F.size("_set") > 0), "key", "_set")
    joined = sets.join(connected_components(links), F.col("key") == F.col("node"), "left").withColumn(
        "component", F.coalesce("component", "key"))
    least = joined.groupBy("component").agg(F.min("least").alias("group_id"))
    return texts.join(joined.join(least, "component").select(*same, "group_id"), same).drop("_set", *same)
