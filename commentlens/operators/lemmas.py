"""Lemmatisation as a lexicon join.

A token is replaced by the lemma of its form with the lowest rank (ties: the
smallest lemma by code point); unknown forms stay.  Context never matters, so the
lookup is a plain equi-join of the exploded tokens against one preferred lemma
per form.  The lexicon side is small reference data: Spark broadcasts it when
its measured size is under the broadcast threshold and otherwise falls back to a
sort-merge join whose skewed token partitions adaptive execution splits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def preferred_lemmas(lexicon: DataFrame) -> DataFrame:
    """One row per form: its preferred lemma (lowest rank, then smallest lemma)."""
    return (lexicon.filter(F.col("lemma").isNotNull())
            .groupBy("form")
            .agg(F.min(F.struct("rank", "lemma")).getField("lemma").alias("lemma")))


def lemmatize(df: DataFrame, tokens: Column | str, key: str | Sequence[str],
              lexicon: DataFrame, out_col: str = "lemmas",
              keep: Sequence[str] | None = None) -> DataFrame:
    """Add ``out_col``: the token list with every token replaced by its lemma.

    ``key`` must identify the rows of ``df``; of the other columns, those in ``keep`` (all
    when None) stay.  Tokens are exploded with their
    position and joined to the preferred lemmas; the lists are rebuilt by key
    in one aggregation.  The row's other columns ride along only on its first
    exploded entry, so a long text is never copied once per token, and no join
    back to ``df`` is needed.  When ``df`` is already hash-partitioned by the
    key (as after a de-duplication on it), the rebuild moves no data.
    """
    keys = [key] if isinstance(key, str) else list(key)
    tokens = F.col(tokens) if isinstance(tokens, str) else tokens
    others = [c for c in (df.columns if keep is None else keep) if c not in keys]
    carry = F.struct(*[F.col(c) for c in others]) if others else F.lit(None)
    exploded = (df.select(*keys, carry.alias("_carry"),
                          F.posexplode_outer(tokens).alias("_pos", "_token"))
                .withColumn("_carry", F.when(F.coalesce(F.col("_pos"), F.lit(0)) == 0,
                                             F.col("_carry"))))
    best = preferred_lemmas(lexicon).withColumnRenamed("form", "_token")
    looked_up = exploded.join(best, "_token", "left")
    entry = F.when(F.col("_pos").isNotNull(),
                   F.struct(F.col("_pos"), F.coalesce("lemma", "_token").alias("l")))
    rebuilt = looked_up.groupBy(*keys).agg(
        F.first("_carry", ignorenulls=True).alias("_carry"),
        F.array_sort(F.collect_list(entry)).alias("_entries"))
    return rebuilt.select(
        *keys, *[F.col("_carry").getField(c).alias(c) for c in others],
        F.transform("_entries", lambda e: e["l"]).alias(out_col))
