"""Scraped comment rows: de-duplication, the per-video comment set, the lemma chain."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commentlens.functions.text import DEFAULT_ALPHABET, chain_tokens, is_blank, strip_ws
from commentlens.operators.lemmas import lemmatize


def distinct_scrapes(comments: DataFrame, key: str | Sequence[str] = "scrape_id",
                     deliveries: str | None = None) -> DataFrame:
    """One row per scrape id.  Rows sharing a scrape id are copies of one row,
    so any of them stands for the group; ``deliveries`` (if named) counts them."""
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in comments.columns if c not in keys]
    aggs = [F.first(c).alias(c) for c in others]
    if deliveries:
        aggs.append(F.count(F.lit(1)).alias(deliveries))
    return comments.groupBy(*keys).agg(*aggs)


def repeat_per_row(per_key: DataFrame, rows: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """``per_key`` (one row per key) repeated once for every row of ``rows``.

    Work done once per key on de-duplicated copies is handed back to each copy
    by an equi-join on the key, not by expanding a repeat count in one task: a
    key holding a large share of the rows is then split over many tasks by
    adaptive execution's skew-join handling.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return rows.select(*keys).join(per_key, keys)


def comment_set(comments: DataFrame, raw: bool = False) -> DataFrame:
    """The comment set all per-video reports count.

    Rows with a null, empty or blank comment are left out.  A group is a video,
    an author (null equals null) and the comment stripped of white space at both
    ends.  Each group is represented by its earliest scraped row (then the
    smallest scrape id); ``n_copies`` counts the distinct scrape ids of the group.
    With ``raw``, ``raw_comment`` is the representative row's comment as stored; it is left
    out otherwise, as it doubles the text that the grouping moves.
    """
    rows = (comments.filter(~is_blank("comment"))
            .select("scrape_id", "video_id", "author", "posted_at", "scraped_at",
                    *([F.col("comment").alias("raw_comment")] if raw else []),
                    strip_ws("comment").alias("comment")))
    extra = ["raw_comment"] if raw else []
    # Copies share a scrape id, so de-duplicate per (group, scrape id) first;
    # both levels aggregate map-side before shuffling.
    per_id = rows.groupBy("video_id", "author", "comment", "scrape_id").agg(
        F.min(F.struct("scraped_at", "posted_at", *extra)).alias("_r"))
    groups = per_id.groupBy("video_id", "author", "comment").agg(
        F.min(F.struct(F.col("_r.scraped_at"), F.col("scrape_id"), F.col("_r.posted_at"),
                       *(F.col(f"_r.{c}") for c in extra))).alias("_first"),
        F.count(F.lit(1)).alias("n_copies"))
    return groups.select(
        F.col("_first.scrape_id").alias("scrape_id"), "video_id", "author", "comment",
        F.col("_first.scraped_at").alias("scraped_at"),
        F.col("_first.posted_at").alias("posted_at"),
        *(F.col(f"_first.{c}").alias(c) for c in extra),
        F.col("n_copies").cast("long").alias("n_copies"))


def with_lemmas(df: DataFrame, text: Column | str, key: str | Sequence[str],
                stopwords: Sequence[str], lexicon: DataFrame,
                alphabet: str = DEFAULT_ALPHABET, out_col: str = "lemmas",
                keep: Sequence[str] | None = None) -> DataFrame:
    """Add the lemma chain of ``text`` and its length ``n_tokens``.

    Clean (keep the alphabet, lower-case), drop stop words, split into tokens,
    drop digit-led tokens and stop words, replace each token by its lemma.  A
    lemma that is itself a stop word stays.  ``key`` must identify the rows;
    of the other columns, those in ``keep`` (all when None) stay.
    """
    tokens = chain_tokens(text, stopwords, alphabet)
    out = lemmatize(df, tokens, key, lexicon, out_col, keep)
    return out.withColumn("n_tokens", F.size(out_col).cast("int"))


def token_count(text: Column | str, stopwords: Sequence[str],
                alphabet: str = DEFAULT_ALPHABET) -> Column:
    """Length of the lemma chain (lemmatising keeps the length, so no lookup)."""
    return F.size(chain_tokens(text, stopwords, alphabet)).cast("int")
