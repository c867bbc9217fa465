"""The inputs shared by the jobs, read lazily from one tables folder."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentlens.functions.text import DEFAULT_ALPHABET
from commentlens.operators.comments import comment_set, distinct_scrapes, with_lemmas
from commentlens.operators.scoring import BucketModel, load_bucket_model, score_lemmas
from commentlens.sources.tables import load_stopwords, read_table

DEFAULT_MODEL = "base-2048"


class Inputs:
    """Tables of one folder plus the derived frames most jobs start from."""

    def __init__(self, spark: SparkSession, tables_dir: str,
                 alphabet: str = DEFAULT_ALPHABET, stop_lang: str = "ru"):
        self.spark = spark
        self.tables_dir = tables_dir
        self.alphabet = alphabet
        self.stop_lang = stop_lang
        self._models: dict[str, BucketModel] = {}

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @cached_property
    def stopwords(self) -> list[str]:
        return load_stopwords(self.spark, self.tables_dir, self.stop_lang)

    @property
    def lexicon(self) -> DataFrame:
        return self.table("lexicon")

    @property
    def weights(self) -> DataFrame:
        return self.table("model_weights")

    def model(self, tag: str = DEFAULT_MODEL) -> BucketModel:
        if tag not in self._models:
            self._models[tag] = load_bucket_model(self.weights, tag)
        return self._models[tag]

    @property
    def comments(self) -> DataFrame:
        return self.table("video_comments")

    def distinct_comments(self, deliveries: str | None = None,
                          columns: Sequence[str] | None = None) -> DataFrame:
        """video_comments with one row per scrape id, keeping ``columns`` (all
        when None).  Naming the columns up front keeps the de-duplication
        shuffle narrow: the carried values are opaque to column pruning."""
        rows = self.comments
        if columns is not None:
            rows = rows.select("scrape_id", *[c for c in columns if c != "scrape_id"])
        return distinct_scrapes(rows, "scrape_id", deliveries)

    def lemmas_of(self, df: DataFrame, text: str, key, keep: Sequence[str] | None = None) -> DataFrame:
        return with_lemmas(df, text, key, self.stopwords, self.lexicon, self.alphabet, keep=keep)

    def comment_lemmas(self) -> DataFrame:
        """Distinct scraped rows (scrape_id, video_id) with their lemma chain and n_tokens."""
        rows = self.distinct_comments(columns=["video_id", "comment"])
        return self.lemmas_of(rows, "comment", "scrape_id", ["video_id"])

    def comment_set(self) -> DataFrame:
        return comment_set(self.comments)

    def comment_set_lemmas(self, keep: Sequence[str] = ("video_id",)) -> DataFrame:
        """The comment set with lemmas and n_tokens; of its columns, scrape_id and ``keep``."""
        rows = comment_set(self.comments, raw="raw_comment" in keep)
        return self.lemmas_of(rows, "comment", "scrape_id", keep)

    def scored_comment_set(self, tag: str = DEFAULT_MODEL, keep: Sequence[str] = ("video_id",)) -> DataFrame:
        """``comment_set_lemmas`` with negative_proba under a model."""
        return score_lemmas(self.comment_set_lemmas(keep), self.model(tag))


def is_negative(score: str = "negative_proba", threshold: float = 0.5):
    """Strictly above the threshold, and not NaN (Spark orders NaN above all)."""
    c = F.col(score)
    return (c > F.lit(threshold)) & ~F.isnan(c)
