"""Labelled corpora: class files, rated reviews, the training corpus and its split.

Label convention: 1 = positive, 0 = negative.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commentlens.functions.text import strip_ws

# File names of the two class files and the label each one carries.
CLASS_FILES = {"positive.csv": 1, "negative.csv": 0}

POLAR_SCHEMA = ("post_id bigint, source_file string, posted_raw string, "
                "user_name string, text string")
RATED_SCHEMA = "text_id bigint, text string, rating string"

# A signed decimal rating: optional sign, digits, optional fraction and
# exponent; 'NaN' (any case) reads as not-a-number.
DECIMAL = r"^[-+]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]+)?$|^(?i:nan)$"

SPLIT_SEED = 100
TRAIN_PERCENT = 70


def label_constant(df: DataFrame, label: int) -> DataFrame:
    """Label a whole source with one class."""
    return df.withColumn("label", F.lit(label).cast("int"))


def polar_corpus(posts: DataFrame) -> DataFrame:
    """Rows of the class files as ``(doc_id, text, label, source)``.

    The label comes from the file a row was loaded from; rows of any other file
    are dropped.  Null text becomes ''; texts are otherwise kept byte for byte.
    """
    label = F.col("source_file")
    mapping = F.create_map(*[x for name, lab in CLASS_FILES.items()
                             for x in (F.lit(name), F.lit(lab))])
    return (posts.withColumn("label", F.element_at(mapping, label).cast("int"))
            .filter(F.col("label").isNotNull())
            .select(F.col("post_id").alias("doc_id"),
                    F.coalesce(F.col("text"), F.lit("")).alias("text"),
                    "label", F.col("source_file").alias("source")))


def cast_rating(rating: Column | str) -> Column:
    """Trimmed rating text to double; null when null, empty or unreadable."""
    r = F.col(rating) if isinstance(rating, str) else rating
    t = strip_ws(r)
    return F.when(t.rlike(DECIMAL), t.try_cast("double"))


def binarize_rating(value: Column) -> Column:
    """0 below zero, else 1 (NaN included); null for null or zero ratings."""
    return (F.when(value.isNull() | (value == 0), F.lit(None))
            .when(value < 0, F.lit(0)).otherwise(F.lit(1))).cast("int")


def rating_labels(rated: DataFrame) -> DataFrame:
    """Every rated review with its raw rating, parsed value and label (or null)."""
    value = cast_rating("rating")
    return rated.select("text_id", "text", F.col("rating").alias("rating_raw"),
                        value.alias("rating_value"), binarize_rating(value).alias("label"))


def rated_corpus(rated: DataFrame) -> DataFrame:
    """Reviews with a readable, non-zero rating and a text, as ``(doc_id, text, label)``."""
    return (rating_labels(rated)
            .filter(F.col("label").isNotNull() & F.col("text").isNotNull())
            .select(F.col("text_id").alias("doc_id"), "text", "label"))


def split_bucket(doc_id: Column | str, seed: int = SPLIT_SEED) -> Column:
    """0-99 from the first 8 hex digits of md5('<seed>:<doc_id>'), read unsigned."""
    d = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    digest = F.md5(F.concat(F.lit(f"{seed}:"), d.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % 100).cast("int")


def holdout_split(doc_id: Column | str, train_percent: int = TRAIN_PERCENT,
                  seed: int = SPLIT_SEED) -> Column:
    """'train' or 'test' from a fixed hash of the id, independent of partitioning."""
    return F.when(split_bucket(doc_id, seed) < train_percent, "train").otherwise("test")


def union_corpora(*named: tuple[str, DataFrame]) -> DataFrame:
    """Concatenate corpora by column name, tagging each row with its corpus name."""
    out = None
    for name, df in named:
        tagged = df.select("doc_id", F.lit(name).alias("corpus"), "label", "text")
        out = tagged if out is None else out.unionByName(tagged)
    return out
