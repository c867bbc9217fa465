"""Scoring lemma lists with a linear model over hash buckets.

A published model is at most one (idf, weight) pair per bucket plus an
intercept, so its size is bounded by the number of buckets, never by the data.
It is read once (each bucket checked) and inlined into the plan as constant arrays;
Spark folds them into literals, and every comment is then scored by a row-local
expression: no join, no shuffle, nothing in Python.

    margin = intercept + sum over buckets b of tf_b * idf_b * weight_b
    negative_proba = 1 / (1 + exp(-margin))
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commentlens.functions.hashing import NUM_FEATURES, hashed_tf, sparse_parts


@dataclass(frozen=True)
class BucketModel:
    """A linear model over hash buckets; absent buckets weigh 0."""

    tag: str
    intercept: float
    idf: tuple[float, ...]
    weight: tuple[float, ...]

    @property
    def num_features(self) -> int:
        return len(self.idf)

    def effect(self, bucket: int) -> float:
        return self.idf[bucket] * self.weight[bucket]


def load_bucket_model(weights: DataFrame, tag: str,
                      num_features: int = NUM_FEATURES) -> BucketModel:
    """Read one model of a weight table ``(model_tag, bucket, idf, weight, intercept)``."""
    stored = (weights.filter(F.col("model_tag") == tag)
              .select("bucket", "idf", "weight", "intercept").distinct())
    found = stored.agg(
        F.count("*").alias("rows"), F.count_distinct("bucket").alias("buckets"),
        F.count_distinct("intercept").alias("intercepts"),
        F.min("bucket").alias("lowest"), F.max("bucket").alias("highest")).first()
    if not found.rows:
        raise ValueError(f"no weights stored for model {tag!r}")
    if found.intercepts != 1:
        raise ValueError(f"model {tag!r} has {found.intercepts} intercepts")
    if found.rows != found.buckets:
        raise ValueError(f"model {tag!r} has buckets with several weights")
    if found.lowest < 0 or found.highest >= num_features:
        raise ValueError(f"model {tag!r} has buckets outside 0..{num_features - 1}")
    idf = [0.0] * num_features
    weight = [0.0] * num_features
    for r in stored.collect():
        idf[r.bucket] = float(r.idf)
        weight[r.bucket] = float(r.weight)
        intercept = float(r.intercept)
    return BucketModel(tag, intercept, tuple(idf), tuple(weight))


def _const_array(values) -> Column:
    """One array<double> literal (built in a single call, not one per element)."""
    return F.lit(np.asarray(values, dtype=np.float64))


def margin_of_tf(tf_vector: str, idf: Column, weight: Column, intercept: float) -> Column:
    """intercept + sum of tf * idf * weight over the stored entries of a TF vector."""
    parts = sparse_parts(tf_vector)
    terms = F.zip_with(parts["indices"], parts["values"],
                       lambda i, v: v * F.element_at(idf, i + 1) * F.element_at(weight, i + 1))
    return F.aggregate(terms, F.lit(float(intercept)), lambda acc, x: acc + x)


def sigmoid(margin: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def score_lemmas(df: DataFrame, model: BucketModel, lemmas_col: str = "lemmas",
                 out_col: str = "negative_proba") -> DataFrame:
    """Add the model's negative probability of each row's lemma list."""
    tmp = "_tf_vec"
    hashed = hashed_tf(df, lemmas_col, tmp, model.num_features)
    margin = margin_of_tf(tmp, _const_array(model.idf), _const_array(model.weight),
                          model.intercept)
    return hashed.withColumn(out_col, sigmoid(margin)).drop(tmp)


def score_lemmas_as(df: DataFrame, models: dict[str, BucketModel],
                    lemmas_col: str = "lemmas") -> DataFrame:
    """Add one score column per named model, hashing the lemma list once."""
    if not models:
        raise ValueError("no models")
    tmp = "_tf_vec"
    first = next(iter(models.values()))
    out = hashed_tf(df, lemmas_col, tmp, first.num_features)
    for name, m in models.items():
        out = out.withColumn(name, sigmoid(margin_of_tf(
            tmp, _const_array(m.idf), _const_array(m.weight), m.intercept)))
    return out.drop(tmp)


def score_lemmas_multi(df: DataFrame, models: list[BucketModel],
                       lemmas_col: str = "lemmas") -> DataFrame:
    """One row per input row and model: adds ``model_tag`` and ``negative_proba``.

    The lemma list is hashed once; the models are stacked as constant arrays and
    each row is expanded to one row per model without a join.
    """
    if not models:
        raise ValueError("no models")
    tmp = "_tf_vec"
    hashed = hashed_tf(df, lemmas_col, tmp, models[0].num_features)
    per_model = F.array(*[
        F.struct(F.lit(m.tag).alias("model_tag"),
                 sigmoid(margin_of_tf(tmp, _const_array(m.idf), _const_array(m.weight),
                                      m.intercept)).alias("negative_proba"))
        for m in models])
    return (hashed.withColumn("_per_model", F.explode(per_model))
            .select("*", "_per_model.model_tag", "_per_model.negative_proba")
            .drop("_per_model", tmp))


def model_tags(weights: DataFrame) -> list[str]:
    """Tags of the models in a weight table."""
    return sorted(r.model_tag for r in weights.select("model_tag").distinct().collect())
