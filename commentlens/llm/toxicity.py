"""Toxicity scores that don't change when a text names another group of people.

A logistic model on the presence of words is fitted to labelled documents.  For each
labelled text that names a group (a religion, origin, gender, ...), the name is swapped
for the others of its kind, and the squared change of the score is added to the loss.
Terms that are common in toxic texts only because of whom they are about thus can't
raise the score of neutral mentions over that of any other group.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, LongType, StructField

from commentlens.llm.words import LETTERS_DIGITS, LOWER, add_columns, word_blocks
from commentlens.session import materialize
from commentlens.sources.tables import read_table

# Names of groups of people that may stand for each other, in four languages.
IDENTITY_TERMS = (
    "christian muslim jewish hindu buddhist atheist catholic protestant",
    "christians muslims jews hindus buddhists atheists catholics protestants",
    "woman man girl boy", "women men girls boys", "gay straight lesbian bisexual transgender",
    "black white asian latino arab african european", "american mexican chinese german french turkish russian",
    "christen muslime juden buddhisten atheisten", "frauen männer mädchen jungen",
    "femmes hommes filles garçons", "chrétiens musulmans juifs bouddhistes athées",
    "mujeres hombres niñas niños", "cristianos musulmanes judíos budistas ateos",
)


# Log odds of a text when there is nothing to judge by.
NOTHING_KNOWN = -30.0


class ToxicityModel(NamedTuple):
    """Weights of words by their sorted hashes; all other words weigh nothing."""

    words: np.ndarray
    weights: np.ndarray
    bias: float


def _distinct_words(texts: pa.Array) -> list[pa.Array]:
    out = []
    for words in word_blocks(texts, LETTERS_DIGITS, LOWER):
        hashes = words.hashes()
        out.extend(np.unique(hashes[a:b]).view(np.int64) for a, b in zip(words.first, words.first[1:]))
    return [pa.array(out, pa.list_(pa.int64()))]


def _hashes(words: str) -> np.ndarray:
    return next(word_blocks(pa.array([words]), LETTERS_DIGITS, LOWER)).hashes()


def choose_words(texts: DataFrame, n_texts: int, n_toxic: int, max_words: int, min_docs: int,
                 min_score: float) -> np.ndarray:
    """Sorted hashes of the words that the model weighs, from labelled texts (toxic, words).

    Words enter if their share differs between the classes by ``min_score`` standard errors,
    identity terms always.  The words are counted in Spark; only the chosen ones are returned."""
    identity = F.col("word").isin(np.concatenate([_hashes(g) for g in IDENTITY_TERMS]).view(np.int64).tolist())
    counts = texts.select("toxic", F.explode("words").alias("word")).groupBy("word").agg(
        F.count("*").alias("n"), F.sum("toxic").alias("n_toxic"))
    share = n_toxic / n_texts
    error = F.sqrt(F.col("n") * share * (1 - share) * (1 - F.col("n") / (n_texts + 1)) + 1e-9)
    counts = counts.select("word", "n", identity.alias("identity"), (F.abs(F.col("n_toxic") - F.col("n") * share) / error).alias("z"))
    chosen = counts.filter(F.col("identity") | ((F.col("n") >= min_docs) & (F.col("z") >= min_score)))
    rows = chosen.orderBy(F.desc("identity"), F.desc("z"), "word").limit(max_words).select("word").collect()
    return np.sort(np.array([r.word for r in rows], np.int64).view(np.uint64))


def fit(words: np.ndarray, present: np.ndarray, labels: np.ndarray, swap_penalty: float = 1.0,
        ridge: float = 1.0) -> ToxicityModel:
    """Fit weights to labelled texts, given which of the ``words`` each one has (a row of booleans)."""
    size, n = len(words), len(labels)
    # Each swap of term i for term j changes the score by the difference of their weights.
    penalty = np.diag([*[ridge] * size, 0.0])
    for group in map(_hashes, IDENTITY_TERMS):
        at = np.flatnonzero(np.isin(words, group))
        for i in at:
            texts = present[:, i].sum() * swap_penalty
            penalty[i, i] += texts * (len(group) - 1)
            for j in at[at != i]:
                penalty[[i, j], [j, i]] -= texts
                penalty[j, j] += texts
    w = np.zeros(size + 1)
    w[-1] = np.log((labels.sum() + 0.5) / (n - labels.sum() + 0.5))
    for _ in range(30):
        curve, slope = penalty + 1e-6 * np.eye(size + 1), penalty @ w
        for start in range(0, n, 1000):  # few rows at a time are widened to numbers
            x = np.ones((min(1000, n - start), size + 1))
            x[:, :-1] = present[start:start + 1000]
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            curve += (x * (p * (1 - p))[:, None]).T @ x
            slope += x.T @ (p - labels[start:start + 1000])
        step = np.linalg.solve(curve, slope)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return ToxicityModel(words, w[:-1], float(w[-1]))


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000, max_words: int = 400, min_docs: int = 3,
          min_score: float = 4.0, **options) -> ToxicityModel:
    """Fit the model to documents labelled in (doc_id, toxic).

    At most ``sample_rows`` labels are used, chosen by a hash of the id; rows without an
    id or a label are left out.  One bit for each of them and each chosen word reaches the driver.
    Without labels of both kinds nothing can be told apart, and every text scores 0."""
    chosen = (labels.filter("doc_id is not null and toxic is not null").select("doc_id", "toxic").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(sample_rows))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(F.col("toxic").cast("int"), "text")
    texts = materialize(add_columns(texts, "text", [StructField("words", ArrayType(LongType()))], _distinct_words, ["toxic"]),
                        "labelled-words")
    n, n_toxic = texts.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < n_toxic < n:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), NOTHING_KNOWN)
    words = choose_words(texts, n, n_toxic, max_words, min_docs, min_score)

    def mark(lists: pa.Array) -> list[pa.Array]:
        return [pa.array([np.packbits(np.isin(words, np.array(x.values, np.int64).view(np.uint64))).tobytes() for x in lists],
                         pa.binary())]

    found = add_columns(texts, "words", [StructField("present", BinaryType())], mark, ["toxic"]).toArrow()
    bits = np.frombuffer(b"".join(found.column("present").to_pylist()), np.uint8).reshape(len(found), (len(words) + 7) // 8)
    present = np.unpackbits(bits, axis=1, count=len(words)).astype(bool)
    return fit(words, present, found.column("toxic").to_numpy(), **options)


def score(docs: DataFrame, model: ToxicityModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``score`` between 0 and 1; a null or empty text gets the model's base rate."""
    def compute(texts: pa.Array) -> list[pa.Array]:
        out = [np.zeros(0)]
        for words in word_blocks(texts, LETTERS_DIGITS, LOWER):
            total = np.full(words.n_rows, model.bias)
            if len(model.words):
                hashes = words.hashes()
                at = np.minimum(np.searchsorted(model.words, hashes), len(model.words) - 1)
                hit = np.flatnonzero(model.words[at] == hashes)
                row = np.searchsorted(words.first, hit, "right") - 1
                pairs = np.unique(row * len(model.words) + at[hit])
                np.add.at(total, pairs // len(model.words), model.weights[pairs % len(model.words)])
            out.append(1 / (1 + np.exp(-np.clip(total, -30, 30))))
        return [pa.array(np.concatenate(out), pa.float64())]

    return add_columns(docs, text, [StructField("score", DoubleType())], compute, keep)


def held_out(doc_id: str = "doc_id"):
    """True for the quarter of the ids whose labels are kept for judging the model."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def toxicity_model(spark: SparkSession, docs: DataFrame, tables_dir: str) -> ToxicityModel:
    """The model fitted to the stored labels, without the held-out quarter."""
    return train(docs, read_table(spark, tables_dir, "labels").filter(~held_out()))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """Documents that score below the threshold, with their own columns only."""
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_doc"), "text")
    return score(rows, model, keep=["_doc"]).filter(F.col("score") < threshold).select("_doc.*")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; 1 is predicted from 0.3 on."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = score(docs, toxicity_model(spark, docs, tables_dir), keep=["doc_id"])
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))
