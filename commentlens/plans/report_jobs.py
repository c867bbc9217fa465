"""Jobs that score scraped comments with a published bucket model and report on them.

The comment set (one row per video, author and stripped comment) is scored by a
row-local expression (see ``operators.scoring``); every report is then a grouped
aggregate that Spark combines map-side before shuffling, so a video holding a
large share of the rows still spreads over all tasks.
"""

from __future__ import annotations

import os

import numpy as np

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from commentlens.functions.hashing import hashed_tf, sparse_parts, term_buckets, term_buckets_sql
from commentlens.functions.text import with_sql_classes
from commentlens.functions.stats import exact_auc, kernel_density, wilson_interval
from commentlens.operators.corpus import polar_corpus
from commentlens.operators.scoring import (
    BucketModel, model_tags, score_lemmas, score_lemmas_as, score_lemmas_multi, sigmoid)
from commentlens.plans.inputs import DEFAULT_MODEL, Inputs, is_negative
from commentlens.plans import text_jobs as text_jobs_sql
from commentlens.plans.text_jobs import distinct_lemmas
from commentlens.session import materialize, shared_dir


def negativity_summary(scored: DataFrame, by: list[str], n_name: str = "n_comments",
                       with_mean: bool = True, threshold: float = 0.5) -> DataFrame:
    """n, n_negative (score strictly above ``threshold``), their ratio and the mean score."""
    aggs = [F.count(F.lit(1)).alias(n_name),
            F.count(F.when(is_negative(threshold=threshold), 1)).alias("n_negative")]
    if with_mean:
        aggs.append(F.avg("negative_proba").alias("mean_score"))
    out = scored.groupBy(*by).agg(*aggs)
    cols = [*by, F.col(n_name).cast("long"), F.col("n_negative").cast("long"),
            (F.col("n_negative") / F.col(n_name)).alias("negative_share")]
    if with_mean:
        cols.append("mean_score")
    return out.select(*cols)


def score_comments_with_weights(spark: SparkSession, tables_dir: str,
                                model_tag: str = DEFAULT_MODEL) -> DataFrame:
    """Negative probability of every distinct scraped comment under a published model."""
    inp = Inputs(spark, tables_dir)
    scored = score_lemmas(inp.comment_lemmas(), inp.model(model_tag))
    return scored.select("scrape_id", "video_id", "n_tokens", "negative_proba")


def distinct_video_comments(spark: SparkSession, tables_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Write the comment set all per-video reports count, and return it as stored."""
    inp = Inputs(spark, tables_dir)
    path = os.path.join(out_dir or shared_dir(spark, "comment-set"), "comment_set")
    (inp.comment_set()
     .select("scrape_id", "video_id", "author", "comment", "scraped_at", "n_copies")
     .write.mode("overwrite").parquet(path))
    return spark.read.parquet(path)


def video_negativity_report(spark: SparkSession, tables_dir: str,
                            model_tag: str = DEFAULT_MODEL, threshold: float = 0.5) -> DataFrame:
    """Per video: distinct comments, those scored above ``threshold``, their share and the mean score."""
    scored = Inputs(spark, tables_dir).scored_comment_set(model_tag)
    return negativity_summary(scored, ["video_id"], threshold=threshold)


def video_negativity_interval(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    """Per video: the negative share of its comment set with a 95% Wilson interval.

    A video with two comments, one negative, has the same share as a large video
    that is steadily half negative; the interval tells them apart, and ranking
    by its lower end puts well-supported shares first.
    """
    summary = video_negativity_report(spark, tables_dir, threshold=threshold)
    lower, upper = wilson_interval(F.col("n_negative"), F.col("n_comments"))
    return summary.select("video_id", "n_comments", "n_negative", "negative_share",
                          lower.alias("lower"), upper.alias("upper"))


def author_negativity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per commenter across videos: comments, videos, negative ones, share, mean."""
    scored = Inputs(spark, tables_dir).scored_comment_set(keep=["video_id", "author"]).filter(
        F.col("author").isNotNull())
    # Distinct videos per author: first collapse to (author, video), both levels map-side.
    per_video = scored.groupBy("author", "video_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count(F.when(is_negative(), 1)).alias("_neg"),
        F.sum("negative_proba").alias("_sum"))
    agg = per_video.groupBy("author").agg(
        F.sum("_n").alias("n_comments"), F.count(F.lit(1)).alias("n_videos"),
        F.sum("_neg").alias("n_negative"), F.sum("_sum").alias("_sum"))
    return agg.select(
        "author", F.col("n_comments").cast("long"), F.col("n_videos").cast("long"),
        F.col("n_negative").cast("long"),
        (F.col("n_negative") / F.col("n_comments")).alias("negative_share"),
        (F.col("_sum") / F.col("n_comments")).alias("mean_score"))


def daily_negative_trend(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    """Per video and UTC posting day: comments, negative ones and their share."""
    scored = (Inputs(spark, tables_dir).scored_comment_set(keep=["video_id", "posted_at"])
              .filter(F.col("posted_at").isNotNull())
              .withColumn("day", F.to_date(F.convert_timezone(
                  F.current_timezone(), F.lit("UTC"), F.col("posted_at").cast("timestamp_ntz")))))
    return negativity_summary(scored, ["video_id", "day"], with_mean=False, threshold=threshold)


def top_negative_comments(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Each video's ``k`` most negative comments (ties: smaller scrape id first)."""
    scored = Inputs(spark, tables_dir).scored_comment_set(keep=["video_id", "raw_comment"])
    # A row_number() <= k filter lets Spark add a per-task group limit before the
    # shuffle, so a hot video sends at most k rows per task to its window.
    order = [F.col("negative_proba").desc(), F.col("scrape_id")]
    w = Window.partitionBy("video_id").orderBy(*order)
    local = scored.select("video_id", "scrape_id", "negative_proba",
                          F.col("raw_comment").alias("comment"))
    ranked = local.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("video_id", F.col("rank").cast("int"), "scrape_id",
                         "negative_proba", "comment")


def top_lemmas_in_negative_comments(spark: SparkSession, tables_dir: str,
                                    k: int = 20) -> DataFrame:
    """The ``k`` lemmas most used in each video's negative comments."""
    scored = Inputs(spark, tables_dir).scored_comment_set().filter(is_negative())
    counts = (scored.select("video_id", F.explode("lemmas").alias("lemma"))
              .groupBy("video_id", "lemma").agg(F.count(F.lit(1)).alias("n_occurrences")))
    w = Window.partitionBy("video_id").orderBy(F.col("n_occurrences").desc(), F.col("lemma"))
    return (counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("video_id", F.col("rank").cast("int"), "lemma",
                    F.col("n_occurrences").cast("long")))


def lemma_negativity_lift(spark: SparkSession, tables_dir: str,
                          min_comments: int = 50) -> DataFrame:
    """Lemmas far more frequent in negative comments than overall.

    lift = (n_negative / n_comments) / (K / N) over the comment set.
    """
    scored = materialize(Inputs(spark, tables_dir).scored_comment_set()
                         .select("scrape_id", "lemmas", "negative_proba")
                         .withColumn("_neg", F.when(is_negative(), 1).otherwise(0)))
    totals = scored.select(F.count(F.lit(1)).alias("N"), F.sum("_neg").alias("K"))
    n_all = totals.select("N").scalar()
    k_all = totals.select("K").scalar()
    per_comment = scored.select("scrape_id", "_neg", F.explode(F.array_distinct("lemmas")).alias("lemma"))
    per_lemma = per_comment.groupBy("lemma").agg(
        F.count(F.lit(1)).alias("n_comments"), F.sum("_neg").alias("n_negative"))
    base = k_all.cast("double") / n_all
    return (per_lemma.filter(F.col("n_comments") >= min_comments)
            .select("lemma", F.col("n_comments").cast("long"), F.col("n_negative").cast("long"),
                    F.when(k_all > 0, (F.col("n_negative") / F.col("n_comments")) / base)
                    .alias("lift")))


def model_agreement(spark: SparkSession, tables_dir: str, tag_a: str = "base-2048",
                    tag_b: str = "sparse-2048") -> DataFrame:
    """Per video: how often two models agree on negative, and how far scores move."""
    inp = Inputs(spark, tables_dir)
    paired = score_lemmas_as(inp.comment_set_lemmas(),
                             {"p_a": inp.model(tag_a), "p_b": inp.model(tag_b)})
    neg_a = is_negative("p_a")
    neg_b = is_negative("p_b")
    agg = paired.groupBy("video_id").agg(
        F.count(F.lit(1)).alias("n_comments"),
        F.count(F.when(neg_a & neg_b, 1)).alias("n_both_negative"),
        F.count(F.when(neg_a & ~neg_b, 1)).alias("n_only_a"),
        F.count(F.when(~neg_a & neg_b, 1)).alias("n_only_b"),
        F.avg(F.abs(F.col("p_a") - F.col("p_b"))).alias("mean_abs_diff"))
    return agg.select(
        "video_id", *[F.col(c).cast("long") for c in
                      ("n_comments", "n_both_negative", "n_only_a", "n_only_b")],
        ((F.col("n_comments") - F.col("n_only_a") - F.col("n_only_b"))
         / F.col("n_comments")).alias("agreement"),
        "mean_abs_diff")


def _bucket_effects(model: BucketModel) -> Column:
    """idf * weight of every bucket, as a constant array."""
    return F.lit(np.asarray([model.effect(b) for b in range(model.num_features)], dtype=np.float64))


def explain_negative_comments(spark: SparkSession, tables_dir: str, model_tag: str = DEFAULT_MODEL,
                              threshold: float = 0.5) -> DataFrame:
    """What each lemma of a negative comment adds to the comment's margin.

    The model's intercept and a comment's effects add up to its margin.
    """
    inp = Inputs(spark, tables_dir)
    negative = inp.scored_comment_set(model_tag).filter(is_negative(threshold=threshold))
    uses = (negative.select("scrape_id", "video_id", F.explode("lemmas").alias("lemma"))
            .groupBy("scrape_id", "video_id", "lemma").agg(F.count("*").alias("n_uses")))
    effect = F.element_at(_bucket_effects(inp.model(model_tag)), F.col("bucket") + 1)
    return term_buckets(uses, "lemma").select(
        "scrape_id", "video_id", "lemma", "n_uses", (F.col("n_uses") * effect).alias("effect"))


def separate_video_runs(spark: SparkSession, tables_dir: str, model_tag: str = DEFAULT_MODEL) -> DataFrame:
    """Every video scored as a run of its own: idf comes from that video's distinct comments.

    Document frequencies are counted per video and bucket and joined back on both, so that a
    video with many comments is spread over its buckets.
    """
    inp = Inputs(spark, tables_dir)
    model = inp.model(model_tag)
    texts = inp.comments.filter("comment != ''").select("video_id", "comment").distinct()
    texts = materialize(texts.withColumn("row", F.monotonically_increasing_id()))
    hashed = materialize(hashed_tf(inp.lemmas_of(texts, "comment", "row", ["video_id"]), "lemmas").select(
        "row", "video_id", sparse_parts("tf").alias("tf")))
    terms = hashed.select("row", "video_id", F.inline_outer(F.arrays_zip(
        F.col("tf.indices").alias("bucket"), F.col("tf.values").alias("uses"))))
    n_comments = hashed.groupBy("video_id").agg(F.count("*").alias("n"))
    found = terms.filter("bucket is not null").groupBy("video_id", "bucket").agg(F.count("*").alias("df"))
    weight = F.element_at(F.lit(np.asarray(model.weight, dtype=np.float64)), F.col("bucket") + 1)
    effects = found.join(n_comments, "video_id").select(
        "video_id", "bucket", (F.log((F.col("n") + 1) / (F.col("df") + 1)) * weight).alias("effect"))
    margin = F.coalesce(F.sum(F.col("uses") * F.col("effect")), F.lit(0.0)) + model.intercept
    scored = terms.join(effects, ["video_id", "bucket"], "left").groupBy("row", "video_id").agg(
        sigmoid(margin).alias("negative_proba"))
    return negativity_summary(scored, ["video_id"])


def strongest_model_terms(spark: SparkSession, tables_dir: str, k: int = 25,
                          model_tag: str = DEFAULT_MODEL) -> DataFrame:
    """Comment lemmas whose bucket pushes the model's score most toward negative
    (largest idf * weight) and toward positive (smallest)."""
    inp = Inputs(spark, tables_dir)
    model = inp.model(model_tag)
    effects = _bucket_effects(model)
    lemmas = (term_buckets(distinct_lemmas(inp), "lemma")
              .withColumn("effect", F.element_at(effects, F.col("bucket") + 1)))
    out = []
    for direction, order in (("negative", F.col("effect").desc()),
                             ("positive", F.col("effect").asc())):
        top = lemmas.orderBy(order, F.col("lemma")).limit(k)
        w = Window.orderBy(order, F.col("lemma"))
        out.append(top.select(F.lit(direction).alias("direction"),
                              F.row_number().over(w).cast("int").alias("rank"),
                              "lemma", F.col("bucket").cast("int"), "effect"))
    return out[0].unionByName(out[1])


def write_score_records(spark: SparkSession, tables_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Write one score record per comment as a table and as a text file of one
    full-precision number per line; return the table as read back."""
    scores = score_comments_with_weights(spark, tables_dir).select("scrape_id", "negative_proba")
    base = out_dir or shared_dir(spark, "scores")
    table = os.path.join(base, "score_table")
    text = os.path.join(base, "score_lines")
    scores.write.mode("overwrite").parquet(table)
    stored = spark.read.parquet(table)
    # Casting a double to text gives a decimal that reads back as the same double.
    stored.select(F.col("negative_proba").cast("string")).write.mode("overwrite").text(text)
    return stored


def incremental_score_merge(spark: SparkSession, tables_dir: str,
                            out_dir: str | None = None,
                            cutoff: str = "2026-04-01 00:00:00") -> DataFrame:
    """Score rows scraped before ``cutoff`` into a score table, then merge in only
    the scrape ids not yet stored from all rows.  Re-running the merge adds nothing."""
    inp = Inputs(spark, tables_dir)
    table = os.path.join(out_dir or shared_dir(spark, "score-merge"), "scores")
    model = inp.model()

    def scored(rows: DataFrame) -> DataFrame:
        lem = inp.lemmas_of(rows, "comment", "scrape_id")
        return score_lemmas(lem, model).select("scrape_id", "video_id", "negative_proba")

    first = inp.distinct_comments().filter(F.col("scraped_at") < F.lit(cutoff).cast("timestamp"))
    scored(first).write.mode("append").parquet(table)
    for _ in range(2):
        merge_new_scores(spark, inp.distinct_comments(), table, scored)
    return spark.read.parquet(table)


def merge_new_scores(spark: SparkSession, rows: DataFrame, table: str, score_fn) -> None:
    """Append scores of the rows whose scrape id the table does not hold yet."""
    stored = spark.read.parquet(table).select("scrape_id")
    fresh = rows.join(stored, "scrape_id", "left_anti")
    score_fn(fresh).write.mode("append").parquet(table)


def score_distribution_by_video(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violin numbers per video for the freshly scored comment set."""
    scored = Inputs(spark, tables_dir).scored_comment_set().select("video_id", "negative_proba")
    return kernel_density(scored, "negative_proba", ["video_id"])


def _scored_class_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class-file rows (empty texts too) scored under every published model.

    Rows sharing a post id are copies: the chain and scores run once per id and
    ``_copies`` says how many rows each result stands for.
    """
    inp = Inputs(spark, tables_dir)
    posts = inp.table("polar_posts")
    corpus = polar_corpus(posts)
    distinct = corpus.groupBy("doc_id").agg(
        F.first("text").alias("text"), F.first("label").alias("label"),
        F.count(F.lit(1)).alias("_copies"))
    lem = inp.lemmas_of(distinct, "text", "doc_id")
    models = [inp.model(tag) for tag in model_tags(inp.weights)]
    scored = score_lemmas_multi(lem, models)
    return scored


def auc_of_weight_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per published model: rows, negative rows and the exact ROC area of the
    negative probability as a detector of the negative class file."""
    scored = _scored_class_files(spark, tables_dir)
    auc = exact_auc(scored, "negative_proba", F.col("label") == 0, by=["model_tag"],
                    weight="_copies")
    return auc.select("model_tag", "n", F.col("n_positive").alias("n_negative"), "auc")


def weight_model_confusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per published model: hits and misses on the class files at threshold 0.5."""
    scored = _scored_class_files(spark, tables_dir)
    pred = is_negative()
    actual = F.col("label") == 0
    copies = F.col("_copies")
    agg = scored.groupBy("model_tag").agg(
        F.sum(F.when(pred & actual, copies).otherwise(0)).alias("tp"),
        F.sum(F.when(pred & ~actual, copies).otherwise(0)).alias("fp"),
        F.sum(F.when(~pred & ~actual, copies).otherwise(0)).alias("tn"),
        F.sum(F.when(~pred & actual, copies).otherwise(0)).alias("fn"))
    return agg.select(
        "model_tag", *[F.col(c).cast("long") for c in ("tp", "fp", "tn", "fn")],
        F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fp")).alias("precision"),
        F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fn")).alias("recall"))


# Reference SQL (DuckDB, tables as views by name) stating what the jobs above return.

COMMENT_SET_SQL = with_sql_classes("""
SELECT first(scrape_id ORDER BY scraped_at, scrape_id) AS scrape_id, video_id, author,
       stripped AS comment, min(scraped_at) AS scraped_at,
       CAST(count(DISTINCT scrape_id) AS BIGINT) AS n_copies
FROM (SELECT *, regexp_replace(comment, '^$WS+|$WS+$', '', 'g') AS stripped
      FROM video_comments WHERE comment IS NOT NULL)
WHERE stripped <> ''
GROUP BY video_id, author, stripped
""")

# Scores of every distinct scraped row under one published model, in SQL: the
# lemma chain, the bucket of every lemma occurrence, the sum of idf * weight.
_SCORED_CTES = """
model AS (SELECT bucket, idf, weight, intercept FROM model_weights WHERE model_tag = '$TAG'),
tf AS (
  SELECT o.scrape_id, b.bucket, CAST(count(*) AS DOUBLE) AS tf
  FROM lemma_occ o JOIN term_buckets b ON b.term = o.term GROUP BY o.scrape_id, b.bucket),
terms AS (
  SELECT t.scrape_id, list(t.tf * m.idf * m.weight ORDER BY t.bucket) AS terms
  FROM tf t JOIN model m ON m.bucket = t.bucket GROUP BY t.scrape_id),
scores AS (
  -- The intercept first, then tf * idf * weight bucket by bucket in ascending
  -- order, as the scoring expression adds them.
  SELECT l.scrape_id, l.video_id, CAST(len(l.lemmas) AS INTEGER) AS n_tokens, l.lemmas,
         1 / (1 + exp(-list_reduce(list_prepend((SELECT any_value(intercept) FROM model),
                                                coalesce(g.terms, [])), lambda a, x: a + x)))
           AS negative_proba
  FROM lemma_lists l LEFT JOIN terms g ON g.scrape_id = l.scrape_id),
scored_set AS (
  SELECT c.*, s.n_tokens, s.lemmas, s.negative_proba,
         s.negative_proba > 0.5 AND NOT isnan(s.negative_proba) AS negative
  FROM comment_set c JOIN scores s ON s.scrape_id = c.scrape_id)
"""


def scored_sql(select: str, tag: str = DEFAULT_MODEL) -> str:
    return text_jobs_sql.bucketed_sql("," + _SCORED_CTES.replace("$TAG", tag) + select)


WEIGHT_SCORES_SQL = scored_sql(
    "SELECT scrape_id, video_id, n_tokens, negative_proba FROM scores")

VIDEO_NEGATIVITY_SQL = scored_sql("""
SELECT video_id, CAST(count(*) AS BIGINT) AS n_comments,
       CAST(count(*) FILTER (WHERE negative) AS BIGINT) AS n_negative,
       count(*) FILTER (WHERE negative) / count(*) AS negative_share,
       avg(negative_proba) AS mean_score
FROM scored_set GROUP BY video_id
""")

# Wilson score interval of the per-video negative share, z = 1.959964 (95%).
VIDEO_NEGATIVITY_INTERVAL_SQL = scored_sql("""
SELECT video_id, n_comments, n_negative, p AS negative_share,
       (p + z * z / (2 * n)) / (1 + z * z / n)
         - z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)) / (1 + z * z / n) AS lower,
       (p + z * z / (2 * n)) / (1 + z * z / n)
         + z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)) / (1 + z * z / n) AS upper
FROM (SELECT video_id, CAST(count(*) AS BIGINT) AS n_comments,
             CAST(count(*) FILTER (WHERE negative) AS BIGINT) AS n_negative,
             count(*)::DOUBLE AS n,
             (count(*) FILTER (WHERE negative))::DOUBLE / count(*) AS p,
             1.959964 AS z
      FROM scored_set GROUP BY video_id)
""")

AUTHOR_NEGATIVITY_SQL = scored_sql("""
SELECT author, CAST(count(*) AS BIGINT) AS n_comments,
       CAST(count(DISTINCT video_id) AS BIGINT) AS n_videos,
       CAST(count(*) FILTER (WHERE negative) AS BIGINT) AS n_negative,
       count(*) FILTER (WHERE negative) / count(*) AS negative_share,
       avg(negative_proba) AS mean_score
FROM scored_set WHERE author IS NOT NULL GROUP BY author
""")

DAILY_TREND_SQL = scored_sql("""
SELECT s.video_id, CAST(timezone('UTC', r.posted_at) AS DATE) AS day,
       CAST(count(*) AS BIGINT) AS n_comments,
       CAST(count(*) FILTER (WHERE negative) AS BIGINT) AS n_negative,
       count(*) FILTER (WHERE negative) / count(*) AS negative_share
FROM scored_set s JOIN rows r ON r.scrape_id = s.scrape_id
WHERE r.posted_at IS NOT NULL GROUP BY 1, 2
""")

TOP_NEGATIVE_SQL = scored_sql("""
SELECT video_id, CAST(rank AS INTEGER) AS rank, scrape_id, negative_proba, comment FROM (
  SELECT s.video_id, s.scrape_id, s.negative_proba, r.comment,
         row_number() OVER (PARTITION BY s.video_id
                            ORDER BY s.negative_proba DESC, s.scrape_id) AS rank
  FROM scored_set s JOIN rows r ON r.scrape_id = s.scrape_id)
WHERE rank <= 10
""")

TOP_NEGATIVE_LEMMAS_SQL = scored_sql("""
SELECT video_id, CAST(rank AS INTEGER) AS rank, lemma, n_occurrences FROM (
  SELECT video_id, lemma, n_occurrences,
         row_number() OVER (PARTITION BY video_id ORDER BY n_occurrences DESC, lemma) AS rank
  FROM (SELECT video_id, lemma, CAST(count(*) AS BIGINT) AS n_occurrences
        FROM (SELECT video_id, unnest(lemmas) AS lemma FROM scored_set WHERE negative)
        GROUP BY video_id, lemma))
WHERE rank <= 20
""")

LEMMA_LIFT_SQL = scored_sql("""
, totals AS (SELECT count(*) AS n, count(*) FILTER (WHERE negative) AS k FROM scored_set),
per_lemma AS (
  SELECT lemma, count(*) AS n_comments, count(*) FILTER (WHERE negative) AS n_negative
  FROM (SELECT DISTINCT scrape_id, negative, unnest(lemmas) AS lemma FROM scored_set)
  GROUP BY lemma)
SELECT lemma, CAST(n_comments AS BIGINT) AS n_comments, CAST(n_negative AS BIGINT) AS n_negative,
       CASE WHEN k = 0 THEN NULL ELSE (n_negative / n_comments) / (k / n) END AS lift
FROM per_lemma, totals WHERE n_comments >= 50
""")

STRONGEST_TERMS_SQL = scored_sql("""
SELECT direction, CAST(rank AS INTEGER) AS rank, lemma, bucket, effect FROM (
  SELECT 'negative' AS direction, term AS lemma, bucket, effect,
         row_number() OVER (ORDER BY effect DESC, term) AS rank
  FROM (SELECT b.term, b.bucket, coalesce(m.idf * m.weight, 0) AS effect
        FROM term_buckets b LEFT JOIN model m ON m.bucket = b.bucket)
  UNION ALL
  SELECT 'positive', term, bucket, effect, row_number() OVER (ORDER BY effect ASC, term)
  FROM (SELECT b.term, b.bucket, coalesce(m.idf * m.weight, 0) AS effect
        FROM term_buckets b LEFT JOIN model m ON m.bucket = b.bucket))
WHERE rank <= 25
""")

SCORE_RECORDS_SQL = scored_sql("SELECT scrape_id, negative_proba FROM scores")

MERGED_SCORES_SQL = scored_sql("SELECT scrape_id, video_id, negative_proba FROM scores")

VIDEO_SCORE_DENSITY_SQL = scored_sql("""
, stats AS (
  SELECT video_id, count(*) AS n, avg(negative_proba) AS mean, stddev_samp(negative_proba) AS sd,
         min(negative_proba) AS lo, max(negative_proba) AS hi,
         quantile_cont(negative_proba, 0.75) - quantile_cont(negative_proba, 0.25) AS iqr
  FROM scored_set GROUP BY video_id),
bw AS (
  SELECT *, CASE WHEN sd IS NULL OR sd = 0 THEN NULL
                 ELSE 1.06 * (CASE WHEN iqr > 0 THEN least(sd, iqr / 1.34) ELSE sd END)
                      * pow(n, -0.2) END AS bandwidth
  FROM stats),
grid AS (SELECT *, unnest(range(101)) AS point FROM bw)
SELECT g.video_id, CAST(g.point AS INTEGER) AS point, CAST(g.n AS BIGINT) AS n, g.mean,
       g.bandwidth, g.lo + g.point * (g.hi - g.lo) / 100 AS x,
       sum(exp(-pow(((g.lo + g.point * (g.hi - g.lo) / 100) - s.negative_proba) / g.bandwidth, 2) / 2)
           / (g.n * g.bandwidth * sqrt(2 * pi()))) AS density
FROM grid g JOIN scored_set s ON s.video_id = g.video_id
GROUP BY g.video_id, g.point, g.n, g.mean, g.bandwidth, g.lo, g.hi
""")

MODEL_AGREEMENT_SQL = text_jobs_sql.bucketed_sql("""
, weights AS (SELECT model_tag, bucket, idf * weight AS effect, intercept FROM model_weights),
margins AS (
  SELECT w.model_tag, o.scrape_id, sum(w.effect) AS margin
  FROM lemma_occ o JOIN term_buckets b ON b.term = o.term
  JOIN weights w ON w.bucket = b.bucket GROUP BY w.model_tag, o.scrape_id),
pairs AS (
  SELECT c.video_id, c.scrape_id,
         1 / (1 + exp(-((SELECT any_value(intercept) FROM weights WHERE model_tag = 'base-2048')
                        + coalesce(a.margin, 0)))) AS p_a,
         1 / (1 + exp(-((SELECT any_value(intercept) FROM weights WHERE model_tag = 'sparse-2048')
                        + coalesce(b.margin, 0)))) AS p_b
  FROM comment_set c
  LEFT JOIN margins a ON a.scrape_id = c.scrape_id AND a.model_tag = 'base-2048'
  LEFT JOIN margins b ON b.scrape_id = c.scrape_id AND b.model_tag = 'sparse-2048')
SELECT video_id, CAST(count(*) AS BIGINT) AS n_comments,
       CAST(count(*) FILTER (WHERE p_a > 0.5 AND p_b > 0.5) AS BIGINT) AS n_both_negative,
       CAST(count(*) FILTER (WHERE p_a > 0.5 AND NOT p_b > 0.5) AS BIGINT) AS n_only_a,
       CAST(count(*) FILTER (WHERE NOT p_a > 0.5 AND p_b > 0.5) AS BIGINT) AS n_only_b,
       count(*) FILTER (WHERE (p_a > 0.5) = (p_b > 0.5)) / count(*) AS agreement,
       avg(abs(p_a - p_b)) AS mean_abs_diff
FROM pairs GROUP BY video_id
""")

# Class-file rows scored under every published model (chain over the post text).
_CLASS_FILE_SCORES = """
, posts AS (
  SELECT post_id, coalesce(text, '') AS text,
         CASE source_file WHEN 'positive.csv' THEN 1 ELSE 0 END AS label
  FROM polar_posts WHERE source_file IN ('positive.csv', 'negative.csv')),
post_tokens AS (
  SELECT DISTINCT p.post_id, list_filter(regexp_split_to_array(
             lower(regexp_replace(p.text, '[^$ALPHA]+', ' ', 'g')), ' '),
           lambda t: t <> '' AND NOT list_contains(stop.words, t)) AS tokens
  FROM posts p, stop),
post_occ AS (
  SELECT post_id, coalesce(b.lemma, t.token) AS term
  FROM (SELECT post_id, unnest(tokens) AS token FROM post_tokens) t
  LEFT JOIN best b ON b.form = t.token),
$POST_BUCKETS,
tags AS (SELECT model_tag, any_value(intercept) AS intercept FROM model_weights GROUP BY model_tag),
post_tf AS (
  SELECT o.post_id, pb.bucket, CAST(count(*) AS DOUBLE) AS tf
  FROM post_occ o JOIN post_buckets pb ON pb.term = o.term GROUP BY o.post_id, pb.bucket),
post_scores AS (
  -- Summed like the scoring expression: the intercept first, then tf * idf * weight
  -- bucket by bucket in ascending order, so equal lemma lists get equal scores.
  SELECT g.model_tag, p.post_id, p.label,
         1 / (1 + exp(-list_reduce(list_prepend(g.intercept, coalesce(
           (SELECT list(t.tf * w.idf * w.weight ORDER BY t.bucket)
            FROM post_tf t JOIN model_weights w ON w.bucket = t.bucket
            WHERE t.post_id = p.post_id AND w.model_tag = g.model_tag), [])),
           lambda a, x: a + x))) AS s
  FROM posts p CROSS JOIN tags g)
"""


def _class_file_sql(select: str) -> str:
    buckets = term_buckets_sql("post_occ").replace("term_buckets AS", "post_buckets AS")
    for name in ("hx", "blocks", "mixed", "body", "tailed", "f1", "f2"):
        buckets = buckets.replace(f"{name} AS (", f"p_{name} AS (").replace(
            f"FROM {name})", f"FROM p_{name})")
    return text_jobs_sql.bucketed_sql(_CLASS_FILE_SCORES.replace("$POST_BUCKETS", buckets) + select)


WEIGHT_MODEL_CONFUSION_SQL = _class_file_sql("""
SELECT model_tag,
       CAST(count(*) FILTER (WHERE s > 0.5 AND label = 0) AS BIGINT) AS tp,
       CAST(count(*) FILTER (WHERE s > 0.5 AND label = 1) AS BIGINT) AS fp,
       CAST(count(*) FILTER (WHERE NOT s > 0.5 AND label = 1) AS BIGINT) AS tn,
       CAST(count(*) FILTER (WHERE NOT s > 0.5 AND label = 0) AS BIGINT) AS fn,
       CASE WHEN count(*) FILTER (WHERE s > 0.5) = 0 THEN NULL ELSE
         count(*) FILTER (WHERE s > 0.5 AND label = 0) / count(*) FILTER (WHERE s > 0.5) END
         AS precision,
       CASE WHEN count(*) FILTER (WHERE label = 0) = 0 THEN NULL ELSE
         count(*) FILTER (WHERE s > 0.5 AND label = 0) / count(*) FILTER (WHERE label = 0) END
         AS recall
FROM post_scores GROUP BY model_tag
""")

WEIGHT_MODEL_AUC_SQL = _class_file_sql("""
, ranked AS (SELECT model_tag, label, rank() OVER (PARTITION BY model_tag ORDER BY s) AS r,
                    count(*) OVER (PARTITION BY model_tag, s) AS ties
             FROM post_scores)
SELECT model_tag, CAST(count(*) AS BIGINT) AS n,
       CAST(count(*) FILTER (WHERE label = 0) AS BIGINT) AS n_negative,
       CASE WHEN count(*) FILTER (WHERE label = 0) = 0 OR count(*) FILTER (WHERE label = 1) = 0
            THEN NULL ELSE
         (sum(r + (ties - 1) / 2.0) FILTER (WHERE label = 0)
          - count(*) FILTER (WHERE label = 0) * (count(*) FILTER (WHERE label = 0) + 1) / 2.0)
         / (count(*) FILTER (WHERE label = 0) * count(*) FILTER (WHERE label = 1)) END AS auc
FROM ranked GROUP BY model_tag
""")
