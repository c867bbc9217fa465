"""Jobs that train, evaluate, save and apply the negativity classifier."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StringIndexer
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentlens.functions.hashing import explode_sparse, hashed_tf
from commentlens.functions.stats import compare_auc, exact_auc, kernel_density
from commentlens.operators import corpus as C
from commentlens.operators.comments import distinct_scrapes
from commentlens.operators.model import (
    MAX_ITER, TOL, LemmaChain, NegativityModel, coefficient_rows, feature_stages,
    fit_negativity_model)
from commentlens.plans.corpus_jobs import prepare_training_corpus
from commentlens.operators.scoring import load_bucket_model, score_lemmas
from commentlens.operators.store import read_store, store_unique
from commentlens.plans.inputs import Inputs
from commentlens.plans.report_jobs import negativity_summary
from commentlens.session import materialize, shared_dir
from commentlens.sources.dumps import write_score_list
from commentlens.sources.tables import read_table
from commentlens.sources.textfiles import read_csv_header

REG_GRID = (0.001, 0.01, 0.1, 1.0)


def prepared_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training corpus (doc_id, corpus, label, text, lemmas, split) of the tables as they are now."""
    return prepare_training_corpus(spark, tables_dir, os.path.join(shared_dir(spark, "model"), "prepared_corpus"))


def text_chain(spark: SparkSession, tables_dir: str) -> LemmaChain:
    """The text settings of a tables folder, with a copy of its lexicon as it is now."""
    inp = Inputs(spark, tables_dir)
    lexicon = os.path.join(shared_dir(spark, "text-settings"), "lexicon")
    inp.lexicon.write.parquet(lexicon)
    return LemmaChain(inputCol="text", outputCol="lemmas", stopWords=inp.stopwords,
                      alphabet=inp.alphabet, lexiconPath=lexicon)


def trained_model(spark: SparkSession, tables_dir: str, prepared: DataFrame | None = None) -> NegativityModel:
    """Train on the tables as they are now and save the model with its text settings."""
    prepared = prepared_corpus(spark, tables_dir) if prepared is None else prepared
    train = prepared.filter(F.col("split") == "train").select("lemmas", "label")
    model = fit_negativity_model(train, text_chain(spark, tables_dir))
    model.save(os.path.join(shared_dir(spark, "model"), "negativity_model"))
    return model


def _scored_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepared = prepared_corpus(spark, tables_dir)
    model = trained_model(spark, tables_dir, prepared)
    return model.score_lemmas(prepared.filter(F.col("split") == "test"))


def train_negativity_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train from both corpora, save with its text settings, report split sizes,
    the negative class index and the held-out ROC area."""
    prepared = prepared_corpus(spark, tables_dir)
    model = trained_model(spark, tables_dir, prepared)
    sizes = prepared.groupBy().agg(
        F.count(F.when(F.col("split") == "train", 1)).alias("n_train"),
        F.count(F.when(F.col("split") == "test", 1)).alias("n_test"))
    auc = exact_auc(model.score_lemmas(prepared.filter(F.col("split") == "test")),
                    "negative_proba", F.col("label") == 0)
    return sizes.select(
        F.col("n_train").cast("long"), F.col("n_test").cast("long"),
        F.lit(float(model.negative_index)).alias("negative_index"),
        auc.select("auc").scalar().alias("test_auc"))


def evaluate_model_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC area of the model's negative probability on the held-out rows."""
    auc = exact_auc(_scored_test(spark, tables_dir), "negative_proba", F.col("label") == 0)
    return auc.select(F.col("n").alias("n_test"), F.col("n_positive").alias("n_negative"), "auc")


def holdout_calibration(spark: SparkSession, tables_dir: str, bins: int = 10) -> DataFrame:
    """Mean score against the observed negative rate in ten score bins."""
    scored = _scored_test(spark, tables_dir)
    b = F.least(F.floor(F.col("negative_proba") * bins), F.lit(bins - 1)).cast("int")
    return (scored.groupBy(b.alias("bin"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg("negative_proba").alias("mean_score"),
                 F.avg(F.when(F.col("label") == 0, 1.0).otherwise(0.0)).alias("negative_rate"))
            .select("bin", F.col("n").cast("long"), "mean_score", "negative_rate"))


def auc_on_unseen_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out ROC area over all test rows, and over those whose lemmas no training row has.

    Reposts put the same text into both parts of the corpus; the gap between the two areas is
    what the model owes to having seen them.
    """
    prepared = prepared_corpus(spark, tables_dir)
    model = trained_model(spark, tables_dir, prepared)
    known = prepared.filter("split = 'train'").select("lemmas").distinct().withColumn("seen", F.lit(True))
    test = model.score_lemmas(prepared.filter("split = 'test'")).select("lemmas", "label", "negative_proba")
    scored = materialize(test.join(known, "lemmas", "left").select(
        "label", "negative_proba", F.coalesce("seen", F.lit(False)).alias("seen")))
    area = lambda rows: exact_auc(rows, "negative_proba", F.col("label") == 0).select("auc").scalar()
    return scored.agg(F.count("*").alias("n_test"), F.count_if("seen").alias("n_seen")).select(
        "n_test", "n_seen", area(scored).alias("auc_all"), area(scored.filter("not seen")).alias("auc_unseen"))


def tfidf_train_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document frequency and idf of every bucket over the training rows."""
    train = (prepared_corpus(spark, tables_dir).filter(F.col("split") == "train")
             .select("lemmas"))
    n_docs = train.select(F.count(F.lit(1))).scalar()
    tf = hashed_tf(train, "lemmas", "_tf").select(explode_sparse("_tf", "bucket", "tf"))
    doc_freq = tf.groupBy("bucket").agg(F.count(F.lit(1)).alias("df"))
    buckets = spark.range(2048).select(F.col("id").cast("int").alias("bucket"))
    out = buckets.join(doc_freq, "bucket", "left").withColumn(
        "df", F.coalesce(F.col("df"), F.lit(0)).cast("long"))
    return out.select("bucket", "df", F.log((n_docs + 1) / (F.col("df") + 1)).alias("idf"))


def fit_logistic_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficient of every bucket (and -1 for the intercept) of the fitted classifier."""
    rows = coefficient_rows(trained_model(spark, tables_dir))
    return spark.createDataFrame(rows, "bucket int, coefficient double")


def export_trained_weights(spark: SparkSession, tables_dir: str, tag: str = "trained-2048",
                           tolerance: float = 1e-9) -> DataFrame:
    """The trained classifier as a table of idf and weight per bucket.

    Both the model and the stored table score every distinct scraped comment; the job fails if
    any two scores differ by more than ``tolerance``.
    """
    model = trained_model(spark, tables_dir)
    weights = model.bucket_model(tag)
    rows = [(tag, bucket, idf, weight, weights.intercept)
            for bucket, (idf, weight) in enumerate(zip(weights.idf, weights.weight))]
    table = materialize(spark.createDataFrame(
        rows, "model_tag string, bucket int, idf double, weight double, intercept double"), "trained-weights")
    by_model = model.score_lemmas(_distinct_comment_lemmas(spark, tables_dir), "by_model")
    both = score_lemmas(by_model, load_bucket_model(table, tag), out_col="by_table")
    n_apart = both.filter(~(F.abs(F.col("by_model") - F.col("by_table")) <= tolerance)).count()
    if n_apart:
        raise ValueError(f"{n_apart} comments are scored differently by the exported table")
    return table


def score_with_saved_model(comments: DataFrame, model_path: str, text: str, path: str) -> DataFrame:
    """Score ``comments`` with a saved model and its own text settings; one record a row is written to ``path``."""
    model = NegativityModel.load(model_path)
    scored = model.score_text(comments.withColumnRenamed(text, model.chain.getInputCol()))
    scored.select(*(c for c in comments.columns if c != text), "lemmas", "negative_proba").write.parquet(path)
    return comments.sparkSession.read.parquet(path)


def score_comments_with_lexicon_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comments of another site, scored with the saved model's alphabet, stop list and lexicon.

    That site numbers its comments anew in every import, so both numbers identify a comment.
    """
    base = shared_dir(spark, "forum-scores")
    model_path = os.path.join(base, "model")
    trained_model(spark, tables_dir).save(model_path)
    comments = read_table(spark, tables_dir, "forum_comments").select("comment_id", "import_no", "comment")
    return score_with_saved_model(distinct_scrapes(comments, ["comment_id", "import_no"]), model_path,
                                  "comment", os.path.join(base, "scores"))


def score_comment_file(spark: SparkSession, csv_file: str, model_path: str, out_dir: str | None = None) -> DataFrame:
    """Score a CSV file with the header ``comment``, given nothing but the folder of a saved model.

    One record per comment of the file is written: the comment, ``n_tokens`` and ``negative_proba``.
    """
    model = NegativityModel.load(model_path)
    text = model.chain.getInputCol()
    scored = model.score_text(read_csv_header(spark, csv_file, f"`{text}` string"))
    path = os.path.join(out_dir or shared_dir(spark, "file-scores"), "scores")
    scored.select(F.col(text).alias("comment"), "n_tokens", "negative_proba").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def compare_scorers_on_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the trained model ranks the held-out texts better than each other scorer does.

    The others are the published models, and ``batch_idf``: the trained weights with document
    frequencies of the held-out texts themselves.
    """
    prepared = prepared_corpus(spark, tables_dir)
    model = trained_model(spark, tables_dir, prepared)
    test = prepared.filter("split = 'test'").groupBy("corpus", "doc_id").agg(
        F.first("label").alias("label"), F.first("lemmas").alias("lemmas"))
    scored = materialize(model.score_lemmas(test, "trained").select("label", "lemmas", "trained"), "held-out")
    weights = Inputs(spark, tables_dir).weights
    tags = sorted(r.model_tag for r in weights.select("model_tag").distinct().collect())
    by_scorer = [("batch_idf", model.score_lemmas_batch_idf(scored))]
    by_scorer += [(tag, score_lemmas(scored, load_bucket_model(weights, tag))) for tag in tags]
    rows = reduce(DataFrame.union, [df.select(F.lit(name).alias("scorer"), "label", "negative_proba", "trained")
                                    for name, df in by_scorer])
    found = compare_auc(rows, "negative_proba", "trained", F.col("label") == 0, ["scorer"])
    return found.select("scorer", F.col("n_positive").alias("n_negative"), F.col("n_negative").alias("n_positive"), "auc",
                        F.col("auc_other").alias("auc_trained"), "difference", "lower", "upper")


def _distinct_comment_lemmas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Inputs(spark, tables_dir).comment_lemmas()


def score_comments_with_model(spark: SparkSession, tables_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """Negative probability of every distinct scraped comment (training idf);
    one score record per comment is written."""
    model = trained_model(spark, tables_dir)
    scored = model.score_lemmas(_distinct_comment_lemmas(spark, tables_dir)).select(
        "scrape_id", "video_id", "n_tokens", "negative_proba")
    path = os.path.join(out_dir or shared_dir(spark, "model-scores"), "scores")
    scored.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def score_comments_batch_idf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores with idf refitted on the comments being scored (the model's weights)."""
    model = trained_model(spark, tables_dir)
    lemmas = materialize(_distinct_comment_lemmas(spark, tables_dir)
                         .select("scrape_id", "video_id", "lemmas"))
    return model.score_lemmas_batch_idf(lemmas).select("scrape_id", "video_id", "negative_proba")


def save_and_reload_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of the in-memory model next to those of a copy saved (twice, over
    the same path) and loaded back in a new session."""
    model = trained_model(spark, tables_dir)
    base = shared_dir(spark, "saved-model")
    path = os.path.join(base, "model")
    model.save(path)
    model.save(path)
    lemmas_path = os.path.join(base, "lemmas")
    (_distinct_comment_lemmas(spark, tables_dir).select("scrape_id", "lemmas")
     .write.mode("overwrite").parquet(lemmas_path))
    other = spark.newSession()
    loaded = NegativityModel(PipelineModel.read().session(other).load(path))
    a = model.score_lemmas(spark.read.parquet(lemmas_path), "p_saved").select("scrape_id", "p_saved")
    loaded_path = os.path.join(base, "loaded_scores")
    (loaded.score_lemmas(other.read.parquet(lemmas_path), "p_loaded")
     .select("scrape_id", "p_loaded").write.mode("overwrite").parquet(loaded_path))
    return a.join(spark.read.parquet(loaded_path), "scrape_id")


def regularization_search(spark: SparkSession, tables_dir: str,
                          grid: tuple[float, ...] = REG_GRID) -> DataFrame:
    """Three-fold cross-validated ROC area per penalty strength; folds come from
    the split hash (0-22, 23-45, 46-69) of the training rows."""
    bucket = C.split_bucket("doc_id")
    train = (prepared_corpus(spark, tables_dir).filter(F.col("split") == "train")
             .withColumn("fold", F.when(bucket <= 22, 0).when(bucket <= 45, 1).otherwise(2))
             .select("lemmas", "label", "fold"))
    train = materialize(train)
    lr = LogisticRegression(featuresCol="features", labelCol="indexedLabel",
                            maxIter=MAX_ITER, tol=TOL, elasticNetParam=0.0)
    pipeline = Pipeline(stages=[*feature_stages(),
                                StringIndexer(inputCol="label", outputCol="indexedLabel"), lr])
    params = ParamGridBuilder().addGrid(lr.regParam, list(grid)).build()
    evaluator = BinaryClassificationEvaluator(labelCol="indexedLabel",
                                              rawPredictionCol="rawPrediction",
                                              metricName="areaUnderROC", numBins=0)
    cv = CrossValidator(estimator=pipeline, estimatorParamMaps=params, evaluator=evaluator,
                        foldCol="fold", parallelism=4)
    fitted = cv.fit(train)
    results = [(float(pm[lr.regParam]), float(m)) for pm, m in zip(params, fitted.avgMetrics)]
    best = max(results, key=lambda r: (r[1], r[0]))
    rows = [(reg, auc, reg == best[0]) for reg, auc in results]
    return spark.createDataFrame(rows, "reg_param double, mean_auc double, chosen boolean")


def score_comment_store(spark: SparkSession, tables_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Score every text of the unique comment store with the trained weights and
    idf refitted on the store; write a score table and one score per line."""
    model = trained_model(spark, tables_dir)
    inp = Inputs(spark, tables_dir)
    base = out_dir or shared_dir(spark, "store-scores")
    store_path = os.path.join(base, "comment_store")
    store_unique(inp.comments, store_path)
    store = read_store(spark, store_path)
    store = materialize(store.withColumn("row", F.monotonically_increasing_id()))
    lemmas = materialize(inp.lemmas_of(store, "comment", "row"))
    scored = model.score_lemmas_batch_idf(lemmas).select("comment", "n_tokens", "negative_proba")
    table = os.path.join(base, "score_table")
    scored.write.mode("overwrite").parquet(table)
    stored = spark.read.parquet(table)
    write_score_list(stored, os.path.join(base, "score_lines"))
    return stored


def end_to_end_video_run(spark: SparkSession, tables_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """From stored pages and the labelled corpora: train and save the model, store
    the extracted comments uniquely, score every video's distinct comments, write
    the score records, the per-video report and the score distribution."""
    from commentlens.plans.page_jobs import page_comment_set

    base = out_dir or shared_dir(spark, "video-run")
    model = trained_model(spark, tables_dir)
    model.save(os.path.join(base, "negativity_model"))
    comments = materialize(page_comment_set(spark, tables_dir).withColumn("row", F.monotonically_increasing_id()))
    store_unique(comments, os.path.join(base, "comment_store"))
    lem = Inputs(spark, tables_dir).lemmas_of(comments, "comment", "row")
    scores_path = os.path.join(base, "scores")
    (model.score_lemmas(lem).select("video_id", "comment", "n_tokens", "negative_proba")
     .write.mode("overwrite").parquet(scores_path))
    scores = spark.read.parquet(scores_path)
    write_score_list(scores, os.path.join(base, "score_lines"))
    kernel_density(scores, "negative_proba", ["video_id"]).write.mode("overwrite").parquet(
        os.path.join(base, "distribution"))
    report_path = os.path.join(base, "report")
    negativity_summary(scores, ["video_id"]).write.mode("overwrite").parquet(report_path)
    return spark.read.parquet(report_path)
