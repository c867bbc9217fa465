"""The classifier pipeline on small corpora built here (texts made up for the tests)."""

import os
import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F

from commentlens.operators.model import LemmaChain, NegativityModel, fit_negativity_model
from commentlens.plans.model_jobs import score_comment_file
from commentlens.operators.scoring import BucketModel, score_lemmas

GOOD = ["хороший фильм", "отличный актёр", "хороший хороший сюжет", "прекрасный вечер"]
BAD = ["плохой фильм", "ужасный актёр", "плохой плохой сюжет", "скучный вечер"]


def _corpus(spark, n_pos, n_neg):
    rows = [(i, GOOD[i % 4].split(), 1) for i in range(n_pos)]
    rows += [(1000 + i, BAD[i % 4].split(), 0) for i in range(n_neg)]
    return spark.createDataFrame(rows, "doc_id long, lemmas array<string>, label int")


@pytest.fixture(scope="module")
def chain(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("lexicon") / "lexicon")
    spark.createDataFrame([("фильмы", "фильм", 0)], "form string, lemma string, rank int") \
        .write.parquet(path)
    return LemmaChain(inputCol="text", outputCol="lemmas",
                      stopWords=["и"], lexiconPath=path)


@pytest.mark.parametrize("n_pos,n_neg,index", [(40, 20, 1), (20, 40, 0), (30, 30, 0)])
def test_negative_class_found_by_label(spark, chain, n_pos, n_neg, index):
    model = fit_negativity_model(_corpus(spark, n_pos, n_neg), chain, max_iter=200)
    assert model.negative_index == index
    probe = spark.createDataFrame([(1, ["плохой", "ужасный"]), (2, ["хороший", "отличный"])],
                                  "doc_id long, lemmas array<string>")
    p = {r.doc_id: r.negative_proba for r in model.score_lemmas(probe).collect()}
    assert p[1] > 0.5 > p[2]


def test_one_class_is_refused(spark, chain):
    with pytest.raises(Exception):
        fit_negativity_model(_corpus(spark, 10, 0), chain, max_iter=50)


def test_gradient_vanishes_at_the_fit(spark, chain):
    train = _corpus(spark, 37, 23)
    model = fit_negativity_model(train, chain)
    feats = model.pipeline.stages[2].transform(model.pipeline.stages[1].transform(train))
    indexed = model.pipeline.stages[3].transform(feats).select("features", "indexedLabel").collect()
    X = np.array([r.features.toArray() for r in indexed])
    y = np.array([r.indexedLabel for r in indexed])
    lr = model.classifier
    w, b = lr.coefficients.toArray(), lr.intercept
    p = 1 / (1 + np.exp(-(X @ w + b)))
    sd = X.std(axis=0, ddof=1)
    grad = X.T @ (p - y) / len(y) + 0.01 * sd ** 2 * w
    assert max(np.abs(grad).max(), abs(np.mean(p - y))) < 1e-5
    assert np.all(w[sd == 0] == 0)


def test_save_load_and_text_scoring(spark, chain, tmp_path):
    model = fit_negativity_model(_corpus(spark, 30, 20), chain, max_iter=200)
    path = str(tmp_path / "m")
    model.save(path)
    model.save(path)
    loaded = NegativityModel.load(path)
    assert loaded.chain.getOrDefault(loaded.chain.stopWords) == ["и"]
    texts = spark.createDataFrame([(1, "Плохие фильмы и плохой сюжет"), (2, "Хороший вечер"),
                                   (3, None), (4, "hello")], "doc_id long, text string")
    a = {r.doc_id: r.negative_proba for r in model.score_text(texts).collect()}
    b = {r.doc_id: r.negative_proba for r in loaded.score_text(texts).collect()}
    assert a == b
    assert a[3] == a[4]  # no lemmas: the intercept alone
    assert a[1] > 0.5 > a[2]


def test_bucket_model_agrees_with_trained_pipeline(spark, chain):
    model = fit_negativity_model(_corpus(spark, 30, 20), chain, max_iter=200)
    sign = 1.0 if model.negative_index == 1 else -1.0
    coef = model.classifier.coefficients.toArray() * sign
    weights = BucketModel("trained", float(model.classifier.intercept) * sign,
                          tuple(model.idf_model.idf.toArray()), tuple(coef))
    docs = _corpus(spark, 5, 5).select("doc_id", "lemmas")
    a = {r.doc_id: r.negative_proba for r in model.score_lemmas(docs).collect()}
    b = {r.doc_id: r.negative_proba for r in score_lemmas(docs, weights).collect()}
    assert all(abs(a[k] - b[k]) <= 1e-9 * max(a[k], 1e-300) for k in a)


def test_batch_idf_of_one_comment_is_intercept_only(spark, chain):
    model = fit_negativity_model(_corpus(spark, 30, 20), chain, max_iter=200)
    one = spark.createDataFrame([(1, ["плохой", "фильм"])], "doc_id long, lemmas array<string>")
    empty = spark.createDataFrame([(2, [])], "doc_id long, lemmas array<string>")
    p_one = model.score_lemmas_batch_idf(one).first().negative_proba
    p_empty = model.score_lemmas(empty.withColumn("lemmas", F.col("lemmas").cast("array<string>"))).first().negative_proba
    assert abs(p_one - p_empty) < 1e-12


def test_a_copied_model_folder_is_all_that_scoring_needs(spark, tmp_path):
    lexicon, first, copy = (str(tmp_path / name) for name in ("lexicon", "first", "copy"))
    spark.createDataFrame([("плохие", "плохой", 0)], "form string, lemma string, rank int").write.parquet(lexicon)
    chain = LemmaChain(inputCol="text", outputCol="lemmas", stopWords=["и"], lexiconPath=lexicon)
    model = fit_negativity_model(_corpus(spark, 30, 20), chain, max_iter=200)
    texts = spark.createDataFrame([(1, "Плохие и плохие"), (2, "вечер")], "doc_id long, text string")
    before = {r.doc_id: (r.lemmas, r.negative_proba) for r in model.score_text(texts).collect()}
    model.save(first)
    shutil.copytree(first, copy)
    shutil.rmtree(first)
    shutil.rmtree(lexicon)
    loaded = NegativityModel.load(copy)
    assert {r.doc_id: (r.lemmas, r.negative_proba) for r in loaded.score_text(texts).collect()} == before
    assert before[1][0] == ["плохой", "плохой"]
    with pytest.raises(ValueError):
        loaded.save(copy)
    assert os.path.isdir(copy)
    file = tmp_path / "comments.csv"
    file.write_text('comment\n"Плохие\nи ""плохие"""\n""\nвечер\n', encoding="utf-8")
    scored = {r.comment: (r.n_tokens, r.negative_proba) for r in score_comment_file(spark, str(file), copy).collect()}
    assert scored['Плохие\nи "плохие"'] == (2, before[1][1]) and scored["вечер"] == (1, before[2][1])
    assert scored[None][0] == 0 and len(scored) == 3
