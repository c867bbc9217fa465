"""Text expressions and the lemma chain on small rows built here.

All texts below are made up for the tests.
"""

import math

import pytest
from pyspark.sql import functions as F

from commentlens.functions import text as T
from commentlens.operators.comments import with_lemmas
from commentlens.operators.lemmas import lemmatize, preferred_lemmas
from commentlens.plans import text_jobs

STOP = ["и", "не", "это", "НЕ", "и "]
LEXICON = [("плохие", "плохой", 0), ("фильмы", "фильм", 0), ("актёры", "актёр", 0),
           ("будучи", "быть", 0), ("котом", "кот", 0), ("котом", "котома", 1),
           ("ёж", None, 0), ("лис", "лиса", 1), ("лис", "лис", 1), ("лис", "лис", 1)]


def _one(spark, expr, value, schema="t string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("out")).first().out


def test_clean_text_fixtures(spark):
    cases = {
        "Плохие фильмы, и плохие актёры!": "плохие фильмы и плохие актёры ",
        "Ёлка и ёж": " лка и ёж",
        "hello 123": " ",
        "кот2кот": "кот кот",
        None: "",
        "": "",
    }
    for raw, want in cases.items():
        assert _one(spark, T.clean_text("t"), raw) == want


def test_flatten_whitespace_fixtures(spark):
    cases = {
        "a\nb": "a b",
        " a\n\n b\t c d ": "a  b c d",
        "a\r\n \r\n\r\nb": "a   b",
        " \n ": "",
        "x  y\x1f": "x y",
        None: None,
    }
    for raw, want in cases.items():
        assert _one(spark, T.flatten_whitespace("t"), raw) == want


def test_tokenize_and_filter(spark):
    raw = "Ёж ЁЖ, 2026 10/10\tx2 №1 и "
    assert _one(spark, T.tokenize("t"), raw) == ["ёж", "ёж,", "2026", "10/10", "x2", "№1", "и"]
    assert _one(spark, T.filter_tokens(T.tokenize("t"), STOP), raw) == ["ёж", "ёж,", "x2", "№1"]
    assert _one(spark, T.tokenize("t"), None) == []
    assert _one(spark, T.tokenize("t"), " \n ") == []


def test_remove_stopwords_keeps_order_and_repeats(spark):
    out = _one(spark, T.remove_stopwords(T.clean_text("t"), STOP), "Это НЕ плохой, плохой фильм")
    assert out == "плохой плохой фильм"
    assert _one(spark, T.remove_stopwords(T.clean_text("t"), STOP), None) == ""


def test_strip_and_blank(spark):
    assert _one(spark, T.strip_ws("t"), "　 a b  ") == "a b"
    assert _one(spark, T.is_blank("t"), "\t ") is True
    assert _one(spark, T.is_blank("t"), None) is True
    assert _one(spark, T.is_blank("t"), " x ") is False


def _lexicon(spark):
    return spark.createDataFrame(LEXICON, "form string, lemma string, rank int")


def test_preferred_lemma_rank_and_ties(spark):
    best = {r.form: r.lemma for r in preferred_lemmas(_lexicon(spark)).collect()}
    assert best["котом"] == "кот"
    assert best["лис"] == "лис"  # tie at rank 1: smallest lemma by code point
    assert "ёж" not in best  # a null lemma is no reading


def test_lemmatize_keeps_order_length_and_unknown(spark):
    rows = [(1, ["плохие", "фильмы", "плохие", "зверь"]), (2, []), (3, ["котом", "котом"])]
    df = spark.createDataFrame(rows, "id long, tokens array<string>")
    out = {r.id: r.lemmas for r in lemmatize(df, "tokens", "id", _lexicon(spark)).collect()}
    assert out == {1: ["плохой", "фильм", "плохой", "зверь"], 2: [], 3: ["кот", "кот"]}


def test_lemma_chain_fixtures(spark):
    rows = [(1, "Плохие фильмы, и плохие актёры!"), (2, "Это НЕ плохой фильм"),
            (3, "Ёлка и ёж"), (4, "hello 123"), (5, None), (6, "кот2кот"),
            (7, "будучи котом")]
    df = spark.createDataFrame(rows, "id long, text string")
    stop = ["и", "не", "это"]
    out = {r.id: (r.lemmas, r.n_tokens)
           for r in with_lemmas(df, "text", "id", stop, _lexicon(spark)).collect()}
    assert out[1] == (["плохой", "фильм", "плохой", "актёр"], 4)
    assert out[2] == (["плохой", "фильм"], 2)
    assert out[3] == (["лка", "ёж"], 2)
    assert out[4] == ([], 0)
    assert out[5] == ([], 0)
    assert out[6] == (["кот", "кот"], 2)
    assert out[7] == (["быть", "кот"], 2)


def test_lemmatize_regroup_reuses_key_partitioning(spark, tmp_path):
    # A stored lexicon has a known size, so the planner broadcasts it.
    _lexicon(spark).write.parquet(str(tmp_path / "lexicon"))
    lexicon = spark.read.parquet(str(tmp_path / "lexicon"))
    df = (spark.createDataFrame([(i % 7, f"слово{i}") for i in range(50)], "id long, t string")
          .groupBy("id").agg(F.collect_list("t").alias("tokens")))
    out = lemmatize(df, "tokens", "id", lexicon)
    plan = out._jdf.queryExecution().executedPlan().toString()
    # One exchange for the grouping by id; rebuilding the lists by id adds none.
    assert plan.count("Exchange hashpartitioning(id") == 1
    assert "SortMergeJoin" not in plan
    assert out.count() == 7


def test_batch_tfidf_runs_the_lemma_chain_once(spark, tmp_path):
    rows = [(1, "v", "котом, котом и ёж"), (1, "v", "котом, котом и ёж"), (2, None, "кот"), (3, "v", None), (4, "v", "")]
    spark.createDataFrame(rows, "scrape_id long, video_id string, comment string").write.parquet(str(tmp_path / "video_comments.parquet"))
    _lexicon(spark).write.parquet(str(tmp_path / "lexicon.parquet"))
    spark.createDataFrame([("ru", "и")], "lang string, word string").write.parquet(str(tmp_path / "stop_words.parquet"))
    out = text_jobs.tfidf_batch_fit(spark, str(tmp_path))
    # Four comments: two with the lemma of the first word, one with the other; a null and an empty one count too.
    both, one = math.log(5 / 3), math.log(5 / 2)
    got = sorted((r.scrape_id, r.tfidf) for r in out.collect())
    assert [i for i, _ in got] == [1, 1, 2]
    assert [x for _, x in got] == pytest.approx([one, 2 * both, both])
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "video_comments" not in plan and "SortMergeJoin" not in plan
