"""Readers, writers and stores on small rows built here.

All texts, handles and page markup below are made up for the tests.
"""

import csv
import os
import random
import uuid

from commentlens.operators import corpus as C
from commentlens.operators.store import (
    load_with_ids, missing_texts, read_store, store_unique, store_unique_in_table, table_buckets)
from commentlens.plans.corpus_jobs import load_corpus_files
from commentlens.sources import dumps as D
from commentlens.sources.pages import extract_comments, page_threads, parse_threads
from commentlens.sources.textfiles import read_csv_header, read_csv_positional, write_csv

PAGE = """<html><body><p>unclosed intro
<script>var t = '<span id="content-text">no</span>';</script>
<comment-thread class="style-scope item-section">
  <a id="author-text">@one</a>
  <span id="content-text">Хороший <span>фильм</span><br>да &amp; нет &#1105;</span>
  <div><a id="author-text">@reply</a><span id="content-text">ответ</span></div>
</comment-thread>
<comment-thread class="item-section"><p>
  <span id="content-text">без автора</span>
</comment-thread>
<comment-thread class="item-section"><a id="author-text">@x</a></comment-thread>
<comment-thread class="other"><span id="content-text">not a thread</span></comment-thread>
<comment-thread class="item-section"><div><a id="author-text">@r</a>
  <span id="content-text">only a reply</span></div></comment-thread>
<span id="content-text">outside any block</span>
</body></html>"""


def test_parse_threads_fixture():
    threads = parse_threads(PAGE)
    assert [(t.pos, t.author, t.body) for t in threads] == [
        (0, "@one", "Хороший фильм\nда & нет ё"),
        (1, None, "без автора"),
        (2, "@x", None),
        (3, "@r", "only a reply"),
    ]
    assert parse_threads(None) == [] and parse_threads("") == []


def test_extract_comments_on_spark(spark):
    pages = spark.createDataFrame(
        [(1, "v1", PAGE), (2, "v1", None), (3, "v2", ""), (4, "v2", "<p>no threads")],
        "page_id long, video_id string, html string")
    rows = extract_comments(pages).orderBy("page_id", "pos").collect()
    assert [(r.page_id, r.pos, r.author, r.comment) for r in rows] == [
        (1, 0, "@one", "Хороший фильм\nда & нет ё"), (1, 1, None, "без автора"),
        (1, 3, "@r", "only a reply")]
    threads = page_threads(pages).collect()
    assert len(threads) == 4 and sum(not t.has_body for t in threads) == 1


def test_csv_round_trip_keeps_text(spark, tmp_path):
    texts = ["a\nb", 'say "x", y', " p ", "tab\there", "cr\r\nlf", "ёж 😀", " nb", "", None]
    df = spark.createDataFrame(list(enumerate(texts)), "id long, comment string")
    path = str(tmp_path / "c")
    write_csv(df, path)
    back = {r.id: r.comment for r in read_csv_header(spark, path, "id long, comment string").collect()}
    for i, t in enumerate(texts):
        assert back[i] == (t or None)
    write_csv(df.select("id", "comment"), str(tmp_path / "semi"), header=False, sep=";")
    pos = read_csv_positional(spark, str(tmp_path / "semi"), {"_c1": "text"}, sep=";")
    assert sorted((r.text or "") for r in pos.collect()) == sorted(t or "" for t in texts)


def test_store_is_idempotent_and_order_free(spark, tmp_path):
    # Made-up comment texts.
    a = spark.createDataFrame([("a",), ("a",), ("b",), (None,), ("",), (" ",)], "comment string")
    b = spark.createDataFrame([("b",), ("c",), ("a ",)], "comment string")
    path = str(tmp_path / "store")
    assert read_store(spark, path) is None
    store_unique(a, path)
    store_unique(b, path)
    store_unique(a, path)
    got = sorted(r.comment for r in read_store(spark, path).collect())
    assert got == [" ", "a", "a ", "b", "c"]
    other = str(tmp_path / "store2")
    store_unique(a.unionByName(b), other)
    assert sorted(r.comment for r in read_store(spark, other).collect()) == got


def test_load_with_ids_keeps_repeats(spark, tmp_path):
    rows = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "comment string")
    path = str(tmp_path / "t")
    load_with_ids(rows, path)
    load_with_ids(rows, path)
    out = spark.read.parquet(path).collect()
    assert len(out) == 8 and len({r.id for r in out}) == 8
    assert all(len(r.id) == 36 and r.id == r.id.lower() for r in out)
    assert sorted((r.comment or "") for r in out) == sorted(["a", "a", "b", ""] * 2)


def test_dump_lines(spark):
    lines = ["Row(toxicity=DenseVector([0.1234, 0.8766]))", "Row(toxicity=DenseVector([0.99999, 1e-05]))",
             "Row(toxicity=DenseVector([nan, nan]))", "junk", "", "Row(toxicity=DenseVector([0.7840",
             "Traceback (most recent call last):"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [r.p for r in df.select(D.dumped_probability("line").alias("p")).collect()]
    assert got[0] == 0.8766 and got[1] == 1e-05 and got[2] != got[2]
    assert got[3:] == [None] * 4


def test_score_list_round_trip(spark, tmp_path):
    values = [0.1, 1 / 3, 1e-05, float("nan"), 0.50004]
    df = spark.createDataFrame([(v,) for v in values], "negative_proba double")
    D.write_score_list(df, str(tmp_path / "l"))
    back = [v.negative_proba for v in D.read_score_list(spark, str(tmp_path / "l")).collect()]
    assert sorted(map(repr, back)) == sorted(map(repr, values))


def test_ratings_fixture(spark):
    raw = ["-2", "-0.5", "1", " 2 ", "NaN", "+1", "0", "-0.0", "x", "1,5", "", None]
    df = spark.createDataFrame([(i, "t", r) for i, r in enumerate(raw)],
                               "text_id long, text string, rating string")
    labels = {r.text_id: r.label for r in C.rating_labels(df).collect()}
    assert [labels[i] for i in range(len(raw))] == [0, 0, 1, 1, 1, 1, None, None, None, None, None, None]
    kept = C.rated_corpus(df.unionByName(spark.createDataFrame([(99, None, "2")], df.schema)))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2, 3, 4, 5]


def test_split_is_fixed_by_id(spark):
    ids = spark.range(0, 1000).withColumnRenamed("id", "doc_id")
    one = {r.doc_id: r.s for r in ids.repartition(1).select("doc_id", C.holdout_split("doc_id").alias("s")).collect()}
    many = {r.doc_id: r.s for r in ids.repartition(7).select("doc_id", C.holdout_split("doc_id").alias("s")).collect()}
    assert one == many
    assert 600 < sum(v == "train" for v in one.values()) < 800
    import hashlib
    for d in (0, 1, 42, 999):
        want = int(hashlib.md5(f"100:{d}".encode()).hexdigest()[:8], 16) % 100 < 70
        assert (one[d] == "train") == want


def test_polar_corpus_labels_by_file(spark):
    posts = spark.createDataFrame(
        [(1, "positive.csv", None, "u", "хорошо"), (2, "negative.csv", None, None, None),
         (3, "other.csv", None, "u", "x"), (1, "positive.csv", None, "u", "хорошо")],
        C.POLAR_SCHEMA)
    rows = sorted((r.doc_id, r.text, r.label, r.source) for r in C.polar_corpus(posts).collect())
    assert rows == [(1, "хорошо", 1, "positive.csv"), (1, "хорошо", 1, "positive.csv"),
                    (2, "", 0, "negative.csv")]


def test_table_reader_passes_format(spark, tmp_path):
    from commentlens.sources.tables import append_table, scan_table
    df = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    path = os.path.join(str(tmp_path), "t")
    append_table(df, path)
    append_table(df, path)
    assert scan_table(spark, "parquet", path).count() == 2


def test_corpus_files_load_into_named_tables(spark, tmp_path):
    # Short records made up for the test; each file has its own separator.
    files = {"positive": '1,t,u,"a, b\nc"\n2,t,u,\n', "negative": '3;t;u;" x; "\n', "ratings": 'good,2\n,1\nbad,-1.0\nso so,0\n'}
    paths = {name: str(tmp_path / name) for name in files}
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    run = uuid.uuid4().hex
    for copies in (1, 2):
        got = load_corpus_files(spark, **paths, polar_table=f"polar_{run}", rated_table=f"rated_{run}")
        assert sorted(map(tuple, got.collect())) == sorted(copies * [
            ("polar", "a, b\nc", 1), ("polar", "", 1), ("polar", " x; ", 0), ("rated", "good", 1), ("rated", "bad", 0)])


def test_one_csv_file_is_read_by_many_tasks(spark, tmp_path):
    """Records with line breaks and quotes, some longer than a block, against Python's reader."""
    r = random.Random(3)
    parts = ['"', ",", "\n", "a", "слово", " ", "\r\n", "\t", '""', "\n\n", "x" * 30]
    rows = [["".join(r.choice(parts) for _ in range(r.randint(0, 12))), str(i), r.choice(["", '"\n"'])] for i in range(600)]
    rows[50][0], rows[51][0], rows[52][0] = "long\n" * 1000, '"' * 1001 + "\n", 'q"\n' * 1000
    path = str(tmp_path / "one.csv")
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator="\n").writerows([["te\nxt", "n", "z"], *rows])
    settings = {"spark.sql.files.maxPartitionBytes": "700", "spark.sql.files.openCostInBytes": "1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        df = read_csv_header(spark, path)
        assert df.columns == ["te\nxt", "n", "z"] and df.rdd.getNumPartitions() > 20
        got = sorted(([x or "" for x in row] for row in df.collect()), key=lambda row: int(row[1]))
        everything = read_csv_positional(spark, path, {"_c1": "n"}).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert got == rows
    assert sorted(x.n for x in everything) == sorted(["n", *(row[1] for row in rows)])


def test_loads_into_a_bucketed_store_leave_the_store_in_place(spark, tmp_path):
    table = f"texts_{uuid.uuid4().hex[:8]}"
    load = lambda texts: spark.createDataFrame([(t,) for t in texts], "comment string")
    store_unique_in_table(load(["a", "a", " a", "", None, " "]), table, str(tmp_path / "store"), buckets=3)
    for _ in range(2):
        store_unique_in_table(load(["b", "a", "A"]), table, buckets=7)
    assert sorted(r.comment for r in spark.table(table).collect()) == [" ", " a", "A", "a", "b"]
    assert table_buckets(spark, table) == 3
    missing = missing_texts(load(["c", "a"]), table, 3)
    assert [r.comment for r in missing.collect()] == ["c"]
    plan = missing._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "Bucketed: true" in plan and plan.count("Exchange") == 1  # that of the new texts
    spark.sql(f"DROP TABLE {table}")
