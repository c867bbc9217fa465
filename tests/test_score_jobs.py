"""Jobs that explain, compare and export scores, checked against plain Python on small tables."""

import math
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from commentlens.functions.hashing import term_buckets
from commentlens.plans import model_jobs, page_jobs, report_jobs
from commentlens.plans.inputs import Inputs
from commentlens.sources.pages import parse_threads
from commentlens.sources.tables import read_table


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_effects_and_intercept_add_up_to_the_margin(spark, small):
    inp = Inputs(spark, small)
    want = {r.scrape_id: r for r in inp.scored_comment_set().filter("negative_proba > 0.5").collect()}
    got = defaultdict(list)
    for row in report_jobs.explain_negative_comments(spark, small).collect():
        got[row.scrape_id].append(row)
    assert got and set(got) == {i for i, r in want.items() if r.lemmas}
    for scrape_id, rows in got.items():
        assert {r.lemma: r.n_uses for r in rows} == Counter(want[scrape_id].lemmas)
        p = want[scrape_id].negative_proba
        assert inp.model().intercept + sum(r.effect for r in rows) == pytest.approx(math.log(p / (1 - p)), abs=1e-6)


def test_each_video_is_scored_with_its_own_document_frequencies(spark, small):
    inp = Inputs(spark, small)
    model = inp.model()
    texts = inp.comments.filter("comment != ''").select("video_id", "comment").distinct().withColumn(
        "row", F.xxhash64("video_id", "comment"))
    rows = inp.lemmas_of(texts, "comment", "row").collect()
    words = spark.createDataFrame([(w,) for w in {w for r in rows for w in r.lemmas}], "w string")
    bucket = {r.w: r.bucket for r in term_buckets(words, "w").collect()}
    videos = defaultdict(list)
    for r in rows:
        videos[r.video_id].append(Counter(bucket[w] for w in r.lemmas))
    got = {r.video_id: r for r in report_jobs.separate_video_runs(spark, small).collect()}
    assert set(got) == set(videos)
    for video, docs in videos.items():
        df = Counter(b for d in docs for b in d)
        scores = [1 / (1 + math.exp(-model.intercept - sum(
            n * math.log((len(docs) + 1) / (df[b] + 1)) * model.weight[b] for b, n in d.items()))) for d in docs]
        assert got[video].n_comments == len(docs)
        assert got[video].n_negative == sum(s > 0.5 for s in scores)
        assert got[video].mean_score == pytest.approx(sum(scores) / len(docs), abs=1e-9)


def test_threshold_changes_the_count(spark, small):
    scores = [r.negative_proba for r in Inputs(spark, small).scored_comment_set().collect()]
    counts = []
    for threshold in (0.5, 0.44):
        report = report_jobs.video_negativity_report(spark, small, threshold=threshold)
        counts.append(report.agg(F.sum("n_negative")).first()[0])
        assert counts[-1] == sum(s > threshold for s in scores)
    assert counts[0] < counts[1]


def test_further_bodies_of_a_thread_are_replies():
    # A page made up for the test.
    body = '<div id="content-text">{}</div>'.format
    html = ('<comment-thread class="item-section">' + body("a<br>b") + body("c") + "<p>" + body("&lt;d&gt;") + "</p>"
            "</comment-thread>" + body("outside") + '<comment-thread class="item-section"></comment-thread>')
    first, second = parse_threads(html)
    assert (first.body, first.replies) == ("a\nb", ["c", "<d>"])
    assert (second.body, second.replies) == (None, [])


def test_replies_and_comments_are_counted_once_per_video(spark, small):
    comments, replies = defaultdict(set), defaultdict(set)
    for page in read_table(spark, small, "comment_pages").collect():
        for thread in parse_threads(page.html):
            comments[page.video_id] |= {thread.body} if (thread.body or "").strip() else set()
            replies[page.video_id] |= {r for r in thread.replies if r.strip()}
    got = {r.video_id: r for r in page_jobs.reply_negativity_by_video(spark, small).collect()}
    assert {v: (r.n_comments, r.n_replies) for v, r in got.items()} == {
        v: (len(texts), len(replies[v])) for v, texts in comments.items() if texts}
    assert all((r.reply_share is None) == (r.n_replies == 0) for r in got.values())


def test_comments_move_without_markup_or_text(spark, small):
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan(page_jobs.extract_thread_comments(spark, small)).splitlines() if "Exchange" in line]
    assert exchanges and not any("html" in line for line in exchanges)
    assert "raw_comment" not in plan(report_jobs.video_negativity_report(spark, small))


def test_unseen_texts_and_exported_weights(spark, sf001):
    area = model_jobs.auc_on_unseen_texts(spark, sf001).first()
    holdout = model_jobs.evaluate_model_holdout(spark, sf001).first()
    assert (area.n_test, area.auc_all) == (holdout.n_test, pytest.approx(holdout.auc, abs=1e-6))
    assert 0 < area.n_seen < area.n_test
    table = model_jobs.export_trained_weights(spark, sf001)
    assert table.count() == table.select("bucket").distinct().count() == 2048


def test_saved_text_settings_apply_to_another_site(spark, small):
    got = {(r.comment_id, r.import_no): r for r in model_jobs.score_comments_with_lexicon_model(spark, small).collect()}
    rows = read_table(spark, small, "forum_comments").select("comment_id", "import_no", "comment").distinct()
    want = Inputs(spark, small).lemmas_of(rows, "comment", ["comment_id", "import_no"]).collect()
    assert {(r.comment_id, r.import_no): r.lemmas for r in want} == {k: r.lemmas for k, r in got.items()}
    by_lemmas = defaultdict(set)
    for r in got.values():
        by_lemmas[tuple(r.lemmas)].add(r.negative_proba)
    assert all(len(scores) == 1 for scores in by_lemmas.values())
