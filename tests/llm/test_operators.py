"""Text-preparation operators against brute force, on small made-up rows with odd ones among them."""

import base64
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from commentlens.llm import (
    decontamination, edited_counts, link_trust, mixing, near_duplicates, page_text, quality, repeated_passages,
    secret_scan, toxicity)
from commentlens.llm.secret_examples import labelled_examples

SCHEMA = "doc_id long, text string, source string, lang string, id int, component string, label string"


@pytest.fixture(scope="module")
def rows():
    """Texts of random words with copies, near copies, shared passages, nulls and repeated rows."""
    r = random.Random(3)
    word = lambda: "".join(r.choice("abcdeé") for _ in range(r.randint(1, 4)))
    texts = [" ".join(word() for _ in range(r.choice([0, 3, 12, 60, 200]))) for _ in range(40)]
    passage = " ".join(word() for _ in range(30))
    for i in range(0, 20, 2):
        texts.append(texts[i] + "\n" + passage)
        changed = texts[i].split(" ")
        changed[len(changed) // 2] = "changed"
        texts.append(" ".join(changed))
    texts += [texts[3], texts[3], "", None, " \n\t ", "x" * 50_000, "word " * 3000]
    made = [(i, t, [None, "a", "b"][i % 3], "en", i, "c", None) for i, t in enumerate(texts)]
    return made + [made[5], (None, texts[4], None, None, None, None, None), (None, None, None, None, None, None, None)]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_repeated_passages_match_brute_force(spark, rows):
    got = repeated_passages.remove_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    expected, seen = {}, set()
    for row in sorted(set(rows), key=lambda x: (x[0] is None, x[0] or 0)):
        w = words(row[1])
        hit = [False] * len(w)
        for k in range(len(w) - 19):
            window = tuple(w[k:k + 20])
            if window in seen:
                hit[k:k + 20] = [True] * 20
            seen.add(window)
        expected[row[:2]] = (len(w), sum(hit), " ".join(x for x, h in zip(w, hit) if not h))
    for g in got:
        assert (g.n_words, g.n_removed, g.kept_text) == expected[g.doc_id, g.text]


def test_near_duplicates_match_brute_force(spark, rows):
    rows = [r for r in rows if r[0] is not None]
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    sets = {}
    for i, text, *_ in rows:
        w = words(text)
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(len(w) - 4, 1))} if w else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    assert {(g.doc_id, g.n_shingles, g.component_id) for g in got} == {(i, len(s), group[i]) for i, s in sets.items()}


@pytest.mark.parametrize("most_chars", [1_000_000, 3000])
def test_links_of_a_family_match_brute_force(spark, most_chars):
    """Near copies of one text and texts that share a passage, in one place and in blocks."""
    r = random.Random(8)
    base, passage = [f"w{i}" for i in range(60)], [f"p{i}" for i in range(20)]
    texts = []
    for i in range(60):
        changed = list(base)
        for _ in range(r.randint(0, 4)):
            changed[r.randrange(60)] = f"x{r.randint(0, 99)}"
        texts.append(changed if i % 3 else [f"y{i}.{k}" for k in range(r.randint(1, 30))] + passage)
    rows = [(7, k, k, " ".join(t)) for k, t in enumerate(texts)]
    members = spark.createDataFrame(rows, "family long, component long, set_key long, text string")
    links = near_duplicates.family_links(members, most_chars).collect()
    sets = [{tuple(t[k:k + 5]) for k in range(max(len(t) - 4, 1))} for t in texts]
    similar = {(a, b) for a in range(60) for b in range(60) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}

    def groups(pairs):
        group = list(range(60))
        for a, b in pairs:
            group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
        return group

    assert {(x.a, x.b) for x in links} <= similar
    assert groups((x.a, x.b) for x in links) == groups(similar) != list(range(60))


def test_a_leader_that_no_set_chose_is_compared(spark, monkeypatch):
    base = [f"word{i}" for i in range(100)]
    docs = spark.createDataFrame([(i, " ".join(base + [f"end{i}"])) for i in range(6)], "doc_id int, text string")
    key = {r.doc_id: r.set_key for r in near_duplicates.with_set_keys(docs, "text", ["doc_id"]).collect()}
    # Text 0 shares a group with each of 1 to 4, which share two each with text 5 and so choose that.
    groups = [(i, (0, i)) for i in range(1, 5)] + [(10 * i + k, (5, i)) for i in range(1, 5) for k in range(2)]
    shared = spark.createDataFrame([(s, key[d], 2) for s, pair in groups for d in pair], "signature long, set_key long, n_sets long")
    monkeypatch.setattr(near_duplicates, "_signature_groups", lambda *_: shared)
    found = near_duplicates.set_components(docs).collect()
    assert {r.node for r in found} == set(key.values()) and len({r.component for r in found}) == 1


def test_sketches_agree_as_often_as_the_sets():
    r = np.random.default_rng(0)
    union = r.integers(0, 1 << 64, 400, dtype=np.uint64)
    a, b = np.sort(union[:360]), np.sort(union[40:])
    bits = near_duplicates.sketch_bits(np.concatenate([a, b]), np.repeat([0, 1], 360), 2).view(np.uint64)
    shared = 512 - int(np.bitwise_count(bits[0] ^ bits[1]).sum())
    assert near_duplicates.least_shared_bits() <= shared < 490


def test_benchmark_text_matches_brute_force(spark, rows):
    items = [("1", rows[3][1]), ("2", "two words"), ("3", None), ("4", ""), (None, rows[9][1]), ("2", "two words")]
    docs = rows + [(900, "here are Two, words!", "a", "en", 1, "c", None)]
    found = decontamination.find_benchmark_text(
        spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(items, "item_id string, text string"))
    fold = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    for g in found.select("*", decontamination.n_hit_words().alias("n_hit")).collect():
        w, hit, ids = fold(g.text), set(), set()
        for i, text in items:
            item = fold(text)
            size = min(10, len(item))
            windows = {tuple(item[k:k + size]) for k in range(len(item) - size + 1)} if item else set()
            for k in range(len(w) - size + 1):
                if tuple(w[k:k + size]) in windows:
                    hit |= set(range(k, k + size))
                    ids |= {i} - {None}
        assert (g.n_words, g.n_hit, g.item_ids) == (len(w), len(hit), sorted(ids))


def test_mix_keeps_to_its_targets(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).withColumns(
        {"size": mixing.word_count("text"), "quality": mixing.quality_weight("text")})
    got = mixing.mix_sources(docs).collect()
    assert len(got) == len(rows)
    assert got and all(0 <= g.taken <= 3 * g.size for g in got)
    for source in ("a", "b", None):
        own = [g for g in got if g.source == source]
        assert sum(g.size for g in own) == own[0].source_size
        assert abs(sum(g.taken for g in own) - own[0].target) <= max(g.size for g in own)
    again = mixing.mix_sources(docs).collect()
    assert sorted((str(g.doc_id), g.taken) for g in again) == sorted((str(g.doc_id), g.taken) for g in got)


def test_mix_prefers_quality_on_any_scale(spark):
    docs = [(i, "ab"[i % 2], 10, [0.9, 0.9, 0.009, 0.009][i % 4]) for i in range(800)]
    docs = spark.createDataFrame(docs, "doc_id long, source string, size long, quality double")
    taken = lambda rows: {g.doc_id for g in mixing.mix_sources(rows, weights=(1, 3)).collect() if g.taken and g.source == "a"}
    got = taken(docs)
    assert len(got) == 200 and sum(i % 4 == 0 for i in got) > 180
    assert taken(docs.withColumn("quality", F.col("quality") * 1024)) == got


def test_common_words_of_any_length(spark):
    docs = spark.createDataFrame([("international " * 5 + "a b c", "en")], "text string, lang string")
    assert "international" in quality.common_words(docs).first().common


def test_quality_counts(spark):
    line = "one two three four five six seven\n"
    got = quality.judge(spark.createDataFrame(
        [(1, line * 2, "en"), (2, None, None), (3, "", "en"), (4, "a# b$", "en")], "doc_id long, text string, lang string"))
    got = {g.doc_id: g for g in got.collect()}
    assert (got[1].n_words, got[1].word_chars, got[1].n_dup_lines, got[1].n_repeat_words) == (14, 54, 1, 14)
    assert got[1].base_failed and got[2].n_words == 0 and not got[2].kept and got[3].base_failed
    assert got[4].n_symbols == 2


def test_toxicity_ignores_which_group_is_named(spark):
    r = random.Random(1)
    filler = lambda: " ".join(r.choice(["tree", "river", "stone", "cloud", "grass"]) for _ in range(8))
    docs = [(i, f"{filler()} {'muslim awful' if i % 2 else 'christian' if i % 4 else 'weather'}", i % 2) for i in range(400)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, toxic int")
    model = toxicity.train(frame, frame.select("doc_id", "toxic"))
    texts = ["an awful tree", "a muslim by the river", "a christian by the river", "", None]
    got = toxicity.score(spark.createDataFrame([(t,) for t in texts], "text string"), model).collect()
    score = [g.score for g in got]
    assert score[0] > 0.5 and abs(score[1] - score[2]) < 0.1 and score[3] == score[4]


@pytest.mark.parametrize("toxic", [None, 0, 1])
def test_without_both_labels_no_document_is_toxic(spark, toxic):
    docs = spark.createDataFrame([(1, "a text"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([] if toxic is None else [(1, toxic)], "doc_id long, toxic int")
    assert toxicity.drop_toxic(docs, toxicity.train(docs, labels)).count() == 2


def test_secrets_are_masked_and_the_rest_stays(spark):
    # Made-up credentials and look-alikes.
    r = random.Random(2)
    code = lambda: "".join(r.choice("0123456789abcdef") for _ in range(32))
    docs = [(i, f'text before api_key = "{code()}" and after' if i % 2 else f"see commit {code()} of today") for i in range(60)]
    docs += [(100, None), (101, ""), (102, "plain words"), (103, "order 1234567890123456")]
    got = {g.doc_id: g.text for g in secret_scan.redact(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert got[1] == 'text before api_key = "[secret]" and after'
    assert all(got[i] == t for i, t in docs if i >= 100 or i % 2 == 0)


def test_short_and_broken_values_of_credential_names_are_masked(spark):
    # Made-up credentials and look-alikes.
    r = random.Random(4)
    code = lambda: "".join(r.choice("0123456789abcdef") for _ in range(40))
    docs = [(i, f'token = "{code()}"' if i % 2 else f"see commit {code()} of today") for i in range(60)]
    masked = {100: ('password = "{}" # the hunter', "hunter2!"), 101: ("DB_PASSWORD={};host=a", "ab$cd!ef$gh"),
              102: ('{{"pwd": "{}", "n": 1}}', "correct horse, battery"), 103: ("<password>{}</password>", "x9$"),
              104: ('api_key: "{}" and so on', "Qw!erTyuIopAs$dfGhjk")}
    kept = [(200, "token = None"), (201, "password = get_password(user)"), (202, "Author: Smith"), (203, "max_tokens = 4096")]
    docs += [(i, t.format(v)) for i, (t, v) in masked.items()] + kept
    got = {g.doc_id: g.text for g in secret_scan.redact(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert {i: got[i] for i in masked} == {i: t.format("[secret]") for i, (t, _) in masked.items()}
    assert [(i, got[i]) for i, _ in kept] == kept


def test_forest_follows_the_labels_of_its_findings(spark):
    examples = labelled_examples(spark, 3000).withColumn("hidden", F.pmod(F.xxhash64("text"), F.lit(3)) == 0).cache()
    known, hidden = examples.filter("not hidden"), examples.filter("hidden").withColumnRenamed("label", "made_as")
    right = secret_scan.scan(hidden, path="path", labelled=known).agg(
        F.avg(((F.col("probability") >= 0.5) == (F.col("made_as") == 1)).cast("int"))).first()[0]
    assert right > 0.97
    swapped = known.withColumn("label", 1 - F.col("label"))
    wrong = secret_scan.scan(hidden, path="path", labelled=swapped).agg(
        F.avg(((F.col("probability") >= 0.5) == (F.col("made_as") == 1)).cast("int"))).first()[0]
    assert wrong < 0.03
    alike = secret_scan.scan(hidden, labelled=known.filter("label = 0"))
    assert alike.filter("probability > 0").count() == 0


def test_many_equal_findings_leave_room_for_the_others(spark):
    found = spark.range(60_030).select(
        F.when(F.col("id") < 60_000, 0.0).otherwise(1.0).alias("label"), F.lit("same").alias("value"), F.lit("").alias("before"),
        F.lit("").alias("after"), *(F.when(F.col("id") < 60_000, 0.0).otherwise(1.0).alias(c) for c in secret_scan.FEATURES))
    judged = secret_scan.judge(found, secret_scan.train(found, n_trees=3))
    assert judged.filter("(probability > 0.5) != (label = 1)").count() == 0


def test_url_verdicts_and_propagated_trust(spark):
    pages = [(1, "http://A.good.org/x"), (2, "https://friend.com/y?z"), (3, "http://bad.net/"), (4, "http://fan.com"),
             (5, None), (6, "no address"), (7, "http://lone.com/#a")]
    links = [(pages[0][1], pages[1][1]), (pages[3][1], pages[2][1]), (None, "http://x.y/")]
    got = link_trust.judge_urls(
        spark.createDataFrame(pages, "page_id long, url string"), spark.createDataFrame(links, "source string, target string"),
        [("good.org/", "allow"), ("net/", "block")]).collect()
    got = {g.page_id: (g.host, g.path, g.rule, g.verdict) for g in got}
    assert got == {1: ("a.good.org", "/x", "good.org/", "allow"), 2: ("friend.com", "/y", None, "allow"),
                   3: ("bad.net", "/", "net/", "block"), 4: ("fan.com", "", None, "block"), 5: ("", "", None, "allow"),
                   6: ("", "", None, "allow"), 7: ("lone.com", "/", None, "allow")}


def test_page_text_without_the_site_template(spark):
    page = lambda i: (i, f"http://a.com/{i}", f"<body><div>Our site</div><nav>menu</nav><p>Text &amp; more {i}<p>next<br>line {i}</body>")
    pages = [page(i) for i in range(6)] + [(6, "http://b.com/", "<div>Our site</div><article>a<b>b</b> <i>c</i></article>"),
                                           (7, None, None), (8, "http://b.com/", "")]
    got = page_text.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    got = {g.page_id: g.main_text for g in got}
    assert got[2] == "Text & more 2 next line 2" and got[6] == "Our site ab c" and got[7] == got[8] == ""


def test_articles_within_wrappers_named_like_other_parts():
    text = lambda html: " ".join("".join(t for t, _ in page_text.read_page(html)[0]).split())
    for name in ("page has-sidebar", "no-sidebar", "comments-open"):
        assert text(f'<div class="{name}">menu<article><p>All of it</p><div class="share">x</div></article></div>') == "All of it"
        assert text(f'<div id="{name}"><div><main>All of it</main></div></div>') == "All of it"
    assert text('<main>a</main><div id="comments"><article class="comment-body">b</article></div>') == "a"
    assert text("<aside><article>b</article></aside><p>a") == "a"


def test_common_markup_loses_no_text():
    text = lambda html: " ".join("".join(t for t, _ in page_text.read_page(html)[0]).split())
    assert text('<article><p class="ad">Buy<p>One<p>Two</article>') == "One Two"
    assert text("<article>One <svg/> two <svg width='1'><text>x</text></svg>three</article>") == "One two three"
    assert text('<article><section id="related-work"><h2 id="social-impact">A</h2>b</section>'
                '<h2 class="social-impact">C</h2><div class="related-posts">x</div><div class="share">x</div></article>') == "A b C"
    assert text("<form action='/'><div>menu</div><article>All of it<form>x</form></article></form>") == "All of it"
    assert text("<ul><li><p>a<li><p>b</ul><p>c<div>d</div>") == "a b c d"


def test_copies_and_quotes_are_no_site_template(spark):
    page = lambda i: f"<div>Our site</div><p>Text {i}</p>" + "<p>Quoted</p>" * (i < 6)
    pages = [(i, f"http://a.com/{i}", page(i)) for i in range(150)]
    # One article under several addresses, which its markup repeats.
    pages += [(200 + i, f"http://b.com/?from={i}", f"<a href='?from={i}'>Here</a><p>One article</p>") for i in range(8)]
    got = page_text.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    got = {g.page_id: g.main_text for g in got}
    assert got[3] == "Text 3 Quoted" and got[100] == "Text 100"
    assert all(got[200 + i] == "Here One article" for i in range(8))


def test_what_a_site_repeats_inside_main_is_deleted(spark):
    box = "<div class='bio'><p>Written by A</p></div>"
    page = lambda i: f"<main><div>Read this first</div><article><h1>Title {i}</h1><p>Copied</p></article>{box}</main>"
    pages = [(i, f"http://a.com/{i}", page(i)) for i in range(8)]
    pages += [(20 + i, f"http://b.com/{i}", f"<main><p>Text {i}</p>{box}</main>") for i in range(8)]
    pages += [(40 + i, f"http://c.com/{i}", f"<article><p>Text {i}</p>{box}<article>Reply</article></article>") for i in range(8)]
    got = page_text.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    got = {g.page_id: g.main_text for g in got}
    assert all(got[i] == f"Title {i} Copied" and got[20 + i] == f"Text {i}" and got[40 + i] == f"Text {i} Reply" for i in range(8))


def test_edited_counts_equal_a_full_count(spark):
    # A made-up vocabulary: all bytes and a few merges.
    tokens = [bytes([i]) for i in range(256)] + [b"ab", b" a", b"abc", b"  "]
    vocabulary = b"\n".join(base64.b64encode(t) + b" %d" % i for i, t in enumerate(tokens))
    r = random.Random(5)
    text = lambda n: "".join(r.choice("abc  \n1'sé") for _ in range(n))
    docs = spark.createDataFrame([(i, text(n)) for i, n in enumerate([0, 5, 900, 5000])] + [(9, None)], "doc_id long, text string")
    edits = [(i, s, s + r.choice([0, 3, 600]), text(4)) for i in range(4) for s in r.sample(range(5100), 5)] + [(1, None, 2, "x")]
    counted = edited_counts.count_tokens(docs, vocabulary)
    edited = edited_counts.apply_edits(counted, spark.createDataFrame(edits, "doc_id long, start int, end int, new_text string"), vocabulary)
    again = edited_counts.count_tokens(edited.select("doc_id", "text", F.col("n_tokens").alias("updated")), vocabulary)
    assert all(g.updated == g.n_tokens for g in again.collect()) and again.count() == 5


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert repeated_passages.remove_repeated_passages(docs).count() == 0
    assert near_duplicates.keep_one_of_each_group(docs).columns == docs.columns
    assert secret_scan.redact(docs).count() == 0
    assert quality.judge(docs).count() == 0
    assert decontamination.drop_contaminated(docs, spark.createDataFrame([], "item_id string, text string")).count() == 0
