"""Lemmas guessed from endings, against the same rules in plain Python.  The words are made up."""

import random
from collections import Counter, defaultdict

from commentlens.operators.lemma_guesses import guess_lemmas, learn_endings, with_guesses
from commentlens.plans.lexicon_jobs import guess_unknown_lemmas

LEXICON = "form string, lemma string, rank int"


def plain_guesses(lexicon, forms, longest=6, least=3):
    rules = defaultdict(Counter)
    for form, lemma in lexicon.items():
        same = next((i for i, (a, b) in enumerate(zip(form, lemma)) if a != b), min(len(form), len(lemma)))
        for n in range(len(form) - same, min(len(form), longest) + 1):
            rules[form[len(form) - n:]][len(form) - same, lemma[same:]] += 1
    out = {}
    for form in forms:
        out[form] = form
        for n in range(min(len(form), longest), -1, -1):
            found = rules.get(form[len(form) - n:])
            if found and sum(found.values()) >= least:
                cut, added = min(found, key=lambda rule: (-found[rule], rule))
                out[form] = form[:len(form) - cut] + added
                break
    return out


def test_guesses_match_plain_rules(spark):
    r = random.Random(2)
    stem = lambda: "".join(r.choice("абвгд") for _ in range(r.randint(0, 5)))
    endings = [("ами", "а"), ("ает", "ать"), ("", ""), ("ов", ""), ("ая", "ый"), ("ой", "ый"), ("ой", "а")]
    lexicon = {}
    for _ in range(300):
        s, (a, b) = stem(), r.choice(endings)
        lexicon.setdefault(s + a, s + b)
    forms = [stem() + r.choice(endings)[0] for _ in range(200)] + ["", "щщщ", "совсемдругое"]
    known = spark.createDataFrame([(*item, 0) for item in lexicon.items()], LEXICON)
    words = spark.createDataFrame([(f,) for f in [*forms, None]], "form string")
    got = {row.form: row.guess for row in guess_lemmas(words, learn_endings(known)).collect()}
    assert got == plain_guesses(lexicon, forms)


def test_known_forms_keep_their_readings(spark):
    known = spark.createDataFrame([("стали", "стать", 1), ("стали", "сталь", 0), ("пусто", None, 0)], LEXICON)
    words = spark.createDataFrame([("стали",), ("пусто",), ("новое",), ("новое",)], "form string")
    got = sorted(map(tuple, with_guesses(known, words).collect()))
    assert got == [("новое", "новое", 0), ("пусто", "пусто", 0), ("стали", "сталь", 0), ("стали", "стать", 1)]


def test_most_hidden_forms_are_guessed(spark, sf001):
    rows = guess_unknown_lemmas(spark, sf001).collect()
    hidden = [row for row in rows if row.part == "hidden"]
    assert len(hidden) > 1000 and sum(row.guess == row.lemma for row in hidden) > 0.9 * len(hidden)
    unknown = [row for row in rows if row.part == "unknown"]
    assert unknown and all(row.lemma is None and row.guess for row in unknown)
    assert len({(row.part, row.form) for row in rows}) == len(rows)
