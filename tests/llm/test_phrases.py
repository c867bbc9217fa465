"""Collocations against a plain count of all phrases, on small made-up texts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from commentlens.llm import phrases

SCHEMA = "lang string, text string, a string, path string"


def plain_collocations(rows, least, top):
    counts, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 1, len(p) + 1)
                   if p[i:j] != p and 100 * a >= 80 * f[p[i:j]]}
        found = []
        for p, a in frequent.items():
            if p not in covered:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, phrase.decode(), -a, left, right, n[lang], -score)
                for i, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


def test_collocations_match_a_plain_count(spark):
    r = random.Random(5)
    words = ["a", "B", "c", "é", "dd", "E.", "f,", "g\n", "h\t", "x\x00"]
    texts = [" ".join(r.choice(words) for _ in range(r.choice([0, 1, 5, 40]))) for _ in range(150)]
    texts += ["new york city hall " * 10] * 3 + ["of the", None, "", " ,. ", "long " * 5000]
    rows = [(r.choice(["en", "de", None, "und"]), t) for t in texts]
    docs = spark.createDataFrame([(*row, "x", "y") for row in rows], SCHEMA).repartition(3)
    got = phrases.collocations(docs, least=4, top=60).collect()
    assert sorted(map(tuple, got)) == plain_collocations(rows, 4, 60)


def test_no_texts_have_no_collocations(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).collect() == []


def test_automata_of_ranges_hold_every_phrase_once():
    """Also where very common words spread the phrases of one beginning over several ranges."""
    r = np.random.default_rng(2)
    numbers = r.integers(1, 6, 3000).astype(np.uint64)
    follows = r.random(3000) < 0.9
    common = numbers <= 3
    want = Counter()
    for i in range(3000):
        for size in range(2, 5):
            if i + size <= 3000 and follows[i + 1:i + size].all():
                want[tuple(numbers[i:i + size].tolist())] += 1
    got, ranges = Counter(), set()
    for of, *automaton in phrases.build_automata(numbers, follows, common, 7):
        words, length, total = phrases.union_of(*(part * 2 for part in automaton))
        for w, size, n in zip(words.tolist(), length.tolist(), total.tolist()):
            assert tuple(w[:size]) not in got
            got[tuple(w[:size])] = n // 2
        ranges.add(of)
    assert got == want and len(ranges) == 7
