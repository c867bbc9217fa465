"""Near-copies against a comparison of all pairs.  The texts are made up."""

import random

import pytest

from commentlens.operators.near_copies import candidate_pairs, near_copy_groups, sets_by_rarity, similar_sets


def test_groups_match_all_pairs(spark):
    r = random.Random(6)
    base = [[f"w{r.randint(0, 60)}" for _ in range(n)] for n in (1, 4, 5, 9, 10, 20, 40)]
    texts = [[], None, ["w1"], ["w1", "w1"]]
    for words in base * 6:
        changed = list(words)
        for _ in range(r.randint(0, max(1, len(words) // 6))):
            changed[r.randrange(len(changed))] = f"w{r.randint(0, 60)}"
        r.shuffle(changed)
        texts.append(changed + changed[:2])
    ids = r.sample(range(1000), len(texts))
    got = near_copy_groups(spark.createDataFrame(list(zip(ids, texts)), "doc_id long, lemmas array<string>"), "lemmas", "doc_id")
    got = {row.doc_id: row.group_id for row in got.collect()}
    sets = {i: set(t or ()) for i, t in zip(ids, texts)}
    group = {i: i for i in ids}
    for a in ids:
        for b in ids:
            if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    assert got == group
    assert len(set(group.values())) < len(ids)


@pytest.mark.parametrize("many", [2, 1000])
def test_sets_that_share_words_are_not_all_compared(spark, many):
    r = random.Random(3)
    sets = [frozenset(r.sample(range(60), r.choice([4, 5, 8, 9, 10, 14, 30]))) for _ in range(500)]
    for base in sets[:100]:
        sets += [base - {min(base)}, base | {r.randrange(60)}, base - {max(base)} | {r.randrange(60)}]
    sets = sorted(set(sets), key=sorted)
    similar = {(a, b) for b, y in enumerate(sets) for a, x in enumerate(sets[:b]) if 5 * len(x & y) >= 4 * len(x | y)}
    df = spark.createDataFrame([(i, [f"w{w}" for w in x]) for i, x in enumerate(sets)], "key long, words array<string>")
    assert {tuple(row) for row in similar_sets(df, many=many).collect()} == similar
    assert len(similar) <= candidate_pairs(sets_by_rarity(df), many).count() < 2 * len(similar)
