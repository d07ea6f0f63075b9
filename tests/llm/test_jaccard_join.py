"""Near-duplicate groups against a comparison of every pair."""

import random
import re

import pytest

from tillroll.llm.components import connected_components
from tillroll.llm.jaccard_join import keep_one_of_each_group, near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text):
    words = WORD.findall((text or "").translate(LOWER))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def by_brute_force(rows):
    sets = [(i, shingles(text)) for i, text in rows]
    group = {i: i for i, _ in rows}
    for i, a in sets:
        for j, b in sets:
            if i < j and a and b and 100 * len(a & b) >= 75 * len(a | b) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    return sorted((i, len(s), group[i]) for i, s in sets)


def made_up_corpus(seed):
    rng = random.Random(seed)
    word = lambda: rng.choice("alpha beta gamma delta omega kappa sigma theta".split()) + str(rng.randrange(40))
    passage = [word() for _ in range(40)]
    texts = [None, "", "  \t", "two words", "TWO words", "two  words\n", "five words are just enough", "Ärger Ünd ärger"]
    for _ in range(12):
        base = [word() for _ in range(rng.randrange(20, 90))]
        if rng.random() < 0.5:
            base[10:10] = passage
        for _ in range(rng.randrange(1, 8)):
            copy = list(base)
            for _ in range(rng.randrange(0, 5)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_match_brute_force(spark, seed):
    rows = made_up_corpus(seed)
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in rows], "doc_id long, text string, component_id string, N long")
    assert sorted(map(tuple, near_duplicates(docs).collect())) == by_brute_force(rows)


def test_repeated_rows_missing_ids_and_empty_table(spark):
    text = "one two three four five six seven eight"
    docs = spark.createDataFrame([(7, text), (7, text), (9, text), (None, text)], "doc_id long, text string")
    got = sorted(near_duplicates(docs).collect(), key=str)
    assert [tuple(r) for r in got] == [(7, 4, 7), (7, 4, 7), (9, 4, 7), (None, 4, None)]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_texts_that_share_an_id_are_judged_apart(spark):
    copied, clean, other = ("one two three four five six", "a clean text that nobody else has", "something else entirely in these words")
    rows = [(1, copied), (5, copied), (5, clean), (5, clean), (7, other), (7, None), (None, copied)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = keep_one_of_each_group(docs)
    want = [(1, copied), (5, clean), (7, other), (7, None), (None, copied)]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(want, key=str) and kept.columns == docs.columns


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 130)] + [(500, i) for i in range(501, 540)] + [(7, 7)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {i: 100 for i in range(100, 131)} | {i: 500 for i in range(500, 540)}
