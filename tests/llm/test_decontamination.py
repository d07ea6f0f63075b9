"""Containment search against a comparison of every text with every item."""

import random
import re

from tillroll.llm.decontamination import contaminated, drop_contaminated


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_search_matches_brute_force(spark):
    rng = random.Random(4)
    sentence = lambda n: " ".join(rng.choice("red green blue old new cat dog runs sits on under".split()) + str(rng.randrange(30)) for _ in range(n))
    items = [(i, sentence(rng.randrange(5, 60))) for i in range(20)] + [(20, None), (21, "Short item"), (22, ""), (21, "Short item")]
    rows = [(0, None), (1, ""), (2, "short, ITEM!"), (3, sentence(300))]
    for i in range(4, 60):
        words = items[rng.randrange(20)][1].split()
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = "changed"
        rows.append((i, f"{sentence(rng.randrange(400))}. {' '.join(words).upper()}, {sentence(rng.randrange(400))}"))
    rows += [rows[5], (None, items[3][1])]
    docs = spark.createDataFrame([(i, t, 9, "x") for i, t in rows], "doc_id long, text string, item_id int, n_found string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = set()
    for i, text in set(rows):
        for k, item in set(items):
            own = shingles(item)
            if own and 4 * len(own & shingles(text)) >= 3 * len(own):
                want.add((i, k, len(own), len(own & shingles(text))))
    got = [(r.doc_id, r.item_id, r.n_shingles, r.n_found) for r in contaminated(docs, benchmark).collect()]
    assert len(got) == len(set(got)) and set(got) == want and len(want) > 20

    bad = {i for i, *_ in want}
    kept = drop_contaminated(docs, benchmark)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i, _ in rows if i not in bad) and kept.columns == docs.columns
    assert contaminated(docs.limit(0), benchmark).count() == contaminated(docs, benchmark.limit(0)).count() == 0


def test_items_of_three_and_four_words_inside_longer_texts(spark):
    items = [(1, "Mind the gap"), (2, "to be or not"), (3, "Short item")]
    texts = [
        "Please do mind the gap, and mind the gap between train and platform.",
        "He asked whether to be, or not, was the question",
        "mind a gap to be sure or not",
        "a short item in a longer text",
        "short item",
        "now mind the gap",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = sorted((r.doc_id, r.item_id, r.n_shingles, r.n_found) for r in contaminated(docs, benchmark).collect())
    assert got == [(0, 1, 1, 1), (1, 2, 1, 1), (4, 3, 1, 1), (5, 1, 1, 1)]
