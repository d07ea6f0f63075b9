"""Mined phrases against counting all of them in memory."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from tillroll.llm.phrases import common_phrases


def _expected(rows: list[tuple], least: int, most: int) -> list[tuple]:
    counts: dict[str, Counter] = defaultdict(Counter)
    for lang, text in rows:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            for k in range(1, 5):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        frequent = [p for p, a in f.items() if a >= least and len(p) > 1]
        found = []
        for p in frequent:
            longer = [q for q in frequent if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
            if any(100 * f[q] >= 80 * f[p] for q in longer):
                continue
            score, cut = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -f[p], " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        n = sum(a for p, a in f.items() if len(p) == 1)
        out += [(lang, i, p.decode(), -a, x, y, n, -s) for i, (s, a, p, x, y) in enumerate(sorted(found)[:most], 1)]
    return sorted(out)


def test_equals_counting_in_memory(spark):
    draw = random.Random(3)
    words = ["new", "york", "of", "the", "Über", "été", "a\x01b", "x'y"]
    marks = [" ", " ", " ", "  ", "\t", ". ", "\n", ",", " ; ", "\x0b"]
    rows = [
        (draw.choice(["en", "de", None, "und"]), "".join(draw.choice(words) + draw.choice(marks) for _ in range(draw.randint(0, 60))))
        for _ in range(300)
    ]
    rows += [("en", None), ("en", ""), ("fr", " . "), (None, None)] + [("en", "New York City hall is here")] * 40
    rows += [("en", "of the " * 3000)]
    docs = spark.createDataFrame([(x, t, "z") for x, t in rows], "lang string, text string, phrase string").repartition(6)
    for least, most in ((5, 2000), (30, 7)):
        assert sorted(tuple(r) for r in common_phrases(docs, least=least, most=most).collect()) == _expected(rows, least, most)


def test_empty_table(spark):
    assert common_phrases(spark.createDataFrame([], "lang string, text string")).count() == 0
