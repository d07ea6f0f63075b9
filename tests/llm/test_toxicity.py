"""Misspelt terms against plain edit distances, and toxicity scores on held-out texts."""

from __future__ import annotations

import random

from tillroll.llm import jobs
from tillroll.llm.misspelt_terms import TermFinder, allowed_edits
from tillroll.llm.toxicity import fit_toxicity, score_toxicity


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_terms_are_found_as_by_comparing_with_each():
    draw = random.Random(4)
    words = ["".join(draw.choice("abc") for _ in range(draw.randint(1, 10))) for _ in range(1500)]
    terms = ["abcab", "abba", "cabbacab", "cccccccc", "b"]
    finder = TermFinder(terms)
    for word in [*words, *terms, "", "x" * 50, "ábcab"]:
        near = [(d, t) for t in terms if (d := _distance(word, t)) <= allowed_edits(len(t))]
        assert finder[word] == (min(near)[::-1] if near else None), word


def test_own_words_are_not_misspelt_terms():
    finder = TermFinder(["clown"], ["crown"])
    assert finder["crown"] is None
    assert finder["clowm"] == ("clown", 1)
    assert finder["clown"] == ("clown", 0)


def _made_up_texts(seed: int, first: int) -> list[tuple]:
    """Texts made up for the test: abuse, the same terms cited, and neither."""
    draw = random.Random(seed)
    plain = [f"word{i}" for i in range(300)]

    def some(n: int) -> str:
        return " ".join(draw.choice(plain) for _ in range(n))

    rows = []
    for i in range(first, first + 800):
        term = draw.choice(["numpty", "blockhead", "nitwit"])
        abuse, cited = f"{some(8)} you {term} {some(2)} {term} {some(5)}", f'{some(8)} he called it "{term}" {some(8)}'
        rows.append((i, *([(abuse, 1)] * 3 + [(cited, 0)] + [(f"{some(9)} you {some(9)}", 0)] * 6)[i % 10]))
    return rows


def test_abuse_is_told_from_quotation_and_found_misspelt(spark):
    schema = "doc_id long, text string, toxic int"
    known = spark.createDataFrame(_made_up_texts(1, 0), schema)
    model = fit_toxicity(known.drop("toxic"), known.drop("text"))
    assert set(model.terms) == {"numpty", "blockhead", "nitwit"}
    unseen = [*_made_up_texts(2, 0), (1000, "word1 you blokhead word2 numpti word3", 1), (1001, None, 0), (1002, "", 0)]
    scored = score_toxicity(spark.createDataFrame(unseen, schema), model).collect()
    assert len(scored) == len(unseen)
    assert all((r.toxicity >= 0.5) == bool(r.toxic) for r in scored)


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "a b", "x"), (1, "a b", "x"), (None, None, None)], "doc_id long, text string, toxicity string")
    model = fit_toxicity(docs, spark.createDataFrame([(1, None), (None, 1)], "doc_id long, toxic int"))
    assert [0 <= r.toxicity < 0.5 for r in score_toxicity(docs, model).collect()] == [True] * 3
    assert score_toxicity(docs.limit(0), model).count() == 0


def test_held_out_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    rows = jobs.document_toxicity(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out").collect()
    found = [r.predicted for r in rows if r.toxic == 1]
    assert sum(found) >= 0.7 * len(found)
    assert sum(r.predicted for r in rows if r.toxic == 0) <= 0.03 * len(rows)
