"""Language model: slopes against differences, exact counts, and held-out texts."""

import math
import re
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tillroll.llm import gated_network as network
from tillroll.llm.language_model import score_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_slopes_match_differences():
    rng = np.random.default_rng(0)
    weights = {k: w.astype(np.float64) * 5 for k, w in network.new_weights(7, 4).items()}
    seen, following = rng.integers(0, 7, (2, 6, 3))
    state, goes_on = rng.standard_normal((4, 3)), (rng.random((6, 3)) > 0.3).astype(float)
    _, found, _ = network.slopes(weights, seen, following, state, goes_on)
    for name, w in weights.items():
        for _ in range(6):
            at = tuple(rng.integers(0, k) for k in w.shape)
            old, losses = w[at], []
            for d in (1e-5, -1e-5):
                w[at] = old + d
                losses.append(network.slopes(weights, seen, following, state, goes_on)[0])
            w[at] = old
            assert abs((losses[0] - losses[1]) / 2e-5 - found[name][at]) < 1e-6


def test_scores_do_not_depend_on_windows():
    rng = np.random.default_rng(1)
    weights, starts = network.new_weights(9, 8), np.array([0, 1, 40, 41, 160])
    classes = rng.integers(0, 9, 160)
    whole = network.score(weights, classes, starts, 8, cells=10_000)
    assert np.allclose(whole, network.score(weights, classes, starts, 8, cells=5), atol=1e-3)
    alone = [network.score(weights, classes[a:b], np.array([0, b - a]), 8)[0] for a, b in zip(starts, starts[1:])]
    assert np.allclose(whole, alone, atol=1e-3)


def test_counts_are_exact_and_held_out_texts_gain(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text", F.lit("x").alias("SCORE"))
    odd = spark.createDataFrame([(-1, None, "x"), (-2, "", "x"), (-3, "Unseen wörd \x0b unseen", "x")], docs.schema)
    docs = docs.union(odd)
    rows = docs.collect()
    tokens = {r.doc_id: [*WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "")), None] for r in rows}
    trains = lambda i: zlib.crc32(str(i).encode()) % 10 != 0
    counts = Counter(w for i, words in tokens.items() if trains(i) for w in words)
    total = sum(counts.values()) + 0.1 * (len(counts) + 1)
    got = score_texts(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 != 0).collect()
    assert len(got) == len(rows)
    for r in got:
        words = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), sum(counts.values()))
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 0.1) / total) for w in words), abs_tol=1e-6)
    held_out = [r for r in got if not trains(r.doc_id)]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_partitions_do_not_matter(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text")
    one, many = (dict(score_texts(d, F.lit(True)).select("doc_id", "score").collect()) for d in (docs.coalesce(1), docs.repartition(6)))
    assert one.keys() == many.keys() and all(math.isclose(one[i], many[i], rel_tol=1e-4) for i in one)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    got = score_texts(docs, F.lit(False)).collect()
    assert all(r.n_known == 0 and math.isfinite(r.score) for r in got) and len(got) == 2
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0
