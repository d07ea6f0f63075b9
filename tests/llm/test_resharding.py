"""Resharding: least bytes moved, near-equal shards, every row exactly once."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm.resharding import fewest_moves, reshard, text_size, write_shards
from tillroll.llm.stored import new_folder


def test_flow_moves_only_what_must_move():
    rng = random.Random(2)
    for _ in range(50):
        m, n = rng.randrange(1, 6), rng.randrange(1, 6)
        sizes = [rng.randrange(50) for _ in range(m)]
        room = [-(-sum(sizes) // n)] * n
        flow = fewest_moves(sizes, room)
        assert flow.sum(axis=1).tolist() == sizes and all(flow.sum(axis=0) <= room)
        stays = sum(min(a, b) for a, b in zip(sizes, room))
        assert sum(flow[i, i] for i in range(min(m, n))) == stays


def test_flow_with_other_costs_matches_brute_force():
    rng = random.Random(3)
    for _ in range(40):
        sizes, room = [rng.randrange(4) for _ in range(3)], [3, 3, 3]
        cost = np.array([[rng.randrange(9) for _ in range(3)] for _ in range(3)])
        flow = fewest_moves(sizes, room, cost)
        units = [i for i, k in enumerate(sizes) for _ in range(k)]
        ways = (w for w in itertools.product(range(3), repeat=len(units)) if all(w.count(j) <= 3 for j in range(3)))
        assert (flow * cost).sum() == min(sum(cost[i, j] for i, j in zip(units, w)) for w in ways)


def test_a_thousand_shards():
    rng = np.random.default_rng(4)
    sizes = rng.integers(0, 10**12, 1000)
    room = np.full(1000, -(-int(sizes.sum()) // 1000))
    flow = fewest_moves(sizes.tolist(), room.tolist())
    assert (flow >= 0).all() and (flow.sum(axis=1) == sizes).all() and (flow.sum(axis=0) <= room).all()
    assert np.trace(flow) == np.minimum(sizes, room).sum()


def test_too_small():
    with pytest.raises(ValueError):
        fewest_moves([5, 5], [4, 4])


def test_rows_after_resharding(spark):
    rows = [(i, f"text {i} " * (i % 40), i) for i in range(600)] + [(None, "no id", 1), (7, None, 2), (7, None, 2), (8, "", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, SHARD int")
    folder = new_folder(spark, "test-shards")
    table = write_shards(docs, F.when(F.col("doc_id") < 400, 0).otherwise(2), folder)
    got = reshard(table, [1, 1, 2]).withColumn("size", text_size("text")).collect()
    assert sorted(((r.doc_id, r.text) for r in got), key=str) == sorted(((i, t) for i, t, _ in rows), key=str)
    total = sum(r["size"] for r in got)
    for shard, part in ((0, 0.25), (1, 0.25), (2, 0.5)):
        own = [r for r in got if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(len(own)))
        assert abs(sum(r["size"] for r in own) - part * total) < 0.02 * total


def test_empty_table(spark):
    folder = new_folder(spark, "test-shards")
    table = write_shards(spark.createDataFrame([], "doc_id long, text string"), F.lit(0), folder)
    assert reshard(table, [1, 1]).count() == 0
