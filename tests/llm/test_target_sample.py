"""Importance resampling against the same arithmetic done text by text."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

from tillroll.llm.target_sample import resample


def _features(text: str | None) -> list[int]:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return [zlib.crc32(f.encode()) % 10_000 for f in words + [" ".join(p) for p in zip(words, words[1:])]]


def _expected(docs: list[tuple], target: list[tuple]) -> dict[int, tuple]:
    source, wanted = [Counter(f for row in rows for f in _features(row[1])) for rows in (docs, target)]
    s_all, t_all = sum(source.values()), sum(wanted.values())
    scored = {}
    for id, text in docs:
        found = _features(text)
        gain = [math.floor(1000 * math.log((wanted[b] + 1) * (s_all + 10_000) / ((source[b] + 1) * (t_all + 10_000)))) for b in found]
        weight = sum(gain) // len(gain) if gain else 0
        h = int(hashlib.sha256(f"7:{id}".encode()).hexdigest()[:8], 16)
        scored[id] = (len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))))
    able = sorted((-s[2], i) for i, s in scored.items() if s[0] >= 39)
    ranks = {i: k for k, (_, i) in enumerate(able[: 25 * len(able) // 100], 1)}
    return {i: (*s, ranks.get(i)) for i, s in scored.items()}


def test_equals_plain_arithmetic(spark, data_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text").collect()]
    rows += [(-1, None), (-2, ""), (-3, "Über ÉTÉ x-y_z 9\x00a " * 20), (-4, "the the " * 5000), (-5, "!?"), (-6, "the the " * 5000)]
    target = [tuple(r) for r in spark.read.parquet(f"{data_dir}/sf0.001/benchmark.parquet").select("item_id", "text").collect()]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumnRenamed("doc_id", "id").repartition(5)
    found = resample(docs, spark.createDataFrame(target, "id string, text string"), id="id").collect()
    assert {r.id: tuple(r)[1:] for r in found} == _expected(rows, target)
    assert len(found) == len(rows)


def test_empty_tables_and_repeated_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resample(none, none).count() == 0
    twice = spark.createDataFrame([(1, "a b " * 20)] * 8 + [(None, "c")], "doc_id long, text string")
    assert sorted(r["rank"] or 0 for r in resample(twice, none).collect()) == [0] * 7 + [1, 2]
