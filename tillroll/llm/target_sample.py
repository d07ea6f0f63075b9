"""Draws the documents that look most like a target text collection.

Importance resampling over hashed word and word-pair features (DSIR): a feature's
gain says how much more often the target holds its bucket than the documents do; a
document's weight is its mean gain; adding Gumbel noise to the weights and keeping
the highest draws without replacement in proportion to them.

A bucket is a CRC-32 of the feature. Most features are a few frequent ones, so every
task gets a table of bounded size: the CRC state after each frequent word, from which
any pair continues, and the buckets of frequent pairs. All other features are hashed
where they occur. Both ways give the same bucket, so what is in the table only
decides the speed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.batches import add_columns, as_texts, text_slices
from tillroll.llm.stored import store
from tillroll.shipping import ship_package

BUCKETS = 10_000

# Lower-cases A-Z and turns every other ASCII character but digits and a-z into a blank.
_WORD_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else 0x20 for b in range(256)
)


def words_of(text: str) -> list[bytes]:
    """A text's words: runs of digits, letters and all characters beyond ASCII, A-Z as a-z."""
    return text.encode().translate(_WORD_BYTES).split()


class FrequentFeatures(dict):
    """CRC-32 of words, ready for frequent ones and computed for all others; and buckets of frequent pairs."""

    def __init__(self, words: list[bytes], pairs: list[bytes]):
        super().__init__((w, crc32(w)) for w in words)
        self.pairs = {p: crc32(p) % BUCKETS for p in pairs}

    def __missing__(self, word: bytes) -> int:
        return crc32(word)

    def __reduce__(self):
        return FrequentFeatures, (list(self), list(self.pairs))

    def buckets(self, words: list[bytes]) -> np.ndarray:
        """The bucket of every word and of every two words in a row."""
        states = [self[w] for w in words]
        following = [b" " + w for w in words[1:]]
        known = self.pairs.get
        pairs = [
            crc32(second, state) % BUCKETS if (b := known(first + second)) is None else b
            for first, second, state in zip(words, following, states)
        ]
        return np.concatenate([np.array(states, np.int64) % BUCKETS, np.array(pairs, np.int64)])


def frequent_features(docs: DataFrame, fraction: float = 0.01, most_words: int = 20_000, most_pairs: int = 50_000) -> FrequentFeatures:
    """The most frequent features of a sample of ``docs (text)``, at most as many as stated."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                counts: dict[bytes, int] = {}
                for text in as_texts(part.column("text")).to_pylist():
                    words = words_of(text)
                    for feature in words + [a + b" " + b for a, b in zip(words, words[1:])]:
                        counts[feature] = counts.get(feature, 0) + 1
                often = {f: k for f, k in counts.items() if k > 1}
                yield pa.RecordBatch.from_arrays([pa.array(list(often), pa.binary()), pa.array(list(often.values()), pa.int64())], ["f", "k"])

    seen = docs.sample(fraction, seed=1).mapInArrow(run, "f binary, k long").groupBy("f").agg(F.sum("k").alias("k"))
    seen = store(seen, "features")
    is_pair = F.locate(" ", F.col("f").cast("string")) > 0
    top = [seen.where(c).orderBy(F.desc("k"), "f").limit(n).collect() for c, n in ((~is_pair, most_words), (is_pair, most_pairs))]
    return FrequentFeatures(*[[bytes(r.f) for r in rows] for rows in top])


def bucket_totals(texts: DataFrame, frequent: FrequentFeatures) -> np.ndarray:
    """How many features of all ``texts (text)`` fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in text_slices(batch, "text"):
                for text in as_texts(part.column("text")).to_pylist():
                    total += np.bincount(frequent.buckets(words_of(text)), minlength=BUCKETS)
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(total[filled])], ["bucket", "k"])

    counted = texts.select("text").mapInArrow(run, "bucket long, k long").groupBy("bucket").agg(F.sum("k").alias("k"))
    totals = np.zeros(BUCKETS, np.int64)
    for row in counted.collect():  # at most one row a bucket
        totals[row.bucket] = row.k
    return totals


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much likelier the target is to hold each bucket, rounded down."""
    whole_source, whole_target = float(source.sum() + BUCKETS), float(target.sum() + BUCKETS)
    ratio = [(t + 1.0) * whole_source / ((s + 1.0) * whole_target) for s, t in zip(source.tolist(), target.tolist())]
    return np.array([math.floor(1000 * math.log(r)) for r in ratio], np.int64)


def _noise(id: str, seed: int) -> Column:
    """Gumbel noise times 1000, rounded down, from a hash of the seed and the id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id).cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(4294967296.0)
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample(
    docs: DataFrame, target: DataFrame, id: str = "doc_id", text: str = "text", percent: int = 25, least_words: int = 20, seed: int = 7
) -> DataFrame:
    """``(id, n_features, weight, score, rank)`` for every row of ``docs``; ``rank`` counts the drawn ones from 1.

    Drawn are the ``percent`` of the documents of ``least_words`` words or more that score
    highest, equal scores by the smaller id. NULL and empty texts have no features and
    weight 0. Repeated rows are drawn one by one; a NULL id counts as ''. Without
    documents the result is empty; without a target all features of a bucket count alike.
    """
    ship_package(docs.sparkSession)
    texts, wanted = [df.select(F.col(text).alias("text")) for df in (docs, target)]
    frequent = frequent_features(texts)
    gain = gains(bucket_totals(texts, frequent), bucket_totals(wanted, frequent))

    def weigh(texts: pa.Array) -> list:
        found = [frequent.buckets(words_of(t)) for t in texts.to_pylist()]
        weights = [int(gain[b].sum()) // len(b) if len(b) else 0 for b in found]
        return [pa.array([len(b) for b in found], pa.int64()), pa.array(weights, pa.int64())]

    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    weighed = add_columns(rows, "text", "n_features long, weight long", weigh).drop("text")
    scored = store(weighed.withColumn("score", F.col("weight") + _noise("id", seed)), "scored")
    ranked = _draw(scored, percent, F.col("n_features") >= 2 * least_words - 1)
    return ranked.select(F.col("id").alias(id), "n_features", "weight", "score", "rank")


def _draw(scored: DataFrame, percent: int, may_be_drawn: Column) -> DataFrame:
    """Number the highest scores.

    No task sorts all rows. Scores are whole numbers within some tens of thousands, so a
    small table says how many rows lie above each, and rows are only numbered among those
    of their own score.
    """
    able = scored.where(may_be_drawn)
    levels = store(able.groupBy("score").agg(F.count("*").alias("rows")), "levels")
    above = levels.select("score", (F.sum("rows").over(Window.orderBy(F.desc("score"))) - F.col("rows")).alias("above"))
    drawn = (levels.agg(F.sum("rows")).first()[0] or 0) * percent // 100
    place = F.col("above") + F.row_number().over(Window.partitionBy("score").orderBy("id"))
    placed = able.join(F.broadcast(above), "score").withColumn("rank", F.when(place <= drawn, place)).drop("above")
    return placed.unionByName(scored.where(~may_be_drawn).withColumn("rank", F.lit(None).cast("long")))
