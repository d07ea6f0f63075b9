"""Log-likelihood of whole texts under a recurrent language model learnt from the corpus.

The output is factored by word class: a gated recurrent network gives the chance
of the next class from all words before, and the word's share of its class comes
from corpus counts. Every frequent word is a class of its own. The others are
classed by their last letters, which tell languages and parts of speech apart and
are known for unseen words too.

Counts cover all training texts. The network first learns from a few texts in
one task. Then all training texts are dealt into parts by their hashes; each part
trains its own copy from there, and the copies are averaged by the words they have
seen. So the model depends on the texts alone, not on how the table is partitioned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm import gated_network as network
from tillroll.llm.adam import Adam
from tillroll.llm.batches import add_columns, as_texts, text_bytes, text_slices
from tillroll.llm.stored import store
from tillroll.llm.words import Words, read_words
from tillroll.shipping import ship_package

FREQUENT, ENDINGS, END = 95, 32, 95  # classes: frequent words, the end of a text, endings
CLASSES = FREQUENT + 1 + ENDINGS
LOOKED_UP, SLICE, SMOOTH = 200_000, 12 << 20, 0.1
PART_BYTES = 16 << 20  # of texts for each copy of the network
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_FOLDED = np.arange(256, dtype=np.int64)
_FOLDED[65:91] += 32


def _endings(words: Words, data: np.ndarray) -> np.ndarray:
    """A class from each word's last two bytes, without one closing mark."""
    last = words.ends - 1
    last = np.where(~_LETTER[data[last]] & (last > words.begins), last - 1, last)
    before = np.where(last > words.begins, _FOLDED[data[np.maximum(last - 1, 0)]], 0)
    return (before * 31 + _FOLDED[data[last]]) * 2_654_435_761 % 2**32 * ENDINGS // 2**32


@dataclass(frozen=True)
class Vocabulary:
    """What the corpus says about words: totals, and the counts of the most frequent ones."""

    tokens: int
    distinct: int
    texts: int
    hashes: np.ndarray  # ascending, of the words looked up in memory
    counts: np.ndarray
    classes: np.ndarray  # of these words; -1: by ending
    class_sizes: np.ndarray  # smoothed counts in each class

    def class_shares(self) -> np.ndarray:
        """Each class's share of all tokens."""
        sizes = self.class_sizes.copy()
        own = self.classes >= 0
        sizes[self.classes[own]] = self.counts[own] + SMOOTH
        sizes[END] = self.texts + SMOOTH
        return sizes / sizes.sum()

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """Place of each word among those looked up, or -1."""
        if not len(self.hashes):
            return np.full(len(hashes), -1)
        at = np.searchsorted(self.hashes, hashes).clip(max=len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, at, -1)

    def read(self, texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
        """Words, their places, and the classes of all texts end to end, each closed by END, with their starts."""
        words = read_words(texts, lower=True)
        places = self.places(words.hashes)
        own = np.where(places >= 0, self.classes[places] if len(self.classes) else -1, -1)
        own = np.where(own >= 0, own, END + 1 + _endings(words, text_bytes(texts)))
        starts = words.starts + np.arange(len(words.starts))
        return words, places, np.insert(own, words.starts[1:], END), starts


def count_words(texts: DataFrame) -> DataFrame:
    """``(h, ending, c)``: how often each word of ``texts (text)`` occurs, over all of them."""
    ship_package(texts.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", SLICE):
                column = as_texts(part.column("text"))
                words = read_words(column, lower=True)
                hashes, first, counts = np.unique(words.hashes, return_index=True, return_counts=True)
                endings = _endings(words, text_bytes(column))[first] if len(first) else np.zeros(0, np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(endings), pa.array(counts)], ["h", "ending", "c"])

    return texts.select("text").mapInArrow(run, "h long, ending long, c long").groupBy("h", "ending").agg(F.sum("c").alias("c"))


def learn_vocabulary(counts: DataFrame, texts: int) -> Vocabulary:
    """Totals over all of ``counts``, and its ``LOOKED_UP`` most frequent words."""
    by_ending = {r.ending: r for r in counts.groupBy("ending").agg(F.sum("c").alias("c"), F.count("*").alias("k")).collect()}
    top = counts.orderBy(F.desc("c"), "h").limit(LOOKED_UP).toArrow()
    hashes, endings, found = (top.column(c).to_numpy() for c in ("h", "ending", "c"))
    sizes = np.full(CLASSES, SMOOTH)
    for ending, row in by_ending.items():
        sizes[END + 1 + ending] += row.c + SMOOTH * row.k
    np.subtract.at(sizes, END + 1 + endings[:FREQUENT], found[:FREQUENT] + SMOOTH)
    classes = np.full(len(hashes), -1)
    classes[:FREQUENT] = np.arange(min(FREQUENT, len(hashes)))
    order = np.argsort(hashes.view(np.uint64))
    tokens = sum(r.c for r in by_ending.values()) + texts
    distinct = sum(r.k for r in by_ending.values()) + (texts > 0)
    return Vocabulary(tokens, distinct, texts, hashes.view(np.uint64)[order], found[order], classes[order], np.maximum(sizes, SMOOTH))


def train_round(texts: DataFrame, vocabulary: Vocabulary, weights: network.Weights, rate: float) -> network.Weights:
    """Train a copy of ``weights`` on all texts of each partition, and average the copies by their words."""
    ship_package(texts.sparkSession)
    names, shapes = list(weights), [w.shape for w in weights.values()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        adam, seen = Adam({k: w.copy() for k, w in weights.items()}, rate), 0
        for batch in batches:
            for part in text_slices(batch, "text", SLICE):
                _, _, classes, starts = vocabulary.read(as_texts(part.column("text")))
                network.train(adam, classes, starts[:-1], END)
                seen += len(classes)
        if seen:
            flat = np.concatenate([w.ravel() for w in adam.weights.values()]).astype(np.float64)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat * seen), pa.array(np.full(len(flat), seen))], ["i", "w", "n"])

    copies = texts.select("text").mapInArrow(run, "i long, w double, n long")
    mean = copies.groupBy("i").agg((F.sum("w") / F.sum("n")).alias("w")).orderBy("i").toArrow().column("w").to_numpy().astype(np.float32)
    if not len(mean):
        return weights
    cuts = np.cumsum([np.prod(s) for s in shapes])[:-1]
    return {k: x.reshape(s) for k, x, s in zip(names, np.split(mean, cuts), shapes, strict=True)}


def score_texts(docs: DataFrame, trains: Column, text: str = "text", first_texts: int = 2000) -> DataFrame:
    """Score every text of ``docs``, learning from the rows for which ``trains`` holds.

    Adds ``n_tokens`` (words and one end), ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 chance from smoothed word counts
    alone) and ``score`` (log10 chance from the network). ``first_texts`` bounds
    the texts of the first training round only; the second covers all of them.
    NULL and empty texts consist of the end alone. Repeated rows are scored alike
    and count as often as they occur. Without training texts every class is
    about equally likely. Other columns pass through; those named like the added ones
    are replaced.
    """
    training = docs.where(F.coalesce(trains, F.lit(False))).select(F.col(text).alias("text"))
    counts = store(count_words(training), "word-counts")
    texts, size = training.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    vocabulary = learn_vocabulary(counts, texts)
    weights = network.new_weights(CLASSES)
    weights["bias"] = np.log(vocabulary.class_shares()).astype(np.float32)  # begins as good as plain counts
    mixed = F.xxhash64("text")
    first = training.orderBy(mixed).limit(first_texts).coalesce(1)
    dealt = training.repartition(size // PART_BYTES + 1, mixed, F.octet_length("text")).sortWithinPartitions(mixed)
    for part, rate in ((first, 0.005), (dealt, 0.001)):
        weights = train_round(part, vocabulary, weights, rate)

    log_counts = np.append(np.log10(vocabulary.counts + SMOOTH), 0.0)  # the last for words not looked up in memory
    log_sizes = np.log10(vocabulary.class_sizes)
    log_end = float(np.log10(vocabulary.texts + SMOOTH))

    def judge(texts: pa.Array) -> list:
        words, places, classes, starts = vocabulary.read(texts)
        per_text = lambda values, cuts: np.diff(np.concatenate([[0], np.cumsum(values)])[cuts])
        by_ending = classes > END
        shares = np.zeros(len(classes))
        worded = np.delete(np.arange(len(classes)), starts[1:] - 1)
        shares[worded] = log_counts[places]
        shares = np.where(by_ending, shares - log_sizes[classes], 0)
        rare = places < 0
        ends = np.concatenate([[0], np.cumsum(per_text(rare, words.starts))]).astype(np.int32)
        return [
            words.counts + 1,
            per_text(~rare, words.starts) + (vocabulary.texts > 0),
            per_text(log_counts[places], words.starts) + log_end,
            network.score(weights, classes, starts, END) / np.log(10) + per_text(shares, starts),
            pa.ListArray.from_arrays(pa.array(ends), pa.array(words.hashes[rare].view(np.int64))),
        ]

    fields = "n_tokens long, n_known long, base_score double, score double, _rare array<long>"
    judged = store(add_columns(docs, text, fields, judge, SLICE).drop(text).withColumn("_row", F.monotonically_increasing_id()), "scores")
    # Words that are not looked up in memory get their counts by a join.
    rare = judged.select("_row", F.explode("_rare").alias("h")).join(counts.select("h", "c"), "h", "left")
    rest = rare.groupBy("_row").agg(F.count("c").alias("_known"), F.sum(F.log10(F.coalesce("c", F.lit(0)) + SMOOTH)).alias("_share"))
    total = float(np.log10(vocabulary.tokens + SMOOTH * (vocabulary.distinct + 1)))
    share = F.coalesce("_share", F.lit(0.0))
    return judged.join(rest, "_row", "left").withColumns(
        {
            "n_known": F.col("n_known") + F.coalesce("_known", F.lit(0)),
            "base_score": F.col("base_score") + share - F.col("n_tokens") * total,
            "score": F.col("score") + share,
            "train_tokens": F.lit(vocabulary.tokens).cast("long"),
        }
    ).drop("_row", "_rare", "_known", "_share")
