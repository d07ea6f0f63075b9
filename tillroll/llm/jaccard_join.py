"""Near-duplicate texts: every pair whose word shingles have a Jaccard similarity of 0.75 or more.

A T-occurrence search over an inverted index of shingles, spread over a cluster.
Two sets of sizes m and n are similar when they share at least
``T = 3 (m + n) / 7`` shingles, so a partner must occur in that many of a text's
inverted lists. As in DivideSkip, only the short lists are merged and the long
ones are probed:

* Shingles are ordered with the frequent ones last. Similar sets always share
  one of the first ``n / 4 + 1`` of that order, so only these lists are built
  and merged (by the shuffle's sorted merge); the long lists rarely are.
* A candidate must be in so many short lists that the long ones can still bring
  it to T. Those left are looked up in the remaining lists. Whether a text is in
  the list of a shingle is answered by a binary search in the text's own sorted
  set, and the pair is kept when the count reaches T.

Large groups of similar texts never expand into all their pairs. The members of
a list first meet a few common partners; after that, only members that are
still in different groups meet each other. Links inside a group that is already
connected cannot change the result, and all others are checked.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import add_columns, as_texts, free_names, text_slices
from tillroll.llm.bit_field import bit_field, holds
from tillroll.llm.components import connected_components
from tillroll.llm.stored import broadcast_if_small, store
from tillroll.llm.words import shingle_sets
from tillroll.shipping import ship_package

_FIELD_BITS = 27  # 16 MB
_SIZES_FIT = "4 * least(m, n) >= 3 * greatest(m, n)"


def frequent_shingles(docs: DataFrame, fraction: float = 0.06, at_least: int = 2, most: int = 500_000) -> np.ndarray:
    """Shingles seen often in a sample of ``docs (id, text)``, ascending.

    They only decide the order of shingles. Whatever the sample misses makes
    lists longer, and never changes a result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                hashes, counts = np.unique(shingle_sets(as_texts(part.column("text")))[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(counts)], ["h", "k"])

    seen = docs.select("text").sample(fraction, seed=1).mapInArrow(run, "h long, k long")
    often = seen.groupBy("h").agg(F.sum("k").alias("k")).where(F.col("k") >= at_least).orderBy(F.desc("k"), "h").limit(most)
    return np.sort(often.select("h").toArrow().column("h").to_numpy().view(np.uint64))


def _with_sets(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """Add each text's set size, a digest of its set, and the shingles whose lists it enters."""

    def describe(texts: pa.Array) -> list:
        hashes, offsets = shingle_sets(texts)
        late = np.zeros(len(hashes), bool)
        if len(frequent):
            late = frequent[np.searchsorted(frequent, hashes).clip(max=len(frequent) - 1)] == hashes
        digests, first = [], []
        for a, b in zip(offsets[:-1], offsets[1:], strict=True):
            own, last = hashes[a:b], late[a:b]
            digests.append(blake2b(own.tobytes(), digest_size=16).digest())
            first.append(np.concatenate([own[~last], own[last]])[: len(own) // 4 + 1] if len(own) else own)
        values = np.concatenate([np.zeros(0, np.uint64), *first]).view(np.int64)
        ends = np.concatenate([[0], np.cumsum([len(x) for x in first])]).astype(np.int32)
        return [np.diff(offsets), pa.array(digests, pa.binary()), pa.ListArray.from_arrays(pa.array(ends), pa.array(values))]

    return add_columns(docs, "text", "n long, digest binary, keys array<long>", describe).drop("text")


def _postings(sets: DataFrame, field: np.ndarray) -> DataFrame:
    """``(node, n, place, h)`` for the shingles in ``keys`` of ``sets (node, n, keys)`` that ``field`` may hold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("keys")
            hashes = keys.flatten()
            sizes = keys.value_lengths().to_numpy()
            row = np.repeat(np.arange(len(sizes)), sizes)
            place = np.arange(len(hashes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            kept = np.flatnonzero(holds(field, hashes.to_numpy().view(np.uint64)))
            columns = [batch.column(c).take(pa.array(row[kept])) for c in ("node", "n")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(place[kept]), hashes.take(pa.array(kept))], ["node", "n", "place", "h"])

    return sets.mapInArrow(run, "node long, n long, place long, h long")


def _overlaps(pairs: DataFrame) -> DataFrame:
    """Keep the pairs of ``(a, b, text, other)`` that share enough shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                one, cuts = shingle_sets(as_texts(part.column("text")))
                two, ends = shingle_sets(as_texts(part.column("other")))
                similar = np.zeros(part.num_rows, bool)
                for i in range(part.num_rows):
                    x, y = one[cuts[i] : cuts[i + 1]], two[ends[i] : ends[i + 1]]
                    if len(x) and len(y):
                        shared = int((y[np.searchsorted(y, x).clip(max=len(y) - 1)] == x).sum())
                        similar[i] = 100 * shared >= 75 * (len(x) + len(y) - shared)
                yield part.select(["a", "b"]).filter(pa.array(similar))

    return pairs.mapInArrow(run, "a long, b long")


def _links(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The similar ones among candidate ``pairs (a, b)`` of ids."""
    ids = store(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "ids")
    texts = store(docs.join(broadcast_if_small(ids), "id", "left_semi").distinct(), "texts")
    with_one = pairs.join(texts.select(F.col("id").alias("a"), "text"), "a")
    with_both = with_one.join(texts.select(F.col("id").alias("b"), F.col("text").alias("other")), "b")
    return store(_overlaps(with_both.select("a", "b", "text", "other")), "links")


def _meet_common_partners(lists: DataFrame, tries: int = 3) -> DataFrame:
    """Pair each member of a list with a few members that all lists of a group tend to agree on.

    The first is the one with the most shared shingles for its size. In a group of
    edited copies that is the text closest to what they were made from. The
    others come from random orders.
    """
    shared = lists.groupBy("node").agg(F.count("*").alias("k"))
    ranked = lists.join(shared, "node").withColumn("rank0", (-1_000_000 * F.col("k") / F.col("n")).cast("long"))
    for k in range(1, tries):
        ranked = ranked.withColumn(f"rank{k}", F.xxhash64("node", F.lit(k)))
    firsts = [F.min(F.struct(F.col(f"rank{k}").alias("rank"), "node", "n")).alias(f"c{k}") for k in range(tries)]
    leaders = ranked.groupBy("h").agg(*firsts).select("h", F.explode(F.array(*[f"c{k}" for k in range(tries)])).alias("c"))
    leaders = leaders.select("h", F.struct("c.node", "c.n").alias("c")).distinct()
    met = lists.join(leaders.select("h", F.col("c.node").alias("other"), F.col("c.n").alias("m")), "h")
    return _in_enough_lists(met.where("node <> other").where(_SIZES_FIT), lists)


def _meet_other_groups(lists: DataFrame, groups: DataFrame) -> DataFrame:
    """Pair members of the same list that are in different groups.

    Similar sets meet in the list of their first common shingle, and there each
    of them still has T shingles from that one on. Other meetings don't count.
    """
    named = lists.join(groups, "node", "left").select("h", "node", "n", "place", F.coalesce("component", "node").alias("g"))
    named = store(named, "lists")
    # What a group can reach at best decides whether its members are paired at all.
    present = named.groupBy("h", "g").agg(F.max(F.col("n") - F.col("place")).alias("rest"), F.min("n").alias("least"))
    split = present.groupBy("h").count().where("count > 1").select("h")
    present = present.join(split, "h")
    others = present.select("h", F.col("g").alias("g2"), F.col("rest").alias("rest2"), F.col("least").alias("least2"))
    within_reach = "g < g2 and 7 * least(rest, rest2) >= 3 * (least + least2)"
    apart = present.join(others, "h").where(within_reach).select("h", "g", "g2")
    enough_left = "7 * least(n - place, m - place2) >= 3 * (m + n)"
    one = apart.join(named, ["h", "g"]).select("h", "g2", "node", "n", "place")
    two = named.select("h", F.col("g").alias("g2"), F.col("node").alias("other"), F.col("n").alias("m"), F.col("place").alias("place2"))
    return _in_enough_lists(one.join(two, ["h", "g2"]).where(enough_left), lists)


def _in_enough_lists(met: DataFrame, lists: DataFrame) -> DataFrame:
    """The pairs of ``met`` that can still reach T, given how many short lists hold both.

    Whatever else they share comes after the last short list of one of them, so
    it is at most what that text has left.
    """
    pairs = store(met.select("node", "n", "other", "m").distinct(), "met")
    theirs = lists.select("h", F.col("node").alias("other"), F.col("n").alias("m"))
    together = pairs.join(lists.select("h", "node", "n"), ["node", "n"]).join(theirs, ["h", "other", "m"])
    sides = [F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b"), F.least("m", "n").alias("m"), F.greatest("m", "n").alias("n")]
    counted = together.select(*sides).groupBy("a", "b", "m", "n").count()
    return counted.where("7 * (count + n - n div 4 - 1) >= 3 * (m + n)").select("a", "b").distinct()


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, n_shingles, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest id that the row reaches over links, itself
    included. Texts that are NULL, empty or blank have no shingles and link with
    nothing; a text with one to four words has its whole sequence as the only
    one. Repeated rows stay, with the same component. Where an id comes with
    several texts, the links of each count for the id; a row without an id has
    no component and links nothing.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    sets = store(_with_sets(texts, frequent_shingles(texts)), "sets")
    # Texts with equal sets act as one node from here on: the smallest id among them.
    filled = sets.where("id is not null and n > 0")
    nodes = filled.groupBy("n", "digest").agg(F.min("id").alias("node"))
    copies = filled.select("id", "n", "digest").join(nodes, ["n", "digest"]).where("id <> node")
    copies = store(copies.select("id", "digest", "node").distinct(), "copies")
    first = filled.join(broadcast_if_small(copies), ["id", "digest"], "left_anti")
    # Most shingles occur once. They are sorted out by a bit field, before whole rows are shuffled.
    counted = first.select(F.explode("keys").alias("h")).groupBy("h").count().where("count > 1")
    shared = store(counted.select("h"), "shared")
    keyed = first.select(F.col("id").alias("node"), "n", "keys")
    lists = store(_postings(keyed, bit_field(shared, _FIELD_BITS)).join(shared, "h"), "lists")

    texts = texts.where("id is not null")
    met = store(_meet_common_partners(lists), "pairs")
    links = [_links(met, texts), copies.select(F.col("id").alias("a"), F.col("node").alias("b"))]
    groups = connected_components(reduce(DataFrame.union, links))
    apart = _meet_other_groups(lists, groups).join(met, ["a", "b"], "left_anti")
    links.append(_links(store(apart, "pairs"), texts))
    groups = connected_components(reduce(DataFrame.union, links))

    out = sets.select("id", "n").join(groups.withColumnRenamed("node", "id"), "id", "left")
    return out.select(F.col("id").alias(id), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))


def keep_one_of_each_group(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near duplicates: the one with the smallest id.

    Where an id comes with several texts, each is judged by itself; all but one of
    them rank after the other ids. Of repeated rows one stays. Rows without an id
    and texts without words are in no group and stay. Columns are as they were.
    """
    own, many, first, node, dropped = free_names(docs, "_id", "_rows", "_first", "_node", "_gone")
    counted = docs.groupBy(F.col(id).alias(own)).agg(F.count("*").alias(many), F.min(F.xxhash64(text)).alias(first))
    repeated = store(counted.where((F.col(many) > 1) & F.col(own).isNotNull()).drop(many), "repeated")
    named = docs.join(broadcast_if_small(repeated), F.col(id) == F.col(own), "left")
    further = F.xxhash64(id, text).bitwiseOR(F.lit(2**62)).bitwiseAND(F.lit(2**63 - 1))
    named = named.withColumn(node, F.when(F.xxhash64(text) != F.col(first), further).otherwise(F.col(id).cast("long")))

    groups = near_duplicates(named, node, text)
    gone = store(groups.where(F.col(node) != F.col("component_id")).select(F.col(node).alias(dropped)).distinct(), "dropped")
    kept = named.join(broadcast_if_small(gone), F.col(node) == F.col(dropped), "left_anti")
    once = kept.where(F.col(first).isNull()).union(kept.where(F.col(first).isNotNull()).dropDuplicates([id, text]))
    return once.drop(own, first, node)
