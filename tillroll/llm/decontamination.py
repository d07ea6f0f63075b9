"""Finds benchmark items inside training texts.

A text is contaminated by an item when it holds at least 75 % of the item's
distinct five-word shingles, wherever they are in the text and however long the
text is. The search is by containment, not by similarity of whole texts. An item of
three or four words is looked up as a whole, in shingles of its own length.

Items are partitioned by size, in powers of two. Each keeps a MinHash sketch: its
shingles with the smallest hashes, one more than the largest item of its
partition may lack at that containment. Whatever a contaminated text lacks, one
sketched shingle is in it, so looking up the sketches misses nothing. The few
pairs found are then verified on the words of their shingles.

All steps are DataFrame expressions. Only the sketches take part in the search
over all texts, and Spark broadcasts them when their measured size allows it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.stored import store

SHINGLE_WORDS, CONTAINMENT_PERCENT = 5, 75
SHORTEST_INSIDE = 3  # One or two words are in many texts that have nothing to do with the item.


def _words(text: Column) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _per_shingle(words: Column, value, shorter: Sequence[int] = ()) -> Column:
    """``value(first word's place, length)`` for each shingle, and for those of the ``shorter`` lengths.

    A text of fewer than five words is one shingle, a text without words none.
    """

    def of_length(length: int, least: int) -> Column:
        last = F.greatest(F.size(words) - length, F.lit(0))
        return F.when(F.size(words) >= least, F.transform(F.sequence(F.lit(0), last), lambda i: value(i, length))).otherwise(F.array())

    return F.concat(of_length(SHINGLE_WORDS, 1), *[of_length(n, n) for n in shorter])


def _hashes(words: str, shorter: Sequence[int] = ()) -> Column:
    return _per_shingle(F.col(words), lambda i, n: F.xxhash64(*[F.get(F.col(words), i + j) for j in range(n)]), shorter)


def _phrases(words: str, shorter: Sequence[int] = ()) -> Column:
    return F.array_distinct(_per_shingle(F.col(words), lambda i, n: F.array_join(F.slice(F.col(words), i + 1, n), " "), shorter))


def _sketches(items: DataFrame, percent: int) -> DataFrame:
    """``(hash, item)`` of each item's sketch, from ``items (item, words)``."""
    hashed = items.select("item", F.array_sort(F.array_distinct(_hashes("words"))).alias("hashes")).where("size(hashes) > 0")
    largest = F.pow(2, F.floor(F.log2(F.size("hashes"))) + 1) - 1  # of the size partition
    length = (F.floor(largest * (100 - percent) / 100) + 1).cast("int")
    return hashed.select("item", F.explode(F.slice("hashes", F.lit(1), length)).alias("hash"))


def contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    percent: int = CONTAINMENT_PERCENT,
) -> DataFrame:
    """``(id, text_hash, item_id, n_shingles, n_found)``: each text and each benchmark item it contains.

    Case, punctuation and spacing don't matter. An item of three or four
    words must be in the text as a whole; one of one or two words is only found
    in a text of exactly these words.
    NULL, empty and wordless texts and items match nothing. Repeated rows give
    one result; equal ids with different texts are told apart by ``text_hash``
    (``xxhash64`` of the text), and rows without an id are searched as well.
    Either table may be empty.
    """
    items = benchmark.select(F.col(item_id).alias("item"), _words(F.col(item_text)).alias("words")).distinct()
    items = store(items.select(F.struct("item", F.xxhash64("words").alias("of")).alias("item"), "words"), "items")
    texts = docs.select(F.struct(F.col(id).alias("id"), F.xxhash64(text).alias("of")).alias("doc"), F.col(text).alias("text"))
    sketches = store(_sketches(items, percent), "sketches")
    lengths = items.select(F.size("words").alias("n")).where(F.col("n").between(SHORTEST_INSIDE, SHINGLE_WORDS - 1)).distinct()
    shorter = sorted(r.n for r in lengths.collect())

    looked_up = texts.select("doc", _words(F.col("text")).alias("words")).select("doc", F.explode(_hashes("words", shorter)).alias("hash"))
    pairs = store(looked_up.join(sketches, "hash").select("doc", "item").distinct(), "candidates")

    found = texts.join(pairs.select("doc").distinct(), "doc", "left_semi").dropDuplicates(["doc"])
    phrases = store(found.select("doc", _words(F.col("text")).alias("words")).select("doc", _phrases("words", shorter).alias("theirs")), "phrases")
    own = items.select("item", _phrases("words").alias("own"))
    both = pairs.join(own, "item").join(phrases, "doc")
    counted = both.select("doc", "item", F.size("own").alias("n"), F.size(F.array_intersect("own", "theirs")).alias("found"))
    return counted.where(100 * F.col("found") >= percent * F.col("n")).select(
        F.col("doc.id").alias(id),
        F.col("doc.of").alias("text_hash"),
        F.col("item.item").alias(item_id),
        F.col("n").cast("long").alias("n_shingles"),
        F.col("found").cast("long").alias("n_found"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` without the texts that contain a benchmark item; columns and repeated rows stay as they are."""
    hits = store(contaminated(docs, benchmark, id, text, **options), "contaminated")
    hits = hits.select(F.col(id).alias("_id"), F.col("text_hash").alias("_hash")).distinct()
    return docs.join(hits, docs[id].eqNullSafe(hits["_id"]) & (F.xxhash64(docs[text]) == hits["_hash"]), "left_anti")
