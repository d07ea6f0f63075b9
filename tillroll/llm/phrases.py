"""Mines the fixed phrases of each language: words that stand together more often than chance.

Counts of all phrases of one to four words would be several times the size of the
texts, though few reach the least count. A phrase can only reach it if all shorter
ones inside it do. So the phrases are first counted length by length as hashes, and
what reaches the count is marked in a bit field of fixed size. Only marked phrases
are then counted as texts. A bit shared by chance lets a rare phrase through to the
exact count, which drops it; none is ever lost.

The exact counts are kept sorted twice, by their first and by their last words, as in
the external estimation of language models. Merging both streams with the phrases
gives the counts of every left and right part, and of a phrase's own extensions.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.batches import as_texts, text_bytes, text_offsets, text_slices
from tillroll.llm.bit_field import bit_field, holds
from tillroll.llm.stored import store
from tillroll.llm.words import mix, read_words
from tillroll.shipping import ship_package

LONGEST = 4
UNKNOWN_LANGUAGE = "und"
_BITS = 26  # of the bit field of each length: 8 MB
_PART_BITS, _REST_BITS = 12, 28  # of each hash, which travels as its part's number and the rest
_SLICE, _MERGED = 4 << 20, 4_000_000  # bytes of text read at once; hashes that a task holds before it passes them on

# A-Z as a-z; the marks that end a piece become line breaks, which no word holds.
_CLEAN = np.arange(256, dtype=np.uint8)
_CLEAN[0x41:0x5B] += 32
_CLEAN[[*b".,;:!?", *range(0x0A, 0x0E)]] = 0x0A
_PLACES = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5)]


class _Texts:
    """The words of some texts as hashes that differ by language, and which words share a piece."""

    def __init__(self, texts: pa.Array, languages: list[str]):
        self.data, offsets = _CLEAN[text_bytes(texts)], text_offsets(texts)
        buffers = [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(self.data.tobytes())]
        words = read_words(pa.Array.from_buffers(pa.large_string(), len(texts), buffers), lower=False)
        self.begins, self.ends = words.begins, words.ends
        self.text = np.repeat(np.arange(len(texts)), words.counts)
        own = np.array([crc32(x.encode()) for x in languages], np.uint64)
        self.hashes = mix(words.hashes + own[self.text])
        # Both terms only grow, so they add up to the same just where no mark and no end of a text lies between.
        self.piece = np.cumsum(self.data == 0x0A)[self.begins] + self.text

    def phrases(self, length: int, fields: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The first words and the hashes of all phrases of ``length`` words that may be frequent."""
        at = np.arange(max(0, len(self.hashes) - length + 1))
        at = at[self.piece[at] == self.piece[at + length - 1]]
        if length > 1:
            for shift in (0, 1):
                at = at[holds(fields[length - 2], self._hash(at + shift, length - 1))]
        hashes = self._hash(at, length)
        if length > len(fields):
            return at, hashes
        often = holds(fields[length - 1], hashes)
        return at[often], hashes[often]

    def _hash(self, at: np.ndarray, length: int) -> np.ndarray:
        total = np.full(len(at), length, np.uint64)
        for j in range(length):
            total += self.hashes[at + j] * _PLACES[j]
        return mix(total)

    def written(self, at: int, length: int) -> bytes:
        """A phrase with one space between its words."""
        return b" ".join(self.data[self.begins[at] : self.ends[at + length - 1]].tobytes().split())


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[_Texts, list[str]]]:
    for batch in batches:
        for part in text_slices(batch, "text", _SLICE):
            languages = part.column("lang").to_pylist()
            yield _Texts(as_texts(part.column("text")), languages), languages


def _merged(found: Iterator[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct hashes, ascending, and their counts, merged over as many slices as ``_MERGED`` allows."""
    held, sizes, many = [], [], 0
    for hashes in found:
        distinct, counts = np.unique(hashes, return_counts=True)
        held.append(distinct)
        sizes.append(counts)
        many += len(distinct)
        if many >= _MERGED:
            yield _added_up(held, sizes)
            held, sizes, many = [], [], 0
    if many:
        yield _added_up(held, sizes)


def _added_up(held: list[np.ndarray], sizes: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    hashes, counts = np.concatenate(held), np.concatenate(sizes)
    order = np.argsort(hashes, kind="stable")
    hashes, counts = hashes[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
    return hashes[first], np.add.reduceat(counts, first)


def _frequent_field(texts: DataFrame, length: int, fields: list[np.ndarray], least: int) -> np.ndarray:
    """A bit field that marks the phrases of ``length`` words that occur ``least`` times.

    Hashes are shuffled as arrays, one for each part of their range, which takes far
    less room than a row each. A part's hashes are added up where its arrays arrive.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shift = np.uint64(64 - _PART_BITS - _REST_BITS)
        for hashes, counts in _merged(words.phrases(length, fields)[1] >> shift for words, _ in _slices(batches)):
            parts, first = np.unique(hashes >> np.uint64(_REST_BITS), return_index=True)
            ends = pa.array(np.append(first, len(hashes)), pa.int32())
            rest = pa.array((hashes & np.uint64((1 << _REST_BITS) - 1)).astype(np.int32))
            columns = [pa.array(parts.astype(np.int32)), *(pa.ListArray.from_arrays(ends, x) for x in (rest, pa.array(counts)))]
            yield pa.RecordBatch.from_arrays(columns, ["part", "rest", "k"])

    packed = texts.mapInArrow(run, "part int, rest array<int>, k array<long>").repartition("part")
    counted = packed.selectExpr("part", "inline(arrays_zip(rest, k))").groupBy("part", "rest").agg(F.sum("k").alias("k"))
    whole = f"shiftleft(shiftleft(cast(part as long), {_REST_BITS}) | rest, {64 - _PART_BITS - _REST_BITS}) as h"
    return bit_field(counted.where(F.col("k") >= least).selectExpr(whole), _BITS)


def phrase_counts(texts: DataFrame, least: int) -> DataFrame:
    """``(lang, phrase, k, words)``: exact counts of all phrases of ``(lang, text)`` that occur ``least`` times.

    A phrase of no words counts all words of its language.
    """
    fields: list[np.ndarray] = []
    for length in range(1, LONGEST + 1):
        fields.append(_frequent_field(texts, length, fields, least))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, languages in _slices(batches):
            # No word holds a line break, so one column can carry the language and the phrase.
            begins = [x.encode() + b"\n" for x in languages]
            keys, counts = begins.copy(), np.bincount(words.text, minlength=len(languages)).tolist()
            for length in range(1, LONGEST + 1):
                at, hashes = words.phrases(length, fields)
                _, first, k = np.unique(hashes, return_index=True, return_counts=True)
                keys += [begins[words.text[i]] + words.written(i, length) for i in at[first]]
                counts += k.tolist()
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), pa.array(counts, pa.int64())], ["key", "k"])

    counted = texts.mapInArrow(run, "key string, k long").groupBy("key").agg(F.sum("k").alias("k"))
    phrase = F.substring_index("key", "\n", -1)
    named = counted.select(F.expr("left(key, length(key) - length(substring_index(key, '\n', -1)) - 1)").alias("lang"), phrase.alias("phrase"), "k")
    words = F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " ")))
    return named.withColumn("words", words).where((F.col("k") >= least) | (F.col("words") == 0))


def common_phrases(docs: DataFrame, language: str = "lang", text: str = "text", least: int = 30, most: int = 2000) -> DataFrame:
    """Each language's ``most`` strongest phrases of two to four words: ``(lang, rank, phrase, a, l, r, n, score)``.

    A phrase occurs ``a`` times, at least ``least``. Cut in two, its parts occur ``l`` and
    ``r`` times; its score is two million times a / (l + r), rounded down, at the cut where
    that is lowest, of equal ones the first. ``n`` counts all words of the language. A
    phrase is left out if a longer one around it occurs at least 80 % as often.

    Words are separated by blanks and tabs, A-Z count as a-z, and no phrase reaches over
    one of ``.,;:!?`` or a line break. A NULL language counts as ``und``; NULL and empty
    texts have no phrases; repeated rows count each time. Two phrases are mistaken for
    each other only if their 64-bit hashes are equal within a few megabytes of text.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col(language), F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.col(text).alias("text"))
    counts = store(phrase_counts(texts, least), "phrases")
    candidates = counts.where("words >= 2").withColumnRenamed("k", "a")

    cuts = candidates.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.withColumn("left", F.expr("substring_index(phrase, ' ', cut)")).withColumn("right", F.expr("substring_index(phrase, ' ', cut - words)"))
    parts = counts.where("words >= 1")
    by_first_words = parts.select("lang", F.col("phrase").alias("left"), F.col("k").alias("l")).hint("merge")
    by_last_words = parts.select("lang", F.col("phrase").alias("right"), F.col("k").alias("r")).hint("merge")
    cuts = cuts.join(by_first_words, ["lang", "left"]).join(by_last_words, ["lang", "right"])
    exact = "decimal(20, 0)"
    cuts = cuts.withColumn("score", F.expr(f"(2000000 * cast(a as {exact})) div (cast(l as {exact}) + cast(r as {exact}))"))
    weakest = F.min(F.struct("score", "cut", "l", "r")).alias("at")
    scored = cuts.groupBy("lang", "phrase", "a").agg(weakest).select("lang", "phrase", "a", "at.l", "at.r", "at.score")

    # Whatever longer phrase is frequent enough, the one with a single word more is too.
    inner = [F.expr(f"substring_index(phrase, ' ', {sign}(words - 1))") for sign in ("", "-")]
    extensions = candidates.where("words > 2").select("lang", F.explode(F.array(*inner)).alias("phrase"), F.col("a").alias("longer"))
    extensions = extensions.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    own = scored.join(extensions.hint("merge"), ["lang", "phrase"], "left")
    own = own.where(F.expr(f"longer is null or 100 * cast(longer as {exact}) < 80 * cast(a as {exact})"))

    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    best = own.withColumn("rank", place).where(F.col("rank") <= most)
    sizes = counts.where("words = 0").select("lang", F.col("k").alias("n"))
    return best.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
