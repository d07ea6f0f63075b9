"""Quality rules as a cascade: cheap, selective rules first, and a rejected text is not measured again.

The order comes from a look at a few texts: each rule's cost is the time its
measures take, its selectivity the share of texts it rejects, and rules run by
rejection per cost, highest first. The order changes how much work is done,
never which texts are kept.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillroll.llm.batches import add_columns, as_texts, text_bytes, text_offsets, text_slices
from tillroll.llm.words import SHINGLE_WORDS, mix, read_words, shingles
from tillroll.shipping import ship_package

_BLANKS = " \t\n\v\f\r"
_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_IN_WORD = np.ones(256, bool)
_IN_WORD[[0x20, *range(0x09, 0x0E), *range(0x80, 0xC0)]] = False  # blanks, and all but a character's first byte


def _per_text(marked: np.ndarray, texts: pa.Array) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(marked, dtype=np.int64)])
    offsets = text_offsets(texts)
    return sums[offsets[1:]] - sums[offsets[:-1]]


def count_words(texts: pa.Array) -> dict[str, np.ndarray]:
    """Words, and the characters in them."""
    data, offsets = text_bytes(texts), text_offsets(texts)
    blank = np.concatenate([[True], np.isin(data, np.frombuffer(_BLANKS.encode(), np.uint8))])
    blank_before = blank[:-1].copy()
    blank_before[offsets[:-1][np.diff(offsets) > 0]] = True
    return {"n_words": _per_text(~blank[1:] & blank_before, texts), "word_chars": _per_text(_IN_WORD[data], texts)}


def count_symbols(texts: pa.Array) -> dict[str, np.ndarray]:
    """Characters that belong to markup, code and tables."""
    return {"n_symbols": _per_text(_SYMBOLS[text_bytes(texts)], texts)}


def count_repeated_lines(texts: pa.Array) -> dict[str, np.ndarray]:
    """Lines with a word that equal an earlier line of their text."""
    out = []
    for text in texts.to_pylist():
        lines = [x for x in text.split("\n") if x.strip(_BLANKS)]
        out.append((len(lines) - len(set(lines)), len(lines)))
    repeated, lines = np.array(out, np.int64).reshape(-1, 2).T
    return {"n_dup_lines": repeated, "n_lines": lines}


def count_repeated_words(texts: pa.Array) -> dict[str, np.ndarray]:
    """Words covered by a run of five words that occurs at least twice in their text."""
    words = read_words(texts, lower=False)
    hashes, at = shingles(words)
    owner = np.searchsorted(words.starts, at, side="right").astype(np.uint64)
    keys = hashes ^ mix(owner)
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    twice = np.zeros(len(keys), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    edges = np.zeros(len(words.hashes) + SHINGLE_WORDS + 1, np.int64)
    edges[at[twice]] += 1
    np.subtract.at(edges, at[twice] + SHINGLE_WORDS, 1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(edges)[: len(words.hashes)] > 0)])
    return {"n_repeat_words": covered[words.starts[1:]] - covered[words.starts[:-1]]}


@dataclass(frozen=True)
class Rule:
    """Rejects the texts for which ``fails`` is true, given the values of its measures."""

    name: str
    measures: tuple[Callable[[pa.Array], dict[str, np.ndarray]], ...]
    fails: Callable[[dict[str, np.ndarray]], np.ndarray]


RULES = (
    Rule("few_words", (count_words,), lambda v: v["n_words"] < 10),
    Rule("repeated_words", (count_words, count_repeated_words), lambda v: 100 * v["n_repeat_words"] > 20 * v["n_words"]),
    Rule("odd_word_length", (count_words,), lambda v: (v["word_chars"] < 2 * v["n_words"]) | (v["word_chars"] > 20 * v["n_words"])),
    Rule("symbols", (count_words, count_symbols), lambda v: 10 * v["n_symbols"] > 3 * v["n_words"]),
    Rule("repeated_lines", (count_repeated_lines,), lambda v: (v["n_lines"] >= 4) & (2 * v["n_dup_lines"] > v["n_lines"])),
)
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class _Measured:
    """Values per text, computed for the asked rows only and once each."""

    def __init__(self, texts: pa.Array):
        self.texts, self.values, self.done = texts, {}, {}

    def get(self, measures: tuple, rows: np.ndarray) -> dict[str, np.ndarray]:
        names = []
        for measure in measures:
            done = self.done.setdefault(measure, np.zeros(len(self.texts), bool))
            new = rows[~done[rows]]
            got = measure(self.texts if len(new) == len(self.texts) else self.texts.take(pa.array(new)))
            for name, found in got.items():
                self.values.setdefault(name, np.zeros(len(self.texts), np.int64))[new] = found
            done[new] = True
            names += got
        return {name: self.values[name][rows] for name in names}


def rule_order(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES, sample_rows: int = 1000) -> list[str]:
    """Rule names by rejection per second, as measured on ``sample_rows`` texts in one small task."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, text):
                texts = as_texts(part.column(text))
                every = np.arange(len(texts))
                for rule in rules:
                    began = time.perf_counter()
                    rejected = int(rule.fails(_Measured(texts).get(rule.measures, every)).sum())
                    spent = time.perf_counter() - began
                    yield pa.RecordBatch.from_arrays([pa.array([rule.name]), pa.array([rejected]), pa.array([spent])], ["rule", "rejected", "seconds"])

    ship_package(docs.sparkSession)
    seen = docs.select(text).limit(sample_rows).mapInArrow(measure, "rule string, rejected long, seconds double")
    totals = {r.rule: (r[1], r[2]) for r in seen.groupBy("rule").sum("rejected", "seconds").collect()}
    rate = {rule.name: totals.get(rule.name, (0, 1.0)) for rule in rules}
    return sorted(rate, key=lambda name: (-rate[name][0] / max(rate[name][1], 1e-9), rate[name][1]))


def apply_rules(
    docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES, order: list[str] | None = None, report: bool = False
) -> DataFrame:
    """Add ``rejected_by``: the first rule, in cascade order, that a text fails; NULL for texts to keep.

    With ``report`` every measure is added as well, also for texts rejected
    before it was needed. A NULL text counts as empty and so has too few words.
    Repeated rows are judged alike; an empty table gives an empty table; other
    columns pass through, and columns named like the added ones are replaced.
    """
    by_name = {rule.name: rule for rule in rules}
    cascade = [by_name[name] for name in (order or rule_order(docs, text, rules))]

    def judge(texts: pa.Array) -> list:
        seen, every = _Measured(texts), np.arange(len(texts))
        alive, verdict = every, np.full(len(texts), None, object)
        for rule in cascade:
            if len(alive):
                failed = rule.fails(seen.get(rule.measures, alive))
                verdict[alive[failed]] = rule.name
                alive = alive[~failed]
        out = [pa.array(verdict, pa.string())]
        if report:
            values = seen.get((count_words, count_symbols, count_repeated_lines, count_repeated_words), every)
            out += [values[name] for name in MEASURES]
        return out

    measures = "".join(f", {name} long" for name in MEASURES) if report else ""
    return add_columns(docs, text, f"rejected_by string{measures}", judge)
