"""Toxic texts: terms of a learnt lexicon, judged by the words around them.

The lexicon holds the words that labelled toxic texts use and others don't. A term
counts also where it is misspelt. Each one found is read in its window of words:
inside quotation marks or beside a word of reporting it's likely cited; beside a word
of address or another term it's likely abuse. A logistic regression learns from the
labels how much each of these counts.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import add_columns, as_texts, text_slices
from tillroll.llm.misspelt_terms import TermFinder
from tillroll.llm.stored import store
from tillroll.shipping import ship_package

WINDOW = 6  # words on each side of a term
MOST_TERMS = 20_000

# Letters and digits; inside a word also the signs that hide a letter, as in "st*pid".
_WORD = re.compile(r"\w(?:[\w*@$]*\w)?")
_QUOTED = re.compile(r'"[^"\n]{1,400}"|“[^”\n]{1,400}”|«[^»\n]{1,400}»|„[^“”\n]{1,400}[“”]')

# Words beside which a term is reported rather than used, in English, German, French and Spanish.
REPORTING = frozenset(
    "said says called calls wrote writes word words term quote quoted insult insults slur "
    "sagte nannte schrieb wort begriff zitat beleidigung "
    "dit appelé écrit mot terme citation insulte "
    "dijo llamó escribió palabra término cita insulto".split()
)
# Words that address somebody, in the same languages.
ADDRESS = frozenset("you your yours youre du dich dir ihr euch tu toi te vous tú eres ti usted ustedes".split())

# What the regression reads of a text, and what each counts for before any label is seen.
_PRIOR = {"constant": -3.0, "used": 1.5, "cited": 0.0, "misspelt": 0.0, "addressed": 0.5, "together": 0.5, "share": 0.0}


def _surely_at_least(part: Column, total: Column, z: float = 3.0) -> Column:
    """The lower end of the confidence interval (Wilson) of the share ``part / total``."""
    share = part / total
    spread = F.sqrt(share * (1 - share) / total + z * z / 4 / (total * total))
    return (share + z * z / 2 / total - z * spread) / (1 + z * z / total)


@dataclass
class ToxicityModel:
    terms: dict[str, float]  # how much more often toxic texts use the term (log of the ratio)
    own_words: list[str]  # words close to a term that other texts use as well
    weights: np.ndarray

    def __post_init__(self):
        self.finder = TermFinder(self.terms, self.own_words)

    def describe(self, text: str) -> list[float]:
        """The number of terms in a text, then the regression's inputs but for the constant."""
        text = text.lower()
        words = _WORD.findall(text)
        finder = self.finder
        hits = [i for i, w in enumerate(words) if finder[w]]
        if not hits:
            return [0.0] * len(_PRIOR)
        begins = [m.start() for m in _WORD.finditer(text)]
        quotes = [m.span() for m in _QUOTED.finditer(text)]
        used = cited = misspelt = addressed = together = 0.0
        q = 0
        for k, i in enumerate(hits):
            while q < len(quotes) and quotes[q][1] <= begins[i]:
                q += 1
            near = words[max(0, i - WINDOW) : i] + words[i + 1 : i + 1 + WINDOW]
            term, edits = finder[words[i]]
            if (q < len(quotes) and quotes[q][0] < begins[i]) or not REPORTING.isdisjoint(near):
                cited += self.terms[term]
                continue
            used += self.terms[term]
            misspelt += edits > 0
            addressed += not ADDRESS.isdisjoint(near)
            together += (k > 0 and i - hits[k - 1] <= WINDOW) or (k + 1 < len(hits) and hits[k + 1] - i <= WINDOW)
        return [len(hits), *np.log1p([used, cited, misspelt, addressed, together, 100 * len(hits) / len(words)])]

    def score(self, described: np.ndarray) -> np.ndarray:
        return _logistic(self.weights[0] + described[:, 1:] @ self.weights[1:])


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _word_evidence(labelled: DataFrame) -> DataFrame:
    """``(word, toxic, clean)``: in how many toxic and other texts of ``(text, toxic)`` each word occurs.

    Texts in which the word first stands between the same two words count once, so
    copies of one toxic text don't make all of its words toxic.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                found: list[list] = [[], [], []]
                for text, toxic in zip(as_texts(part.column("text")).to_pylist(), part.column("toxic").to_pylist(), strict=True):
                    words = ["", *_WORD.findall(text.lower()), ""]
                    first = {w: i for i, w in reversed(list(enumerate(words))) if w}
                    found[0] += first
                    found[1] += [crc32(f"{words[i - 1]} {words[i + 1]}".encode()) for i in first.values()]
                    found[2] += [toxic] * len(first)
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(found, (pa.string(), pa.int64(), pa.int32()))], ["word", "beside", "toxic"])

    seen = labelled.mapInArrow(run, "word string, beside long, toxic int").distinct()
    return seen.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))


def _near_terms(words: DataFrame, terms: list[str]) -> DataFrame:
    """The rows of ``words`` whose word is close to a term without being one."""
    finder = TermFinder(terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = [bool((found := finder[w]) and found[1]) for w in batch.column("word").to_pylist()]
            yield batch.filter(pa.array(near, pa.bool_()))

    return words.mapInArrow(run, words.schema)


def _regression(inputs: np.ndarray, labels: np.ndarray, prior: np.ndarray, pull: float = 1.0) -> np.ndarray:
    """Logistic regression by Newton's method, with weights drawn towards ``prior``."""
    x = np.column_stack([np.ones(len(inputs)), inputs])
    weights = prior.copy()
    for _ in range(50):
        p = _logistic(x @ weights)
        slope = x.T @ (p - labels) + pull * (weights - prior)
        curve = (x * (p * (1 - p))[:, None]).T @ x + pull * np.eye(len(prior))
        step = np.linalg.solve(curve, slope)
        weights -= step * min(1.0, 2 / (np.abs(step).max() + 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    return weights


def fit_toxicity(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", most_rows: int = 20_000) -> ToxicityModel:
    """Learn from the texts of ``docs`` that ``labels (id, toxic)`` marks with 1 or 0.

    Beyond ``most_rows`` labelled ids about that many are learnt from, chosen by a hash
    of the id. Ids without a text, and labels that are NULL, teach nothing; of
    contradicting labels of an id the 1 counts. Without any toxic text all texts score low.
    """
    ship_package(docs.sparkSession)
    marked = labels.where(F.col("toxic").isNotNull() & F.col(id).isNotNull())
    marked = marked.groupBy(F.col(id).alias("_labelled")).agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    share = min(1.0, most_rows / max(1, marked.count()))
    chosen = store(marked.where(F.pmod(F.xxhash64("_labelled"), F.lit(1_000_000)) < int(share * 1_000_000)), "labels")
    texts = docs.select(F.col(id).alias("_id"), F.col(text).alias("text")).where("text is not null")
    labelled = store(texts.join(F.broadcast(chosen), F.col("_id") == F.col("_labelled")).select("text", "toxic"), "labelled")

    words = store(_word_evidence(labelled), "words")
    # The commonest word stands for the number of texts of each kind.
    toxic_texts, clean_texts = [(n or 0) + 1 for n in words.agg(F.max("toxic"), F.max("clean")).first()]
    sure = _surely_at_least(F.col("toxic"), F.col("toxic") + F.col("clean"))
    lexicon = words.where(sure >= 0.5).orderBy(sure.desc(), "word").limit(MOST_TERMS).collect()
    terms = {r.word: max(0.1, math.log((r.toxic + 0.5) / toxic_texts * clean_texts / (r.clean + 0.5))) for r in lexicon}
    own = [r.word for r in _near_terms(words, list(terms)).where("clean > toxic").select("word").collect()]

    model = ToxicityModel(terms, own, np.array(list(_PRIOR.values())))
    described = _described(labelled, model).select("described", "toxic").toPandas()
    if len(described):
        inputs = np.array(described["described"].tolist(), float)[:, 1:]
        model.weights = _regression(inputs, described["toxic"].to_numpy(float), model.weights)
    return model


def _described(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    def compute(texts: pa.Array) -> list:
        return [pa.array([model.describe(t) for t in texts.to_pylist()], pa.list_(pa.float64()))]

    return add_columns(docs, "text", "described array<double>", compute)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``toxicity`` from 0 to 1 and ``toxic_terms``, the number of terms used or cited.

    Whole texts count. NULL and empty texts get the score of a text without any term.
    Repeated rows stay; columns of these two names are replaced.
    """

    def compute(texts: pa.Array) -> list:
        described = np.array([model.describe(t) for t in texts.to_pylist()], float).reshape(len(texts), len(_PRIOR))
        return [model.score(described), described[:, 0].astype(np.int64)]

    return add_columns(docs, text, "toxicity double, toxic_terms long", compute)
