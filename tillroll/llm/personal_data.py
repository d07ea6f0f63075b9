"""Finds e-mail addresses, IP addresses, card numbers and phone numbers in whole texts.

Fixed patterns find what is written in the usual way. A character-level
bidirectional LSTM with a CRF, trained on spans that the patterns label in a few
texts, adds what is written otherwise, such as a phone number without its country
code or an address with blanks around the @. What it adds must still hold a value
of its kind, so ordinary numbers stay alone.

Every kind needs a digit or an @, so the network reads the text around these. It
reads overlapping windows; where windows overlap, their scores are averaged by
how far a place is from a window's edge, and one best path is then found over the
whole stretch.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm import character_tagger as tagger
from tillroll.llm.batches import add_columns, as_texts, text_slices
from tillroll.shipping import ship_package

KINDS = ("email", "ip", "card", "phone")
WINDOW, STEP = 96, 48
Span = tuple[int, int, int]  # start, end, kind

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A failed match at the start of a run of digits fails from its other digits too.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]+")
_MARKED = re.compile(r"[0-9@]+")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        local = text[done:at]
        start = done + len(local.rstrip(_LOCAL))
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            yield start, found.end()
            done = found.end()
        else:
            done = at + 1
        at = text.find("@", done)


def _digits(text: str) -> str:
    return "".join(_DIGITS.findall(text))


def _is_ip(text: str) -> bool:
    return all(len(x.lstrip("0")) <= 3 and int(x[-4:]) <= 255 for x in text.split("."))


def _is_card(text: str) -> bool:
    digits = _digits(text)
    if not 12 <= len(digits) <= 19:
        return False
    doubled = [int(x) * 2 for x in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(x - 9 * (x > 9) for x in doubled)) % 10 == 0


def _is_phone(text: str) -> bool:
    return 9 <= len(_digits(text)) <= 15


def pattern_spans(text: str) -> list[Span]:
    """Spans in the usual formats, by start and then kind."""
    out = [(a, b, 0) for a, b in _emails(text)]
    if _DIGITS.search(text):
        for kind, pattern, holds in ((1, _IP, _is_ip), (2, _CARD, _is_card), (3, _PHONE, _is_phone)):
            out += [(*m.span(), kind) for m in pattern.finditer(text) if holds(m[0])]
    return sorted(out, key=lambda s: (s[0], s[2]))


def _written_otherwise(text: str, spans: list[Span], rng: np.random.Generator) -> tuple[str, list[Span]]:
    """The text with some labelled spans in another format, and their new places."""
    out, places, done, size = [], [], 0, 0
    for start, end, kind in spans:
        if start < done:
            continue
        found = text[start:end]
        if rng.random() < 0.5:
            found = re.sub(r"^\+[0-9]+[ .-]*", "", found) if kind == 3 else found.replace("@", " @ ") if kind == 0 else found
        out += [text[done:start], found]
        begin = size + start - done
        places.append((begin, begin + len(found), kind))
        size, done = begin + len(found), end
    return "".join([*out, text[done:]]), places


def _stretches(text: str) -> list[tuple[int, int]]:
    """Parts of the text within a step of a digit or an @."""
    out: list[tuple[int, int]] = []
    for m in _MARKED.finditer(text):
        start, end = max(0, m.start() - STEP), min(len(text), m.end() + STEP)
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], end)
        else:
            out.append((start, end))
    return out


def _windows(ids: np.ndarray) -> np.ndarray:
    """Overlapping windows (window x time) over one stretch, padded at its end."""
    count = max(1, -(-(len(ids) - STEP) // STEP))
    padded = np.zeros((count - 1) * STEP + WINDOW, ids.dtype)
    padded[: len(ids)] = ids
    return np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::STEP]


def learn_tagger(docs: DataFrame, text: str = "text", sample_texts: int = 3000, most_windows: int = 12_000) -> tagger.Weights:
    """Train the tagger on the labelled spans of at most ``sample_texts`` texts that hold numbers or an @."""
    ship_package(docs.sparkSession)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(1)
        for batch in batches:
            for part in text_slices(batch, text):
                seen, tagged = [], []
                for value in as_texts(part.column(text)).to_pylist():
                    value, spans = _written_otherwise(value, pattern_spans(value), rng)
                    tags = np.zeros(len(value), np.int16)
                    for start, end, kind in spans:
                        tags[start:end] = kind + 1
                    ids = tagger.character_ids(value)
                    for start, end in _stretches(value):
                        rows = slice(None) if tags[start:end].any() else slice(1)
                        seen += [x.tobytes() for x in _windows(ids[start:end])[rows]]
                        tagged += [x.tobytes() for x in _windows(tags[start:end])[rows]]
                yield pa.RecordBatch.from_arrays([pa.array(seen, pa.binary()), pa.array(tagged, pa.binary())], ["seen", "tags"])

    some = docs.where(F.col(text).rlike("[0-9]{3}|@")).select(text).limit(sample_texts)
    rows = some.mapInArrow(label, "seen binary, tags binary").limit(most_windows).collect()
    read = lambda name: np.frombuffer(b"".join(bytes(r[name]) for r in rows), np.int16).reshape(-1, WINDOW)
    return tagger.train(read("seen"), read("tags"), len(KINDS) + 1)


def _tagged_spans(weights: tagger.Weights, texts: list[str]) -> list[list[Span]]:
    """Spans that the network sees in each text."""
    out: list[list[Span]] = [[] for _ in texts]
    stretches = [(i, a, b) for i, text in enumerate(texts) for a, b in _stretches(text)]
    if not stretches:
        return out
    windows = [_windows(tagger.character_ids(texts[i][a:b])) for i, a, b in stretches]
    starts = np.concatenate([[0], np.cumsum([b - a for _, a, b in stretches])])
    every = np.concatenate(windows)
    scores = np.concatenate([tagger.emissions(weights, every[k : k + 2048].T).transpose(1, 0, 2) for k in range(0, len(every), 2048)])
    central = np.minimum(np.arange(1, WINDOW + 1), np.arange(WINDOW, 0, -1)).astype(np.float32)
    first = np.concatenate([start + STEP * np.arange(len(w)) for start, w in zip(starts, windows, strict=False)])
    places = first[:, None] + np.arange(WINDOW)
    inside = places < np.repeat(starts[1:], [len(w) for w in windows])[:, None]
    weight = np.broadcast_to(central, places.shape)[inside]
    joined = np.stack([np.bincount(places[inside], weight * scores[:, :, k][inside], starts[-1]) for k in range(scores.shape[2])], axis=1)
    tags = tagger.best_tags(weights, joined / np.bincount(places[inside], weight, starts[-1])[:, None], starts)
    edges = np.flatnonzero(np.diff(tags) != 0) + 1
    edges = np.unique(np.concatenate([starts, edges]))
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        if tags[a]:
            k = int(np.searchsorted(starts, a, side="right")) - 1
            i, begin, _ = stretches[k]
            out[i].append((int(begin + a - starts[k]), int(begin + b - starts[k]), int(tags[a]) - 1))
    return out


def _holds(text: str, kind: int) -> bool:
    """Whether a span found by the network holds a value of its kind."""
    if kind == 0:
        return bool(re.fullmatch(rf"[{re.escape(_LOCAL)}]+\s*@\s*{_DOMAIN.pattern}", text))
    if kind == 1:
        return bool(_IP.fullmatch(text)) and _is_ip(text)
    return _is_card(text) if kind == 2 else _is_phone(text) and bool(re.fullmatch(r"[ ().0-9+-]+", text))


def _trimmed(text: str, start: int, end: int) -> tuple[int, int]:
    """The span without blanks and punctuation at its ends, and without half a number."""
    while start < end and not (text[start].isalnum() or text[start] in "+("):
        start += 1
    while end > start and not text[end - 1].isalnum():
        end -= 1
    whole = not (start and text[start - 1].isdigit() and text[start].isdigit()) and not (end < len(text) and text[end].isdigit())
    return (start, end) if whole else (start, start)


def find_personal_data(docs: DataFrame, text: str = "text", weights: tagger.Weights | None = None) -> DataFrame:
    """Add ``personal``: an array of ``(start, end, kind, by_pattern)`` for each text, in characters, end exclusive.

    Spans are ordered by start, then kind. The network's spans never overlap or
    replace those of the patterns. NULL and empty texts have none, repeated rows
    get equal spans, and an empty table stays empty. Other columns pass through;
    one named ``personal`` is replaced. ``weights`` may come from
    ``learn_tagger``; otherwise it is trained on ``docs``.
    """
    weights = learn_tagger(docs, text) if weights is None else weights

    def find(texts: pa.Array) -> list:
        values, flat, ends = texts.to_pylist(), [], [0]
        for value, tagged in zip(values, _tagged_spans(weights, values), strict=True):
            spans = [(a, b, kind, True) for a, b, kind in pattern_spans(value)] if value else []
            taken = list(spans)
            for start, end, kind in tagged:
                start, end = _trimmed(value, start, end)
                if all(end <= a or start >= b for a, b, *_ in taken) and _holds(value[start:end], kind):
                    spans.append((start, end, kind, False))
            flat += sorted(spans, key=lambda s: (s[0], s[2]))
            ends.append(len(flat))
        start, end, kind, by_pattern = zip(*flat, strict=True) if flat else ([], [], [], [])
        columns = [pa.array(start, pa.int32()), pa.array(end, pa.int32()), pa.array([KINDS[k] for k in kind], pa.string()), pa.array(by_pattern, pa.bool_())]
        rows = pa.StructArray.from_arrays(columns, ["start", "end", "kind", "by_pattern"])
        return [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows)]

    return add_columns(docs, text, "personal array<struct<start: int, end: int, kind: string, by_pattern: boolean>>", find)


def written_spans(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
