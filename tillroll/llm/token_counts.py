"""Token counts of whole texts, however long, as the tokenizer itself gives them.

Texts up to ``chunk`` characters are encoded as they are. A longer one is encoded
in overlapping chunks whose tokens carry their offsets, and two neighbours are
spliced where both start a token right after a blank. Such a boundary is stable:
this kind of tokenizer never forms a token across a blank, so what lies before it
cannot change what follows. Where an overlap holds no such boundary (a very long
word), it is widened, up to one chunk that covers both.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillroll.llm.batches import add_columns, text_offsets

CHUNK, OVERLAP = 32_768, 256


@lru_cache(maxsize=4)
def _load(definition: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _token_starts(tokenizer, text: str, start: int, end: int) -> np.ndarray:
    """Places in ``text`` where the tokens of its part ``start`` to ``end`` begin."""
    offsets = tokenizer.encode(text[start:end], add_special_tokens=False).offsets
    return np.array(offsets, np.int64).reshape(-1, 2)[:, 0] + start


def count_long_text(tokenizer, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Tokens of ``text``, from chunks of about ``chunk`` characters."""
    total, fixed = 0, 0  # the tokens before `fixed` are counted
    start, end = 0, min(chunk, len(text))
    left = _token_starts(tokenizer, text, start, end)
    while end < len(text):
        shared = overlap
        while True:
            begin = max(end - shared, fixed)
            stop = min(end + chunk, len(text))
            right = _token_starts(tokenizer, text, begin, stop)
            if begin == fixed:  # the new chunk covers all that is not counted yet
                splice = fixed
                break
            common = np.intersect1d(left, right)
            stable = [p for p in common[common > begin].tolist() if text[p - 1] in " \n\t\r"]
            if stable:
                splice = stable[0]
                break
            shared *= 2
        total += int(((left >= fixed) & (left < splice)).sum())
        fixed, end, left = splice, stop, right
    return total + int((left >= fixed).sum())


def count_tokens(
    docs: DataFrame, tokenizer_file: str, text: str = "text", limit: int = 2048, chunk: int = CHUNK, overlap: int = OVERLAP
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) to ``docs``.

    ``tokenizer_file`` is a tokenizer definition for the ``tokenizers`` library,
    of the kind whose tokens hold no blanks. It is read once, on the driver.
    Nothing is added around a text and nothing is cut off; special tokens
    written inside a text count as the definition treats them. NULL texts count
    as empty. Repeated rows get equal counts, and an empty table stays empty.
    Other columns pass through; those named like the added ones are replaced.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    def count(texts: pa.Array) -> list:
        tokenizer, values = _load(definition), texts.to_pylist()
        counts = np.zeros(len(values), np.int64)
        short = [i for i, x in enumerate(values) if len(x) <= chunk]
        for i, encoded in zip(short, tokenizer.encode_batch_fast([values[i] for i in short], add_special_tokens=False), strict=True):
            counts[i] = len(encoded)
        for i, value in enumerate(values):
            if len(value) > chunk:
                counts[i] = count_long_text(tokenizer, value, chunk, overlap)
        return [np.diff(text_offsets(texts)), counts, counts > limit]

    return add_columns(docs, text, "n_bytes long, n_tokens long, over_limit boolean", count)
