"""SentencePiece ids of whole texts, and texts from ids.

The encoder is a streaming Viterbi search. For every place in the text it keeps
one backpointer: the only piece that can end there. A piece can follow another
when merging their characters by the model's own ranking gives back exactly
these two, and a segmentation in which all neighbours agree in this way is the
model's. So the best path here has the same ids as byte-pair merging over the
whole text.

No later piece starts further back than the longest piece is long. Whenever the
paths from all places within that reach run through one common boundary, the ids
up to it are final; they are given out and their part of the lattice is dropped.
Memory therefore doesn't grow with the text.

Between words the paths always meet, since no piece goes from a letter into a
following blank. Frequent words are thus looked up instead of searched again. The
lattice of a new word is followed from its end, so that only places on the way to
its last piece are looked at; what a beginning of a word ends in is kept, as many
words begin alike.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from tillroll.llm.batches import add_columns
from tillroll.shipping import ship_package

_BLANK = "▁"  # how a model writes a space
_LONGEST_KEPT, _MOST_KEPT = 40, 100_000  # of the words looked up, and as many again of those used before them
_MOST_BEGINNINGS = 200_000
_MOST_PAIRS = 500_000
_NEVER = float("-inf")


class Pieces:
    """A byte-pair model with byte fallback, ready to encode and decode."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        own = SentencePieceProcessor(model_proto=model)
        ids = range(own.get_piece_size())
        special = {i for i in ids if own.is_control(i) or own.is_unknown(i) or own.is_unused(i)}
        self.of_byte = {int(own.id_to_piece(i)[3:5], 16): i for i in ids if own.is_byte(i)}
        usable = {i: own.id_to_piece(i).replace(_BLANK, " ") for i in ids if i not in special and not own.is_byte(i)}
        self.id_of = {piece: i for i, piece in usable.items()}
        self.rank = {piece: own.get_score(i) for i, piece in usable.items()}
        self.longest = max(map(len, self.id_of))
        self.written = [b""] * len(ids)
        for i, piece in usable.items():
            self.written[i] = piece.encode()
        for value, i in self.of_byte.items():
            self.written[i] = bytes([value])
        if any(re.search(r"[^ ] ", piece) for piece in self.id_of):
            raise ValueError("the model has pieces that go over the end of a word")
        # Words with the blanks before them; a line break stands alone unless the model knows it.
        alone = "" if any("\n" in piece for piece in self.id_of) else "\n"
        self.units = re.compile(f" *[^ {alone}]+| +" + (f"|{alone}" if alone else ""))
        # Lengths of the pieces that end in the same three characters, longest first, then the short ones.
        self.lengths: dict[str, list[int]] = {}
        for piece in sorted(self.id_of, key=len, reverse=True):
            if len(piece) > 2 and len(piece) not in self.lengths.setdefault(piece[-3:], []):
                self.lengths[piece[-3:]].append(len(piece))
        for found in self.lengths.values():
            found += [2, 1]
        # Pairs looked at so far, and whether they agree; '' stands for the text's start.
        self.followers: dict[str, dict[str, bool]] = defaultdict(dict)
        self.pairs = 0
        self.last: dict[str, str] = {"": ""}  # the piece that ends a word's beginning; '' for an unknown character
        self.known: dict[str, tuple[int, ...]] = {}
        self.older: dict[str, tuple[int, ...]] = {}

    def _merge(self, text: str) -> list[str]:
        """Merge the characters of a short text, best-ranked neighbours first, the leftmost of equals."""
        parts, rank = list(text), self.rank.get
        while len(parts) > 1:
            ranks = [rank(a + b, _NEVER) for a, b in zip(parts, parts[1:])]
            best = max(ranks)
            if best == _NEVER:
                break
            k = ranks.index(best)
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def _agrees(self, left: str, right: str) -> bool:
        """Whether ``right`` can follow ``left`` (or begin the text, after '')."""
        agrees = self._merge(left + right) == ([left, right] if left else [right])
        self.pairs += 1
        if self.pairs > _MOST_PAIRS:
            self.followers.clear()
            self.pairs = 1
        self.followers[left][right] = agrees
        return agrees

    def search(self, text: str) -> Iterator[str]:
        """The pieces of ``text``; a character that the model lacks is a piece of its own."""
        ids, lengths, followers, short = self.id_of, self.lengths, self.followers, (2, 1)
        last = {0: ""}  # the piece that ends at a place
        joins = {0: ""}  # the same, but '' for an unknown character, with which nothing merges
        done, check = 0, 8 * self.longest
        for end in range(1, len(text) + 1):
            for size in lengths.get(text[end - 3 : end], short) if end > 2 else short:
                start = end - size
                if start < done:
                    continue
                piece = text[start:end]
                if piece in ids:
                    before = joins[start]
                    agrees = followers[before].get(piece)
                    if agrees or agrees is None and self._agrees(before, piece):
                        last[end] = joins[end] = piece
                        break
            else:
                last[end], joins[end] = text[end - 1], ""
            if end >= check:
                final = self._common_boundary(last, done, end)
                if final > done:
                    yield from self._path(last, done, final)
                    last, joins = ({place: x[place] for place in range(final, end + 1)} for x in (last, joins))
                    done = final
                check = end + self.longest
        yield from self._path(last, done, len(text))

    def _common_boundary(self, last: dict[int, str], done: int, end: int) -> int:
        """The last boundary on the paths of all places that a later piece can start from."""
        common: set[int] | None = None
        for place in range(end - self.longest + 1, end + 1):
            path = {done}
            while place > done:
                path.add(place)
                place -= len(last[place])
            common = path if common is None else common & path
        return max(common)

    @staticmethod
    def _path(last: dict[int, str], start: int, end: int) -> list[str]:
        out = []
        while end > start:
            out.append(last[end])
            end -= len(last[end])
        return out[::-1]

    def _last(self, word: str) -> str:
        """The piece that ends ``word``, by the same lattice as ``search``; '' for an unknown character."""
        ids, followers, last = self.id_of, self.followers, self.last
        for size in self.lengths.get(word[-3:], (2, 1)):
            piece = word[-size:]
            if piece in ids:
                start = word[:-size]
                before = last.get(start)
                if before is None:
                    before = self._last(start)
                agrees = followers[before].get(piece)
                if agrees or agrees is None and self._agrees(before, piece):
                    break
        else:
            piece = ""
        if len(last) >= _MOST_BEGINNINGS:
            last.clear()
            last[""] = ""
        last[word] = piece
        return piece

    def _pieces(self, word: str) -> list[str]:
        out = []
        while word:
            piece = self.last.get(word)
            if piece is None:
                piece = self._last(word)
            out.append(piece or word[-1])
            word = word[: -len(piece) or -1]
        return out[::-1]

    def _ids(self, unit: str) -> tuple[int, ...]:
        out: list[int] = []
        for piece in self._pieces(unit) if len(unit) <= _LONGEST_KEPT else self.search(unit):
            found = self.id_of.get(piece)
            out += [found] if found is not None else [self.of_byte[x] for x in piece.encode()]
        return tuple(out)

    def encode(self, text: str) -> list[int]:
        out: list[int] = []
        known = self.known
        for unit in self.units.findall(" " + text.replace(_BLANK, " ")) if text else ():
            ids = known.get(unit)
            if ids is None:
                ids = self.older.get(unit) or self._ids(unit)
                if len(unit) <= _LONGEST_KEPT:
                    if len(known) >= _MOST_KEPT:  # words in use move on, the others are forgotten
                        self.older, self.known = known, {}
                        known = self.known
                    known[unit] = ids
            out += ids
        return out

    def decode(self, ids) -> str:
        text = b"".join([self.written[i] for i in ids]).decode("utf-8", "replace")
        return text[1:] if text[:1] == " " else text


@lru_cache(maxsize=2)
def _load(model: bytes) -> Pieces:
    return Pieces(model)


def _read(model_file: str) -> bytes:
    """The model, checked on the driver: byte-pair merges over the text as it is."""
    from sentencepiece import sentencepiece_model_pb2

    with open(model_file, "rb") as file:
        model = file.read()
    parsed = sentencepiece_model_pb2.ModelProto.FromString(model)
    plain = parsed.normalizer_spec
    if parsed.trainer_spec.model_type != 2 or plain.name != "identity" or plain.remove_extra_whitespaces or not plain.add_dummy_prefix:
        raise ValueError(f"{model_file} is not a byte-pair model over unchanged text")
    return model


def encode_texts(docs: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """Add ``ids array<int>``: the SentencePiece ids of each whole text, without begin and end marks.

    NULL and empty texts have no ids. Repeated rows get equal ids, an empty
    table stays empty, other columns pass through, and a column ``ids`` is
    replaced.
    """
    model = _read(model_file)

    def encode(texts: pa.Array) -> list:
        pieces = _load(model)
        flat: list[int] = []
        ends = [0]
        for value in texts.to_pylist():
            flat += pieces.encode(value)
            ends.append(len(flat))
        return [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.array(flat, np.int32)))]

    return add_columns(docs, text, "ids array<int>", encode)


def decode_ids(encoded: DataFrame, model_file: str, ids: str = "ids", into: str = "decoded") -> DataFrame:
    """Add ``into``: the text that each row's ``ids`` stand for; NULL for NULL.

    Gives back exactly what was encoded, except that the model's own sign for a
    space (U+2581) comes back as a space.
    """
    ship_package(encoded.sparkSession)
    model = _read(model_file)
    kept = [c for c in encoded.columns if c.lower() != into.lower()]
    schema = StructType([encoded.schema[c] for c in kept]).add(into, StringType())
    rows = encoded.withColumn(ids, encoded[ids].cast(ArrayType(IntegerType()))).select(*kept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _load(model)
        for batch in batches:
            for k in range(0, batch.num_rows, 256):
                part = batch.slice(k, 256)
                column = part.column(ids)
                values, ends = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()
                texts = [pieces.decode(values[a:b].tolist()) if x else None for a, b, x in zip(ends, ends[1:], column.is_valid().to_pylist(), strict=False)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], schema.fieldNames())

    return rows.mapInArrow(run, schema)
