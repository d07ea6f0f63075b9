"""Streaming encoders against the tokenizer libraries themselves."""

import os
import random

import pytest
import sentencepiece
from tokenizers import Tokenizer

from tillroll.llm import sentencepieces, token_counts

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    made_up = ["", "a", " ", "Hello  world, it's 1234!\n\n\tNaïve café 日本語 🧪\x00", "<|endoftext|> inside <s> text", "ab" * 2000, " " * 77]
    for alphabet in (" \n\tabetshingoéñ日1.,🧪", "abetshingrou", "  \n'stre,"):
        made_up += ["".join(rng.choice(alphabet) for _ in range(rng.randrange(700))) for _ in range(60)]
    return made_up


def test_pieces_equal_the_library(texts):
    pieces, library = sentencepieces.Pieces(sentencepieces._read(MODEL)), sentencepiece.SentencePieceProcessor(model_file=MODEL)
    for text in texts:
        ids = pieces.encode(text)
        assert ids == library.encode(text)
        assert pieces.decode(ids) == text


def test_search_over_a_whole_text_commits_the_same_pieces(texts):
    pieces, library = sentencepieces.Pieces(sentencepieces._read(MODEL)), sentencepiece.SentencePieceProcessor(model_file=MODEL)
    text = " ".join(texts[7:20])
    assert list(pieces._ids(" " + text)) == library.encode(text)


def test_a_word_in_use_is_searched_once(monkeypatch):
    monkeypatch.setattr(sentencepieces, "_MOST_KEPT", 10)
    pieces, searched = sentencepieces.Pieces(sentencepieces._read(MODEL)), []
    monkeypatch.setattr(pieces, "_ids", lambda unit, search=pieces._ids: searched.append(unit) or search(unit))
    pieces.encode(" ".join(f"the word{i}" for i in range(100)))
    assert searched.count(" the") == 1 and searched.count(" word7") == 1


def test_spliced_counts_equal_whole_texts(texts):
    tokenizer = Tokenizer.from_file(WORDS)
    for text in texts:
        whole = len(tokenizer.encode(text, add_special_tokens=False))
        assert token_counts.count_long_text(tokenizer, text, 90, 8) == whole
        assert token_counts.count_long_text(tokenizer, text, 300, 40) == whole


def test_columns(spark, texts):
    rows = [(i, t, "old") for i, t in enumerate([None, *texts, *texts[:5]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, IDS string")
    tokenizer = Tokenizer.from_file(WORDS)
    for r in token_counts.count_tokens(docs, WORDS, limit=100, chunk=200, overlap=16).collect():
        n = len(tokenizer.encode(r.text or "", add_special_tokens=False))
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len((r.text or "").encode()), n, n > 100)
    encoded = sentencepieces.encode_texts(docs, MODEL)
    for r in sentencepieces.decode_ids(encoded, MODEL).collect():
        assert r.decoded == (r.text or "")
    assert encoded.limit(0).count() == 0 and encoded.columns == ["doc_id", "text", "ids"]
