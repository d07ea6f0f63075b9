"""Corpus jobs: each reads the tables of one folder and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    decontamination,
    jaccard_join,
    language_model,
    phrases,
    quality_cascade,
    resharding,
    sentencepieces,
    site_boilerplate,
    target_sample,
    token_counts,
    toxicity,
    web_archive,
)
from tillroll.llm import personal_data as personal_data_finder
from tillroll.llm.stored import new_folder


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _tokenizer(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and whether the rule cascade keeps it."""
    docs = _documents(spark, folder).select("doc_id", "text")
    judged = quality_cascade.apply_rules(docs, report=True)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.select(
        "doc_id", *quality_cascade.MEASURES, failed.alias("base_failed"), F.col("rejected_by").isNull().alias("kept"), "rejected_by"
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shingle count and near-duplicate group of every document."""
    return jaccard_join.near_duplicates(_documents(spark, folder))


def document_tokens(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2048 tokens."""
    docs = _documents(spark, folder).select("doc_id", "text")
    return token_counts.count_tokens(docs, tokenizer_file or _tokenizer("word_bpe_49k.json")).drop("text")


def document_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that its source repeats on many documents."""
    docs = _documents(spark, folder).select("doc_id", "source", "text")
    return site_boilerplate.drop_boilerplate(docs, "source", "text")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Each document that contains a benchmark item, with the item."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return decontamination.contaminated(_documents(spark, folder), benchmark).drop("text_hash")


def document_pieces(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """SentencePiece ids of every document, and whether decoding them gives the text back."""
    model = model_file or _tokenizer("piece_bpe_32k.model")
    encoded = sentencepieces.encode_texts(_documents(spark, folder).select("doc_id", "text"), model)
    decoded = sentencepieces.decode_ids(encoded, model)
    same = F.col("decoded") == F.coalesce("text", F.lit(""))
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids", same.alias("round_trip"))


def balanced_shards(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """Documents stored in one shard per group of sources, moved into ``shards`` shards of equal bytes."""
    docs = _documents(spark, folder).select("doc_id", "source", "text")
    by_source = F.pmod(F.crc32(F.coalesce("source", F.lit("")).cast("binary")), F.lit(shards))
    stored = resharding.write_shards(docs, by_source, new_folder(spark, "shards-by-source"))
    rows = resharding.reshard(stored, [1.0] * shards)
    return rows.select(
        "doc_id",
        resharding.text_size("text").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as its WARC record gives it back: size, digest, and the page that a revisit refers to."""
    pages, archive = spark.read.parquet(f"{folder}/pages.parquet"), new_folder(spark, "archive")
    records = web_archive.read_archive(web_archive.write_archive(pages, archive), archive)
    return records.select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log-likelihood of every document; a tenth of them, by their id, is held out of training."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 10 == 0
    docs = _documents(spark, folder).select("doc_id", "text", held_out.alias("held_out"))
    scored = language_model.score_texts(docs, ~F.col("held_out"))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def _of_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def documents_with_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by pattern, their digest, and all spans."""
    found = personal_data_finder.find_personal_data(_documents(spark, folder).select("doc_id", "text"))
    usual = F.filter("personal", lambda s: s["by_pattern"])
    return found.select(
        "doc_id",
        *[_of_kind(usual, kind).alias(f"n_{kind}") for kind in personal_data_finder.KINDS],
        F.sha2(personal_data_finder.written_spans(usual).cast("binary"), 256).alias("base_sha256"),
        personal_data_finder.written_spans(F.col("personal")).alias("spans"),
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic; labels of a fifth of them, by their id, are held out of training."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0
    docs = _documents(spark, folder).select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels.where(~held_out)))
    predicted = (F.col("toxicity") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), predicted, "toxic_terms")


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents, drawn for their likeness to the benchmark texts, with the score of all."""
    return target_sample.resample(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of each language of the documents."""
    return phrases.common_phrases(_documents(spark, folder))
