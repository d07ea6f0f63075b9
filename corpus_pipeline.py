"""Turns raw documents into training data, stage by stage.

Each stage takes all documents that the one before kept, and its decisions take
effect: documents or lines that it rejects are gone for the later ones.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.decontamination import drop_contaminated
from tillroll.llm.jaccard_join import keep_one_of_each_group
from tillroll.llm.quality_cascade import apply_rules
from tillroll.llm.sentencepieces import encode_texts
from tillroll.llm.site_boilerplate import drop_boilerplate
from tillroll.llm.stored import store


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return apply_rules(docs).where("rejected_by is null").drop("rejected_by")


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that their source repeats on many of them."""
    clean = drop_boilerplate(docs, "source", "text").drop("n_dropped_lines")
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each_group(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def sentencepiece_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with their SentencePiece ids, ready for training."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("benchmark_decontamination", benchmark_decontamination),
    ("sentencepiece_ids", sentencepiece_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents, storing what each one keeps."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, folder), name)
    return docs
