"""Prepare a text corpus for training: five stages from raw documents to token ids.

Each stage works on all that the one before kept. ``run`` writes every stage's
result to the cluster's shared folder and reads it back, so a lost executor
never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.llm.byte_pairs import decode_ids, encode_texts
from agora.llm.decontamination import decontaminate
from agora.llm.line_dedup import without_repeated_lines
from agora.llm.quality import trained_on_folder, with_quality
from agora.llm.simhash import without_near_duplicates
from agora.llm.vocabulary import default_vocabulary
from agora.session import fresh_dir


def _measured(documents: DataFrame) -> DataFrame:
    """Keep ``n_chars`` true after a change of ``text``."""
    return documents.withColumn("n_chars", F.char_length("text").cast("bigint"))


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    scored = with_quality(docs, trained_on_folder(spark, sf_dir), score="_score")
    return scored.where("_score >= 0.5").drop("_score")


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the runs of lines that an earlier one has."""
    return _measured(without_repeated_lines(docs))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    return without_near_duplicates(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages of the benchmark."""
    return _measured(decontaminate(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with its text as the ids give it back."""
    vocabulary = default_vocabulary()
    encoded = encode_texts(docs.select("doc_id", "lang", "source", "text"), vocabulary).drop("text")
    return decode_ids(encoded, vocabulary).select(
        "doc_id", "lang", "source", "ids", F.size("ids").alias("n_tokens"), F.col("decoded").cast("string").alias("text")
    )


STAGES = [
    ("quality", keep_good_texts),
    ("repeated lines", remove_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark passages", remove_benchmark_passages),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        folder = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
