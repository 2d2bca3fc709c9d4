"""Turns the documents of a folder into packed training sequences, stage by stage.

Each stage takes what its predecessor kept, written as Parquet and read again,
so a run that loses executors repeats at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listwise.llm.decontamination import drop_leaked
from listwise.llm.line_dedup import dedup_lines
from listwise.llm.packing import pack_documents
from listwise.llm.quality import drop_low_quality
from listwise.llm.simhash import keep_one_of_each
from listwise.llm.text import tokenizer_file
from listwise.session import scratch_dir


def good_documents(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Documents that the quality classifier keeps; it learns from all labels."""
    return drop_low_quality(docs, spark.read.parquet(f"{source}/labels.parquet"))


def distinct_lines(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Documents without the lines that earlier ones hold; ``n_chars`` follows the text."""
    cleaned = dedup_lines(docs).withColumn("n_chars", F.length("text").cast("long"))
    return cleaned.select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each(docs)


def unleaked_documents(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Documents that hold no benchmark question."""
    return drop_leaked(docs, spark.read.parquet(f"{source}/benchmark.parquet"))


def packed_documents(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """The documents' token ids in training sequences."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality", good_documents),
    ("lines", distinct_lines),
    ("near_duplicates", distinct_documents),
    ("benchmark", unleaked_documents),
    ("packing", packed_documents),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """The result of all stages over the documents of ``source``."""
    docs = spark.read.parquet(f"{source}/documents.parquet")
    folder = scratch_dir(spark, "corpus")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, source).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
