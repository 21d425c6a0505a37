"""Prepare a corpus of documents for training, stage by stage.

``run(spark, data_dir)`` applies the stages to the ``documents`` table of a folder. Each stage works
on all that the one before kept; its result is stored in the shared work folder and read again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import mixing, packing, personal_data, quality_rules, simhash
from touchline.sources.workspace import run_dir


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the current quality policy."""
    return quality_rules.accepted_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest id, if any has one.

    Rows are told apart by a number, since ids can be missing or shared by different texts. The numbers
    are stored with the rows, because numbering them again could give others.
    """
    path = run_dir(spark, "numbered-documents")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    numbered = spark.read.parquet(path)
    order = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "_row")
    first = (simhash.near_duplicate_groups(numbered, "_row").join(numbered.select("_row", "doc_id"), "_row")
             .groupBy("component_id").agg(F.min(order).alias("first")).select("first._row"))
    return numbered.join(first, "_row", "left_semi").drop("_row")


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put a placeholder for each piece of personal data, and correct the text's length."""
    masked = personal_data.masked_documents(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source's share of words; documents taken twice appear twice."""
    mixed = mixing.mixed_documents(docs)
    return mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack all texts into token sequences; one row per piece with its place and token ids."""
    return packing.packed_token_ids(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``; returns the packed pieces,
    each with its token ids."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = run_dir(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
