"""From raw documents to packed training sequences, in four stages.

Each stage is a function of ``(spark, docs, root)``; its result is written as
Parquet and read again as the next one's ``docs``, so a lost machine costs one
stage at most. ``root`` holds ``documents.parquet`` and ``labels.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from vellum.llm import near_duplicates, packing, quality, repeated_lines
from vellum.llm.common import id_remainder, read_table
from vellum.session import new_run_dir


def drop_poor_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier accepts; a fifth of the labels stays unseen."""
    labels = read_table(spark, root, "labels").filter(id_remainder("doc_id", 5) != 0)
    return quality.keep_good(docs, quality.fit_quality(docs, labels))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The same documents without passages of three or more lines that occur earlier."""
    return repeated_lines.drop_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints are at most 2 bits apart."""
    return near_duplicates.drop_near_duplicates(docs, radius=2, shingle=3)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences of 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_documents(docs, tokenizer, capacity=2048, end_id=0)


STAGES = [
    ("quality classifier", drop_poor_text),
    ("line dedup", drop_repeated_passages),
    ("near-duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents below ``root``; returns the packed sequences."""
    folder = new_run_dir(spark, "corpus")
    docs = read_table(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
