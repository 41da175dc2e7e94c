"""Prepare a training corpus: from raw documents to packed token sequences.

Each stage takes the documents the one before it kept. The result of every
stage is written as Parquet and read again, so that a lost executor never
costs more than the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.llm.exact_duplicates import drop_copies
from orderlens.llm.mixing import mix_sources
from orderlens.llm.near_duplicates import drop_near_duplicates
from orderlens.llm.packing import pack_documents
from orderlens.llm.storage import read_table, stored
from orderlens.llm.toxicity import drop_toxic

NEAR_COPY = 80  # per cent of their shingles that two near copies have in common at least


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier learnt from the labels does not call toxic."""
    return drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each text, white space aside."""
    return drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each group of near duplicates."""
    return drop_near_duplicates(docs, NEAR_COPY)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The sources mixed to their target weights; a repeated document is several rows."""
    return mix_sources(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents in sequences of at most 1024 tokens, with their ids."""
    return pack_documents(docs).select("document.doc_id", "start", "length", "doc_tokens", "sequence_id",
                                       "offset", "ids")


STAGES = [
    ("toxicity", without_toxic),
    ("exact_duplicates", without_copies),
    ("near_duplicates", without_near_copies),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
