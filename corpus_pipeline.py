"""Prepare the documents table for training, from raw texts to packed sequences.

``run(spark, tables_dir)`` applies STAGES in order. Each stage reads what the one
before it has written, so a failed run loses one stage at most. Once a stage is
written, what it was made from is deleted, the documents table excepted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.llm import packing, quality_rules, secret_scan, simhash_dedup, source_mixing
from tidewater.llm.tables import STORED, documents, drop_stored, stored


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that fail a quality rule."""
    return quality_rules.judged(docs).where("kept").select("doc.*")


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash_dedup.drop_near_copies(docs)


def documents_without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mask the secrets in texts."""
    return secret_scan.redact(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or cut documents so that each source gives its share."""
    return source_mixing.mixed(docs)


def packed_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences."""
    return packing.pack(docs)


STAGES = [
    ("quality rules", good_documents),
    ("near-copy removal", distinct_documents),
    ("secret masking", documents_without_secrets),
    ("source mixing", mixed_documents),
    ("packing", packed_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed pieces."""
    docs, before = documents(spark, tables_dir), len(STORED)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
        drop_stored(spark, STORED[before:-1])
    return docs
