"""Preparation of a text corpus for training, stage by stage.

Toxic documents leave first, then lines that recur across documents, near
copies and secrets; what remains is packed into training sequences.  Each
stage takes (spark, docs, folder) and returns the documents it keeps, with the
columns of the documents table; the last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storemix.llm.lines import drop_recurring_lines
from storemix.llm.packing import pack_documents
from storemix.llm.secrets import redact_secrets
from storemix.llm.shingles import drop_near_copies
from storemix.llm.staging import read_table, staged
from storemix.llm.toxicity import drop_toxic


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that do not score as toxic, by a model fitted on the folder's labels."""
    return drop_toxic(docs, read_table(spark, folder, "labels"))


def without_recurring_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that an earlier one holds; those left without a word go."""
    cleaned = drop_recurring_lines(docs)
    return cleaned.where((F.col("n_dropped_lines") == 0) | F.col("text").rlike(r"\S")).select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with a mark in place of every secret."""
    return redact_secrets(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of the documents with their token ids, placed in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_recurring_lines),
    ("near copies", without_near_copies),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents, each on the written rows of the one before."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
