"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes ``(spark, docs, data folder)`` and works on what its predecessor
kept. All but the last return the columns of ``documents``; the last tells where each
piece of each remaining document lies in the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.llm.near_duplicates import drop_near_duplicates
from tidewater.llm.packing import pack
from tidewater.llm.personal_data import mask_personal_data
from tidewater.llm.quality import keep_good
from tidewater.llm.repeated_passages import cut_repeats
from tidewater.llm.texts import vocabulary_file
from tidewater.session import materialize
from tidewater.sources import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the fixed or the learned quality rules reject."""
    return keep_good(docs, read_table(spark, sf_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return drop_near_duplicates(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut long passages that an earlier document already has."""
    return cut_repeats(docs)


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data."""
    return mask_personal_data(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences."""
    return pack(docs, vocabulary_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("personal data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, each on the stored result of the one before."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), "corpus-pipeline")
    return STAGES[-1][1](spark, docs, sf_dir)
