"""Prepare a document collection for training: filter, deduplicate, mix and pack.

``STAGES`` names the stages in order. Each takes ``(spark, docs, data_dir)`` with the documents
that the stage before left, and returns the documents it keeps; the last one returns the packed
sequences. Every stage is written as Parquet and read again, so a lost executor costs at most the
stage that runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.llm import exact, jobs, mixing, near, packing, quality
from blotter.operators.lookup import work_folder
from blotter.sources.tables import read_table


def drop_poor_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules and the trees fitted on the folder's labels."""
    return quality.good_documents(docs, quality.fit_quality(docs, read_table(spark, data_dir, "labels")))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact.without_exact_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares most of its five-word shingles."""
    return near.without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix by source weights takes them."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of all documents with their places in training sequences."""
    return packing.pack_documents(docs, jobs.tokenizer_file())


STAGES = [
    ("quality rules", drop_poor_documents),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``."""
    folder = work_folder(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
