"""The corpus pipeline: from raw documents to token files, one stage after the other.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is written as
Parquet and read back as the next stage's ``docs``.  All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelake.llm import benchmark_index, near_copies, quality_forest, source_mix, token_files
from ridelake.llm.text import documents
from ridelake.session import written
from ridelake.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_forest.keep_good_documents(docs, read_table(spark, folder, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of texts that are 80% alike or more."""
    return near_copies.drop_near_copies(docs, percent=80)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that don't repeat benchmark passages."""
    return benchmark_index.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return source_mix.mix_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token files of all documents; returns each document's place and checksum."""
    return token_files.tokenize_documents(docs)


STAGES = [
    ("quality rules", keep_good),
    ("near copies", drop_copies),
    ("benchmark texts", drop_benchmark_texts),
    ("source mix", mix),
    ("token files", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is stored before the next starts.

    Null, empty and blank texts fail the quality rules.  Of repeated rows one stays, which
    the mix may take more than once.  Texts are processed whole, whatever their length, and
    further columns pass through.  An empty table gives an empty result.
    """
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
