"""From raw documents to packed training sequences.

    python corpus_pipeline.py FOLDER OUTPUT

reads FOLDER/documents.parquet and writes the packed pieces to OUTPUT.  Each stage
is written as Parquet before the next one reads it, so a run that loses executors
repeats at most one stage.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from podium.llm import curriculum, host_quality, packing, secret_scan, simhash
from podium.session import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes documents that fail the quality rules and those of rejected hosts."""
    return host_quality.filter_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_bits=4)


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Masks passwords, keys and tokens in the texts."""
    return secret_scan.redact_documents(docs)


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that sources meet their weights, in training order."""
    return curriculum.training_documents(docs)


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenises the documents and packs them into training sequences, in training order, with all token ``ids``."""
    return packing.pack_in_order(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("secrets", secrets),
    ("mixing", mixing),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to ``<sf_dir>/documents.parquet``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    folder, output = sys.argv[1:]
    run(SparkSession.builder.appName("corpus-pipeline").getOrCreate(), folder).write.parquet(output)
