"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents its predecessor kept.  All but the last return
the columns of the documents; the last returns a row per piece of a document
with its place in a training sequence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackwise.llm.decontaminate import drop_contaminated
from trackwise.llm.exact_dedup import drop_copies
from trackwise.llm.language import drop_unidentified
from trackwise.llm.near_dedup import drop_near_copies
from trackwise.llm.packing import pack_documents
from trackwise.session import new_work_dir


def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without any language."""
    return drop_unidentified(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_copies(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that repeat passages of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut and pack the remaining documents into sequences."""
    return pack_documents(docs)


STAGES = [
    ("language identification", identify_language),
    ("exact de-duplication", remove_exact_copies),
    ("near de-duplication", remove_near_copies),
    ("benchmark decontamination", remove_benchmark_passages),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over ``documents``, each written to the shared folder before the next one reads it."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    work = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{work}/{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
