"""One entry point per operator: read the tables below ``root`` and return a row for every document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackwise.llm import (decontaminate, exact_dedup, jaccard_join, language, lexical_search, near_dedup, packing, secrets,
                           sharding, token_store, toxicity)
from trackwise.session import new_work_dir


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang")


def fold(doc_id: str, folds: int) -> Column:
    """The fold a document falls in, by the checksum of its id; null without an id."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def _joined_sha256(parts: Column) -> Column:
    return F.sha2(F.array_join(parts, ","), 256)


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """The copy that stays of each document's text, its group's size, and whether the document is that copy."""
    return exact_dedup.mark_copies(documents(spark, root), columns=["doc_id"]).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Each document's group of near copies, named by its smallest ``doc_id``, and the document that stays."""
    return near_dedup.mark_near_copies(documents(spark, root), columns=["doc_id"]).select(
        "doc_id", F.col("keep_id").alias("group_id"), "group_size", "kept")


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document repeat benchmark passages, and of which items."""
    benchmark = spark.read.parquet(f"{root}/benchmark.parquet")
    return decontaminate.mark_contaminated(documents(spark, root), benchmark, columns=["doc_id"]).select(
        "doc_id", "n_words", "n_hit", "n_items", _joined_sha256(F.col("item_ids")).alias("items_sha256"), "contaminated")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in training sequences of 4096 tokens."""
    return packing.pack_documents(documents(spark, root), columns=["doc_id"])


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """The secrets in each document: counts by pattern, a digest of the patterns' findings, and all spans."""
    found = secrets.find_secrets(documents(spark, root), columns=["doc_id"])
    text = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("secrets", lambda s: s["kind"] != secrets.LEARNED)
    return found.select("doc_id", *(count(k).alias(f"n_{k}") for k in secrets.PATTERNS),
                        _joined_sha256(F.transform(base, text)).alias("base_sha256"),
                        F.array_join(F.transform("secrets", text), ",").alias("spans"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Each document's language, learned from four fifths of the documents."""
    docs = documents(spark, root).withColumn("held_out", F.coalesce(fold("doc_id", 5) == 0, F.lit(False)))
    return language.identify_language(docs, docs.where(fold("doc_id", 5) != 0), columns=["doc_id", "held_out"])


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Each document's toxicity and toxic spans, learned from three quarters of the labelled documents."""
    docs = documents(spark, root).withColumn("held_out", F.coalesce(fold("doc_id", 4) == 2, F.lit(False)))
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "toxic")
    return toxicity.score_toxicity(docs, labels.where(fold("doc_id", 4) != 2), columns=["doc_id", "held_out"])


def shard_places(spark: SparkSession, root: str) -> DataFrame:
    """The shard that each document belongs to."""
    return sharding.assign_shards(documents(spark, root)).select("doc_id", "slot", "shard")


def stored_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents to a new token store and read each one's place, length and checksum back."""
    path = new_work_dir(spark, "token-store")
    token_store.write_token_store(documents(spark, root), path)
    return token_store.read_token_store(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The 50 best documents for the text of each benchmark item."""
    return lexical_search.rank_documents(documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))


def similar_components(spark: SparkSession, root: str) -> DataFrame:
    """Each document's number of different word runs, and the component of similar texts that it belongs to."""
    return jaccard_join.mark_similar_texts(documents(spark, root), columns=["doc_id"])
