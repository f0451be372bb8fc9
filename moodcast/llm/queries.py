"""The operators applied to the tables of a folder.

Each function takes ``(spark, root)``, where ``root`` holds ``documents``, ``pages``,
``benchmark``, ``embeddings``, ``labels`` and ``conversations`` as ``<name>.parquet``, and covers the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodcast.llm import (
    decontamination,
    filter_audit,
    language_model,
    near_duplicates,
    quality_rules,
    sharding,
    source_mixing,
    token_files,
    top_scores,
    web_archive,
)
from moodcast.session import stored


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix with weights 5, 2 and 1 takes of each document."""
    return source_mixing.mix_report(_table(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Length, repetition and divergence of each document, and whether it is kept."""
    docs = _table(spark, root, "documents")
    measured = stored(quality_rules.measured(docs).select("doc_id", "lang", "quality"), "quality")
    judged = quality_rules.judged(measured, quality_rules.references(measured))
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select("doc_id", *[F.col(f"quality.{c}") for c in [*columns, "class_distance", "word_distance"]])


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shards 0 to 15 of nearly equal bytes, with the place of each document."""
    shards = sharding.sharded(_table(spark, root, "documents"))
    return shards.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in documents: ``doc_id``, ``item_id``, word position and similarity."""
    found = decontamination.contaminated(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return found.select("doc_id", "item_id", "start", "similarity")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and component of each document."""
    return near_duplicates.near_duplicates(_table(spark, root, "documents"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of each document by the neural model and by word counts."""
    return language_model.scored(_table(spark, root, "documents"))


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """Records of a web archive of all pages, as read back from its files."""
    return web_archive.archived(_table(spark, root, "pages"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Place, length and checksum of each document's token ids, as read back from files."""
    return token_files.token_index(_table(spark, root, "documents"), f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every twentieth one."""
    codes = top_scores.whole_steps(F.col("embedding")).alias("codes")
    vectors = _table(spark, root, "embeddings").select("vec_id", codes)
    return top_scores.top_scores(vectors, F.col("vec_id") % 20 == 0, 20)


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five text filters remove from each source, in every order."""
    return filter_audit.audited(_table(spark, root, "documents"), _table(spark, root, "labels"))
