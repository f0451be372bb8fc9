"""From raw documents to token files, one stage after the other.

``STAGES`` lists the stages in order. A stage takes ``(spark, docs, root)`` and works on
all documents that the stage before it kept; ``root`` is the folder of the tables, for
stages that need another one. All but the last return the columns of ``documents``.
``run`` stores each stage as Parquet in the shared folder before the next one reads it, so
a lost executor never costs more than the stage at work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from moodcast.llm.decontamination import without_benchmark
from moodcast.llm.near_duplicates import without_near_duplicates
from moodcast.llm.quality_rules import good_documents
from moodcast.llm.source_mixing import mix_documents
from moodcast.llm.token_files import token_index
from moodcast.session import stored


def quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return good_documents(docs)


def deduplicated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_duplicates(docs)


def decontaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return without_benchmark(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def mixed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mix_documents(docs)


def tokenised(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token files of the mix; returns each document's place in them."""
    return token_index(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", quality),
    ("near duplicates", deduplicated),
    ("benchmark decontamination", decontaminated),
    ("source mixing", mixed),
    ("token files", tokenised),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
