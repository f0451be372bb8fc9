"""The corpus pipeline from documents to token files."""

from __future__ import annotations

import os

import corpus_pipeline
from moodcast.llm import decontamination, near_duplicates, quality_rules

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = "the small green engine climbed over the old hill while seven patient goats looked at the evening sky and sang"


def _folder(spark, data_dir, scratch):
    """Sample documents plus rows made up for the test: NULLs, copies, a benchmark item, junk and a long text."""
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet")).select("doc_id", "text", "lang", "source", "n_chars")
    plain = docs.where("lang = 'en' AND n_chars BETWEEN 600 AND 3000").orderBy("doc_id").first().text
    odd = [(10_000, None, None, None, None), (10_001, "", "en", "a", 0), (10_002, "word " * 400, "en", "a", 0)]
    odd += [(10_003 + i, plain, "en", None, 0) for i in range(3)] + [(10_003, plain, "en", None, 0)]
    odd += [(10_010, f"{plain} {ITEM}", "en", "a", 0), (10_011, " ".join([plain] * 300), "en", "a", 0)]
    docs.union(spark.createDataFrame(odd, SCHEMA)).write.parquet(os.path.join(scratch, "documents.parquet"))
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(os.path.join(scratch, "benchmark.parquet"))
    return scratch


def test_every_stage_takes_effect(spark, data_dir, scratch):
    root = _folder(spark, data_dir, scratch)
    docs, items = (spark.read.parquet(os.path.join(root, f"{name}.parquet")) for name in ("documents", "benchmark"))
    good = quality_rules.good_documents(docs)
    single = near_duplicates.without_near_duplicates(good)
    clean = {r.doc_id for r in decontamination.without_benchmark(single, items).select("doc_id").collect()}
    tokens = corpus_pipeline.run(spark, root).collect()
    written = {r.doc_id for r in tokens}
    assert written and written <= clean
    assert not written & {10_000, 10_001, 10_002, 10_003, 10_004, 10_005, 10_010, 10_011}
    ends = sorted((r.start, r.start + r.n_tokens) for r in tokens)
    assert [start for start, _ in ends] == [0, *(end for _, end in ends[:-1])]


def test_no_documents_give_no_tokens(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(os.path.join(scratch, "documents.parquet"))
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(os.path.join(scratch, "benchmark.parquet"))
    assert corpus_pipeline.run(spark, scratch).count() == 0
