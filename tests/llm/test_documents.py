"""Operators on documents against brute-force versions over small made-up texts."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from moodcast.llm import decontamination, near_duplicates, quality_rules, sharding, source_mixing
from moodcast.llm.graph import components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, quality string, document int"
COMMON = "the of and to in is that for it as with on be by this are or at from was".split()


def _documents(seed=1, n=60):
    """Made-up documents with NULLs, blanks, copies, repeated rows and clashing extra columns."""
    draw = random.Random(seed)
    words = COMMON + ["".join(draw.choices("abcdefgh", k=5)) for _ in range(300)]
    texts = [" ".join(draw.choices(words, k=draw.choice([3, 25, 60, 200]))) for _ in range(n)]
    texts += [None, "", " \n\t", "one", "É É É", texts[3], texts[3], texts[4] + " end", "\n".join(["same line here"] * 12)]
    texts += [texts[5] + "\n" + texts[5], " ".join(draw.choices(words, k=20_000))]
    rows = [(i, t, "en", draw.choice(["a", "b", "c", None]), 0, i, "x", 1) for i, t in enumerate(texts)]
    return rows + [rows[7], rows[7], (None, texts[8], None, "a", 0, 0, None, None)]


@pytest.fixture(scope="module")
def rows():
    return _documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def _split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_counts_equal_brute_force(docs, rows):
    def expected(text):
        tokens, text = _split(text), text or ""
        windows = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
        twice = {w for w, n in Counter(windows).items() if n > 1}
        covered = {k for i, w in enumerate(windows) if w in twice for k in range(i, i + 8)}
        lines = [line for line in text.split("\n") if _split(line)]
        return (
            len(tokens),
            sum(map(len, tokens)),
            len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)),
            len(covered),
        )

    got = quality_rules.measured(docs).select(
        "text", *[f"quality.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    )
    assert sorted(map(str, got.collect())) == sorted(
        str(type(got.first())(text=r[1], **dict(zip(got.columns[1:], expected(r[1]), strict=True)))) for r in rows
    )


def test_quality_keeps_sentences_and_drops_decoration(spark, no_docs):
    draw = random.Random(3)
    plain = [" ".join(draw.choices(COMMON + ["house", "river", "green", "stone"], k=80)) for _ in range(40)]
    bad = [re.sub(r"(\w+)", r"\1###", t) for t in plain[:4]] + [t.upper() for t in plain[4:8]]
    rows = [(i, t, "en") for i, t in enumerate(plain + bad)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id for r in quality_rules.good_documents(docs).collect()}
    assert kept == set(range(40))
    assert quality_rules.good_documents(no_docs).columns == no_docs.columns
    assert quality_rules.good_documents(no_docs).count() == 0


def test_quality_drops_numbers_random_words_and_other_languages(spark):
    # Made-up texts; a fifth of the words of each language are common ones.
    draw = random.Random(8)
    common = {"en": COMMON, "de": "der die und den von zu das mit sich des auf für ist im dem nicht ein eine".split()}

    def word():
        return "".join(draw.choices("abcdefghijklmnop", k=6))

    def text(lang, n):
        return " ".join(draw.choice(common[lang]) if draw.random() < 0.22 else word() for _ in range(n))

    sizes = (60, 120, 250, 600)
    clean = [(text(lang, n), lang) for lang in common for n in sizes * 25]
    bad = [(" ".join(str(draw.randrange(10**6)) for _ in range(n)), "en") for n in sizes]
    bad += [(" ".join(word() for _ in range(n)), "de") for n in sizes]
    bad += [(text("de", n), "en") for n in sizes[1:]]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(clean + bad)], "doc_id long, text string, lang string")
    assert {r.doc_id for r in quality_rules.good_documents(docs).collect()} == set(range(len(clean)))


def test_jensen_shannon_distance(spark):
    pairs = [([1, 1], [2, 2]), ([5, 0], [0, 3]), ([0, 0], [0, 0])]
    df = spark.createDataFrame(pairs, "a array<long>, b array<long>")
    assert [round(r[0], 6) for r in df.select(quality_rules.jensen_shannon(F.col("a"), F.col("b"))).collect()] == [0, 1, 0]


def test_mix_meets_targets(docs, rows, no_docs):
    report = source_mixing.mix_report(docs).collect()
    assert sorted(r["size"] for r in report) == sorted(len(_split(r[1])) for r in rows)
    assert sum({r.source: r.target for r in report}.values()) == pytest.approx(sum(r["size"] for r in report))
    for source in "abc":
        own = [r for r in report if r.source == source]
        assert sum(r["size"] for r in own) == own[0].source_size
        assert own[0].target <= 3 * own[0].source_size + 1e-6
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(r["size"] for r in own) / 2 + 1e-6
        assert all(r.taken in {k * r["size"] for k in range(4)} for r in own)
    assert sorted(map(str, source_mixing.mix_report(docs.repartition(5)).collect())) == sorted(map(str, report))
    mix = source_mixing.mix_documents(docs)
    assert mix.columns == docs.columns
    assert sum(len(_split(r.text)) for r in mix.collect()) == sum(r.taken for r in report)
    assert source_mixing.mix_documents(no_docs).count() == 0


def test_wordless_source_keeps_its_weight(spark):
    texts = [("a", None), ("a", " "), *[(source, "two words") for source in "bc" for _ in range(30)]]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(texts)], "doc_id long, source string, text string")
    targets = {r.source: r.target for r in source_mixing.mix_report(docs).collect()}
    assert targets == pytest.approx({"a": 0, "b": 80, "c": 40})


def test_full_sources_pass_their_excess_on(spark):
    sources = spark.createDataFrame([("a", 10, 8.0), ("b", 100, 1.0), ("c", 100, 1.0)], "source string, source_size long, weight double")
    targets = {r.source: r.target for r in source_mixing.source_targets(sources).collect()}
    assert targets == pytest.approx({"a": 30, "b": 90, "c": 90})


def test_shards_have_like_sizes(docs, rows, no_docs):
    got = sharding.sharded(docs, shards=4, ranges=16).collect()
    expected = sorted((len((r[1] or "").encode()) + 1, zlib.crc32((r[1] or "").encode())) for r in rows)
    assert sorted((r["size"], r.text_crc32) for r in got) == expected
    sizes = Counter()
    for r in got:
        sizes[r.shard] += r["size"]
        assert 0 <= r.shard < 4
    longest = max(r["size"] for r in got)
    assert max(sizes.values()) - sum(sizes.values()) / 4 <= longest
    for shard in sizes:
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert sharding.sharded(no_docs).count() == 0


def test_one_text_may_fill_most_shards(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("the same text").alias("text"))
    sizes = [r["count"] for r in sharding.sharded(docs, shards=8, ranges=32).groupBy("shard").count().collect()]
    assert sizes == [500] * 8


def test_covering_masks_leave_out_any_positions():
    masks = near_duplicates.covering_masks()
    assert all(any(not (m >> a | m >> b | m >> c) & 1 for m in masks) for a, b, c in combinations(range(64), 3))


def _components(prints, radius=3):
    """Smallest id reachable over links of at most ``radius`` bits."""
    least = {p: min((i for i, q in prints if q == p and i is not None), default=1 << 60) for _, p in prints}
    while True:
        new = {p: min(least[q] for q in least if (p ^ q).bit_count() <= radius) for p in least}
        if new == least:
            return least
        least = new


def test_near_duplicates_equal_brute_force(docs, rows, no_docs):
    got = near_duplicates.near_duplicates(docs).collect()
    expected = _components([(r[0], near_duplicates.simhash(r[1])) for r in rows])
    assert len(got) == len(rows)
    assert all(r.component_id == expected[int(r.fingerprint, 16)] for r in got)
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected.values()))
    assert near_duplicates.without_near_duplicates(no_docs).count() == 0


def test_links_of_split_buckets(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "PART", 8)
    draw = random.Random(5)
    centres = [draw.getrandbits(63) for _ in range(3)]
    values = {c ^ sum(1 << b for b in draw.sample(range(63), draw.randint(0, 4))) for c in centres for _ in range(60)}
    linked = near_duplicates.links(spark.createDataFrame([(v,) for v in values], "fingerprint long"))
    roots = {r.node: r.root for r in components(linked).collect()}
    least = {v: v for v in values}
    while (new := {p: min(least[q] for q in values if (p ^ q).bit_count() <= 3) for p in values}) != least:
        least = new
    assert {v: roots.get(v, v) for v in values} == least


def test_components_of_a_long_chain(spark):
    chain = spark.range(1, 200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {(r.node, r.root) for r in components(chain).collect()} == {(i, 1) for i in range(1, 201)}


def test_benchmark_items_are_found(spark, docs, no_docs):
    draw = random.Random(9)
    words = ["".join(draw.choices("mnopqrst", k=6)) for _ in range(500)]
    items = [" ".join(draw.choices(words, k=k)) for k in (15, 40, 55, 3)] + [None, ""]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")

    def other(k):
        return " ".join(draw.choices(COMMON, k=k))

    changed = items[2].split()
    changed[30] = "different"
    half = " ".join(items[1].split()[:20])
    texts = {
        100: (f"{other(50)} {items[0].upper()}. {other(9)}", {0}),
        101: (f"{items[1]}\n{items[0]}", {0, 1}),
        102: (f"{other(5)} {' '.join(changed)} {other(5)}", {2}),
        103: (f"{other(30)} {half} {other(30)}", set()),
        104: (items[3], {3}),
        105: (other(300), set()),
    }
    extra = [(i, t, "en", "a", 0, 0, "", 0) for i, (t, _) in texts.items()]
    mixed = docs.union(spark.createDataFrame([*extra, extra[0]], SCHEMA))
    found = decontamination.contaminated(mixed, benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == sorted((i, k) for i, (_, items) in texts.items() for k in items)
    clean = decontamination.without_benchmark(mixed, benchmark)
    assert clean.columns == docs.columns
    assert clean.count() == docs.count() + 2
    assert decontamination.without_benchmark(no_docs, benchmark).count() == 0
    assert decontamination.without_benchmark(docs, benchmark.limit(0)).count() == docs.count()
