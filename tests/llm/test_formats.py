"""Round trips of archives, chats and token files, page text, and the language model."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from moodcast.llm import chat_format, language_model, token_files, web_archive

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def test_archive_round_trip(spark, scratch):
    long = "<p>é</p>" * 5000
    rows = [(3, "http://a.example/x y", long), (1, "u", long), (2, None, None), (4, "u", ""), (5, "u", "only"), (5, "u", "only")]
    pages = spark.createDataFrame([(*r, 7) for r in rows], "page_id long, url string, html string, sha1 int")
    written = web_archive.write_archive(pages, f"{scratch}/archive", "2024-01-01T00:00:00Z", chunk=999)
    assert sum(r.n_records for r in written.collect()) == len(rows)
    chunks = web_archive.read_archive(written, chunk=1000).cache()
    assert max(len(r.data or b"") for r in chunks.collect()) == 1000
    whole = {}
    for r in sorted(chunks.collect(), key=lambda r: (r.file, r.record, r.chunk)):
        whole.setdefault(r.page_id, b"")
        whole[r.page_id] += bytes(r.data or b"")
    assert whole == {1: long.encode(), 2: b"", 3: b"", 4: b"", 5: b"onlyonly"}
    got = web_archive.archived(pages).collect()

    def digest(text):
        return base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()

    expected = [(3, long, 1), (1, long, None), (2, "", None), (4, "", 2), (5, "only", None), (5, "only", None)]
    assert sorted(map(tuple, got), key=str) == sorted(
        ((i, len(t.encode()), digest(t), "revisit" if first else "response", first) for i, t, first in expected), key=str
    )
    assert web_archive.archived(pages.limit(0)).count() == 0


def test_small_payloads_are_not_shared(spark, scratch):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab")], "page_id long, url string, html string")
    written = web_archive.write_archive(pages, f"{scratch}/archive", "2024-01-01T00:00:00Z", min_bytes=3)
    assert {r.record_type for r in web_archive.read_archive(written).collect()} == {"response"}


@pytest.mark.parametrize("text", ["", "<|turn|>", "<\\|", "a<|end|><\\\\|b", "</s>[INST] ok [/INST]", "\\n<|"])
def test_control_strings_are_escaped_reversibly(text):
    # Made-up texts that try to end a turn.
    assert chat_format.unescape(chat_format.escape(text)) == text
    assert "<|" not in chat_format.escape(text)
    assert chat_format._plain_role(chat_format._role(text + "\n")) == text + "\n"


def test_events_fold_into_messages(spark):
    # A made-up log: streamed deltas, an edited question and a regenerated answer.
    events = [
        (1, 0, 0, "message", "user", "Helo"),
        (1, 0, 1, "edit", None, "Hello <|end|>"),
        (1, 1, 0, "message", "assistant", None),
        (1, 1, 1, "delta", None, "wrong"),
        (1, 1, 2, "regenerate", None, None),
        (1, 1, 3, "delta", None, "Good "),
        (1, 1, 4, "delta", None, "day"),
        (2, 0, 0, None, None, None),
        (None, 0, 0, "delta", "assistant", "stray"),
    ]
    log = spark.createDataFrame(events, "conv_id long, turn int, seq int, kind string, role string, text string").repartition(4)
    formatted = chat_format.render(log).cache()
    texts = {(r.conv_id, r.place): r.formatted for r in formatted.collect()}
    assert texts == {
        (1, 0): "<|turn|>user\nHello <\\|end|><|end|>",
        (1, 1): "<|turn|>assistant\nGood day<|end|>",
        (2, 0): "<|turn|>\n<|end|>",
        (None, 0): "<|turn|>assistant\nstray<|end|>",
    }
    first = {r.conv_id: r for r in chat_format.digests(formatted).collect()}[1]
    assert first.n_turns == 2 and first.loss_chars == 8
    assert first.loss_sha256 == hashlib.sha256(b"Good day").hexdigest()
    assert first.turns_sha256 == hashlib.sha256(b"user\nHello <|end|>\nassistant\nGood day\n").hexdigest()
    assert chat_format.digests(chat_format.render(log.limit(0))).count() == 0


def test_token_files_round_trip(spark):
    from tokenizers import Tokenizer

    # Made-up texts, two of which quote the tokenizer's end of text.
    odd = ["a  b", "a   b \n c", " lead", "trail ", "  ", "\n\n x", "it's  I'll we 've", "\x1c y \x1cz", "<|endoftext|> a", "a <|endoftext|> b", "né 北京 🙂", None, ""]
    draw = random.Random(2)
    texts = odd + ["".join(draw.choices("ab é.,'!\n\t 1北", k=draw.randint(1, 400))) for _ in range(100)]
    rows = [(i, t, 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[5], (None, "none", 1)], "doc_id long, text string, start int").repartition(4)
    plain = Tokenizer.from_file(TOKENIZER)
    got = sorted(token_files.token_index(docs, TOKENIZER).collect(), key=lambda r: r.start)
    ids = [r.doc_id for r in got]
    assert ids == [None, *sorted([i for i in range(len(texts))] + [5])]
    start = 0
    for r in got:
        expected = plain.encode("none" if r.doc_id is None else texts[r.doc_id] or "", add_special_tokens=False).ids + [0]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(expected), zlib.crc32(np.array(expected, "<u4").tobytes()))
        start += len(expected)
    assert token_files.token_index(docs.limit(0), TOKENIZER).count() == 0


def test_language_model(spark):
    draw = random.Random(4)
    cycles = [["red", "green", "blue"], ["uno", "dos", "tres"]]
    texts = []
    for i in range(400):
        words = draw.choice(cycles) * draw.randint(1, 20)
        texts.append(" ".join(words + [f"Rare{i % 150}"]))
    texts += [None, "", "UNO dos\ttres"]
    rows = [(i, t, 1.0) for i, t in enumerate(texts)] + [(0, texts[0], 1.0), (None, "red", 1.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double").repartition(3)
    got = language_model.scored(docs).collect()
    assert len(got) == len(rows)

    held = {i: zlib.crc32(b"" if i is None else str(i).encode()) % 10 == 0 for i, _, _ in rows}
    split = {i: [*(t or "").lower().encode().split(), b""] for i, t, _ in rows}
    counts = Counter(w for i, _, _ in rows if not held[i] for w in split[i])
    total = sum(counts.values())
    for r in got:
        words = split[r.doc_id]
        base = sum(np.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)
        assert (r.held_out, r.n_tokens, r.train_tokens) == (held[r.doc_id], len(words), total)
        assert r.n_known == sum(counts[w] > 0 for w in words)
        assert r.base_score == pytest.approx(base)
    tested = [r for r in got if r.held_out]
    assert sum(r.score for r in tested) > 0.6 * sum(r.base_score for r in tested)
    assert len(language_model.scored(docs.limit(0)).collect()) == 0


def test_end_of_long_texts_is_known(spark, monkeypatch):
    monkeypatch.setattr(language_model, "COMMON", 2)  # the end is a smaller share of the tokens
    docs = spark.createDataFrame([(i, "red green blue") for i in range(50)], "doc_id long, text string")
    for r in language_model.scored(docs).collect():
        assert r.n_known == r.n_tokens == 4
        assert r.base_score == pytest.approx(4 * np.log10((r.train_tokens / 4 + 0.1) / (r.train_tokens + 0.5)))


def test_model_is_normalised_and_close_to_the_counts(spark):
    draw = np.random.default_rng(1)
    pairs = draw.integers(50, 5000, (5, 5))
    before, after = np.divmod(np.repeat(np.arange(25), pairs.ravel()), 5)
    counts = np.bincount(after).astype(float)
    weights = language_model.Weights.first(5)
    for _ in range(30):
        language_model.learn(weights, before, after, np.cumsum(counts / counts.sum()), draw)
    totals = language_model.normalisers(spark, weights, counts)
    chances = np.exp(weights.context @ weights.target.T + np.log(counts / counts.sum()) - totals[:, None])
    assert np.allclose(chances.sum(axis=1), 1, atol=1e-5)
    assert np.abs(chances - pairs / pairs.sum(axis=1, keepdims=True)).max() < 0.1


def test_order_of_rare_words_is_learned(spark):
    # Made-up words, each about one in 600 of all: a word of one kind is followed by any word of the next kind.
    draw = random.Random(2)
    kinds = [[f"{kind}{i}" for i in range(150)] for kind in ("ka", "lo", "mi", "nu")]
    texts = [" ".join(draw.choice(kinds[(i + at) % 4]) for at in range(100)) for i in range(600)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    tested = language_model.scored(docs).where("held_out").collect()
    # At best a word is found among 150 in place of 600.
    assert sum(r.score - r.base_score for r in tested) > 0.8 * np.log10(4) * sum(r.n_tokens for r in tested)


def test_long_texts_are_learned_from_in_slices(monkeypatch):
    texts = [np.array(t, np.uint16).tobytes() for t in ([5, 6, 7, 8, 9, 0], [0], [3, 0])]
    batch = pa.RecordBatch.from_pydict({"units": pa.array(texts, pa.binary())})
    for size in (2, 4, 100):
        monkeypatch.setattr(language_model, "SLICE", size)
        pairs = [pair for before, after in language_model._slices(iter([batch])) for pair in zip(before.tolist(), after.tolist(), strict=True)]
        assert pairs == [(0, 5), (5, 6), (6, 7), (7, 8), (8, 9), (9, 0), (0, 0), (0, 3), (3, 0)]


def test_held_out_share(spark):
    share = spark.range(20000).select(F.avg(language_model.held_out(F.col("id")).cast("int"))).first()[0]
    assert 0.08 < share < 0.12
