"""Prefix trees, top-k search and the filter audit against brute force on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import defaultdict
from itertools import permutations

import numpy as np
from pyspark.sql import functions as F

from moodcast.llm import filter_audit, prefix_tree, top_scores
from moodcast.llm.tree_sums import subtree_sums

VECTORS = "vec_id long, embedding array<float>, codes string, node int"


def _nearest(rows, k, every):
    codes = {}
    for i, vector, *_ in rows:
        if i is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            codes[i] = [math.floor(64 * float(np.float32(x))) for x in vector]
    found = []
    for i in codes:
        if i % every == 0:
            scores = [(-sum(a * b for a, b in zip(codes[i], codes[j], strict=False)), j) for j in codes if j != i]
            found += [(i, rank, j, -score) for rank, (score, j) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


def _search(spark, rows, k, every):
    vectors = spark.createDataFrame(rows, VECTORS)
    vectors = vectors.select("vec_id", top_scores.whole_steps(F.col("embedding")).alias("codes"))
    return sorted(map(tuple, top_scores.top_scores(vectors, F.col("vec_id") % every == 0, k).collect()))


def test_top_scores_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(top_scores, "BLOCK", 40)  # several blocks of both sides
    draw = random.Random(5)
    rows = [(i, [draw.gauss(0, 0.3) for _ in range(9)], "x", 1) for i in range(200)]
    rows += [(i, rows[10][1], None, None) for i in range(200, 260)]  # more copies than an answer holds
    rows += [(300, None, "x", 1), (301, [1.0, None], "x", 1), (302, [float("nan")], "x", 1), (303, [float("inf")], "x", 1)]
    rows += [(305, [0.5, -2.0], "x", 1), (310, [], "x", 1), (315, [0.0] * 9, "x", 1), (None, [1.0], "x", 1), rows[3]]
    assert _search(spark, rows, 7, 5) == _nearest(rows, 7, 5)


def test_top_scores_of_few_or_no_rows(spark):
    rows = [(0, [1.0, 0.0], "x", 1), (1, [-1.0, 1.0], "x", 1), (2, [0.0, 3e6], "x", 1)]
    assert _search(spark, rows, 20, 1) == _nearest(rows, 20, 1)
    assert _search(spark, [], 20, 1) == []


def test_subtree_sums_equal_brute_force(spark):
    draw = random.Random(3)
    # A long chain that branches here and there, bushes and two more roots.
    parents = {0: None, 500: None, 501: 500, 600: None}
    parents |= {i: i - 1 if draw.random() < 0.9 else draw.randrange(i) for i in range(1, 150)}
    parents |= {i: draw.choice([0, 40, 140]) for i in range(150, 200)}
    rows = [(f"n{i:03}", None if p is None else f"n{p:03}", i + 1, 1) for i, p in parents.items()]
    expected = {i: [i + 1, 1] for i in parents}
    for i in parents:
        above = parents[i]
        while above is not None:
            expected[above][0] += i + 1
            expected[above][1] += 1
            above = parents[above]
    tree = spark.createDataFrame(rows, "node string, parent string, a long, b long")
    assert {r.node: [r.a, r.b] for r in subtree_sums(tree, ["a", "b"]).collect()} == {f"n{i:03}": v for i, v in expected.items()}
    assert subtree_sums(tree.limit(0), ["a"]).collect() == []


def _tree(turns, ids):
    chats = defaultdict(list)
    for conv, turn, role, text in turns:
        chats[conv].append((turn is not None, turn or 0, role or "", text or ""))
    chats = {i: [t[2:] for t in sorted(chats[i])] for i in ids}
    members = defaultdict(set)
    for i, chat in chats.items():
        for d in range(len(chat) + 1):
            members[tuple(chat[:d])].add(i)
    rows = []
    for node, inside in members.items():
        below = [m for m in members if m[: len(node)] == node]
        children = [m for m in below if len(m) == len(node) + 1]
        leaves = [m for m in below if not any(len(n) > len(m) and n[: len(m)] == m for n in below)]
        saved = sum((len(members[m]) - 1) * len(m[-1][1].encode()) for m in below if m)
        ends = ",".join(str(i) for i in sorted(inside) if len(chats[i]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows.append((min(inside), len(node), parent, len(inside), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=lambda r: r[:2])


def test_prefix_tree_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(prefix_tree, "BLOCK", 3)  # blocks of blocks of blocks
    draw = random.Random(8)
    # Made-up chats that share beginnings, with NULLs and equal turn numbers.
    turns = []
    for conv in range(40):
        for turn in range(draw.choice([1, 2, 4, 6])):
            turns.append((conv, turn, "user" if turn % 2 == 0 else "assistant", draw.choice(["hi", "ok é", None, ""])))
    turns += [(50, None, "user", "first"), (50, 0, None, None), (50, 0, "user", "b"), (50, 0, "user", "a"), (50, 0, "user", "a")]
    turns += [(conv, turn, "user", "again") for conv in (60, 61) for turn in range(35)] + [(61, 99, "user", "end")]
    ids = sorted({t[0] for t in turns} | {70, 71})  # two without a turn
    chats = spark.createDataFrame([(*t, "x", 1) for t in turns], "conv_id long, turn long, role string, text string, place string, node int")
    members = spark.createDataFrame([(i,) for i in ids], "conv_id long")
    found = sorted(map(tuple, prefix_tree.prefix_tree(chats, members).collect()), key=lambda r: r[:2])
    assert found == _tree(turns, ids)
    assert prefix_tree.prefix_tree(chats.limit(0), members.limit(0)).collect() == []


def _audit(docs, labels):
    first = {}
    for i, text, _ in docs:
        first[text or ""] = min(first.get(text or "", i), i)

    def failed(i, text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        rules = [
            len(words) < 200,
            100 * len(set(words)) < 50 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            re.search(r"[#$%&*|]", text),
            first[text] < i,
        ]
        return {name for name, fails in zip("ABCDE", rules, strict=True) if fails}

    rows = [(failed(i, text or ""), source or "", labels.get(i, (0, 0))) for i, text, source in docs]
    parts, over_all = sorted({r[1] for r in rows}), defaultdict(int)
    report = {}
    for order in permutations("ABCDE"):
        for step, name in enumerate(order, 1):
            before = set(order[: step - 1])
            for part in parts:
                own = [(f, marks) for f, p, marks in rows if p == part]
                gone = [marks for f, marks in own if name in f and not f & before]
                over_all[part, name] += len(gone)
                report[part, "".join(order), step] = [
                    sum(not f & (before | {name}) for f, _ in own),
                    len(gone),
                    sum(name in f and bool(f & before) for f, _ in own),
                    sum(f == {name} for f, _ in own),
                    sum(m[0] == 1 for m in gone),
                    sum(m[1] == 1 for m in gone),
                ]
    return {k: (*v, over_all[k[0], k[1][k[2] - 1]]) for k, v in report.items()}


def test_filter_audit_equals_brute_force(spark):
    draw = random.Random(2)
    texts = [None, "", "A B", "#"]
    for _ in range(60):
        words = [f"w{draw.randrange(draw.choice([50, 900]))}" for _ in range(draw.choice([5, 199, 200, 300]))]
        texts.append(" ".join(words) + draw.choice(["", "", " | x", " ABCDEFGHIJKLMNOPQRSTUVWXYZ" * 4]))
    texts += texts[:20] + [" ".join(f"w{i}" for i in range(50_000))]
    docs = [(i, text, draw.choice(["a", "b", None])) for i, text in enumerate(texts)]
    labels = {i: (draw.choice([0, 1, None]), draw.choice([0, 1, None])) for i in range(0, 90, 2)}
    frame = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, source string, part string, good int")
    marks = spark.createDataFrame([(i, *m) for i, m in labels.items()], "doc_id long, quality int, toxic int")
    report = filter_audit.audited(frame.repartition(3), marks).collect()
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in report} == _audit(docs, labels)
    assert len(report) == 3 * 600
    assert filter_audit.audited(frame.limit(0), marks).collect() == []


def test_positional_counts_equal_plain_sums():
    draw = np.random.default_rng(4)
    groups, words = draw.integers(0, 9, 5000) ** 2, draw.integers(0, 1 << 32, 5000, dtype=np.uint32)
    names, counts = filter_audit.positional_counts(groups, words)
    for name, count in zip(names, counts, strict=True):
        assert count.tolist() == [int(((words[groups == name] >> np.uint32(s)) & 1).sum()) for s in range(32)]
