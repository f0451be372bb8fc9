"""Types of music: near the best clustering, and counted for every context."""

from __future__ import annotations

import os
import random

import numpy as np

from moodcast import queries as Q
from moodcast.operators.music_types import type_centers

STORE = "track_id string, bpm int, danceability int, happiness int"


def _cost(points, centers):
    return ((points[:, None] - np.array(centers)[None]) ** 2).sum(axis=2).min(axis=1).sum()


def test_centers_are_near_the_best_of_many_starts(spark):
    draw = random.Random(1)
    middles = [(80, 20, 30), (90, 80, 70), (120, 50, 50), (150, 30, 90), (170, 90, 20)]
    rows = [(f"t{i}", *[round(draw.gauss(m, 9)) for m in draw.choice(middles)]) for i in range(600)]
    centers = type_centers(spark.createDataFrame(rows, STORE))
    points, best = np.array([r[1:] for r in rows], float), np.inf
    for _ in range(60):
        own = points[draw.sample(range(len(points)), 5)]
        for _ in range(40):
            near = ((points[:, None] - own[None]) ** 2).sum(axis=2).argmin(axis=1)
            own = np.array([points[near == i].mean(axis=0) if (near == i).any() else own[i] for i in range(5)])
        best = min(best, _cost(points, own))
    assert len(centers) == 5 and centers == sorted(centers)
    assert _cost(points, centers) <= 1.05 * best


def test_few_distinct_tracks_are_types_of_their_own(spark):
    rows = [("a", 100, 50, 50), ("b", 100, 50, 50), ("c", 90, 1, 2)]
    assert type_centers(spark.createDataFrame(rows, STORE)) == [[90.0, 1.0, 2.0], [100.0, 50.0, 50.0]]
    assert type_centers(spark.createDataFrame([], STORE)) == []


def test_every_context_counts_all_its_rows(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    rows = Q.music_types_by_context(spark, root).collect()
    totals = {(r.market, r.weather_code, r.temp_code): r.n_rows for r in Q.context_centroids(spark, root).collect()}
    assert len(rows) == 5 * len(totals)
    for context, total in totals.items():
        own = [r for r in rows if (r.market, r.weather_code, r.temp_code) == context]
        assert sum(r.n_rows for r in own) == total and {r.context_rows for r in own} == {total}
        assert sorted(r.type for r in own) == [1, 2, 3, 4, 5]
