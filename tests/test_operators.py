"""Operators on small hand-built rows, each with odd rows, checked against brute force."""

from __future__ import annotations

import math
import random
from datetime import datetime

from pyspark.sql import functions as F

from moodcast.operators import approx, charts, knn, observations, recommend
from moodcast.operators import weather_context as wx
from moodcast.schemas import CHART_ROWS, WEATHER_LINES


# Observation payload lines below are made up for the tests.
def _line(tm="202401010700", stn="108", ta="1.5", rn="-9.0", rn_day="-", ca="5", extra=None):
    toks = [tm, stn, "20", "2.7", "23", "10.0", "63", "1011.1", "1020.7", "5", "1.7", ta, "-7.2", "57.6", "3.7",
            rn, rn_day, "-9.0", "-9.0", "-9.0", "-9.0", "-9.0", "1", "22", "40", ca, "1", "16", "ScAs", "-9", "-9",
            "7", "3848", "-9.0", "-9.0", "-9", "4.2", "5.0", "5.8", "6.6", "7.4", "-9", "-9.0", "10", "3", "1"]
    if extra is not None:
        toks = toks + extra
    return " ".join(toks)


def _lines(spark, lines):
    ts = datetime(2024, 1, 2, 3, 0)
    rows = [(i, 1, 108, "20240101", ts.replace(minute=i % 60), i, text) for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, WEATHER_LINES)


def test_skip_reject_and_accept_lines(spark):
    lines = [
        "# comment", "", "   \t ", "  # indented comment", _line(),
        "\t" + _line(tm="202401010800").replace(" ", "\t") + "\r",
        " ".join(_line().split()[:45]),
        _line(tm="2024010107"),
        _line(stn="-9"),
        _line(stn="108.0", tm="202401010900"),
    ]
    df = _lines(spark, lines)
    rejects = {r["line_id"]: (r["reason"], r["n_tokens"]) for r in observations.rejected_lines(df).collect()}
    assert rejects == {3: ("width", 3), 6: ("width", 45), 7: ("key", 46), 8: ("key", 46)}
    obs = {r["tm"]: r for r in observations.observations(df).collect()}
    assert sorted(obs) == ["202401010700", "202401010800", "202401010900"]
    row = obs["202401010700"]
    assert row["ta"] == 1.5 and row["rn"] is None and row["rn_day"] is None and row["ca_tot"] == 5
    assert row["gst_wd"] == 23 and row["ct_top"] is None and row["ww"] == "40" and row["ct"] == "ScAs"


def test_latest_fetch_wins_then_line_id(spark):
    ts1, ts2 = datetime(2024, 1, 2, 1), datetime(2024, 1, 3, 1)
    rows = [
        (1, 1, 108, "20240101", ts1, 1, _line(ta="1.0")),
        (2, 2, 108, "20240101", ts2, 1, _line(ta="2.0")),
        (3, 2, 108, "20240101", ts2, 2, _line(ta="3.0")),
        (4, 3, 108, "20240101", ts1, 1, _line(ta="4.0")),
    ]
    df = spark.createDataFrame(rows, WEATHER_LINES)
    [row] = observations.observations(df).collect()
    assert (row["ta"], row["line_id"]) == (3.0, 3)
    [conflict] = observations.observation_conflicts(df).collect()
    assert (conflict["n_lines"], conflict["n_variants"]) == (4, 4)


def test_day_means_are_exact(spark):
    # Temperatures 0.1, 0.2 and -0.3 average to exactly 0, which is band 0.
    lines = [_line(tm=f"202401010{h}00", ta=t) for h, t in zip("012", ["0.1", "0.2", "-0.3"])]
    [day] = wx.daily_context(observations.observations(_lines(spark, lines))).collect()
    assert day["ta_mean"] == 0.0 and day["temp_code"] == 0 and day["n_obs"] == 3
    assert day["weather_code"] == 1  # cloud cover 5 on average


def _chart_rows(spark, rows):
    return spark.createDataFrame(rows, CHART_ROWS)


def test_clean_chart_takes_latest_load_and_first_rank(spark):
    early, late = datetime(2024, 1, 2), datetime(2024, 1, 3)
    f = "charts/kr/2024-01-01.csv"
    rows = [
        (1, f, early, 2, "1", "spotify:track:a", "A", "Old", "s", "1", "-1", "1", "100"),
        (2, f, early, 3, "2", "spotify:track:b", "B", "Gone", "s", "2", "-1", "1", "90"),
        (3, f, late, 2, "1", "spotify:track:a", "A", 'Say "Hi", 안녕', "s", "1", "-1", "1", "12.0"),
        (4, f, late, 3, "rank", "uri", "artist_names", "track_name", "source", "p", "p", "d", "streams"),
        (5, f, late, 4, " 1 ", "spotify:track:z", "Z", "Dup", "s", "1", "-1", "n/a", ""),
        (6, "charts/kr/2024-02-30.csv", late, 2, "1", "spotify:track:q", "Q", "Bad day", "s", "1", "-1", "1", "1"),
    ]
    df = _chart_rows(spark, rows)
    [kept] = charts.clean_chart(df).collect()
    assert (kept["market"], kept["dt"], kept["rank"], kept["track_id"]) == ("kr", "20240101", 1, "a")
    assert kept["track_name"] == 'Say "Hi", 안녕' and kept["streams"] is None
    reasons = {r["row_id"]: r["reason"] for r in charts.chart_rejects(df).collect()}
    assert reasons == {1: "superseded", 2: "superseded", 4: "rank", 5: "duplicate_rank", 6: "file_name"}


def _brute_nearest(points, queries, k, scaled):
    out = {}
    for qk, means, scales in queries:
        scored = []
        for pid, xs in points:
            d = 0.0
            for x, m, s in zip(xs, means, scales):
                if scaled:
                    if s:
                        d += ((x - m) / s) ** 2
                else:
                    d += (x - m) ** 2
            scored.append((round(d, 9), pid, d))
        scored.sort()
        out[qk] = [d for _, _, d in scored[:k]]
    return out


def test_grid_search_equals_brute_force(spark):
    rng = random.Random(7)
    points = [(f"t{i:04d}", (rng.randint(60, 200), rng.randint(0, 100), rng.randint(0, 100))) for i in range(600)]
    points += [("dup1", (120, 50, 50)), ("dup2", (120, 50, 50)), ("far", (1000, 0, 0))]
    queries = []
    for q in range(25):
        means = (rng.uniform(60, 200), rng.uniform(0, 100), rng.uniform(0, 100))
        scales = [rng.choice([None, 0.0, rng.uniform(1, 40)]) for _ in range(3)]
        if q == 0:
            scales = [None, None, None]
        queries.append((q, means, scales))
    pdf = spark.createDataFrame([(p, *xs) for p, xs in points], "track_id string, bpm int, danceability int, happiness int")
    qdf = spark.createDataFrame(
        [(q, *m, *s) for q, m, s in queries],
        "q int, bpm_mean double, danceability_mean double, happiness_mean double, "
        "bpm_sd double, danceability_sd double, happiness_sd double",
    )
    feats = ["bpm", "danceability", "happiness"]
    for scaled, k in ((False, 3), (True, 5)):
        got = knn.nearest_k(pdf, qdf, key=["q"], features=feats, k=k, scale_suffix="_sd" if scaled else None)
        by_q = {}
        for r in got.collect():
            by_q.setdefault(r["q"], []).append((r["rank"], r["distance"]))
        want = _brute_nearest(points, [(q, m, s if scaled else (1, 1, 1)) for q, m, s in queries], k, scaled)
        for q, dists in want.items():
            ranks = sorted(by_q[q])
            assert [r for r, _ in ranks] == list(range(1, k + 1))
            assert all(math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) for (_, a), b in zip(ranks, dists)), q


def test_nearest_tracks_among_many_alike_and_with_uneven_spreads(spark):
    rng = random.Random(11)
    points = [(f"a{i:05d}", 120, 50, 50) for i in range(3000)]
    points += [(f"b{i:05d}", rng.randint(60, 200), rng.randint(0, 100), rng.randint(0, 100)) for i in range(3000)]
    queries = [("uneven", (120.4, 48.0, 52.0), (0.1, 25.0, 25.0)), ("far", (400.0, -50.0, 20.0), (25.0, 0.1, 25.0)),
               ("flat", (90.2, 10.0, 80.0), (0.0, 0.1, 25.0)), ("even", (120.0, 50.0, 50.0), (10.0, 10.0, 10.0))]
    feats = ["bpm", "danceability", "happiness"]
    stored = spark.createDataFrame(points, "track_id string, bpm int, danceability int, happiness int")
    asked = spark.createDataFrame(
        [(q, *m, *s) for q, m, s in queries],
        "q string, " + ", ".join(f"{f}_mean double" for f in feats) + ", " + ", ".join(f"{f}_sd double" for f in feats),
    )
    got = knn.nearest_k(stored, asked, key=["q"], features=feats, k=5, scale_suffix="_sd").collect()
    for q, mean, scale in queries:
        def distance(point):
            return sum(((x - m) / s) ** 2 for x, m, s in zip(point[1:], mean, scale) if s)

        want = sorted((round(distance(p), 9), p[0]) for p in points)[:5]
        assert [r["track_id"] for r in sorted(got, key=lambda r: r["rank"]) if r["q"] == q] == [t for _, t in want], q


def test_nearest_search_gathers_no_searched_cells_on_the_driver(spark):
    points = spark.createDataFrame([(f"t{i}", i, i % 7) for i in range(50)], "track_id string, a int, b int")
    asked = spark.createDataFrame([(i, i * 0.5, 3.0) for i in range(20)], "q int, a_mean double, b_mean double")
    got = knn.nearest_k(points, asked, key=["q"], features=["a", "b"], k=3)
    assert got.count() == 60
    assert "Broadcast" not in got._jdf.queryExecution().executedPlan().toString()


def test_fallback_is_reproducible_and_distinct(spark):
    chart = spark.createDataFrame(
        [("kr", "20240101", i, f"t{i}") for i in range(1, 40)] + [("xx", "20240101", 1, "only"),
                                                                  ("kr", "20240101", 99, None)],
        "market string, dt string, rank int, track_id string",
    )
    catalog = charts.track_catalog(chart.withColumn("artist_names", F.lit("a")).withColumn("track_name", F.lit("n")))
    days = spark.createDataFrame([("kr", f"202401{d:02d}") for d in range(1, 15)] + [("xx", "20240105")],
                                 "market string, dt string")
    first = recommend.random_fallback_tracks(days, chart, catalog).collect()
    again = recommend.random_fallback_tracks(days, chart, catalog).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    groups = {}
    for r in first:
        groups.setdefault((r["market"], r["dt"]), []).append((r["rank"], r["track_id"]))
    assert len(groups) == 15
    for (market, _), picks in groups.items():
        ids = [t for _, t in sorted(picks)]
        assert len(ids) == len(set(ids)) == (1 if market == "xx" else 3)
        assert all(t is not None for t in ids)
    assert len({tuple(v) for k, v in groups.items() if k[0] == "kr"}) > 1


def test_approximate_queries_stay_within_bounds(spark):
    rng = random.Random(3)
    rows = []
    for i in range(6000):
        rows.append(("kr", f"202401{1 + i % 28:02d}", f"t{rng.randint(0, 2500)}", f"art{rng.randint(0, 300)}",
                     "n", rng.randint(1, 10_000), rng.randint(60, 200), rng.randint(0, 100), rng.randint(0, 100),
                     i % 4, i % 6))
    profile = spark.createDataFrame(rows, "market string, dt string, track_id string, artist_names string, "
                                          "track_name string, streams bigint, bpm int, danceability int, "
                                          "happiness int, weather_code int, temp_code int")
    exact = {(r[0], r[1], r[2]): r[3] for r in profile.groupBy("market", "weather_code", "temp_code")
             .agg(F.countDistinct("track_id")).collect()}
    for r in approx.approx_distinct_tracks_per_context(profile).collect():
        e = exact[(r["market"], r["weather_code"], r["temp_code"])]
        assert abs(r["approx_tracks"] - e) <= 0.05 * e
    values = {}
    for r in rows:
        for i, f in enumerate(["bpm", "danceability", "happiness"]):
            values.setdefault((r[0], r[9], r[10], f), []).append(r[6 + i])
    for r in approx.approx_feature_quantiles_per_context(profile).collect():
        vals = sorted(values[(r["market"], r["weather_code"], r["temp_code"], r["feature"])])
        n = len(vals)
        assert r["n"] == n and r["p10"] <= r["p50"] <= r["p90"]
        for q, got in ((0.1, r["p10"]), (0.5, r["p50"]), (0.9, r["p90"])):
            pos = math.ceil(q * n)
            lo, hi = max(1, pos - max(1, int(0.01 * n))), min(n, pos + max(1, int(0.01 * n)))
            assert got in vals[lo - 1:hi]
    chart = profile.select("market", "artist_names", "streams")
    totals = {}
    for r in rows:
        totals[r[3]] = totals.get(r[3], 0) + r[5]
    t = sum(totals.values())
    top = approx.top_artists_by_streams(chart).collect()
    assert len(top) == 20
    twentieth = sorted(totals.values(), reverse=True)[19]
    returned = {r["artist_names"]: r["est_streams"] for r in top}
    for a, v in returned.items():
        assert abs(v - totals[a]) <= 0.01 * t
    for a, v in totals.items():
        if v > twentieth + 0.02 * t:
            assert a in returned


def test_measures_equal_those_of_full_observations(spark):
    lines = [_line(), _line(ta="-"), _line(tm="202401010800", ta="x", ca="-9"), _line(stn="90", rn="0.4", rn_day="1e400"), "# no"]
    df = _lines(spark, lines)
    got = observations.measures(df)
    full = observations.observations(df).select(*got.columns)
    assert sorted(map(str, got.collect())) == sorted(map(str, full.collect()))
    assert got.count() == 3
