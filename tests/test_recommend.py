"""recommend_tracks and its documents, checked against parts that have reference SQL."""

from __future__ import annotations

import json
import os

from moodcast import queries as Q
from tests.oracle import duckdb_rows


def test_recommendations_follow_nearest_or_fallback(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    recs = Q.recommend_tracks(spark, root).collect()
    cols, snap = duckdb_rows(root, "snapshot_request_context")
    groups = {(r[cols.index("market")], r[cols.index("dt")]): (r[cols.index("weather_code")], r[cols.index("temp_code")])
              for r in snap}
    ncols, nearest = duckdb_rows(root, "nearest_tracks_per_context")
    best = {}
    for r in nearest:
        key = (r[ncols.index("market")], r[ncols.index("weather_code")], r[ncols.index("temp_code")])
        best.setdefault(key, []).append((r[ncols.index("rank")], round(r[ncols.index("distance")], 6)))
    by_group = {}
    for r in recs:
        by_group.setdefault((r["market"], r["dt"]), []).append(r)
    assert set(by_group) == set(groups)
    for (market, dt), rows in by_group.items():
        wc, tc = groups[(market, dt)]
        strategies = {r["strategy"] for r in rows}
        assert len(strategies) == 1
        if (market, wc, tc) in best:
            assert strategies == {"nearest"}
            assert sorted((r["rank"], round(r["distance"], 6)) for r in rows) == sorted(best[(market, wc, tc)])
        else:
            assert strategies == {"random"} and all(r["distance"] is None for r in rows)
            ids = [r["track_id"] for r in rows]
            assert len(ids) == len(set(ids)) and sorted(r["rank"] for r in rows) == list(range(1, len(ids) + 1))


def test_documents_parse_back_to_the_groups(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    recs = Q.recommend_tracks(spark, root).collect()
    docs = Q.publish_recommendations(spark, root).collect()
    want = {}
    for r in recs:
        want.setdefault((r["market"], r["dt"]), []).append((r["rank"], r["track_id"], r["artist_names"], r["track_name"]))
    assert len(docs) == len(want)
    for d in docs:
        items = json.loads(d["json"])
        assert d["n_items"] == len(items)
        assert d["path"] == f"recommendations/{d['market']}/{d['dt'][:4]}-{d['dt'][4:6]}-{d['dt'][6:]}.json"
        got = [(i + 1, o["track_id"], o["artist_names"], o["track_name"]) for i, o in enumerate(items)]
        assert got == sorted(want[(d["market"], d["dt"])])


def test_digest_follows_its_templates(spark):
    from moodcast.operators.recommend import RECOMMENDATION_SCHEMA, recommendation_digest

    rows = [
        ("kr", "20240105", 1, 1, 2, "t2", None, None, "random", None),
        ("kr", "20240105", 1, 1, 1, "t1", "별빛", "Say {hi} %d", "random", None),
    ]
    recs = spark.createDataFrame(rows, RECOMMENDATION_SCHEMA)
    [digest] = recommendation_digest(recs).collect()
    assert (digest.market, digest.dt, digest.n_items) == ("kr", "20240105", 2)
    assert digest.message == (
        "# Music for today's weather\n\n## kr - 2024-01-05\n\n"
        "1. **Say {hi} %d** - 별빛\n   https://open.spotify.com/track/t1\n"
        "2. **(unknown title)** - (unknown artist)\n   https://open.spotify.com/track/t2"
    )
    [short] = recommendation_digest(recs, "{{{day}}} {tracks}!", "{rank}={track_id}").collect()
    assert short.message == "{2024-01-05} 1=t1\n2=t2!"


def test_forecast_expects_the_most_frequent_follower(spark):
    from moodcast.operators import weather_context as wx
    from moodcast.operators.models import context_forecast

    # Rain (1, 2) is followed twice by a clear day (0, 2) and once by rain.
    codes = [1, 0, 1, 0, 1, 1]
    rows = [(108, f"202401{i:02}", code, 2) for i, code in enumerate(codes, 1)]
    days = spark.createDataFrame(rows, "stn int, dt string, weather_code int, temp_code int")
    [forecast] = context_forecast(days, wx.context_transitions(days)).collect()
    assert (forecast.stn, forecast.forecast_dt, forecast.weather_code, forecast.temp_code) == (108, "20240107", 0, 2)
