"""Results that follow corrections and late files."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from moodcast import queries as Q
from moodcast.operators.recommend import RECOMMENDATION_SCHEMA, changed_days
from moodcast.plans.recovery import update_recovered_days
from moodcast.sources.tables import read_table


def test_only_days_with_other_tracks_are_republished(spark):
    def recs(*rows):
        return spark.createDataFrame([("kr", dt, code, 1, rank, track, None, None, how, 1.0 * code) for dt, code, rank, track, how in rows], RECOMMENDATION_SCHEMA)

    old = recs(("20240101", 1, 1, "a", "nearest"), ("20240101", 1, 2, "b", "nearest"), ("20240102", 1, 1, "a", "nearest"), ("20240103", 1, 1, "a", "random"))
    new = recs(
        ("20240101", 2, 1, "b", "nearest"), ("20240101", 2, 2, "a", "nearest"),  # another order
        ("20240102", 3, 1, "a", "nearest"),  # other codes and distance only
        ("20240103", 1, 1, "a", "nearest"), ("20240104", 1, 1, "a", "nearest"),
    )
    changes = {(r.dt, r.rank, r.change) for r in changed_days(old, new).collect()}
    assert changes == {("20240101", 1, "changed"), ("20240101", 2, "changed"), ("20240103", 1, "changed"), ("20240104", 1, "added")}
    assert changed_days(new, new).count() == 0


def test_corrections_change_some_recommendations(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    changed = Q.republish_after_corrections(spark, root)
    before = Q.recommend_tracks(spark, root).select("market", "dt").distinct()
    assert 0 < changed.select("market", "dt").distinct().count() < before.count()
    assert changed.where("change = 'added'").join(before, ["market", "dt"]).count() == 0


def test_a_recovered_day_goes_once_its_file_lands(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    rows, markets = read_table(spark, root, "chart_rows"), read_table(spark, root, "markets")
    path = os.path.join(scratch, "recovered")
    late = F.col("file_name").endswith("/2024-02-10.csv")
    first = {r["dt"] for r in update_recovered_days(rows.where(~late), markets, path).select("dt").distinct().collect()}
    then = {r["dt"] for r in update_recovered_days(rows, markets, path).select("dt").distinct().collect()}
    assert first - then == {"20240210"} and then
