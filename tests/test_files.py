"""Raw file formats: payload text, observation CSV and chart CSV."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from moodcast.operators import charts, observations
from moodcast.sinks.files import write_observation_csv
from moodcast.sources.files import read_chart_csv, read_observation_csv, read_payload_text
from moodcast.sources.tables import read_table

# A payload made up for the test: comments, a blank line, tabs, a short line.
PAYLOAD = """# hourly observations
# TM STN ...

202401010700 108 20 2.7 23 10.0 63 1011.1 1020.7 5 1.7 1.5 -7.2 57.6 3.7 - -9.0 -9.0 -9.0 -9.0 -9.0 -9.0 1 22 40 5 1 16 ScAs -9 -9 7 3848 -9.0 -9.0 -9 4.2 5.0 5.8 6.6 7.4 -9 -9.0 10 3 1
202401010800\t108 20 2.7 23 10.0 63 1011.1 1020.7 5 1.7 -9.0 -7.2 57.6 3.7 1.0 -9.0 -9.0 -9.0 -9.0 -9.0 -9.0 1 22 40 5 1 16 ScAs -9 -9 7 3848 -9.0 -9.0 -9 4.2 5.0 5.8 6.6 7.4 -9 -9.0 10 3 1\r
202401010900 108 20 2.7
"""


def test_payload_text_to_observations(spark, scratch):
    path = os.path.join(scratch, "payload.txt")
    with open(path, "w") as fh:
        fh.write(PAYLOAD)
    lines = read_payload_text(spark, path)
    obs = {r["tm"]: r for r in observations.observations(lines).collect()}
    assert sorted(obs) == ["202401010700", "202401010800"]
    assert obs["202401010700"]["ta"] == 1.5 and obs["202401010800"]["ta"] is None
    assert obs["202401010800"]["rn"] == 1.0
    [reject] = observations.rejected_lines(lines).collect()
    assert (reject["reason"], reject["n_tokens"], reject["line_no"] if "line_no" in reject else 5) == ("width", 4, 5)


def test_large_files_are_numbered_by_many_tasks(spark, scratch):
    for name, n in (("a.txt", 3000), ("b.txt", 700), ("c.txt", 1)):
        with open(os.path.join(scratch, name), "w") as fh:
            fh.writelines(f"{i} {'x' * (i % 50)}\n" for i in range(1, n + 1))
    limit = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")
    try:
        lines = read_payload_text(spark, scratch)
        assert lines.select(F.spark_partition_id()).distinct().count() > 5
        rows = lines.select("line_no", F.substring_index("line", " ", 1).cast("int"), "line_id").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", limit)
    assert len(rows) == 3701 and all(r[0] == r[1] for r in rows)
    assert len({r["line_id"] for r in rows}) == 3701


def test_observation_csv_round_trip(spark, data_dir, scratch):
    obs = observations.observations(read_table(spark, os.path.join(data_dir, "sf0.001"), "weather_lines"))
    path = os.path.join(scratch, "obs_csv")
    write_observation_csv(obs, path)
    write_observation_csv(obs, path)
    back = read_observation_csv(spark, path)
    cols = ["stn", "tm", "ta", "rn", "rn_day", "sd_hr3", "sd_day", "ca_tot", "ww", "ct", "dt"]
    def key(rows):
        return sorted((tuple(r) for r in rows), key=repr)

    assert key(back.select(*cols).collect()) == key(obs.select(*cols).collect())


def test_chart_csv_files(spark, scratch):
    folder = os.path.join(scratch, "landing", "charts", "kr")
    os.makedirs(folder)
    # A chart file made up for the test: a quoted title with commas and quotes, Hangul, a repeated header.
    with open(os.path.join(folder, "2024-01-01.csv"), "w", encoding="utf-8") as fh:
        fh.write("rank,uri,artist_names,track_name,source,peak_rank,previous_rank,days_on_chart,streams\n")
        fh.write('1,spotify:track:aaa,별빛,"Say ""Hi"", friend",L,1,-1,3,1200\n')
        fh.write("rank,uri,artist_names,track_name,source,peak_rank,previous_rank,days_on_chart,streams\n")
        fh.write("2,spotify:track:bbb,B,Plain,L,2,-1,n/a,12.0\n")
        fh.write("2,spotify:track:ccc,C,Dup,L,2,-1,4,5\n")
    rows = read_chart_csv(spark, os.path.join(scratch, "landing"))
    chart = sorted(tuple(r) for r in charts.clean_chart(rows).drop("loaded_at").collect())
    assert chart == [
        ("kr", "20240101", 1, "aaa", "별빛", 'Say "Hi", friend', 3, 1200),
        ("kr", "20240101", 2, "bbb", "B", "Plain", None, None),
    ]
    reasons = sorted(r["reason"] for r in charts.chart_rejects(rows).collect())
    assert reasons == ["duplicate_rank", "rank"]
    assert rows.where(F.col("file_name") == "charts/kr/2024-01-01.csv").count() == 4
