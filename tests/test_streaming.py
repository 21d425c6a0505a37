"""Streaming jobs equal their batch counterparts and survive a restart."""

import os

from frames import assert_same_rows
from touchline.operators import sides, standings, status
from touchline.plans import stream_jobs
from touchline.sources import match_lines
from touchline.sources.tables import read_table
from touchline.streaming import live_standings, match_ingest


def _split_copy(df, folder, parts):
    df.repartition(parts).write.mode("overwrite").parquet(folder)
    return sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))


def test_live_standings_restart(spark, small_dir, scratch):
    fx = read_table(spark, small_dir, "fixtures")
    src = os.path.join(scratch, "src")
    staged = os.path.join(scratch, "staged")
    files = _split_copy(fx, staged, 4)
    os.makedirs(src)
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    for f in files[:2]:
        os.link(os.path.join(staged, f), os.path.join(src, f))
    live_standings.run_live_standings(spark, src, table, ckpt, max_files_per_trigger=1)
    for f in files[2:]:
        os.link(os.path.join(staged, f), os.path.join(src, f))
    live_standings.run_live_standings(spark, src, table, ckpt, max_files_per_trigger=1, whole_every=2)
    assert os.path.isdir(os.path.join(table, "kind=whole", "version=2"))
    got = live_standings.read_live_standings(spark, table).collect()
    played = status.played_matches(sides.tidy_team_matches(fx))
    expected = standings.team_season_totals(played).collect()
    assert_same_rows(got, expected)


def test_match_ingest_restart(spark, small_dir, scratch):
    lines = read_table(spark, small_dir, "match_csv_lines")
    staged = os.path.join(scratch, "lines")
    files = _split_copy(lines, staged, 3)
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    root, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    os.link(os.path.join(staged, files[0]), os.path.join(src, files[0]))
    match_ingest.run_match_ingest(spark, src, root, "2022-03-13", ckpt)
    for f in files[1:]:
        os.link(os.path.join(staged, f), os.path.join(src, f))
    match_ingest.run_match_ingest(spark, src, root, "2022-03-13", ckpt, max_files_per_trigger=1)
    rows = match_ingest.read_ingested_rows(spark, root, "2022-03-13")
    assert rows.select("match_id").distinct().count() == rows.count()
    batch_rows, batch_bad = match_lines.ingest_match_lines(lines, "2022-03-13")
    assert_same_rows(rows.drop("match_id").collect(), batch_rows.drop("match_id").collect())
    assert_same_rows(match_ingest.read_quarantine(spark, root, "2022-03-13").collect(), batch_bad.collect())


def test_two_streams_into_one_folder_keep_all_rows(spark, small_dir, scratch):
    lines = read_table(spark, small_dir, "match_csv_lines")
    staged, root = os.path.join(scratch, "lines"), os.path.join(scratch, "out")
    files = _split_copy(lines, staged, 2)
    for i, name in enumerate(files):
        src = os.path.join(scratch, f"src{i}")
        os.makedirs(src)
        os.link(os.path.join(staged, name), os.path.join(src, name))
        match_ingest.run_match_ingest(spark, src, root, "2022-03-13", os.path.join(scratch, f"ckpt{i}"))
    rows = match_ingest.read_ingested_rows(spark, root, "2022-03-13")
    batch_rows, batch_bad = match_lines.ingest_match_lines(lines, "2022-03-13")
    assert rows.select("match_id").distinct().count() == rows.count() == batch_rows.count()
    assert_same_rows(match_ingest.read_quarantine(spark, root, "2022-03-13").collect(), batch_bad.collect())


def test_live_standings_of_a_table_in_several_files(spark, small_dir, scratch):
    fixtures = read_table(spark, small_dir, "fixtures")
    fixtures.repartition(3).write.parquet(os.path.join(scratch, "fixtures.parquet"))
    expected = standings.team_season_totals(status.played_matches(sides.tidy_team_matches(fixtures))).collect()
    for folder in (scratch, small_dir):  # the second has the table as one file
        assert_same_rows(stream_jobs.streaming_live_standings(spark, folder).collect(), expected)


def test_match_ingest_of_a_table_in_several_files(spark, small_dir, scratch):
    lines = read_table(spark, small_dir, "match_csv_lines")
    lines.repartition(3).write.parquet(os.path.join(scratch, "match_csv_lines.parquet"))
    expected = match_lines.ingest_match_lines(lines, "2022-03-13")[0].drop("match_id").collect()
    for folder in (scratch, small_dir):
        assert_same_rows(stream_jobs.streaming_match_ingest(spark, folder).collect(), expected)
