"""Plan shape: no shuffle where none is needed, no Python evaluation, pruned scans."""

import re

import pytest
from pyspark.sql import functions as F

from touchline.operators import quality, ratings, sides, team_stats
from touchline.plans import explore_jobs, forecast_jobs, report_jobs, tables, team_jobs, team_rows
from touchline.sources import match_lines
from touchline.sources.tables import read_table


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_team_matches_needs_no_shuffle(spark, small_dir):
    plan = _plan(sides.team_matches(read_table(spark, small_dir, "fixtures")))
    assert "Exchange" not in plan


def test_home_only_reads_few_columns(spark, small_dir):
    df = sides.team_matches(read_table(spark, small_dir, "fixtures")).filter("home = 1").select("team", "prob")
    plan = _plan(df)
    assert "ReadSchema: struct<team1:string,prob1:double>" in plan


@pytest.mark.parametrize("job", [
    tables.season_standings, tables.title_margins, tables.team_performance,
    forecast_jobs.home_win_calibration, forecast_jobs.calibration_histogram,
    team_jobs.winning_streaks, team_jobs.team_form_last5, explore_jobs.uneven_schedules,
    team_rows.season_completion_status,
])
def test_no_python_evaluation(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_open_seasons_broadcast(spark, small_dir):
    plan = _plan(team_rows.completed_season_team_matches(spark, small_dir))
    assert "BroadcastExchange" in plan


def test_standings_use_one_window_exchange_after_aggregation(spark, small_dir):
    plan = _plan(tables.title_margins(spark, small_dir))
    assert plan.count("Window") >= 2


def test_streaks_shuffle_and_scan_once(spark, small_dir):
    rows = sides.team_matches(read_table(spark, small_dir, "fixtures")).withColumn("season", F.year("date").cast("string"))
    plan = _plan(team_stats.winning_streaks(rows))
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_latest_ratings_are_hash_aggregated(spark, small_dir):
    fixtures, clubs = (read_table(spark, small_dir, name) for name in ("fixtures", "club_ratings"))
    tidy = sides.team_matches(fixtures).withColumn("season", F.year("date").cast("string"))
    for frame in (team_stats.rating_change(tidy), ratings.spi_vs_club_rating(fixtures, clubs)):
        assert "SortAggregate" not in _plan(frame) and "ObjectHashAggregate" not in _plan(frame)


def test_few_repeated_fixtures_are_removed_without_shuffling_rows(spark, small_dir):
    plan = _plan(quality.dedupe_fixtures(read_table(spark, small_dir, "fixtures")))
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_many_repeated_fixtures_are_removed_without_shuffling_rows(spark, small_dir, monkeypatch):
    # A file of repeats above Spark's own limit for broadcasts.
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "1")
    try:
        fixtures = read_table(spark, small_dir, "fixtures")
        assert "Exchange hashpartitioning" not in _plan(quality.dedupe_fixtures(fixtures))
        monkeypatch.setattr(quality, "MOST_SENT", -1)
        assert "SortMergeJoin" in _plan(quality.dedupe_fixtures(fixtures))
    finally:
        spark.conf.set(limit, before)


def test_the_line_parser_is_compiled(spark, small_dir, capsys):
    # The JVM only interprets methods of over 8,000 bytes.
    match_lines.parse_match_lines(read_table(spark, small_dir, "match_csv_lines")).explain("codegen")
    sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert sizes and max(map(int, sizes)) <= 8000


def test_pre_match_tasks_sort_once_and_group_after_the_shuffle(spark, small_dir):
    plan = _plan(report_jobs.pre_match_table(spark, small_dir))
    assert plan.count("Sort [team#") == 1
    grouping, below = plan.split("partial_max", 1)[1].split("\n", 2)[:2]
    assert "Exchange hashpartitioning(match_id" in below
