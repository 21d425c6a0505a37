"""Null, season-boundary and tie-break rules on a small invented fixture set."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fixtures_data import EDGE_AS_OF, EDGE_ROWS, fixture_frame
from touchline.operators import forecasts, sides, standings, status


@pytest.fixture(scope="module")
def edge(spark):
    tidy = sides.tidy_team_matches(fixture_frame(spark, EDGE_ROWS))
    played = status.played_matches(tidy)
    upcoming = status.upcoming_matches(tidy, EDGE_AS_OF)
    completed = status.completed_season_matches(played, upcoming)
    return {"tidy": tidy, "played": played, "upcoming": upcoming, "completed": completed}


def test_row_counts(edge):
    assert edge["tidy"].count() == 20
    assert edge["played"].count() == 15
    assert edge["upcoming"].count() == 2
    assert edge["completed"].count() == 13


def test_season_labels(edge):
    labels = {r.match_id: r.season for r in edge["tidy"].filter("home = 1").collect()}
    assert labels[1] == "2017-18" and labels[3] == "2017-18" and labels[4] == "2018-19"
    assert labels[7] is None


def test_unplayed_counts_as_loss_by_default(edge):
    rows = edge["tidy"].filter("match_id = 6").collect()
    assert {(r.match_result, r.match_points) for r in rows} == {("lose", 0)}


def test_null_unplayed_option(spark):
    tm = sides.team_matches(fixture_frame(spark, EDGE_ROWS), null_unplayed=True)
    rows = tm.filter("match_id in (6, 8)").collect()
    assert all(r.match_result is None and r.match_points is None for r in rows)


def test_standings_and_title_margin(edge):
    table = standings.season_standings(edge["completed"])
    display = Window.partitionBy("league", "season").orderBy(F.desc("points"), F.desc("goal_diff"), "team")
    with_next = table.withColumn("pts_ahead", F.col("points") - F.lead("points").over(display))
    got = {(r.league, r.season, r.team): (r.game_played, r.points, r.goal_diff, r.league_position, r.pts_ahead)
           for r in with_next.collect()}
    assert got == {
        ("Alpha", "2017-18", "Birch"): (2, 4, 4, 2, 0),
        ("Alpha", "2017-18", "Ash"): (2, 4, 1, 1, 4),
        ("Alpha", "2017-18", "Cedar"): (2, 0, -5, 3, None),
        ("Beta", "2016-17", "Elm"): (2, 6, 3, 1, 6),
        ("Beta", "2016-17", "Dale"): (2, 0, -3, 2, None),
        ("Beta", "2017-18", "Dale"): (1, 0, 0, 1, None),
        ("Beta", None, "Dale"): (1, 1, 0, 1, 0),
        ("Beta", None, "Elm"): (1, 1, 0, 2, None),
    }
    margins = {(r.league, r.season): r.pts_ahead
               for r in standings.title_margins(table, min_games=1).collect()}
    assert margins[("Alpha", "2017-18")] == 4
    assert margins[("Beta", None)] == 0


def test_goal_diff_tiebreak_changes_positions(edge):
    table = standings.season_standings(edge["completed"], tiebreak="goal_diff")
    pos = {r.team: r.league_position for r in table.filter("league = 'Alpha'").collect()}
    assert pos == {"Birch": 1, "Ash": 2, "Cedar": 3}


def test_calibration_null_rules(edge):
    cal = {(r.league, r.season): r for r in
           forecasts.home_win_calibration(edge["played"], min_matches=1).collect()}
    alpha = cal[("Alpha", "2017-18")]
    assert alpha.matches_played == 3
    assert alpha.med_win_prob == pytest.approx(0.5)
    assert alpha.mean_win_prob == pytest.approx(11 / 24)
    assert alpha.actual_win_home == pytest.approx(2 / 3)
    beta = cal[("Beta", "2016-17")]
    assert beta.med_win_prob is None and beta.mean_win_prob is None
    assert beta.actual_win_home == pytest.approx(0.5)
    labels = {r.league_season for r in forecasts.home_win_forecast(edge["played"], min_matches=1).collect()}
    assert "Beta NA" in labels


def test_upcoming_null_season_removes_null_season_rows(spark):
    rows = EDGE_ROWS + [dict(EDGE_ROWS[5], match_id=11, date="2022-08-01")]
    tidy = sides.tidy_team_matches(fixture_frame(spark, rows))
    completed = status.completed_season_matches(status.played_matches(tidy),
                                                status.upcoming_matches(tidy, EDGE_AS_OF))
    assert completed.filter("match_id = 7").count() == 0


def test_per_league_completion_keeps_other_leagues(spark, edge):
    per_league = status.completed_per_league_matches(edge["played"], edge["upcoming"])
    assert per_league.filter("match_id = 4").count() == 2


@pytest.mark.parametrize("most_sent,join,shuffled", [(100, "BroadcastHashJoin", False), (-1, "SortMergeJoin", True)])
def test_few_open_league_seasons_are_left_out_without_shuffling_matches(spark, monkeypatch, most_sent, join, shuffled):
    monkeypatch.setattr(status, "MOST_OPEN_SENT", most_sent)
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        # Match 7 has no season; one of its league is upcoming. A row without a league is in no open one.
        rows = EDGE_ROWS + [dict(EDGE_ROWS[5], match_id=11, date="2022-08-01", league=league) for league in ("Beta", None)]
        fixtures = fixture_frame(spark, rows + [dict(EDGE_ROWS[6], match_id=12, league=None)])
        tidy = sides.tidy_team_matches(fixtures)
        played, upcoming = status.played_matches(tidy), status.upcoming_matches(tidy, EDGE_AS_OF)
        left = status.completed_per_league_matches(played, upcoming)
        plan = left._jdf.queryExecution().executedPlan().toString()
        assert join in plan and ("Exchange hashpartitioning" in plan) == shuffled
        is_open = {(r.league, r.season) for r in upcoming.collect() if r.league}
        kept = sorted((r.match_id, r.home) for r in played.collect() if (r.league, r.season) not in is_open)
        assert sorted((r.match_id, r.home) for r in left.collect()) == kept
        assert {7, 12} & {match_id for match_id, _ in kept} == {12}
    finally:
        spark.conf.set(limit, before)


def test_histogram_constant_and_empty(spark):
    const = spark.createDataFrame([(0.25,), (0.25,)], "act_less_exp double")
    rows = forecasts.calibration_histogram(const).collect()
    assert [(r.bin, r.lower, r.upper, r.n) for r in rows] == [(0, 0.25, 0.25, 2)]
    empty = spark.createDataFrame([], "act_less_exp double")
    assert forecasts.calibration_histogram(empty).count() == 0


def test_histogram_edges_closed_on_right(spark):
    values = spark.createDataFrame([(float(x),) for x in range(20)], "act_less_exp double")
    rows = forecasts.calibration_histogram(values).orderBy("bin").collect()
    assert len(rows) == 20 and sum(r.n for r in rows) == 20
    assert rows[0].lower == pytest.approx(-0.5) and rows[0].upper == pytest.approx(0.5)


def test_self_match_counts_once(spark):
    rows = [dict(EDGE_ROWS[0], match_id=1, team2="Ash"), dict(EDGE_ROWS[1], match_id=2)]
    tidy = sides.tidy_team_matches(fixture_frame(spark, rows))
    from touchline.functions.aggregates import team_match_count
    got = {r.team: r.n for r in status.played_matches(tidy).groupBy("team")
           .agg(team_match_count().alias("n")).collect()}
    assert got["Ash"] == 1
