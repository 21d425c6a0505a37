"""Team strengths, pre-match facts, download changes and the season report, against plain versions."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fixtures_data import EDGE_AS_OF, EDGE_ROWS, fixture_frame
from touchline.functions.seasons import season_label
from touchline.operators import changes, previews, sides, strengths
from touchline.plans import explore_jobs, report_jobs, tables, team_rows
from touchline.sources import snapshots
from touchline.sources.tables import read_table


@pytest.mark.parametrize("folder,league,task_pairs", [("odd", "%", 10 ** 6), ("odd", "Barclays%", 5)])
def test_expected_goals_equal_actual_ones(spark, data_root, folder, league, task_pairs):
    fixtures = (read_table(spark, f"{data_root}/{folder}", "fixtures").withColumn("season", season_label("date"))
                .where(F.col("league").like(league) & ((F.col("season") == "2018-19") | (F.lit(league) == "%"))))
    found = {(r.league, r.season, r.team): r for r in strengths.attack_defence(fixtures, task_pairs).collect()}
    expected, actual, attacks = defaultdict(float), defaultdict(float), defaultdict(list)
    for f in fixtures.collect():
        if f.score1 is None or f.score2 is None:
            continue
        a, b = found[f.league, f.season, f.team1], found[f.league, f.season, f.team2]
        home, away = a.home_factor * a.attack * b.defence, b.attack * a.defence
        for key, goals, score in (((a, "for"), home, f.score1), ((b, "against"), home, f.score1), ((b, "for"), away, f.score2),
                                  ((a, "against"), away, f.score2), ((f.league, f.season), home, f.score1)):
            expected[key] += goals
            actual[key] += score
    for key, goals in actual.items():
        assert abs(expected[key] - goals) <= max(0.25, 0.01 * goals)
    for r in found.values():
        assert r.goals_for == actual[r, "for"] and r.goals_against == actual[r, "against"]
        attacks[r.league, r.season].append(r.attack)
    assert all(sum(a) / len(a) == pytest.approx(1) or not any(a) for a in attacks.values())


def _before(rows, match):
    """Facts of one fixture from all earlier rows, club by club."""
    def known(team):
        own = [r for r in rows if r.team == team and r.score is not None and r.date < match.date]
        own.sort(key=lambda r: (r.date, r.match_id))
        table = defaultdict(lambda: [0, 0, 0])
        for r in rows:
            if (r.league, r.season) == (match.league, match.season) and r.score is not None and r.date < match.date:
                table[r.team] = [x + y for x, y in zip(table[r.team], (1, r.match_points, r.diff_score or 0))]
        order = sorted(table, key=lambda t: (-table[t][1], -table[t][2], t is None, t or ""))
        games, points = table[team][:2] if team in order else (0, 0)
        # Where the last match is repeated, the best form after one of its rows counts.
        ends = [i + 1 for i, r in enumerate(own) if r.match_id == own[-1].match_id]
        form = max((sum(r.match_points for r in own[max(0, end - 5):end]) for end in ends), default=None)
        return (games, points, order.index(team) + 1 if team in order else None, form, (match.date - own[-1].date).days if own else None)

    met = [r for r in rows if (r.team, r.opp_team) == (match.team1, match.team2) and r.date < match.date
           and r.score is not None and r.opp_score is not None]
    return (match.match_id, match.date, match.league, match.team1, match.team2, *known(match.team1), *known(match.team2),
            len(met), sum(r.score > r.opp_score for r in met))


def test_pre_match_facts_match_looking_back_from_each_fixture(spark, small_dir):
    some = read_table(spark, small_dir, "fixtures").where("league_id % 5 = 0 or league = 'Barclays Premier League'")
    edge = fixture_frame(spark, EDGE_ROWS)
    unnamed = edge.withColumn("team2", F.when(F.col("team2") != "Birch", F.col("team2")))
    for fixtures in (some, edge, unnamed.unionByName(unnamed)):  # the last has a club without a name, and every fixture twice
        fixtures = fixtures.cache()
        rows = sides.tidy_team_matches(fixtures).collect()
        matches = sides.with_season(fixtures).collect()
        found = previews.pre_match_table(fixtures, sides.tidy_team_matches(fixtures)).collect()
        assert sorted(map(tuple, found), key=str) == sorted((_before(rows, m) for m in matches), key=str)


def test_a_past_table_is_the_same_in_parts(spark, small_dir, monkeypatch):
    tidy = sides.tidy_team_matches(read_table(spark, small_dir, "fixtures").where("league = 'Barclays Premier League'"))
    rows = tidy.where("season = '2018-19'").selectExpr(
        "match_id", "home", "team", "unix_date(date) day", "int(score is not null) games", "match_points points",
        "coalesce(diff_score, 0) goal_diff").toPandas()
    whole = previews._places(rows)
    monkeypatch.setattr(previews, "TOTALS_AT_ONCE", 50)
    assert whole["position"].max() > 3 and previews._places(rows).equals(whole)


def test_download_changes(spark):
    # Invented fixtures: one gets a result, one moves, one goes, one is new, one is repeated, two have no date.
    old = fixture_frame(spark, EDGE_ROWS)
    later = F.when(F.col("match_id") == 2, F.lit("2017-09-03").cast("date")).otherwise(F.col("date"))
    new = (old.where("match_id != 4").withColumns({
        "date": later, "score1": F.when(F.col("match_id") == 5, 2).otherwise(F.col("score1"))}))
    new = new.unionByName(new.where("match_id = 1").withColumn("match_id", F.lit(50).cast("long")))
    new = new.unionByName(new.where("match_id = 1").withColumns({"match_id": F.lit(60).cast("long"), "league_id": F.lit(None).cast("int")}))
    found = {(r.change, r.team1, tuple(r.changed_columns), r.old_date, r.new_date) for r in changes.download_changes(old, new).collect()}
    assert found == {("changed", "Birch", ("date",), dt.date(2017, 9, 1), dt.date(2017, 9, 3)),
                     ("gone", "Cedar", (), dt.date(2018, 8, 1), None),
                     ("changed", "Dale", ("score1",), dt.date(2018, 9, 22), dt.date(2018, 9, 22)),
                     ("new", "Ash", (), None, dt.date(2017, 8, 1))}
    assert changes.download_changes(old, old).count() == 0


def test_report_gathers_the_analyses_of_one_snapshot(spark, odd_dir, scratch):
    day = "2022-03-13"
    snapshots.write_snapshot(fixture_frame(spark, EDGE_ROWS), f"{scratch}/fixtures", EDGE_AS_OF)  # another day's
    report = {(r.league, r.season): r for r in report_jobs.league_season_report(spark, odd_dir, day, scratch).collect()}
    status = team_rows.season_completion_status(spark, odd_dir, day).collect()
    assert {k: (r.played, r.complete) for k, r in report.items()} == {
        (r.league, r.season): (r.played, r.complete_global) for r in status}
    margins = {(r.league, r.season): (r.team, r.pts_ahead) for r in tables.title_margins(spark, odd_dir, day).collect()}
    assert {k: (r.champion, r.pts_ahead) for k, r in report.items() if r.champion} == margins != {}
    best = {}
    for r in tables.team_performance(spark, odd_dir, day).where("win_pct_diff is not null").collect():
        best.setdefault((r.league, r.season), []).append((-r.win_pct_diff, r.team))
    assert {k: r.overperformer for k, r in report.items() if r.overperformer} == {k: min(v)[1] for k, v in best.items()}


def test_any_analysis_can_read_a_stored_day(spark, odd_dir, scratch):
    snapshots.write_snapshot(read_table(spark, odd_dir, "fixtures"), f"{scratch}/fixtures", "2022-03-13")
    day = snapshots.StoredDay(scratch, "2022-03-13")
    for job in (explore_jobs.month_totals, tables.season_standings, tables.title_margins):
        assert sorted(map(str, job(spark, day).collect())) == sorted(map(str, job(spark, odd_dir).collect())) != []
    assert explore_jobs.month_totals(spark, snapshots.StoredDay(scratch, "2022-03-14")).count() == 0
