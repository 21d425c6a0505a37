"""Six published fixtures and a published league table's tie order."""

import pytest

from fixtures_data import REAL_CSV
from touchline.operators import explore, sides, standings
from touchline.sources import match_lines


@pytest.fixture(scope="module")
def real(spark):
    lines = [("real.csv", i + 1, text) for i, text in enumerate(REAL_CSV.strip("\n").split("\n"))]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    parsed = match_lines.parse_match_lines(df)
    return match_lines.typed_match_rows(parsed)


def test_ids_follow_file_order(real):
    assert [r.match_id for r in real.orderBy("match_id").collect()] == [1, 2, 3, 4, 5, 6]


def test_home_rows(real):
    tidy = sides.tidy_team_matches(real)
    assert tidy.count() == 12
    assert {r.season for r in tidy.collect()} == {"2016-17"}
    got = {r.match_id: r for r in tidy.filter("home = 1").collect()}
    expected = {1: (-1, "lose", 0, 0.1157, -34.52), 2: (0, "tie", 1, 0.2617, 12.37),
                3: (1, "win", 3, 0.2920, -13.24), 4: (-1, "lose", 0, 0.2855, -0.76),
                5: (0, "tie", 1, 0.2928, -4.03), 6: (0, "tie", 1, 0.2367, 10.16)}
    for mid, (diff, result, points, tie, dspi) in expected.items():
        r = got[mid]
        assert (r.diff_score, r.match_result, r.match_points) == (diff, result, points)
        assert r.prob_tie == pytest.approx(tie, abs=1e-9)
        assert r.diff_spi == pytest.approx(dspi, abs=1e-9)


def test_league_counts(real):
    counts = {r.league: r.num_matches for r in explore.league_match_counts(real).collect()}
    assert counts == {"Barclays Premier League": 4, "French Ligue 1": 2}


def test_published_ties_follow_name(spark):
    # Points and goal differences of five teams of a published final table.
    totals = spark.createDataFrame(
        [("L", "2017-18", t, 38, p, gd) for t, p, gd in [
            ("Newcastle", 44, -8), ("Crystal Palace", 44, -10), ("AFC Bournemouth", 44, -16),
            ("Swansea City", 33, -28), ("Stoke City", 33, -33)]],
        "league string, season string, team string, game_played long, points long, goal_diff long")
    rows = []
    for r in totals.collect():
        rows += [(r.league, r.season, r.team, 1, int(r.points), int(r.goal_diff))] * 1
    df = spark.createDataFrame(rows, "league string, season string, team string, home int, "
                                     "match_points int, diff_score int")
    table = standings.season_standings(df)
    pos = {r.team: r.league_position for r in table.collect()}
    assert pos == {"AFC Bournemouth": 1, "Crystal Palace": 2, "Newcastle": 3,
                   "Stoke City": 4, "Swansea City": 5}
