"""Season outlook against an exact enumeration and a held-out season."""

import itertools

import numpy as np
import pytest

from pyspark.sql import functions as F

from fixtures_data import fixture_frame
from touchline.operators import model, outlook, sides
from touchline.sources.tables import read_table

AS_OF = "2018-01-01"


def _fx(mid, date, league, t1, t2, p1, p2, s1, s2, league_id=1):
    return {"match_id": mid, "date": date, "league": league, "league_id": league_id,
            "team1": t1, "team2": t2, "prob1": p1, "prob2": p2, "score1": s1, "score2": s2,
            "spi1": 50.0, "spi2": 50.0, "proj_score1": 1.0, "proj_score2": 1.0}


# Invented fixtures: a four-club league with three fixtures left on AS_OF
# (one without a forecast), a finished league, and a knockout cup.
OUTLOOK_ROWS = [
    _fx(1, "2017-08-10", "Alpha", "Ash", "Birch", 0.5, 0.3, 1, 0),
    _fx(2, "2017-08-10", "Alpha", "Cedar", "Dale", 0.5, 0.3, 0, 0),
    _fx(3, "2017-09-10", "Alpha", "Ash", "Cedar", 0.5, 0.3, 2, 1),
    _fx(4, "2017-09-10", "Alpha", "Birch", "Dale", 0.5, 0.3, 1, 1),
    _fx(5, "2017-10-10", "Alpha", "Dale", "Ash", 0.4, 0.4, None, None),
    _fx(6, "2018-02-10", "Alpha", "Ash", "Dale", 0.5, 0.3, None, None),
    _fx(7, "2018-02-10", "Alpha", "Birch", "Cedar", 0.4, 0.4, None, None),
    _fx(8, "2018-03-10", "Alpha", "Dale", "Birch", None, 0.1, None, None),
    _fx(9, "2017-08-10", "Beta", "Elm", "Fir", 0.5, 0.3, 1, 0, league_id=2),
    _fx(10, "2017-09-10", "Beta", "Fir", "Elm", 0.5, 0.3, 1, 0, league_id=2),
    _fx(11, "2017-08-20", "Cup", "Ash", "Elm", 0.5, 0.3, 1, 0, league_id=3),
    _fx(12, "2018-02-20", "Cup", "Birch", "Fir", 0.5, 0.3, None, None, league_id=3),
]
# Remaining fixtures: (home, away, home win, draw, away win).
REMAINING = [("Ash", "Dale", 0.5, 0.2, 0.3), ("Birch", "Cedar", 0.4, 0.2, 0.4),
             ("Dale", "Birch", 1 / 3, 1 / 3, 1 / 3)]
TAKEN = {"Ash": 6, "Birch": 1, "Cedar": 1, "Dale": 2}


def _exact_chances():
    """Chance of first and last place by enumerating every outcome."""
    first = dict.fromkeys(TAKEN, 0.0)
    last = dict.fromkeys(TAKEN, 0.0)
    expected = dict(TAKEN)
    for outcomes in itertools.product(range(3), repeat=len(REMAINING)):
        points, chance = dict(TAKEN), 1.0
        for (home, away, pw, pd, pa), o in zip(REMAINING, outcomes):
            chance *= (pw, pd, pa)[o]
            points[home] += (3, 1, 0)[o]
            points[away] += (0, 1, 3)[o]
        order = sorted(points, key=lambda t: (-points[t], t))
        first[order[0]] += chance
        last[order[-1]] += chance
    for home, away, pw, pd, pa in REMAINING:
        expected[home] += 3 * pw + pd
        expected[away] += 3 * pa + pd
    return first, last, expected


def test_outlook_matches_exact_enumeration(spark):
    tidy = sides.tidy_team_matches(fixture_frame(spark, OUTLOOK_ROWS))
    got = {r.team: r for r in outlook.season_outlook(tidy, AS_OF, simulations=20000, places=1).collect()}
    first, last, expected = _exact_chances()
    assert set(got) == set(TAKEN)
    for team, r in got.items():
        assert (r.league, r.season) == ("Alpha", "2017-18")
        assert r.points == TAKEN[team]
        assert r.expected_points == pytest.approx(expected[team], abs=1e-9)
        assert r.up_chance == pytest.approx(first[team], abs=0.015)
        assert r.title_chance == r.up_chance
        assert r.down_chance == pytest.approx(last[team], abs=0.015)
    assert got["Ash"].games_left == 1 and got["Birch"].games_left == 2
    # The unscored fixture dated before AS_OF is neither taken nor left.
    assert got["Dale"].games_played == 2 and got["Dale"].games_left == 2
    assert {team: r.move for team, r in got.items()} == {"Ash": "up", "Birch": "stay", "Cedar": "down", "Dale": "stay"}


def test_outlook_is_reproducible(spark):
    tidy = sides.tidy_team_matches(fixture_frame(spark, OUTLOOK_ROWS))
    a = outlook.season_outlook(tidy, AS_OF, simulations=500, places=1).orderBy("team").collect()
    b = outlook.season_outlook(tidy.repartition(3), AS_OF, simulations=500, places=1) \
        .orderBy("team").collect()
    assert a == b


def test_backtest_forecasts_use_nothing_from_later_days(spark, small_dir):
    fixtures = read_table(spark, small_dir, "fixtures")
    later = F.col("date") > F.lit("2021-03-13").cast("date")
    changed = fixtures.withColumns({c: F.when(later, F.lit(0.9)).otherwise(F.col(c)) for c in ("prob1", "prob2", "spi1", "spi2")})
    found = [{r.match_id: (r.prob1, r.prob2) for r in model.forecasts_from_ratings(f, "2021-03-13").where(later).collect()}
             for f in (fixtures, changed)]
    assert found[0] == found[1] and len(found[0]) > 0
    known = [p for p in found[0].values() if p[0] is not None]
    assert known and all(0 < home < 1 and 0 < away < 1 - home for home, away in known)


def test_missing_and_unscaled_forecasts(spark):
    # Invented chances: one of three missing, all zero, and a sum of 0.5.
    rows = [_fx(1, "2017-08-10", "Alpha", "Ash", "Birch", 0.5, 0.3, 1, 0) | {"probtie": None},
            _fx(2, "2017-08-10", "Alpha", "Ash", "Birch", 0.0, 0.0, 1, 0) | {"probtie": 0.0},
            _fx(3, "2017-08-10", "Alpha", "Ash", "Birch", 0.25, 0.15, 1, 0) | {"probtie": 0.1}]
    found = outlook.scaled_forecasts(fixture_frame(spark, rows)).orderBy("match_id").collect()
    assert [(r.prob1, r.prob2) for r in found[:2]] == [(None, None)] * 2
    assert (found[2].prob1, found[2].prob2) == pytest.approx((0.5, 0.3))


def test_chances_are_the_same_for_groups_of_any_size(spark, monkeypatch):
    tidy = sides.tidy_team_matches(fixture_frame(spark, OUTLOOK_ROWS))
    whole = sorted(map(tuple, outlook.season_outlook(tidy, AS_OF, simulations=90).collect()))
    monkeypatch.setattr(outlook, "GROUP_DRAWS", 200)
    monkeypatch.setattr(outlook, "DRAWS_AT_ONCE", 70)
    assert sorted(map(tuple, outlook.season_outlook(tidy, AS_OF, simulations=90).collect())) == whole != []
