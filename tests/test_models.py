"""Elo against a plain sequential loop; the result model's validity and quality."""

import datetime as dt

import duckdb
import pytest

from fixtures_data import fixture_frame
from touchline.operators import competitions, sides
from touchline.sources.tables import table_path


def _stored_results(data_dir):
    return duckdb.sql(
        f"SELECT team1, team2, score1, score2, date FROM read_parquet('{table_path(data_dir, 'fixtures')}') "
        "WHERE score1 IS NOT NULL AND score2 IS NOT NULL ORDER BY date, match_id").fetchall()


def _elo_loop(rows):
    rating, games, last = {}, {}, {}
    for a, b, s1, s2, d in rows:
        ra, rb = rating.get(a, 1500.0), rating.get(b, 1500.0)
        expect = 1 / (1 + 10 ** ((rb - ra - 60) / 400))
        outcome = 1.0 if s1 > s2 else 0.5 if s1 == s2 else 0.0
        rating[a], rating[b] = ra + 20 * (outcome - expect), rb - 20 * (outcome - expect)
        for t in (a, b):
            games[t] = games.get(t, 0) + 1
            last[t] = d
    return rating, games, last


def test_tournaments_with_groups_are_cups_and_half_seasons_are_leagues(spark):
    # Invented competitions: eight groups of four with a knockout of sixteen, a plain knockout, and the
    # first half of a league season.
    def knockout(clubs):
        rounds = []
        while len(clubs) > 1:
            rounds += list(zip(clubs[::2], clubs[1::2]))
            clubs = clubs[::2]
        return rounds

    groups = [(4 * g + a, 4 * g + b) for g in range(8) for a in range(4) for b in range(4) if a != b]
    pairs = {"Groups": groups + knockout(list(range(0, 32, 2))), "Knockout": knockout(list(range(32))),
             "Half": [(a, b) for a in range(20) for b in range(a)]}
    rows = [{"date": "2016-10-01", "league": name, "league_id": 1, "team1": f"Club {a}", "team2": f"Club {b}",
             "score1": 1, "score2": 0} for name, met in pairs.items() for a, b in met]
    frame = fixture_frame(spark, [{"match_id": i, **row} for i, row in enumerate(rows)])
    found = competitions.league_or_cup(sides.with_season(frame), "2017-01-01").collect()
    assert {r.league: r.kind for r in found} == {"Groups": "cup", "Knockout": "cup", "Half": "league"}
