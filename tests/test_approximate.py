"""Approximate results stay within their error limits of the exact ones."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from touchline.plans import base, explore_jobs, forecast_jobs


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_distinct_teams_are_within_five_percent(spark, data_root, folder):
    data_dir, teams = f"{data_root}/{folder}", defaultdict(set)
    for r in base.fixtures(spark, data_dir).select("league", "league_id", "team1", "team2").collect():
        teams[r.league, r.league_id] |= {r.team1, r.team2}
    found = explore_jobs.approx_distinct_teams_per_league(spark, data_dir).collect()
    assert len(found) == len(teams)
    for r in found:
        exact = len(teams[r.league, r.league_id])
        assert abs(r.approx_teams - exact) <= (0.05 * exact if exact >= 10 else 0), r


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_forecast_quantiles_are_within_one_percent_of_ranks(spark, data_root, folder):
    data_dir, chances = f"{data_root}/{folder}", defaultdict(list)
    for r in base.played(spark, data_dir).where("home = 1 and prob is not null").select("league", "season", "prob").collect():
        chances[r.league, r.season].append(r.prob)
    found = forecast_jobs.approx_home_forecast_quantiles(spark, data_dir).collect()
    assert len(found) == len(chances)
    for r in found:
        values = sorted(chances[r.league, r.season])
        assert r.n == len(values)
        for share, value in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            rank, first, last = math.ceil(share * r.n), bisect_left(values, value) + 1, bisect_right(values, value)
            assert first <= last, (r, share)  # a value of the group
            assert max(first - rank, rank - last, 0) <= 0.01 * r.n, (r, share)
