"""Luck, means of large sums, and travel on small made-up tables."""

import pytest
from pyspark.sql import functions as F
from touchline.functions.aggregates import exact_mean
from touchline.operators import club_facts, grounds


def test_luck_is_what_the_line_does_not_explain(spark):
    rows = [("l", "s", "a", 2, 6, 4), ("l", "s", "b", 2, 2, 0), ("l", "s", "c", 2, 1, -4)]
    table = spark.createDataFrame(rows, "league string, season string, team string, game_played long, points long, goal_diff long")
    found = {r["team"]: (r["expected_points"], r["luck"]) for r in club_facts.expected_record(table).collect()}
    # Per game: points 3, 1, 0.5 on goal differences 2, 0, -2: slope 0.625, mean 1.5.
    assert found["a"] == pytest.approx((5.5, 0.5)) and found["b"] == pytest.approx((3.0, -1.0))


def test_means_of_sums_beyond_64_bits(spark):
    assert spark.range(1000).agg(exact_mean(F.lit(1e9))).first()[0] == 1e9


def test_distance_between_two_cities(spark):
    km = grounds.distance_km(F.lit(51.5074), F.lit(-0.1278), F.lit(48.8566), F.lit(2.3522))
    assert spark.range(1).select(km).first()[0] == pytest.approx(343.6, abs=1)


def test_correlation_is_null_without_differences(spark):
    # Made-up spending: equal wages in one season, equal results in another, and a clear trend in the third.
    played = spark.createDataFrame(
        [("l", s, t, p) for s, points in (("a", (3, 1, 0)), ("b", (1, 1, 1)), ("c", (3, 1, 0))) for t, p in zip("xyz", points)],
        "league string, season string, team string, match_points int")
    spent = spark.createDataFrame(
        [(t, s, w, f) for s, wages in (("a", (5.0, 5.0, 5.0)), ("b", (1.0, 2.0, 3.0)), ("c", (6.0, 2.0, 0.0)))
         for t, w, f in zip("xyz", wages, (1.0, None, 0.0))], "name string, season string, wages double, transfer_fees double")
    found = {r["season"]: r for r in club_facts.spending_effect(played, spent).collect()}
    assert found["a"]["wages_corr"] is None and found["b"]["wages_corr"] is None
    assert found["c"]["wages_corr"] == pytest.approx(1.0) and found["c"]["fees_corr"] == pytest.approx(1.0)
    assert found["c"]["wage_share_corr"] is None  # two of three have no share: no fees known, or nothing spent
    assert all(r["clubs"] == 3 for r in found.values())
