"""Attack and defence strengths of the teams of each league season, from goals scored."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.sources.workspace import shared_dir

#: A team's expected goals may differ from its actual ones by so many, or by this share of them.
GOALS_OFF, SHARE_OFF = 0.2, 0.008

#: Pairs of clubs up to which one task fits a league season. A season's fixture list hardly reaches it.
TASK_PAIRS = 1_000_000

#: Steps after which a fit stops even if a team isn't met so closely: in one task, and over the cluster.
TASK_STEPS, MOST_STEPS = 20_000, 200


def _fit_league(teams: pd.DataFrame, pairs: pd.DataFrame) -> pd.DataFrame:
    """Set attacks, defences and the home factor in turn to meet the actual goals, until all are met."""
    teams = teams.sort_values("key")
    own, other = (np.searchsorted(teams["key"], pairs[c]) for c in ("own", "opponent"))
    at_home, away = pairs["at_home"].to_numpy(), pairs["away"].to_numpy()
    scored, conceded = teams["goals_for"].to_numpy(), teams["goals_against"].to_numpy()
    n, home_goals = len(teams), teams["home_goals"].sum()
    attack, defence, home = np.ones(n), np.ones(n), 1.0

    def sums(weights: np.ndarray) -> np.ndarray:
        return np.bincount(own, weights, minlength=n)

    def met(actual: np.ndarray | float, expected: np.ndarray | float) -> bool:
        return bool(np.all(np.abs(actual - expected) <= np.maximum(GOALS_OFF, SHARE_OFF * actual)))

    for _ in range(TASK_STEPS):
        per_attack = sums((home * at_home + away) * defence[other])
        if met(scored, attack * per_attack) and met(conceded, defence * sums((at_home + home * away) * attack[other])) and met(
                home_goals, home * (at_home * attack[own] * defence[other]).sum()):
            break
        attack = np.divide(scored, per_attack, out=np.zeros(n), where=per_attack > 0)
        per_defence = sums((at_home + home * away) * attack[other])
        defence = np.divide(conceded, per_defence, out=np.zeros(n), where=per_defence > 0)
        level = (at_home * attack[own] * defence[other]).sum()
        home = home_goals / level if level > 0 else home
    return pd.DataFrame({"key": teams["key"], "league_key": teams["league_key"], "attack": attack, "defence": defence,
                         "home_factor": float(home)})


def attack_defence(fixtures_with_season: DataFrame, task_pairs: int = TASK_PAIRS) -> DataFrame:
    """Strengths with which Poisson-distributed goals make the scores of each league season likeliest.

    The first-named side is expected to score ``home_factor * attack * defence`` of the two teams, the other
    ``attack * defence``; a higher defence concedes more. At the greatest likelihood, expected goals for and
    against of every team, and those of all home sides, equal the actual ones. League seasons are fitted side
    by side, each in one task, from one row per pair of clubs. Those with more than ``task_pairs`` are fitted
    over the cluster instead, by joining teams to their opponents in every step.

    Fixtures without both scores are left out, repeated ones count again, and a null season is one of its own.
    Teams are joined by a 64-bit hash of league, season and name. Returns ``matches``, ``goals_for``,
    ``goals_against``, ``attack`` (1 on average, or 0 if no goal was scored), ``defence`` and ``home_factor``.
    """
    shared_dir(fixtures_with_season.sparkSession)
    scored = fixtures_with_season.where("score1 is not null and score2 is not null")

    def side(own: str, other: str) -> DataFrame:
        return scored.select("league", "season", F.col(f"team{own}").alias("team"), F.lit(own == "1").alias("home"),
                             F.xxhash64("league", "season", f"team{own}").alias("key"),
                             F.xxhash64("league", "season", f"team{other}").alias("opponent"),
                             F.col(f"score{own}").alias("goals"), F.col(f"score{other}").alias("conceded"))

    sides = side("1", "2").unionByName(side("2", "1"))
    teams = sides.groupBy("league", "season", "team", "key").agg(
        F.count(F.lit(1)).alias("matches"), F.sum("goals").cast("long").alias("goals_for"),
        F.sum("conceded").cast("long").alias("goals_against"),
        F.sum(F.when(F.col("home"), F.col("goals")).otherwise(0)).alias("home_goals")).checkpoint()
    meetings = sides.groupBy("key", "opponent").agg(
        F.count(F.when(F.col("home"), 1)).alias("at_home"), F.count(F.when(~F.col("home"), 1)).alias("away")).checkpoint()
    known = teams.select("key", F.xxhash64("league", "season").alias("league_key"), "matches", "goals_for", "goals_against", "home_goals")
    pairs = (meetings.join(known.select("key", F.col("league_key").alias("of")), "key")
             .select("of", F.col("key").alias("own"), "opponent", "at_home", "away"))
    large = pairs.groupBy(F.col("of").alias("league_key")).count().where(F.col("count") > task_pairs).select("league_key").checkpoint()
    small = (known.join(large, "league_key", "left_anti").groupBy("league_key")
             .cogroup(pairs.join(large.toDF("of"), "of", "left_anti").groupBy("of"))
             .applyInPandas(_fit_league, "key long, league_key long, attack double, defence double, home_factor double"))
    values = small.checkpoint()
    if not large.isEmpty():
        values = values.unionByName(_fit_together(known.join(large, "league_key", "left_semi"), meetings))

    fitted = teams.join(values, "key")
    mean = values.groupBy("league_key").agg(F.avg("attack").alias("mean"))
    return fitted.join(mean, "league_key").select(
        "league", "season", "team", "matches", "goals_for", "goals_against",
        F.when(F.col("mean") > 0, F.col("attack") / F.col("mean")).otherwise(0.0).alias("attack"),
        (F.col("defence") * F.col("mean")).alias("defence"), "home_factor")


def _fit_together(teams: DataFrame, meetings: DataFrame) -> DataFrame:
    """Fit large league seasons by steps over the cluster. Each step multiplies all values by the square root
    of actual to expected goals; only the largest difference left comes to the driver."""
    # A team's goals per match are a good start; defences start around 1.
    per_match = F.col("goals_for") / F.col("matches")
    values = teams.select("key", "league_key", "goals_for", "goals_against", "home_goals", per_match.alias("attack"),
                          F.when(F.col("goals_against") > 0, 1.0).otherwise(0.0).alias("defence"), F.lit(1.0).alias("home_factor"))

    def moved(value: str, actual: str, expected: str):
        return F.when(F.col(expected) > 0, F.col(value) * F.sqrt(F.col(actual) / F.col(expected))).otherwise(F.col(value))

    def off(actual: str, expected: str):
        return F.abs(F.col(actual) - F.col(expected)) / F.greatest(F.lit(GOALS_OFF), SHARE_OFF * F.col(actual))

    for _ in range(MOST_STEPS):
        opponents = values.select(F.col("key").alias("opponent"), F.col("attack").alias("a"), F.col("defence").alias("d"))
        met = meetings.join(opponents, "opponent").groupBy("key").agg(
            F.sum(F.col("at_home") * F.col("d")).alias("home_d"), F.sum(F.col("away") * F.col("d")).alias("away_d"),
            F.sum(F.col("at_home") * F.col("a")).alias("home_a"), F.sum(F.col("away") * F.col("a")).alias("away_a"))
        home = F.col("home_factor") * F.col("attack") * F.col("home_d")
        expected = values.join(met, "key").withColumns({
            "home_for": home, "for": home + F.col("attack") * F.col("away_d"),
            "against": F.col("defence") * (F.col("home_a") + F.col("home_factor") * F.col("away_a"))})
        leagues = expected.groupBy("league_key").agg(F.sum("home_goals").alias("actual_home"), F.sum("home_for").alias("expected_home"))
        step = expected.join(leagues, "league_key").select(
            *values.columns, moved("attack", "goals_for", "for").alias("next_attack"),
            moved("defence", "goals_against", "against").alias("next_defence"),
            moved("home_factor", "actual_home", "expected_home").alias("next_home"),
            F.greatest(off("goals_for", "for"), off("goals_against", "against"), off("actual_home", "expected_home")).alias("off")
        ).checkpoint()
        if (step.agg(F.max("off")).first()[0] or 0.0) <= 1:
            break
        values = step.select("key", "league_key", "goals_for", "goals_against", "home_goals", F.col("next_attack").alias("attack"),
                             F.col("next_defence").alias("defence"), F.col("next_home").alias("home_factor"))

    return values.select("key", "league_key", "attack", "defence", "home_factor")
