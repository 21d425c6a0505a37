"""Which competition seasons are leagues and which are knockout cups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.status import as_of_date


#: Share of all home-and-away pairings that a league plays at least, even with half a season listed.
LEAGUE_COVERAGE = 0.25


def is_cup(fixtures: Column, teams: Column) -> Column:
    """Whether a season has too few fixtures for a round robin: fewer than clubs, as in a knockout cup,
    or a small share of all pairings, as in a tournament with groups."""
    return (fixtures < teams) | (fixtures < F.lit(LEAGUE_COVERAGE) * teams * (teams - 1))


def league_or_cup(fixtures_with_season: DataFrame, as_of: str | dt.date | None = None) -> DataFrame:
    """Mark each competition season as 'league' or 'cup' and as finished.

    In a league every club meets most others, in a cup or tournament only a few
    (``is_cup``). A competition that is a league in its fullest season is one in all,
    so seasons of which only a few fixtures are listed are labelled right. A
    season is finished when it has no unplayed fixture dated after ``as_of``.
    Evidence columns (clubs, fixtures, most games by one club, share of
    ordered club pairs that met) are returned with the label.
    """
    f = fixtures_with_season
    sides = f.select("league", "season", "match_id", F.col("team1").alias("team")).unionByName(
        f.select("league", "season", "match_id", F.col("team2").alias("team")))
    per_team = sides.groupBy("league", "season", "team").agg(F.count(F.lit(1)).alias("games"))
    teams = per_team.groupBy("league", "season").agg(
        F.count(F.lit(1)).alias("teams"), F.max("games").alias("max_team_games"))
    unplayed = F.col("score1").isNull() & F.col("score2").isNull()
    pairs = f.groupBy("league", "season").agg(
        F.count(F.lit(1)).alias("fixtures"),
        F.count_distinct("team1", "team2").alias("pairs"),
        F.count(F.when(unplayed & (F.col("date") > as_of_date(as_of)), 1)).alias("upcoming"))
    cond = (teams["league"] == pairs["league"]) & teams["season"].eqNullSafe(pairs["season"])
    joined = teams.join(pairs, cond).select(teams["league"], teams["season"], "teams", "fixtures",
                                            "max_team_games", "pairs", "upcoming")
    fullest = Window.partitionBy("league")
    cup = F.min(is_cup(F.col("pairs"), F.col("teams"))).over(fullest)
    return joined.select(
        "league", "season", "teams", "fixtures", "max_team_games",
        (F.col("pairs") / (F.col("teams") * (F.col("teams") - 1))).alias("pair_coverage"),
        F.when(cup, F.lit("cup")).otherwise(F.lit("league")).alias("kind"),
        (F.col("upcoming") == 0).alias("finished"))
