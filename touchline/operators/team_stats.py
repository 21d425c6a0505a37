"""Per-team statistics over played team-match rows.

Windows here partition by team (and league season), whose size the fixture
calendar bounds: a club plays at most a few matches a week. League-wide or
global windows are never used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.aggregates import match_order, share, sum_or_zero

TEAM_SEASON = ["league", "season", "team"]


def winning_streaks(played: DataFrame) -> DataFrame:
    """Longest run of consecutive wins, and of games without defeat, per team
    and league season (ordered by date, then ``match_id``).

    A row's run is its distance from the latest row that broke it. The windows share one order and the
    aggregate has their keys, so rows are shuffled and sorted once.
    """
    order = Window.partitionBy(*TEAM_SEASON).orderBy("date", "match_id")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def run(*results: str) -> Column:
        broken = ~F.coalesce(F.col("match_result").isin(*results), F.lit(False))
        return F.col("_place") - F.coalesce(F.max(F.when(broken, F.col("_place"))).over(so_far), F.lit(0))

    placed = played.select(*TEAM_SEASON, "date", "match_id", "match_result", F.row_number().over(order).alias("_place"))
    return (placed.select(*TEAM_SEASON, run("win").alias("_wins"), run("win", "tie").alias("_unbeaten"))
            .groupBy(*TEAM_SEASON).agg(F.count(F.lit(1)).alias("games"),
                                       F.max("_wins").cast("long").alias("longest_win_streak"),
                                       F.max("_unbeaten").cast("long").alias("unbeaten_streak")))


def xg_luck(played: DataFrame) -> DataFrame:
    """Goal difference against expected-goals difference per team and league
    season, over rows with both scores and both xG values."""
    rows = played.filter(F.col("score").isNotNull() & F.col("opp_score").isNotNull()
                         & F.col("xg").isNotNull() & F.col("opp_xg").isNotNull())
    agg = rows.groupBy(*TEAM_SEASON).agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum("diff_score").cast("long").alias("goal_diff"),
        (F.sum(F.round(F.col("diff_xg") * 1e4).cast("long")) / F.lit(1e4)).alias("xg_diff"),
    )
    return agg.withColumn("luck", F.col("goal_diff") - F.col("xg_diff"))


def rest_days(played: DataFrame) -> DataFrame:
    """Days since the team's previous played row, across all competitions
    (null for its first row)."""
    w = Window.partitionBy("team").orderBy("date", "match_id")
    return played.select(
        "match_id", "home", "team", "date",
        F.datediff("date", F.lag("date").over(w)).alias("rest_days"))


def rest_days_win_rate(played: DataFrame, cap: int = 15) -> DataFrame:
    """Win rate and points per game by days of rest, capped at ``cap``.

    The rest days are computed on the same rows, so no join is needed.
    """
    w = Window.partitionBy("team").orderBy("date", "match_id")
    rows = played.select("match_result", "match_points",
                         F.datediff("date", F.lag("date").over(w)).alias("rest_days"))
    rows = rows.filter(F.col("rest_days").isNotNull())
    return rows.groupBy(F.least(F.col("rest_days"), F.lit(cap)).alias("rest")).agg(
        F.count(F.lit(1)).alias("n"),
        share(F.col("match_result") == "win").alias("win_rate"),
        F.avg(F.col("match_points").cast("double")).alias("points_per_game"),
    )


def form_last_n(played: DataFrame, n: int = 5) -> DataFrame:
    """Points from each team's previous ``n`` matches in the same league,
    across seasons, before each played row."""
    w = Window.partitionBy("league", "team").orderBy("date", "match_id").rowsBetween(-n, -1)
    games = F.count(F.lit(1)).over(w)
    return played.select(
        "match_id", "home", "team", games.cast("int").alias("form_games"),
        F.when(games > 0, F.sum("match_points").over(w)).cast("long").alias("form_points"))


def head_to_head(fixtures: DataFrame) -> DataFrame:
    """All-time record of each unordered pair of clubs over scored fixtures.

    Each fixture is oriented so that ``team_a`` sorts first; the aggregation
    is then partial per pair, so a pair that met very often costs nothing
    extra.
    """
    rows = fixtures.filter(F.col("score1").isNotNull() & F.col("score2").isNotNull()
                           & (F.col("team1") != F.col("team2")))
    first_home = F.col("team1") < F.col("team2")
    a_goals = F.when(first_home, F.col("score1")).otherwise(F.col("score2"))
    b_goals = F.when(first_home, F.col("score2")).otherwise(F.col("score1"))
    oriented = rows.select(F.least("team1", "team2").alias("team_a"),
                           F.greatest("team1", "team2").alias("team_b"),
                           a_goals.alias("ga"), b_goals.alias("gb"))
    return oriented.groupBy("team_a", "team_b").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count(F.when(F.col("ga") > F.col("gb"), 1)).alias("a_wins"),
        F.count(F.when(F.col("ga") < F.col("gb"), 1)).alias("b_wins"),
        F.count(F.when(F.col("ga") == F.col("gb"), 1)).alias("draws"),
        F.sum("ga").cast("long").alias("a_goals"),
        F.sum("gb").cast("long").alias("b_goals"),
    )


def home_away_split(played: DataFrame) -> DataFrame:
    """Points per game and goals at home and away per team and league season."""
    return played.groupBy(*TEAM_SEASON, "home").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum("match_points").cast("long").alias("points"),
        F.sum("score").cast("long").alias("goals_for"),
        sum_or_zero("opp_score").alias("goals_against"),
    ).select(*TEAM_SEASON, "home", "games", "points",
             (F.col("points") / F.col("games")).alias("points_per_game"),
             "goals_for", "goals_against")


def rating_change(tidy: DataFrame) -> DataFrame:
    """First, last, highest and lowest rating of each team in each league
    season, ordered by date then ``match_id``.

    ``min_by``/``max_by`` on one numeric key keep the first and last rating
    in one hash aggregation, nulls included.
    """
    key = match_order()
    agg = tidy.groupBy(*TEAM_SEASON).agg(
        F.count(F.lit(1)).alias("fixtures"),
        F.min_by("spi", key).alias("first_spi"),
        F.max_by("spi", key).alias("last_spi"),
        F.max("spi").alias("max_spi"),
        F.min("spi").alias("min_spi"),
    )
    return agg.select(*TEAM_SEASON, "fixtures", "first_spi", "last_spi",
                      (F.col("last_spi") - F.col("first_spi")).alias("spi_change"),
                      "max_spi", "min_spi")


def results_against_top(played: DataFrame, threshold: float = 80.0) -> DataFrame:
    """Points per game, win rate and mean goal difference against opponents
    rated at least ``threshold`` and against the rest."""
    rows = played.filter(F.col("opp_spi").isNotNull())
    return rows.groupBy(*TEAM_SEASON, (F.col("opp_spi") >= threshold).alias("vs_top")).agg(
        F.count(F.lit(1)).alias("games"),
        F.avg(F.col("match_points").cast("double")).alias("points_per_game"),
        share(F.col("match_result") == "win").alias("win_rate"),
        F.avg(F.col("diff_score").cast("double")).alias("mean_diff_score"),
    )
