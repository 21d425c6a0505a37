"""League tables, title margins and running totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.aggregates import sum_or_zero
from touchline.functions.labels import label_pair
from touchline.schema import BIG_LEAGUES

STANDING_KEYS = ["league", "season", "team"]


def team_season_totals(rows: DataFrame) -> DataFrame:
    """Games, points and goal difference per (league, season, team).

    ``goal_diff`` skips nulls and is 0 for a team whose differences are all
    null. Partial aggregation happens before the shuffle, so a league holding
    a large share of rows ships one partial row per team and partition.
    """
    return rows.groupBy(*STANDING_KEYS).agg(
        F.count(F.lit(1)).alias("game_played"),
        F.sum("match_points").cast("long").alias("points"),
        sum_or_zero("diff_score").alias("goal_diff"),
    )


def _position_window(tiebreak: str) -> Window:
    order = [F.desc("points")]
    if tiebreak == "goal_diff":
        order.append(F.desc("goal_diff"))
    elif tiebreak != "name":
        raise ValueError("tiebreak must be 'name' or 'goal_diff'")
    order.append(F.asc_nulls_last("team"))
    return Window.partitionBy("league", "season").orderBy(*order)


def season_standings(completed: DataFrame, tiebreak: str = "name") -> DataFrame:
    """Final table of every league season in ``completed``.

    ``league_position`` numbers teams from 1 by points. With the default
    ``tiebreak='name'`` equal points are split by team name (binary order) and
    goal difference plays no part; ``tiebreak='goal_diff'`` puts goal
    difference before the name. The window runs over one row per team, after
    aggregation, so it is small even when a league is large.
    """
    totals = team_season_totals(completed)
    return totals.withColumn("league_position", F.row_number().over(_position_window(tiebreak))) \
        .select(*STANDING_KEYS, "game_played", "points", "goal_diff", "league_position")


def standings_display_order(standings: DataFrame) -> DataFrame:
    """Sort standings for display: league, season (null last), points and goal
    difference descending, then team."""
    return standings.orderBy(F.asc("league"), F.asc_nulls_last("season"), F.desc("points"),
                             F.desc("goal_diff"), F.asc("team"))


def league_table(standings: DataFrame, league: str, season: str | None) -> DataFrame:
    """One league season's table in display order, without league and season."""
    season_match = F.col("season").isNull() if season is None else F.col("season") == season
    return (standings.filter((F.col("league") == league) & season_match)
            .orderBy(F.desc("points"), F.desc("goal_diff"), F.asc("team"))
            .select("team", "game_played", "points", "goal_diff", "league_position"))


def title_margins(standings: DataFrame, min_games: int = 20,
                  leagues: tuple[str, ...] = BIG_LEAGUES) -> DataFrame:
    """Champion of each league season and its points margin over the next row.

    The next row follows the display order (points, goal difference, team),
    while the champion is the row at position 1, so a champion tied on points
    can be measured against a later row. The margin is taken before filtering.
    Rows are sorted by margin, then ``team_season``, as a chart lists them.
    """
    display = Window.partitionBy("league", "season").orderBy(
        F.desc("points"), F.desc("goal_diff"), F.asc("team"))
    with_next = standings.withColumn("next_points", F.lead("points").over(display))
    return (with_next
            .filter((F.col("league_position") == 1) & (F.col("game_played") >= min_games))
            .select(
                "league", "season", "team", "game_played", "points", "goal_diff",
                "league_position",
                (F.col("points") - F.col("next_points")).alias("pts_ahead"),
                label_pair("team", "season").alias("team_season"),
                F.coalesce(F.col("league").isin(list(leagues)), F.lit(False)).alias("in_big_league"),
            ).orderBy(F.asc_nulls_last("pts_ahead"), "team_season", "league"))


def standings_as_of(played: DataFrame, on_date) -> DataFrame:
    """League tables as they stood on ``on_date``: played rows dated on or
    before it, open seasons included, positions by points, goal difference and
    team."""
    rows = played.filter(F.col("date") <= F.lit(str(on_date)).cast("date"))
    return season_standings(rows, tiebreak="goal_diff")


def cumulative_points(played: DataFrame) -> DataFrame:
    """Running games, points and goal difference of each team through each
    league season, ordered by date then ``match_id``.

    The window partitions by team and season, whose size the fixture calendar
    bounds (a team plays at most a few matches a week).
    """
    w = (Window.partitionBy("league", "season", "team").orderBy("date", "match_id")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return played.select(
        "match_id", "home", "league", "season", "team", "date",
        F.count(F.lit(1)).over(w).alias("games_so_far"),
        F.sum("match_points").over(w).cast("long").alias("points_so_far"),
        F.coalesce(F.sum("diff_score").over(w), F.lit(0)).cast("long").alias("goal_diff_so_far"),
    )
