"""Results set against what clubs spend, what goal difference predicts, and how far players run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def correlation(x: Column, y: Column) -> Column:
    """Pearson correlation over the group's rows with both values; null if fewer than two have them or
    either is the same in all of them."""
    x, y = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
    value = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when((F.min(x) < F.max(x)) & (F.min(y) < F.max(y)) & value.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), value)))


def spending_effect(played: DataFrame, club_spending: DataFrame) -> DataFrame:
    """Per league season, how points per game go with wages, with transfer fees, and with the share of
    wages in all spending.

    ``played`` has team-match rows. ``clubs`` counts the clubs that the spending table lists for that
    season; each correlation is over those where the amount is known.
    """
    record = played.groupBy("league", "season", "team").agg(F.avg("match_points").alias("ppg"))
    wages, fees = F.col("wages"), F.col("transfer_fees")
    wage_share = F.when(wages + fees > 0, F.try_divide(wages, wages + fees))
    return (record.join(club_spending.withColumnRenamed("name", "team"), ["team", "season"])
            .groupBy("league", "season").agg(
                F.count(F.lit(1)).alias("clubs"), correlation(wages, F.col("ppg")).alias("wages_corr"),
                correlation(fees, F.col("ppg")).alias("fees_corr"),
                correlation(wage_share, F.col("ppg")).alias("wage_share_corr")))


def expected_record(standings: DataFrame) -> DataFrame:
    """Points that each team's goal difference would usually bring, and its luck: the points it took
    beyond those.

    One least-squares line of points per game on goal difference per game runs through all rows of the
    final tables; only its two numbers come to the driver.
    """
    x, y = F.col("goal_diff") / F.col("game_played"), F.col("points") / F.col("game_played")
    slope, mean_x, mean_y = standings.agg(F.regr_slope(y, x), F.avg(x), F.avg(y)).first()
    slope = slope or 0.0
    start = (mean_y or 0.0) - slope * (mean_x or 0.0)
    expected = F.col("game_played") * (F.lit(start) + F.lit(slope) * x)
    return standings.select("league", "season", "team", "game_played", "points", "goal_diff",
                            expected.alias("expected_points"), (F.col("points") - expected).alias("luck"))


def distance_covered(player_tracking: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Distance covered per match and team, with the match's date and league (null if it isn't stored).

    ``players`` counts all players. The other figures are over those who were tracked: kilometres in
    all and per 90 minutes, and who ran farthest (the smallest id among equals).
    """
    km = F.col("distance_km")
    minutes = F.sum(F.when(km.isNotNull(), F.col("minutes")))
    farthest = F.max(F.when(km.isNotNull(), F.struct(km.alias("km"), (-F.col("player_id")).alias("player"))))
    per_side = player_tracking.groupBy("match_id", "team").agg(
        F.count(F.lit(1)).alias("players"), F.count(km).alias("tracked"), F.sum(km).alias("total_km"),
        F.try_divide(90 * F.sum(km), minutes).alias("km_per_90"), farthest.alias("farthest"))
    return (per_side.join(fixtures.select("match_id", "date", "league"), "match_id", "left")
            .select("match_id", "team", "date", "league", "players", "tracked", "total_km", "km_per_90",
                    (-F.col("farthest.player")).alias("top_player"), F.col("farthest.km").alias("top_km")))
