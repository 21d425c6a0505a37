"""Where matches are played: neutral grounds and how far the away side travels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.aggregates import share

EARTH_RADIUS_KM = 6371.0

#: Width of a travel band, in kilometres.
TRAVEL_BAND_KM = 100


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance between two positions in degrees; null if one is unknown."""
    def half(a: Column, b: Column) -> Column:
        return F.sin(F.radians(b - a) / 2)

    h = half(lat1, lat2) ** 2 + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2) ** 2
    return F.when(h.isNotNull(), 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(h))))


def neutral_grounds(fixtures: DataFrame, match_venues: DataFrame, club_grounds: DataFrame) -> DataFrame:
    """Fixtures played at the home ground of neither side.

    A ground that is home to other clubs only is neutral, and one that a side shares is its home.
    Fixtures without a known venue, or with a side of no known ground, can't be judged and are left out.
    """
    def home_of(side: str) -> DataFrame:
        return club_grounds.select(F.col("name").alias(side), F.col("ground_id").alias(f"_{side}"))

    return (fixtures.select("match_id", "date", "league", "team1", "team2")
            .join(match_venues.select("match_id", "ground_id"), "match_id")
            .join(home_of("team1"), "team1").where("ground_id != _team1")
            .join(home_of("team2"), "team2").where("ground_id != _team2")
            .select("match_id", "date", "league", "team1", "team2", "ground_id"))


def travel_effect(fixtures: DataFrame, match_venues: DataFrame, club_grounds: DataFrame) -> DataFrame:
    """Outcomes of scored matches by how far the away side travelled from its own ground.

    One row per band of ``TRAVEL_BAND_KM`` that has matches, named by its lower bound: shares of home
    wins, draws and away wins, the mean goal margin, and the share of away wins less the mean forecast
    chance (over matches that have one), which sets aside how good the sides were. Matches without a
    known distance are left out.
    """
    away = club_grounds.select(F.col("name").alias("team2"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    km = distance_km(F.col("lat"), F.col("lon"), F.col("latitude"), F.col("longitude"))
    margin = F.col("score1") - F.col("score2")
    forecast = F.col("prob2").isNotNull()
    return (fixtures.where("score1 is not null and score2 is not null")
            .join(match_venues.select("match_id", "latitude", "longitude"), "match_id").join(away, "team2")
            .withColumn("distance_from", (F.floor(km / TRAVEL_BAND_KM) * TRAVEL_BAND_KM).cast("int"))
            .where("distance_from is not null")
            .groupBy("distance_from").agg(
                F.count(F.lit(1)).alias("matches"), share(margin > 0).alias("home_win_rate"),
                share(margin == 0).alias("draw_rate"), share(margin < 0).alias("away_win_rate"),
                F.avg(margin).alias("mean_goal_margin"),
                (F.avg(F.when(forecast, (margin < 0).cast("double"))) - F.avg("prob2")).alias("away_less_forecast")))
