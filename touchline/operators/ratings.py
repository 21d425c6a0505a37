"""Rating lists of clubs and national teams, alone and against fixtures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.aggregates import exact_mean, match_order


def club_rating_coverage(fixtures: DataFrame, club_ratings: DataFrame) -> DataFrame:
    """Club names found in only one of fixtures and the rating list.

    ``fixtures_count`` counts fixture rows naming the club on either side; a
    fixture naming it on both sides counts once.
    """
    names = fixtures.select(F.col("team1").alias("name")).unionByName(
        fixtures.filter(F.col("team2") != F.col("team1")).select(F.col("team2").alias("name")))
    counts = names.groupBy("name").agg(F.count(F.lit(1)).alias("fixtures_count"))
    rated = club_ratings.select("name").distinct()
    unrated = counts.join(rated, "name", "left_anti").select(
        "name", F.lit("no_rating").alias("issue"), "fixtures_count")
    idle = rated.join(counts, "name", "left_anti").select(
        "name", F.lit("no_fixtures").alias("issue"), F.lit(0).cast("long").alias("fixtures_count"))
    return unrated.unionByName(idle)


def spi_vs_club_rating(fixtures: DataFrame, club_ratings: DataFrame) -> DataFrame:
    """Each rated club's rating at its latest fixture beside its list rating.

    The latest fixture per club comes from a ``max_by`` hash aggregate, so
    rows are combined before the shuffle and never sorted.
    """
    sides = fixtures.select(F.col("team1").alias("name"), "date", "match_id", F.col("spi1").alias("spi")) \
        .unionByName(fixtures.select(F.col("team2").alias("name"), "date", "match_id",
                                     F.col("spi2").alias("spi")))
    latest = sides.groupBy("name").agg(
        F.max("date").alias("latest_date"), F.max_by("spi", match_order()).alias("latest_spi"))
    joined = club_ratings.select("name", F.col("spi").alias("list_spi")).join(latest, "name", "inner")
    return joined.select("name", "latest_date", "latest_spi", "list_spi",
                         (F.col("list_spi") - F.col("latest_spi")).alias("difference"))


def league_strength(club_ratings: DataFrame) -> DataFrame:
    """Leagues ranked by the mean rating of their clubs in the rating list."""
    rows = club_ratings.filter(F.col("league").isNotNull())
    best = F.min_by("name", F.struct(-F.col("spi"), F.col("name")))
    agg = rows.groupBy("league").agg(
        F.count(F.lit(1)).alias("clubs"),
        exact_mean("spi", 4).alias("mean_spi"),
        exact_mean("off", 4).alias("mean_off"),
        exact_mean("def", 4).alias("mean_def"),
        best.alias("best_club"),
    )
    # One row per league: the ranking window runs over a small aggregate.
    w = Window.orderBy(F.desc("mean_spi"), F.asc("league"))
    return agg.withColumn("strength_rank", F.row_number().over(w))


def rank_movers(club_ratings: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` clubs that climbed furthest and the ``k`` that fell furthest
    between the previous and the current list."""
    rows = club_ratings.filter(F.col("prev_rank").isNotNull()).select(
        "name", "rank", "prev_rank", (F.col("prev_rank") - F.col("rank")).alias("movement"))
    up = rows.orderBy(F.desc("movement"), F.asc("name")).limit(k).withColumn("direction", F.lit("up"))
    down = rows.orderBy(F.asc("movement"), F.asc("name")).limit(k).withColumn("direction", F.lit("down"))
    return up.unionByName(down).select("direction", "name", "rank", "prev_rank", "movement")


def nation_ratings_by_confed(nation_ratings: DataFrame, top: int = 50) -> DataFrame:
    """Nations, mean rating, best nation and top-``top`` count per confederation."""
    best = F.min_by(F.struct("name", "rank"), F.struct(-F.col("spi"), F.col("rank"), F.col("name")))
    agg = nation_ratings.groupBy("confed").agg(
        F.count(F.lit(1)).alias("nations"),
        exact_mean("spi", 4).alias("mean_spi"),
        best.alias("_best"),
        F.count(F.when(F.col("rank") <= top, 1)).alias("in_top_50"),
    )
    return agg.select("confed", "nations", "mean_spi", F.col("_best.name").alias("best_nation"),
                      F.col("_best.rank").alias("best_rank"), "in_top_50")
