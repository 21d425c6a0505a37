"""Split team-match rows by status: played, upcoming, and completed seasons."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.sources.workspace import run_dir

# Open league seasons that are sent to every executor at most, about 10 MB.
MOST_OPEN_SENT = 100_000


def as_of_date(as_of: str | dt.date | None) -> Column:
    """A date literal for ``as_of``; today's date when it is None."""
    if as_of is None:
        return F.current_date()
    return F.lit(str(as_of)).cast("date")


def played_matches(tidy: DataFrame) -> DataFrame:
    """Team-match rows whose own score is known. A half-scored fixture keeps
    only the side with a score."""
    return tidy.filter(F.col("score").isNotNull())


def upcoming_matches(tidy: DataFrame, as_of: str | dt.date | None = None) -> DataFrame:
    """Rows of fixtures with no played row, dated strictly after ``as_of``.

    A fixture has a played row exactly when either side has a score, and both
    rows of a fixture sit in the same input, so the anti-join against played
    rows reduces to a filter on both scores. This needs ``match_id`` to be
    unique per fixture, as loading guarantees. Unplayed fixtures dated on or
    before ``as_of`` are neither played nor upcoming.
    """
    return tidy.filter(F.col("score").isNull() & F.col("opp_score").isNull()
                       & (F.col("date") > as_of_date(as_of)))


def open_seasons(upcoming: DataFrame) -> DataFrame:
    """Distinct season labels of upcoming rows (null included).

    There are at most as many labels as configured seasons plus null, so the
    result has a proven size bound and may be broadcast.
    """
    return upcoming.select("season").distinct()


def completed_season_matches(played: DataFrame, upcoming: DataFrame) -> DataFrame:
    """Played rows whose season label has no upcoming row in any league.

    One upcoming fixture anywhere removes that label from every league. Null
    labels match each other, so a null-season upcoming row removes null-season
    played rows.
    """
    seasons = F.broadcast(open_seasons(upcoming).withColumnRenamed("season", "open_season"))
    return played.join(seasons, played["season"].eqNullSafe(seasons["open_season"]), "left_anti")


def completed_per_league_matches(played: DataFrame, upcoming: DataFrame) -> DataFrame:
    """Played rows of league seasons with no upcoming row in the same league.

    The set of open (league, season) pairs grows with the number of leagues, so
    it is stored first and counted. Up to ``MOST_OPEN_SENT`` are broadcast, so
    that no played row is shuffled; adaptive execution would find out only after
    shuffling them all.
    """
    spark = upcoming.sparkSession
    path = run_dir(spark, "open-league-seasons")
    found = (upcoming.select(F.col("league").alias("open_league"),
                             F.col("season").alias("open_season")).distinct())
    found.write.parquet(path)
    pairs = spark.read.schema(found.schema).parquet(path)
    if pairs.count() <= MOST_OPEN_SENT:
        pairs = F.broadcast(pairs)
    cond = ((played["league"] == pairs["open_league"])
            & played["season"].eqNullSafe(pairs["open_season"]))
    return played.join(pairs, cond, "left_anti")


def season_completion_status(fixtures_with_season: DataFrame,
                             as_of: str | dt.date | None = None) -> DataFrame:
    """Played, upcoming and unresolved fixture counts per league season, and
    whether the season is complete globally and within its league.

    Counted per fixture row, where each ``match_id`` appears once: a fixture is
    played when either score is present, upcoming when neither is and it is
    dated after ``as_of``, and unresolved otherwise.
    """
    f = fixtures_with_season
    played = F.col("score1").isNotNull() | F.col("score2").isNotNull()
    upcoming = ~played & (F.col("date") > as_of_date(as_of))
    counts = f.groupBy("league", "season").agg(
        F.count(F.when(played, F.lit(1))).alias("played"),
        F.count(F.when(upcoming, F.lit(1))).alias("upcoming"),
        F.count(F.when(~played & ~upcoming, F.lit(1))).alias("unresolved"),
    )
    open_labels = F.broadcast(
        f.filter(upcoming).select(F.col("season").alias("open_season")).distinct()
        .withColumn("is_open", F.lit(True)))
    joined = counts.join(open_labels, counts["season"].eqNullSafe(open_labels["open_season"]), "left")
    return joined.select(
        "league", "season", "played", "upcoming", "unresolved",
        F.col("is_open").isNull().alias("complete_global"),
        (F.col("upcoming") == 0).alias("complete_in_league"),
    )
