"""First looks at a fixture table: previews, counts, calendars and profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.aggregates import sum_or_zero, team_match_count
from touchline.functions.labels import month_abbreviation
from touchline.schema import FIXTURE_COLUMNS


def preview_matches(fixtures: DataFrame, n: int = 6, columns: list[str] | None = None) -> DataFrame:
    """The ``n`` fixtures with the smallest ``match_id`` (load order)."""
    cols = list(columns) if columns else [c for c in FIXTURE_COLUMNS if c in fixtures.columns]
    if "match_id" not in cols:
        top = fixtures.orderBy("match_id").limit(n)
        return top.select(*cols)
    return fixtures.select(*cols).orderBy("match_id").limit(n)


def league_match_counts(fixtures: DataFrame) -> DataFrame:
    """Fixtures per (league, league_id), played or not, sorted by league."""
    return (fixtures.groupBy("league", "league_id").agg(F.count(F.lit(1)).alias("num_matches"))
            .orderBy("league", "league_id"))


def team_rating_history(fixtures: DataFrame, team: str | Column) -> DataFrame:
    """One club's rating at every fixture it played, home or away.

    ``team_num`` and ``spi_num`` are '1' for the home side and '2' for the
    away side. A fixture naming the club on both sides gives two rows.
    """
    t = F.lit(team) if isinstance(team, str) else team

    def side(num: str) -> DataFrame:
        return fixtures.filter(F.col("team" + num) == t).select(
            "match_id", "date", F.lit(num).alias("team_num"), t.alias("team"),
            F.lit(num).alias("spi_num"), F.col("spi" + num).alias("spi"))

    return side("1").unionByName(side("2"))


def matches_by_month(fixtures: DataFrame) -> DataFrame:
    """Fixtures per calendar year and month; empty months are absent."""
    counts = fixtures.groupBy(F.year("date").alias("year"), F.month("date").alias("month_num")) \
        .agg(F.count(F.lit(1)).alias("n"))
    return counts.select("year", "month_num", month_abbreviation(F.col("month_num")).alias("month"), "n")


def month_totals(fixtures: DataFrame) -> DataFrame:
    """Fixtures per calendar month summed over all years."""
    counts = fixtures.groupBy(F.month("date").alias("month_num")).agg(F.count(F.lit(1)).alias("n"))
    return counts.select("month_num", month_abbreviation(F.col("month_num")).alias("month"), "n")


def uneven_schedules(played: DataFrame) -> DataFrame:
    """League seasons whose teams played unequal numbers of matches."""
    games = played.groupBy("league", "season", "team").agg(team_match_count().alias("games"))
    return (games.groupBy("league", "season")
            .agg(F.max("games").alias("max_team_gms"), F.min("games").alias("min_team_gms"))
            .filter(F.col("max_team_gms") != F.col("min_team_gms")))


def league_season_team_counts(tidy: DataFrame) -> DataFrame:
    """Clubs, fixtures, played fixtures and goals per league season.

    Counted from the home row of each fixture plus, for clubs, both rows; a
    fixture is played when either side's score is present. Goals are summed
    over the rows with the scorer's own score, as in the played rows.
    """
    is_home = F.col("home") == 1
    played_fixture = F.col("score").isNotNull() | F.col("opp_score").isNotNull()
    agg = tidy.groupBy("league", "season").agg(
        F.count_distinct("team").alias("teams"),
        F.count(F.when(is_home, F.lit(1))).alias("fixtures"),
        F.count(F.when(is_home & played_fixture, F.lit(1))).alias("played"),
        sum_or_zero("score").alias("goals"),
    )
    return agg.withColumn(
        "goals_per_played",
        F.when(F.col("played") > 0, F.col("goals").cast("double") / F.col("played")))


def approx_distinct_teams(fixtures: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Fixtures per competition, exact, and an HLL estimate of its clubs.

    Each fixture contributes its two club names to a mergeable HyperLogLog
    sketch; small counts are kept exactly in the sketch's list mode and larger
    ones carry a relative error near ``1.04 / sqrt(2 ** lg_config_k)``.
    """
    names = fixtures.select("league", "league_id", F.col("team1").alias("team"),
                            F.lit(1).alias("is_fixture")) \
        .unionByName(fixtures.select("league", "league_id", F.col("team2").alias("team"),
                                     F.lit(0).alias("is_fixture")))
    return names.groupBy("league", "league_id").agg(
        F.sum("is_fixture").cast("long").alias("n_fixtures"),
        F.hll_sketch_estimate(F.hll_sketch_agg("team", lg_config_k)).alias("approx_teams"),
    )
