"""Jobs that give a first look at the fixture table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import explore
from touchline.plans import base


def preview_matches(spark: SparkSession, data_dir: str, n: int = 6,
                    columns: list[str] | None = None) -> DataFrame:
    """The first ``n`` fixtures in load order."""
    return explore.preview_matches(base.fixtures(spark, data_dir), n, columns)


def league_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixtures per competition, sorted by name."""
    return explore.league_match_counts(base.fixtures(spark, data_dir))


def team_rating_history(spark: SparkSession, data_dir: str, team: str | None = None) -> DataFrame:
    """One club's rating at every fixture; by default the home club of the
    first fixture in load order, found by a scalar subquery."""
    f = base.fixtures(spark, data_dir)
    chosen = team if team is not None else f.orderBy("match_id").limit(1).select("team1").scalar()
    return explore.team_rating_history(f, chosen)


def matches_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixtures per calendar year and month."""
    return explore.matches_by_month(base.fixtures(spark, data_dir))


def month_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixtures per calendar month over all years."""
    return explore.month_totals(base.fixtures(spark, data_dir))


def uneven_schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """League seasons whose teams played unequal numbers of matches."""
    return explore.uneven_schedules(base.played(spark, data_dir))


def league_season_team_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clubs, fixtures and goals per league season."""
    return explore.league_season_team_counts(base.tidy(spark, data_dir))


def approx_distinct_teams_per_league(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixtures and an approximate club count per competition."""
    return explore.approx_distinct_teams(base.fixtures(spark, data_dir))
