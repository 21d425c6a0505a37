"""Jobs that rebuild league tables, title margins and running totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import forecasts, standings
from touchline.plans import base


def season_standings(spark: SparkSession, data_dir: str, as_of=base.DEFAULT_AS_OF) -> DataFrame:
    """Final table of every completed league season (position by points, then name)."""
    return standings.season_standings(base.completed(spark, data_dir, as_of))


def standings_goal_diff_tiebreak(spark: SparkSession, data_dir: str,
                                 as_of=base.DEFAULT_AS_OF) -> DataFrame:
    """Final tables with equal points split by goal difference, then name."""
    return standings.season_standings(base.completed(spark, data_dir, as_of), tiebreak="goal_diff")


def league_table(spark: SparkSession, data_dir: str, as_of=base.DEFAULT_AS_OF,
                 league: str = "Barclays Premier League", season: str = "2017-18") -> DataFrame:
    """One league season's final table in display order."""
    return standings.league_table(season_standings(spark, data_dir, as_of), league, season)


def title_margins(spark: SparkSession, data_dir: str, as_of=base.DEFAULT_AS_OF) -> DataFrame:
    """Champions of completed league seasons and their points margins."""
    return standings.title_margins(season_standings(spark, data_dir, as_of))


def standings_as_of_date(spark: SparkSession, data_dir: str, on_date=base.DEFAULT_AS_OF) -> DataFrame:
    """League tables as they stood on ``on_date``, open seasons included."""
    return standings.standings_as_of(base.played(spark, data_dir), on_date)


def cumulative_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running points of each team through each league season."""
    return standings.cumulative_points(base.played(spark, data_dir))


def big_league_matches(spark: SparkSession, data_dir: str, as_of=base.DEFAULT_AS_OF) -> DataFrame:
    """Completed-season rows of the six big leagues."""
    return forecasts.big_league_matches(base.completed(spark, data_dir, as_of))


def completed_league_seasons(spark: SparkSession, data_dir: str, as_of=base.DEFAULT_AS_OF) -> DataFrame:
    """Sorted labels of the completed big-league seasons."""
    return forecasts.completed_league_seasons(big_league_matches(spark, data_dir, as_of))


def team_performance(spark: SparkSession, data_dir: str, as_of=base.DEFAULT_AS_OF) -> DataFrame:
    """Actual against expected win rate per team in completed big-league seasons."""
    completed = base.completed(spark, data_dir, as_of)
    return forecasts.team_performance(forecasts.big_league_matches(completed),
                                      standings.season_standings(completed))
