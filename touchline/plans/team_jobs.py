"""Jobs of per-team statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import team_stats
from touchline.plans import base


def winning_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest winning and unbeaten runs per team and league season."""
    return team_stats.winning_streaks(base.played(spark, data_dir))


def xg_luck_by_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goal difference against expected-goals difference per team and season."""
    return team_stats.xg_luck(base.played(spark, data_dir))


def rest_days_by_team_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days of rest before each played match."""
    return team_stats.rest_days(base.played(spark, data_dir))


def rest_days_win_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Win rate and points per game by days of rest."""
    return team_stats.rest_days_win_rate(base.played(spark, data_dir))


def team_form_last5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points from the previous five league matches before each played match."""
    return team_stats.form_last_n(base.played(spark, data_dir), 5)


def head_to_head_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time record of each pair of clubs that met."""
    return team_stats.head_to_head(base.fixtures(spark, data_dir))


def team_home_away_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points per game at home and away per team and league season."""
    return team_stats.home_away_split(base.played(spark, data_dir))


def rating_change_by_team_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating movement from first to last fixture of each team's league season."""
    return team_stats.rating_change(base.tidy(spark, data_dir))


def results_against_top_teams(spark: SparkSession, data_dir: str, threshold: float = 80.0) -> DataFrame:
    """Results against strong opponents compared with the rest."""
    return team_stats.results_against_top(base.played(spark, data_dir), threshold)
