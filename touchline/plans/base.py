"""Shared inputs of the jobs: the fixture table and its team-match views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import sides, status
from touchline.sources.tables import read_table

# The day results of the stored snapshot are known up to. Fixtures dated after
# it and still unscored are upcoming. Pass ``as_of=None`` to use today.
DEFAULT_AS_OF = "2022-03-13"


def fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fixtures")


def fixtures_with_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return sides.with_season(fixtures(spark, data_dir))


def tidy(spark: SparkSession, data_dir: str) -> DataFrame:
    return sides.tidy_team_matches(fixtures(spark, data_dir))


def played(spark: SparkSession, data_dir: str) -> DataFrame:
    return status.played_matches(tidy(spark, data_dir))


def upcoming(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return status.upcoming_matches(tidy(spark, data_dir), as_of)


def completed(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = tidy(spark, data_dir)
    return status.completed_season_matches(status.played_matches(t), status.upcoming_matches(t, as_of))
