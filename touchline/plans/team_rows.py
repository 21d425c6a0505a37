"""Jobs that reshape fixtures into side and team-match rows and split them by
status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


from touchline.operators import sides, status
from touchline.plans import base
from touchline.schema import TIDY_COLUMNS
from touchline.sources import snapshots, workspace


def match_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home and away side rows of every fixture."""
    return sides.all_match_sides(base.fixtures(spark, data_dir))


def team_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two team-match rows per fixture."""
    return sides.team_matches(base.fixtures(spark, data_dir))


def team_matches_null_unplayed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team-match rows where unscored fixtures have no result and no points."""
    return sides.team_matches(base.fixtures(spark, data_dir), null_unplayed=True)


def pair_side_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team-match rows built by pairing a home-side table with an away-side table."""
    f = base.fixtures(spark, data_dir)
    return sides.pair_sides(sides.match_sides(f, 1), sides.match_sides(f, 0))


def match_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixture rows with their season label."""
    return base.fixtures_with_season(spark, data_dir)


def tidy_team_matches(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Store the labelled team-match rows partitioned by season and read them
    back; ``path`` defaults to a new folder under the shared folder."""
    out = path or workspace.run_dir(spark, "tidy")
    snapshots.write_tidy(base.tidy(spark, data_dir), out)
    stored = snapshots.read_tidy(spark, out, base.tidy(spark, data_dir).schema)
    return stored.select(*TIDY_COLUMNS)


def played_team_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team-match rows with the team's own score known."""
    return base.played(spark, data_dir)


def upcoming_team_matches(spark: SparkSession, data_dir: str, as_of=base.DEFAULT_AS_OF) -> DataFrame:
    """Team-match rows of unplayed fixtures dated after ``as_of``."""
    return base.upcoming(spark, data_dir, as_of)


def completed_season_team_matches(spark: SparkSession, data_dir: str,
                                  as_of=base.DEFAULT_AS_OF) -> DataFrame:
    """Played rows of seasons without an upcoming fixture in any league."""
    return base.completed(spark, data_dir, as_of)


def completed_per_league_team_matches(spark: SparkSession, data_dir: str,
                                      as_of=base.DEFAULT_AS_OF) -> DataFrame:
    """Played rows of league seasons without an upcoming fixture in that league."""
    t = base.tidy(spark, data_dir)
    return status.completed_per_league_matches(status.played_matches(t),
                                               status.upcoming_matches(t, as_of))


def season_completion_status(spark: SparkSession, data_dir: str,
                             as_of=base.DEFAULT_AS_OF) -> DataFrame:
    """Played, upcoming and unresolved fixtures and completeness per league season."""
    return status.season_completion_status(base.fixtures_with_season(spark, data_dir), as_of)


