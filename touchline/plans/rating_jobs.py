"""Jobs over the rating lists and the quality of the fixture table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import quality, ratings
from touchline.plans import base
from touchline.schema import FIXTURE_COLUMNS, FIXTURE_SCHEMA
from touchline.sources import snapshots, workspace
from touchline.sources.tables import read_table


def fixture_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fixture row that fails a data check, once per failed check."""
    return quality.fixture_quality_checks(base.fixtures(spark, data_dir))


def dedupe_fixtures(spark: SparkSession, data_dir: str, as_of=base.DEFAULT_AS_OF,
                    root: str | None = None) -> DataFrame:
    """Store the fixture table with each repeated fixture kept once as the
    snapshot of ``as_of`` and read it back."""
    out = root or workspace.run_dir(spark, "fixtures-deduped")
    snapshots.write_snapshot(quality.dedupe_fixtures(base.fixtures(spark, data_dir)), out, as_of)
    return snapshots.read_snapshot(spark, out, as_of, FIXTURE_SCHEMA).select(*FIXTURE_COLUMNS)


def club_rating_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clubs with fixtures but no rating, and rated clubs without fixtures."""
    return ratings.club_rating_coverage(base.fixtures(spark, data_dir),
                                        read_table(spark, data_dir, "club_ratings"))


def spi_vs_club_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rated club's latest match rating beside its list rating."""
    return ratings.spi_vs_club_rating(base.fixtures(spark, data_dir),
                                      read_table(spark, data_dir, "club_ratings"))


def league_strength_from_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leagues ranked by the mean rating of their clubs."""
    return ratings.league_strength(read_table(spark, data_dir, "club_ratings"))


def rank_movers(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Clubs that climbed or fell furthest in the rating list."""
    return ratings.rank_movers(read_table(spark, data_dir, "club_ratings"), k)


def nation_ratings_by_confed(spark: SparkSession, data_dir: str) -> DataFrame:
    """National team ratings per confederation."""
    return ratings.nation_ratings_by_confed(read_table(spark, data_dir, "nation_ratings"))
