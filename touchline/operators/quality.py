"""Data checks and repair of the fixture table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.schema import FIXTURE_COLUMNS, FIRST_SEASON_YEAR, LAST_SEASON_YEAR, SEASON_START_MONTH
from touchline.sources.workspace import run_dir

# Columns that identify one fixture; rows equal in all of them are copies.
FIXTURE_IDENTITY = ["date", "league_id", "team1", "team2"]
# Repeated fixtures that are sent to every executor at most, about 150 MB.
MOST_SENT = 1_000_000


def first_copies(fixtures: DataFrame) -> DataFrame:
    """Smallest ``match_id`` of each group of repeated fixtures.

    A hash aggregate with map-side combining: even a group of copies holding a
    large share of all rows reaches the shuffle as one row per partition.
    """
    return fixtures.groupBy(*FIXTURE_IDENTITY).agg(F.min("match_id").alias("match_id"))


def dedupe_fixtures(fixtures: DataFrame) -> DataFrame:
    """One row per fixture: the copy with the smallest ``match_id``.

    Only fixtures that are repeated, usually few, are looked up again. They
    are stored first and counted. Up to ``MOST_SENT`` are broadcast, so that no
    full row is shuffled.
    """
    spark = fixtures.sparkSession
    path = run_dir(spark, "repeated-fixtures")
    repeated = (fixtures.groupBy(*FIXTURE_IDENTITY).agg(F.min("match_id").alias("_first"), F.count("*").alias("_copies"))
                .where("_copies > 1").select(*[F.col(c).alias(f"_{c}") for c in FIXTURE_IDENTITY], "_first"))
    repeated.write.parquet(path)
    stored = spark.read.schema(repeated.schema).parquet(path)
    if stored.count() <= MOST_SENT:
        stored = F.broadcast(stored)
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in FIXTURE_IDENTITY]
    return (fixtures.join(stored, same, "left")
            .where("_first is null or match_id = _first").select(*FIXTURE_COLUMNS))


def fixture_quality_checks(fixtures: DataFrame, probability_tolerance: float = 0.001) -> DataFrame:
    """One row per fixture row and failed check, naming the check."""
    season_start = F.make_date(F.lit(FIRST_SEASON_YEAR), F.lit(SEASON_START_MONTH), F.lit(1))
    season_end = F.make_date(F.lit(LAST_SEASON_YEAR + 1), F.lit(SEASON_START_MONTH), F.lit(1))
    probs = [F.col("prob1"), F.col("prob2"), F.col("probtie")]
    all_probs = probs[0].isNotNull() & probs[1].isNotNull() & probs[2].isNotNull()
    checks = {
        "half_scored": F.col("score1").isNull() != F.col("score2").isNull(),
        "null_probability": ~all_probs,
        "probability_sum": all_probs & (F.abs(probs[0] + probs[1] + probs[2] - 1) > probability_tolerance),
        "self_match": F.col("team1") == F.col("team2"),
        "no_season": (F.col("date") < season_start) | (F.col("date") >= season_end),
    }
    flags = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks.items()])
    row_checks = fixtures.select("match_id", F.explode(F.array_compact(flags)).alias("failed_check"))
    repeated = (fixtures.select("match_id")
                .join(first_copies(fixtures).select("match_id"), "match_id", "left_anti")
                .select("match_id", F.lit("repeated_fixture").alias("failed_check")))
    return row_checks.unionByName(repeated)
