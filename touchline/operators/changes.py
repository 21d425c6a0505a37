"""What a new download changes in the stored fixtures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.seasons import season_label
from touchline.operators.quality import dedupe_fixtures
from touchline.schema import RAW_FIXTURE_COLUMNS

FIXTURE_KEYS = ["league_id", "season", "team1", "team2", "meeting"]
# Rows of one fixture agree in its keys, so only the other columns can differ.
COMPARED_COLUMNS = [c for c in RAW_FIXTURE_COLUMNS if c not in FIXTURE_KEYS]


def _numbered(fixtures: DataFrame, side: str) -> DataFrame:
    """Each fixture once, with its season and the number of the meeting in it, and the compared columns as ``side``.

    ``_pair`` is a hash of the keys that comes before them, so that sorting seldom has to compare names.
    """
    clubs = FIXTURE_KEYS[:-1]
    pair = Window.partitionBy("_pair", *clubs).orderBy(F.asc_nulls_last("date"))
    return (dedupe_fixtures(fixtures).withColumn("season", season_label("date"))
            .withColumn("_pair", F.xxhash64(*clubs))
            .withColumn("meeting", F.row_number().over(pair))
            .select("_pair", *FIXTURE_KEYS, F.struct(*COMPARED_COLUMNS).alias(side)))


def download_changes(stored: DataFrame, downloaded: DataFrame) -> DataFrame:
    """Fixtures that differ between two fixture tables: 'new', 'gone' or 'changed', and in which columns.

    A fixture is known by its league, season and clubs, and by its number among the meetings of these clubs
    in date order, so it stays the same if its date moves within the season. Repeats (equal in date, league
    and clubs) count once, nulls equal each other, and text is compared exactly. Both tables meet in one
    aggregation, which keeps rows with nulls together.
    """
    both = (_numbered(stored, "old").unionByName(_numbered(downloaded, "new"), allowMissingColumns=True)
            .groupBy("_pair", *FIXTURE_KEYS).agg(F.first("old", ignorenulls=True).alias("old"), F.first("new", ignorenulls=True).alias("new")))
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in COMPARED_COLUMNS]))
    change = F.when(F.col("old").isNull(), "new").when(F.col("new").isNull(), "gone").otherwise("changed")
    none = F.array().cast("array<string>")
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        *FIXTURE_KEYS, change.alias("change"), F.when(change == "changed", differing).otherwise(none).alias("changed_columns"),
        F.col("old.date").alias("old_date"), F.col("new.date").alias("new_date"))
