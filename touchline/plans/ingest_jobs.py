"""Jobs that load downloads and rating lists into dated snapshots.

Each job writes under ``root`` (by default a new folder under the cluster's
shared checkpoint folder) and returns the snapshot read back by its date, so
that the result is what later runs will read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from touchline.plans import base
from touchline.schema import (
    CLUB_RATING_SCHEMA,
    FIXTURE_SCHEMA,
    NATION_RATING_SCHEMA,
)
from touchline.operators import standings
from touchline.sources import csv_files, match_lines, snapshots, workspace
from touchline.sources.tables import read_table

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("reason", T.StringType()),
])


def _ingest(spark: SparkSession, data_dir: str, load_date, root: str | None) -> str:
    out = root or workspace.run_dir(spark, "match-ingest")
    match_lines.store_match_ingest(read_table(spark, data_dir, "match_csv_lines"), out, load_date)
    return out


def ingest_match_files(spark: SparkSession, data_dir: str, load_date=base.DEFAULT_AS_OF,
                       root: str | None = None) -> DataFrame:
    """Parse raw download lines into typed fixture rows numbered in file order,
    store them (and the quarantine) as the snapshot of ``load_date`` and read
    the rows back."""
    out = _ingest(spark, data_dir, load_date, root)
    return snapshots.read_snapshot(spark, f"{out}/fixtures", load_date, FIXTURE_SCHEMA)


def match_line_quarantine(spark: SparkSession, data_dir: str, load_date=base.DEFAULT_AS_OF,
                          root: str | None = None) -> DataFrame:
    """Lines of the downloads that failed validation, stored as the quarantine of
    ``load_date`` and read back. Valid lines are neither numbered nor stored."""
    out = root or workspace.run_dir(spark, "match-quarantine")
    parsed = match_lines.stored_parse(read_table(spark, data_dir, "match_csv_lines"))
    snapshots.write_snapshot(match_lines.quarantined_lines(parsed), f"{out}/quarantine", load_date)
    return snapshots.read_snapshot(spark, f"{out}/quarantine", load_date, QUARANTINE_SCHEMA) \
        .drop("snapshot_date")


def write_match_snapshot(spark: SparkSession, data_dir: str, as_of=base.DEFAULT_AS_OF,
                         root: str | None = None) -> DataFrame:
    """Store the fixture table as the snapshot of ``as_of`` and read it back."""
    out = root or workspace.run_dir(spark, "fixtures")
    snapshots.write_snapshot(base.fixtures(spark, data_dir), out, as_of)
    return snapshots.read_snapshot(spark, out, as_of, FIXTURE_SCHEMA)


def ingest_club_rankings(spark: SparkSession, data_dir: str, as_of=base.DEFAULT_AS_OF,
                         root: str | None = None) -> DataFrame:
    """Store the club rating list as the snapshot of ``as_of`` and read it back."""
    out = root or workspace.run_dir(spark, "club-ratings")
    snapshots.write_snapshot(read_table(spark, data_dir, "club_ratings"), out, as_of)
    return snapshots.read_snapshot(spark, out, as_of, CLUB_RATING_SCHEMA)


def ingest_nation_rankings(spark: SparkSession, data_dir: str, as_of=base.DEFAULT_AS_OF,
                           root: str | None = None) -> DataFrame:
    """Store the national team rating list as the snapshot of ``as_of`` and read it back."""
    out = root or workspace.run_dir(spark, "nation-ratings")
    snapshots.write_snapshot(read_table(spark, data_dir, "nation_ratings"), out, as_of)
    return snapshots.read_snapshot(spark, out, as_of, NATION_RATING_SCHEMA)


def load_downloads(spark: SparkSession, matches: str, clubs: str, nations: str, root: str, load_date) -> None:
    """Load downloaded CSV files into snapshots of ``load_date`` under ``root``: match files (with their
    quarantine) and the club and national rating lists. A rerun replaces that date only."""
    rows, bad = csv_files.read_matches(spark, matches)
    for name, table in {"fixtures": rows, "quarantine": bad,
                        "club_ratings": csv_files.read_rankings(spark, clubs, CLUB_RATING_SCHEMA),
                        "nation_ratings": csv_files.read_rankings(spark, nations, NATION_RATING_SCHEMA)}.items():
        snapshots.write_snapshot(table, f"{root}/{name}", load_date)


def stored_season_standings(spark: SparkSession, root: str, load_date) -> DataFrame:
    """Final tables of the league seasons completed by ``load_date``, from the fixtures stored that day."""
    return standings.season_standings(base.completed(spark, snapshots.StoredDay(root, load_date), load_date))
