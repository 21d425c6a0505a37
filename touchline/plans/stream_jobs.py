"""Streaming jobs run over the stored tables as their source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.plans import base
from touchline.schema import RAW_FIXTURE_COLUMNS
from touchline.sources import workspace
from touchline.sources.tables import stream_path
from touchline.streaming import live_standings, match_ingest


def streaming_live_standings(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream the fixture table into live league tables and read the latest."""
    out = root or workspace.run_dir(spark, "live-standings")
    live_standings.run_live_standings(spark, stream_path(data_dir, "fixtures"), f"{out}/table", f"{out}/checkpoint")
    return live_standings.read_live_standings(spark, f"{out}/table")


def streaming_match_ingest(spark: SparkSession, data_dir: str, load_date=base.DEFAULT_AS_OF,
                           root: str | None = None) -> DataFrame:
    """Stream the raw download lines into typed rows and a quarantine; return
    the typed rows of ``load_date`` (ids are unique but not positions)."""
    out = root or workspace.run_dir(spark, "match-ingest-stream")
    match_ingest.run_match_ingest(spark, stream_path(data_dir, "match_csv_lines"), out, load_date, f"{out}/checkpoint")
    rows = match_ingest.read_ingested_rows(spark, out, load_date)
    return rows.select(*RAW_FIXTURE_COLUMNS, "snapshot_date")
