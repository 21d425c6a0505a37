"""Read the stored input tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from touchline.schema import TABLE_SCHEMAS
from touchline.sources.snapshots import StoredDay, read_snapshot


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` (one Parquet file or folder) under ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def stream_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` for a stream, which takes a single file only as the match of a pattern.

    The pattern matches nothing but this table, be it one file or a folder of files."""
    return table_path(data_dir, f"{{{name}}}")


def read_table(spark: SparkSession, data_dir: str | StoredDay, name: str) -> DataFrame:
    """Read a stored table with its declared schema, so that types never
    depend on the files and the scan reads only the columns a query uses.
    ``data_dir`` is a folder of tables or one load date's snapshots."""
    if isinstance(data_dir, StoredDay):
        return read_snapshot(spark, f"{data_dir.root}/{name}", data_dir.load_date, TABLE_SCHEMAS[name]).drop("snapshot_date")
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))
