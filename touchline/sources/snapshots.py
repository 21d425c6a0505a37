"""Dated snapshots and the season-partitioned team-match store.

A snapshot root holds one Parquet partition per load date
(``snapshot_date=YYYY-MM-DD``). A rerun for the same date replaces that date's
folder, and other dates stay intact. Reading pins one date, which Spark prunes to that partition.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class StoredDay:
    """The tables stored under ``root`` on one load date. Every job takes it in place of a data folder, and
    then reads that day's snapshots."""

    root: str
    load_date: str | dt.date


def with_snapshot_schema(schema: T.StructType) -> T.StructType:
    """``schema`` with a trailing ``snapshot_date`` column."""
    return T.StructType(list(schema.fields) + [T.StructField("snapshot_date", T.DateType())])


def write_snapshot(df: DataFrame, root: str, as_of: str | dt.date) -> None:
    """Store ``df`` as the snapshot of ``as_of`` under ``root``.

    That date's folder is replaced, also by an empty snapshot; others stay.
    """
    df.drop("snapshot_date").write.mode("overwrite").parquet(f"{root}/snapshot_date={as_of}")


def read_snapshot(spark: SparkSession, root: str, as_of: str | dt.date,
                  schema: T.StructType) -> DataFrame:
    """Read the snapshot of ``as_of``; ``schema`` excludes ``snapshot_date``.

    The date filter prunes the scan to that one partition. A date never written
    yields no rows.
    """
    full = with_snapshot_schema(schema)
    df = spark.read.schema(full).option("basePath", root).parquet(root)
    return df.filter(F.col("snapshot_date") == F.lit(str(as_of)).cast("date"))


def write_tidy(tidy: DataFrame, path: str) -> None:
    """Store team-match rows partitioned by season; a null season goes to
    Spark's default partition and reads back as null."""
    tidy.write.mode("overwrite").partitionBy("season").parquet(path)


def read_tidy(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a season-partitioned team-match store with its schema."""
    return spark.read.schema(schema).parquet(path)
