"""Incremental ingest of raw match download lines.

Lines are parsed with the same per-line rules as the batch ingest. A stream
is known by its checkpoint folder. Each micro-batch numbers its valid lines in
file order, from a start given by the stream and the batch id, so ids are
unique without any shared counter. Rows and quarantined lines are written into
partitions keyed by load date, stream and batch id; a batch replayed after a
failure overwrites exactly its own partitions, so a restart from the checkpoint
neither loses nor duplicates a line, and several streams can load one date.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.schema import FIXTURE_SCHEMA, MATCH_LINE_SCHEMA, RAW_FIXTURE_COLUMNS
from touchline.sources import match_lines
from touchline.sources.snapshots import with_snapshot_schema

# Files of one micro-batch at most, and rows for which it has ids.
BATCH_FILES = 1_000
_BATCH_IDS = 1 << 32


def stream_name(checkpoint: str) -> str:
    """A short name for the stream with this checkpoint folder, the same after every restart."""
    return hashlib.sha256(checkpoint.rstrip("/").encode()).hexdigest()[:15]


def first_match_id(stream: str, batch_id: int) -> int:
    """Where a batch's ids start. Streams start at 60-bit hashes, so those of two overlap about once in a
    million pairs of streams with a thousand batches each."""
    return (int(stream, 16) + batch_id * _BATCH_IDS) % (1 << 62)


def _write_batch(root: str, load_date, stream: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # Parsed once and kept where every executor can read it until the next batch.
        parsed = f"{root}/parsed/{stream}"
        batch.write.mode("overwrite").parquet(parsed)
        batch = batch.sparkSession.read.schema(batch.schema).parquet(parsed)
        valid = batch.filter((F.col("kind") == "data") & F.col("reason").isNull())
        numbered = match_lines.number_in_order(valid.select("file_name", "line_no", *RAW_FIXTURE_COLUMNS))
        rows = numbered.select((F.col("match_id") + F.lit(first_match_id(stream, batch_id))).alias("match_id"),
                               *RAW_FIXTURE_COLUMNS)
        for df, name in ((rows, "fixtures"), (match_lines.quarantined_lines(batch), "quarantine")):
            (df.withColumn("snapshot_date", F.lit(str(load_date)).cast("date"))
             .withColumn("stream", F.lit(f"s{stream}")).withColumn("batch_id", F.lit(batch_id).cast("long"))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("snapshot_date", "stream", "batch_id").parquet(f"{root}/{name}"))
    return write


def run_match_ingest(spark: SparkSession, source: str, root: str, load_date, checkpoint: str,
                     file_glob: str | None = None, max_files_per_trigger: int = BATCH_FILES) -> None:
    """Ingest every line file available under ``source`` into ``root``."""
    reader = spark.readStream.schema(MATCH_LINE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    parsed = match_lines.parse_match_lines(reader.parquet(source))
    query = (parsed.writeStream.option("checkpointLocation", checkpoint)
             .foreachBatch(_write_batch(root, load_date, stream_name(checkpoint)))
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def read_ingested_rows(spark: SparkSession, root: str, load_date) -> DataFrame:
    """Typed rows ingested for ``load_date``, with ``match_id``."""
    schema = T.StructType(list(with_snapshot_schema(FIXTURE_SCHEMA).fields)
                          + [T.StructField("stream", T.StringType()), T.StructField("batch_id", T.LongType())])
    df = spark.read.schema(schema).option("basePath", f"{root}/fixtures").parquet(f"{root}/fixtures")
    return df.filter(F.col("snapshot_date") == F.lit(str(load_date)).cast("date")).drop("stream", "batch_id")


def read_quarantine(spark: SparkSession, root: str, load_date) -> DataFrame:
    """Quarantined lines for ``load_date``."""
    schema = T.StructType([
        T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()), T.StructField("reason", T.StringType()),
        T.StructField("snapshot_date", T.DateType()), T.StructField("stream", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ])
    df = spark.read.schema(schema).option("basePath", f"{root}/quarantine").parquet(f"{root}/quarantine")
    return df.filter(F.col("snapshot_date") == F.lit(str(load_date)).cast("date")) \
        .select("file_name", "line_no", "line", "reason")
