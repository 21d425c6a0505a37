"""League tables kept current as fixture rows arrive.

The running totals per (league, season, team) live in Spark's state store,
checkpointed with the stream's offsets, so a restart resumes exactly after the
last committed batch: nothing is lost or counted twice. Every batch adds the
new totals of the teams it changed to the output table, and now and then a copy
of the whole table, from which readers start. Both are keyed by batch id, so a
replayed batch overwrites its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.functions.aggregates import sum_or_zero
from touchline.operators import sides, status
from touchline.schema import FIXTURE_SCHEMA

LIVE_COLUMNS = ["league", "season", "team", "game_played", "points", "goal_diff"]


def live_totals(fixture_rows: DataFrame) -> DataFrame:
    """Games, points and goal difference per team and league season over the
    played team-match rows of ``fixture_rows`` (batch or streaming)."""
    played = status.played_matches(sides.tidy_team_matches(fixture_rows))
    return played.groupBy("league", "season", "team").agg(
        F.count(F.lit(1)).alias("game_played"),
        F.sum("match_points").cast("long").alias("points"),
        sum_or_zero("diff_score").alias("goal_diff"),
    )


#: Batches after which the whole table is written again.
WHOLE_EVERY = 20


def _write_changes(table: str, whole_every: int):
    def put(rows: DataFrame, kind: str, batch_id: int) -> None:
        rows.select(*LIVE_COLUMNS).write.mode("overwrite").parquet(f"{table}/kind={kind}/version={batch_id}")

    def write(batch: DataFrame, batch_id: int) -> None:
        put(batch, "changes", batch_id)
        if batch_id and batch_id % whole_every == 0:
            put(read_live_standings(batch.sparkSession, table, up_to=batch_id), "whole", batch_id)
    return write


def run_live_standings(spark: SparkSession, source: str, table: str, checkpoint: str,
                       file_glob: str | None = None, max_files_per_trigger: int | None = None,
                       whole_every: int = WHOLE_EVERY) -> None:
    """Process every fixture file available under ``source`` and update
    ``table``; rerunning with the same ``checkpoint`` continues from where the
    previous run stopped."""
    reader = spark.readStream.schema(FIXTURE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    totals = live_totals(reader.parquet(source))
    query = (totals.writeStream.outputMode("update")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(_write_changes(table, whole_every))
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def read_live_standings(spark: SparkSession, table: str, up_to: int | None = None) -> DataFrame:
    """The live table after its latest batch, or after batch ``up_to``: the last whole copy and the changes
    since. Older files are skipped by their folder names."""
    schema = T.StructType([
        T.StructField("league", T.StringType()), T.StructField("season", T.StringType()),
        T.StructField("team", T.StringType()), T.StructField("game_played", T.LongType()),
        T.StructField("points", T.LongType()), T.StructField("goal_diff", T.LongType()),
        T.StructField("kind", T.StringType()), T.StructField("version", T.LongType()),
    ])
    df = spark.read.schema(schema).parquet(table)
    if up_to is not None:
        # A whole copy of this very batch can be left from a run that was stopped.
        df = df.filter((F.col("version") < up_to) | (F.col("version") == up_to) & (F.col("kind") == "changes"))
    whole = df.filter("kind = 'whole'").agg(F.max("version")).first()[0]
    if whole is not None:
        df = df.filter((F.col("version") > whole) | (F.col("version") == whole) & (F.col("kind") == "whole"))
    latest = F.max_by(F.struct("game_played", "points", "goal_diff"), "version").alias("t")
    return df.groupBy("league", "season", "team").agg(latest).select("league", "season", "team", "t.*")
