"""Jobs that gather or compare whole fixture tables: the season report, changes of a download, what was
known before each match, and team strengths."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import changes, previews, strengths
from touchline.plans import base, explore_jobs, forecast_jobs, ingest_jobs, tables, team_rows
from touchline.sources import snapshots, workspace


def attack_defence_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attack and defence strength of every team in every league season."""
    return strengths.attack_defence(base.fixtures_with_season(spark, data_dir))


def pre_match_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was known of both clubs before each fixture."""
    return previews.pre_match_table(base.fixtures(spark, data_dir), base.tidy(spark, data_dir))


def download_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixtures that the downloaded lines add to the stored table, lack, move or change."""
    return changes.download_changes(base.fixtures(spark, data_dir), ingest_jobs.ingest_match_files(spark, data_dir))


def league_season_report(spark: SparkSession, data_dir: str, load_date: str = base.DEFAULT_AS_OF,
                         root: str | None = None) -> DataFrame:
    """Store the fixtures as the snapshot of ``load_date``, run the match report on that snapshot, and
    return its main figures, one row per league season."""
    out = root or workspace.run_dir(spark, "report")
    snapshots.write_snapshot(base.fixtures(spark, data_dir), f"{out}/fixtures", load_date)
    day = snapshots.StoredDay(out, load_date)
    # Names are compared in binary order; nulls are left out.
    teams = tables.team_performance(spark, day, load_date).where("win_pct_diff is not null").groupBy("league", "season").agg(
        F.min_by("team", F.struct(-F.col("win_pct_diff"), "team")).alias("overperformer"),
        F.min_by("team", F.struct("win_pct_diff", "team")).alias("underperformer"))
    parts = [
        team_rows.season_completion_status(spark, day, load_date).withColumn("complete", F.col("complete_global")),
        explore_jobs.uneven_schedules(spark, day),
        tables.title_margins(spark, day, load_date).withColumnRenamed("team", "champion"),
        forecast_jobs.home_win_calibration(spark, day),
        teams]
    wanted = ["played", "complete", "max_team_gms", "min_team_gms", "champion", "pts_ahead", "med_win_prob", "actual_win_home",
              "act_less_exp", "overperformer", "underperformer"]
    rows = [p.select("league", "season", *[c for c in wanted if c in p.columns]) for p in parts]
    # Each part has one row a league season at most; grouping keeps null seasons together.
    return (reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rows)
            .groupBy("league", "season").agg(*[F.max(c).alias(c) for c in wanted]))
