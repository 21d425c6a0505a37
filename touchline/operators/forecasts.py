"""Forecasts against outcomes: home-win chances, calibration and accuracy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.aggregates import (
    exact_mean,
    mean_if_complete,
    median_if_complete,
    share,
    team_match_count,
)
from touchline.functions.labels import label_pair
from touchline.schema import BIG_LEAGUES

SEASON_KEYS = ["league", "season"]


def _home_summary(played: DataFrame, with_actual: bool) -> DataFrame:
    """Per league season over home rows: count, median and mean of ``prob``.

    Home rows are unique per ``match_id``, so the distinct match count is a
    plain row count: one partially aggregated shuffle instead of two.
    """
    aggs = [
        F.count(F.lit(1)).alias("matches_played"),
        median_if_complete("prob").alias("med_win_prob"),
        mean_if_complete("prob").alias("mean_win_prob"),
    ]
    if with_actual:
        aggs.append(share(F.col("match_result") == "win").alias("actual_win_home"))
    return played.filter(F.col("home") == 1).groupBy(*SEASON_KEYS).agg(*aggs)


def home_win_forecast(played: DataFrame, min_matches: int = 26) -> DataFrame:
    """Median and mean forecast home-win chance per league season.

    Open seasons are included. If any forecast of a group is missing, both the
    median and the mean are null.
    """
    return (_home_summary(played, with_actual=False)
            .filter(F.col("matches_played") >= min_matches)
            .withColumn("league_season", label_pair("league", "season")))


def top_home_forecasts(forecast: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` league seasons with the highest median home-win chance.

    A global top-k: Spark keeps the best ``k`` rows per partition and merges
    them, so no full sort happens.
    """
    return forecast.orderBy(F.desc_nulls_last("med_win_prob"), F.asc("league"),
                            F.asc_nulls_last("season")).limit(k)


def home_win_calibration(played: DataFrame, min_matches: int = 26) -> DataFrame:
    """Actual home-win rate against the median forecast per league season.

    ``act_less_exp`` is the actual rate minus the median forecast.
    """
    summary = _home_summary(played, with_actual=True).filter(F.col("matches_played") >= min_matches)
    return summary.select(
        "league", "season", F.lit(1).alias("home"), "matches_played", "med_win_prob",
        "mean_win_prob", "actual_win_home",
        (F.col("actual_win_home") - F.col("med_win_prob")).alias("act_less_exp"),
    )


def calibration_histogram(calibration: DataFrame, bins: int = 20,
                          value_col: str = "act_less_exp") -> DataFrame:
    """Count values per equal-width bin, bins closed on the right.

    With ``m`` and ``M`` the smallest and largest value, the width is
    ``w = (M - m) / (bins - 1)`` and the origin ``o = w/2 + floor((m - w/2) / w) * w``;
    value ``x`` falls in bin ``max(ceil((x - o) / w) - 1, 0)``. Every bin from 0
    to the largest reached gets a row, empty ones with ``n = 0``. When all
    values are equal there is one bin. The bounds come from one scalar
    subquery, evaluated once and attached to each value, so no join of the
    values with a one-row table is needed.
    """
    values = calibration.select(F.col(value_col).alias("x")).filter(F.col("x").isNotNull())
    bounds = values.agg(F.struct(F.min("x").alias("lo"), F.max("x").alias("hi")).alias("b")).scalar()
    tagged = values.select("x", bounds.alias("_b"))
    lo = F.col("_b.lo")
    w = (F.col("_b.hi") - lo) / F.lit(float(bins - 1))
    origin = w / 2 + F.floor((lo - w / 2) / w) * w
    bin_expr = F.when(w == 0, F.lit(0)).otherwise(
        F.greatest(F.ceil((F.col("x") - origin) / w) - 1, F.lit(0))).cast("int")
    counts = tagged.groupBy(bin_expr.alias("bin")).agg(F.count(F.lit(1)).alias("n"),
                                                       F.first("_b").alias("_b"))
    all_bins = counts.agg(F.max("bin").alias("top"), F.first("_b").alias("_b")).select(
        F.explode(F.sequence(F.lit(0), F.col("top"))).alias("bin"), "_b")
    lower = F.when(w == 0, lo).otherwise(origin + F.col("bin") * w)
    upper = F.when(w == 0, lo).otherwise(origin + F.col("bin") * w + w)
    return (all_bins.join(counts.select("bin", "n"), "bin", "left")
            .select(F.col("bin").cast("int").alias("bin"), lower.alias("lower"), upper.alias("upper"),
                    F.coalesce(F.col("n"), F.lit(0).cast("long")).alias("n")))


def team_performance(big_league_rows: DataFrame, standings: DataFrame,
                     min_matches: int = 16) -> DataFrame:
    """Actual against expected win rate per team in completed league seasons.

    The rows are aggregated per team first and then joined to the standings,
    which are unique on (league, season, team); season nulls match. The
    expected rate is the mean forecast, null when any forecast is missing.
    """
    per_team = big_league_rows.groupBy("league", "season", "team").agg(
        team_match_count().alias("matches_played"),
        mean_if_complete("prob").alias("expected_win_pct"),
        share(F.col("match_result") == "win").alias("actual_win_pct"),
    )
    s = standings.select(F.col("league").alias("s_league"), F.col("season").alias("s_season"),
                         F.col("team").alias("s_team"), "league_position")
    cond = ((per_team["league"] == s["s_league"]) & per_team["season"].eqNullSafe(s["s_season"])
            & (per_team["team"] == s["s_team"]))
    joined = per_team.join(s, cond, "inner")
    return (joined.filter(F.col("matches_played") >= min_matches)
            .select(label_pair("league", "season").alias("league_season"),
                    "league", "season", "team", "league_position", "matches_played",
                    "expected_win_pct", "actual_win_pct",
                    (F.col("actual_win_pct") - F.col("expected_win_pct")).alias("win_pct_diff"),
                    (F.col("league_position") == 1).alias("winner")))


def big_league_matches(completed: DataFrame, leagues: tuple[str, ...] = BIG_LEAGUES) -> DataFrame:
    """Completed-season rows of the named leagues (exact names)."""
    return completed.filter(F.col("league").isin(list(leagues)))


def completed_league_seasons(big_league_rows: DataFrame) -> DataFrame:
    """Sorted distinct ``league season`` labels, a null season written NA."""
    return (big_league_rows.select(label_pair("league", "season").alias("league_season"))
            .distinct().orderBy("league_season"))


def _scored_fixtures(fixtures_with_season: DataFrame) -> DataFrame:
    return fixtures_with_season.filter(F.col("score1").isNotNull() & F.col("score2").isNotNull())


def home_advantage(fixtures_with_season: DataFrame) -> DataFrame:
    """Home win, draw and away win shares and mean goal margin per league
    season, over fixtures with both scores."""
    margin = F.col("score1") - F.col("score2")
    return _scored_fixtures(fixtures_with_season).groupBy(*SEASON_KEYS).agg(
        F.count(F.lit(1)).alias("matches"),
        share(margin > 0).alias("home_win_rate"),
        share(margin == 0).alias("draw_rate"),
        share(margin < 0).alias("away_win_rate"),
        F.avg(margin.cast("double")).alias("mean_goal_margin"),
        exact_mean("prob1").alias("mean_home_forecast"),
    )


def forecast_brier(fixtures_with_season: DataFrame) -> DataFrame:
    """Mean three-way Brier score of the forecasts per league season."""
    rows = _scored_fixtures(fixtures_with_season).filter(
        F.col("prob1").isNotNull() & F.col("probtie").isNotNull() & F.col("prob2").isNotNull())
    h = F.when(F.col("score1") > F.col("score2"), 1.0).otherwise(0.0)
    t = F.when(F.col("score1") == F.col("score2"), 1.0).otherwise(0.0)
    a = F.when(F.col("score1") < F.col("score2"), 1.0).otherwise(0.0)
    score = (F.pow(F.col("prob1") - h, 2) + F.pow(F.col("probtie") - t, 2)
             + F.pow(F.col("prob2") - a, 2))
    return rows.groupBy(*SEASON_KEYS).agg(
        F.count(F.lit(1)).alias("matches"),
        exact_mean(score, scale=8).alias("brier"),
    )


def forecast_reliability(team_rows: DataFrame, bins: int = 10) -> DataFrame:
    """Mean forecast win chance and actual win rate per forecast decile."""
    rows = team_rows.filter(F.col("score").isNotNull() & F.col("opp_score").isNotNull()
                            & F.col("prob").isNotNull())
    b = F.least(F.floor(F.col("prob") * bins), F.lit(bins - 1)).cast("int")
    return rows.groupBy(b.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"),
        exact_mean("prob").alias("mean_prob"),
        share(F.col("match_result") == "win").alias("win_rate"),
    )


def draw_calibration(fixtures_with_season: DataFrame) -> DataFrame:
    """Mean forecast draw chance against the actual draw rate per league season."""
    rows = _scored_fixtures(fixtures_with_season).filter(F.col("probtie").isNotNull())
    return rows.groupBy(*SEASON_KEYS).agg(
        F.count(F.lit(1)).alias("matches"),
        exact_mean("probtie").alias("mean_draw_prob"),
        share(F.col("score1") == F.col("score2")).alias("draw_rate"),
    ).withColumn("draw_gap", F.col("draw_rate") - F.col("mean_draw_prob"))


def approx_home_forecast_quantiles(played: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of the home forecast per
    league season, from mergeable quantile summaries (rank error at most
    ``n / accuracy``), for groups too large to sort."""
    rows = played.filter((F.col("home") == 1) & F.col("prob").isNotNull())
    q = F.percentile_approx("prob", [0.1, 0.5, 0.9], accuracy)
    return rows.groupBy(*SEASON_KEYS).agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "league", "season", "n", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p90"))


def forecast_goals_vs_actual(played: DataFrame) -> DataFrame:
    """Mean forecast goals against mean goals scored per league season."""
    rows = played.filter(F.col("proj_score").isNotNull())
    return rows.groupBy(*SEASON_KEYS).agg(
        F.count(F.lit(1)).alias("team_rows"),
        exact_mean("proj_score", scale=4).alias("mean_proj_score"),
        F.avg(F.col("score").cast("double")).alias("mean_score"),
    ).withColumn("gap", F.col("mean_score") - F.col("mean_proj_score"))


def biggest_upsets(fixtures: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` decided matches whose winner had the smallest forecast chance.

    A global top-k over one narrow projection; ties go to the smaller
    ``match_id``.
    """
    rows = fixtures.filter(F.col("score1").isNotNull() & F.col("score2").isNotNull()
                           & (F.col("score1") != F.col("score2"))
                           & F.col("prob1").isNotNull() & F.col("prob2").isNotNull())
    home_won = F.col("score1") > F.col("score2")
    return rows.select(
        "match_id", "date", "league",
        F.when(home_won, F.col("team1")).otherwise(F.col("team2")).alias("winner"),
        F.when(home_won, F.col("team2")).otherwise(F.col("team1")).alias("loser"),
        F.when(home_won, F.col("prob1")).otherwise(F.col("prob2")).alias("winner_prob"),
        F.when(home_won, F.col("score1")).otherwise(F.col("score2")).alias("winner_goals"),
        F.when(home_won, F.col("score2")).otherwise(F.col("score1")).alias("loser_goals"),
    ).orderBy(F.asc("winner_prob"), F.asc("match_id")).limit(k)


__all__ = [
    "approx_home_forecast_quantiles", "big_league_matches", "biggest_upsets",
    "calibration_histogram", "completed_league_seasons", "draw_calibration",
    "forecast_brier", "forecast_goals_vs_actual", "forecast_reliability", "home_advantage",
    "home_win_calibration", "home_win_forecast", "team_performance", "top_home_forecasts",
]
