"""Jobs that compare forecasts with outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import forecasts, sides
from touchline.plans import base


def home_win_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and mean forecast home-win chance per league season."""
    return forecasts.home_win_forecast(base.played(spark, data_dir))


def top_home_forecasts(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The league seasons with the highest median forecast home-win chance."""
    return forecasts.top_home_forecasts(home_win_forecast(spark, data_dir), k)


def home_win_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual against forecast home-win rate per league season."""
    return forecasts.home_win_calibration(base.played(spark, data_dir))


def calibration_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """League seasons per equal-width bin of actual minus forecast home-win rate."""
    return forecasts.calibration_histogram(home_win_calibration(spark, data_dir), bins)


def home_advantage_by_league(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home, draw and away shares and goal margin per league season."""
    return forecasts.home_advantage(base.fixtures_with_season(spark, data_dir))


def forecast_brier_by_league(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brier score of the three-way forecasts per league season."""
    return forecasts.forecast_brier(base.fixtures_with_season(spark, data_dir))


def forecast_reliability_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast win chance against actual win rate per decile."""
    return forecasts.forecast_reliability(sides.team_matches(base.fixtures(spark, data_dir)))


def draw_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast draw chance against actual draw rate per league season."""
    return forecasts.draw_calibration(base.fixtures_with_season(spark, data_dir))


def approx_home_forecast_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate spread of the home forecast per league season."""
    return forecasts.approx_home_forecast_quantiles(base.played(spark, data_dir))


def forecast_goals_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast goals against goals scored per league season."""
    return forecasts.forecast_goals_vs_actual(base.played(spark, data_dir))


def biggest_upsets(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Decided matches whose winner had the smallest forecast chance."""
    return forecasts.biggest_upsets(base.fixtures(spark, data_dir), k)
