"""A three-way result model learned from pre-match information.

Multinomial logistic regression (Spark MLlib, trained with distributed
gradient aggregation) on the log forecast chances and the rating and
projected-goal gaps; it recalibrates the published forecasts on past matches
and is checked on later ones.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ["log_p1", "log_p2", "log_pt", "spi_gap", "proj_gap"]
REQUIRED = ["spi1", "spi2", "prob1", "prob2", "probtie", "score1", "score2"]


def model_rows(fixtures: DataFrame) -> DataFrame:
    """Scored fixtures with every pre-match input present, with features and
    the label (0 home win, 1 draw, 2 away win)."""
    rows = fixtures
    for c in REQUIRED:
        rows = rows.filter(F.col(c).isNotNull())
    eps = F.lit(1e-6)
    return rows.select(
        "match_id", "date", "prob1", "prob2", "probtie",
        F.log(F.greatest(F.col("prob1"), eps)).alias("log_p1"),
        F.log(F.greatest(F.col("prob2"), eps)).alias("log_p2"),
        F.log(F.greatest(F.col("probtie"), eps)).alias("log_pt"),
        (F.col("spi1") - F.col("spi2")).alias("spi_gap"),
        (F.col("proj_score1") - F.col("proj_score2")).alias("proj_gap"),
        F.when(F.col("score1") > F.col("score2"), 0.0)
        .when(F.col("score1") == F.col("score2"), 1.0).otherwise(2.0).alias("label"))


def fit_and_predict(fixtures: DataFrame, split_date: str = "2021-08-01") -> DataFrame:
    """Fit on rows dated before ``split_date``; predict rows from it on.

    Returns ``match_id, p_home, p_draw, p_away`` and the given forecasts and
    label for evaluation.
    """
    rows = model_rows(fixtures).fillna(0.0, subset=["proj_gap"])
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)
    cut = F.lit(split_date).cast("date")
    train = assembled.filter(F.col("date") < cut)
    test = assembled.filter(F.col("date") >= cut)
    model = LogisticRegression(family="multinomial", maxIter=100, regParam=1e-4).fit(train)
    p = vector_to_array(F.col("probability"))
    return model.transform(test).select(
        "match_id", p[0].alias("p_home"), p[1].alias("p_draw"), p[2].alias("p_away"),
        "prob1", "probtie", "prob2", "label")


def log_loss_report(predictions: DataFrame) -> DataFrame:
    """Mean log loss over the test rows of the model and of the given forecasts."""
    def chosen(h, d, a):
        lbl = F.col("label")
        return F.when(lbl == 0, h).when(lbl == 1, d).otherwise(a)
    eps = F.lit(1e-15)
    model_ll = -F.log(F.greatest(chosen(F.col("p_home"), F.col("p_draw"), F.col("p_away")), eps))
    given_ll = -F.log(F.greatest(chosen(F.col("prob1"), F.col("probtie"), F.col("prob2")), eps))
    return predictions.agg(F.count(F.lit(1)).alias("test_rows"),
                           F.avg(model_ll).alias("model_log_loss"),
                           F.avg(given_ll).alias("forecast_log_loss"))


def forecasts_from_ratings(fixtures: DataFrame, as_of: str) -> DataFrame:
    """``fixtures`` with ``prob1`` and ``prob2`` of those dated after ``as_of`` as that day could give them.

    Every club keeps its last rating up to the day. How chances follow from the gap between two ratings is
    learned from results up to the day. Both are null for a club without a rating by then.
    """
    day = F.lit(as_of).cast("date")
    known = fixtures.where(F.col("date") <= day)
    rows = VectorAssembler(inputCols=["spi_gap"], outputCol="features").transform(model_rows(known))
    fitted = LogisticRegression(family="multinomial", maxIter=100, regParam=1e-4).fit(rows)
    last = (known.select(F.explode(F.array(F.struct(F.col("team1").alias("team"), F.col("spi1").alias("spi"), "date", "match_id"),
                                           F.struct(F.col("team2").alias("team"), F.col("spi2").alias("spi"), "date", "match_id")))
                         .alias("side")).select("side.*").where("spi is not null")
            .groupBy("team").agg(F.max_by("spi", F.struct("date", "match_id")).alias("spi")))
    gap = F.col("_spi1") - F.col("_spi2")
    home, draw, away = (F.exp(gap * float(slope) + float(start))
                        for (slope,), start in zip(fitted.coefficientMatrix.toArray(), fitted.interceptVector))
    later = (fixtures.where(F.col("date") > day).join(last.toDF("team1", "_spi1"), "team1", "left")
             .join(last.toDF("team2", "_spi2"), "team2", "left")
             .withColumns({"prob1": home / (home + draw + away), "prob2": away / (home + draw + away)}))
    return known.unionByName(later.select(*fixtures.columns))
