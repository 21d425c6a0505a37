"""Match result and league points from a goal difference."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def match_result(diff_score: Column, null_unplayed: bool = False) -> Column:
    """'tie' for a difference of 0, 'win' above 0, otherwise 'lose'.

    By default a null difference (an unplayed or half-scored fixture) falls
    through to 'lose'; with ``null_unplayed`` it stays null instead.
    """
    result = F.when(diff_score == 0, F.lit("tie")).when(diff_score > 0, F.lit("win"))
    if null_unplayed:
        return result.when(diff_score < 0, F.lit("lose"))
    return result.otherwise(F.lit("lose"))


def match_points(result: Column) -> Column:
    """3 points for 'win', 1 for 'tie', 0 otherwise; null stays null."""
    return (F.when(result == "win", F.lit(3))
            .when(result == "tie", F.lit(1))
            .when(result.isNotNull(), F.lit(0)))
