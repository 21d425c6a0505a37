"""Column expressions: season labels, results, null-aware aggregates and labels."""

from touchline.functions.aggregates import (
    all_present,
    exact_mean,
    mean_if_complete,
    median_if_complete,
    share,
    sum_or_zero,
    team_match_count,
)
from touchline.functions.labels import label_pair, month_abbreviation
from touchline.functions.results import match_points, match_result
from touchline.functions.seasons import season_label

__all__ = [
    "all_present", "exact_mean", "label_pair", "match_points", "match_result",
    "mean_if_complete", "median_if_complete", "month_abbreviation", "season_label",
    "share", "sum_or_zero", "team_match_count",
]
