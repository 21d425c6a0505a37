"""One row per side and one row per team of each fixture."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.results import match_points, match_result
from touchline.functions.seasons import season_label
from touchline.schema import MATCH_SIDE_COLUMNS, SIDE_METRICS, TEAM_MATCH_COLUMNS

_SHARED = ["match_id", "date", "league", "league_id"]


def match_sides(fixtures: DataFrame, home: int) -> DataFrame:
    """The home (``home=1``, suffix 1) or away (``home=0``, suffix 2) side of
    every fixture: ``team`` and that side's own measures. ``probtie`` is not
    carried and nulls stay null."""
    suffix = "1" if home == 1 else "2"
    return fixtures.select(
        *_SHARED,
        F.col("team" + suffix).alias("team"),
        F.lit(home).alias("home"),
        *[F.col(m + suffix).alias(m) for m in SIDE_METRICS],
    ).select(*MATCH_SIDE_COLUMNS)


def all_match_sides(fixtures: DataFrame) -> DataFrame:
    """Both sides of every fixture, two rows per fixture."""
    return match_sides(fixtures, 1).unionByName(match_sides(fixtures, 0))


def team_matches(fixtures: DataFrame, null_unplayed: bool = False) -> DataFrame:
    """Two rows per fixture, one per team, with own, opponent and difference
    measures, the implied draw chance, result and points.

    Both rows come from the same fixture row, so the plan is a union of two
    projections of one scan: no join and no shuffle. ``prob_tie`` is
    ``1 - prob - opp_prob`` evaluated left to right; the source ``probtie`` is
    not used. A null goal difference counts as a loss for both teams unless
    ``null_unplayed`` is set, in which case result and points stay null.
    """
    def direction(own_suffix: str, opp_suffix: str, home: int) -> DataFrame:
        own = {m: F.col(m + own_suffix) for m in SIDE_METRICS}
        own["team"] = F.col("team" + own_suffix)
        opp = {m: F.col(m + opp_suffix) for m in SIDE_METRICS}
        opp["team"] = F.col("team" + opp_suffix)
        return fixtures.select(*_pair_projection(own, opp, F.lit(home), null_unplayed))

    return direction("1", "2", 1).unionByName(direction("2", "1", 0))


def _pair_projection(own: dict[str, Column], opp: dict[str, Column], home: Column,
                     null_unplayed: bool, shared: list[Column] | None = None) -> list[Column]:
    """Team-match columns for one direction: ``own`` against ``opp``."""
    diff = {m: own[m] - opp[m] for m in SIDE_METRICS}
    result = match_result(diff["score"], null_unplayed=null_unplayed)
    exprs: dict[str, Column] = {c: F.col(c) for c in _SHARED}
    exprs.update({
        "team": own["team"], "opp_team": opp["team"], "home": home,
        "match_result": result, "match_points": match_points(result),
        "prob_tie": (F.lit(1.0) - own["prob"]) - opp["prob"],
    })
    for m in SIDE_METRICS:
        exprs[m] = own[m]
        exprs["opp_" + m] = opp[m]
        exprs["diff_" + m] = diff[m]
    if shared is not None:
        for c, e in zip(_SHARED, shared):
            exprs[c] = e
    return [exprs[name].alias(name) for name in TEAM_MATCH_COLUMNS]


def pair_sides(first: DataFrame, second: DataFrame, null_unplayed: bool = False) -> DataFrame:
    """Pair two side tables (``match_sides`` layout) on ``match_id`` and stack
    both directions into team-match rows.

    Use this when the sides live in separate tables; for a fixture table,
    ``team_matches`` gives the same rows without a join. A ``match_id`` found
    on one side only gives nothing; repeated ids multiply. ``home`` is copied
    from each side.
    """
    a = first.alias("a")
    b = second.alias("b")
    paired = a.join(b, F.col("a.match_id") == F.col("b.match_id"), "inner")

    def direction(x: str, y: str) -> DataFrame:
        own = {m: F.col(f"{x}.{m}") for m in SIDE_METRICS}
        own["team"] = F.col(f"{x}.team")
        opp = {m: F.col(f"{y}.{m}") for m in SIDE_METRICS}
        opp["team"] = F.col(f"{y}.team")
        shared = [F.col(f"{x}.{c}").alias(c) for c in _SHARED]
        return paired.select(*_pair_projection(own, opp, F.col(f"{x}.home"), null_unplayed,
                                               shared=shared))

    return direction("a", "b").unionByName(direction("b", "a"))


def with_season(df: DataFrame, date_col: str = "date", **season_args) -> DataFrame:
    """Append a ``season`` label column computed from ``date_col``."""
    return df.withColumn("season", season_label(F.col(date_col), **season_args))


def tidy_team_matches(fixtures: DataFrame, null_unplayed: bool = False) -> DataFrame:
    """Team-match rows with their season: the base table of later analyses."""
    return with_season(team_matches(fixtures, null_unplayed=null_unplayed))
