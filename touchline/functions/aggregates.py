"""Aggregate expressions with explicit null rules.

Spark's aggregates skip nulls. Several analyses need the opposite rule, where
one missing value makes the group's mean or median unknown, and some need a
sum that is 0 rather than null for an all-null group. Means of forecast values
are computed on scaled integers so that the result does not depend on how rows
are split into partitions.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def all_present(c: Column | str) -> Column:
    """True when no row of the group has a null ``c``."""
    return F.count(_col(c)) == F.count(F.lit(1))


def exact_mean(c: Column | str, scale: int = 8) -> Column:
    """Mean of ``c`` rounded to ``scale`` decimals before summing.

    The sum runs over whole decimals of up to 38 digits, so it is exact for
    groups of any size and independent of summation order; the division
    happens once per group.
    """
    x = _col(c)
    factor = 10 ** scale
    total = F.sum(F.round(x * F.lit(float(factor))).cast("decimal(28,0)"))
    return (total.cast("double") / F.lit(float(factor))) / F.count(x)


def mean_if_complete(c: Column | str, scale: int = 8) -> Column:
    """Exact mean of ``c``, or null when any value of the group is null."""
    return F.when(all_present(c), exact_mean(c, scale))


def median_if_complete(c: Column | str) -> Column:
    """Exact median of ``c`` (mean of the two middle values for an even count),
    or null when any value of the group is null."""
    return F.when(all_present(c), F.median(_col(c)))


def share(condition: Column) -> Column:
    """Fraction of the group's rows meeting ``condition`` (null counts as no)."""
    return F.avg(F.when(condition, F.lit(1.0)).otherwise(F.lit(0.0)))


def sum_or_zero(c: Column | str) -> Column:
    """Sum skipping nulls, 0 for a group without any value."""
    return F.coalesce(F.sum(_col(c)), F.lit(0).cast("long"))


def match_order() -> Column:
    """One number that sorts rows by ``date`` (null first), then ``match_id``.

    As a key of ``min_by`` and ``max_by`` it keeps them in a hash aggregate,
    where a struct of both columns would sort the rows.
    """
    day = F.coalesce(F.unix_date("date"), F.lit(-2 ** 31)).cast("decimal(10,0)")
    return day * F.lit(Decimal(10 ** 20)) + F.col("match_id").cast("decimal(19,0)")


def team_match_count(twin_kept: Column | None = None) -> Column:
    """Number of distinct ``match_id`` among a team's team-match rows.

    ``match_id`` is unique per fixture, so a team meets the same id twice only
    when a fixture names it on both sides; then its away row duplicates the
    home row. Subtracting those duplicates counts distinct ids exactly without
    a distinct aggregate, which would shuffle every (group, match_id) pair
    instead of one partial count per group.

    ``twin_kept`` says whether the home row of such a fixture survived the
    caller's filters; by default it is the home side's score being present,
    which fits inputs filtered to played rows.
    """
    kept = F.col("opp_score").isNotNull() if twin_kept is None else twin_kept
    twin = (F.col("home") == 0) & F.col("team").eqNullSafe(F.col("opp_team")) & kept
    return F.count(F.lit(1)) - F.count(F.when(twin, F.lit(1)))
