"""What was known of both clubs before each kick-off."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.results import match_points, match_result

_SEASON = ["league", "season"]

#: Totals (one per team and match day) of a league season held in memory at once.
TOTALS_AT_ONCE = 1_000_000


def _places(rows: pd.DataFrame) -> pd.DataFrame:
    """Games, points and table position of each row's team before its match day, in one league season.
    Rows without a date are none of a match day, but count for all of them. Position 0 means no games."""
    dated = rows["day"].notna().to_numpy()
    days, day = np.unique(np.where(dated, rows["day"], -np.inf), return_inverse=True)
    team = pd.factorize(rows["team"], sort=True)[0]
    team = np.where(team < 0, team.max() + 1, team)  # a missing name comes last
    facts = np.stack([rows[c].to_numpy().astype(np.int64) for c in ("games", "points", "goal_diff")])
    by_day = np.argsort(day, kind="stable")
    teams, ordered = int(team.max()) + 1, day[by_day]
    totals, known = np.zeros((3, teams), dtype=np.int64), np.zeros((3, len(rows)), dtype=np.int64)
    step = max(1, TOTALS_AT_ONCE // teams)
    for first in range(0, len(days), step):
        some = by_day[slice(*np.searchsorted(ordered, [first, first + step]))]
        at, who = day[some] - first, team[some]
        sums = np.zeros((3, min(step, len(days) - first) + 1, teams), dtype=np.int64)
        sums[:, 0] = totals
        for total, fact in zip(sums, facts):
            np.add.at(total, (at + 1, who), fact[some])
        sums = sums.cumsum(axis=1)
        totals, (games, points, goal_diff) = sums[:, -1], sums[:, :-1]
        order = np.lexsort((-goal_diff, -points, games == 0))  # equal ones stay in the order of names
        place = np.empty_like(order)
        np.put_along_axis(place, order, np.arange(1, teams + 1)[None], axis=1)
        known[:, some] = games[at, who], points[at, who], np.where(games[at, who] > 0, place[at, who], 0)
    games, points, position = known * dated
    return pd.DataFrame({"games": games, "points": points, "position": position,
                         "match_id": rows["match_id"].to_numpy(), "home": rows["home"].to_numpy()})


def _places_of_both(matches: pd.DataFrame) -> pd.DataFrame:
    """``_places`` for both clubs of each match of one league season."""
    def both(home: str, away: str) -> np.ndarray:
        return np.concatenate([matches[home].to_numpy(), matches[away].to_numpy()])

    goal_diff = matches["goal_diff"].to_numpy()
    return _places(pd.DataFrame({
        "match_id": both("match_id", "match_id"), "home": np.repeat([1, 0], len(matches)), "team": both("team", "opp_team"),
        "day": both("day", "day"), "games": both("home_games", "away_games"), "points": both("home_points", "away_points"),
        "goal_diff": np.concatenate([goal_diff, -goal_diff])}))


def places_before(tidy: DataFrame) -> DataFrame:
    """Games, points and table position that the team of each row had before that day in its league season.
    Positions go by points, goal difference and name.

    Each league season's matches are shuffled once to one task, which keeps running totals of its teams; no
    table of a past day is stored. The home side's row stands for both teams, as it has both scores."""
    goals = F.col("diff_score")
    points = {"home": F.col("match_points"), "away": match_points(match_result(-goals))}
    played = {"home": F.col("score").isNotNull(), "away": F.col("opp_score").isNotNull()}
    matches = tidy.where("home = 1").select(
        *_SEASON, "match_id", "team", "opp_team", F.unix_date("date").alias("day"), F.coalesce(goals, F.lit(0)).alias("goal_diff"),
        *[played[side].cast("int").alias(f"{side}_games") for side in played],
        *[F.coalesce(points[side], F.lit(0)).alias(f"{side}_points") for side in points])
    return (matches.groupBy(*_SEASON).applyInPandas(_places_of_both, "games long, points long, position int, match_id long, home int")
            .withColumn("position", F.nullif("position", F.lit(0))))


def pre_match_table(fixtures: DataFrame, tidy: DataFrame, form_matches: int = 5) -> DataFrame:
    """One row per fixture with both clubs' table position, games and points in that league season, points of
    their last ``form_matches`` matches and days of rest in any competition, and earlier meetings.

    Only matches of earlier dates count. ``tidy`` has the fixtures' team-match rows with ``season``. Windows
    run over one team's or one pair's matches. What they find is brought together as numbers by ``match_id``,
    and names and dates are added last.
    """
    day, played = F.unix_date("date"), F.col("score").isNotNull()
    # Both windows need a team's rows in the same order, so they are sorted once. Form is what the team's running
    # total gained since the match that many played ones ago.
    so_far = Window.partitionBy("team").orderBy("day", "match_id").rowsBetween(Window.unboundedPreceding, 0)
    before_form = F.expr(f"lag(if(score is not null, total, null), {form_matches}, 0L) ignore nulls "
                         "over (partition by team order by day, match_id)")
    earlier = Window.partitionBy("team").orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    latest = F.max(F.when(played, F.struct("day", "match_id", "form"))).over(earlier)
    sides = (tidy.select("match_id", "home", "team", "score", "match_points", day.alias("day"))
             .withColumn("total", F.coalesce(F.sum("match_points").over(so_far), F.lit(0)))
             .withColumn("form", F.col("total") - before_form).withColumn("latest", latest)
             .select("match_id", "home", F.col("latest.form").alias("form_points"), (F.col("day") - F.col("latest.day")).alias("rest_days")))

    first = F.least("team1", "team2")
    lead = F.col("score1") - F.col("score2")  # null unless both scores are known
    pairs = fixtures.select("match_id", day.alias("day"), first.alias("first"), F.greatest("team1", "team2").alias("second"),
                            (F.col("team1") == first).alias("first_home"),
                            F.when(F.col("team1") == first, lead).otherwise(-lead).alias("first_lead"))
    met = Window.partitionBy("first", "second").orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    wins = [F.count(F.when(won, 1)).over(met) for won in (F.col("first_lead") > 0, F.col("first_lead") < 0)]
    meetings = pairs.select("match_id", F.count("first_lead").over(met).alias("meetings"),
                            F.when(F.col("first_home"), wins[0]).otherwise(wins[1]).alias("team1_wins"))

    facts = ["games", "points", "position", "form_points", "rest_days"]
    # Rows of one match come from different tasks. They are shuffled first, as grouping them before that would
    # merge little and hold every match in memory.
    known = (places_before(tidy).unionByName(sides, allowMissingColumns=True).unionByName(meetings, allowMissingColumns=True)
             .repartition("match_id").groupBy("match_id").agg(
                 *[F.max(F.when(F.col("home") == home, F.col(name))).alias(f"{side}_{name}")
                   for side, home in (("home", 1), ("away", 0)) for name in facts],
                 F.max("meetings").alias("meetings"), F.max("team1_wins").alias("team1_wins")))
    # The grouped side comes first: its groups are freed before the fixtures are sorted.
    names = ["date", "league", "team1", "team2"]
    return (known.join(fixtures.select("match_id", *names), "match_id")
            .select("match_id", *names, *[c for c in known.columns if c != "match_id"]))
