"""Season outlook: the chance of each club finishing in a promotion or relegation place, from the
forecasts of the fixtures still to play.

Each remaining fixture is played ``simulations`` times with its forecast home-win, draw and away-win
chances. The draw for simulation ``k`` of fixture ``m`` is a hash of (seed, m, k), so a result never
depends on partitioning or on which task recomputes a lost partition. Simulated points are added to the
points already taken, teams are ranked, and the shares of simulations that end in the top or bottom
places are the chances of moving up or down.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.competitions import is_cup
from touchline.operators.status import as_of_date
from touchline.sources.workspace import shared_dir

SEASON_KEYS = ["league", "league_id", "season"]
OUTLOOK_KEYS = [*SEASON_KEYS, "team"]

#: Remaining team-match rows times simulations that one group of a league season plays, about, so that only large
#: league seasons are sent more than once; and how many of these are held in memory at once.
GROUP_DRAWS, DRAWS_AT_ONCE = 2_000_000, 200_000


def scaled_forecasts(fixtures: DataFrame) -> DataFrame:
    """``fixtures`` with ``prob1`` and ``prob2`` as shares of all three chances, null where one of the
    three is missing or all are 0."""
    total = F.col("prob1") + F.col("prob2") + F.col("probtie")
    return fixtures.withColumns({c: F.when(total > 0, F.try_divide(F.col(c), total)) for c in ("prob1", "prob2")})


def uniform_draws(seed: int, fixture: np.ndarray, simulation: np.ndarray) -> np.ndarray:
    """A reproducible uniform number in [0, 1) for each simulation (row) and fixture id (column)."""
    x = (simulation.astype(np.uint64) + np.uint64(seed * 1_000_003 % 2 ** 64))[:, None]
    x = fixture.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + x
    for _ in range(2):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        x ^= x >> np.uint64(31)
    return (x >> np.uint64(11)) * 2.0 ** -53


def _with_places(seasons: DataFrame, places: int, ladder: DataFrame | None) -> DataFrame:
    """Add ``up`` and ``down``, the places that move at season end; with a ladder, its leagues only."""
    if ladder is None:
        return seasons.withColumns({"up": F.lit(places), "down": F.lit(places)})
    return seasons.join(ladder.select("league_id", F.col("clubs_up").alias("up"), F.col("clubs_down").alias("down")),
                        "league_id")


def _play(seed: int, simulations: int):
    """Play one league season's remaining fixtures in some of the simulations and rank its teams.

    Rows without a fixture hold the teams' points so far. Returns per team how often it came first, in
    a place that moves up and in one that moves down, and the sum of its positions."""

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        is_team = rows["match_id"].isna().to_numpy()
        teams, left = rows[is_team].sort_values("name_rank"), rows[~is_team]
        n, up, down = len(teams), int(rows["up"].iloc[0]), int(rows["down"].iloc[0])
        at = left["name_rank"].to_numpy() - 1
        match_id = left["match_id"].to_numpy().astype(np.int64)
        p_home, p_tie = left["p_home"].to_numpy(), left["p_tie"].to_numpy()
        win, loss = np.where(left["home"].to_numpy() == 1, 3, 0), np.where(left["home"].to_numpy() == 1, 0, 3)
        points = teams["points"].to_numpy()
        sums = np.zeros((n, 4), dtype=np.int64)
        share = int(rows["share"].iloc[0])
        first, step = int(key[1]) * share, max(1, DRAWS_AT_ONCE // len(rows))
        last = min(first + share, simulations)
        for start in range(first, last, step):
            some = np.arange(start, min(start + step, last))
            drawn = uniform_draws(seed, match_id, some)
            gain = np.where(drawn < p_home, win, np.where(drawn < p_home + p_tie, 1, loss))
            cell = np.arange(len(some))[:, None] * n + at
            gained = np.bincount(cell.ravel(), gain.ravel(), minlength=len(some) * n).reshape(len(some), n)
            order = np.argsort(-(points + gained), axis=1, kind="stable")  # equal points: by name
            for column, there in enumerate((order[:, :1], order[:, :up], order[:, max(0, n - down):])):
                sums[:, column] += np.bincount(there.ravel(), minlength=n)
            sums[:, 3] += np.bincount(order.ravel(), np.tile(np.arange(1, n + 1), len(some)), minlength=n).astype(np.int64)
        return pd.DataFrame(sums, columns=["first", "ups", "downs", "places"]).assign(team_key=teams["team_key"].to_numpy())

    return run


def season_outlook(tidy: DataFrame, as_of: str | dt.date | None = None, simulations: int = 1000, places: int = 3,
                   seed: int = 20220313, seasons: DataFrame | None = None, ladder: DataFrame | None = None) -> DataFrame:
    """Chances of the clubs in every league season that still has fixtures to play after ``as_of``.

    ``tidy`` holds team-match rows with ``season``. ``ladder`` (``league_id``, ``clubs_up``,
    ``clubs_down``) lists the leagues and how many places move at season end. Without it, ``places``
    move at either end of every competition that isn't a cup by the rule of the league-or-cup lookup.
    Rows with the team's own score count as played; fixtures without any score dated after ``as_of``
    are still to play, with equal chances where a forecast is missing; all others are neither. Rows
    without a season label belong to no season that ends and are left out. ``seasons`` (``league``,
    ``league_id``, ``season``), when given, limits the outlook to those.

    Returns one row per team with a played or remaining match: games and points so far, games left,
    expected final points, the chance of finishing first, of a place that moves up and of one that
    moves down, the mean position, and ``move``: 'up' for as many teams as move up, those with the
    highest chance, 'down' likewise for others, else 'stay'.

    The remaining rows of a league season are shuffled once per ``GROUP_DRAWS`` of its draws, so a large
    league is spread over many tasks and a small one is sent once. The per-team totals are checkpointed when the plan is built.
    """
    if seasons is not None:
        tidy = tidy.join(seasons.select(*SEASON_KEYS), SEASON_KEYS, "left_semi")
    played = F.col("score").isNotNull()
    left = ~played & F.col("opp_score").isNull() & (F.col("date") > as_of_date(as_of))
    known = F.col("prob").isNotNull() & F.col("opp_prob").isNotNull()
    own, other = (F.when(known, F.col(c)).otherwise(F.lit(1 / 3)) for c in ("prob", "opp_prob"))
    rows = tidy.filter(F.col("season").isNotNull() & (played | left)).select(
        *OUTLOOK_KEYS, "match_id", "home", left.alias("left"), "match_points", own.alias("p_win"),
        (1 - own - other).alias("p_tie"), F.when(F.col("home") == 1, own).otherwise(other).alias("p_home"))
    # One row per team and season, stored once in the shared folder because several branches read it. It
    # also fixes a number for each team, which is all that later shuffles carry.
    shared_dir(tidy.sparkSession)
    per_team = rows.groupBy(*OUTLOOK_KEYS).agg(
        F.count(F.when(~F.col("left"), 1)).alias("games_played"),
        F.coalesce(F.sum(F.when(~F.col("left"), F.col("match_points"))), F.lit(0)).cast("long").alias("points"),
        F.count(F.when(F.col("left"), 1)).alias("games_left"),
        F.coalesce(F.sum(F.when(F.col("left"), 3 * F.col("p_win") + F.col("p_tie"))), F.lit(0.0)).alias("gain"),
    ).withColumn("team_key", F.monotonically_increasing_id()).checkpoint()
    per_season = per_team.groupBy(*SEASON_KEYS).agg(
        F.count(F.lit(1)).alias("teams"), F.sum(F.col("games_played") + F.col("games_left")).alias("team_rows"),
        F.max("games_left").alias("most_left"), F.sum("games_left").alias("all_left"), F.min("team_key").alias("season_key"))
    leagues = per_season if ladder is not None else per_season.filter(~is_cup(F.col("team_rows") / 2, F.col("teams")))
    share = F.greatest(F.lit(1), F.least(F.lit(simulations), F.floor(GROUP_DRAWS / F.col("all_left")))).cast("int")
    scope = (_with_places(leagues.filter("most_left > 0"), places, ladder)
             .select(*SEASON_KEYS, "season_key", "up", "down", share.alias("share")))
    by_name = Window.partitionBy("season_key").orderBy(F.asc_nulls_last("team"))
    teams = per_team.join(scope, SEASON_KEYS).withColumn("name_rank", F.row_number().over(by_name))

    numbers = ["season_key", "team_key", "name_rank", "up", "down", "share"]
    fixtures = (rows.filter("left").join(teams.select(*OUTLOOK_KEYS, *numbers), OUTLOOK_KEYS)
                .select(*numbers, F.lit(0).cast("long").alias("points"), "match_id", "home", "p_home", "p_tie"))
    standing = teams.select(*numbers, "points")
    tasks = F.explode(F.sequence(F.lit(0), F.floor((simulations - 1) / F.col("share"))))
    counted = (fixtures.unionByName(standing, allowMissingColumns=True).withColumn("task", tasks)
               .groupBy("season_key", "task")
               .applyInPandas(_play(seed, simulations), "first long, ups long, downs long, places long, team_key long")
               .groupBy("team_key").agg(*[(F.sum(c) / simulations).alias(name) for c, name in (
                   ("first", "title_chance"), ("ups", "up_chance"), ("downs", "down_chance"), ("places", "mean_position"))]))
    season = Window.partitionBy("season_key")
    ups = F.row_number().over(season.orderBy(F.desc("up_chance"), "name_rank")) <= F.col("up")
    downs = F.row_number().over(season.orderBy("goes_up", F.desc("down_chance"), F.desc("name_rank"))) <= F.col("down")
    return (teams.join(counted, "team_key").withColumn("goes_up", ups)
            .withColumn("move", F.when(F.col("goes_up"), "up").when(downs, "down").otherwise("stay"))
            .select(*OUTLOOK_KEYS, "games_played", "points", "games_left", (F.col("points") + F.col("gain")).alias("expected_points"),
                    "title_chance", "up_chance", "down_chance", "mean_position", "move"))


def finished_seasons(tidy: DataFrame, as_of: str | dt.date | None = None) -> DataFrame:
    """League seasons with no fixture dated after ``as_of``."""
    return tidy.groupBy(*SEASON_KEYS).agg(F.max("date").alias("_last")) \
        .filter(F.col("_last") <= as_of_date(as_of)).select(*SEASON_KEYS)


def final_places(tidy: DataFrame, seasons: DataFrame, places: int = 3, ladder: DataFrame | None = None) -> DataFrame:
    """Actual final moves of the league seasons in ``seasons``: every
    played row counted, positions by points then name, 'up' and 'down' for the
    places that move (``places`` at either end, or by the ``ladder``)."""
    played = tidy.filter(F.col("score").isNotNull()).join(seasons.select(*SEASON_KEYS), SEASON_KEYS, "left_semi")
    moving = _with_places(played.select(*SEASON_KEYS).distinct(), places, ladder)
    totals = played.groupBy(*OUTLOOK_KEYS).agg(F.sum("match_points").cast("long").alias("points")).join(moving, SEASON_KEYS)
    table = Window.partitionBy(*SEASON_KEYS)
    ranked = totals.select(
        *OUTLOOK_KEYS, "points", "up", "down",
        F.row_number().over(table.orderBy(F.desc("points"), F.asc("team"))).alias("final_position"),
        F.count(F.lit(1)).over(table).alias("teams"))
    return ranked.select(
        *OUTLOOK_KEYS, "points", "final_position",
        F.when(F.col("final_position") <= F.col("up"), F.lit("up"))
        .when(F.col("final_position") > F.col("teams") - F.col("down"), F.lit("down")).alias("actual_move"))


def outlook_accuracy(outlook: DataFrame, actual: DataFrame) -> DataFrame:
    """Held-out check of an outlook against how the seasons ended: per
    league season, how many predicted moves came true, and the Brier score of
    the up and down chances."""
    joined = outlook.join(actual.select(*OUTLOOK_KEYS, "actual_move"), OUTLOOK_KEYS, "inner")
    up = (F.col("actual_move") == "up").cast("double")
    down = (F.col("actual_move") == "down").cast("double")
    return joined.groupBy("league", "season").agg(
        F.count("actual_move").alias("moves"), F.count(F.when(F.col("move") == F.col("actual_move"), 1)).alias("predicted_right"),
        F.avg((F.col("up_chance") - F.coalesce(up, F.lit(0.0))) ** 2
              + (F.col("down_chance") - F.coalesce(down, F.lit(0.0))) ** 2).alias("brier"))
