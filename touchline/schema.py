"""Column layouts, schemas and constants shared by every module."""

from __future__ import annotations

from pyspark.sql import types as T

# The 22 columns of a fixture download line, in file order.
RAW_FIXTURE_COLUMNS = [
    "date", "league_id", "league", "team1", "team2", "spi1", "spi2",
    "prob1", "prob2", "probtie", "proj_score1", "proj_score2",
    "importance1", "importance2", "score1", "score2", "xg1", "xg2",
    "nsxg1", "nsxg2", "adj_score1", "adj_score2",
]

_INT_COLUMNS = {"league_id", "score1", "score2"}
_STRING_COLUMNS = {"league", "team1", "team2"}


def _raw_type(name: str) -> T.DataType:
    if name == "date":
        return T.DateType()
    if name in _INT_COLUMNS:
        return T.IntegerType()
    if name in _STRING_COLUMNS:
        return T.StringType()
    return T.DoubleType()


RAW_FIXTURE_SCHEMA = T.StructType([T.StructField(c, _raw_type(c)) for c in RAW_FIXTURE_COLUMNS])

# A stored fixture table: the download columns plus its load-order id.
FIXTURE_COLUMNS = ["match_id"] + RAW_FIXTURE_COLUMNS
FIXTURE_SCHEMA = T.StructType([T.StructField("match_id", T.LongType())] + list(RAW_FIXTURE_SCHEMA.fields))

MATCH_LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

CLUB_RATING_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("prev_rank", T.IntegerType()),
    T.StructField("league", T.StringType()),
    T.StructField("off", T.DoubleType()),
    T.StructField("def", T.DoubleType()),
    T.StructField("spi", T.DoubleType()),
])

NATION_RATING_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("confed", T.StringType()),
    T.StructField("off", T.DoubleType()),
    T.StructField("def", T.DoubleType()),
    T.StructField("spi", T.DoubleType()),
])

TABLE_SCHEMAS = {
    "fixtures": FIXTURE_SCHEMA,
    "match_csv_lines": MATCH_LINE_SCHEMA,
    "club_ratings": CLUB_RATING_SCHEMA,
    "nation_ratings": NATION_RATING_SCHEMA,
}

# Per-side measures of a fixture; suffix 1 is the home side, suffix 2 the away side.
SIDE_METRICS = ["spi", "prob", "proj_score", "importance", "score", "xg", "nsxg", "adj_score"]

MATCH_SIDE_COLUMNS = [
    "match_id", "date", "league", "league_id", "team", "home",
    "spi", "prob", "proj_score", "importance", "score", "xg", "nsxg", "adj_score",
]

# Team-match layout: own, opponent and difference measures, result and points.
TEAM_MATCH_COLUMNS = [
    "match_id", "date", "league", "league_id", "team", "opp_team", "home",
    "score", "opp_score", "diff_score", "match_result", "match_points",
    "prob", "opp_prob", "prob_tie", "diff_prob",
    "spi", "opp_spi", "diff_spi",
    "proj_score", "opp_proj_score", "diff_proj_score",
    "importance", "opp_importance", "diff_importance",
    "xg", "opp_xg", "diff_xg",
    "nsxg", "opp_nsxg", "diff_nsxg",
    "adj_score", "opp_adj_score", "diff_adj_score",
]

TIDY_COLUMNS = TEAM_MATCH_COLUMNS + ["season"]

# The six national top divisions singled out as "big leagues" (exact names).
BIG_LEAGUES = (
    "Barclays Premier League",
    "French Ligue 1",
    "German Bundesliga",
    "Portuguese Liga",
    "Spanish Primera Division",
    "Italy Serie A",
)

# Season labels run from 1 August; only 2014-15 to 2021-22 are labelled.
SEASON_START_MONTH = 8
FIRST_SEASON_YEAR = 2014
LAST_SEASON_YEAR = 2021

# Three-letter English month abbreviations, January first.
MONTH_ABBREVIATIONS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun",
                       "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")
