"""Small fixture tables built by the tests."""

from __future__ import annotations

import datetime as dt

from touchline.schema import FIXTURE_COLUMNS, FIXTURE_SCHEMA


def fixture_frame(spark, rows: list[dict]):
    """A fixture table from partial rows; missing columns are null."""
    full = []
    for r in rows:
        values = []
        for c in FIXTURE_COLUMNS:
            v = r.get(c)
            if c == "date" and isinstance(v, str):
                v = dt.date.fromisoformat(v)
            values.append(v)
        full.append(tuple(values))
    return spark.createDataFrame(full, FIXTURE_SCHEMA)


def _edge(mid, date, league, t1, t2, p1, p2, s1, s2):
    return {"match_id": mid, "date": date, "league": league, "league_id": 1 if league == "Alpha" else 2,
            "team1": t1, "team2": t2, "prob1": p1, "prob2": p2, "score1": s1, "score2": s2,
            "spi1": 50.0, "spi2": 50.0, "proj_score1": 1.0, "proj_score2": 1.0}


# Invented matches covering season edges, open seasons, unplayed and
# half-scored fixtures, a null forecast and a tie for first place.
EDGE_ROWS = [
    _edge(1, "2017-08-01", "Alpha", "Ash", "Cedar", 0.5, 0.25, 1, 0),
    _edge(2, "2017-09-01", "Alpha", "Birch", "Cedar", 0.75, 0.125, 4, 0),
    _edge(3, "2018-07-31", "Alpha", "Ash", "Birch", 0.125, 0.5, 1, 1),
    _edge(4, "2018-08-01", "Alpha", "Cedar", "Ash", 0.25, 0.5, 2, 0),
    _edge(5, "2018-09-22", "Beta", "Dale", "Elm", 0.5, 0.25, None, None),
    _edge(6, "2018-09-23", "Beta", "Elm", "Dale", 0.5, 0.25, None, None),
    _edge(7, "2014-07-31", "Beta", "Dale", "Elm", 0.5, 0.25, 0, 0),
    _edge(8, "2017-10-01", "Beta", "Dale", "Elm", 0.5, 0.25, 2, None),
    _edge(9, "2016-10-01", "Beta", "Elm", "Dale", None, 0.25, 3, 1),
    _edge(10, "2016-11-01", "Beta", "Dale", "Elm", 0.5, 0.25, 0, 1),
]
EDGE_AS_OF = "2018-09-22"

# Six real fixtures of August 2016 as published with the forecasts.
REAL_CSV = """date,league_id,league,team1,team2,spi1,spi2,prob1,prob2,probtie,proj_score1,proj_score2,importance1,importance2,score1,score2,xg1,xg2,nsxg1,nsxg2,adj_score1,adj_score2
2016-08-12,1843,French Ligue 1,Bastia,Paris Saint-Germain,51.16,85.68,0.0463,0.8380,0.1157,0.91,2.36,32.4,67.7,0,1,0.97,0.63,0.43,0.45,0.00,1.05
2016-08-12,1843,French Ligue 1,AS Monaco,Guingamp,68.85,56.48,0.5714,0.1669,0.2617,1.82,0.86,53.7,22.9,2,2,2.45,0.77,1.75,0.42,2.10,2.10
2016-08-13,2411,Barclays Premier League,Hull City,Leicester City,53.57,66.81,0.3459,0.3621,0.2921,1.16,1.24,38.1,22.2,2,1,0.85,2.77,0.17,1.25,2.10,1.05
2016-08-13,2411,Barclays Premier League,Burnley,Swansea City,58.98,59.74,0.4482,0.2663,0.2854,1.37,1.05,36.5,29.1,0,1,1.24,1.84,1.71,1.56,0.00,1.05
2016-08-13,2411,Barclays Premier League,Middlesbrough,Stoke City,56.32,60.35,0.4380,0.2692,0.2927,1.30,1.01,33.9,32.5,1,1,1.40,0.55,1.13,1.06,1.05,1.05
2016-08-13,2411,Barclays Premier League,Southampton,Watford,69.49,59.33,0.5759,0.1874,0.2367,1.91,1.05,34.1,30.7,1,1,1.05,0.22,1.52,0.41,1.05,1.05
"""
