"""Helpers to compare Spark results with reference rows."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

from touchline.sources.tables import table_path

TABLES = ("fixtures", "club_ratings", "nation_ratings", "match_csv_lines", "match_venues", "club_grounds",
          "player_tracking", "club_spending", "league_ladder")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with the stored tables registered as views."""
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(data_dir, name)}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    return v


def normalize(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def assert_same_rows(actual, expected, digits: int = 9, ordered: bool = False) -> None:
    """Rows must match as multisets (or in order), doubles to ``digits`` places."""
    a = [tuple(r) for r in actual]
    e = [tuple(r) for r in expected]
    if ordered:
        assert [tuple(_norm(v, digits) for v in r) for r in a] == \
               [tuple(_norm(v, digits) for v in r) for r in e]
        return
    ca, ce = normalize(a, digits), normalize(e, digits)
    if ca != ce:
        only_a = list((ca - ce).elements())[:5]
        only_e = list((ce - ca).elements())[:5]
        raise AssertionError(f"{len(a)} vs {len(e)} rows; only in actual: {only_a}; only in expected: {only_e}")
