"""Raw line parsing, load-order numbering, CSV files and dated snapshots."""

import os

import pytest
from pyspark.sql import functions as F

from fixtures_data import EDGE_ROWS, fixture_frame
from touchline.operators import sides, standings, status
from touchline.plans import ingest_jobs
from touchline.schema import CLUB_RATING_SCHEMA, FIXTURE_SCHEMA, RAW_FIXTURE_COLUMNS
from touchline.sources import match_lines, snapshots

HEADER = ",".join(RAW_FIXTURE_COLUMNS)
GOOD = "2016-08-12,1843,French Ligue 1,Bastia,Paris Saint-Germain,51.16,85.68,0.0463,0.8380,0.1157,0.91,2.36,NA,,0,1,,,,,,"
# Invented lines: quoting, padding, accents, apostrophes and typical corruption.
LINES = [
    ("b.csv", 1, "\ufeff" + HEADER),
    ("b.csv", 2, GOOD),
    ("b.csv", 3, '2016-08-13,2411,"Ligue, ""One""",  Saint-Étienne  ,Dynamo Li\'s,1,2,0.1,0.2,0.7,1,1,,,1,1,,,,,,'),
    ("b.csv", 4, ""),
    ("b.csv", 5, "12/08/2016" + GOOD[10:]),
    ("b.csv", 6, GOOD.replace("0.0463", "n/a")),
    ("b.csv", 7, GOOD.replace(",0,1,", ",-1,1,")),
    ("b.csv", 8, GOOD[:40]),
    ("b.csv", 9, GOOD + ",extra"),
    ("a.csv", 1, HEADER),
    ("a.csv", 2, GOOD),
    ("a.csv", 3, GOOD),
]


@pytest.fixture(scope="module")
def parsed(spark):
    df = spark.createDataFrame(LINES, "file_name string, line_no long, line string")
    return match_lines.parse_match_lines(df)


def test_valid_rows_numbered_in_file_order(parsed):
    rows = match_lines.typed_match_rows(parsed).orderBy("match_id").collect()
    assert [r.match_id for r in rows] == [1, 2, 3, 4]
    assert rows[0].team1 == "Bastia" and rows[1].team1 == "Bastia"
    third = rows[3]
    assert third.league == 'Ligue, "One"' and third.team1 == "Saint-Étienne"
    assert third.team2 == "Dynamo Li's"
    assert rows[0].importance1 is None and rows[0].importance2 is None and rows[0].xg1 is None


def test_quarantine_reasons(parsed):
    bad = {(r.file_name, r.line_no): r.reason for r in match_lines.quarantined_lines(parsed).collect()}
    assert set(bad) == {("b.csv", n) for n in (5, 6, 7, 8, 9)}
    assert "date" in bad[("b.csv", 5)] and "prob1" in bad[("b.csv", 6)]
    assert "score1" in bad[("b.csv", 7)] and "fields" in bad[("b.csv", 8)]


def test_padded_and_quoted_fields_read_as_plain_ones(spark):
    # Invented variants of one line; the last two have an impossible date and a number too large for its column.
    lines = [GOOD, GOOD.replace(",", " , "), ",".join(f'"{field}"' for field in GOOD.split(",")), GOOD.replace("0.0463", "+4.63e-2"),
             "2016-02-30" + GOOD[10:], GOOD.replace("1843", "99999999999")]
    rows = match_lines.parse_match_lines(spark.createDataFrame(
        [("c.csv", i, line) for i, line in enumerate(lines)], "file_name string, line_no long, line string")).orderBy("line_no").collect()
    assert [r.reason for r in rows[:4]] == [None] * 4 and len({tuple(r[c] for c in RAW_FIXTURE_COLUMNS) for r in rows[:4]}) == 1
    assert rows[0].prob1 == 0.0463 and "date" in rows[4].reason and "league_id" in rows[5].reason


def test_every_data_line_accounted_once(parsed):
    kinds = {r.kind: r["count"] for r in parsed.groupBy("kind").count().collect()}
    assert kinds == {"header": 2, "blank": 1, "data": 9}


def test_numbering_across_blocks(spark):
    rows = [(f"f{f}", n, "x") for f in range(3) for n in range(1, 40)]
    df = spark.createDataFrame(rows, "file_name string, line_no long, line string").repartition(7)
    numbered = match_lines.number_in_order(df, block_lines=8).orderBy("file_name", "line_no")
    assert [r.match_id for r in numbered.collect()] == list(range(1, len(rows) + 1))


def test_read_match_files_numbers_lines(spark, scratch):
    for name, n in (("x.csv", 300), ("y.csv", 5)):
        with open(os.path.join(scratch, name), "w") as fh:
            fh.write("\n".join(f"{name}-{i}" for i in range(1, n + 1)) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    try:
        df = match_lines.read_match_files(spark, scratch).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(df) == 305
    for r in df:
        assert r.line == f"{os.path.basename(r.file_name)}-{r.line_no}"


def test_reading_match_files_shuffles_no_lines(spark, scratch):
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")  # as if the files were large
    try:
        plan = match_lines.read_match_files(spark, scratch)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(limit, before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_snapshot_rerun_replaces_only_its_date(spark, scratch):
    root = os.path.join(scratch, "snap")
    fx = fixture_frame(spark, EDGE_ROWS)
    snapshots.write_snapshot(fx, root, "2018-01-01")
    snapshots.write_snapshot(fx.limit(3), root, "2018-02-01")
    snapshots.write_snapshot(fx.filter("match_id <= 5"), root, "2018-02-01")
    assert snapshots.read_snapshot(spark, root, "2018-01-01", FIXTURE_SCHEMA).count() == 10
    assert snapshots.read_snapshot(spark, root, "2018-02-01", FIXTURE_SCHEMA).count() == 5
    assert snapshots.read_snapshot(spark, root, "2019-01-01", FIXTURE_SCHEMA).count() == 0


def test_snapshot_read_prunes_partitions(spark, scratch):
    root = os.path.join(scratch, "snap2")
    snapshots.write_snapshot(fixture_frame(spark, EDGE_ROWS), root, "2018-01-01")
    plan = snapshots.read_snapshot(spark, root, "2018-01-01", FIXTURE_SCHEMA) \
        ._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(snapshot_date" in plan


def test_tidy_store_round_trip(spark, scratch):
    tidy = sides.tidy_team_matches(fixture_frame(spark, EDGE_ROWS))
    path = os.path.join(scratch, "tidy")
    snapshots.write_tidy(tidy, path)
    back = snapshots.read_tidy(spark, path, tidy.schema).select(*tidy.columns)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, tidy.collect()), key=str)
    assert back.filter(F.col("season").isNull()).count() == 2


def test_read_matches_from_csv_files(spark, scratch):
    from fixtures_data import REAL_CSV
    from touchline.sources.csv_files import read_matches
    for name, body in (("m1.csv", REAL_CSV), ("m2.csv", REAL_CSV + "bad,line\n")):
        with open(os.path.join(scratch, name), "w", encoding="utf-8") as fh:
            fh.write(body)
    rows, bad = read_matches(spark, scratch)
    got = rows.orderBy("match_id").collect()
    assert [r.match_id for r in got] == list(range(1, 13))
    assert bad.count() == 1


def test_read_rankings_infers_types(spark, scratch):
    from touchline.sources.csv_files import read_rankings
    path = os.path.join(scratch, "rank.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("rank,prev_rank,name,league,off,def,spi\n1,2,Club A,L1,2.5,0.4,88.1\n2,NA,Club B,,1.9,0.7,80.0\n")
    df = read_rankings(spark, path)
    rows = {r.name: r for r in df.collect()}
    assert dict(df.dtypes)["spi"] == "double" and rows["Club B"].prev_rank is None
    assert rows["Club B"].league is None


def test_read_rankings_keeps_every_text(spark, scratch):
    from touchline.schema import CLUB_RATING_SCHEMA
    from touchline.sources.csv_files import read_rankings
    rows = [("NA", 1, None, "", 2.5, 0.4, 88.1), ("", 2, 3, None, None, 0.7, 80.0), (' Club "B", C ', 3, 1, "NA", 1.0, 1.0, 7.0)]
    frame = spark.createDataFrame([dict(zip(["name", "rank", "prev_rank", "league", "off", "def", "spi"], r)) for r in rows],
                                  CLUB_RATING_SCHEMA)
    path = os.path.join(scratch, "ratings")
    (frame.write.option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(path))
    assert sorted(read_rankings(spark, path, CLUB_RATING_SCHEMA).collect(), key=lambda r: r["rank"]) == frame.collect()


def test_an_empty_rerun_replaces_its_date_only(spark, scratch):
    rows, schema = spark.range(4), spark.range(1).schema
    root = f"{scratch}/quarantine"
    for day in ("2018-01-01", "2018-02-01"):
        snapshots.write_snapshot(rows, root, day)
    snapshots.write_snapshot(rows.limit(0), root, "2018-02-01")
    assert snapshots.read_snapshot(spark, root, "2018-02-01", schema).count() == 0
    assert snapshots.read_snapshot(spark, root, "2018-01-01", schema).count() == 4


def test_downloads_become_league_tables_by_date(spark, scratch):
    # Edge-case fixtures as a download, with one line that isn't valid.
    day, root = "2018-09-22", f"{scratch}/loaded"
    frame = fixture_frame(spark, EDGE_ROWS)
    names = frame.columns[1:]
    lines = [",".join("NA" if v is None else str(v) for v in row) for row in frame.select(*names).collect()]
    for folder, body in {"matches": [",".join(names), *lines, "2018-08-01,too,short"],
                         "clubs": ["name,rank,prev_rank,league,off,def,spi", '"Ash ""A"", United",1,,Alpha,2.5,0.5,80.0'],
                         "nations": ["name,rank,confed,off,def,spi", "Land,1,North,2.5,0.5,80.0"]}.items():
        os.makedirs(f"{scratch}/{folder}")
        with open(f"{scratch}/{folder}/file.csv", "w", encoding="utf-8") as file:
            file.write("\n".join(body) + "\n")
    sources = [f"{scratch}/{folder}" for folder in ("matches", "clubs", "nations")]
    ingest_jobs.load_downloads(spark, *sources, root, day)
    ingest_jobs.load_downloads(spark, f"{scratch}/clubs", *sources[1:], root, "2018-10-01")  # no valid match line
    tidy = sides.tidy_team_matches(frame)
    expected = standings.season_standings(
        status.completed_season_matches(status.played_matches(tidy), status.upcoming_matches(tidy, day))).collect()
    found = ingest_jobs.stored_season_standings(spark, root, day).collect()
    assert sorted(map(str, found)) == sorted(map(str, expected)) and found
    assert ingest_jobs.stored_season_standings(spark, root, "2018-10-01").count() == 0
    club = snapshots.read_snapshot(spark, f"{root}/club_ratings", day, CLUB_RATING_SCHEMA).first()
    assert (club.name, club.prev_rank, club.spi) == ('Ash "A", United', None, 80.0)


def test_numbering_over_many_blocks_and_files(spark):
    lines = [(f"f{i % 7}", i * 3) for i in range(500)]
    rows = match_lines.number_in_order(spark.createDataFrame(lines, "file_name string, line_no long"), block_lines=50)
    assert [(r.file_name, r.line_no) for r in rows.orderBy("match_id").collect()] == sorted(lines)
    assert sorted(r.match_id for r in rows.collect()) == list(range(1, 501))
