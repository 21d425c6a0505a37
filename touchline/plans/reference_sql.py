"""Reference SQL for the jobs, written for DuckDB over views named after the
stored tables (``fixtures``, ``club_ratings``, ``nation_ratings``).

Each statement restates what a job returns in the most literal form, often the
slow one the jobs avoid: team-match rows by self-join, upcoming fixtures by
anti-join, aggregation after joining. Tests run both and compare. Parameters
are the jobs' defaults. Sums are cast to BIGINT and positions to INTEGER so
that types match Spark's. Means of forecast values use the same 8-decimal
scaled integer sum as the jobs.
"""

from __future__ import annotations

AS_OF = "2022-03-13"


def _exact_mean(x: str, scale: int = 8) -> str:
    f = f"1e{scale}"
    return f"(CAST(SUM(CAST(ROUND(({x}) * {f}) AS BIGINT)) AS DOUBLE) / {f} / COUNT({x}))"


def _season(d: str) -> str:
    y = f"(year({d}) - CASE WHEN month({d}) < 8 THEN 1 ELSE 0 END)"
    return (f"CASE WHEN {d} >= DATE '2014-08-01' AND {d} < DATE '2022-08-01' THEN "
            f"CAST({y} AS VARCHAR) || '-' || lpad(CAST(({y} + 1) % 100 AS VARCHAR), 2, '0') END")


_SIDE = ("SELECT match_id, date, league, league_id, team{n} AS team, {h} AS home, spi{n} AS spi, "
         "prob{n} AS prob, proj_score{n} AS proj_score, importance{n} AS importance, "
         "score{n} AS score, xg{n} AS xg, nsxg{n} AS nsxg, adj_score{n} AS adj_score FROM fixtures")

MATCH_SIDES_SQL = f"{_SIDE.format(n=1, h=1)} UNION ALL {_SIDE.format(n=2, h=0)}"

_METRICS = ["spi", "proj_score", "importance", "xg", "nsxg", "adj_score"]


def _team_rows(null_unplayed: bool = False) -> str:
    diff = "(a.score - b.score)"
    if null_unplayed:
        result = (f"CASE WHEN {diff} = 0 THEN 'tie' WHEN {diff} > 0 THEN 'win' "
                  f"WHEN {diff} < 0 THEN 'lose' END")
        points = (f"CASE WHEN {diff} = 0 THEN 1 WHEN {diff} > 0 THEN 3 WHEN {diff} < 0 THEN 0 END")
    else:
        result = f"CASE WHEN {diff} = 0 THEN 'tie' WHEN {diff} > 0 THEN 'win' ELSE 'lose' END"
        points = f"CASE WHEN {diff} = 0 THEN 1 WHEN {diff} > 0 THEN 3 ELSE 0 END"
    metric_cols = ", ".join(f"a.{m} AS {m}, b.{m} AS opp_{m}, a.{m} - b.{m} AS diff_{m}" for m in _METRICS)
    return (
        f"SELECT a.match_id, a.date, a.league, a.league_id, a.team, b.team AS opp_team, a.home, "
        f"a.score, b.score AS opp_score, {diff} AS diff_score, {result} AS match_result, "
        f"{points} AS match_points, a.prob, b.prob AS opp_prob, 1 - a.prob - b.prob AS prob_tie, "
        f"a.prob - b.prob AS diff_prob, {metric_cols} "
        f"FROM ({MATCH_SIDES_SQL}) a JOIN ({MATCH_SIDES_SQL}) b "
        f"ON a.match_id = b.match_id AND a.home <> b.home")


TEAM_MATCHES_SQL = _team_rows()
TEAM_MATCHES_NULL_UNPLAYED_SQL = _team_rows(null_unplayed=True)
PAIR_SIDE_TABLES_SQL = TEAM_MATCHES_SQL
TIDY_TEAM_MATCHES_SQL = f"SELECT *, {_season('date')} AS season FROM ({TEAM_MATCHES_SQL}) tm"
MATCH_SEASONS_SQL = f"SELECT *, {_season('date')} AS season FROM fixtures"

_WITH = (f"WITH tidy AS ({TIDY_TEAM_MATCHES_SQL}), "
         f"played AS (SELECT * FROM tidy WHERE score IS NOT NULL), "
         f"upcoming AS (SELECT * FROM tidy t WHERE NOT EXISTS "
         f"(SELECT 1 FROM played p WHERE p.match_id = t.match_id) AND t.date > DATE '{AS_OF}'), "
         f"completed AS (SELECT * FROM played p WHERE NOT EXISTS "
         f"(SELECT 1 FROM upcoming u WHERE u.season IS NOT DISTINCT FROM p.season)), "
         f"standings AS (SELECT league, season, team, game_played, points, goal_diff, "
         f"CAST(row_number() OVER (PARTITION BY league, season ORDER BY points DESC, team) AS INTEGER) "
         f"AS league_position FROM (SELECT league, season, team, COUNT(*) AS game_played, "
         f"CAST(SUM(match_points) AS BIGINT) AS points, "
         f"CAST(COALESCE(SUM(diff_score), 0) AS BIGINT) AS goal_diff "
         f"FROM completed GROUP BY league, season, team) g), "
         f"big AS (SELECT * FROM completed WHERE league IN ('Barclays Premier League', "
         f"'French Ligue 1', 'German Bundesliga', 'Portuguese Liga', 'Spanish Primera Division', "
         f"'Italy Serie A')) ")

PLAYED_TEAM_MATCHES_SQL = _WITH + "SELECT * FROM played"
UPCOMING_TEAM_MATCHES_SQL = _WITH + "SELECT * FROM upcoming"
COMPLETED_SEASON_TEAM_MATCHES_SQL = _WITH + "SELECT * FROM completed"
COMPLETED_PER_LEAGUE_TEAM_MATCHES_SQL = _WITH + (
    "SELECT * FROM played p WHERE NOT EXISTS (SELECT 1 FROM upcoming u "
    "WHERE u.league = p.league AND u.season IS NOT DISTINCT FROM p.season)")
BIG_LEAGUE_MATCHES_SQL = _WITH + "SELECT * FROM big"
COMPLETED_LEAGUE_SEASONS_SQL = _WITH + (
    "SELECT DISTINCT league || ' ' || COALESCE(season, 'NA') AS league_season FROM big "
    "ORDER BY league_season")
SEASON_STANDINGS_SQL = _WITH + "SELECT * FROM standings"
STANDINGS_GOAL_DIFF_TIEBREAK_SQL = _WITH + (
    "SELECT league, season, team, game_played, points, goal_diff, "
    "CAST(row_number() OVER (PARTITION BY league, season ORDER BY points DESC, goal_diff DESC, team) "
    "AS INTEGER) AS league_position FROM standings")
LEAGUE_TABLE_SQL = _WITH + (
    "SELECT team, game_played, points, goal_diff, league_position FROM standings "
    "WHERE league = 'Barclays Premier League' AND season = '2017-18' "
    "ORDER BY points DESC, goal_diff DESC, team")
TITLE_MARGINS_SQL = _WITH + (
    "SELECT league, season, team, game_played, points, goal_diff, league_position, pts_ahead, "
    "team || ' ' || COALESCE(season, 'NA') AS team_season, "
    "league IN ('Barclays Premier League', 'French Ligue 1', 'German Bundesliga', "
    "'Portuguese Liga', 'Spanish Primera Division', 'Italy Serie A') AS in_big_league "
    "FROM (SELECT *, points - lead(points) OVER (PARTITION BY league, season "
    "ORDER BY points DESC, goal_diff DESC, team) AS pts_ahead FROM standings) s "
    "WHERE league_position = 1 AND game_played >= 20")
STANDINGS_AS_OF_DATE_SQL = _WITH + (
    "SELECT league, season, team, game_played, points, goal_diff, "
    "CAST(row_number() OVER (PARTITION BY league, season ORDER BY points DESC, goal_diff DESC, team) "
    "AS INTEGER) AS league_position FROM (SELECT league, season, team, COUNT(*) AS game_played, "
    "CAST(SUM(match_points) AS BIGINT) AS points, CAST(COALESCE(SUM(diff_score), 0) AS BIGINT) AS goal_diff "
    f"FROM played WHERE date <= DATE '{AS_OF}' GROUP BY league, season, team) g")
CUMULATIVE_POINTS_SQL = _WITH + (
    "SELECT match_id, home, league, season, team, date, "
    "COUNT(*) OVER w AS games_so_far, CAST(SUM(match_points) OVER w AS BIGINT) AS points_so_far, "
    "CAST(COALESCE(SUM(diff_score) OVER w, 0) AS BIGINT) AS goal_diff_so_far FROM played "
    "WINDOW w AS (PARTITION BY league, season, team ORDER BY date, match_id "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)")
TEAM_PERFORMANCE_SQL = _WITH + (
    "SELECT league || ' ' || COALESCE(b.season, 'NA') AS league_season, b.league, b.season, b.team, "
    "s.league_position, COUNT(DISTINCT b.match_id) AS matches_played, "
    f"CASE WHEN COUNT(b.prob) = COUNT(*) THEN {_exact_mean('b.prob')} END AS expected_win_pct, "
    "AVG(CASE WHEN b.match_result = 'win' THEN 1.0 ELSE 0.0 END) AS actual_win_pct, "
    "AVG(CASE WHEN b.match_result = 'win' THEN 1.0 ELSE 0.0 END) - "
    f"CASE WHEN COUNT(b.prob) = COUNT(*) THEN {_exact_mean('b.prob')} END AS win_pct_diff, "
    "s.league_position = 1 AS winner "
    "FROM big b JOIN standings s USING (league, team) "
    "WHERE b.season IS NOT DISTINCT FROM s.season "
    "GROUP BY b.league, b.season, b.team, s.league_position HAVING COUNT(DISTINCT b.match_id) >= 16")

_HOME = (
    "SELECT league, season, COUNT(DISTINCT match_id) AS matches_played, "
    "CASE WHEN COUNT(prob) = COUNT(*) THEN median(prob) END AS med_win_prob, "
    f"CASE WHEN COUNT(prob) = COUNT(*) THEN {_exact_mean('prob')} END AS mean_win_prob, "
    "AVG(CASE WHEN match_result = 'win' THEN 1.0 ELSE 0.0 END) AS actual_win_home "
    "FROM played WHERE home = 1 GROUP BY league, season HAVING COUNT(DISTINCT match_id) >= 26")
HOME_WIN_FORECAST_SQL = _WITH + (
    "SELECT league, season, matches_played, med_win_prob, mean_win_prob, "
    f"league || ' ' || COALESCE(season, 'NA') AS league_season FROM ({_HOME}) h")
TOP_HOME_FORECASTS_SQL = HOME_WIN_FORECAST_SQL + (
    " ORDER BY med_win_prob DESC NULLS LAST, league, season NULLS LAST LIMIT 10")
HOME_WIN_CALIBRATION_SQL = _WITH + (
    "SELECT league, season, 1 AS home, matches_played, med_win_prob, mean_win_prob, "
    f"actual_win_home, actual_win_home - med_win_prob AS act_less_exp FROM ({_HOME}) h")
CALIBRATION_HISTOGRAM_SQL = _WITH + (
    f", v AS (SELECT actual_win_home - med_win_prob AS x FROM ({_HOME}) h "
    "WHERE actual_win_home - med_win_prob IS NOT NULL), "
    "st AS (SELECT MIN(x) AS lo, (MAX(x) - MIN(x)) / 19.0e0 AS w FROM v), "
    "o AS (SELECT lo, w, w / 2 + floor((lo - w / 2) / w) * w AS org FROM st), "
    "b AS (SELECT CAST(CASE WHEN o.w = 0 THEN 0 ELSE greatest(ceil((v.x - o.org) / o.w) - 1, 0) END "
    "AS INTEGER) AS bin FROM v, o), "
    "c AS (SELECT bin, COUNT(*) AS n FROM b GROUP BY bin), "
    "r AS (SELECT CAST(range AS INTEGER) AS bin FROM range(0, (SELECT MAX(bin) + 1 FROM c))) "
    "SELECT r.bin, CASE WHEN o.w = 0 THEN o.lo ELSE o.org + r.bin * o.w END AS lower, "
    "CASE WHEN o.w = 0 THEN o.lo ELSE o.org + r.bin * o.w + o.w END AS upper, "
    "COALESCE(c.n, 0) AS n FROM r CROSS JOIN o LEFT JOIN c ON r.bin = c.bin")
UNEVEN_SCHEDULES_SQL = _WITH + (
    "SELECT league, season, MAX(g) AS max_team_gms, MIN(g) AS min_team_gms FROM "
    "(SELECT league, season, team, COUNT(DISTINCT match_id) AS g FROM played "
    "GROUP BY league, season, team) t GROUP BY league, season HAVING MAX(g) <> MIN(g)")
SEASON_COMPLETION_STATUS_SQL = _WITH + (
    "SELECT k.league, k.season, "
    "(SELECT COUNT(DISTINCT match_id) FROM played p WHERE p.league = k.league "
    "AND p.season IS NOT DISTINCT FROM k.season) AS played, "
    "(SELECT COUNT(DISTINCT match_id) FROM upcoming u WHERE u.league = k.league "
    "AND u.season IS NOT DISTINCT FROM k.season) AS upcoming, "
    "(SELECT COUNT(DISTINCT match_id) FROM tidy t WHERE t.league = k.league "
    "AND t.season IS NOT DISTINCT FROM k.season AND t.match_id NOT IN (SELECT match_id FROM played) "
    "AND t.match_id NOT IN (SELECT match_id FROM upcoming)) AS unresolved, "
    "NOT EXISTS (SELECT 1 FROM upcoming u WHERE u.season IS NOT DISTINCT FROM k.season) "
    "AS complete_global, "
    "NOT EXISTS (SELECT 1 FROM upcoming u WHERE u.league = k.league "
    "AND u.season IS NOT DISTINCT FROM k.season) AS complete_in_league "
    "FROM (SELECT DISTINCT league, season FROM tidy) k")
LEAGUE_SEASON_TEAM_COUNTS_SQL = _WITH + (
    "SELECT k.league, k.season, COUNT(DISTINCT k.team) AS teams, COUNT(DISTINCT k.match_id) AS fixtures, "
    "(SELECT COUNT(DISTINCT match_id) FROM played p WHERE p.league = k.league "
    "AND p.season IS NOT DISTINCT FROM k.season) AS played, "
    "(SELECT CAST(COALESCE(SUM(score), 0) AS BIGINT) FROM played p WHERE p.league = k.league "
    "AND p.season IS NOT DISTINCT FROM k.season) AS goals "
    "FROM tidy k GROUP BY k.league, k.season")
LEAGUE_SEASON_TEAM_COUNTS_SQL = (
    "SELECT league, season, teams, fixtures, played, goals, "
    "CASE WHEN played > 0 THEN goals / played END AS goals_per_played FROM ("
    + LEAGUE_SEASON_TEAM_COUNTS_SQL + ") x")

PREVIEW_MATCHES_SQL = "SELECT * FROM fixtures ORDER BY match_id LIMIT 6"
LEAGUE_MATCH_COUNTS_SQL = (
    "SELECT league, league_id, COUNT(*) AS num_matches FROM fixtures GROUP BY league, league_id "
    "ORDER BY league, league_id")
TEAM_RATING_HISTORY_SQL = (
    "WITH t AS (SELECT team1 AS team FROM fixtures ORDER BY match_id LIMIT 1), "
    "g AS (SELECT match_id, date, 'team1' AS team_col, team1 AS team FROM fixtures UNION ALL "
    "SELECT match_id, date, 'team2', team2 FROM fixtures), "
    "s AS (SELECT match_id, 'spi1' AS spi_col, spi1 AS spi FROM fixtures UNION ALL "
    "SELECT match_id, 'spi2', spi2 FROM fixtures) "
    "SELECT g.match_id, g.date, regexp_replace(g.team_col, '[^0-9]', '', 'g') AS team_num, g.team, "
    "regexp_replace(s.spi_col, '[^0-9]', '', 'g') AS spi_num, s.spi "
    "FROM g JOIN s ON g.match_id = s.match_id "
    "WHERE regexp_replace(g.team_col, '[^0-9]', '', 'g') = regexp_replace(s.spi_col, '[^0-9]', '', 'g') "
    "AND g.team = (SELECT team FROM t)")
MATCHES_BY_MONTH_SQL = (
    "SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month_num, "
    "strftime(date, '%b') AS month, COUNT(*) AS n FROM fixtures GROUP BY ALL")
MONTH_TOTALS_SQL = (
    "SELECT month_num, month, CAST(SUM(n) AS BIGINT) AS n FROM (" + MATCHES_BY_MONTH_SQL
    + ") m GROUP BY month_num, month")

_SCORED = (f"WITH fs AS ({MATCH_SEASONS_SQL}), "
           "scored AS (SELECT * FROM fs WHERE score1 IS NOT NULL AND score2 IS NOT NULL) ")
HOME_ADVANTAGE_BY_LEAGUE_SQL = _SCORED + (
    "SELECT league, season, COUNT(*) AS matches, "
    "AVG(CASE WHEN score1 > score2 THEN 1.0 ELSE 0.0 END) AS home_win_rate, "
    "AVG(CASE WHEN score1 = score2 THEN 1.0 ELSE 0.0 END) AS draw_rate, "
    "AVG(CASE WHEN score1 < score2 THEN 1.0 ELSE 0.0 END) AS away_win_rate, "
    "AVG(CAST(score1 - score2 AS DOUBLE)) AS mean_goal_margin, "
    f"{_exact_mean('prob1')} AS mean_home_forecast FROM scored GROUP BY league, season")
FORECAST_BRIER_BY_LEAGUE_SQL = _SCORED + (
    "SELECT league, season, COUNT(*) AS matches, " + _exact_mean(
        "pow(prob1 - CASE WHEN score1 > score2 THEN 1.0 ELSE 0.0 END, 2) + "
        "pow(probtie - CASE WHEN score1 = score2 THEN 1.0 ELSE 0.0 END, 2) + "
        "pow(prob2 - CASE WHEN score1 < score2 THEN 1.0 ELSE 0.0 END, 2)")
    + " AS brier FROM scored WHERE prob1 IS NOT NULL AND probtie IS NOT NULL AND prob2 IS NOT NULL "
    "GROUP BY league, season")
DRAW_CALIBRATION_SQL = _SCORED + (
    f"SELECT league, season, COUNT(*) AS matches, {_exact_mean('probtie')} AS mean_draw_prob, "
    "AVG(CASE WHEN score1 = score2 THEN 1.0 ELSE 0.0 END) AS draw_rate, "
    f"AVG(CASE WHEN score1 = score2 THEN 1.0 ELSE 0.0 END) - {_exact_mean('probtie')} AS draw_gap "
    "FROM scored WHERE probtie IS NOT NULL GROUP BY league, season")
FORECAST_RELIABILITY_BINS_SQL = (
    "SELECT CAST(least(floor(prob * 10), 9) AS INTEGER) AS bin, COUNT(*) AS n, "
    f"{_exact_mean('prob')} AS mean_prob, "
    "AVG(CASE WHEN match_result = 'win' THEN 1.0 ELSE 0.0 END) AS win_rate "
    f"FROM ({TEAM_MATCHES_SQL}) t WHERE score IS NOT NULL AND opp_score IS NOT NULL "
    "AND prob IS NOT NULL GROUP BY 1")
FORECAST_GOALS_VS_ACTUAL_SQL = _WITH + (
    f"SELECT league, season, COUNT(*) AS team_rows, {_exact_mean('proj_score', 4)} AS mean_proj_score, "
    "AVG(CAST(score AS DOUBLE)) AS mean_score, "
    f"AVG(CAST(score AS DOUBLE)) - {_exact_mean('proj_score', 4)} AS gap "
    "FROM played WHERE proj_score IS NOT NULL GROUP BY league, season")
BIGGEST_UPSETS_SQL = (
    "SELECT match_id, date, league, CASE WHEN score1 > score2 THEN team1 ELSE team2 END AS winner, "
    "CASE WHEN score1 > score2 THEN team2 ELSE team1 END AS loser, "
    "CASE WHEN score1 > score2 THEN prob1 ELSE prob2 END AS winner_prob, "
    "CASE WHEN score1 > score2 THEN score1 ELSE score2 END AS winner_goals, "
    "CASE WHEN score1 > score2 THEN score2 ELSE score1 END AS loser_goals "
    "FROM fixtures WHERE score1 IS NOT NULL AND score2 IS NOT NULL AND score1 <> score2 "
    "AND prob1 IS NOT NULL AND prob2 IS NOT NULL ORDER BY winner_prob, match_id LIMIT 100")

WINNING_STREAKS_SQL = _WITH + (
    ", runs AS (SELECT league, season, team, match_result, "
    "SUM(CASE WHEN match_result = 'win' THEN 0 ELSE 1 END) OVER w AS win_run, "
    "SUM(CASE WHEN match_result IN ('win', 'tie') THEN 0 ELSE 1 END) OVER w AS unb_run FROM played "
    "WINDOW w AS (PARTITION BY league, season, team ORDER BY date, match_id "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)), "
    "wr AS (SELECT league, season, team, win_run, COUNT(*) AS n FROM runs WHERE match_result = 'win' "
    "GROUP BY ALL), "
    "ur AS (SELECT league, season, team, unb_run, COUNT(*) AS n FROM runs "
    "WHERE match_result IN ('win', 'tie') GROUP BY ALL) "
    "SELECT g.league, g.season, g.team, COUNT(*) AS games, "
    "COALESCE((SELECT MAX(n) FROM wr WHERE wr.league = g.league AND wr.season IS NOT DISTINCT FROM g.season "
    "AND wr.team = g.team), 0) AS longest_win_streak, "
    "COALESCE((SELECT MAX(n) FROM ur WHERE ur.league = g.league AND ur.season IS NOT DISTINCT FROM g.season "
    "AND ur.team = g.team), 0) AS unbeaten_streak FROM played g GROUP BY g.league, g.season, g.team")
XG_LUCK_BY_TEAM_SQL = _WITH + (
    "SELECT league, season, team, COUNT(*) AS matches, CAST(SUM(diff_score) AS BIGINT) AS goal_diff, "
    "CAST(SUM(CAST(ROUND(diff_xg * 1e4) AS BIGINT)) AS DOUBLE) / 1e4 AS xg_diff, "
    "SUM(diff_score) - CAST(SUM(CAST(ROUND(diff_xg * 1e4) AS BIGINT)) AS DOUBLE) / 1e4 AS luck "
    "FROM played WHERE score IS NOT NULL AND opp_score IS NOT NULL AND xg IS NOT NULL "
    "AND opp_xg IS NOT NULL GROUP BY league, season, team")
REST_DAYS_BY_TEAM_MATCH_SQL = _WITH + (
    "SELECT match_id, home, team, date, CAST(date - lag(date) OVER "
    "(PARTITION BY team ORDER BY date, match_id) AS INTEGER) AS rest_days FROM played")
REST_DAYS_WIN_RATE_SQL = _WITH + (
    ", r AS (SELECT match_id, home, date - lag(date) OVER (PARTITION BY team ORDER BY date, match_id) "
    "AS rest_days FROM played) "
    "SELECT CAST(least(r.rest_days, 15) AS INTEGER) AS rest, COUNT(*) AS n, "
    "AVG(CASE WHEN p.match_result = 'win' THEN 1.0 ELSE 0.0 END) AS win_rate, "
    "AVG(CAST(p.match_points AS DOUBLE)) AS points_per_game "
    "FROM r JOIN played p USING (match_id, home) WHERE r.rest_days IS NOT NULL GROUP BY 1")
TEAM_FORM_LAST5_SQL = _WITH + (
    "SELECT match_id, home, team, CAST(COUNT(*) OVER w AS INTEGER) AS form_games, "
    "CASE WHEN COUNT(*) OVER w > 0 THEN CAST(SUM(match_points) OVER w AS BIGINT) END AS form_points "
    "FROM played WINDOW w AS (PARTITION BY league, team ORDER BY date, match_id "
    "ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)")
HEAD_TO_HEAD_RECORDS_SQL = (
    "WITH s AS (SELECT team1 AS t, team2 AS o, score1 AS gt, score2 AS go FROM fixtures "
    "WHERE score1 IS NOT NULL AND score2 IS NOT NULL AND team1 <> team2 UNION ALL "
    "SELECT team2, team1, score2, score1 FROM fixtures "
    "WHERE score1 IS NOT NULL AND score2 IS NOT NULL AND team1 <> team2) "
    "SELECT t AS team_a, o AS team_b, COUNT(*) AS matches, COUNT(*) FILTER (WHERE gt > go) AS a_wins, "
    "COUNT(*) FILTER (WHERE gt < go) AS b_wins, COUNT(*) FILTER (WHERE gt = go) AS draws, "
    "CAST(SUM(gt) AS BIGINT) AS a_goals, CAST(SUM(go) AS BIGINT) AS b_goals "
    "FROM s WHERE t < o GROUP BY t, o")
TEAM_HOME_AWAY_SPLIT_SQL = _WITH + (
    "SELECT league, season, team, home, COUNT(*) AS games, CAST(SUM(match_points) AS BIGINT) AS points, "
    "SUM(match_points) / COUNT(*) AS points_per_game, CAST(SUM(score) AS BIGINT) AS goals_for, "
    "CAST(COALESCE(SUM(opp_score), 0) AS BIGINT) AS goals_against FROM played "
    "GROUP BY league, season, team, home")
RATING_CHANGE_BY_TEAM_SEASON_SQL = _WITH + (
    "SELECT league, season, team, COUNT(*) AS fixtures, "
    "first(spi ORDER BY date, match_id) AS first_spi, last(spi ORDER BY date, match_id) AS last_spi, "
    "last(spi ORDER BY date, match_id) - first(spi ORDER BY date, match_id) AS spi_change, "
    "MAX(spi) AS max_spi, MIN(spi) AS min_spi FROM tidy GROUP BY league, season, team")
RESULTS_AGAINST_TOP_TEAMS_SQL = _WITH + (
    "SELECT league, season, team, opp_spi >= 80 AS vs_top, COUNT(*) AS games, "
    "AVG(CAST(match_points AS DOUBLE)) AS points_per_game, "
    "AVG(CASE WHEN match_result = 'win' THEN 1.0 ELSE 0.0 END) AS win_rate, "
    "AVG(CAST(diff_score AS DOUBLE)) AS mean_diff_score FROM played WHERE opp_spi IS NOT NULL "
    "GROUP BY league, season, team, opp_spi >= 80")

FIXTURE_QUALITY_CHECKS_SQL = (
    "SELECT match_id, 'half_scored' AS failed_check FROM fixtures WHERE (score1 IS NULL) <> (score2 IS NULL) "
    "UNION ALL SELECT match_id, 'null_probability' FROM fixtures "
    "WHERE prob1 IS NULL OR prob2 IS NULL OR probtie IS NULL "
    "UNION ALL SELECT match_id, 'probability_sum' FROM fixtures WHERE abs(prob1 + prob2 + probtie - 1) > 0.001 "
    "UNION ALL SELECT match_id, 'self_match' FROM fixtures WHERE team1 = team2 "
    "UNION ALL SELECT match_id, 'no_season' FROM fixtures "
    "WHERE date < DATE '2014-08-01' OR date >= DATE '2022-08-01' "
    "UNION ALL SELECT f.match_id, 'repeated_fixture' FROM fixtures f WHERE EXISTS (SELECT 1 FROM fixtures g "
    "WHERE g.date = f.date AND g.league_id = f.league_id AND g.team1 = f.team1 AND g.team2 = f.team2 "
    "AND g.match_id < f.match_id)")
DEDUPE_FIXTURES_SQL = (
    "SELECT * FROM fixtures f WHERE NOT EXISTS (SELECT 1 FROM fixtures g WHERE g.date = f.date "
    "AND g.league_id = f.league_id AND g.team1 = f.team1 AND g.team2 = f.team2 AND g.match_id < f.match_id)")
CLUB_RATING_COVERAGE_SQL = (
    "WITH n AS (SELECT team1 AS name FROM fixtures UNION SELECT team2 FROM fixtures) "
    "SELECT n.name, 'no_rating' AS issue, (SELECT COUNT(*) FROM fixtures f "
    "WHERE f.team1 = n.name OR f.team2 = n.name) AS fixtures_count FROM n "
    "WHERE n.name NOT IN (SELECT name FROM club_ratings) "
    "UNION ALL SELECT name, 'no_fixtures', 0 FROM club_ratings WHERE name NOT IN (SELECT name FROM n)")
SPI_VS_CLUB_RATING_SQL = (
    "WITH s AS (SELECT team1 AS name, date, match_id, spi1 AS spi FROM fixtures UNION ALL "
    "SELECT team2, date, match_id, spi2 FROM fixtures), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY name ORDER BY date DESC, match_id DESC) AS rn FROM s) "
    "SELECT c.name, r.date AS latest_date, r.spi AS latest_spi, c.spi AS list_spi, "
    "c.spi - r.spi AS difference FROM club_ratings c JOIN r ON r.name = c.name AND r.rn = 1")
LEAGUE_STRENGTH_FROM_RATINGS_SQL = (
    "WITH a AS (SELECT league, COUNT(*) AS clubs, " + _exact_mean("spi", 4) + " AS mean_spi, "
    + _exact_mean("off", 4) + " AS mean_off, " + _exact_mean('"def"', 4) + " AS mean_def, "
    "arg_min(name, (-spi, name)) AS best_club FROM club_ratings WHERE league IS NOT NULL GROUP BY league) "
    "SELECT *, CAST(row_number() OVER (ORDER BY mean_spi DESC, league) AS INTEGER) AS strength_rank FROM a")
RANK_MOVERS_SQL = (
    "WITH m AS (SELECT name, rank, prev_rank, prev_rank - rank AS movement FROM club_ratings "
    "WHERE prev_rank IS NOT NULL) "
    "(SELECT 'up' AS direction, * FROM m ORDER BY movement DESC, name LIMIT 20) UNION ALL "
    "(SELECT 'down', * FROM m ORDER BY movement, name LIMIT 20)")
NATION_RATINGS_BY_CONFED_SQL = (
    "SELECT confed, COUNT(*) AS nations, " + _exact_mean("spi", 4) + " AS mean_spi, "
    "arg_min(name, (-spi, rank, name)) AS best_nation, arg_min(rank, (-spi, rank, name)) AS best_rank, "
    "COUNT(*) FILTER (WHERE rank <= 50) AS in_top_50 FROM nation_ratings GROUP BY confed")
WRITE_MATCH_SNAPSHOT_SQL = f"SELECT *, DATE '{AS_OF}' AS snapshot_date FROM fixtures"
INGEST_CLUB_RANKINGS_SQL = f"SELECT *, DATE '{AS_OF}' AS snapshot_date FROM club_ratings"
INGEST_NATION_RANKINGS_SQL = f"SELECT *, DATE '{AS_OF}' AS snapshot_date FROM nation_ratings"

# Fixtures away from the first side's own ground.
NEUTRAL_VENUE_DETECTION_SQL = """
SELECT f.match_id, f.date, f.league, f.team1, f.team2, v.ground_id
FROM fixtures f JOIN match_venues v ON v.match_id = f.match_id
WHERE EXISTS (SELECT 1 FROM club_grounds g WHERE g.name = f.team1 AND g.ground_id != v.ground_id)
  AND EXISTS (SELECT 1 FROM club_grounds g WHERE g.name = f.team2 AND g.ground_id != v.ground_id)
"""

# Great-circle distance on a sphere of radius 6371 km, by the law of cosines.
TRAVEL_DISTANCE_EFFECT_SQL = """
WITH t AS (
  SELECT f.*, 6371 * acos(least(1, greatest(-1, sin(radians(a.latitude)) * sin(radians(v.latitude)) +
    cos(radians(a.latitude)) * cos(radians(v.latitude)) * cos(radians(a.longitude - v.longitude))))) AS km
  FROM fixtures f JOIN match_venues v ON v.match_id = f.match_id JOIN club_grounds a ON a.name = f.team2
  WHERE score1 IS NOT NULL AND score2 IS NOT NULL AND a.latitude IS NOT NULL AND a.longitude IS NOT NULL)
SELECT CAST(floor(km / 100) * 100 AS INTEGER) AS distance_from, count(*) AS matches,
       avg(CASE WHEN score1 > score2 THEN 1.0 ELSE 0.0 END) AS home_win_rate,
       avg(CASE WHEN score1 = score2 THEN 1.0 ELSE 0.0 END) AS draw_rate,
       avg(CASE WHEN score1 < score2 THEN 1.0 ELSE 0.0 END) AS away_win_rate, avg(score1 - score2) AS mean_goal_margin,
       avg(CASE WHEN score1 < score2 THEN 1.0 ELSE 0.0 END) FILTER (prob2 IS NOT NULL) - avg(prob2) AS away_less_forecast
FROM t GROUP BY 1
"""

# Points beyond the least-squares line of points on goal difference, both per game.
POINTS_AGAINST_GOAL_DIFF_SQL = f"""
WITH s AS ({SEASON_STANDINGS_SQL}),
line AS (SELECT coalesce(regr_slope(points / game_played, goal_diff / game_played), 0) AS b,
                avg(points / game_played) AS my, avg(goal_diff / game_played) AS mx FROM s),
e AS (SELECT s.*, game_played * (my - b * mx + b * goal_diff / game_played) AS expected_points FROM s, line)
SELECT league, season, team, game_played, points, goal_diff, expected_points, points - expected_points AS luck FROM e
"""

PLAYER_DISTANCE_COVERED_SQL = """
WITH p AS (
  SELECT match_id, team, count(*) AS players, count(distance_km) AS tracked, sum(distance_km) AS total_km,
         90 * sum(distance_km) / nullif(sum(minutes) FILTER (distance_km IS NOT NULL), 0) AS km_per_90,
         max(distance_km) AS top_km
  FROM player_tracking GROUP BY match_id, team)
SELECT p.match_id, p.team, f.date, f.league, players, tracked, total_km, km_per_90,
       (SELECT min(player_id) FROM player_tracking t
        WHERE t.match_id = p.match_id AND t.team = p.team AND t.distance_km = p.top_km) AS top_player, top_km
FROM p LEFT JOIN fixtures f ON f.match_id = p.match_id
"""

# Correlations are null where one side of them is the same in all rows.
PAYROLL_ALLOCATION_EFFECT_SQL = f"""
WITH r AS (
  SELECT league, season, team, avg(match_points) AS ppg FROM ({PLAYED_TEAM_MATCHES_SQL}) GROUP BY ALL),
s AS (
  SELECT r.*, wages, transfer_fees AS fees,
         CASE WHEN wages + transfer_fees > 0 THEN wages / (wages + transfer_fees) END AS part
  FROM r JOIN club_spending c ON c.name = r.team AND c.season = r.season)
SELECT league, season, count(*) AS clubs,
       CASE WHEN min(wages) < max(wages) AND min(ppg) FILTER (wages IS NOT NULL) < max(ppg) FILTER (wages IS NOT NULL)
            THEN corr(wages, ppg) END AS wages_corr,
       CASE WHEN min(fees) < max(fees) AND min(ppg) FILTER (fees IS NOT NULL) < max(ppg) FILTER (fees IS NOT NULL)
            THEN corr(fees, ppg) END AS fees_corr,
       CASE WHEN min(part) < max(part) AND min(ppg) FILTER (part IS NOT NULL) < max(ppg) FILTER (part IS NOT NULL)
            THEN corr(part, ppg) END AS wage_share_corr
FROM s GROUP BY league, season
"""
