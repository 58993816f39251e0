"""Reference SQL (DuckDB dialect) for the player and team jobs."""

from .feeds_sql import DECODED

SNAPSHOTS = DECODED + """,
snap AS (
  SELECT response_id, fetched_at, body,
         row_number() OVER (ORDER BY fetched_at, response_id) AS seq
  FROM boot_usable
),
listing AS (
  SELECT s.seq, s.fetched_at, CAST(p->>'$.id' AS BIGINT) AS id,
         CAST(p->>'$.team' AS INTEGER) AS team_id, CAST(p->>'$.now_cost' AS INTEGER) AS now_cost,
         CAST(p->>'$.element_type' AS INTEGER) AS position
  FROM (SELECT seq, fetched_at, unnest(json_extract(body, '$.elements[*]')) AS p FROM snap) s
),
current_players AS (
  SELECT CAST(p->>'$.id' AS BIGINT) AS id, CAST(p->>'$.element_type' AS INTEGER) AS position,
         CAST(p->>'$.now_cost' AS INTEGER) AS now_cost
  FROM (SELECT unnest(json_extract(body, '$.elements[*]')) AS p FROM boot_current)
),
season AS (
  SELECT id, CAST(sum(total_points) AS BIGINT) AS total_points, CAST(sum(minutes) AS BIGINT) AS minutes,
         CAST(sum(goals_scored) AS BIGINT) AS goals_scored, CAST(sum(assists) AS BIGINT) AS assists,
         CAST(sum(bonus) AS BIGINT) AS bonus, sum(expected_goals) AS expected_goals,
         CAST(count(*) FILTER (WHERE minutes > 0) AS INTEGER) AS appearances
  FROM live_stats GROUP BY id
),
finished AS (
  SELECT f.* FROM (
    SELECT x.*, c.fetched_at AS list_fetched, c.response_id AS list_id
    FROM fixtures x JOIN fix_current c ON c.gameweek = x.event
  ) f
  WHERE f.finished AND f.team_h_score IS NOT NULL AND f.team_a_score IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY fixture_id ORDER BY list_fetched DESC, list_id DESC) = 1
),
match_sides AS (
  SELECT event, fixture_id, kickoff_time, team_h AS team_id, team_h_score AS gf, team_a_score AS ga
  FROM finished
  UNION ALL
  SELECT event, fixture_id, kickoff_time, team_a, team_a_score, team_h_score FROM finished
)"""

PLAYER_SEASON_STATS_SQL = "WITH" + SNAPSHOTS + """
SELECT s.*, p.full_name, p.team_name, p.position
FROM season s LEFT JOIN player_info p ON p.id = s.id
"""

PLAYER_FORM_SQL = "WITH" + SNAPSHOTS + """
SELECT a.id, a.gameweek, avg(b.total_points) AS form, CAST(count(*) AS INTEGER) AS n_gameweeks,
       CAST(sum(b.minutes) AS BIGINT) AS minutes_5
FROM live_stats a JOIN live_stats b ON b.id = a.id AND b.gameweek BETWEEN a.gameweek - 4 AND a.gameweek
GROUP BY a.id, a.gameweek
"""

POINTS_PER_COST_SQL = "WITH" + SNAPSHOTS + """
, v AS (
  SELECT c.id, c.position, c.now_cost, CAST(COALESCE(s.total_points, 0) AS BIGINT) AS season_points,
         COALESCE(s.total_points, 0) / (c.now_cost / 10.0) AS points_per_million
  FROM current_players c LEFT JOIN season s ON s.id = c.id WHERE c.now_cost > 0
)
SELECT v.*, CAST(1 + (SELECT count(*) FROM v w WHERE w.position = v.position
                      AND w.points_per_million > v.points_per_million) AS INTEGER) AS position_rank
FROM v
"""

PLAYER_PRICE_CHANGES_SQL = "WITH" + SNAPSHOTS + """
, l AS (
  SELECT id, fetched_at, now_cost, lag(now_cost) OVER (PARTITION BY id ORDER BY seq) AS old_cost,
         lag(seq) OVER (PARTITION BY id ORDER BY seq) AS prev_seq
  FROM listing
)
SELECT id, fetched_at AS changed_at, old_cost, now_cost AS new_cost,
       CAST(now_cost - old_cost AS INTEGER) AS delta
FROM l WHERE prev_seq IS NOT NULL AND old_cost <> now_cost
"""

PLAYER_TEAM_HISTORY_SQL = "WITH" + SNAPSHOTS + """
, marked AS (
  SELECT id, seq, team_id,
         CASE WHEN lag(seq) OVER (PARTITION BY id ORDER BY seq) = seq - 1
               AND lag(team_id) OVER (PARTITION BY id ORDER BY seq) IS NOT DISTINCT FROM team_id
              THEN 0 ELSE 1 END AS new_spell
  FROM listing
), spells AS (
  SELECT id, team_id, seq, sum(new_spell) OVER (PARTITION BY id ORDER BY seq) AS spell FROM marked
), bounds AS (
  SELECT id, spell, any_value(team_id) AS team_id, min(seq) AS first_seq, max(seq) AS last_seq
  FROM spells GROUP BY id, spell
)
SELECT b.id, b.team_id, f.fetched_at AS valid_from, t.fetched_at AS valid_to
FROM bounds b JOIN snap f ON f.seq = b.first_seq LEFT JOIN snap t ON t.seq = b.last_seq + 1
"""

LIVE_POINTS_REVISIONS_SQL = """
WITH usable AS (
  SELECT DISTINCT response_id, gameweek, fetched_at, body FROM live_responses
  WHERE status = 200 AND CASE WHEN json_valid(body)
    THEN json_type(body, '$.elements') = 'ARRAY' AND json_array_length(body, '$.elements') > 0
    ELSE false END
), seqd AS (
  SELECT *, row_number() OVER (PARTITION BY gameweek ORDER BY fetched_at, response_id) AS seq FROM usable
), el AS (
  SELECT gameweek, seq, fetched_at, CAST(e->>'$.id' AS BIGINT) AS id,
         CAST(e->>'$.stats.total_points' AS BIGINT) AS pts, CAST(e->>'$.stats.bonus' AS BIGINT) AS bonus
  FROM (SELECT gameweek, seq, fetched_at, unnest(json_extract(body, '$.elements[*]')) AS e FROM seqd)
)
SELECT n.gameweek, n.id, n.fetched_at AS revised_at, o.pts AS old_points, n.pts AS new_points,
       o.bonus AS old_bonus, n.bonus AS new_bonus
FROM el n JOIN el o ON o.gameweek = n.gameweek AND o.id = n.id AND o.seq = n.seq - 1
WHERE o.pts IS DISTINCT FROM n.pts
"""

TOP_SCORERS_BY_POSITION_SQL = "WITH" + SNAPSHOTS + """
, ranked AS (
  SELECT p.position, s.id, p.full_name, s.total_points,
         row_number() OVER (PARTITION BY p.position ORDER BY s.total_points DESC, s.id) AS rank
  FROM season s JOIN player_info p ON p.id = s.id WHERE p.position BETWEEN 1 AND 4
)
SELECT position, CAST(rank AS INTEGER) AS rank, id, full_name, total_points FROM ranked WHERE rank <= 10
"""

XG_OVERPERFORMANCE_SQL = "WITH" + SNAPSHOTS + """
, t AS (
  SELECT id, CAST(sum(minutes) AS BIGINT) AS minutes, CAST(sum(goals_scored) AS BIGINT) AS goals,
         COALESCE(sum(expected_goals), 0.0) AS xg
  FROM live_stats GROUP BY id
)
SELECT t.id, p.full_name, t.minutes, t.goals, t.xg, t.goals - t.xg AS difference,
       (t.goals - t.xg) * 90 / t.minutes AS per_90
FROM t LEFT JOIN player_info p ON p.id = t.id WHERE t.minutes > 0
"""

TEAM_FANTASY_POINTS_SQL = "WITH" + SNAPSHOTS + """
SELECT s.gameweek, p.team_id, CAST(sum(s.total_points) AS BIGINT) AS points, count(*) AS players,
       count(*) FILTER (WHERE s.goals_scored > 0) AS scorers
FROM live_stats s JOIN player_info p ON p.id = s.id WHERE p.team_id IS NOT NULL
GROUP BY s.gameweek, p.team_id
"""

POINTS_BY_DIFFICULTY_SQL = "WITH" + SNAPSHOTS + """
, side AS (
  SELECT event, team_h AS team_id, team_h_difficulty AS difficulty FROM fixtures
  UNION ALL SELECT event, team_a, team_a_difficulty FROM fixtures
), single AS (
  SELECT event, team_id, any_value(difficulty) AS difficulty FROM side
  GROUP BY event, team_id HAVING count(*) = 1
)
SELECT p.position, g.difficulty, count(*) AS appearances, avg(s.total_points) AS mean_points
FROM live_stats s JOIN player_info p ON p.id = s.id
JOIN single g ON g.event = s.gameweek AND g.team_id = p.team_id
WHERE s.minutes > 0
GROUP BY p.position, g.difficulty
"""

FIXTURE_DIFFICULTY_NEXT5_SQL = "WITH" + SNAPSHOTS + """
, side AS (
  SELECT event, team_h AS team_id, team_h_difficulty AS difficulty FROM fixtures
  UNION ALL SELECT event, team_a, team_a_difficulty FROM fixtures
), grid AS (
  SELECT t.team_id, CAST(g.gameweek AS INTEGER) AS gameweek
  FROM teams t, (SELECT unnest(range(1, 39)) AS gameweek) g
)
SELECT g.gameweek, g.team_id, CAST(count(s.event) AS INTEGER) AS n_matches,
       CAST(COALESCE(sum(s.difficulty), 0) AS BIGINT) AS difficulty
FROM grid g LEFT JOIN side s ON s.team_id = g.team_id
  AND s.event BETWEEN g.gameweek + 1 AND g.gameweek + 5 AND s.event <= 38
GROUP BY g.gameweek, g.team_id
"""

DOUBLE_BLANK_GAMEWEEKS_SQL = "WITH" + SNAPSHOTS + """
, side AS (
  SELECT event, team_h AS team_id FROM fixtures UNION ALL SELECT event, team_a FROM fixtures
), grid AS (
  SELECT t.team_id, CAST(g.gameweek AS INTEGER) AS event
  FROM teams t, (SELECT unnest(range(1, 39)) AS gameweek) g
), counted AS (
  SELECT g.event, g.team_id, CAST(count(s.event) AS INTEGER) AS n_matches
  FROM grid g LEFT JOIN side s ON s.team_id = g.team_id AND s.event = g.event
  GROUP BY g.event, g.team_id
)
SELECT event, team_id, n_matches, CASE WHEN n_matches = 0 THEN 'blank' ELSE 'double' END AS kind
FROM counted WHERE n_matches <> 1
"""

TEAM_GAMEWEEK_RESULTS_SQL = "WITH" + SNAPSHOTS + """
SELECT event, team_id, CAST(count(*) AS INTEGER) AS matches, CAST(sum(gf) AS INTEGER) AS goals_for,
       CAST(sum(ga) AS INTEGER) AS goals_against,
       CAST(count(*) FILTER (WHERE gf > ga) AS INTEGER) AS wins,
       CAST(count(*) FILTER (WHERE gf = ga) AS INTEGER) AS draws,
       CAST(count(*) FILTER (WHERE gf < ga) AS INTEGER) AS losses,
       CAST(3 * count(*) FILTER (WHERE gf > ga) + count(*) FILTER (WHERE gf = ga) AS INTEGER) AS points
FROM match_sides GROUP BY event, team_id
"""

LEAGUE_TABLE_SQL = "WITH" + SNAPSHOTS + """
, totals AS (
  SELECT t.team_id, t.team_name,
         CAST(count(m.team_id) AS INTEGER) AS played,
         CAST(count(*) FILTER (WHERE m.gf > m.ga) AS INTEGER) AS won,
         CAST(count(*) FILTER (WHERE m.gf = m.ga) AS INTEGER) AS drawn,
         CAST(count(*) FILTER (WHERE m.gf < m.ga) AS INTEGER) AS lost,
         CAST(COALESCE(sum(m.gf), 0) AS INTEGER) AS goals_for,
         CAST(COALESCE(sum(m.ga), 0) AS INTEGER) AS goals_against
  FROM teams t LEFT JOIN match_sides m ON m.team_id = t.team_id
  GROUP BY t.team_id, t.team_name
)
SELECT *, CAST(goals_for - goals_against AS INTEGER) AS goal_difference,
       CAST(3 * won + drawn AS INTEGER) AS points,
       CAST(row_number() OVER (ORDER BY 3 * won + drawn DESC, goals_for - goals_against DESC,
                               goals_for DESC, team_id) AS INTEGER) AS table_position
FROM totals
"""

TEAM_FORM_SQL = "WITH" + SNAPSHOTS + """
, recent AS (
  SELECT * FROM match_sides
  QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY kickoff_time DESC, fixture_id DESC) <= 5
)
SELECT t.team_id, CAST(count(r.team_id) AS INTEGER) AS matches,
       CAST(COALESCE(3 * count(*) FILTER (WHERE r.gf > r.ga) + count(*) FILTER (WHERE r.gf = r.ga), 0) AS INTEGER) AS points,
       CAST(COALESCE(sum(r.gf), 0) AS INTEGER) AS goals_for,
       CAST(COALESCE(sum(r.ga), 0) AS INTEGER) AS goals_against
FROM teams t LEFT JOIN recent r ON r.team_id = t.team_id GROUP BY t.team_id
"""

SCHEDULE_CHANGES_SQL = """
WITH usable AS (
  SELECT DISTINCT response_id, gameweek, fetched_at, body FROM fixture_responses
  WHERE status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END
), listings AS (
  SELECT CAST(f->>'$.id' AS BIGINT) AS fixture_id, gameweek AS event, fetched_at, response_id
  FROM (SELECT gameweek, fetched_at, response_id, unnest(json_extract(body, '$[*]')) AS f FROM usable)
), moved AS (
  SELECT fixture_id, lag(event) OVER (PARTITION BY fixture_id ORDER BY fetched_at, response_id) AS old_event,
         event AS new_event, fetched_at AS seen_at
  FROM listings
)
SELECT * FROM moved WHERE old_event IS NOT NULL AND old_event <> new_event
"""

BOOTSTRAP_PLAYERS_SQL = "WITH" + SNAPSHOTS + """
SELECT response_id, fetched_at, CAST(p->>'$.id' AS BIGINT) AS id,
       p->>'$.first_name' AS first_name, p->>'$.second_name' AS second_name,
       (p->>'$.first_name') || ' ' || (p->>'$.second_name') AS full_name,
       CAST(p->>'$.team' AS INTEGER) AS team_id, CAST(p->>'$.element_type' AS INTEGER) AS position,
       CAST(p->>'$.now_cost' AS INTEGER) AS now_cost, p->>'$.status' AS status, p->>'$.news' AS news,
       TRY_CAST(NULLIF(p->>'$.selected_by_percent', '') AS DOUBLE) AS selected_by_percent
FROM (SELECT response_id, fetched_at, unnest(json_extract(body, '$.elements[*]')) AS p FROM boot_usable)
"""

GAMEWEEK_CALENDAR_SQL = "WITH" + SNAPSHOTS + """
SELECT CAST(e->>'$.id' AS INTEGER) AS gameweek, CAST(e->>'$.deadline_time' AS TIMESTAMPTZ) AS deadline,
       CAST(e->>'$.finished' AS BOOLEAN) AS finished, CAST(e->>'$.is_current' AS BOOLEAN) AS is_current,
       CAST(e->>'$.is_next' AS BOOLEAN) AS is_next
FROM (SELECT unnest(json_extract(body, '$.events[*]')) AS e FROM boot_current)
"""

SQUAD_FIXTURE_OUTLOOK_SQL = "WITH" + SNAPSHOTS + """
, side AS (
  SELECT event, team_h AS team_id, team_h_difficulty AS d FROM fixtures
  UNION ALL SELECT event, team_a, team_a_difficulty FROM fixtures
), diff AS (
  SELECT t.team_id, CAST(COALESCE(sum(s.d), 0) AS BIGINT) AS difficulty
  FROM teams t LEFT JOIN side s ON s.team_id = t.team_id AND s.event BETWEEN 31 AND 35
  GROUP BY t.team_id
)
SELECT k.id AS player_id, k.my_team_position, p.team_id,
       (SELECT opponents FROM opponents o WHERE o.team_id = p.team_id AND o.event = 31) AS team_to_play_1,
       (SELECT opponents FROM opponents o WHERE o.team_id = p.team_id AND o.event = 32) AS team_to_play_2,
       (SELECT opponents FROM opponents o WHERE o.team_id = p.team_id AND o.event = 33) AS team_to_play_3,
       (SELECT opponents FROM opponents o WHERE o.team_id = p.team_id AND o.event = 34) AS team_to_play_4,
       (SELECT opponents FROM opponents o WHERE o.team_id = p.team_id AND o.event = 35) AS team_to_play_5,
       d.difficulty
FROM squad_picks k LEFT JOIN player_info p ON p.id = k.id LEFT JOIN diff d ON d.team_id = p.team_id
WHERE k.manager_id = 27182 AND k.gameweek = 30
"""

GW_SUMMARY_AS_OF_SQL = "WITH" + SNAPSHOTS + """
, calendar AS (
  SELECT CAST(e->>'$.id' AS INTEGER) AS gameweek, CAST(e->>'$.deadline_time' AS TIMESTAMPTZ) AS deadline
  FROM (SELECT unnest(json_extract(body, '$.events[*]')) AS e FROM boot_current)
), weeks AS (SELECT CAST(unnest(range(1, 39)) AS INTEGER) AS gameweek),
chosen AS (
  SELECT w.gameweek,
         COALESCE(CASE WHEN w.gameweek < 38 THEN
                    (SELECT arg_max(s.response_id, s.seq) FROM snap s JOIN calendar c
                     ON c.gameweek = w.gameweek + 1 WHERE s.fetched_at < c.deadline) END,
                  (SELECT response_id FROM boot_current)) AS response_id
  FROM weeks w
), placed AS (
  SELECT c.gameweek, CAST(p->>'$.id' AS BIGINT) AS id, CAST(p->>'$.team' AS INTEGER) AS team_id, s.body
  FROM chosen c JOIN snap s ON s.response_id = c.response_id,
       LATERAL (SELECT unnest(json_extract(s.body, '$.elements[*]')) AS p)
), named AS (
  SELECT pl.gameweek, pl.id, pl.team_id,
         (SELECT t->>'$.name' FROM (SELECT unnest(json_extract(pl.body, '$.teams[*]')) AS t)
          WHERE CAST(t->>'$.id' AS INTEGER) = pl.team_id LIMIT 1) AS team_name
  FROM placed pl
)
SELECT s.id, s.gameweek, s.total_points, n.team_id, n.team_name,
       o1.opponents AS team_to_play_1, o2.opponents AS team_to_play_2, o3.opponents AS team_to_play_3,
       o4.opponents AS team_to_play_4, o5.opponents AS team_to_play_5
FROM live_stats s
LEFT JOIN named n ON n.gameweek = s.gameweek AND n.id = s.id
LEFT JOIN opponents o1 ON o1.team_id = n.team_id AND o1.event = s.gameweek + 1 AND o1.event <= 38
LEFT JOIN opponents o2 ON o2.team_id = n.team_id AND o2.event = s.gameweek + 2 AND o2.event <= 38
LEFT JOIN opponents o3 ON o3.team_id = n.team_id AND o3.event = s.gameweek + 3 AND o3.event <= 38
LEFT JOIN opponents o4 ON o4.team_id = n.team_id AND o4.event = s.gameweek + 4 AND o4.event <= 38
LEFT JOIN opponents o5 ON o5.team_id = n.team_id AND o5.event = s.gameweek + 5 AND o5.event <= 38
"""
