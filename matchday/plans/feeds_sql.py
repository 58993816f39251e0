"""Reference SQL (DuckDB dialect) stating what the feed and summary jobs return.

The landing tables are registered as views under their own names.  The
formulation is independent of the Spark jobs: the current reply is chosen
with a window, statistics keys are listed explicitly and the look-ahead uses
one join per offset.
"""

# Usable replies per feed and the current one per request key.
CURRENT_REPLIES = """
boot_usable AS (
  SELECT DISTINCT response_id, fetched_at, body FROM bootstrap_responses
  WHERE status = 200 AND CASE WHEN json_valid(body)
    THEN json_type(body, '$.elements') = 'ARRAY' AND json_type(body, '$.teams') = 'ARRAY'
    ELSE false END
),
boot_current AS (
  SELECT * FROM boot_usable
  QUALIFY row_number() OVER (ORDER BY fetched_at DESC, response_id DESC) = 1
),
live_current AS (
  SELECT response_id, gameweek, fetched_at, body FROM live_responses
  WHERE status = 200 AND CASE WHEN json_valid(body)
    THEN json_type(body, '$.elements') = 'ARRAY' ELSE false END
  QUALIFY row_number() OVER (PARTITION BY gameweek ORDER BY fetched_at DESC, response_id DESC) = 1
),
fix_current AS (
  SELECT response_id, gameweek, fetched_at, body FROM fixture_responses
  WHERE status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END
  QUALIFY row_number() OVER (PARTITION BY gameweek ORDER BY fetched_at DESC, response_id DESC) = 1
),
picks_current AS (
  SELECT response_id, manager_id, gameweek, fetched_at, body FROM pick_responses
  WHERE status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
  QUALIFY row_number() OVER (PARTITION BY manager_id, gameweek ORDER BY fetched_at DESC, response_id DESC) = 1
)"""

DECODED = CURRENT_REPLIES + """,
teams AS (
  SELECT CAST(t->>'$.id' AS INTEGER) AS team_id, t->>'$.name' AS team_name,
         t->>'$.short_name' AS short_name, CAST(t->>'$.strength' AS INTEGER) AS strength
  FROM (SELECT unnest(json_extract(body, '$.teams[*]')) AS t FROM boot_current)
),
players AS (
  SELECT CAST(p->>'$.id' AS BIGINT) AS id, p->>'$.first_name' AS first_name,
         p->>'$.second_name' AS second_name, CAST(p->>'$.team' AS INTEGER) AS team_id,
         CAST(p->>'$.element_type' AS INTEGER) AS position
  FROM (SELECT unnest(json_extract(body, '$.elements[*]')) AS p FROM boot_current)
),
player_info AS (
  SELECT p.id, p.first_name, p.second_name, p.first_name || ' ' || p.second_name AS full_name,
         p.team_id, p.position, t.team_name
  FROM players p LEFT JOIN teams t ON t.team_id = p.team_id
),
live_el AS (
  SELECT gameweek, unnest(json_extract(body, '$.elements[*]')) AS e FROM live_current
),
live_stats AS (
  SELECT CAST(e->>'$.id' AS BIGINT) AS id, gameweek,
    CAST(e->>'$.stats.minutes' AS BIGINT) AS minutes,
    CAST(e->>'$.stats.goals_scored' AS BIGINT) AS goals_scored,
    CAST(e->>'$.stats.assists' AS BIGINT) AS assists,
    CAST(e->>'$.stats.clean_sheets' AS BIGINT) AS clean_sheets,
    CAST(e->>'$.stats.goals_conceded' AS BIGINT) AS goals_conceded,
    CAST(e->>'$.stats.own_goals' AS BIGINT) AS own_goals,
    CAST(e->>'$.stats.penalties_saved' AS BIGINT) AS penalties_saved,
    CAST(e->>'$.stats.penalties_missed' AS BIGINT) AS penalties_missed,
    CAST(e->>'$.stats.yellow_cards' AS BIGINT) AS yellow_cards,
    CAST(e->>'$.stats.red_cards' AS BIGINT) AS red_cards,
    CAST(e->>'$.stats.saves' AS BIGINT) AS saves,
    CAST(e->>'$.stats.bonus' AS BIGINT) AS bonus,
    CAST(e->>'$.stats.bps' AS BIGINT) AS bps,
    CAST(NULLIF(e->>'$.stats.influence', '') AS DOUBLE) AS influence,
    CAST(NULLIF(e->>'$.stats.creativity', '') AS DOUBLE) AS creativity,
    CAST(NULLIF(e->>'$.stats.threat', '') AS DOUBLE) AS threat,
    CAST(NULLIF(e->>'$.stats.ict_index', '') AS DOUBLE) AS ict_index,
    CAST(e->>'$.stats.starts' AS BIGINT) AS starts,
    CAST(NULLIF(e->>'$.stats.expected_goals', '') AS DOUBLE) AS expected_goals,
    CAST(NULLIF(e->>'$.stats.expected_assists', '') AS DOUBLE) AS expected_assists,
    CAST(NULLIF(e->>'$.stats.expected_goal_involvements', '') AS DOUBLE) AS expected_goal_involvements,
    CAST(NULLIF(e->>'$.stats.expected_goals_conceded', '') AS DOUBLE) AS expected_goals_conceded,
    CAST(e->>'$.stats.clearances_blocks_interceptions' AS BIGINT) AS clearances_blocks_interceptions,
    CAST(e->>'$.stats.total_points' AS BIGINT) AS total_points
  FROM live_el
),
fixtures AS (
  SELECT event, fixture_pos, CAST(f->>'$.id' AS BIGINT) AS fixture_id,
    CAST(f->>'$.kickoff_time' AS TIMESTAMPTZ) AS kickoff_time,
    CAST(f->>'$.team_h' AS INTEGER) AS team_h, CAST(f->>'$.team_a' AS INTEGER) AS team_a,
    CAST(f->>'$.team_h_score' AS INTEGER) AS team_h_score,
    CAST(f->>'$.team_a_score' AS INTEGER) AS team_a_score,
    CAST(f->>'$.finished' AS BOOLEAN) AS finished,
    CAST(f->>'$.team_h_difficulty' AS INTEGER) AS team_h_difficulty,
    CAST(f->>'$.team_a_difficulty' AS INTEGER) AS team_a_difficulty
  FROM (SELECT gameweek AS event,
               CAST(unnest(range(CAST(json_array_length(body) AS BIGINT))) AS INTEGER) AS fixture_pos,
               unnest(json_extract(body, '$[*]')) AS f
        FROM fix_current)
),
squads AS (
  SELECT manager_id, gameweek, body, json_type(body, '$.picks') AS picks_type
  FROM picks_current
),
pick_rows AS (
  SELECT manager_id, gameweek, body->>'$.active_chip' AS active_chip,
         unnest(json_extract(body, '$.picks[*]')) AS k
  FROM squads WHERE picks_type = 'ARRAY'
),
void_squads AS (
  SELECT DISTINCT manager_id, gameweek FROM pick_rows
  WHERE k->>'$.element' IS NULL OR k->>'$.position' IS NULL OR k->>'$.multiplier' IS NULL
     OR k->>'$.is_captain' IS NULL OR k->>'$.is_vice_captain' IS NULL
),
squad_picks AS (
  SELECT r.manager_id, r.gameweek, CAST(k->>'$.element' AS BIGINT) AS id,
    CAST(k->>'$.position' AS INTEGER) AS my_team_position,
    CAST(k->>'$.multiplier' AS INTEGER) AS multiplier,
    CAST(CAST(k->>'$.is_captain' AS BOOLEAN) AS INTEGER) AS is_captain,
    CAST(CAST(k->>'$.is_vice_captain' AS BOOLEAN) AS INTEGER) AS is_vice_captain,
    CAST(k->>'$.element_type' AS INTEGER) AS element_type,
    r.active_chip
  FROM pick_rows r
  WHERE NOT EXISTS (SELECT 1 FROM void_squads v
                    WHERE v.manager_id = r.manager_id AND v.gameweek = r.gameweek)
),
sides AS (
  SELECT event, fixture_pos, team_h AS team_id, team_a AS opponent_id FROM fixtures
  UNION ALL
  SELECT event, fixture_pos, team_a AS team_id, team_h AS opponent_id FROM fixtures
),
opponents AS (
  SELECT s.event, s.team_id, string_agg(t.team_name, ', ' ORDER BY s.fixture_pos) AS opponents,
         CAST(count(*) AS INTEGER) AS n_matches
  FROM sides s LEFT JOIN teams t ON t.team_id = s.opponent_id
  GROUP BY s.event, s.team_id
)"""

LIVE_STATS_SQL = "WITH" + DECODED + "\nSELECT * FROM live_stats"

PLAYER_INFO_SQL = "WITH" + DECODED + "\nSELECT * FROM player_info"

BOOTSTRAP_TEAMS_SQL = "WITH" + DECODED + "\nSELECT * FROM teams"

FIXTURES_FEED_SQL = "WITH" + DECODED + "\nSELECT * FROM fixtures"

SQUAD_PICKS_SQL = "WITH" + DECODED + "\nSELECT * FROM squad_picks"

FIXTURES_MIRRORED_SQL = "WITH" + DECODED + "\nSELECT * FROM sides"

OPPONENTS_BY_GAMEWEEK_SQL = "WITH" + DECODED + "\nSELECT * FROM opponents"

UPCOMING_WIDE_SQL = "WITH" + DECODED + """
, grid AS (
  SELECT DISTINCT o.event - k.k AS gameweek, o.team_id
  FROM opponents o, (SELECT unnest(range(1, 6)) AS k) k
  WHERE o.event <= 38 AND o.event - k.k >= 1
)
SELECT g.gameweek, g.team_id,
       o1.opponents AS team_to_play_1, o2.opponents AS team_to_play_2,
       o3.opponents AS team_to_play_3, o4.opponents AS team_to_play_4,
       o5.opponents AS team_to_play_5
FROM grid g
LEFT JOIN opponents o1 ON o1.team_id = g.team_id AND o1.event = g.gameweek + 1 AND o1.event <= 38
LEFT JOIN opponents o2 ON o2.team_id = g.team_id AND o2.event = g.gameweek + 2 AND o2.event <= 38
LEFT JOIN opponents o3 ON o3.team_id = g.team_id AND o3.event = g.gameweek + 3 AND o3.event <= 38
LEFT JOIN opponents o4 ON o4.team_id = g.team_id AND o4.event = g.gameweek + 4 AND o4.event <= 38
LEFT JOIN opponents o5 ON o5.team_id = g.team_id AND o5.event = g.gameweek + 5 AND o5.event <= 38
"""

STATS_WITH_PLAYERS_SQL = "WITH" + DECODED + """
SELECT s.*, p.first_name, p.second_name, p.full_name, p.team_id, p.position, p.team_name
FROM live_stats s LEFT JOIN player_info p ON p.id = s.id
"""

STATS_WITH_SQUAD_SQL = "WITH" + DECODED + """
SELECT s.id, s.gameweek, s.total_points, k.my_team_position, k.multiplier,
       k.is_captain, k.is_vice_captain
FROM live_stats s
LEFT JOIN squad_picks k ON k.manager_id = 27182 AND k.gameweek = s.gameweek AND k.id = s.id
"""

GW_SUMMARY_SQL = "WITH" + DECODED + """
SELECT s.*, p.first_name, p.second_name, p.full_name, p.team_id, p.position, p.team_name,
       k.my_team_position, k.multiplier, k.is_captain, k.is_vice_captain,
       o1.opponents AS team_to_play_1, o2.opponents AS team_to_play_2,
       o3.opponents AS team_to_play_3, o4.opponents AS team_to_play_4,
       o5.opponents AS team_to_play_5
FROM live_stats s
LEFT JOIN player_info p ON p.id = s.id
LEFT JOIN squad_picks k ON k.manager_id = 27182 AND k.gameweek = s.gameweek AND k.id = s.id
LEFT JOIN opponents o1 ON o1.team_id = p.team_id AND o1.event = s.gameweek + 1 AND o1.event <= 38
LEFT JOIN opponents o2 ON o2.team_id = p.team_id AND o2.event = s.gameweek + 2 AND o2.event <= 38
LEFT JOIN opponents o3 ON o3.team_id = p.team_id AND o3.event = s.gameweek + 3 AND o3.event <= 38
LEFT JOIN opponents o4 ON o4.team_id = p.team_id AND o4.event = s.gameweek + 4 AND o4.event <= 38
LEFT JOIN opponents o5 ON o5.team_id = p.team_id AND o5.event = s.gameweek + 5 AND o5.event <= 38
"""
