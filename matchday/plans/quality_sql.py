"""Reference SQL (DuckDB dialect) for the validation and data-quality jobs."""

from .feeds_sql import DECODED

ALL_REPLIES = """
all_replies AS (
  SELECT 'bootstrap' AS feed, response_id, CAST(NULL AS INTEGER) AS gameweek,
         CAST(NULL AS BIGINT) AS manager_id, fetched_at, status, body,
         CASE WHEN status IS DISTINCT FROM 200 THEN 'status'
              WHEN NOT COALESCE(json_valid(body), false) THEN 'not_json'
              WHEN NOT (json_type(body, '$.elements') = 'ARRAY'
                        AND json_type(body, '$.teams') = 'ARRAY') THEN 'shape' END AS reason
  FROM bootstrap_responses
  UNION ALL
  SELECT 'live', response_id, gameweek, NULL, fetched_at, status, body,
         CASE WHEN status IS DISTINCT FROM 200 THEN 'status'
              WHEN NOT COALESCE(json_valid(body), false) THEN 'not_json'
              WHEN json_type(body, '$.elements') IS DISTINCT FROM 'ARRAY' THEN 'shape' END
  FROM live_responses
  UNION ALL
  SELECT 'fixtures', response_id, gameweek, NULL, fetched_at, status, body,
         CASE WHEN status IS DISTINCT FROM 200 THEN 'status'
              WHEN NOT COALESCE(json_valid(body), false) THEN 'not_json'
              WHEN json_type(body) <> 'ARRAY' THEN 'shape' END
  FROM fixture_responses
  UNION ALL
  SELECT 'picks', response_id, gameweek, manager_id, fetched_at, status, body,
         CASE WHEN status IS DISTINCT FROM 200 THEN 'status'
              WHEN NOT COALESCE(json_valid(body), false) THEN 'not_json'
              WHEN json_type(body) <> 'OBJECT' THEN 'shape' END
  FROM pick_responses
),
distinct_replies AS (
  SELECT feed, response_id, any_value(gameweek) AS gameweek, any_value(manager_id) AS manager_id,
         any_value(fetched_at) AS fetched_at, any_value(status) AS status,
         any_value(body) AS body, any_value(reason) AS reason, count(*) AS copies
  FROM all_replies GROUP BY feed, response_id
)"""

LANDING_DEDUP_SQL = "WITH" + ALL_REPLIES + """
SELECT feed, response_id, gameweek, manager_id, fetched_at, status, body,
       CAST(copies AS INTEGER) AS copies
FROM distinct_replies
"""

RESPONSE_VALIDATION_SQL = "WITH" + ALL_REPLIES + """
, current_ids AS (
  SELECT response_id, feed FROM distinct_replies WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY feed, gameweek, manager_id
                             ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT d.feed, d.response_id, d.gameweek, d.manager_id, d.fetched_at, d.status,
       d.reason IS NULL AS usable, d.reason,
       EXISTS (SELECT 1 FROM current_ids c WHERE c.feed = d.feed
               AND c.response_id = d.response_id) AS current
FROM distinct_replies d
"""

DUPLICATE_RESPONSES_SQL = "WITH" + ALL_REPLIES + """
SELECT feed, gameweek, manager_id, CAST(sum(copies) AS BIGINT) AS n_rows,
       count(*) AS n_responses, count(*) FILTER (WHERE copies > 1) AS n_double_loaded,
       count(*) FILTER (WHERE reason IS NULL) AS n_usable,
       count(DISTINCT body) FILTER (WHERE reason IS NULL) AS n_bodies,
       min(fetched_at) AS first_fetched, max(fetched_at) AS last_fetched
FROM distinct_replies GROUP BY feed, gameweek, manager_id
HAVING sum(copies) > 1
"""

UNPLAYED_GAMEWEEKS_SQL = "WITH" + DECODED + """
, weeks AS (SELECT CAST(unnest(range(1, 39)) AS INTEGER) AS gameweek)
SELECT w.gameweek,
       CASE WHEN c.response_id IS NULL THEN 'no_response'
            WHEN json_array_length(c.body, '$.elements') > 0 THEN 'played'
            ELSE 'unplayed' END AS state,
       CAST(CASE WHEN c.response_id IS NULL THEN NULL
                 ELSE json_array_length(c.body, '$.elements') END AS INTEGER) AS n_elements,
       c.fetched_at, c.response_id
FROM weeks w LEFT JOIN live_current c ON c.gameweek = w.gameweek
"""

SQUAD_GUARD_REPORT_SQL = "WITH" + DECODED + """
, keys AS (
  SELECT manager_id, gameweek, count(*) AS n_rows FROM pick_responses GROUP BY ALL
),
judged AS (
  SELECT c.manager_id, c.gameweek, json_type(c.body, '$.picks') AS t,
         CASE WHEN json_type(c.body, '$.picks') = 'ARRAY'
              THEN json_array_length(c.body, '$.picks') END AS n,
         EXISTS (SELECT 1 FROM void_squads v WHERE v.manager_id = c.manager_id
                 AND v.gameweek = c.gameweek) AS malformed
  FROM picks_current c
)
SELECT k.manager_id, k.gameweek,
       CASE WHEN j.manager_id IS NULL THEN 'no_usable'
            WHEN j.t IS NULL OR j.t = 'NULL' OR j.t <> 'ARRAY' THEN 'void_null'
            WHEN j.n = 0 THEN 'void_empty'
            WHEN j.malformed THEN 'void_malformed'
            ELSE 'ok' END AS outcome,
       CAST(j.n AS INTEGER) AS n_picks, k.n_rows
FROM keys k LEFT JOIN judged j ON j.manager_id = k.manager_id AND j.gameweek = k.gameweek
"""

UNMATCHED_KEYS_SQL = "WITH" + DECODED + """
SELECT 'stats_without_player' AS kind, s.gameweek, s.id FROM live_stats s
WHERE NOT EXISTS (SELECT 1 FROM player_info p WHERE p.id = s.id)
UNION ALL
SELECT 'player_without_team', CAST(NULL AS INTEGER), p.id FROM player_info p
WHERE NOT EXISTS (SELECT 1 FROM teams t WHERE t.team_id = p.team_id)
UNION ALL
SELECT 'pick_without_stats', k.gameweek, k.id FROM squad_picks k
WHERE k.manager_id = 27182
  AND NOT EXISTS (SELECT 1 FROM live_stats s WHERE s.gameweek = k.gameweek AND s.id = k.id)
"""

MISSING_OPPONENT_CHECK_SQL = "WITH" + DECODED + """
SELECT event, fixture_id, side, team_id FROM (
  SELECT event, fixture_id, 'home' AS side, team_h AS team_id FROM fixtures
  UNION ALL
  SELECT event, fixture_id, 'away', team_a FROM fixtures
) s WHERE NOT EXISTS (SELECT 1 FROM teams t WHERE t.team_id = s.team_id)
"""

LATE_RESPONSES_SQL = "WITH" + DECODED + """
, events AS (
  SELECT CAST(e->>'$.id' AS INTEGER) AS gameweek,
         CAST(e->>'$.deadline_time' AS TIMESTAMPTZ) AS deadline
  FROM (SELECT unnest(json_extract(body, '$.events[*]')) AS e FROM boot_current)
),
replies AS (
  SELECT DISTINCT response_id, manager_id, gameweek, fetched_at, ingested_at FROM pick_responses
),
flagged AS (
  SELECT r.*, CAST(date_diff('second', r.fetched_at, r.ingested_at) AS BIGINT) AS arrival_lag_seconds,
         COALESCE(r.gameweek < 38 AND r.fetched_at >= n.deadline, false) AS fetched_after_next_deadline
  FROM replies r LEFT JOIN events n ON n.gameweek = r.gameweek + 1
)
SELECT * FROM flagged WHERE arrival_lag_seconds > 3600 OR fetched_after_next_deadline
"""

METRIC_PARSE_ERRORS_SQL = "WITH" + DECODED + """
, m AS (
  SELECT gameweek, CAST(e->>'$.id' AS BIGINT) AS id, k AS metric,
         json_type(e, '$.stats.' || k) AS t, e->>('$.stats.' || k) AS v
  FROM (SELECT gameweek, e, unnest(['influence', 'creativity', 'threat', 'ict_index',
        'expected_goals', 'expected_assists', 'expected_goal_involvements',
        'expected_goals_conceded']) AS k FROM live_el)
)
SELECT gameweek, id, metric,
       CASE WHEN t IS NULL OR t = 'NULL' THEN 'missing'
            WHEN t <> 'VARCHAR' THEN 'not_string'
            WHEN v = '' THEN 'empty'
            ELSE 'junk' END AS problem,
       CASE WHEN t IS NULL OR t = 'NULL' THEN NULL ELSE v END AS raw_value
FROM m
WHERE t IS NULL OR t <> 'VARCHAR'
   OR NOT regexp_full_match(v, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
"""

STATS_KEY_INVENTORY_SQL = "WITH" + DECODED + """
, kv AS (
  SELECT gameweek, k AS stat_key, json_type(e, '$.stats."' || k || '"') AS t
  FROM (SELECT gameweek, e, unnest(json_keys(e, '$.stats')) AS k FROM live_el)
),
kinds AS (
  SELECT stat_key,
         list_distinct(list(CASE WHEN t IN ('BIGINT', 'UBIGINT') THEN 'integer'
                                 WHEN t = 'VARCHAR' THEN 'string'
                                 WHEN t = 'BOOLEAN' THEN 'boolean'
                                 WHEN t = 'DOUBLE' THEN 'decimal'
                                 WHEN t = 'NULL' THEN NULL ELSE 'other' END)
                            FILTER (WHERE t <> 'NULL')) AS ks,
         min(gameweek) AS first_gameweek, max(gameweek) AS last_gameweek,
         CAST(count(DISTINCT gameweek) AS INTEGER) AS n_gameweeks, count(*) AS n_rows
  FROM kv GROUP BY stat_key
)
SELECT stat_key,
       CASE WHEN len(ks) = 1 THEN ks[1] WHEN len(ks) = 0 THEN 'null' ELSE 'mixed' END AS value_kind,
       first_gameweek, last_gameweek, n_gameweeks, n_rows
FROM kinds
"""

CURRENT_RESPONSES_SQL = "WITH" + ALL_REPLIES + """
SELECT feed, gameweek, manager_id, response_id, fetched_at, body FROM distinct_replies
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY feed, gameweek, manager_id
                           ORDER BY fetched_at DESC, response_id DESC) = 1
"""

QUARANTINE_SUMMARY_SQL = "WITH" + ALL_REPLIES + """
SELECT feed, reason, count(*) AS replies,
       count(DISTINCT (gameweek, manager_id)) AS request_keys,
       min(fetched_at) AS first_fetched, max(fetched_at) AS last_fetched
FROM distinct_replies WHERE reason IS NOT NULL GROUP BY feed, reason
"""
