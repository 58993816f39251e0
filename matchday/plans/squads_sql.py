"""Reference SQL (DuckDB dialect) stating what the squad jobs return.

Builds on the decoded feeds of ``feeds_sql``.  Ranks are counted directly
(``1 + count of greater``) and pairs are enumerated by brute force, which is
fine for the small tables the tests use.
"""

from .feeds_sql import DECODED

SCORES = DECODED + """,
squad_meta AS (
  SELECT manager_id, gameweek,
         CAST(body->>'$.entry_history.event_transfers_cost' AS INTEGER) AS transfers_cost
  FROM picks_current
),
mgp AS (
  SELECT k.manager_id, k.gameweek,
         CAST(sum(k.multiplier * COALESCE(l.total_points, 0)) AS BIGINT) AS points,
         any_value(m.transfers_cost) AS transfers_cost
  FROM squad_picks k
  JOIN squad_meta m ON m.manager_id = k.manager_id AND m.gameweek = k.gameweek
  LEFT JOIN live_stats l ON l.gameweek = k.gameweek AND l.id = k.id
  GROUP BY k.manager_id, k.gameweek
),
points AS (
  SELECT manager_id, gameweek, points, transfers_cost,
         CAST(points - COALESCE(transfers_cost, 0) AS BIGINT) AS net_points
  FROM mgp
),
scored_picks AS (
  SELECT k.*, CAST(COALESCE(l.total_points, 0) AS BIGINT) AS pts
  FROM squad_picks k LEFT JOIN live_stats l ON l.gameweek = k.gameweek AND l.id = k.id
),
squad_totals AS (
  SELECT gameweek, count(DISTINCT manager_id) AS squads FROM squad_picks GROUP BY gameweek
)"""

MANAGER_GAMEWEEK_POINTS_SQL = "WITH" + SCORES + "\nSELECT * FROM points"

MANAGER_SEASON_TOTALS_SQL = "WITH" + SCORES + """
SELECT manager_id, CAST(sum(net_points) AS BIGINT) AS total_points,
       CAST(count(*) AS INTEGER) AS gameweeks,
       arg_max(gameweek, points * 100 - gameweek) AS best_gameweek,
       max(points) AS best_points
FROM points GROUP BY manager_id
"""

OVERALL_RANK_SQL = "WITH" + SCORES + """
, cum AS (
  SELECT a.manager_id, a.gameweek,
         (SELECT CAST(sum(b.net_points) AS BIGINT) FROM points b
          WHERE b.manager_id = a.manager_id AND b.gameweek <= a.gameweek) AS cumulative_points
  FROM points a WHERE a.gameweek <= 30
)
SELECT c.manager_id, c.gameweek, c.cumulative_points,
       CAST(1 + (SELECT count(*) FROM cum d WHERE d.gameweek = c.gameweek
                 AND d.cumulative_points > c.cumulative_points) AS BIGINT) AS overall_rank,
       CAST((SELECT count(*) FROM cum d WHERE d.gameweek = c.gameweek) AS BIGINT) AS managers
FROM cum c
"""

CAPTAIN_OUTCOME_SQL = "WITH" + SCORES + """
SELECT manager_id, gameweek,
       max(CASE WHEN is_captain = 1 THEN id END) AS captain_id,
       max(CASE WHEN is_captain = 1 THEN pts END) AS captain_points,
       max(CASE WHEN my_team_position BETWEEN 1 AND 11 THEN pts END) AS best_points,
       CAST((max(CASE WHEN my_team_position BETWEEN 1 AND 11 THEN pts END)
             - max(CASE WHEN is_captain = 1 THEN pts END))
            * (max(CASE WHEN is_captain = 1 THEN multiplier END) - 1) AS BIGINT) AS points_lost
FROM scored_picks GROUP BY manager_id, gameweek
HAVING count(*) FILTER (WHERE is_captain = 1) = 1
"""

BENCH_POINTS_SQL = "WITH" + SCORES + """
SELECT manager_id, gameweek,
       CAST(COALESCE(sum(pts) FILTER (WHERE multiplier = 0), 0) AS BIGINT) AS bench_points,
       CAST(count(*) FILTER (WHERE multiplier = 0) AS INTEGER) AS n_bench
FROM scored_picks GROUP BY manager_id, gameweek
"""

CHIP_USAGE_SQL = "WITH" + SCORES + """
, chips AS (SELECT DISTINCT manager_id, gameweek, active_chip FROM squad_picks)
SELECT c.gameweek, c.active_chip, count(DISTINCT c.manager_id) AS managers,
       100.0 * count(DISTINCT c.manager_id) / any_value(t.squads) AS share_pct
FROM chips c JOIN squad_totals t USING (gameweek)
WHERE c.active_chip IS NOT NULL
GROUP BY c.gameweek, c.active_chip
"""

SQUAD_VALUE_TREND_SQL = "WITH" + SCORES + """
, hist AS (
  SELECT manager_id, gameweek,
         CAST(body->>'$.entry_history.value' AS INTEGER) AS value,
         CAST(body->>'$.entry_history.bank' AS INTEGER) AS bank
  FROM picks_current WHERE json_type(body, '$.entry_history') = 'OBJECT'
)
SELECT manager_id, gameweek, value, bank, value + bank AS total,
       value - lag(value) OVER (PARTITION BY manager_id ORDER BY gameweek) AS value_change
FROM hist
"""

MY_TEAM_VS_FIELD_SQL = "WITH" + SCORES + """
SELECT o.gameweek, o.net_points AS own_points, count(*) AS managers,
       avg(p.net_points) AS field_avg, max(p.net_points) AS field_max,
       CAST(1 + count(*) FILTER (WHERE p.net_points > o.net_points) AS BIGINT) AS own_rank
FROM points o JOIN points p ON p.gameweek = o.gameweek
WHERE o.manager_id = 27182
GROUP BY o.gameweek, o.net_points
"""

TRANSFER_ACTIVITY_SQL = "WITH" + SCORES + """
, hist AS (
  SELECT c.manager_id, c.gameweek,
         CAST(c.body->>'$.entry_history.event_transfers' AS INTEGER) AS transfers,
         CAST(c.body->>'$.entry_history.event_transfers_cost' AS INTEGER) AS cost
  FROM picks_current c
  WHERE json_type(c.body, '$.entry_history') = 'OBJECT'
    AND EXISTS (SELECT 1 FROM squad_picks k WHERE k.manager_id = c.manager_id
                AND k.gameweek = c.gameweek)
)
SELECT gameweek, count(*) AS managers,
       count(*) FILTER (WHERE transfers > 0) AS transferring,
       count(*) FILTER (WHERE cost > 0) AS hit_takers,
       CAST(sum(cost) AS BIGINT) AS hit_points,
       avg(transfers) AS avg_transfers
FROM hist GROUP BY gameweek
"""

PLAYER_OWNERSHIP_SQL = "WITH" + SCORES + """
SELECT k.gameweek, k.id AS player_id, count(DISTINCT k.manager_id) AS owners,
       count(DISTINCT k.manager_id) FILTER (WHERE k.my_team_position BETWEEN 1 AND 11) AS starters,
       count(DISTINCT k.manager_id) FILTER (WHERE k.is_captain = 1) AS captains,
       100.0 * count(DISTINCT k.manager_id) / any_value(t.squads) AS ownership_pct
FROM squad_picks k JOIN squad_totals t USING (gameweek)
GROUP BY k.gameweek, k.id
"""

EFFECTIVE_OWNERSHIP_SQL = "WITH" + SCORES + """
SELECT k.gameweek, k.id AS player_id, CAST(sum(k.multiplier) AS BIGINT) AS multiplier_sum,
       100.0 * sum(k.multiplier) / any_value(t.squads) AS effective_ownership_pct
FROM squad_picks k JOIN squad_totals t USING (gameweek)
GROUP BY k.gameweek, k.id
"""

CAPTAIN_CHOICES_SQL = "WITH" + SCORES + """
, caps AS (
  SELECT gameweek, id AS player_id, count(DISTINCT manager_id) AS captains
  FROM squad_picks WHERE is_captain = 1 GROUP BY gameweek, id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY gameweek ORDER BY captains DESC, player_id) AS rank
  FROM caps
)
SELECT r.gameweek, CAST(r.rank AS INTEGER) AS rank, r.player_id, r.captains,
       100.0 * r.captains / t.squads AS share_pct
FROM ranked r JOIN squad_totals t USING (gameweek) WHERE r.rank <= 10
"""

SQUAD_CHANGES_SQL = "WITH" + SCORES + """
, sets AS (
  SELECT manager_id, gameweek, list_sort(list_distinct(list(id))) AS ids
  FROM squad_picks GROUP BY manager_id, gameweek
)
SELECT c.manager_id, c.gameweek,
       list_sort(list_filter(c.ids, lambda x: NOT list_contains(p.ids, x))) AS players_in,
       list_sort(list_filter(p.ids, lambda x: NOT list_contains(c.ids, x))) AS players_out,
       CAST(len(list_filter(c.ids, lambda x: NOT list_contains(p.ids, x))) AS INTEGER) AS n_changes
FROM sets c JOIN sets p ON p.manager_id = c.manager_id AND p.gameweek = c.gameweek - 1
"""

DIFFERENTIAL_PICKS_SQL = "WITH" + SCORES + """
, own AS (
  SELECT k.gameweek, k.id AS player_id,
         100.0 * (SELECT count(DISTINCT o.manager_id) FROM squad_picks o
                  WHERE o.gameweek = k.gameweek AND o.id = k.id) / t.squads AS ownership_pct
  FROM squad_picks k JOIN squad_totals t USING (gameweek)
  WHERE k.manager_id = 27182
)
SELECT o.gameweek, o.player_id, o.ownership_pct, l.total_points
FROM own o LEFT JOIN live_stats l ON l.gameweek = o.gameweek AND l.id = o.player_id
WHERE o.ownership_pct < 10.0
"""

SQUAD_OVERLAP_SQL = "WITH" + SCORES + """
, sets AS (
  SELECT manager_id, gameweek, list_distinct(list(id)) AS ids,
         max(CASE WHEN is_captain = 1 THEN id END) AS captain_id
  FROM squad_picks GROUP BY manager_id, gameweek
)
SELECT s.manager_id, s.gameweek,
       CAST(len(list_intersect(s.ids, o.ids)) AS INTEGER) AS shared,
       CAST(COALESCE(s.captain_id = o.captain_id, false) AS INTEGER) AS same_captain
FROM sets s JOIN sets o ON o.gameweek = s.gameweek AND o.manager_id = 27182
WHERE s.manager_id <> 27182
"""

PLAYER_PAIR_COOWNERSHIP_SQL = "WITH" + SCORES + """
, owned AS (SELECT DISTINCT manager_id, gameweek, id FROM squad_picks),
pairs AS (
  SELECT a.gameweek, a.id AS player_a, b.id AS player_b, count(*) AS squads
  FROM owned a JOIN owned b ON a.manager_id = b.manager_id AND a.gameweek = b.gameweek AND a.id < b.id
  GROUP BY a.gameweek, a.id, b.id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY gameweek ORDER BY squads DESC, player_a, player_b) AS rank
  FROM pairs
)
SELECT gameweek, CAST(rank AS INTEGER) AS rank, player_a, player_b, squads
FROM ranked WHERE rank <= 20
"""

OWN_MANAGER_POLL_HISTORY_SQL = """
SELECT gameweek, count(DISTINCT response_id) AS polls,
  count(DISTINCT response_id) FILTER (WHERE status IS NULL OR status <> 200
                                      OR NOT COALESCE(json_valid(body), false)) AS failed,
  count(DISTINCT body) FILTER (WHERE status = 200 AND CASE WHEN json_valid(body)
                               THEN json_type(body) = 'OBJECT' ELSE false END) AS distinct_bodies,
  min(fetched_at) AS first_poll, max(fetched_at) AS last_poll
FROM pick_responses WHERE manager_id = 27182 GROUP BY gameweek
"""

MINI_LEAGUE_STANDINGS_SQL = "WITH" + SCORES + """
, members AS (
  SELECT DISTINCT manager_id FROM tracked_managers WHERE removed_at IS NULL
), names AS (
  SELECT manager_id, arg_max(entry_name, added_at) AS entry_name FROM tracked_managers GROUP BY manager_id
), grid AS (
  SELECT m.manager_id, CAST(g.gameweek AS INTEGER) AS gameweek
  FROM members m, (SELECT unnest(range(1, 31)) AS gameweek) g
), cum AS (
  SELECT g.manager_id, g.gameweek,
         CAST(COALESCE((SELECT sum(p.net_points) FROM points p WHERE p.manager_id = g.manager_id
                        AND p.gameweek <= g.gameweek), 0) AS BIGINT) AS cumulative_points
  FROM grid g
)
SELECT c.manager_id, c.gameweek, n.entry_name, c.cumulative_points,
       CAST(1 + (SELECT count(*) FROM cum d WHERE d.gameweek = c.gameweek
                 AND d.cumulative_points > c.cumulative_points) AS BIGINT) AS league_rank
FROM cum c LEFT JOIN names n ON n.manager_id = c.manager_id
"""

TRANSFER_TRENDS_SQL = "WITH" + SCORES + """
, sets AS (
  SELECT manager_id, gameweek, list_distinct(list(id)) AS ids FROM squad_picks GROUP BY manager_id, gameweek
), moves AS (
  SELECT c.gameweek, c.manager_id, unnest(list_filter(c.ids, lambda x: NOT list_contains(p.ids, x))) AS player_id, 1 AS is_in
  FROM sets c JOIN sets p ON p.manager_id = c.manager_id AND p.gameweek = c.gameweek - 1
  UNION ALL
  SELECT c.gameweek, c.manager_id, unnest(list_filter(p.ids, lambda x: NOT list_contains(c.ids, x))), 0
  FROM sets c JOIN sets p ON p.manager_id = c.manager_id AND p.gameweek = c.gameweek - 1
)
SELECT gameweek, player_id,
       count(DISTINCT manager_id) FILTER (WHERE is_in = 1) AS transfers_in,
       count(DISTINCT manager_id) FILTER (WHERE is_in = 0) AS transfers_out,
       count(DISTINCT manager_id) FILTER (WHERE is_in = 1)
         - count(DISTINCT manager_id) FILTER (WHERE is_in = 0) AS net
FROM moves GROUP BY gameweek, player_id
"""

OWNERSHIP_BY_REGION_SQL = "WITH" + SCORES + """
, latest AS (
  SELECT manager_id, max(added_at) AS added_at FROM tracked_managers GROUP BY manager_id
), regions AS (
  SELECT t.manager_id, min(t.region) AS region
  FROM tracked_managers t JOIN latest l ON l.manager_id = t.manager_id AND l.added_at = t.added_at
  GROUP BY t.manager_id HAVING min(t.region) IS NOT NULL
), owned AS (
  SELECT DISTINCT k.manager_id, k.gameweek, k.id, r.region
  FROM squad_picks k JOIN regions r ON r.manager_id = k.manager_id
), totals AS (
  SELECT region, gameweek, count(DISTINCT manager_id) AS squads FROM owned GROUP BY ALL
), counts AS (
  SELECT region, gameweek, id AS player_id, count(*) AS owners FROM owned GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY region, gameweek ORDER BY owners DESC, player_id) AS rank
  FROM counts
)
SELECT r.region, r.gameweek, CAST(r.rank AS INTEGER) AS rank, r.player_id, r.owners,
       100.0 * r.owners / t.squads AS ownership_pct
FROM ranked r JOIN totals t USING (region, gameweek) WHERE r.rank <= 5
"""

SQUAD_SUMMARY_SQL = "WITH" + SCORES + """
, grid AS (
  SELECT DISTINCT o.event - k.k AS gameweek, o.team_id
  FROM opponents o, (SELECT unnest(range(1, 6)) AS k) k WHERE o.event <= 38 AND o.event - k.k >= 1
), wide AS (
  SELECT g.gameweek, g.team_id,
         o1.opponents AS team_to_play_1, o2.opponents AS team_to_play_2, o3.opponents AS team_to_play_3,
         o4.opponents AS team_to_play_4, o5.opponents AS team_to_play_5
  FROM grid g
  LEFT JOIN opponents o1 ON o1.team_id = g.team_id AND o1.event = g.gameweek + 1 AND o1.event <= 38
  LEFT JOIN opponents o2 ON o2.team_id = g.team_id AND o2.event = g.gameweek + 2 AND o2.event <= 38
  LEFT JOIN opponents o3 ON o3.team_id = g.team_id AND o3.event = g.gameweek + 3 AND o3.event <= 38
  LEFT JOIN opponents o4 ON o4.team_id = g.team_id AND o4.event = g.gameweek + 4 AND o4.event <= 38
  LEFT JOIN opponents o5 ON o5.team_id = g.team_id AND o5.event = g.gameweek + 5 AND o5.event <= 38
)
SELECT k.manager_id, k.gameweek, k.id AS player_id, k.my_team_position, k.multiplier, k.is_captain,
       k.is_vice_captain, l.total_points, l.minutes, p.full_name, p.team_id, p.team_name,
       w.team_to_play_1, w.team_to_play_2, w.team_to_play_3, w.team_to_play_4, w.team_to_play_5
FROM squad_picks k
LEFT JOIN live_stats l ON l.gameweek = k.gameweek AND l.id = k.id
LEFT JOIN player_info p ON p.id = k.id
LEFT JOIN wide w ON w.gameweek = k.gameweek AND w.team_id = p.team_id
WHERE k.gameweek BETWEEN 1 AND 30
"""

SAMPLED_OWNERSHIP_SQL = "WITH" + SCORES + """
, sample AS (SELECT DISTINCT gameweek, manager_id, id FROM squad_picks WHERE manager_id % 10 = 3),
sizes AS (SELECT gameweek, count(DISTINCT manager_id) AS sample_squads FROM sample GROUP BY gameweek)
SELECT s.gameweek, s.id AS player_id, any_value(z.sample_squads) AS sample_squads, count(*) AS owners,
       100.0 * count(*) / any_value(z.sample_squads) AS ownership_pct
FROM sample s JOIN sizes z USING (gameweek) GROUP BY s.gameweek, s.id
"""

GAMEWEEK_SCORE_DISTRIBUTION_SQL = "WITH" + SCORES + """
, hist AS (
  SELECT gameweek, CAST(floor(net_points / 10) * 10 AS BIGINT) AS band_start, count(*) AS managers
  FROM points GROUP BY ALL
)
SELECT gameweek, band_start, managers,
       100.0 * sum(managers) OVER (PARTITION BY gameweek ORDER BY band_start
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
       / sum(managers) OVER (PARTITION BY gameweek) AS cumulative_pct
FROM hist
"""

TRANSFER_PAYOFF_SQL = f"""
WITH changes AS ({SQUAD_CHANGES_SQL}),
points AS ({MANAGER_GAMEWEEK_POINTS_SQL}),
live AS (WITH{SCORES} SELECT gameweek, id, total_points FROM live_stats),
free_hits AS (WITH{SCORES} SELECT DISTINCT manager_id, gameweek FROM squad_picks WHERE active_chip = 'freehit'),
paid AS (
  SELECT c.manager_id, c.gameweek, c.n_changes,
         CAST(COALESCE((SELECT sum(total_points) FROM live l WHERE list_contains(c.players_in, l.id)
                        AND l.gameweek BETWEEN c.gameweek AND c.gameweek + 4), 0) AS BIGINT) AS bought_points,
         CAST(COALESCE((SELECT sum(total_points) FROM live l WHERE list_contains(c.players_out, l.id)
                        AND l.gameweek BETWEEN c.gameweek AND c.gameweek + 4), 0) AS BIGINT) AS sold_points,
         p.transfers_cost
  FROM changes c LEFT JOIN points p ON p.manager_id = c.manager_id AND p.gameweek = c.gameweek
  WHERE c.n_changes > 0 AND NOT EXISTS (
    SELECT 1 FROM free_hits f WHERE f.manager_id = c.manager_id AND f.gameweek IN (c.gameweek, c.gameweek - 1))
)
SELECT *, CAST(bought_points - sold_points - COALESCE(transfers_cost, 0) AS BIGINT) AS payoff FROM paid
"""
