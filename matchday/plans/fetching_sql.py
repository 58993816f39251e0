"""Reference SQL (DuckDB dialect) for the request plan."""

FETCH_REQUEST_PLAN_SQL = """
WITH managers AS (SELECT DISTINCT manager_id FROM tracked_managers WHERE removed_at IS NULL),
weeks AS (SELECT CAST(unnest(range(1, 39)) AS INTEGER) AS g)
SELECT 'bootstrap' AS feed, CAST(NULL AS INTEGER) AS gameweek, CAST(NULL AS BIGINT) AS manager_id,
       'https://fantasy-feed.invalid/api/bootstrap-static/' AS url
UNION ALL
SELECT 'live', g, NULL, 'https://fantasy-feed.invalid/api/event/' || g || '/live/' FROM weeks
UNION ALL
SELECT 'fixtures', g, NULL, 'https://fantasy-feed.invalid/api/fixtures/?event=' || g FROM weeks WHERE g >= 2
UNION ALL
SELECT 'picks', g, m.manager_id,
       'https://fantasy-feed.invalid/api/entry/' || m.manager_id || '/event/' || g || '/picks/'
FROM managers m, weeks
"""
