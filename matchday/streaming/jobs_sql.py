"""Reference SQL (DuckDB dialect) for the final tables of the streaming jobs.

After a stream has consumed a whole landing table, its stored result equals
a batch computation over that table, stated here.
"""

from ..plans.feeds_sql import DECODED
from ..plans.quality_sql import RESPONSE_VALIDATION_SQL
from ..plans.squads_sql import MANAGER_GAMEWEEK_POINTS_SQL, SCORES

LIVE_POINTS_STREAM_SQL = "WITH" + DECODED + """
SELECT gameweek, id, total_points, minutes, bonus FROM live_stats
"""

PICKS_OWNERSHIP_STREAM_SQL = "WITH" + SCORES + """
SELECT gameweek, id AS player_id, count(DISTINCT manager_id) AS owners,
       count(DISTINCT manager_id) FILTER (WHERE is_captain = 1) AS captains
FROM squad_picks GROUP BY gameweek, id
"""

RESPONSE_VALIDATION_STREAM_SQL = (
    f"SELECT feed, response_id, usable, reason FROM ({RESPONSE_VALIDATION_SQL})")

FETCH_VOLUME_BY_HOUR_STREAM_SQL = """
WITH replies AS (SELECT DISTINCT response_id, fetched_at, status FROM pick_responses)
SELECT date_trunc('hour', fetched_at) AS window_start, count(*) AS responses,
       count(*) FILTER (WHERE status = 200) AS ok,
       count(*) FILTER (WHERE status IS DISTINCT FROM 200) AS failed
FROM replies GROUP BY 1
"""

MANAGER_POINTS_STREAM_SQL = MANAGER_GAMEWEEK_POINTS_SQL
