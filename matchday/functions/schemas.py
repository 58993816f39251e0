"""Declared payload schemas and output column lists.

Fixed fields are declared; only the open ``stats`` object of the live feed is
discovered from the data.
"""

from __future__ import annotations

# The eight statistics that the live feed sends as decimal strings.
STRING_METRICS = [
    "influence",
    "creativity",
    "threat",
    "ict_index",
    "expected_goals",
    "expected_assists",
    "expected_goal_involvements",
    "expected_goals_conceded",
]

BOOTSTRAP_SCHEMA = (
    "events ARRAY<STRUCT<id: INT, name: STRING, deadline_time: STRING, finished: BOOLEAN,"
    " is_current: BOOLEAN, is_next: BOOLEAN>>,"
    " teams ARRAY<STRUCT<id: INT, name: STRING, short_name: STRING, strength: INT>>,"
    " elements ARRAY<STRUCT<id: BIGINT, first_name: STRING, second_name: STRING,"
    " web_name: STRING, team: INT, element_type: INT, now_cost: INT, status: STRING,"
    " news: STRING, selected_by_percent: STRING>>,"
    " element_types ARRAY<STRUCT<id: INT, singular_name: STRING, squad_select: INT>>"
)

# ``stats`` is kept as its JSON text so its keys keep their order.
LIVE_SCHEMA = "elements ARRAY<STRUCT<id: BIGINT, stats: STRING>>"

FIXTURE_FIELDS = (
    "id: BIGINT, code: BIGINT, event: INT, kickoff_time: STRING, team_h: INT, team_a: INT,"
    " team_h_score: INT, team_a_score: INT, finished: BOOLEAN, team_h_difficulty: INT,"
    " team_a_difficulty: INT"
)
FIXTURES_SCHEMA = f"ARRAY<STRUCT<{FIXTURE_FIELDS}>>"

PICK_FIELDS = (
    "element: BIGINT, position: INT, multiplier: INT, is_captain: BOOLEAN,"
    " is_vice_captain: BOOLEAN, element_type: INT"
)
PICKS_SCHEMA = (
    "active_chip STRING,"
    " entry_history STRUCT<event: INT, bank: INT, value: INT, event_transfers: INT,"
    " event_transfers_cost: INT>,"
    f" picks ARRAY<STRUCT<{PICK_FIELDS}>>"
)

# Pick fields that must all be present and non-null for a squad to be used.
REQUIRED_PICK_FIELDS = ["element", "position", "multiplier", "is_captain", "is_vice_captain"]

PLAYER_COLUMNS = ["first_name", "second_name", "full_name", "team_id", "position", "team_name"]
SQUAD_COLUMNS = ["my_team_position", "multiplier", "is_captain", "is_vice_captain"]


def look_ahead_columns(horizon: int = 5) -> list[str]:
    """``team_to_play_1`` .. ``team_to_play_{horizon}``."""
    return [f"team_to_play_{k}" for k in range(1, horizon + 1)]


# Columns the summary adds after the statistics; a statistics key with one of
# these names (or id / gameweek) would be ambiguous.
def fixed_summary_columns(horizon: int = 5) -> list[str]:
    return ["id", "gameweek", *PLAYER_COLUMNS, *SQUAD_COLUMNS, *look_ahead_columns(horizon)]
