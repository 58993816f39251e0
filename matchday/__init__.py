"""Spark jobs for a round-based fantasy-football API.

The library turns landed API responses (one row per HTTP reply, body kept as
text) into typed tables, joins them into one row per player per gameweek,
stores that summary partitioned by gameweek and publishes it as a season
table.  Analytics over squads, players, teams and fixtures build on the same
decoded tables.  Every job is expressed with the DataFrame API so Catalyst and
adaptive execution choose the physical plan.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
