"""Decoding of the four feeds into typed rows.

Every decoder starts from the current usable reply per request key (see
``validation``) except where a job needs history (all snapshots).  Fixed
fields are read with declared schemas; the open ``stats`` object of the live
feed is discovered: its keys, their JSON value kinds and their order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.json_shape import with_reason
from ..functions.schemas import (BOOTSTRAP_SCHEMA, FIXTURES_SCHEMA, LIVE_SCHEMA,
                                 PICKS_SCHEMA, REQUIRED_PICK_FIELDS, STRING_METRICS)
from ..session import shared_dir, stored
from ..sources.landing import REQUEST_KEY, read_feed
from ..sources.storage import ALWAYS_NULL
from .validation import classified_feed, current_feed, current_responses_of, latest_per_key

# ---------------------------------------------------------------- bootstrap


def bootstrap_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct usable bootstrap reply (response_id, fetched_at, body)."""
    usable = (classified_feed(spark, data_dir, "bootstrap").where("usable")
              .select("response_id", "fetched_at", "body"))
    return latest_per_key(usable, ["response_id"])


def numbered_snapshots(snapshots: DataFrame) -> DataFrame:
    """(response_id, fetched_at, snap): bootstrap replies numbered from 1 in fetch order.

    They are numbered range by range, so no task orders all of them.
    """
    by_fetch = ["fetched_at", "response_id"]
    ranges = stored(snapshots.select(*by_fetch).repartitionByRange(*by_fetch).withColumn("range", F.spark_partition_id()),
                    "snapshots")
    counts = ranges.groupBy("range").count()
    before = counts.select("range", (F.sum("count").over(Window.orderBy("range")) - F.col("count")).alias("before"))
    place = F.row_number().over(Window.partitionBy("range").orderBy(*by_fetch))
    return ranges.withColumn("place", place).join(before, "range").select(
        "response_id", "fetched_at", (F.col("before") + F.col("place")).cast("int").alias("snap"))


def current_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current bootstrap reply as one row; the job fails without one."""
    return (current_feed(spark, data_dir, "bootstrap", fail_without_usable=True)
            .select("response_id", "fetched_at", "body"))


def decode_bootstrap(snapshots: DataFrame) -> DataFrame:
    """Add the decoded payload ``b`` to bootstrap replies."""
    return snapshots.withColumn("b", F.from_json("body", BOOTSTRAP_SCHEMA))


def full_name(first: Column, second: Column) -> Column:
    """First and second name joined by one space; null if either is null."""
    return F.concat(first, F.lit(" "), second)


def snapshot_players(snapshots: DataFrame) -> DataFrame:
    """One row per player and bootstrap reply, with renamed, typed fields."""
    decoded = decode_bootstrap(snapshots)
    rows = decoded.select("response_id", "fetched_at", F.inline("b.elements"))
    return rows.select(
        "response_id", "fetched_at", "id", "first_name", "second_name",
        full_name(F.col("first_name"), F.col("second_name")).alias("full_name"),
        F.col("team").alias("team_id"),
        F.col("element_type").alias("position"),
        "now_cost", "status", "news",
        F.when(F.col("selected_by_percent") == "", None)
        .otherwise(F.col("selected_by_percent").try_cast("double"))
        .alias("selected_by_percent"),
    )


def bootstrap_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players of every usable bootstrap snapshot, one row per snapshot and player."""
    return snapshot_players(bootstrap_snapshots(spark, data_dir))


def snapshot_teams(snapshots: DataFrame) -> DataFrame:
    """Teams of the given bootstrap replies."""
    decoded = decode_bootstrap(snapshots)
    return decoded.select("response_id", F.inline("b.teams")).select(
        "response_id",
        F.col("id").alias("team_id"), F.col("name").alias("team_name"),
        "short_name", "strength")


def bootstrap_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Teams of the current bootstrap reply."""
    return snapshot_teams(current_bootstrap(spark, data_dir)).drop("response_id")


def snapshot_events(snapshots: DataFrame) -> DataFrame:
    decoded = decode_bootstrap(snapshots)
    return decoded.select("response_id", F.inline("b.events")).select(
        "response_id",
        F.col("id").alias("gameweek"),
        F.col("deadline_time").try_cast("timestamp").alias("deadline"),
        "finished", "is_current", "is_next")


def gameweek_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gameweeks with deadline and status, from the current bootstrap."""
    return snapshot_events(current_bootstrap(spark, data_dir)).drop("response_id")


def player_info_from(current: DataFrame) -> DataFrame:
    """The player dimension of one bootstrap reply.

    Teams come from the same reply; a player whose team is unknown or null
    keeps the row with a null team name.  Both sides come from one body, so
    the team side is bounded by that body and is broadcast.
    """
    players = snapshot_players(current)
    teams = snapshot_teams(current)
    joined = players.join(F.broadcast(teams), ["response_id", "team_id"], "left")
    return joined.select("id", "first_name", "second_name", "full_name",
                         "team_id", "position", "team_name")


def player_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """The player dimension from the current bootstrap reply."""
    return player_info_from(current_bootstrap(spark, data_dir))


# --------------------------------------------------------------------- live


def current_live(spark: SparkSession, data_dir: str, fail_without_usable: bool = True,
                 gameweeks: list[int] | None = None) -> DataFrame:
    """The current live reply per gameweek (optionally of selected gameweeks).

    A gameweek that has replies but none usable fails the job.
    """
    where = None if gameweeks is None else F.col("gameweek").isin([int(g) for g in gameweeks])
    return (current_feed(spark, data_dir, "live", fail_without_usable=fail_without_usable,
                         where=where)
            .select("gameweek", "response_id", "fetched_at", "body"))


def live_elements(live_replies: DataFrame) -> DataFrame:
    """One row per element: gameweek, id and the ``stats`` object as JSON text."""
    return (live_replies
            .select("gameweek", "response_id", "fetched_at",
                    F.inline(F.from_json("body", LIVE_SCHEMA).elements))
            .select("gameweek", "response_id", "fetched_at", "id", "stats"))


def _value_kind(value: Column) -> Column:
    kind = F.schema_of_variant(value)
    return (F.when(kind == "BIGINT", "integer")
            .when(kind == "STRING", "string")
            .when(kind == "BOOLEAN", "boolean")
            .when(kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT"), "decimal")
            .when(kind == "VOID", None)
            .otherwise("other"))


def stats_key_profile(elements: DataFrame) -> DataFrame:
    """Every key of the ``stats`` objects with its kind, span and position.

    ``value_kind`` is integer, string, boolean or decimal when every non-null
    value has that JSON kind, else mixed.  ``key_order`` is the key's
    position in the latest gameweek carrying it, used to order columns.
    """
    keyed = (elements
             .select("gameweek", F.json_object_keys("stats").alias("keys"),
                     F.explode(F.parse_json("stats").cast("map<string,variant>"))
                     .alias("stat_key", "value"))
             .select("gameweek", "stat_key",
                     (F.array_position("keys", F.col("stat_key")) - 1).alias("pos"),
                     _value_kind(F.col("value")).alias("kind")))
    kinds = F.array_compact(F.collect_set("kind"))
    return (keyed.groupBy("stat_key")
            .agg(kinds.alias("kinds"),
                 F.min("gameweek").alias("first_gameweek"),
                 F.max("gameweek").alias("last_gameweek"),
                 F.count_distinct("gameweek").cast("int").alias("n_gameweeks"),
                 F.count(F.lit(1)).alias("n_rows"),
                 F.max_by("pos", "gameweek").alias("key_order"))
            .withColumn("value_kind",
                        F.when(F.size("kinds") == 1, F.col("kinds")[0])
                        .when(F.size("kinds") == 0, F.lit("null"))
                        .otherwise(F.lit("mixed")))
            .drop("kinds"))


def discover_stats_schema(replies: DataFrame) -> list[tuple[str, str]]:
    """The ordered (key, Spark type) list of the ``stats`` objects of live replies.

    One aggregation merges the variant schemas of every element's ``stats``
    and collects each reply's key order (from its first element); only the
    merged schema and one key list per gameweek reach the driver.  Keys are
    ordered by their place in the latest gameweek listing them; keys never
    listed first come last, by name.
    """
    first_keys = F.json_object_keys(F.get_json_object("body", "$.elements[0].stats"))
    # Per reply first (key order and the element array), then one row per element.
    per_reply = replies.select(
        F.struct("gameweek", first_keys.alias("keys")).alias("order"),
        F.try_variant_get(F.parse_json("body"), "$.elements", "array<variant>").alias("els"))
    elements = per_reply.select("order", F.explode("els").alias("e"))
    merged = elements.agg(
        F.schema_of_variant_agg(F.try_variant_get("e", "$.stats", "variant")).alias("schema"),
        F.collect_set("order").alias("orders")).first()
    orders = [o for o in (merged.orders if merged else []) if o.keys is not None]
    fields = object_fields(merged.schema) if merged and merged.schema else []
    place: dict[str, tuple[int, int]] = {}
    for row in sorted(orders, key=lambda r: r.gameweek):
        for i, key in enumerate(row.keys):
            place[key] = (i, -row.gameweek)
    kinds = {name: _kind_of_type(t) for name, t in fields}
    ordered = sorted(kinds, key=lambda k: (k not in place, place.get(k, (0, 0)), k))
    # The eight string metrics are always columns, null where never sent.
    ordered += [m for m in STRING_METRICS if m not in kinds]
    return [(k, _spark_type(k, kinds.get(k, "string"))) for k in ordered]


def object_fields(type_string: str) -> list[tuple[str, str]]:
    """Top-level (field, type) pairs of a variant schema string ``OBJECT<a: T, ...>``."""
    if not type_string.startswith("OBJECT<"):
        return []
    inner = type_string[len("OBJECT<"):-1]
    parts, depth, current, quoted = [], 0, [], False
    for ch in inner:
        if ch == "`":
            quoted = not quoted
        elif not quoted and ch in "<(":
            depth += 1
        elif not quoted and ch in ">)":
            depth -= 1
        if ch == "," and depth == 0 and not quoted:
            parts.append("".join(current))
            current = []
        else:
            current.append(ch)
    if current:
        parts.append("".join(current))
    fields = []
    for part in parts:
        name, _, kind = part.strip().partition(": ")
        fields.append((name.strip("`").replace("``", "`"), kind.strip()))
    return fields


def _kind_of_type(type_string: str) -> str:
    if type_string == "BIGINT":
        return "integer"
    if type_string == "STRING":
        return "string"
    if type_string == "BOOLEAN":
        return "boolean"
    if type_string.startswith("DECIMAL") or type_string in ("DOUBLE", "FLOAT"):
        return "decimal"
    if type_string == "VOID":
        return "null"
    return "mixed"


def _spark_type(key: str, kind: str) -> str:
    if key in STRING_METRICS:
        return "STRING"
    return {"integer": "BIGINT", "decimal": "DOUBLE", "boolean": "BOOLEAN", "null": "VOID"}.get(kind, "STRING")


# A plain decimal number; Spark would also read NaN, Infinity and 12d as doubles.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def parse_metric(value: Column, name: str) -> Column:
    """A decimal string as a double: '' and null give null, junk fails the job."""
    number = F.when(value.rlike(DECIMAL_PATTERN), value.try_cast("double"))
    return (F.when(value.isNull() | (value == ""), F.lit(None).cast("double"))
            .when(number.isNull(),
                  F.raise_error(F.concat(F.lit(f"{name} is not a number: '"), value, F.lit("'"))))
            .otherwise(number))


def typed_stats(elements: DataFrame, schema: list[tuple[str, str]],
                reserved: list[str] | tuple[str, ...] = ("id", "gameweek")) -> DataFrame:
    """id, gameweek and one typed column per statistics key.

    A key of type VOID, null throughout, is a text column marked as such.
    """
    clash = [k for k, _ in schema if k in set(reserved)]
    if clash:
        raise ValueError(f"statistics keys clash with fixed columns: {', '.join(clash)}")
    struct = ", ".join(f"`{k}`: {'STRING' if t == 'VOID' else t}" for k, t in schema)
    decoded = elements.select("id", "gameweek", F.from_json("stats", f"STRUCT<{struct}>").alias("s"))
    cols = []
    for key, spark_type in schema:
        c = F.col("s").getField(key)
        marks = {"metadata": {ALWAYS_NULL: True}} if spark_type == "VOID" else {}
        cols.append((parse_metric(c, key) if key in STRING_METRICS else c).alias(key, **marks))
    return decoded.select("id", "gameweek", *cols)


def live_stats(spark: SparkSession, data_dir: str,
               schema: list[tuple[str, str]] | None = None,
               reserved: list[str] | tuple[str, ...] = ("id", "gameweek"),
               gameweeks: list[int] | None = None) -> DataFrame:
    """One typed row per player and gameweek from the current live replies.

    The statistics columns are discovered unless ``schema`` is given; a
    key missing in some rows or gameweeks is null there.
    """
    replies = current_live(spark, data_dir, gameweeks=gameweeks)
    if schema is None:
        # One reply a gameweek, read to find the keys and again to decode them.
        shared_dir(spark)
        replies = replies.checkpoint(eager=True)
        schema = discover_stats_schema(replies)
    return typed_stats(live_elements(replies), schema, reserved)


# ----------------------------------------------------------------- fixtures


def current_fixture_lists(spark: SparkSession, data_dir: str,
                          fail_without_usable: bool = False,
                          events: list[int] | None = None) -> DataFrame:
    """The current fixture list per requested gameweek (optionally of some events)."""
    where = None if events is None else F.col("gameweek").isin([int(e) for e in events])
    return (current_feed(spark, data_dir, "fixtures", fail_without_usable=fail_without_usable,
                         where=where)
            .select("gameweek", "response_id", "fetched_at", "body"))


def fixture_rows(lists: DataFrame) -> DataFrame:
    """One row per entry of fixture lists, keeping its 0-based position."""
    exploded = lists.select(
        F.col("gameweek").alias("event"), "response_id", "fetched_at",
        F.posexplode(F.from_json("body", FIXTURES_SCHEMA)).alias("fixture_pos", "f"))
    return exploded.select(
        "event", F.col("fixture_pos").cast("int").alias("fixture_pos"),
        F.col("f.id").alias("fixture_id"),
        F.col("f.kickoff_time").try_cast("timestamp").alias("kickoff_time"),
        "f.team_h", "f.team_a", "f.team_h_score", "f.team_a_score", "f.finished",
        "f.team_h_difficulty", "f.team_a_difficulty", "response_id", "fetched_at")


FIXTURE_COLUMNS = ["event", "fixture_pos", "fixture_id", "kickoff_time", "team_h", "team_a",
                   "team_h_score", "team_a_score", "finished", "team_h_difficulty",
                   "team_a_difficulty"]


def fixtures_feed(spark: SparkSession, data_dir: str, fail_without_usable: bool = False,
                  events: list[int] | None = None) -> DataFrame:
    """Matches of each requested gameweek's current fixture list."""
    return fixture_rows(current_fixture_lists(spark, data_dir, fail_without_usable, events))


# -------------------------------------------------------------------- picks


def decoded_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable picks replies, decoded, with request keys and fetch order.

    Decoding before the current-reply selection keeps the shuffle narrow:
    the typed squad is smaller than the reply text.
    """
    usable = classified_feed(spark, data_dir, "picks").where("usable")
    return usable.select("manager_id", "gameweek", "response_id", "fetched_at",
                         F.from_json("body", PICKS_SCHEMA).alias("p"))


def current_squads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current usable picks reply per (manager_id, gameweek), decoded.

    Adds ``void``: picks null or empty, or a pick lacking a required field.
    """
    current = latest_per_key(decoded_picks(spark, data_dir), ["manager_id", "gameweek"])
    return current.withColumn("void", squad_void(F.col("p.picks")))


def current_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    """(manager_id, gameweek, players, starters, captains): the player ids of every non-void current squad, each once.

    For jobs that only ask who owns, starts or captains whom: three short lists are
    shuffled and sorted for a squad, a fraction of its decoded picks.
    """
    def ids(picks):
        return F.array_distinct(F.transform(picks, lambda k: k.element))

    p = F.col("p.picks")
    lists = decoded_picks(spark, data_dir).select(
        "manager_id", "gameweek", "response_id", "fetched_at", F.when(~squad_void(p), F.struct(
            ids(p).alias("players"), ids(F.filter(p, lambda k: k.position.between(1, 11))).alias("starters"),
            ids(F.filter(p, lambda k: k.is_captain)).alias("captains"))).alias("lineup"))
    return latest_per_key(lists, ["manager_id", "gameweek"]).where("lineup is not null").select(
        "manager_id", "gameweek", "lineup.*")


def current_polled_picks(spark: SparkSession, data_dir: str, where: Column) -> DataFrame:
    """The current usable picks reply per request, for managers who are polled over and over.

    Equal replies to a request are first reduced to the latest one, so each different
    body is parsed once.
    """
    request = [*REQUEST_KEY, "status", "body"]
    latest = (read_feed(spark, data_dir, "picks").where(where).groupBy(*request)
              .agg(F.max(F.struct("fetched_at", "response_id")).alias("last")).select(*request, "last.*"))
    return current_responses_of(with_reason(latest, "picks"))


def fail_on_picks_outage(spark: SparkSession, data_dir: str, manager_id: int, stats: DataFrame) -> DataFrame:
    """``stats``, failing for a gameweek whose picks were fetched but never answered with JSON.

    "Not found" is an answer: the manager had no squad.  An error page is not, and
    taking it for one would overwrite a stored squad with nulls.
    """
    own = (read_feed(spark, data_dir, "picks").where(F.col("manager_id") == manager_id)
           .select("gameweek", "body").distinct())
    outages = (own.groupBy("gameweek").agg(F.count(F.try_parse_json("body")).alias("answers"))
               .where("answers = 0").select("gameweek", F.lit(True).alias("__outage")))
    failing = F.when(F.col("__outage"), F.raise_error(F.concat(
        F.lit("no picks reply is JSON for gameweek "), F.col("gameweek").cast("string")))).otherwise(F.col("gameweek"))
    return (stats.join(F.broadcast(outages), "gameweek", "left")
            .withColumn("gameweek", failing).select(*[f"`{c}`" for c in stats.columns]))


def squad_void(picks: Column) -> Column:
    """True when the squad cannot be used as a whole."""
    missing = F.exists(picks, lambda p: _any_null(p))
    return picks.isNull() | (F.size(picks) == 0) | missing


def _any_null(pick: Column) -> Column:
    cond = None
    for name in REQUIRED_PICK_FIELDS:
        c = pick.getField(name).isNull()
        cond = c if cond is None else (cond | c)
    return cond


SQUAD_PICK_COLUMNS = ["manager_id", "gameweek", "id", "my_team_position", "multiplier",
                      "is_captain", "is_vice_captain", "element_type", "active_chip"]


def picks_of(squads: DataFrame) -> DataFrame:
    """One row per pick of the non-void squads given."""
    rows = (squads.where(~F.col("void"))
            .select("manager_id", "gameweek", F.col("p.active_chip").alias("active_chip"),
                    F.explode("p.picks").alias("k")))
    return rows.select(
        "manager_id", "gameweek",
        F.col("k.element").alias("id"),
        F.col("k.position").alias("my_team_position"),
        "k.multiplier",
        F.col("k.is_captain").cast("int").alias("is_captain"),
        F.col("k.is_vice_captain").cast("int").alias("is_vice_captain"),
        "k.element_type", "active_chip")


def squad_picks(spark: SparkSession, data_dir: str, manager_id: int | None = None,
                gameweeks: list[int] | None = None) -> DataFrame:
    """Picks of every non-void current squad (optionally of one manager or some gameweeks)."""
    squads = current_squads_for(spark, data_dir, manager_id, gameweeks)
    return picks_of(squads).select(*SQUAD_PICK_COLUMNS)


def current_squads_for(spark: SparkSession, data_dir: str, manager_id: int | None,
                       gameweeks: list[int] | None = None) -> DataFrame:
    """Current squads, restricted to one manager (and gameweeks) before any shuffle."""
    if manager_id is None and gameweeks is None:
        return current_squads(spark, data_dir)
    where = F.lit(True)
    if manager_id is not None:
        where = where & (F.col("manager_id") == F.lit(manager_id))
    if gameweeks is not None:
        where = where & F.col("gameweek").isin([int(g) for g in gameweeks])
    columns = ["manager_id", "gameweek", "response_id", "fetched_at", F.from_json("body", PICKS_SCHEMA).alias("p")]
    if manager_id is not None:
        current = current_polled_picks(spark, data_dir, where).select(*columns)
    else:
        usable = classified_feed(spark, data_dir, "picks", where=where).where("usable")
        current = latest_per_key(usable.select(*columns), ["manager_id", "gameweek"])
    return current.withColumn("void", squad_void(F.col("p.picks")))


# ------------------------------------------------------------- fingerprints


def source_fingerprints(spark: SparkSession, data_dir: str, manager_id: int, gameweeks: list[int],
                        horizon: int = 5, last_gameweek: int = 38) -> dict[int, str]:
    """A digest for each gameweek of the current replies that its summary depends on.

    These are its live reply, the manager's picks, and who meets whom in the fixture
    lists of the next ``horizon`` gameweeks.  Scores, kick-off times and new player data
    do not count.  A gameweek without any such reply has no digest.
    """
    live = current_live(spark, data_dir, fail_without_usable=False, gameweeks=gameweeks).select(
        "gameweek", F.lit("live").alias("source"), F.sha2("body", 256).alias("digest"))
    asked = (F.col("manager_id") == manager_id) & F.col("gameweek").isin([int(g) for g in gameweeks])
    picks = current_polled_picks(spark, data_dir, asked).select(
        "gameweek", F.concat(F.lit("picks of "), F.col("manager_id")).alias("source"), F.sha2("body", 256).alias("digest"))
    pairs = F.transform(F.from_json("body", FIXTURES_SCHEMA), lambda f: F.struct(f.team_h, f.team_a))
    events = [e for e in range(min(gameweeks) + 1, max(gameweeks) + horizon + 1) if e <= last_gameweek]
    lists = current_fixture_lists(spark, data_dir, events=events).select("gameweek", F.sha2(F.to_json(pairs), 256).alias("digest"))
    ahead = lists.select(F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("k"), "*").select(
        (F.col("gameweek") - F.col("k")).alias("gameweek"), F.concat(F.lit("fixtures "), F.col("k")).alias("source"), "digest")
    sources = live.unionByName(picks).unionByName(ahead.where(F.col("gameweek").isin([int(g) for g in gameweeks])))
    prints = sources.groupBy("gameweek").agg(
        F.sha2(F.to_json(F.sort_array(F.collect_list(F.struct("source", "digest")))), 256).alias("print"))
    return {r.gameweek: r.print for r in prints.collect()}
