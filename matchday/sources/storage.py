"""Stored datasets and the season table.

Layout under a storage root::

    {root}/{season}/player_info/            snapshot, replaced whole
    {root}/{season}/gw_summary/gameweek=N/  one partition per gameweek
    {root}/{season}/gw_summary_commits/     one row per start and end of a partition write
    {root}/{season}/gw_summary_columns/     the columns of each gameweek and their types
    {root}/{season}/gw_summary_sources/     fingerprints of the replies behind each gameweek

Gameweek partitions are written with dynamic partition overwrite: a write
replaces exactly the partitions it has rows for and leaves every other
partition alone, and a gameweek without rows touches nothing.  The commit log
says when each write started and how many rows it left when it finished; a
restarted run uses it to tell finished partitions from partial ones.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager
from datetime import datetime, timezone
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_LOG = "gameweek INT, state STRING, n_rows BIGINT, logged_at TIMESTAMP"
COLUMN_LOG = "gameweek INT, columns ARRAY<STRUCT<name: STRING, type: STRING>>, logged_at TIMESTAMP"
SOURCE_LOG = "gameweek INT, fingerprint STRING, logged_at TIMESTAMP"
# Column metadata of statistics that no reply of the run gives a value.
ALWAYS_NULL = "always_null"
# Which of two replies to a request is the later one.
FETCH_ORDER = ("fetched_at", "response_id")


def dataset_path(root: str, season: str | int, name: str) -> str:
    return f"{root.rstrip('/')}/{season}/{name}"


def write_snapshot(df: DataFrame, path: str) -> None:
    """Replace a snapshot dataset whole (no index column is ever written)."""
    if df is None:
        return
    if not isinstance(df, DataFrame):
        raise TypeError(f"expected a DataFrame, got {type(df).__name__}")
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)


def commits_path(path: str) -> str:
    return f"{path.rstrip('/')}_commits"


def counting_gameweeks(df: DataFrame, gameweeks: list[int]) -> tuple[DataFrame, Observation]:
    """``df``, and its number of rows per gameweek, known once it has been written."""
    counts = Observation()
    return df.observe(counts, *[F.count_if(F.col("gameweek") == g).alias(str(g)) for g in gameweeks]), counts


def write_gameweeks(df: DataFrame, path: str, gameweeks: list[int]) -> tuple[list[int], list[int]]:
    """Replace the partitions of the selected gameweeks that ``df`` has rows for.

    The write is one job, logged before it starts and after it finishes, so a
    restart can tell a whole partition from one that a stopped run left.  A
    selected gameweek without rows keeps its stored partition.  Statistics that
    were null throughout have no type yet: they are not in the files, but noted among
    the gameweek's columns.  Returns the selected gameweeks that were written, and
    those present in storage afterwards.
    """
    if not gameweeks:
        return [], []
    spark = df.sparkSession
    before = finished_rows(spark, path)
    log_write(spark, path, "started", dict.fromkeys(gameweeks))
    typed = df.select([f"`{f.name}`" for f in df.schema if not f.metadata.get(ALWAYS_NULL)])
    rows, counts = counting_gameweeks(typed, gameweeks)
    (rows.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("gameweek")
     .parquet(path))
    stored = stored_rows(spark, path)
    written = {g: stored[g] for g in gameweeks if counts.get.get(str(g))}
    kept = {g: before[g] for g in gameweeks if g in before and g not in written}
    log_columns(spark, path, df, sorted(written))
    log_write(spark, path, "finished", written | kept)
    return sorted(written), sorted(g for g in set(gameweeks) if g in stored)


def log_columns(spark: SparkSession, path: str, df: DataFrame, gameweeks: list[int]) -> None:
    """Note the columns of written gameweeks, with a null type where no row had a value to tell it."""
    if gameweeks:
        columns = [(f.name, None if f.metadata.get(ALWAYS_NULL) else f.dataType.simpleString()) for f in df.schema
                   if f.name != "gameweek"]
        now = datetime.now(timezone.utc)
        log = spark.createDataFrame([(g, columns, now) for g in gameweeks], COLUMN_LOG)
        log.coalesce(1).write.mode("append").parquet(f"{path.rstrip('/')}_columns")


def logged_columns(spark: SparkSession, path: str) -> dict[int, dict[str, str | None]]:
    """The noted columns of each gameweek and their types."""
    log = f"{path.rstrip('/')}_columns"
    if not path_exists(spark, log):
        return {}
    last = spark.read.schema(COLUMN_LOG).parquet(log).groupBy("gameweek").agg(F.max_by("columns", "logged_at").alias("c"))
    return {r.gameweek: {c.name: c.type for c in r.c} for r in last.collect()}


def log_sources(spark: SparkSession, path: str, prints: dict[int, str]) -> None:
    """Note the fingerprints of the replies that stored gameweeks were made from."""
    if prints:
        now = datetime.now(timezone.utc)
        log = spark.createDataFrame([(int(g), p, now) for g, p in prints.items()], SOURCE_LOG)
        log.coalesce(1).write.mode("append").parquet(f"{path.rstrip('/')}_sources")


def logged_sources(spark: SparkSession, path: str) -> dict[int, str]:
    """The latest noted fingerprint of each gameweek."""
    log = f"{path.rstrip('/')}_sources"
    if not path_exists(spark, log):
        return {}
    last = spark.read.schema(SOURCE_LOG).parquet(log).groupBy("gameweek").agg(F.max_by("fingerprint", "logged_at").alias("p"))
    return {r.gameweek: r.p for r in last.collect()}


def log_write(spark: SparkSession, path: str, state: str, rows: dict[int, int | None]) -> None:
    if not rows:
        return
    now = datetime.now(timezone.utc)
    log = spark.createDataFrame([(int(g), state, n, now) for g, n in rows.items()], COMMIT_LOG)
    log.coalesce(1).write.mode("append").parquet(commits_path(path))


def finished_rows(spark: SparkSession, path: str) -> dict[int, int]:
    """The gameweeks whose last logged write finished, with the rows it left."""
    log = commits_path(path)
    if not path_exists(spark, log):
        return {}
    last = spark.read.schema(COMMIT_LOG).parquet(log).groupBy("gameweek").agg(
        F.max_by(F.struct("state", "n_rows"), "logged_at").alias("last"))
    return {r.gameweek: r.n_rows for r in last.select("gameweek", "last.*").where("state = 'finished'").collect()}


def stored_rows(spark: SparkSession, path: str) -> dict[int, int]:
    """The number of rows in each stored gameweek partition."""
    if not path_exists(spark, path):
        return {}
    counts = spark.read.schema("gameweek INT").parquet(path).groupBy("gameweek").count()
    return {r.gameweek: r["count"] for r in counts.collect()}


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def stored_gameweeks(spark: SparkSession, path: str, among: list[int] | None = None) -> list[int]:
    """Gameweek partitions present under ``path`` (by directory listing)."""
    if not path_exists(spark, path):
        return []
    fs, hpath = _fs_and_path(spark, path)
    found = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("gameweek="):
            try:
                found.append(int(name.split("=", 1)[1]))
            except ValueError:
                continue
    if among is not None:
        found = [g for g in found if g in set(among)]
    return sorted(found)


def committed_gameweeks(spark: SparkSession, path: str) -> list[int]:
    """Gameweeks whose last write finished and whose partition still has all its rows."""
    stored = stored_rows(spark, path)
    return sorted(g for g, n in finished_rows(spark, path).items() if stored.get(g) == n)


def read_dataset(spark: SparkSession, path: str, gameweek: int | None = None) -> DataFrame:
    """Read a gameweek dataset, or one partition of it, merged by column name.

    Columns and types come from the notes of the runs that wrote the partitions, so no
    file is opened to find them.  A column that is whole numbers in one partition and
    decimals in another is read as decimals; any other mix as text, as is a column
    that never had a value.  The latest gameweek's columns come first.
    """
    weeks = stored_gameweeks(spark, path) if gameweek is None else [int(gameweek)]
    known = logged_columns(spark, path)
    if not weeks or not known.keys() >= {*weeks}:
        return read_unnoted(spark, path, gameweek)
    types: dict[str, T.DataType] = {}
    for columns in known.values():
        for name, kind in columns.items():
            if kind:
                given = T.DataType.fromDDL(kind)
                types[name] = wider(types.get(name, given), given)
    names = list(dict.fromkeys(name for g in reversed(weeks) for name in known[g]))
    alike: dict[str, list[int]] = {}
    for g in weeks:
        schema = ", ".join(f"`{name}` {kind}" for name, kind in known[g].items() if kind)
        alike.setdefault(f"{schema}, gameweek INT", []).append(g)
    parts = []
    for schema, some in alike.items():
        part = spark.read.schema(schema).option("basePath", path).parquet(*[f"{path}/gameweek={g}" for g in some])
        parts.append(part.select(*[(F.col(f"`{name}`") if name in part.columns else F.lit(None))
                                   .cast(types.get(name, T.StringType())).alias(name) for name in names], "gameweek"))
    return reduce(DataFrame.union, parts)


def read_unnoted(spark: SparkSession, path: str, gameweek: int | None = None) -> DataFrame:
    """Read partitions that other writers left without notes, by the columns of their files."""
    if gameweek is not None:
        return spark.read.option("basePath", path).parquet(f"{path}/gameweek={int(gameweek)}")
    try:
        merged = spark.read.option("mergeSchema", "true").parquet(path)
    except (PySparkException, Py4JJavaError) as error:
        if "CANNOT_MERGE" not in str(error):
            raise
        merged = read_widened(spark, path)
    weeks = stored_gameweeks(spark, path)
    latest = spark.read.parquet(f"{path}/gameweek={weeks[-1]}").columns if weeks else []
    return merged.select(*latest, *[c for c in merged.columns if c not in latest])


def read_widened(spark: SparkSession, path: str) -> DataFrame:
    """Read partitions whose column types differ, each column in a type that holds them all."""
    alike: dict[str, list[str]] = {}
    types: dict[str, T.DataType] = {}
    for g in stored_gameweeks(spark, path):
        folder = f"{path}/gameweek={g}"
        schema = spark.read.parquet(folder).schema
        alike.setdefault(schema.simpleString(), []).append(folder)
        for field in schema:
            types[field.name] = wider(types.get(field.name, field.dataType), field.dataType)
    parts = [spark.read.option("basePath", path).parquet(*folders) for folders in alike.values()]
    cast = [p.select(*[F.col(f"`{c}`").cast(types[c]).alias(c) if c in types else c for c in p.columns]) for p in parts]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), cast)


def wider(a: T.DataType, b: T.DataType) -> T.DataType:
    if a == b:
        return a
    return T.DoubleType() if {a, b} == {T.LongType(), T.DoubleType()} else T.StringType()


def quoted(table: str) -> str:
    return ".".join(f"`{part}`" for part in table.split("."))


def publish_table(df: DataFrame, table: str, location: str | None = None,
                  partition_by: str | None = "gameweek") -> None:
    """Replace a catalog table whole by ``df``.

    The rows are loaded into a table of their own, which then takes the name of the
    old one.  So readers never see half a load, and a load that fails leaves the old
    table as it was.  With ``location``, each load has its own folder in it, and those
    of earlier loads stay.
    """
    spark, load = df.sparkSession, uuid.uuid4().hex
    loaded, replaced = f"{table}_load_{load}", f"{table}_replaced_{load}"
    writer = df.write.format("parquet")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    if location:
        writer = writer.option("path", f"{location}/{load}")
    writer.saveAsTable(quoted(loaded))
    there = spark.catalog.tableExists(quoted(table))
    if there:
        rename_table(spark, table, replaced)
    try:
        rename_table(spark, loaded, table)
    except Exception:
        if there:
            rename_table(spark, replaced, table)
        raise
    if there:
        spark.sql(f"DROP TABLE {quoted(replaced)}")


def rename_table(spark: SparkSession, table: str, name: str) -> None:
    spark.sql(f"ALTER TABLE {quoted(table)} RENAME TO {quoted(name)}")


@contextmanager
def unsorted_partitions(spark: SparkSession, writers: int = 64):
    """Write partitioned files without sorting the rows first, inside the block.

    A task keeps a file open for each partition, up to ``writers``, which takes much
    less memory than sorting wide rows.
    """
    with setting(spark, "spark.sql.maxConcurrentOutputFileWriters", str(writers), "0"):
        yield


@contextmanager
def overwrite_mode(spark: SparkSession, mode: str):
    """Use ``mode`` as the session's partition overwrite mode inside the block.

    Catalog-table writes take the mode from the session; a writer option
    would be stored with the table and silently apply to later writes.
    """
    with setting(spark, "spark.sql.sources.partitionOverwriteMode", mode, "static"):
        yield


@contextmanager
def setting(spark: SparkSession, key: str, value: str, default: str):
    """Give a session setting another value inside the block."""
    previous = spark.conf.get(key, default)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def replace_table_gameweeks(spark: SparkSession, rows: DataFrame, table: str,
                            gameweeks: list[int]) -> None:
    """Merge recomputed gameweeks into a table partitioned by gameweek.

    For every gameweek in ``gameweeks`` the table ends up holding exactly the
    rows of ``rows`` for it: keys in both are replaced, new keys inserted and
    keys no longer present deleted; other gameweeks are not touched.  Each
    gameweek partition is replaced as a unit, so merging the same rows again
    changes nothing.  Columns that the table lacks are added to it.
    """
    gameweeks = sorted({int(g) for g in gameweeks})
    if not gameweeks:
        return
    known = {c.lower() for c in spark.table(quoted(table)).columns}
    new = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name.lower() not in known]
    if new:
        spark.sql(f"ALTER TABLE {quoted(table)} ADD COLUMNS ({', '.join(new)})")
    target = spark.table(quoted(table))
    columns = target.columns
    scoped, counts = counting_gameweeks(rows.where(F.col("gameweek").isin(gameweeks)), gameweeks)
    aligned = scoped.select(*[exact_cast(rows, f) for f in target.schema])
    with overwrite_mode(spark, "dynamic"):
        aligned.write.mode("overwrite").insertInto(quoted(table))
    present = {g for g in gameweeks if counts.get.get(str(g))}
    data_columns = ", ".join(f"`{c}`" for c in columns if c != "gameweek")
    for g in sorted(set(gameweeks) - present):
        spark.sql(f"INSERT OVERWRITE TABLE {quoted(table)} PARTITION (gameweek = {g}) "
                  f"SELECT {data_columns} FROM {quoted(table)} WHERE false")


def exact_cast(rows: DataFrame, field: T.StructField) -> Column:
    """The column of ``rows`` for a table's ``field``; a value that its type cannot hold fails the job."""
    if field.name not in rows.columns:
        return F.lit(None).cast(field.dataType).alias(field.name)
    value, given = F.col(f"`{field.name}`"), rows.schema[field.name].dataType
    if given == field.dataType:
        return value
    cast = value.try_cast(field.dataType)
    lost = ~cast.try_cast(given).eqNullSafe(value)
    return F.when(lost, F.raise_error(F.lit(f"{field.name} no longer fits the table's type; publish the season again"))
                  ).otherwise(cast).alias(field.name)


def read_typed(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a stored table with the columns and types of ``like``; it may hold no files yet."""
    return spark.read.schema(like.schema).parquet(path).select(like.columns)


def merge_latest(rows: DataFrame, path: str, keys: list[str], partition_by: list[str],
                 order: tuple[str, ...] = FETCH_ORDER) -> None:
    """Upsert ``rows`` into a stored table, of which ``read_latest`` reads the greatest ``order`` per key.

    Only rows later than the stored ones are written, and as new files: nothing
    stored is rewritten, so a merge that breaks off loses nothing and can be run
    again.  Merging batches in any order, or the same batch again, gives the same
    table.  Versions that were replaced stay stored.
    """
    from ..operators.validation import latest_per_key

    stored = F.lit(False)
    if path_exists(rows.sparkSession, path):
        # Stored versions take part with their keys and order only, and win a tie.
        held = read_typed(rows.sparkSession, path, rows).select(*dict.fromkeys([*keys, *order]))
        rows = rows.withColumn("__stored", stored).unionByName(held.withColumn("__stored", F.lit(True)), allowMissingColumns=True)
        stored = F.col("__stored")
    latest = latest_per_key(rows, keys, F.struct(*order, stored)).where(~stored).drop("__stored")
    with unsorted_partitions(rows.sparkSession):
        latest.write.mode("append").partitionBy(*partition_by).parquet(path)


def read_latest(spark: SparkSession, path: str, schema: T.StructType | str, keys: list[str],
                order: tuple[str, ...] = FETCH_ORDER) -> DataFrame:
    """The rows of a table kept by ``merge_latest``: one for each key."""
    from ..operators.validation import latest_per_key

    versions = spark.read.schema(schema).parquet(path)
    return latest_per_key(versions, keys, F.struct(*order)).select(*versions.columns)


def row_changes(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, change, changed_columns): the rows that only one table has, or whose values differ.

    ``change`` is ``added``, ``removed`` or ``changed``; the columns that differ are listed
    by name for the last.  A column that a table lacks is null there, null equals null,
    numbers compare by value and all else exactly; other types that differ compare as text.  ``keys`` are unique in both tables.
    """
    names = sorted(({*old.columns} | {*new.columns}) - {*keys})

    def as_text(name: str) -> bool:
        given = {t.schema[name].dataType for t in (old, new) if name in t.columns}
        return len(given) > 1 and not all(isinstance(kind, T.NumericType) for kind in given)

    def side(table: DataFrame) -> DataFrame:
        values = [(F.col(f"`{c}`").cast("string") if as_text(c) else F.col(f"`{c}`")).alias(c) if c in table.columns
                  else F.lit(None).alias(c) for c in names]
        return table.select(*keys, F.struct(*values, F.lit(1).alias("__there")).alias("row"))

    both = side(old).withColumnRenamed("row", "old").join(side(new).withColumnRenamed("row", "new"), keys, "full")
    differing = F.array_compact(F.array(*[F.when(~F.col("old")[c].eqNullSafe(F.col("new")[c]), F.lit(c)) for c in names]))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    rows = both.select(*keys, change.alias("change"), F.when(change == "changed", differing).otherwise(
        F.array().cast("array<string>")).alias("changed_columns"))
    return rows.where((F.col("change") != "changed") | (F.size("changed_columns") > 0))
