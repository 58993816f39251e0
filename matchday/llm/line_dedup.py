"""Dropping lines that many documents share, such as menus and notices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchday.llm.columns import WHITE_SPACE, ascii_lower, free_name, row_hash
from matchday.session import stored

MIN_DOCUMENTS = 10
MIN_LENGTH = 1


def line_keys(text: Column, min_length: int = MIN_LENGTH) -> Column:
    """A hash of each line, trimmed and with A-Z lower-cased; null for a shorter line."""
    def key(line: Column) -> Column:
        plain = ascii_lower(F.btrim(line, F.lit(WHITE_SPACE)))
        return F.when(F.length(plain) >= min_length, F.md5(plain))
    return F.transform(F.split(text, "\n"), key)


def kept_runs(lost: Column, count: Column) -> Column:
    """(first, count) of the runs of lines between the sorted places ``lost``, of ``count`` lines."""
    stops = F.concat(F.array(F.lit(-1)), lost, F.array(count))
    runs = F.zip_with(stops, F.slice(stops, 2, F.size(lost) + 1), lambda a, b: F.struct(
        (a + 2).alias("first"), (b - a - 1).alias("count")))
    return F.filter(runs, lambda run: run["count"] > 0)


def drop_shared_lines(docs: DataFrame, text: str = "text", min_documents: int = MIN_DOCUMENTS,
                      min_length: int = MIN_LENGTH) -> DataFrame:
    """Documents without the lines that ``min_documents`` or more of them hold.

    Returns the documents' columns, ``text`` with its other lines in their order,
    and two counts, ``n_lines`` before and ``n_dropped`` (with underscores
    appended if a column has that name).  Each row is a document: a line that one
    document repeats counts once, equal rows count each.  Null and empty texts
    are one empty line, which stays, and come back empty.  A document that loses
    all lines stays, with an empty text.

    Lines are counted by hash with partial sums.  A document meets the positions
    it loses by a hash of its text; its other columns only spread copies, since
    copies lose the same lines.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    identity = F.md5(body).alias("id"), row_hash(docs).alias("copy")
    # Lines are split before the join, so that no later step splits them again.
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns if c != text]).alias("row") if len(docs.columns) > 1
                       else F.lit(None).alias("row"), F.split(body, "\n").alias("lines"), *identity)
    common = stored(docs.select(F.explode(F.array_distinct(line_keys(body, min_length))).alias("key"))
                    .where("key is not null").groupBy("key").count()
                    .where(F.col("count") >= min_documents).select("key"), "common-lines")
    places = docs.select(*identity, line_keys(body, min_length).alias("keys"))
    lost = (places.select("id", "copy", F.size("keys").alias("n"), F.posexplode("keys").alias("line", "key"))
            .where("key is not null").join(common, "key", "left_semi")
            .groupBy("id", "copy", "n").agg(F.sort_array(F.collect_set("line")).alias("lost"))
            .select("id", "copy", F.size("lost").alias("n_lost"), kept_runs(F.col("lost"), F.col("n")).alias("runs")))
    kept = F.array_join(F.transform("runs", lambda run: F.array_join(
        F.slice("lines", run["first"], run["count"]), "\n")), "\n")
    fields = [F.when(F.col("runs").isNull(), F.array_join("lines", "\n")).otherwise(kept).alias(c)
              if c == text else F.col("row")[c].alias(c) for c in docs.columns]
    return rows.join(lost, ["id", "copy"], "left").select(
        *fields, F.size("lines").cast("long").alias(free_name(docs, "n_lines")),
        F.coalesce("n_lost", F.lit(0)).cast("long").alias(free_name(docs, "n_dropped")))
