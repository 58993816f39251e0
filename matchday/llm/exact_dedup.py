"""Exact duplicates by an extendible-hash index of texts in shared files.

A text, without its white space, has a 64-bit hash.  The index holds an entry for each
different text: texts that share a hash are chained under it and told apart by their
bytes.  Entries lie in buckets, one folder each, named by the first bits of the hash.
A bucket with too many entries is split by one more bit, as often as it takes, so the
directory of buckets grows with the texts while a bucket stays small.
Documents then look up their text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.llm.columns import WHITE_SPACE, free_name
from matchday.session import fresh_dir, stored

# The directory has at most 2 ** DIRECTORY_BITS buckets.
DIRECTORY_BITS = 16
BUCKET_ENTRIES = 1 << 20
# A text is hot if more than one in HOT_SHARE documents has it, so at most HOT_SHARE texts are.
HOT_SHARE = 1000


def without_white_space(text: Column) -> Column:
    plain = F.coalesce(text, F.lit(""))
    for character in WHITE_SPACE:
        plain = F.replace(plain, F.lit(character), F.lit(""))
    return plain


def text_entries(docs: DataFrame, key: str, text: str) -> DataFrame:
    """(hash, digest, keep, keep_chars, size): one entry for each different text.

    Grouping by the text itself compares bytes.  Copies are combined before the
    shuffle, so a text reaches it once from each task, however many have it.
    """
    rows = docs.select(F.col(key).alias("key"), F.length(F.coalesce(text, F.lit(""))).alias("chars"),
                       without_white_space(F.col(text)).alias("plain"))
    groups = rows.groupBy(F.xxhash64("plain").alias("hash"), "plain").agg(
        F.min(F.struct((-F.col("chars")).alias("shorter"), "key")).alias("best"), F.count("*").alias("size"))
    return groups.select("hash", F.sha2("plain", 256).alias("digest"), F.col("best.key").alias("keep"),
                         (-F.col("best.shorter")).alias("keep_chars"), "size")


def slot(hash_column: str = "hash") -> Column:
    return F.shiftrightunsigned(hash_column, 64 - DIRECTORY_BITS).cast("int")


def bucket_directory(entries: DataFrame, capacity: int = BUCKET_ENTRIES) -> DataFrame:
    """(slot, bucket): the bucket of each of the directory's slots that holds entries.

    The directory doubles, one bit at a time, until no bucket holds more than
    ``capacity`` entries or the bits run out.  So the bucket of a slot is named by the
    fewest first bits whose entries fit; a 1 before them keeps names of all lengths apart.
    """
    counts = entries.groupBy(slot().alias("slot")).count()
    prefixed = counts.select("slot", "count", F.explode(F.sequence(F.lit(0), F.lit(DIRECTORY_BITS))).alias("depth"))
    prefixed = prefixed.withColumn("bucket", F.expr(f"shiftleft(1, depth) + shiftright(slot, {DIRECTORY_BITS} - depth)"))
    fitting = (prefixed.groupBy("bucket", "depth").agg(F.sum("count").alias("held"), F.collect_list("slot").alias("slots"))
               .where((F.col("held") <= capacity) | (F.col("depth") == DIRECTORY_BITS)))
    return fitting.select("bucket", F.explode("slots").alias("slot")).groupBy("slot").agg(F.min("bucket").alias("bucket"))


def build_index(docs: DataFrame, path: str, key: str = "doc_id", text: str = "text",
                capacity: int = BUCKET_ENTRIES) -> None:
    """Write the index of the documents' texts to ``path``, a new folder that all executors share.

    Each task owns a range of buckets and hashes and writes it in their order.
    """
    entries = stored(text_entries(docs, key, text), "text-entries")
    bucket_directory(entries, capacity).write.parquet(f"{path}/directory")
    placed = with_bucket(entries, docs.sparkSession, path)
    (placed.repartitionByRange("bucket", "hash").sortWithinPartitions("bucket", "hash")
     .write.partitionBy("bucket").parquet(f"{path}/entries"))


def with_bucket(rows: DataFrame, spark: SparkSession, path: str) -> DataFrame:
    """Add ``bucket`` to rows with a ``hash``; the directory that is broadcast has at most 2 ** DIRECTORY_BITS rows."""
    directory = spark.read.schema("slot int, bucket int").parquet(f"{path}/directory")
    return rows.withColumn("slot", slot()).join(F.broadcast(directory), "slot", "left").drop("slot")


def look_up(docs: DataFrame, path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, chars, digest, keep, keep_chars, size) of each document, from the index in ``path``.

    The last three are null where no other document has the text.  Hot texts are broadcast; documents that
    have one go through the join with the other entries under keys of their own, so that copies stay spread.
    """
    spark = docs.sparkSession
    entries = spark.read.schema(f"hash long, digest string, keep {docs.schema[key].dataType.simpleString()}, keep_chars int, "
                                "size long, bucket int").parquet(f"{path}/entries")
    total = entries.agg(F.sum("size")).first()[0] or 0
    found = F.struct("keep", "keep_chars", "size").alias("found")
    shared = entries.where("size > 1").select("bucket", "hash", "digest", found)
    is_hot = F.col("found.size") * HOT_SHARE > total
    plain = docs.select(F.col(key).alias("key"), F.length(F.coalesce(text, F.lit(""))).alias("chars"),
                        without_white_space(F.col(text)).alias("plain"))
    rows = with_bucket(plain.select("key", "chars", F.xxhash64("plain").alias("hash"), F.sha2("plain", 256).alias("digest")),
                       spark, path)
    hot = shared.where(is_hot).select("hash", "digest", F.col("found").alias("hot"))
    rows = rows.join(F.broadcast(hot), ["hash", "digest"], "left")
    wanted = rows.select("key", "chars", "digest", "hot", "bucket",
                         F.when(F.col("hot").isNull(), F.col("hash")).otherwise(F.xxhash64("key")).alias("hash"),
                         F.when(F.col("hot").isNull(), F.col("digest")).alias("wanted"))
    rest = shared.where(~is_hot).withColumnRenamed("digest", "wanted")
    return wanted.join(rest, ["bucket", "hash", "wanted"], "left").select(
        "key", "chars", "digest", F.coalesce("hot", "found").alias("found")).select("key", "chars", "digest", "found.*")


def find_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", capacity: int = BUCKET_ENTRIES) -> DataFrame:
    """(key, chars, keep, size, kept, digest): a row for each document, with the one of its group that stays.

    Texts are equal if they are without their white space; null is an empty text.  Of
    equal texts, the longest original stays, then the one with the smallest ``key``, null
    first.  ``size`` counts the group's rows, ``digest`` is the SHA-256 of the text that
    they share.  Rows that are equal in key and length share their verdict.
    """
    path = fresh_dir(docs.sparkSession, "text-index")
    build_index(docs, path, key, text, capacity)
    own = F.col("size").isNull()
    kept = own | (F.col("keep").eqNullSafe(F.col("key")) & (F.col("keep_chars") == F.col("chars")))
    return look_up(docs, path, key, text).select(
        "key", "chars", F.when(own, F.col("key")).otherwise(F.col("keep")).alias("keep"),
        F.coalesce("size", F.lit(1)).cast("long").alias("size"), kept.alias("kept"), "digest")


def drop_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that stay, with all their columns; of several with the same key and length one stays."""
    kept = find_copies(docs, key, text).where("kept").select("key", "chars", "digest")
    names = [free_name(docs, name) for name in ("same_key", "same_length", "same_text")]
    rows = docs.withColumns(dict(zip(names, [
        F.col(key), F.length(F.coalesce(text, F.lit(""))), F.sha2(without_white_space(F.col(text)), 256)], strict=True)))
    same = rows[names[0]].eqNullSafe(kept["key"]) & (rows[names[1]] == kept["chars"]) & (rows[names[2]] == kept["digest"])
    return rows.join(kept, same, "left_semi").dropDuplicates(names).select(*[docs[c] for c in docs.columns])
