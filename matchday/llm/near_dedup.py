"""Near-duplicate documents by ProbMinHash signatures, banding and verification.

A document is a set of shingles, runs of five words.  Each shingle sends one arrival
to every register of the signature, in a random order and after exponential waiting
times that are shorter for a larger weight; each register keeps its first arrival.
All shingles weigh the same here, however often they are repeated, because documents
are compared by their distinct shingles.  A shingle stops as soon as it is later than all
registers, so most send a single arrival.  Registers of two documents agree with
the probability Jaccard similarity of their shingles.  Documents that agree in a
whole band of registers are compared shingle by shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.llm.columns import row_hash
from matchday.llm.text_arrays import blocks, find_words, mixed, shingle_hashes, string_bytes
from matchday.session import stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 32, 6
REGISTERS = BANDS * BAND_ROWS + 1     # a prime, so that every step visits all registers
# Each text says how it differs from so many hubs, the most central ones that it meets.
MAIN_HUBS = 2


def distinct_shingles(hashes: np.ndarray, text_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hash, text) of the distinct shingles of each text, sorted by text and hash."""
    order = np.lexsort((hashes, text_of))
    hashes, text_of = hashes[order], text_of[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text_of[1:] != text_of[:-1])
    return hashes[new], text_of[new]


def signatures(hashes: np.ndarray, text_of: np.ndarray, rate: np.ndarray, texts: int) -> np.ndarray:
    """The shingle that arrived first at each register, one row a text; 0 for texts without shingles.

    ``rate`` is the weight of each shingle.
    """
    first = np.full(texts * REGISTERS, np.inf)
    winner = np.zeros(texts * REGISTERS, np.uint64)
    state, time = hashes, np.zeros(len(hashes))
    register = (mixed(hashes + np.uint64(1)) % np.uint64(REGISTERS)).astype(np.int64)
    step = (mixed(hashes + np.uint64(2)) % np.uint64(REGISTERS - 1)).astype(np.int64) + 1
    for sent in range(REGISTERS):
        state = mixed(state + np.uint64(0x9E3779B97F4A7C15))
        uniform = ((state >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0 ** -53
        time = time - np.log(uniform) / (rate * (REGISTERS - sent))
        place = text_of * REGISTERS + register
        np.minimum.at(first, place, time)
        won = first[place] == time
        winner[place[won]] = hashes[won]
        stay = time < first.reshape(texts, REGISTERS).max(1)[text_of]
        if not stay.any():
            break
        hashes, text_of, rate, state, time, step = (x[stay] for x in (hashes, text_of, rate, state, time, step))
        register = (register[stay] + step) % REGISTERS
    return winner.reshape(texts, REGISTERS)


def band_keys(signature: np.ndarray) -> np.ndarray:
    keys = np.zeros((len(signature), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
    for i in range(BAND_ROWS):
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + signature[:, i:BANDS * BAND_ROWS:BAND_ROWS])
    return keys


def _print_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(row, text) to (row, body, bands): a digest of the word sequence, and the signature's band keys."""
    for batch in blocks(batches, 1):
        words = find_words(*string_bytes(batch.column(1)))
        text_of = words.text_of()
        place = (np.arange(len(text_of)) - words.first[text_of]).astype(np.uint64)
        digest = np.zeros((batch.num_rows, 2), np.uint64)
        for half in range(2):
            sums = np.concatenate([[np.uint64(0)], np.cumsum(mixed(words.hashes + mixed(2 * place + np.uint64(half))))])
            digest[:, half] = np.diff(sums[words.first])
        hashes, text_of = distinct_shingles(*shingle_hashes(words, SHINGLE_WORDS))
        keys = band_keys(signatures(hashes, text_of, np.ones(len(hashes)), batch.num_rows))
        some = np.diff(words.first) > 0
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([d.tobytes() if s else None for d, s in zip(digest, some, strict=True)], pa.binary()),
             pa.array([k if s else None for k, s in zip(keys.view(np.int64), some, strict=True)], pa.list_(pa.int64()))],
            ["row", "body", "bands"])


def _shingle_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(body, text) to (body, shingles): the distinct shingle hashes, sorted, as bytes."""
    for batch in blocks(batches, 1):
        hashes, text_of = distinct_shingles(*shingle_hashes(find_words(*string_bytes(batch.column(1))), SHINGLE_WORDS))
        cuts = np.searchsorted(text_of, np.arange(batch.num_rows + 1))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([hashes[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary())],
            ["body", "shingles"])


def similar_sets(a: np.ndarray, b: np.ndarray, similarity: float) -> bool:
    """Whether the Jaccard similarity of two sorted sets is at least ``similarity``."""
    both = 0
    if min(len(a), len(b)) >= similarity * max(len(a), len(b)):
        at = np.minimum(np.searchsorted(b, a), len(b) - 1)
        both = int((b[at] == a).sum())
    return both >= similarity * (len(a) + len(b) - both)


def telling_differences(text: np.ndarray, hub: np.ndarray, similarity: float) -> np.ndarray:
    """Shingles that only one of a text and its hub has, as many as it takes to find similar texts by them.

    If x and y are similar, but not both of them are similar to the hub, they differ
    from it in a common shingle: otherwise each difference would part them further.
    Let shingles that the hub lacks come first.  Before the first common one, y has at most
    ``1 - similarity`` of its size in shingles that x lacks, and, counted with those
    that only x has, ``1 / similarity - 1`` of its size; so the first few are enough.
    """
    added, removed = np.setdiff1d(text, hub, True), np.setdiff1d(hub, text, True)
    most = int((1 - similarity) * len(text) + 1e-6)
    if len(added) > most:
        return added[:most + 1]
    left = int((1 / similarity - 1) * len(text) + 1e-6) + 1 - len(added)
    return np.concatenate([added, removed[:left]])


def _compare(similarity: float):
    """(body, hub, main, of_body, of_hub) to (a, b, similar, keys); only main hubs get keys, of the differences from them."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar, keys = [], []
            for hub, main, a, b in zip(batch.column(1), batch.column(2).to_pylist(), batch.column(3), batch.column(4), strict=True):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
                similar.append(similar_sets(a, b, similarity))
                place = np.frombuffer(hub.as_buffer(), np.uint64)[0]
                keys.append(mixed(telling_differences(a, b, similarity) + place).view(np.int64) if main else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(similar, pa.bool_()), pa.array(keys, pa.list_(pa.int64()))],
                ["a", "b", "similar", "keys"])
    return compare


def components(links: DataFrame) -> DataFrame:
    """(node, class) of all nodes in ``links`` (a, b); a class is named by its smallest node.

    Every node is tied to the smallest of its neighbours, from above and from below
    in turn, until all ties are stars.  Only ties are shuffled, never a class.
    """
    ties = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "ties")
    while True:
        both = ties.union(ties.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = stored(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct(), "ties")
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        ties = stored(large.join(least, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                      .union(least.select("a", "low")).distinct(), "ties")
        if ties.join(ties.select(F.col("b").alias("a")), "a", "left_semi").isEmpty() and \
                ties.groupBy("a").count().where("count > 1").isEmpty():
            return ties.select(F.col("a").alias("node"), F.col("b").alias("class")).union(
                ties.select("b", "b").distinct())


def pairs_with_hubs(banded: DataFrame) -> DataFrame:
    """(body, hub, main): each body with the hubs of its buckets, from (band, body).

    The hub of a bucket is the body that shares most buckets.  So a bucket costs a pair
    for each member, not for each two of them.
    """
    shared = banded.groupBy("band").count().where("count > 1")
    met = stored(banded.join(shared, "band"), "met")
    members = met.join(met.groupBy("body").agg(F.sum("count").alias("rank")), "body")
    hubs = members.groupBy("band").agg(F.max(F.struct("rank", "body")).alias("hub"))
    own = met.select("band", "body").join(hubs, "band").where("body <> hub.body").groupBy("body").agg(
        F.sort_array(F.collect_set("hub"), asc=False).alias("hubs"))
    return own.select("body", F.posexplode("hubs").alias("place", "hub")).select(
        "body", F.col("hub.body").alias("hub"), (F.col("place") < MAIN_HUBS).alias("main"))


def pairs_by_differences(compared: DataFrame) -> DataFrame:
    """(body, hub, main): further pairs of bodies that differ from a main hub in the same shingle.

    ``compared`` is as of ``_compare``.  Only bodies that are not similar to the hub look for
    others.  Each meets one of those that share a difference with it, similar to the hub
    if there is such a one, and another one for each difference.
    """
    keyed = compared.where("keys is not null").select("a", "similar", F.explode("keys").alias("key"))
    mates = keyed.groupBy("key").agg(F.count("*").alias("n"), F.min("similar").alias("settled"), F.max(
        F.struct("similar", F.xxhash64("key", "a").alias("turn"), "a")).alias("mate")).where("n > 1 and not settled")
    return keyed.where("not similar").join(mates, "key").where("a <> mate.a").select(
        F.greatest("a", "mate.a").alias("body"), F.least("a", "mate.a").alias("hub"), F.lit(False).alias("main")).distinct()


def near_duplicate_classes(docs: DataFrame, text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """(row, body, class): a row for each document, with the class of its near duplicates.

    ``row`` is the hash ``row_hash(docs)``, ``body`` a digest of the word sequence.
    Documents are linked if they have the same words, or if the Jaccard similarity of
    their distinct five-word shingles is at least ``similarity``; classes are the
    connected groups.  ``class`` is the smallest body of the group.  Texts that are
    null or have no words have null for both and are nobody's duplicate.  A text of
    fewer than five words is one shingle.

    Copies meet as one body, however many there are.  Bodies of a bucket are compared with
    its hub.  Those that are not similar to it are then compared with bodies that differ
    from the hub in the same shingle, which finds copies of its other members, and of
    each other.  Both steps cost a few pairs a body, however large a group is.
    """
    prints = stored(docs.select(row_hash(docs).alias("row"), F.col(text).alias("text"))
                    .mapInArrow(_print_documents, "row long, body binary, bands array<long>"), "prints")
    bodies = prints.where("body is not null").groupBy("body").agg(
        F.min(F.struct("row", "bands")).alias("first")).select("body", "first.row", "first.bands")
    bodies = stored(bodies, "bodies")
    pairs = stored(pairs_with_hubs(bodies.select("body", F.explode("bands").alias("band"))), "pairs")
    wanted = bodies.join(pairs.select("body").union(pairs.select("hub")).distinct(), "body").select("row", "body")
    texts = docs.select(row_hash(docs).alias("row"), F.col(text).alias("text")).join(wanted, "row")
    shingles = stored(texts.select("body", "text").mapInArrow(_shingle_documents, "body binary, shingles binary")
                      .dropDuplicates(["body"]), "shingles")

    def compare(pairs: DataFrame) -> DataFrame:
        both = pairs.join(shingles.toDF("body", "of_body"), "body").join(shingles.toDF("hub", "of_hub"), "hub")
        return stored(both.select("body", "hub", "main", "of_body", "of_hub").mapInArrow(
            _compare(similarity), "a binary, b binary, similar boolean, keys array<long>"), "compared")

    near = compare(pairs)
    links = near.union(compare(pairs_by_differences(near))).where("similar").select("a", "b")
    classes = stored(components(links), "classes")
    return prints.select("row", "body").join(classes.toDF("body", "class"), "body", "left").select(
        "row", "body", F.coalesce("class", "body").alias("class"))


def drop_near_duplicates(docs: DataFrame, text: str = "text", order: str = "doc_id",
                         similarity: float = SIMILARITY) -> DataFrame:
    """One document of each class, the smallest by ``order``; all columns stay as they are.

    Null comes first in ``order``.  Texts without words all stay, but equal rows
    among them stay once, as equal rows do everywhere.
    """
    key = docs.select(row_hash(docs).alias("row"), F.col(order).alias("order")).distinct()
    classes = near_duplicate_classes(docs, text, similarity).distinct()
    first = F.min(F.struct("order", "row")).alias("first")
    kept = (classes.where("class is not null").join(key, "row").groupBy("class").agg(first).select("first.row")
            .union(classes.where("class is null").select("row")))
    rows = docs.select(F.struct("*").alias("whole"), row_hash(docs).alias("row"))
    return rows.join(stored(kept, "kept"), "row", "left_semi").dropDuplicates(["row"]).select("whole.*")
