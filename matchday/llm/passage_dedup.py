"""Removing passages that an earlier document has already, byte for byte.

A passage is a suffix cut to ``LENGTH`` bytes.  Where equal suffixes stand
together, all but those of the first document go.

Few suffixes have to be compared one by one.  Of the short strings within a
passage, the one with the smallest hash is its sample, whatever surrounds the
passage.  Equal passages have equal samples, so a passage whose sample occurs in
one document only is unique.  Neighbouring passages mostly share their sample, and
travel together as one piece of text.  Copies of a piece go whole; suffixes are
taken of different pieces only.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchday.llm.columns import row_hash
from matchday.llm.text_arrays import blocks, byte_runs, string_bytes
from matchday.session import stored
from matchday.sources.storage import setting

LENGTH = 50
# Bytes of text looked at together: their arrays stay in the processor's cache.
BLOCK = 1 << 17
# Pieces of one bucket, dealt by sample, are shuffled and compared together.
BUCKETS = 2
# Different pieces with one sample that a task compares by itself.
FREQUENT = 1 << 14
LAST = (1 << 63) - 1


class Pieces(NamedTuple):
    """Stretches of neighbouring passages with the same sample; passages start at begin to end - 1 of the data."""

    text: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    sample: np.ndarray


def passage_starts(starts: np.ndarray, length: int) -> np.ndarray:
    """Whether a passage starts at each byte of texts given as by ``string_bytes``."""
    size = np.diff(starts) - length + 1
    long = size > 0
    change = np.zeros(starts[-1] + 1, np.int8)
    change[starts[:-1][long]] = 1
    change[(starts[:-1] + size)[long]] = -1
    return np.cumsum(change[:-1], dtype=np.int8).view(bool)


def find_pieces(data: np.ndarray, starts: np.ndarray, length: int) -> Pieces:
    """All passages of ``length`` bytes, as pieces."""
    if len(data) < length:
        return Pieces(*[np.zeros(0, np.int64)] * 4)
    short = max(1, length // 2)
    least, span, width = byte_runs(data, short), 1, length - short + 1
    while span * 2 <= width:
        least, span = np.minimum(least[:-span], least[span:]), span * 2
    count = len(data) - length + 1
    sample = np.minimum(least[:count], least[width - span:width - span + count])
    inside = passage_starts(starts, length)[:count]
    other = np.ones(count + 1, bool)
    other[1:-1] = (sample[1:] != sample[:-1]) | (inside[1:] != inside[:-1])
    begin = np.flatnonzero(other[:-1] & inside)
    end = np.flatnonzero(other[1:] & inside) + 1
    return Pieces(np.searchsorted(starts, begin, "right") - 1, begin, end, sample[begin].view(np.int64))


def _samples(length: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, 1, BLOCK):
            found = find_pieces(*string_bytes(batch.column(1)), length)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(found.text)), pa.array(found.sample)],
                                             ["document", "sample"])
    return find


def _shared_pieces(length: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, 2, BLOCK):
            data, starts = string_bytes(batch.column(2))
            found = find_pieces(data, starts, length)
            # A sample that one document shares is shared wherever it occurs.
            shared = np.isin(found.sample, batch.column(3).flatten().to_numpy())
            text, begin, end, sample = (part[shared] for part in found)
            offsets = np.concatenate([[0], np.cumsum(end - begin + length - 1)])
            taken = np.repeat(begin - offsets[:-1], np.diff(offsets)) + np.arange(offsets[-1])
            piece = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(text), [None, pa.py_buffer(offsets), pa.py_buffer(data[taken])]).cast(pa.binary())
            rows = pa.array(text)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(rows), batch.column(1).take(rows), pa.array((begin - starts[text]).astype(np.int32)),
                 pa.array(sample), piece], ["place", "row", "start", "sample", "piece"])
    return find


def _shared_samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows, sorted by sample, whose sample has several documents."""
    held, known = np.zeros((2, 0), np.int64), None
    for batch in batches:
        if not batch.num_rows:
            continue
        document, sample = rows = np.concatenate([held, np.stack([c.to_numpy() for c in batch.columns])], 1)
        begin = np.flatnonzero(np.concatenate([[True], sample[1:] != sample[:-1]]))
        shared = np.minimum.reduceat(document, begin) != np.maximum.reduceat(document, begin)
        shared[0] |= sample[0] == known
        # The last sample may go on in the next batch.
        held, known = (rows[:, :0], sample[-1]) if shared[-1] else (rows[:, -1:], None)
        found = rows[:, np.repeat(shared, np.diff(begin, append=len(sample)))]
        yield pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1])], ["document", "sample"])


def _suffixes(pieces: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(piece, place in it, hash) of every passage, in order."""
    data, starts = string_bytes(pieces)
    at = np.flatnonzero(passage_starts(starts, length))
    piece = np.searchsorted(starts, at, "right") - 1
    return piece, (at - starts[piece]).astype(np.int32), byte_runs(data, length)[at].view(np.int64)


def _lists(values: np.ndarray, row: np.ndarray, rows: int) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=rows))])
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values))


def _compared(batch: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Which passages of each piece an earlier document has; all pieces of their samples are in the batch."""
    sample, first = batch.column(0).to_numpy(), batch.column(2).to_numpy()
    same = np.concatenate([[False], sample[1:] == sample[:-1], [False]])
    several = np.flatnonzero(same[1:] | same[:-1])
    piece, at, suffix = _suffixes(batch.column(3).take(pa.array(several)), length)
    piece = several[piece]
    order = np.lexsort((first[piece], suffix))
    begin = np.flatnonzero(np.diff(suffix[order], prepend=~suffix[order[:1]]))
    earlier = np.zeros(len(order), bool)
    earlier[order] = first[piece[order]] > np.repeat(first[piece[order[begin]]], np.diff(begin, append=len(order)))
    return pa.RecordBatch.from_arrays(
        [batch.column(1), batch.column(2), _lists(at[earlier], piece[earlier], batch.num_rows),
         pa.nulls(batch.num_rows, pa.list_(pa.int64()))], ["kind", "first", "earlier", "suffixes"])


def _with_suffixes(batch: pa.RecordBatch, length: int) -> pa.RecordBatch:
    piece, _, suffix = _suffixes(batch.column(3), length)
    return pa.RecordBatch.from_arrays(
        [batch.column(1), batch.column(2), pa.nulls(batch.num_rows, pa.list_(pa.int32())),
         _lists(suffix, piece, batch.num_rows)], ["kind", "first", "earlier", "suffixes"])


def _compare(length: int, frequent: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, known = None, None
        for batch in blocks(batches, 3):
            if held is not None:
                batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
            sample = batch.column(0).to_numpy()
            more = 0 if known is None else int(np.searchsorted(sample, known, "right"))
            last = max(more, int(np.searchsorted(sample, sample[-1])))
            if more:
                yield _with_suffixes(batch.slice(0, more), length)
            if last > more:
                yield _compared(batch.slice(more, last - more), length)
            held = batch.slice(last) if last < batch.num_rows else None
            if held is not None and held.num_rows > frequent:
                yield _with_suffixes(held, length)
                held, known = None, sample[-1]
        if held is not None:
            yield _compared(held, length)
    return compare


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, removed, runs = [], [], []
        for text, lost in zip(batch.column(1), batch.column(2), strict=True):
            data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
            change = np.zeros(len(data) + 1, np.int64)
            if lost.is_valid:
                start, end = (part.to_numpy() for part in lost.values.flatten())
                np.add.at(change, start, 1)
                np.add.at(change, end, -1)
            gone = np.cumsum(change)[:-1] > 0
            kept.append(data[~gone].tobytes())
            removed.append(int(gone.sum()))
            runs.append(int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()),
                                          pa.array(runs, pa.int64())], ["key", "kept", "n_removed", "n_spans"])


def shared_pieces(rows: DataFrame, length: int) -> DataFrame:
    """(place, row, start, sample, piece) of the pieces of ``rows`` whose sample other documents have too."""
    # Documents without a place in the order are told apart by their row.
    document = F.when(F.col("place") == LAST, F.col("row")).otherwise(F.col("place"))
    samples = rows.select(document.alias("document"), "text").mapInArrow(_samples(length), "document long, sample long")
    shared = samples.repartition("sample").sortWithinPartitions("sample").mapInArrow(_shared_samples, samples.schema)
    own = stored(shared.groupBy("document").agg(F.collect_set("sample").alias("samples")), "samples")
    return stored(rows.withColumn("document", document).join(own, "document").select("place", "row", "text", "samples")
                  .mapInArrow(_shared_pieces(length), "place long, row long, start int, sample long, piece binary"), "pieces")


def repeated_spans(pieces: DataFrame, length: int, buckets: int, frequent: int) -> DataFrame:
    """(row, lost): the stretches (start, end) of each row that documents with a smaller place have."""
    kinds = pieces.groupBy("sample", "piece").agg(F.min("place").alias("first")).select(
        "sample", F.xxhash64("piece").alias("kind"), "first", "piece")
    compared = reduce(DataFrame.union, [
        stored(kinds.where(F.pmod("sample", F.lit(buckets)) == bucket).repartition("sample").sortWithinPartitions("sample")
               .mapInArrow(_compare(length, frequent), "kind long, first long, earlier array<int>, suffixes array<long>"), "compared")
        for bucket in range(buckets)])
    # Samples with very many pieces: their suffixes are sorted by all tasks together.
    rest = compared.where("suffixes is not null")
    later = (rest.select("kind", "first", F.posexplode("suffixes").alias("at", "suffix"))
             .withColumn("least", F.min("first").over(Window.partitionBy("suffix"))).where("least < first")
             .groupBy("kind").agg(F.collect_list("at").alias("earlier")))
    known = compared.where("suffixes is null").select("kind", "first", "earlier").union(
        rest.select("kind", "first").join(later, "kind", "left"))
    whole = F.array(F.struct("start", "end"))
    parts = F.transform("earlier", lambda at: F.struct((F.col("start") + at).alias("start"),
                                                       (F.col("start") + at + length).alias("end")))
    copies = pieces.select("row", "place", "start", (F.col("start") + F.octet_length("piece")).alias("end"),
                           F.xxhash64("piece").alias("kind"))
    lost = copies.join(known, "kind").select(
        "row", F.when(F.col("place") > F.col("first"), whole).otherwise(parts).alias("lost"))
    return stored(lost.where("size(lost) > 0").groupBy("row").agg(F.flatten(F.collect_list("lost")).alias("lost")), "lost")


def cut_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH,
                          buckets: int = BUCKETS, frequent: int = FREQUENT) -> DataFrame:
    """(key, kept, n_removed, n_spans) of each document.

    A byte goes if a string of ``length`` bytes that covers it also starts in a
    document with a smaller ``key``, an integer; ``kept`` holds the other bytes of
    the UTF-8 text, which may end within a character.  ``n_spans`` counts the
    stretches removed.  Strings are judged on the texts as they came, and never
    reach across documents.  Null is an empty text.  Documents without a key come
    last, and those with equal keys do not remove each other's passages.  Samples
    with over ``frequent`` different pieces are compared by all tasks together.
    """
    place = F.coalesce(F.col(key), F.lit(LAST)).cast("long").alias("place")
    rows = docs.select(place, row_hash(docs).alias("row"), F.col(text).alias("text"))
    # Pieces overlap, so they compress well; shuffled ones are dropped as soon as a step is stored.
    with (setting(docs.sparkSession, "spark.sql.parquet.compression.codec", "zstd", "snappy"),
          setting(docs.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true", "false")):
        lost = repeated_spans(shared_pieces(rows, length), length, buckets, frequent)
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text"), row_hash(docs).alias("row")).join(
        lost, "row", "left").select("key", "text", "lost").mapInArrow(
        _cut, f"key {docs.schema[key].dataType.simpleString()}, kept binary, n_removed long, n_spans long"
    ).withColumnRenamed("key", key)
