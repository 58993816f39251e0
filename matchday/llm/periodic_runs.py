"""Finding and collapsing periodic runs: words that repeat over and over, as crawled boilerplate and broken generators do.

A run is a stretch of words that repeats with a period, at least four times over.
Periods are searched octave by octave.  For the octave from b to 2b, a document is laid
out in overlapping tiles, and each tile is solved on its own: of every b-th word it asks
where the 2b words from there on occur next.  Tiles report intervals in which words equal
those one period on; Spark brings the intervals of a document and period together and
stitches them, so a run may cross any number of tiles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchday.llm.columns import WHITE_SPACE, free_name
from matchday.llm.text_arrays import blocks, mixed
from matchday.session import stored

MIN_REPEATS = 4
MIN_WORDS = 6
# Words in a tile; an octave whose periods need more has longer tiles.
TILE_WORDS = 1 << 17


def coded_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A number for each word, equal for equal words, and where each text starts.

    Each text is followed by a number of its own, so no repetition goes on in the next text.
    """
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words = lists.flatten()
    text_of = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    some = pc.not_equal(words, "")
    text_of = text_of[some.to_numpy(zero_copy_only=False)]
    codes = words.filter(some).dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    first = np.searchsorted(text_of, np.arange(len(texts) + 1)) + np.arange(len(texts) + 1)
    spaced = np.empty(first[-1], np.int64)
    spaced[np.arange(len(codes)) + text_of] = codes
    spaced[first[1:] - 1] = -1 - np.arange(len(texts))
    return spaced, first


def window_hashes(hashes: np.ndarray, half: int) -> np.ndarray:
    """Hashes of twice as many words, from those of ``half`` words at each place."""
    return mixed(hashes[:-half] * np.uint64(0x9E3779B97F4A7C15) + mixed(hashes[half:] + np.uint64(half))) \
        if len(hashes) > half else hashes[:0]


def next_occurrences(windows: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """(place, distance) of every ``step``-th window that occurs again after ``step`` to ``2 * step`` - 1 words, not before.

    Such a stretch has that distance as its smallest period: with a smaller one, the
    window would occur earlier.
    """
    rows = len(windows) // step
    grid = np.zeros((rows + 2, step), np.uint64)
    grid.reshape(-1)[:len(windows)] = windows
    first = grid[:rows, :1]
    again = grid[1:rows + 1] == first
    # Places past the last window never count.
    again.reshape(-1)[max(len(windows) - step, 0):] = False
    found = again.any(1) & ~(grid[:rows, 1:] == first).any(1)
    return np.flatnonzero(found) * step, step + again[found].argmax(1)


def matching_words(codes: np.ndarray, places: np.ndarray, periods: np.ndarray, most: int, back: bool) -> np.ndarray:
    """How many words from each place on, or back from it, equal those one period on; counted up to ``most``."""
    steps = np.arange(most)
    at = places[:, None] + (-1 - steps if back else steps)
    other = at + periods[:, None]
    inside = (at >= 0) & (other < len(codes))
    same = inside & (codes[np.where(inside, at, 0)] == codes[np.where(inside, other, 0)])
    return np.where(same.all(1), most, (~same).argmax(1))


def tile_intervals(codes: np.ndarray, low: int, high: int, octaves: list[int]) -> Iterator[tuple[np.ndarray, ...]]:
    """(period, from, to) of the intervals of a tile in which words equal those one period on.

    Only blocks that start from ``low`` to ``high`` are searched; the words around them are
    there so that their matches can be followed over the tile's borders.
    """
    hashes, length = mixed(codes.view(np.uint64) + np.uint64(0x5851F42D4C957F2D)), 1
    for step in octaves:
        while length < 2 * step:
            hashes, length = window_hashes(hashes, length), 2 * length
        places, periods = next_occurrences(hashes[low:], step)
        places = places + low
        searched = places < high
        places, periods = places[searched], periods[searched]
        if not len(places):
            continue
        # Blocks in a row with the same period are one interval.
        new = np.ones(len(places), bool)
        new[1:] = (np.diff(places) != step) | (np.diff(periods) != 0)
        last = np.append(np.flatnonzero(new)[1:], len(places)) - 1
        start, end, period = places[new], places[last] + 2 * step, periods[new]
        yield (period, start - matching_words(codes, start, period, step, True),
               end + matching_words(codes, end, period, step, False))


def equal_intervals(codes: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, ...]]:
    """The intervals of all tiles, for periods that a text of ``longest`` words has room for."""
    octaves = [1 << i for i in range(max(longest // MIN_REPEATS, 0).bit_length())]
    short = [step for step in octaves if 16 * step <= TILE_WORDS]
    for scale in [short] + [[step] for step in octaves[len(short):]]:
        if scale:
            step = scale[-1]
            size = max(TILE_WORDS, 16 * step)
            for start in range(0, len(codes), size):
                before = min(start, step)
                tile = codes[start - before:start + size + 5 * step]
                for period, low, high in tile_intervals(tile, before, before + size, scale):
                    yield period, low + start - before, high + start - before


def _solve_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, text) to (key, period, from, to)."""
    for batch in blocks(batches, 1):
        codes, first = coded_words(batch.column(1))
        for period, low, high in equal_intervals(codes, int(np.diff(first).max()) - 1):
            row = np.searchsorted(first, low, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), *[pa.array(x, pa.int64()) for x in (period, low - first[row], high - first[row])]],
                ["key", "period", "from", "to"])


def stitch(intervals: DataFrame) -> DataFrame:
    """(key, start, length, period) of the runs, from (key, period, from, to) of intervals that may overlap.

    The window is over one period of one document.
    """
    earlier = Window.partitionBy("key", "period").orderBy("from", "to")
    reach = F.max("to").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    opened = intervals.withColumn("opens", (reach.isNull() | (F.col("from") > reach)).cast("int"))
    joined = opened.withColumn("run", F.sum("opens").over(earlier)).groupBy("key", "period", "run").agg(
        F.min("from").alias("start"), (F.max("to") - F.min("from") + F.col("period")).alias("length"))
    return joined.where(F.col("length") >= F.greatest(F.lit(MIN_WORDS), MIN_REPEATS * F.col("period"))).select(
        "key", "start", "length", "period")


def without_repeats(words: Column, runs: Column) -> Column:
    """The words but for those that a run holds after its first period, joined by a space; runs are sorted by start."""
    def keep(state: Column, run: Column) -> Column:
        low, high = run["start"] + run["period"], run["start"] + run["length"]
        gap = F.struct(state["end"].alias("low"), low.alias("high"))
        return F.struct(F.greatest(state["end"], high).alias("end"),
                        F.when(low > state["end"], F.concat(state["kept"], F.array(gap))).otherwise(state["kept"]).alias("kept"))
    # Words between the dropped stretches.  A run may start before a dropped stretch ends, so stretches are taken in order.
    start = F.struct(F.lit(0).cast("long").alias("end"), F.array().cast("array<struct<low: bigint, high: bigint>>").alias("kept"))
    by_place = F.array_sort(runs, lambda a, b: (a["start"] + a["period"] - b["start"] - b["period"]).cast("int"))
    spans = F.aggregate(by_place, start, keep, lambda state: F.concat(state["kept"], F.array(
        F.struct(state["end"].alias("low"), F.size(words).cast("long").alias("high")))))
    return F.array_join(F.flatten(F.transform(spans, lambda s: F.slice(
        words, (s["low"] + 1).cast("int"), (s["high"] - s["low"]).cast("int")))), " ")


def collapse_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents with their periodic runs, and with ``text`` collapsed to one period of each.

    A run is a stretch of words, between white space, whose smallest period p repeats at
    least ``MIN_REPEATS`` times, that has ``MIN_WORDS`` words or more, and that no further
    word continues.  Returns the documents' columns; ``text`` has its words joined by one
    space, without those that a run holds after its first p words.  ``runs`` (with underscores
    appended if there is such a column) lists (start, length, period), sorted.

    Each row is a document.  Null and blank texts have no runs and come back empty.  Rows
    that share ``key`` and text share their runs, and a null key is a key like others.
    """
    identity = F.struct(F.col(key).alias("id"), F.xxhash64(text).alias("text"))
    pieces = stored(docs.select(identity.alias("key"), F.col(text).alias("text")).mapInArrow(
        _solve_tiles, f"key struct<id: {docs.schema[key].dataType.simpleString()}, text: bigint>, period long, from long, to long"),
        "intervals")
    runs = stitch(pieces).groupBy("key").agg(F.sort_array(F.collect_list(F.struct("start", "length", "period"))).alias("runs"))
    runs = runs.select(F.col("key.id").alias("id"), F.col("key.text").alias("hash"), "runs")
    own, name = free_name(docs, "text_hash"), free_name(docs, "runs")
    rows = docs.withColumn(own, F.xxhash64(text))
    joined = rows.join(runs, rows[key].eqNullSafe(runs["id"]) & (rows[own] == runs["hash"]), "left")
    plain = F.btrim(F.coalesce(docs[text], F.lit("")), F.lit(WHITE_SPACE))
    found = F.coalesce(runs["runs"], F.array().cast("array<struct<start: bigint, length: bigint, period: bigint>>"))
    whole = F.regexp_replace(plain, r"[\x20\x09-\x0D]+", " ")
    collapsed = F.when(runs["runs"].isNull(), whole).otherwise(
        without_repeats(F.split(plain, r"[\x20\x09-\x0D]+"), found))
    return joined.select(*[collapsed.alias(c) if c == text else docs[c] for c in docs.columns], found.alias(name))
