"""Finding and removing documents that contain passages of a benchmark.

Each block of documents is a shard with its own suffix array: the places from
which a test passage could run, sorted by the words that follow.  Every test
suffix is looked up in it by binary search, which gives all its places at once.
A place can start a match only if enough words in a row occur in the benchmark
at all, so other suffixes are left out of the array from the start.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.llm.text_arrays import Words, blocks, find_words, run_hashes, string_bytes
from matchday.session import stored

WINDOW = 10
# Benchmark text that a worker holds at a time; a larger benchmark is searched in parts.
PART_BYTES = 16 << 20

MATCH_FIELDS = "array<struct<item_id: string, item_word: int, doc_word: int, n_words: int>>"


class TestPassages(NamedTuple):
    """Distinct windows of a benchmark part, and the items they come from."""

    item_ids: list[str | None]
    words: Words
    vocabulary: np.ndarray   # sorted word hashes; a word's number is its place here, from 1
    windows: np.ndarray      # word numbers, one row a window, 0 after a short item's end
    lengths: np.ndarray
    owner_from: np.ndarray   # window i belongs to owners[owner_from[i]:owner_from[i + 1]]
    owners: np.ndarray       # items, each once a window


def index_benchmark(item_ids: list[str | None], texts: list[str | None], window: int = WINDOW) -> TestPassages:
    words = find_words(*string_bytes(pa.array(texts, pa.large_string())))
    vocabulary = np.unique(words.hashes)
    numbers = np.concatenate([np.searchsorted(vocabulary, words.hashes) + 1, np.zeros(window, np.int64)])
    item, place = words.text_of(), np.arange(len(words.hashes))
    size, left = np.diff(words.first)[item], words.first[item + 1] - place
    starts = place[(left >= window) | ((size < window) & (left == size))]
    grid = numbers[starts[:, None] + np.arange(window)]
    lengths = np.minimum(left[starts], window)
    grid[np.arange(window) >= lengths[:, None]] = 0
    distinct, which = np.unique(grid, axis=0, return_inverse=True)
    owned = np.unique(np.stack([which.ravel(), item[starts]], 1), axis=0)
    return TestPassages(item_ids, words, vocabulary, distinct, (distinct > 0).sum(1),
                        np.searchsorted(owned[:, 0], np.arange(len(distinct) + 1)), owned[:, 1])


def suffix_array(numbers: np.ndarray, starts: np.ndarray, depth: int, largest: int) -> np.ndarray:
    """``starts`` sorted by the ``depth`` word numbers that follow, several of them to a sort key."""
    bits = max(1, int(largest).bit_length())
    per_key = min(depth, 62 // bits)
    keys = []
    for first in range(0, depth, per_key):
        key = np.zeros(len(starts), np.int64)
        for i in range(first, min(first + per_key, depth)):
            key = (key << bits) | numbers[starts + i]
        keys.append(key)
    return starts[np.lexsort(keys[::-1])]


def search(numbers: np.ndarray, suffixes: np.ndarray, tests: TestPassages) -> tuple[np.ndarray, np.ndarray]:
    """For each window, the range of ``suffixes`` that begin with it."""
    columns = np.arange(tests.windows.shape[1])
    beyond = columns >= tests.lengths[:, None]

    def bound(after_equal: bool) -> np.ndarray:
        low = np.zeros(len(tests.windows), np.int64)
        high = np.full(len(tests.windows), len(suffixes))
        while (open_ := low < high).any():
            middle = (low + high) // 2
            found = numbers[suffixes[np.minimum(middle, len(suffixes) - 1)][:, None] + columns]
            differs = np.where(beyond, 0, found - tests.windows)
            sign = differs[np.arange(len(differs)), (differs != 0).argmax(1)]
            right = open_ & ((sign < 0) | (after_equal & (sign == 0)))
            low = np.where(right, middle + 1, low)
            high = np.where(open_ & ~right, middle, high)
        return low

    return bound(False), bound(True)


def ranges(starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(owner, value) of starts[i], starts[i] + 1, ... for counts[i] values each."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts) + starts[owner]


def find_windows(words: Words, tests: TestPassages) -> tuple[np.ndarray, np.ndarray]:
    """(window, word of the block) of every place where a window of the benchmark stands."""
    total, window = len(words.hashes), tests.windows.shape[1]
    none = np.zeros(0, np.int64), np.zeros(0, np.int64)
    if not total or not len(tests.windows):
        return none
    place = np.minimum(np.searchsorted(tests.vocabulary, words.hashes), len(tests.vocabulary) - 1)
    known = tests.vocabulary[place] == words.hashes
    numbers = np.concatenate([np.where(known, place + 1, 0), np.zeros(window, np.int64)])
    text = words.text_of()
    # Known words in a row from here on, within the text.
    stop = np.where(known, total, np.arange(total))
    stop = np.minimum(np.minimum.accumulate(stop[::-1])[::-1], words.first[text + 1])
    starts = np.flatnonzero(stop - np.arange(total) >= tests.lengths.min())
    suffixes = suffix_array(numbers, starts, window, len(tests.vocabulary))
    if not len(suffixes):
        return none
    low, high = search(numbers, suffixes, tests)
    which, at = ranges(low, high - low)
    at = suffixes[at]
    inside = at + tests.lengths[which] <= words.first[text[at] + 1]
    return which[inside], at[inside]


def hit_words(words: Words, tests: TestPassages, which: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether each word of the block lies in one of the windows found."""
    delta = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(delta, at, 1)
    np.add.at(delta, at + tests.lengths[which], -1)
    return np.cumsum(delta)[:-1] > 0


def longest_matches(own: np.ndarray, places: np.ndarray, items: np.ndarray, tests: TestPassages) -> np.ndarray:
    """(item, word of the item, word of the text, number of words) of each item's longest match in a text.

    ``own`` has the text's word hashes, ``places`` the words, in order, at which windows
    stand.  The length is found by halving: a run of some length is in the text if its
    hash is among those of the runs from ``places``.  So texts and items that repeat
    themselves cost no more than others.  Of several longest matches the earliest counts.
    """
    begin, sizes = tests.words.first[items], np.diff(tests.words.first)[items]
    owner, at = ranges(begin, sizes)
    test, left = tests.words.hashes[at], (begin + sizes)[owner] - at
    best = np.zeros((len(items), 4), np.int64)
    best[:, 0] = items

    def look_up(length: int, tried: np.ndarray) -> None:
        runs = run_hashes(own, length)
        runs = runs[places[places < len(runs)]]
        starts = np.flatnonzero(tried[owner] & (left >= length))
        if not len(runs) or not len(starts):
            return
        wanted, order = run_hashes(test, length)[starts], np.argsort(runs, kind="stable")
        nearest = order[np.minimum(np.searchsorted(runs, wanted, sorter=order), len(runs) - 1)]
        same = runs[nearest] == wanted
        starts, found = starts[same], places[nearest[same]]
        earliest = np.lexsort((found, owner[starts]))
        item, first = np.unique(owner[starts][earliest], return_index=True)
        start = starts[earliest[first]]
        best[item, 1:] = np.stack([at[start] - begin[item], found[earliest[first]], np.full(len(item), length)], 1)

    shortest = np.minimum(sizes, tests.windows.shape[1])
    for length in np.unique(shortest):
        look_up(length, shortest == length)
    step = 1 << int(sizes.max()).bit_length()
    while step := step >> 1:
        longer = best[:, 3] + step
        for length in np.unique(longer[longer <= np.minimum(sizes, len(own))]):
            look_up(length, longer == length)
    return best


def match_texts(words: Words, tests: TestPassages, which: np.ndarray, at: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each text of the block with windows, and its longest match with every item that has one of them."""
    text = words.text_of()[at]
    order = np.lexsort((at, text))
    which, at = which[order], at[order]
    texts, bounds = np.unique(text[order], return_index=True)
    bounds = np.append(bounds, len(at))
    for row, begin, end in zip(texts.tolist(), bounds[:-1], bounds[1:], strict=True):
        windows = np.unique(which[begin:end])
        _, owner = ranges(tests.owner_from[windows], np.diff(tests.owner_from)[windows])
        first = words.first[row]
        yield row, longest_matches(words.hashes[first:words.first[row + 1]], np.unique(at[begin:end]) - first,
                                   np.unique(tests.owners[owner]), tests)


def benchmark_parts(benchmark: DataFrame, text: str, window: int = WINDOW,
                    part_bytes: int = PART_BYTES) -> Iterator[tuple[Broadcast, bool]]:
    """The indexed benchmark in broadcasts of bounded size, each with whether more follow."""
    rows = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col(text).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = size // part_bytes + 1
    for part in range(count):
        own = rows.where(F.pmod(F.xxhash64("item", "text"), F.lit(count)) == part).collect()
        index = index_benchmark([r.item for r in own], [r.text for r in own], window)
        yield benchmark.sparkSession.sparkContext.broadcast(index), part < count - 1


def find_contamination(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                       window: int = WINDOW, part_bytes: int = PART_BYTES) -> DataFrame:
    """Per document: its ``key``, ``n_words``, ``n_hit`` and ``matches``.

    Words are runs of letters, digits and characters beyond ASCII; case is ignored
    for A-Z.  ``n_hit`` counts the words that lie in a run of ``window`` words of a
    benchmark item, or in a whole item that is shorter.  ``matches`` has the longest
    verbatim match with each such item and where it starts in both texts, counted in
    words from 0.  Texts that are null or have no words match nothing, in both tables.
    An item without an id is reported with a null id.  Repeated rows are each reported.

    A benchmark above ``part_bytes`` is searched part by part, one pass for each;
    the hits found so far travel with the documents.
    """
    found = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.lit(0).cast("long").alias("n_words"),
                        F.lit(0).cast("long").alias("n_hit"), F.lit(None).cast("binary").alias("hit"),
                        F.array().cast(MATCH_FIELDS).alias("matches"))
    for part, more in benchmark_parts(benchmark, text, window, part_bytes):
        found = found.mapInArrow(_reporter(part, more), found.schema)
        found = stored(found, "matches") if more else found
    return found.select(F.col("key").alias(key), "n_words", "n_hit", "matches")


def _reporter(part: Broadcast, more: bool):
    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, 1):
            words = find_words(*string_bytes(batch.column(1)))
            windows = find_windows(words, part.value)
            hit = hit_words(words, part.value, *windows)
            lists = batch.column(5).to_pylist()
            for row, matches in match_texts(words, part.value, *windows):
                lists[row] += [{"item_id": part.value.item_ids[item], "item_word": item_word, "doc_word": doc_word,
                                "n_words": length} for item, item_word, doc_word, length in matches.tolist()]
            before = [b"" if b is None else b for b in batch.column(4).to_pylist()]
            if any(before):
                hit |= np.concatenate([np.unpackbits(np.frombuffer(b, np.uint8), count=n)
                                       for b, n in zip(before, np.diff(words.first), strict=True)]).astype(bool)
            packed = [np.packbits(hit[a:b]).tobytes() if more else None
                      for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
            hits = np.concatenate([[0], np.cumsum(hit)])[words.first]
            texts = batch.column(1) if more else pa.nulls(batch.num_rows, batch.schema.field(1).type)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), texts, pa.array(np.diff(words.first)), pa.array(np.diff(hits)),
                 pa.array(packed, batch.schema.field(4).type), pa.array(lists, batch.schema.field(5).type)],
                batch.schema.names)
    return report


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", window: int = WINDOW,
                      part_bytes: int = PART_BYTES) -> DataFrame:
    """The documents that share no passage with the benchmark, with all their columns.

    Matches are those of ``find_contamination``; documents without words stay.
    """
    for part, more in benchmark_parts(benchmark, "text", window, part_bytes):
        docs = docs.mapInArrow(_cleaner(part, docs.columns.index(text)), docs.schema)
        docs = stored(docs, "clean") if more else docs
    return docs


def _cleaner(part: Broadcast, text: int):
    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, text):
            words = find_words(*string_bytes(batch.column(text)))
            hit = hit_words(words, part.value, *find_windows(words, part.value))
            hits = np.concatenate([[0], np.cumsum(hit)])[words.first]
            yield batch.filter(pa.array(np.diff(hits) == 0))
    return clean
