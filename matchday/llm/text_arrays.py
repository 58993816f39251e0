"""Words of Arrow string columns as numpy arrays, without a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at once: the arrays made of them take about 60 times as much.
BLOCK_BYTES = 1 << 20


def _byte_table(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


# Digits, letters and all bytes of characters beyond ASCII.
LETTERS = _byte_table((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
_LOWER = np.arange(256)
_LOWER[0x41:0x5B] += 32
# A fixed random number for each byte, equal for A-Z and a-z.
_BYTES = np.random.default_rng(7).integers(0, 2 ** 64, 256, np.uint64)
_CODES = _BYTES[_LOWER]
_BASE, _INVERSE = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 2 ** 64)


class Words(NamedTuple):
    """Hashes of all words of some texts; text i has words first[i] to first[i + 1]."""

    hashes: np.ndarray
    first: np.ndarray

    def text_of(self) -> np.ndarray:
        """The text that each word stands in."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def string_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes in a row, and where each text starts; null is empty."""
    column = pc.fill_null(column, "")
    kind = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    starts = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[starts[0]:starts[-1]], starts - starts[0]


def blocks(batches: Iterator[pa.RecordBatch], text: int, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows in slices of about ``limit`` bytes of column ``text``; a longer text stands alone."""
    for batch in batches:
        starts = string_bytes(batch.column(text))[1]
        row = 0
        while row < batch.num_rows:
            end = max(row + 1, int(np.searchsorted(starts, starts[row] + limit, "right")) - 1)
            yield batch.slice(row, end - row)
            row = end


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, length: int) -> np.ndarray:
    if base not in _powers or len(_powers[base]) < length:
        steps = np.full(max(length, 2 * BLOCK_BYTES), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:length]


def find_words(data: np.ndarray, starts: np.ndarray, beginning: int | None = None) -> Words:
    """Words of letters and digits, A-Z as a-z, of texts given as by ``string_bytes``.

    With ``beginning``, only that many bytes of each word count.
    """
    if not len(data):
        return Words(np.zeros(0, np.uint64), np.zeros(len(starts), np.int64))
    inside = LETTERS[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    cuts = starts[(starts > 0) & (starts < len(data))]
    opens[cuts] = inside[cuts]
    closes[cuts - 1] = inside[cuts - 1]
    begin, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    if beginning:
        end = np.minimum(end, begin + beginning)
    # Prefix sums of a polynomial in the byte's place; dividing by the word's
    # place makes equal words equal.
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * _power_table(_BASE, len(data)), out=sums[1:])
    hashes = mixed((sums[end] - sums[begin]) * _power_table(_INVERSE, len(data))[begin])
    return Words(hashes, np.searchsorted(begin, starts))


def run_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` values from each place on, as far as there are as many."""
    if len(values) < length:
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power_table(_BASE, len(values)), out=sums[1:])
    return mixed((sums[length:] - sums[:-length]) * _power_table(_INVERSE, len(values))[:len(values) - length + 1])


def byte_runs(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes from each place on, as far as there are as many."""
    return run_hashes(_BYTES[data], length)


def shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash, text) of every run of ``size`` words; a shorter text, if not empty, is one run."""
    hashes, text_of = words.hashes, words.text_of()
    counts = np.diff(words.first)
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    left = words.first[text_of + 1] - np.arange(len(hashes))
    total = np.zeros(len(hashes), np.uint64)
    for i in range(size):
        total = total * np.uint64(_BASE) + np.where(left > i, padded[i:i + len(hashes)], np.uint64(0))
    whole = (left >= size) | ((counts[text_of] < size) & (left == counts[text_of]))
    return mixed(total[whole]), text_of[whole]
