"""Token counts of byte-pair vocabularies, without producing the tokens.

A text has as many tokens as symbols, less one for every merge.  The symbols of a
stretch of text form a linked list, its adjacent pairs a heap by rank; the pair of
the lowest rank is merged until none is left.  Merges never cross a character that
no longer piece holds, nor the start of a space, so texts fall into short
stretches whose counts are remembered.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.llm.text_arrays import blocks

SPACE = "▁"
# Remembered stretches of a worker, and the longest stretch that is remembered.
REMEMBERED, REMEMBERED_LENGTH = 200_000, 40


class TokenCounter(dict):
    """Token counts by stretch of text, for a sentencepiece BPE model given as bytes."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = self.processor
        self.ranks = {pieces.id_to_piece(i): -pieces.get_score(i) for i in range(len(pieces)) if not (
            pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_byte(i) or pieces.is_unused(i))}
        self.in_bytes = any(pieces.is_byte(i) for i in range(len(pieces)))
        longer = [p for p in self.ranks if len(p) > 1]
        if any(SPACE in p.lstrip(SPACE) for p in longer):
            raise ValueError("pieces that continue after a space are not supported")
        joins = "".join(map(re.escape, sorted({c for p in longer for c in p} - {SPACE})))
        self.stretches = re.compile(f"{SPACE}*[{joins}]+|{SPACE}+|." if joins else ".", re.DOTALL).findall

    def __missing__(self, stretch: str) -> int:
        count = self.symbols(stretch) - self.merges(stretch)
        if len(stretch) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED:
                self.clear()
            self[stretch] = count
        return count

    def symbols(self, stretch: str) -> int:
        """Characters, where one without a piece counts its bytes."""
        return sum(1 if c in self.ranks or not self.in_bytes else len(c.encode()) for c in stretch)

    def merges(self, stretch: str) -> int:
        ranks, size = self.ranks, len(stretch)
        parts: list[str | None] = list(stretch)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        heap = [(ranks[pair], i, pair) for i in range(size - 1) if (pair := stretch[i:i + 2]) in ranks]
        heapq.heapify(heap)
        done = 0
        while heap:
            _, left, pair = heapq.heappop(heap)
            right = after[left]
            if parts[left] is None or right >= size or parts[left] + parts[right] != pair:
                continue   # one of the two has been merged since
            parts[left], parts[right] = pair, None
            after[left] = following = after[right]
            if following < size:
                before[following] = left
                if (joined := pair + parts[following]) in ranks:
                    heapq.heappush(heap, (ranks[joined], left, joined))
            if (previous := before[left]) >= 0 and (joined := parts[previous] + pair) in ranks:
                heapq.heappush(heap, (ranks[joined], previous, joined))
            done += 1
        return done

    def count(self, text: str | None) -> int:
        return sum(map(self.__getitem__, self.stretches(self.processor.normalize(text)))) if text else 0


def read_model(docs: DataFrame, path: str) -> bytes:
    """The model's file, read by Spark so that any storage will do."""
    return bytes(docs.sparkSession.read.format("binaryFile").load(path).select("content").first()[0])


def count_tokens(docs: DataFrame, model_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_tokens) of each document, as sentencepiece encodes its whole text.

    No begin or end tokens are added, and the names of special tokens in a text are
    ordinary text.  Null and empty texts have no tokens.  Repeated rows are each counted.
    """
    model = docs.sparkSession.sparkContext.broadcast(read_model(docs, model_path))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(model.value)
        for batch in blocks(batches, 1):
            counts = [counter.count(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())], ["key", "n_tokens"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(counted, f"key {docs.schema[key].dataType.simpleString()}, n_tokens long").toDF(key, "n_tokens")
