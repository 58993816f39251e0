"""Column helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WHITE_SPACE = " \t\n\x0b\f\r"
SPACED_WORD = r"[^\x20\x09-\x0D]+"


def free_name(frame: DataFrame, name: str) -> str:
    """``name``, with underscores appended while ``frame`` has such a column."""
    taken = {c.lower() for c in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name


def row_hash(frame: DataFrame, seed: int = 0) -> Column:
    """A 64-bit hash of the row's simple columns; equal rows have equal hashes."""
    simple = [frame[f.name] for f in frame.schema.fields if isinstance(f.dataType, T.AtomicType)
              and frame.columns.count(f.name) == 1 and not isinstance(f.dataType, T.VariantType)]
    return F.xxhash64(F.lit(seed), *simple)


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is."""
    return F.translate(text, ASCII_UPPER, ASCII_UPPER.lower())
