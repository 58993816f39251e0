"""Finding licence notices by their rarest words.

The index holds the highest-IDF words of each notice's mandatory phrase with their
places.  A document's places of a notice's rarest word say where the notice would have
to start; the starts on which its other rare words agree are candidates, whose mandatory
phrase is then read in the document itself.  A word that no document has rules its
notice out.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchday.llm.columns import ascii_lower
from matchday.session import stored

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
INDEXED_WORDS = 3
MIN_SHARE = 0.6
# Words of notices that ordinary prose is full of; they are never indexed.
COMMON = {"a", "above", "and", "as", "at", "by", "can", "copy", "is", "it", "of", "or", "that", "the", "this", "to",
          "under", "version", "with", "you", "2", "3"}


class Notice(NamedTuple):
    label: str
    text: str      # lower case, words separated by single spaces
    key: str       # the part of it that must be there word by word

    def key_at(self) -> int:
        return self.text[:self.text.index(self.key)].count(" ")


PHRASES = [
    Notice("mit", "under the mit license", "under the mit license"),
    Notice("apache-2", "apache license version 2", "apache license version 2"),
    Notice("cc-by-nc", "cc by nc", "cc by nc"),
]

NOTICES = [
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
           "permission is hereby granted free of charge"),
    Notice("apache-2", "licensed under the apache license version 2 0 the license", "apache license version 2"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
           "redistribution and use in source and binary forms"),
    Notice("gpl", "under the terms of the gnu general public license as published by the free software foundation",
           "gnu general public license"),
    Notice("lgpl", "under the terms of the gnu lesser general public license as published by the free software foundation",
           "gnu lesser general public license"),
    Notice("mpl-2", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Notice("cc-by", "licensed under a creative commons attribution 4 0 international license",
           "creative commons attribution 4"),
    Notice("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license",
           "creative commons attribution noncommercial"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee",
           "permission to use copy modify and or distribute"),
    Notice("unlicense", "this is free and unencumbered software released into the public domain",
           "free and unencumbered software"),
]
# What most texts say instead of the whole notice.
NOTICES += [Notice(label, f"under the {terms}{name}", f"under the {terms}{name}") for terms in ("", "terms of the ") for label, name in [
    ("gpl", "gnu general public license"), ("lgpl", "gnu lesser general public license"),
    ("mpl-2", "mozilla public license version 2"), ("bsd", "bsd license"), ("isc", "isc license")]]


def _rare_words(notices: list[Notice]) -> list[str]:
    return sorted({w for n in notices for w in n.key.split()} - COMMON)


def build_index(rare: DataFrame, notices: list[Notice]) -> dict[int, list[tuple[int, str]]]:
    """The postings (place, word) of the rarest words of each notice's key, the rarest first.

    ``rare`` has an array of a document's different rare words in each row.  The index is
    as long as the notices; those with a word that no document has are left out.
    """
    rows = rare.select(F.explode("rare").alias("word")).groupBy("word").count().collect()
    frequency = {r["word"]: r["count"] for r in rows}
    index = {}
    for i, notice in enumerate(notices):
        words = notice.key.split()
        rarest = sorted(set(words) - COMMON, key=lambda w: (frequency.get(w, 0), w))[:INDEXED_WORDS]
        if all(w in frequency for w in rarest):
            index[i] = [(notice.key_at() + words.index(w), w) for w in rarest]
    return index


def _stands(words: Column, start: Column, body: list[str], at: int = 0) -> Column:
    """How many words of ``body`` stand in ``words`` from ``start + at`` on."""
    own = F.transform(F.array(*map(F.lit, body)), lambda w, i: F.get(words, start + i + at).eqNullSafe(w))
    return F.size(F.filter(own, lambda same: same))


def _find(notice: Notice, number: int, postings: list[tuple[int, str]], words: Column, places: Column) -> Column:
    """The places of one notice in ``words``, given those of all indexed words."""
    (at, rarest), *others = postings
    text, key = notice.text.split(), notice.key.split()

    def agree(start: Column) -> Column:
        fits = start >= 0
        for other, word in others:
            fits &= F.get(words, start + other).eqNullSafe(word)
        return fits & (_stands(words, start, key, notice.key_at()) == len(key))

    starts = F.transform(F.filter(places, lambda place: F.get(words, place) == rarest), lambda place: place - at)
    found = F.transform(F.filter(starts, agree), lambda start: F.struct(
        F.lit(number).alias("notice"), F.lit(notice.label).alias("label"), start.alias("start"),
        (_stands(words, start, text) / len(text)).alias("share")))
    return F.filter(found, lambda x: x["share"] >= MIN_SHARE)


def scan_licenses(docs: DataFrame, notices: list[Notice] | None = None, key: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """(key, n_words, found) of each document.

    ``found`` has a struct (notice, label, start, share) for every place of every
    notice: its number in ``notices``, the word at which it starts, from 0, and the
    share of its words that stand where they should, at least ``MIN_SHARE``.  Words
    are runs of letters, digits and characters beyond ASCII; A-Z count as a-z.  Null
    and empty texts have no words.  Repeated rows are each scanned.  The work grows with
    a text's length, also where it repeats the words of a notice.
    """
    notices = PHRASES + NOTICES if notices is None else notices
    words = F.regexp_extract_all(ascii_lower(F.coalesce(F.col(text), F.lit(""))), F.lit(WORD), F.lit(0))
    rows = docs.select(F.col(key).alias("key"), words.alias("words"))
    rows = rows.withColumn("rare", F.array_intersect("words", F.array(*map(F.lit, _rare_words(notices)))))
    rows = stored(rows.select("key", F.size("words").cast("long").alias("n_words"), "rare",
                              F.when(F.size("rare") > 0, F.col("words")).alias("words")), "license-words")
    index = build_index(rows, notices)
    none = F.array().cast("array<struct<notice: int, label: string, start: int, share: double>>")
    indexed = sorted({postings[0][1] for postings in index.values()})
    places = F.array_compact(F.transform("words", lambda w, i: F.when(w.isin(indexed), i)))
    found = F.concat(none, *[_find(notices[i], i, postings, F.col("words"), F.col("places")) for i, postings in index.items()])
    return rows.withColumn("places", places).select(
        F.col("key").alias(key), "n_words", F.when(F.size("places") > 0, found).otherwise(none).alias("found"))
