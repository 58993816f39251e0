"""Quality rules: a table of thresholds that becomes one projection of SQL expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchday.llm.columns import SPACED_WORD, WHITE_SPACE

SYMBOLS = "[#*$%&|<>]"
WINDOW = 8

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = ("a an and are as at be by for from in is it of on or that the this to was with "
              "als auf das dem den der des die ein eine im ist mit nicht sich und von zu "
              "au aux ce dans des du en est et la le les ne pas pour qui que sur un une "
              "con de del el es las los no para por se su una y").split()

# A document is kept if every measure lies within its bounds; None is no bound.
RULES = {
    "mean_word_length": (2.0, 12.0),
    "symbols_per_word": (None, 0.1),
    "stop_word_share": (0.05, None),
    "duplicate_line_share": (None, 0.3),
    "capital_share": (None, 0.5),
    "repeated_word_share": (None, 0.3),
}


def _next(items: Column, by: int = 1) -> Column:
    """The array without its first ``by`` elements."""
    return F.slice(items, by + 1, F.greatest(F.size(items) - by, F.lit(0)))


def _paired(hashes: Column, by: int) -> Column:
    """A hash of each element with the one ``by`` places on, as far as there is one."""
    both = F.zip_with(hashes, _next(hashes, by), lambda a, b: F.when(b.isNotNull(), F.xxhash64(a, b)))
    return F.slice(both, 1, F.greatest(F.size(hashes) - by, F.lit(0)))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``words`` and the counts that the rules are made of, in columns of the struct ``counts``.

    Steps that a later one reads more than once are columns, so Spark computes them once.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select("*", F.regexp_extract_all(body, F.lit(SPACED_WORD), F.lit(0)).alias("words"),
                       F.filter(F.split(body, "\n"), lambda x: F.btrim(x, F.lit(WHITE_SPACE)) != "").alias("lines"))
    hashes = F.transform("words", lambda w: F.xxhash64(w))
    for by in (1, 2, 4):
        rows = rows.withColumn("hashes", hashes)
        hashes = _paired(F.col("hashes"), by)
    rows = rows.withColumn("hashes", hashes)
    # Windows found twice or more, by sorting them with their places.
    places = F.sort_array(F.transform("hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeats = F.size("hashes") > F.size(F.array_distinct("hashes"))
    rows = rows.withColumn("places", F.when(repeats, places))
    twins = F.zip_with("places", _next(F.col("places")), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])))
    rows = rows.withColumn("repeated", F.sort_array(F.array_distinct(F.flatten(F.array_compact(twins)))))
    covered = F.zip_with("repeated", _next(F.col("repeated")), lambda a, b: F.least(F.lit(WINDOW), F.coalesce(b - a, F.lit(WINDOW))))
    plain = F.array_join("words", "")
    return rows.withColumn("counts", F.struct(
        F.size("words").cast("long").alias("n_words"),
        F.length(plain).cast("long").alias("word_chars"),
        F.regexp_count(body, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(F.aggregate(covered, F.lit(0), lambda total, x: total + x), F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size(F.filter("words", lambda w: F.lower(w).isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
        F.regexp_count(plain, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals")))


def ratios() -> dict[str, Column]:
    """The measures that rules can name, from the struct ``counts``; null without words."""
    def per(part: str, whole: str) -> Column:
        return F.col(f"counts.{part}") / F.nullif(F.col(f"counts.{whole}"), F.lit(0))
    return {
        "mean_word_length": per("word_chars", "n_words"),
        "symbols_per_word": per("n_symbols", "n_words"),
        "stop_word_share": per("n_stop_words", "n_words"),
        "duplicate_line_share": per("n_dup_lines", "n_lines"),
        "capital_share": per("n_capitals", "word_chars"),
        "repeated_word_share": per("n_repeat_words", "n_words"),
    }


def verdict(rules: dict[str, tuple[float | None, float | None]] = RULES) -> Column:
    """Whether a document passes every rule of the table; one without words does not."""
    passed = F.col("counts.n_words") > 0
    for name, (low, high) in rules.items():
        value = ratios()[name]
        passed &= F.lit(True) if low is None else value >= low
        passed &= F.lit(True) if high is None else value <= high
    return passed


def apply_rules(docs: DataFrame, key: str = "doc_id", text: str = "text",
                rules: dict[str, tuple[float | None, float | None]] = RULES) -> DataFrame:
    """(key, counts, passed) of each document, judged on its whole text.

    Words stand between white space.  Null is an empty text.  Repeated rows are each judged.
    """
    rows = measure(docs.select(F.col(key).alias("key"), F.col(text).alias("text")))
    return rows.select(F.col("key").alias(key), "counts", verdict(rules).alias("passed"))
