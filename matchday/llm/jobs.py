"""The corpus jobs: each reads a folder of tables and reports on every document."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.llm import (decontamination, exact_dedup, filter_audit, license_scan, line_dedup, mixing, near_dedup,
                          passage_dedup, periodic_runs, quality_classifier, quality_rules, token_count, toxicity)
from matchday.llm.columns import row_hash
from matchday.session import stored


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix takes, with its source's size and target."""
    docs = _documents(spark, folder)
    drawn = stored(docs.select("doc_id", "source", mixing.slot(docs), mixing.word_count(F.col("text")).alias("size")),
                   "drawn")
    plan = mixing.plan_mix(drawn, mixing.cycled_weights(drawn)).withColumnRenamed("source", "named")
    return drawn.join(plan, F.col("source").eqNullSafe(F.col("named"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * mixing.times_taken()).alias("taken"))


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses to line dedup, and a digest of what stays."""
    kept = line_dedup.drop_shared_lines(_documents(spark, folder))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which benchmark items leaked into each document, and how many of its words they cover."""
    found = decontamination.find_contamination(
        _documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
    items = F.sort_array(F.array_distinct(F.array_compact(F.transform("matches", lambda m: m["item_id"]))))
    return found.select("doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates of each document, named by the smallest doc_id in it.

    Repeated rows are each reported.
    """
    docs = _documents(spark, folder)
    rows = docs.select("doc_id", row_hash(docs).alias("row"))
    # Equal rows share a hash and a class, so one of them tells it for all.
    classes = near_dedup.near_duplicate_classes(docs).select("row", "class").distinct()
    found = stored(rows.join(classes, "row").select("doc_id", "class"), "found")
    names = found.groupBy("class").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    alone = F.col("class").isNull()
    return found.join(names.where("class is not null"), "class", "left").select(
        "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.when(alone, F.lit(1)).otherwise(F.col("class_size")).cast("long").alias("class_size"))


def quality_model(spark: SparkSession, folder: str) -> quality_classifier.Model:
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return quality_classifier.fit_on_labels(
        _documents(spark, folder), labels.where(~quality_classifier.held_out(F.col("doc_id"))))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How good each document looks to the quality classifier."""
    scores = quality_classifier.score_documents(_documents(spark, folder), quality_model(spark, folder))
    return scores.select("doc_id", quality_classifier.held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= quality_classifier.THRESHOLD).cast("int").alias("predicted"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts behind the verdict."""
    judged = quality_rules.apply_rules(_documents(spark, folder)).select("doc_id", "counts.*", "passed")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & F.col("passed")).alias("kept"))


def token_counts(spark: SparkSession, folder: str, model_path: str | None = None, limit: int = 4096) -> DataFrame:
    """How many tokens each document has, and whether that is over ``limit``.

    ``model_path`` defaults to piece_bpe_32k.model in the folder $TOKENIZER_DIR.
    """
    model_path = model_path or "file://" + os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = _documents(spark, folder)
    sized = docs.select(F.struct("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
                        .alias("id"), "text")
    return token_count.count_tokens(sized, model_path, "id").select(
        "id.doc_id", "id.n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licences each document names, and where it does so in the usual short phrases."""
    scanned = license_scan.scan_licenses(_documents(spark, folder))
    phrases = F.filter("found", lambda x: x["notice"] < len(license_scan.PHRASES))

    def labels(found: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(F.transform(found, lambda x: x["label"]))), ",")

    starts = F.transform(phrases, lambda x: x["start"])
    return scanned.select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"), F.array_max(starts).cast("long").alias("last_word"),
        labels(phrases).alias("base_labels"), labels(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda x: x["share"])), F.lit(0.0)).alias("score"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document looks to the weakly supervised classifier."""
    docs, held_out = _documents(spark, folder), quality_classifier.held_out(F.col("doc_id"))
    model = toxicity.fit_on_labels(docs, spark.read.parquet(f"{folder}/labels.parquet").where(~held_out))
    return toxicity.score_documents(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many bytes of each document an earlier one has already, and a digest of the rest."""
    docs = _documents(spark, folder)
    cut = passage_dedup.cut_repeated_passages(docs)
    return cut.select("doc_id", (F.octet_length("kept") + F.col("n_removed")).cast("long").alias("n_bytes"), "n_removed",
                      "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_runs(docs: DataFrame) -> DataFrame:
    """The periodic runs of each of ``docs``: how many, the longest, and digests of all and of the text without them."""
    found = periodic_runs.collapse_runs(docs.select("doc_id", "text"))
    longest = F.element_at(F.array_sort("runs", lambda a, b: F.when(a["length"] != b["length"], b["length"] - a["length"])
                                        .when(a["start"] != b["start"], a["start"] - b["start"])
                                        .otherwise(a["period"] - b["period"]).cast("int")), 1)
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    rows = found.select("doc_id", "text", "runs", F.when(F.size("runs") > 0, longest).alias("longest"))
    return rows.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of those with the same text stays, white space aside."""
    return exact_dedup.find_copies(_documents(spark, folder)).select(
        F.col("key").alias("doc_id"), F.col("keep").alias("keep_id"), F.col("size").alias("group_size"), "kept",
        F.col("digest").alias("text_sha256"))


def filter_effects(spark: SparkSession, folder: str) -> DataFrame:
    """What five simple filters remove from each source, in every order."""
    marks = filter_audit.failed_filters(_documents(spark, folder))
    return filter_audit.audit_filters(filter_audit.count_cells(marks, spark.read.parquet(f"{folder}/labels.parquet")))
