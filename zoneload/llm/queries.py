"""Queries that run the operators on the tables in a data directory, using production settings.

Where an operator rewrites text, a digest represents the result so that runs can be compared without storing it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    col,
    concat_ws,
    crc32,
    format_string,
    sha2,
    size,
    sort_array,
)

from zoneload.llm.chat import format_conversations
from zoneload.llm.decontamination import find_contamination
from zoneload.llm.exact_dedup import group_exact_duplicates
from zoneload.llm.language import identify_languages, train_language_model
from zoneload.llm.licenses import scan_licenses
from zoneload.llm.line_dedup import drop_repeated_lines
from zoneload.llm.mixing import MixSchedule, assign_cyclic_weights, mix_sources
from zoneload.llm.simhash import group_near_duplicates
from zoneload.llm.substring_dedup import drop_repeated_passages
from zoneload.llm.text import normalize_whitespace, text_or_empty
from zoneload.llm.toxicity import score_toxicity, train_classifier_chain
from zoneload.sources.tables import table_path

SIMHASH_SETTINGS = {"shingle_words": 3, "max_distance": 3}


def read_corpus_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``conversations`` table."""
    return spark.read.parquet(table_path(data_dir, table))


def classify_toxicity(docs: DataFrame, data_dir: str) -> DataFrame:
    """Score ``docs`` with a classifier chain (low quality, then toxic) trained on the labeled data in ``data_dir``."""
    training_docs, labels = (
        read_corpus_table(docs.sparkSession, data_dir, table)
        for table in ("documents", "labels")
    )
    chain = train_classifier_chain(
        training_docs,
        labels.withColumn("low_quality", col("quality") == 0),
        ["low_quality", "toxic"],
    )
    return score_toxicity(docs, chain, {"toxic": 0.5})


def check_contamination(docs: DataFrame, data_dir: str) -> DataFrame:
    """Check ``docs`` against the benchmark in ``data_dir``, using 13-gram matches and a 5% word overlap threshold."""
    benchmark = read_corpus_table(docs.sparkSession, data_dir, "benchmark")
    return find_contamination(docs, benchmark, window_words=13, share=0.05)


def build_standard_mix(docs: DataFrame) -> MixSchedule:
    """Build a mix 1.5 times the corpus size, with round-robin weights 5, 2 and 1 and at most two epochs per source."""
    return mix_sources(
        docs, assign_cyclic_weights(docs, (5, 2, 1)), total_share=1.5, max_repeats=2
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, and flag toxic documents using a threshold of 0.5."""
    scored = classify_toxicity(read_corpus_table(spark, data_dir), data_dir)
    return scored.select(
        "doc_id", col("rejected").alias("toxic"), "p_toxic", "p_low_quality"
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as ChatML, with turn spans and a loss mask that selects the assistant's text."""
    return format_conversations(read_corpus_table(spark, data_dir, "conversations"))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document and the positions of exact license phrase matches."""
    return scan_licenses(read_corpus_table(spark, data_dir), threshold=0.8).select(
        "doc_id",
        "n_words",
        size("mentions").cast("long").alias("n_base"),
        array_min("mentions.start").alias("first_word"),
        array_max("mentions.start").alias("last_word"),
        concat_ws(",", sort_array(array_distinct("mentions.label"))).alias(
            "base_labels"
        ),
        concat_ws(",", "labels").alias("labels"),
        "score",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a quarter held out of training so that accuracy can be measured."""
    docs = read_corpus_table(spark, data_dir)
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = train_language_model(docs.filter(~is_held_out))
    return identify_languages(
        docs.select("doc_id", is_held_out.alias("held_out"), "text"), model
    ).drop("text")


def equal_text_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and the ID of the document to keep."""
    groups = group_exact_duplicates(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )
    return groups.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        _digest(text_or_empty()).alias("text_sha256"),
    )


def words_in_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, along with its source's target."""
    return build_standard_mix(read_corpus_table(spark, data_dir)).documents.drop(
        "source"
    )


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that duplicate an earlier line in the corpus, either exactly or within one character edit."""
    return drop_repeated_lines(read_corpus_table(spark, data_dir), max_edits=1)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the ID of the first document in its near-duplicate group."""
    groups = group_near_duplicates(
        read_corpus_table(spark, data_dir), **SIMHASH_SETTINGS
    )
    return groups.select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and summarize the matching benchmark items."""
    return check_contamination(read_corpus_table(spark, data_dir), data_dir).select(
        "doc_id",
        "n_words",
        col("n_removed").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        _digest(concat_ws(",", "item_ids")).alias("items_sha256"),
        "contaminated",
    )


def repeated_passage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that fall in previously seen 20-word passages, and hash the remaining text."""
    deduplicated = drop_repeated_passages(
        read_corpus_table(spark, data_dir), window_words=20
    )
    normalized_text = normalize_whitespace(col("clean_text"))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", _digest(normalized_text).alias("kept_sha256")
    )


def _digest(text: Column) -> Column:
    return sha2(text, 256)
