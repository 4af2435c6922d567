"""Build a training mix from raw documents: filter toxicity, deduplicate, decontaminate, then mix the sources.

Each stage takes a session, the full ``docs`` DataFrame and the data directory ``sf_dir``. The first four are filters
that return the retained rows unchanged. All columns outside :data:`DOCUMENT_COLUMNS` are dropped, null text is treated
as empty, ids may be null or duplicated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from zoneload.llm import queries
from zoneload.llm.exact_dedup import group_exact_duplicates
from zoneload.llm.mixing import extract_piece_texts
from zoneload.llm.simhash import drop_near_duplicates
from zoneload.session import resolve_output_folder

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the classifier chain trained on the ``sf_dir`` labels. Keep those with no words."""
    return (
        queries.classify_toxicity(docs, sf_dir)
        .filter(~col("rejected"))
        .select(DOCUMENT_COLUMNS)
    )


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping exactly one row per text: the one with the largest id."""
    return (
        group_exact_duplicates(docs.select(DOCUMENT_COLUMNS))
        .filter("kept")
        .select(DOCUMENT_COLUMNS)
    )


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop SimHash near-duplicates, keeping exactly one row per cluster: the one with the smallest id."""
    return drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), **queries.SIMHASH_SETTINGS
    )


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated by the benchmark in ``sf_dir``. Keep those with no words."""
    return (
        queries.check_contamination(docs, sf_dir)
        .filter(~col("contaminated"))
        .select(DOCUMENT_COLUMNS)
    )


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the training mix as text pieces with their ``doc_id``, to be read in ``slot`` and ``offset`` order.

    Each row counts as a document, null is treated as its own source, and documents with no words produce no pieces.
    """
    return extract_piece_texts(docs, queries.build_standard_mix(docs))


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_copies),
    ("decontamination", without_benchmark_leaks),
    ("mixing", mixed),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the training mix.

    Each stage's output is written as Parquet to a new subdirectory of ``out_dir`` (by default under the session's
    shared directory) and read back as input to the next stage.
    """
    output_root = resolve_output_folder(spark, out_dir)
    docs = queries.read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_root}/{name}")
        docs = spark.read.parquet(f"{output_root}/{name}")
    return docs
