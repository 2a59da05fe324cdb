"""Build packed training sequences from raw documents: quality filtering, deduplication, decontamination and packing.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``, ``labels`` and
``benchmark`` tables. All stages except the last preserve their input columns, regardless of name. Every stage
processes full texts of any length, accepts nulls in every column, breaks ties by lowest id, and returns an empty
DataFrame for empty input.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outskirts.llm.decontamination import drop_contaminated
from outskirts.llm.line_dedup import drop_duplicate_lines
from outskirts.llm.minhash import drop_near_duplicates
from outskirts.llm.packing import pack_documents
from outskirts.llm.quality import drop_rejected
from outskirts.llm.queries import END_OF_DOCUMENT_ID, TRAINING_VOCABULARY
from outskirts.llm.tokenizing import load_vocabulary
from outskirts.llm.work import materialize_step
from outskirts.sources.tables import table


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality or toxic documents and those with no id or no words. Duplicate rows get the same result."""
    return drop_rejected(docs, table(spark, sf_dir, "labels"))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near-duplicate lines, keeping the first occurrence, and deduplicate rows.

    ``n_chars`` is recomputed from the new text. Documents with no id or no remaining text are dropped.
    """
    deduplicated_df = drop_duplicate_lines(docs)
    return deduplicated_df.withColumn("n_chars", F.length("text").cast("long")).filter(
        F.col("text") != ""
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping one row with the lowest id.

    Null and empty texts never match and are kept. Documents without an id are dropped.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_overlaps(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage or have no id.

    Null and empty texts are kept, and duplicate rows get the same result.
    """
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize, chunk and pack rows into 4096-token sequences. Null or empty text yields one end-of-document token."""
    return pack_documents(
        docs, load_vocabulary(spark, TRAINING_VOCABULARY), END_OF_DOCUMENT_ID
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", remove_repeated_lines),
    ("minhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_overlaps),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output in the shared directory for the next stage to read.

    Stage outputs are retained for auditing. Intermediate tables within a stage are deleted.
    """
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_step(partial(stage, spark, docs, sf_dir), name)
    return docs
