"""Queries that run each corpus operator on a full table in a data directory. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outskirts.llm.archive import ContentArchive, build_page_index
from outskirts.llm.decontamination import contamination_report
from outskirts.llm.embedding_dedup import find_embedding_duplicates
from outskirts.llm.html_text import extract_main_text
from outskirts.llm.language import fit_profiles, identify_languages
from outskirts.llm.line_dedup import drop_duplicate_lines
from outskirts.llm.minhash import MinHashConfig, near_duplicates
from outskirts.llm.packing import pack_documents
from outskirts.llm.quality import score_quality
from outskirts.llm.tokenizing import load_vocabulary
from outskirts.llm.warc import read_warc, write_warc
from outskirts.session import ensure_min_partitions, work_folder
from outskirts.sources.tables import table

TRAINING_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store pages in a content-addressed archive, export the reconstructed records as WARC, and index the export."""
    work_dir = work_folder(spark, "page-archive")
    archive = ContentArchive(spark, f"{work_dir}/archive")
    archive.add_pages(table(spark, data_dir, "pages"))
    write_warc(archive.records(), f"{work_dir}/warc")
    return build_page_index(read_warc(spark, f"{work_dir}/warc")).drop("record_id")


ARCHIVED_PAGES_SQL = """
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
           if(payload_bytes >= 1000 AND page_id < last_page, 'revisit', 'response') AS record_type,
           if(record_type = 'revisit', last_page, NULL) AS refers_to
    FROM (SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY html) AS last_page FROM pages)
"""


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are ``held_out`` of training to measure accuracy."""
    docs = ensure_min_partitions(table(spark, data_dir, "documents"))
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)
    )
    predictions = identify_languages(docs, fit_profiles(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines, and return each document's text and removed line count."""
    docs = ensure_min_partitions(
        table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return drop_duplicate_lines(docs, count_as="n_removed_lines")


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and where each document contains a benchmark passage."""
    return contamination_report(
        ensure_min_partitions(table(spark, data_dir, "documents")),
        table(spark, data_dir, "benchmark"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using an 85% overlap threshold on three-word shingles."""
    return near_duplicates(
        ensure_min_partitions(table(spark, data_dir, "documents")),
        MinHashConfig(shingle_words=3, percent=85),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's link count and near-duplicate group at a cosine similarity of at least 0.95."""
    return find_embedding_duplicates(
        table(spark, data_dir, "embeddings"), min_cosine=0.95
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum of its token ids."""
    vocabulary = load_vocabulary(spark, TRAINING_VOCABULARY)
    chunks = pack_documents(
        table(spark, data_dir, "documents"), vocabulary, END_OF_DOCUMENT_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality and toxicity probabilities, training on the labelled documents."""
    return score_quality(
        ensure_min_partitions(table(spark, data_dir, "documents")),
        table(spark, data_dir, "labels"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    texts = extract_main_text(ensure_min_partitions(table(spark, data_dir, "pages")))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
