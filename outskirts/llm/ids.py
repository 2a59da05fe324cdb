"""Deduplicate rows by id so that each per-id result maps to exactly one row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outskirts.llm.work import build_id_lookup
from outskirts.session import checkpointed


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop rows with a null id and keep, for each id, the row whose ``content_col`` sorts last.

    Null content sorts first. The selection is independent of row order, so every scan and task retry sees the same
    content. Only ids are shuffled to detect duplicates; rows with a unique id are not shuffled.
    """
    df = df.dropna(subset=id_col)
    id_counts_df = df.groupBy(id_col).agg(F.count("*").alias("copies"))
    duplicate_ids_df = build_id_lookup(
        id_counts_df.filter("copies > 1").select(id_col), "repeated-ids"
    )
    if duplicate_ids_df.isEmpty():
        return df
    last_row = F.max_by(F.struct(df["*"]), F.struct(content_col)).alias("row")
    deduped_df = checkpointed(
        df.join(duplicate_ids_df, id_col, "semi")
        .groupBy(id_col)
        .agg(last_row)
        .select("row.*")
    )
    return deduped_df.unionByName(df.join(duplicate_ids_df, id_col, "anti"))
