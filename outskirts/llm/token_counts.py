"""Token totals by source, language and tokenizer version, maintained incrementally with signed deltas."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outskirts.errors import ConfigurationError
from outskirts.llm.batches import (
    BATCH_BYTES,
    Batches,
    map_text_batches,
    slice_text_batches,
)
from outskirts.llm.tokenizing import Vocabulary
from outskirts.llm.work import materialize
from outskirts.session import create_small_dataframe
from outskirts.sources.storage import StorageFolder

GROUP = ("source", "lang", "tokenizer_version")
COUNT_SCHEMA = (
    "doc_id long, source string, lang string, n_tokens long, tokenizer_version string"
)

_TOTAL_SCHEMA = (
    "source string, lang string, tokenizer_version string, n_docs long, n_tokens long"
)
_DELTA_SCHEMA = f"doc_id long, {_TOTAL_SCHEMA}"
_SCHEMAS = {"totals": _TOTAL_SCHEMA, "deltas": _DELTA_SCHEMA, "balances": _DELTA_SCHEMA}
_BATCH_ID = re.compile(r"[A-Za-z0-9._-]{1,128}")


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``source``, ``lang``, ``n_tokens`` of the untruncated ``text``, and ``tokenizer_version``.

    A null or empty text has 0 tokens. Each input row produces one output row, and other columns are ignored.
    """

    def count_batch_tokens(batches: Batches) -> Iterator[pa.RecordBatch]:
        encoder = vocabulary.encoder()
        for batch in slice_text_batches(batches, size=BATCH_BYTES):
            n_tokens = pa.array(np.diff(encoder.encode(batch["text"])[1]))
            versions = pa.repeat(vocabulary.version, len(batch))
            yield batch.drop_columns("text").append_column(
                "n_tokens", n_tokens
            ).append_column(GROUP[-1], versions)

    return map_text_batches(
        docs.select(F.col("doc_id").cast("long"), "source", "lang", "text"),
        count_batch_tokens,
        COUNT_SCHEMA,
    )


class _Commit(NamedTuple):
    number: str
    attempt: str
    batch_id: str


class TokenRollup:
    """Incrementally maintained token totals for a corpus. Supports one writer at a time.

    Each batch writes its per-document deltas and the new totals, then a commit marker that makes both visible.
    Commits are atomic and idempotent: a partial write has no effect, and a replayed batch is ignored. Previous counts
    are retracted using the stored deltas, so deleting or updating a document needs neither its old text nor a recount.

    Every ``fold_every`` batches, the deltas are compacted into a snapshot with one row per document and version. A
    batch reads only the latest snapshot and later deltas, so its cost does not grow with the number of earlier batches.
    """

    def __init__(self, spark: SparkSession, path: str, fold_every: int = 32):
        if fold_every < 1:
            raise ConfigurationError("fold_every must be positive")
        self._spark = spark
        self._folder = StorageFolder(spark, path)
        self._fold_every = fold_every

    def commit(
        self,
        batch_id: str,
        counts: DataFrame | None = None,
        deletes: DataFrame | None = None,
    ) -> bool:
        """Apply a batch and return True, or return False if it was already committed.

        ``deletes`` removes documents by ``doc_id`` across all tokenizer versions; unknown ids are ignored. Then
        ``counts``, as returned by ``count_tokens``, upserts the count, source and language of each document and
        version. Among duplicate rows for a document and version, the largest count is used. Rows with a null id or
        version are dropped, a null count is treated as 0, and other columns are ignored.
        An empty batch is recorded and leaves the totals unchanged.
        """
        if not _BATCH_ID.fullmatch(batch_id):
            raise ConfigurationError(
                "a batch id has up to 128 letters, digits, stops, hyphens and underscores"
            )
        commits = self._commits()
        if any(commit.batch_id == batch_id for commit in commits):
            return False
        empty_df = create_small_dataframe(self._spark, [], COUNT_SCHEMA)
        counts, deletes = (empty_df if df is None else df for df in (counts, deletes))
        commit = _Commit(f"{len(commits):012d}", uuid.uuid4().hex, batch_id)
        _compute_deltas(self._history(commits), counts, deletes).write.parquet(
            self._path("deltas", commit)
        )
        totals_and_deltas = self._read("totals", commits[-1:]).unionByName(
            self._read("deltas", [commit]).drop("doc_id")
        )
        _aggregate_net_counts(totals_and_deltas, *GROUP).write.parquet(
            self._path("totals", commit)
        )
        if self._commits() != commits:
            raise RuntimeError(
                f"another writer changed {self._folder.path}; commit {batch_id} again"
            )
        self._folder.add_text("commits/" + "+".join(commit), "")
        return True

    def totals(self) -> DataFrame:
        """Return ``n_docs`` and ``n_tokens`` per non-empty group. A null source or language forms its own group."""
        return self._read("totals", self._commits()[-1:])

    def _history(self, commits: list[_Commit]) -> DataFrame:
        """Return signed rows that sum to each document's current count, compacting them when due.

        A snapshot takes the sequence number of the next batch.
        """
        latest_snapshot = self._commits("folds")[-1:]
        recent_commits = (
            commits[int(latest_snapshot[0].number) :] if latest_snapshot else commits
        )
        history = self._read("balances", latest_snapshot).unionByName(
            self._read("deltas", recent_commits)
        )
        if len(recent_commits) < self._fold_every:
            return history
        snapshot = _Commit(
            f"{len(commits):012d}", uuid.uuid4().hex, commits[-1].batch_id
        )
        # Sort by id so that a batch can skip row groups outside its id range.
        net_counts = _aggregate_net_counts(
            history.repartitionByRange("doc_id"), "doc_id", *GROUP
        ).sortWithinPartitions("doc_id")
        net_counts.write.parquet(self._path("balances", snapshot))
        self._folder.add_text("folds/" + "+".join(snapshot), "")
        return self._read("balances", [snapshot])

    def _commits(self, marker_dir: str = "commits") -> list[_Commit]:
        return [
            _Commit(*name.split("+"))
            for name in self._folder.names(marker_dir)
            if name[0].isdigit()
        ]

    def _path(self, table: str, commit: _Commit) -> str:
        return f"{self._folder.path}/{table}/{commit.attempt}"

    def _read(self, table: str, commits: list[_Commit]) -> DataFrame:
        if not commits:
            return create_small_dataframe(self._spark, [], _SCHEMAS[table])
        return self._spark.read.schema(_SCHEMAS[table]).parquet(
            *(self._path(table, commit) for commit in commits)
        )


def _compute_deltas(
    history: DataFrame, counts: DataFrame, deletes: DataFrame
) -> DataFrame:
    """Compute a batch's net deltas by retracting its documents' previous counts and adding their new ones."""
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    count_struct = F.struct(
        F.coalesce("n_tokens", F.lit(0)).cast("long").alias("n_tokens"),
        "source",
        "lang",
    )
    upserts = counts.dropna(subset=["doc_id", "tokenizer_version"]).select(
        doc_id, "tokenizer_version", count_struct.alias("new")
    )
    changes = (
        upserts.unionByName(deletes.select(doc_id).dropna(), allowMissingColumns=True)
        .groupBy("doc_id", "tokenizer_version")
        .agg(F.max("new").alias("new"))
        .groupBy("doc_id")
        .agg(
            F.bool_or(F.col("new").isNull()).alias("deleted"),
            F.collect_list(
                F.when(F.col("new").isNotNull(), F.struct("tokenizer_version", "new.*"))
            ).alias("new"),
        )
    )
    changes = materialize(changes, "count-changes")
    is_superseded = F.col("deleted") | F.array_contains(
        "new.tokenizer_version", F.col("tokenizer_version")
    )
    # The range filter is pushed down to Parquet statistics, so a batch of new, higher ids reads no history rows.
    min_id, max_id = changes.agg(F.min("doc_id"), F.max("doc_id")).first()
    retractions = (
        history.filter(F.col("doc_id").between(min_id, max_id))
        .join(changes, "doc_id")
        .filter(is_superseded)
    )
    retractions = retractions.select(
        "doc_id",
        *GROUP,
        *((-F.col(name)).alias(name) for name in ("n_docs", "n_tokens")),
    )
    additions = changes.select(
        "doc_id", F.inline("new"), F.lit(1).cast("long").alias("n_docs")
    )
    return _aggregate_net_counts(retractions.unionByName(additions), "doc_id", *GROUP)


def _aggregate_net_counts(df: DataFrame, *group_cols: str) -> DataFrame:
    sums = df.groupBy(*group_cols).agg(
        F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")
    )
    return sums.filter("n_docs != 0 OR n_tokens != 0")
