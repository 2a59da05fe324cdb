"""Derive sliding-window traffic counts and rates from a raw connection log."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNANSWERED_FLAG = "no_reply"
REFUSED_FLAG = "refused"
# A service with more connections than this in one time span is a hot key and is split across tasks. The limit for
# hosts is a third of this, because their rows are wider and are sorted twice.
MAX_SPAN_ROWS = 500_000
ROWS_PER_TASK = 100_000

_MICROS_PER_SECOND = 1_000_000
_SLICE_SECONDS = 60
_WINDOWS_PER_SPAN = 8
# Aggregation scopes for the window counts, mapped to their grouping columns.
_SCOPES = {
    "service": ("service",),
    "host": ("host_id",),
    "both": ("host_id", "service"),
}


class _SkewStats(NamedTuple):
    """Statistics from a first pass over the log. ``crowded`` maps each key column to the hashes of its hot keys."""

    partitions: int
    crowded: Mapping[str, list[int]]


def compute_traffic_features(log_df: DataFrame, windows_s: Sequence[int]) -> DataFrame:
    """Compute same-host and same-service connection counts and rates for each ``conn_id`` and ``window_s``.

    A connection's window covers ``[started_at - window_s, started_at]``, including both bounds and the connection
    itself. Rows with a null host, start time, service or flag are dropped. Rows with a duplicate ``conn_id`` are
    all counted, and that id gets the maximum of each count.

    Time is bucketed into spans several windows long, and connections near the end of a span are replicated into the
    next. Each span of a host or service is then processed independently, for all window sizes at once, using
    differences of running counts, so the cost does not depend on the number of connections per window. Hot hosts
    and services are bucketed into one-minute slices instead, to spread them across tasks. Rows are shuffled by
    service and then, with those counts attached, by host.
    """
    ttls_us = {seconds: seconds * _MICROS_PER_SECOND + 1 for seconds in windows_s}
    start_us = F.expr(
        f"bigint(cast(started_at - TIMESTAMP_NTZ '1970-01-01' AS decimal(18, 6)) * {_MICROS_PER_SECOND})"
    )
    connections_df = log_df.dropna(
        subset=["host_id", "started_at", "service", "flag"]
    ).select(
        "conn_id",
        start_us.alias("started"),
        "host_id",
        (F.col("flag") == UNANSWERED_FLAG).alias("unanswered"),
        (F.col("flag") == REFUSED_FLAG).alias("refused"),
        "service",
    )
    skew = _measure_skew(connections_df, ttls_us)
    counts_df = _with_window_counts(
        connections_df, connections_df, "service", ["service"], ttls_us, skew
    )
    counts_df = _with_window_counts(
        counts_df, connections_df, "host_id", ["both", "host"], ttls_us, skew
    )
    if _has_duplicate_ids(log_df, skew.partitions):
        max_counts = (
            F.max(name).alias(name)
            for scope in _SCOPES
            for name, _, _ in _iter_count_specs(scope, ttls_us)
        )
        counts_df = (
            counts_df.repartition(skew.partitions, "conn_id")
            .groupBy("conn_id")
            .agg(*max_counts)
        )

    def build_features(seconds: int) -> Column:
        def count(scope: str, kind: str = "total") -> Column:
            return F.col(f"{scope}_{kind}_{seconds}")

        return F.struct(
            F.lit(seconds).alias("window_s"),
            count("host").cast("int").alias("count"),
            count("service").cast("int").alias("srv_count"),
            (count("host", "unanswered") / count("host")).alias("serror_rate"),
            (count("service", "unanswered") / count("service")).alias(
                "srv_serror_rate"
            ),
            (count("host", "refused") / count("host")).alias("rerror_rate"),
            (count("service", "refused") / count("service")).alias("srv_rerror_rate"),
            (count("both") / count("host")).alias("same_srv_rate"),
            ((count("host") - count("both")) / count("host")).alias("diff_srv_rate"),
            ((count("service") - count("both")) / count("service")).alias(
                "srv_diff_host_rate"
            ),
        )

    return counts_df.select("conn_id", F.inline(F.array(*map(build_features, ttls_us))))


def _measure_skew(df: DataFrame, ttls_us: Mapping[int, int]) -> _SkewStats:
    """Count rows per service and per host in each span to find hot keys and choose a partition count."""
    key_hashes = F.expr(
        "stack(2, false, hash(service), true, hash(host_id)) AS (is_host, code)"
    )
    is_host, key_hash, row_count = map(F.col, ("is_host", "code", "count"))
    grouped = (
        df.select("started", key_hashes)
        .withColumn("span", F.explode(_span_ids(ttls_us)))
        .groupBy(is_host, "span", key_hash)
    )
    total_rows, hot_services, hot_hosts = (
        grouped.count()
        .agg(
            F.sum(F.when(is_host, row_count)),
            F.collect_set(F.when(~is_host & (row_count > MAX_SPAN_ROWS), key_hash)),
            F.collect_set(F.when(is_host & (row_count > MAX_SPAN_ROWS // 3), key_hash)),
        )
        .first()
    )
    min_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return _SkewStats(
        max(min_partitions, math.ceil((total_rows or 0) / ROWS_PER_TASK)),
        {"service": hot_services, "host_id": hot_hosts},
    )


def _has_duplicate_ids(log_df: DataFrame, num_partitions: int) -> bool:
    """Return whether any ``conn_id`` is duplicated.

    Duplicates are rare, so partial aggregation before the shuffle would only waste memory.
    """
    ids_df = log_df.select("conn_id").repartition(num_partitions, "conn_id")
    return not ids_df.groupBy("conn_id").count().filter("count > 1").isEmpty()


def _with_window_counts(
    df: DataFrame,
    base_df: DataFrame,
    key_col: str,
    scopes: Sequence[str],
    ttls_us: Mapping[int, int],
    skew: _SkewStats,
) -> DataFrame:
    """Add window counts for the scopes that share ``key_col``, in one shuffle.

    Each count is the running count of connections minus the running count of expired ones.
    ``base_df`` holds the same connections as ``df`` without the count columns, so it is cheaper to recompute.
    """
    hot_key_hashes = skew.crowded[key_col]
    is_hot_key = F.hash(key_col).isin(hot_key_hashes)
    periods = F.when(is_hot_key, _slice_ids(ttls_us)).otherwise(_span_ids(ttls_us))
    bucketed_df = df.withColumn("period", F.explode(periods))
    if hot_key_hashes:
        for scope in scopes:
            bucketed_df = bucketed_df.unionByName(
                _compute_carryover_counts(base_df.filter(is_hot_key), scope, ttls_us),
                allowMissingColumns=True,
            )
    bucketed_df = bucketed_df.repartition(skew.partitions, "period", key_col)
    for scope in scopes:
        time_window = Window.partitionBy("period", *_SCOPES[scope]).orderBy("started")
        running_window = time_window.rangeBetween(Window.unboundedPreceding, 0)
        count_cols = {}
        for name, predicate, ttl_us in _iter_count_specs(scope, ttls_us):
            expired_window = time_window.rangeBetween(
                Window.unboundedPreceding, -ttl_us
            )
            # Carryover rows have a null start time, so they sort before the slice's connections.
            carryover = (
                F.coalesce(F.sum(name).over(running_window), F.lit(0))
                if hot_key_hashes
                else 0
            )
            count_cols[name] = (
                carryover
                + F.count_if(predicate).over(running_window)
                - F.count_if(predicate).over(expired_window)
            )
        bucketed_df = bucketed_df.withColumns(count_cols)
    return bucketed_df.filter(F.col("period") == periods[0]).drop("period")


def _compute_carryover_counts(
    df: DataFrame, scope: str, ttls_us: Mapping[int, int]
) -> DataFrame:
    """For each slice, count the connections that stay in a window throughout the slice but are not replicated into it."""
    period = F.col("period")
    deltas = {}
    replica_counts = {}
    for name, predicate, ttl_us in _iter_count_specs(scope, ttls_us):
        deltas[name] = F.count_if(predicate & (_slice_id(0) == period)) - F.count_if(
            predicate & (_slice_id(ttl_us) == period)
        )
        replica_counts[name] = F.count_if(predicate & (_slice_id(ttl_us) > period))
    slice_window = Window.partitionBy(*_SCOPES[scope]).orderBy("period")
    return (
        df.withColumn("period", F.explode(_slice_ids(ttls_us)))
        .groupBy(*_SCOPES[scope], "period")
        .agg(
            *(
                (F.sum(deltas[name]).over(slice_window) - replica_counts[name]).alias(
                    name
                )
                for name in deltas
            )
        )
    )


def _iter_count_specs(
    scope: str, ttls_us: Mapping[int, int]
) -> Iterator[tuple[str, Column, int]]:
    """Yield the column name, predicate and TTL for each count in a scope.

    The TTL is how long a connection stays in the window, in microseconds.
    """
    predicates = {
        "total": F.lit(True),
        "unanswered": F.col("unanswered"),
        "refused": F.col("refused"),
    }
    for kind, predicate in predicates.items():
        for seconds, ttl_us in ttls_us.items():
            yield f"{scope}_{kind}_{seconds}", predicate, ttl_us


def _span_ids(ttls_us: Mapping[int, int]) -> Column:
    """Return the id of the span a connection starts in, followed by the next if it is still in a window there."""
    max_ttl_us = max(ttls_us.values())
    span_us = max(_WINDOWS_PER_SPAN * max_ttl_us, _SLICE_SECONDS * _MICROS_PER_SECOND)
    return F.expr(
        f"sequence(started div {span_us}, (started + {max_ttl_us}) div {span_us})"
    )


def _slice_ids(ttls_us: Mapping[int, int]) -> Column:
    """Return the id of the one-minute slice a connection starts in, then any others where it expires from a window."""
    return F.array_distinct(F.array(*map(_slice_id, (0, *ttls_us.values()))))


def _slice_id(delay: int) -> Column:
    return F.expr(f"(started + {delay}) div {_SLICE_SECONDS * _MICROS_PER_SECOND}")
