"""Prefix filtering to split large groups of templated, mostly non-duplicate items (Chaudhuri et al., 2006).

If each of two matching items can be missing at most s tokens of the other, their first s + 1 tokens overlap under
any token ordering. Ordering template tokens last makes most prefixes disjoint. The ordering is estimated from a
sample of each group, which affects the selectivity of the blocking keys but never which matches are found.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outskirts.llm.batches import Batches, slice_text_batches
from outskirts.llm.work import materialize

# Returns a payload's distinct 64-bit tokens and how many of them a matching payload can be missing.
type Tokens = Callable[[str | bytes], tuple[np.ndarray, int]]

_SAMPLED_MEMBERS = 32


def generate_prefix_keys(
    members: DataFrame, payloads: DataFrame, get_tokens: Tokens
) -> DataFrame:
    """Explode ``members`` into one row per prefix blocking ``key``.

    ``members`` must have the columns ``id``, ``group`` and ``n_members`` (the group size).
    """

    def tokenize_payloads(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, "payload"):
            tokens = [
                get_tokens(payload)[0] for payload in batch["payload"].to_pylist()
            ]
            yield pa.record_batch({"group": batch["group"], "tokens": tokens})

    def select_prefixes(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, "payload"):
            prefixes = [
                _select_rarest_tokens(*get_tokens(payload), template.values)
                for payload, template in zip(
                    batch["payload"].to_pylist(), batch["template"]
                )
            ]
            yield batch.select(columns).append_column("prefix", pa.array(prefixes))

    templates = materialize(
        members.filter(
            F.pmod(F.xxhash64("group", "id"), F.col("n_members")) < _SAMPLED_MEMBERS
        )
        .join(payloads, "id")
        .mapInArrow(tokenize_payloads, "group long, tokens array<long>")
        .select("group", F.explode("tokens").alias("token"))
        .groupBy("group", "token")
        .count()
        .filter("count > 1")
        .groupBy("group")
        .agg(F.collect_list(F.struct("token", "count")).alias("template")),
        "templates",
    )
    columns = members.columns
    schema = f"{members.schema.toDDL()}, prefix array<long>"
    prefixes = (
        members.join(payloads, "id")
        .join(templates, "group", "left")
        .mapInArrow(select_prefixes, schema)
    )
    keys = materialize(prefixes, "prefixes").withColumn("token", F.explode("prefix"))
    return keys.select(*columns, F.xxhash64("group", "token").alias("key"))


def _select_rarest_tokens(
    tokens: np.ndarray, max_missing: int, template: pa.StructArray | None
) -> np.ndarray:
    counts = np.zeros(len(tokens), np.int64)
    if template is not None:
        _, token_indices, template_indices = np.intersect1d(
            tokens, template.field("token"), assume_unique=True, return_indices=True
        )
        counts[token_indices] = template.field("count").to_numpy()[template_indices]
    return tokens[np.lexsort((tokens, counts))[: max_missing + 1]]
