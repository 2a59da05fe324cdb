"""Resolve candidate buckets into verified duplicate clusters without materializing pairs or capping bucket size."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outskirts.llm.batches import (
    Batches,
    map_text_batches,
    run_bounds,
    rebatch_by_group,
)
from outskirts.llm.components import LINK_SCHEMA, UnionFind, connected_components
from outskirts.llm.prefix_filter import Tokens, generate_prefix_keys
from outskirts.llm.work import materialize

# Takes a batch's payloads and tile offsets, and unions the matching rows within each tile.
type Matcher = Callable[[pa.Array, np.ndarray, UnionFind], None]


class BlockLimit(NamedTuple):
    """Limits on how much of a bucket is compared at once. A tile, the unit of work, holds one or two blocks.

    Above ``crowd`` blocks of unconnected items, splitting them into finer buckets is cheaper than tiling them.
    """

    rows: int = 512
    size: int = 1 << 22
    crowd: int = 16


def find_bucket_components(
    postings: DataFrame,
    load_payloads: Callable[[DataFrame], DataFrame],
    matcher: Matcher,
    tokenizer: Tokens,
    limit: BlockLimit,
) -> DataFrame:
    """Return the connected components of all matching items that share a bucket.

    ``postings`` has one row per item and bucket ``key``, with the item's ``id``, its payload ``size`` in bytes,
    and whether it is ``indexed`` in that bucket or only probes it. ``load_payloads`` adds a ``payload`` column to
    a DataFrame of ids, and only receives items that have a candidate match.

    A bucket group that exceeds one block is hash-partitioned into blocks twice, with different salts. This connects
    a large cluster of near-duplicates in linear time. Only items outside that cluster are then compared with every
    block of their group or, if there are too many of them, of the finer buckets from an exact prefix filter.
    """
    weight = F.least(
        F.greatest("size", F.lit(limit.size // limit.rows)), F.lit(limit.size)
    )
    members = _group_buckets(
        postings.withColumn("weight", weight),
        (F.count("*") > 1) & F.max("indexed"),
        "id",
        "weight",
    )
    payloads = materialize(load_payloads(members.select("id").distinct()), "payloads")
    block_counts = members.groupBy("group").agg(
        F.ceil(F.sum("weight") / limit.size).alias("blocks")
    )
    large_groups = materialize(block_counts.filter("blocks > 1"), "large-groups")

    salted_keys = [
        F.xxhash64("group", F.lit(salt), _assign_block("blocks", salt))
        for salt in (0, 1)
    ]
    tile = F.explode(
        F.when(F.col("blocks").isNull(), F.array(F.xxhash64("group"))).otherwise(
            F.array(*salted_keys)
        )
    )
    tiles = members.join(large_groups, "group", "left").select(
        "id", F.col("id").alias("component"), tile.alias("tile")
    )
    components = connected_components(_compare_tiles(tiles, payloads, matcher))
    if large_groups.isEmpty():
        return components

    members = members.join(large_groups, "group", "semi").join(components, "id", "left")
    members = materialize(
        members.withColumn("component", F.coalesce("component", "id")),
        "labelled-members",
    )
    block_plan = _plan_blocks(members, limit)
    is_oversized = F.col("outer_blocks") > limit.crowd
    tiles = _build_remaining_tiles(members, block_plan.filter(~is_oversized))
    if not block_plan.filter(is_oversized).isEmpty():
        prefix_keys = generate_prefix_keys(
            members.join(block_plan.filter(is_oversized), "group"), payloads, tokenizer
        )
        members = _group_buckets(
            prefix_keys,
            F.min("component") < F.max("component"),
            "id",
            "weight",
            "component",
        )
        tiles = tiles.union(
            _build_remaining_tiles(members, _plan_blocks(members, limit))
        )
    return connected_components(
        components.unionByName(_compare_tiles(tiles, payloads, matcher))
    )


def _group_buckets(
    postings: DataFrame, bucket_filter: Column, *columns: str
) -> DataFrame:
    """Return the members of the buckets that satisfy ``bucket_filter``, each with its ``group``.

    Buckets with the same minimum id form one group, so items that share many buckets are compared roughly once.
    The number of buckets grows with the corpus, so they are never broadcast.
    """
    buckets = postings.groupBy("key").agg(
        F.min("id").alias("group"), bucket_filter.alias("worthwhile")
    )
    groups = materialize(
        buckets.filter("worthwhile").select("key", "group"), "shared-buckets"
    ).hint("merge")
    return materialize(
        postings.select("key", *columns).join(groups, "key").drop("key").distinct(),
        "bucket-members",
    )


def _plan_blocks(members: DataFrame, limit: BlockLimit) -> DataFrame:
    """For each multi-component group, return its ``largest`` component and the block counts inside and outside it."""
    block_plan = (
        members.groupBy("group", "component")
        .agg(F.sum("weight").alias("weight"), F.count("*").alias("n_members"))
        .groupBy("group")
        .agg(
            F.sum("n_members").alias("n_members"),
            F.max_by("component", "weight").alias("largest"),
            F.ceil(F.max("weight") / limit.size).alias("inner_blocks"),
            F.ceil((F.sum("weight") - F.max("weight")) / limit.size).alias(
                "outer_blocks"
            ),
        )
    )
    return materialize(block_plan.filter("outer_blocks > 0"), "group-layout")


def _build_remaining_tiles(members: DataFrame, block_plan: DataFrame) -> DataFrame:
    """Build tiles covering every pair of members in a group, except pairs within its largest component."""
    in_largest = F.col("component") == F.col("largest")
    outer_blocks = F.col("outer_blocks")
    block = F.when(
        in_largest, outer_blocks + _assign_block("inner_blocks", 0)
    ).otherwise(_assign_block("outer_blocks", 0))
    n_partners = F.when(in_largest, outer_blocks).otherwise(
        outer_blocks + F.col("inner_blocks")
    )
    tile = F.xxhash64(
        "group", F.least("block", "partner"), F.greatest("block", "partner")
    )
    return (
        members.join(block_plan, "group")
        .select(
            "*",
            block.alias("block"),
            F.explode(F.sequence(F.lit(0), n_partners - 1)).alias("partner"),
        )
        .filter("block != partner")
        .select("id", "component", tile.alias("tile"))
    )


def _assign_block(block_count_col: str, salt: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(salt), "group", "id"), F.col(block_count_col))


def _compare_tiles(
    tiles: DataFrame, payloads: DataFrame, matcher: Matcher
) -> DataFrame:
    def compare_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, "tile"):
            union_find = UnionFind(batch["component"].to_numpy())
            matcher(batch["payload"], run_bounds(batch["tile"].to_numpy()), union_find)
            yield union_find.links()

    tile_payloads = tiles.join(payloads, "id").select("tile", "component", "payload")
    return map_text_batches(
        tile_payloads.repartition("tile").sortWithinPartitions("tile"),
        compare_batches,
        LINK_SCHEMA,
    )
