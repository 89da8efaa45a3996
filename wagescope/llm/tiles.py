"""Pairwise comparison within groups, using tiles of bounded size.

Each group is hash-partitioned into blocks, and a tile is a pair of blocks. Every pair to compare falls in exactly one
tile, so a large group is spread over many tasks without missing any pairs. The pairs are never materialized as a table.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    when,
    xxhash64,
)

from wagescope.operators.joins import join_large_lookup
from wagescope.runtime.arrays import iter_sorted_groups
from wagescope.runtime.storage import Store

# The two blocks of a tile. They are the same object when a block is compared with itself.
type Tile = tuple[pa.RecordBatch, pa.RecordBatch]

_TILE_KEYS = ["group", "low_block", "high_block"]


def assign_cross_component_tiles(
    members: DataFrame, block_weight: int, store: Store
) -> DataFrame:
    """Replicate each ``id`` to the tiles that pair it with members of its ``group`` in other components (``side``).

    Each block has a total ``weight`` of about ``block_weight``. If a group's heaviest component exceeds that, its
    blocks are not paired with each other, so a group skewed towards one huge component takes linear work.
    """
    components = members.groupBy("group", "side").agg(
        F.sum("weight").alias("weight"), count("*").alias("rows")
    )
    heavy_weight = when(F.max("weight") > block_weight, F.max("weight")).otherwise(0)
    plan = components.groupBy("group").agg(
        F.sum("rows").alias("rows"),
        count("*").alias("sides"),
        when(heavy_weight > 0, max_by("side", "weight")).alias("heavy_side"),
        ceil(heavy_weight / block_weight).alias("heavy_blocks"),
        ceil((F.sum("weight") - heavy_weight) / block_weight).alias("blocks"),
    )
    is_heavy = col("side") == col("heavy_side")
    id_hash = xxhash64("id")
    block = when(is_heavy, col("blocks") + pmod(id_hash, "heavy_blocks")).otherwise(
        pmod(id_hash, "blocks")
    )
    num_partners = col("blocks") + when(is_heavy, 0).otherwise(col("heavy_blocks"))
    partner_block = explode(sequence(lit(0).cast("bigint"), num_partners - 1))

    plan = store(plan.where("sides > 1"))
    joined = join_large_lookup(
        members, plan, ["group"], plan.select("group", "rows")
    ).where("blocks IS NOT NULL")
    assignments = joined.select(
        "group", "id", "side", block.alias("block"), partner_block.alias("partner")
    )
    low = least("block", "partner").alias("low_block")
    high = greatest("block", "partner").alias("high_block")
    return assignments.select("group", low, high, "block", "id", "side")


def with_component_ids(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add a ``side`` column with each row's component from ``connected_components``, defaulting to its own ``id``."""
    return df.join(components.toDF("id", "side"), "id", "left").withColumn(
        "side", coalesce("side", "id")
    )


def map_tiles(
    tiled_df: DataFrame,
    compare: Callable[[Iterator[Tile]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Repartition rows by tile and apply ``compare`` to the tiles in each partition."""

    def iter_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[Tile]:
        for rows in iter_sorted_groups(batches, _TILE_KEYS):
            low = rows["low_block"][0].as_py()
            high = rows["high_block"][0].as_py()
            if low == high:
                yield rows, rows
            elif (
                0
                < (split_idx := np.searchsorted(rows["block"].to_numpy(), high))
                < len(rows)
            ):
                yield rows[:split_idx], rows[split_idx:]

    sorted_df = tiled_df.repartition(*_TILE_KEYS).sortWithinPartitions(
        *_TILE_KEYS, "block", "id"
    )
    return sorted_df.mapInArrow(lambda batches: compare(iter_tiles(batches)), schema)
