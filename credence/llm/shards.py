"""Assign records to weighted shards by rendezvous hashing, with a gapless place in each shard."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NUMBERING_BLOCKS = 1024


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (from 0) that wins the key: each draws a random number u from
    the key and its own number, and the largest -weight / ln(u) wins.

    A key's draws don't depend on the other shards, so a new shard takes only
    the keys it wins and a removed one gives away only its own. Shares of keys
    follow the weights. All null keys go to one shard."""
    if not weights or min(weights) <= 0:
        raise ValueError("each shard needs a weight above 0")
    draws = []
    for shard, weight in enumerate(weights):
        # 52 bits of the hash, moved to the middle of their interval: never 0 or 1.
        u = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 12).cast("double") + 0.5) / float(1 << 52)
        draws.append(F.struct((-float(weight) / F.log(u)).alias("score"), F.lit(-shard).alias("shard")))
    best = F.greatest(*draws) if len(draws) > 1 else draws[0]
    return -best["shard"]


def assign_shards(records: DataFrame, key_col: str, weights: Sequence[float], order_cols: Sequence[str] = (),
                  blocks: int = NUMBERING_BLOCKS) -> DataFrame:
    """``records`` with ``shard`` and ``slot``, the record's place in its shard, gapless from 0.

    Key and weights alone decide the shard, so rows with equal keys share one.
    Slots are dealt in two steps: rows are numbered within ``blocks`` hash
    blocks of a shard, and each block starts where the ones before it end; the
    counts, ``blocks`` a shard at most, are all that is broadcast. Within a
    block the order is by key, then ``order_cols``; rows that tie in all of
    these are interchangeable. Columns named shard or slot are replaced."""
    other = [c for c in records.columns if c not in ("shard", "slot")]
    placed = records.select(*other, rendezvous_shard(F.col(key_col), weights).alias("shard"),
                            F.pmod(F.xxhash64(key_col, *order_cols), F.lit(blocks)).cast("int").alias("_block"))
    counts = placed.groupBy("shard", "_block").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy("shard", "_block").orderBy(key_col, *order_cols)
    numbered = placed.withColumn("_row", F.row_number().over(within))
    return (numbered.join(F.broadcast(starts), ["shard", "_block"])
            .select(*other, "shard", (F.col("_start") + F.col("_row") - 1).alias("slot")))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write assigned records as Parquet, a folder ``shard=N`` for each shard, ordered by slot within a file."""
    sharded.repartition("shard", F.floor(F.col("slot") / 1_000_000)).sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
