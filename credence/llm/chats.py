"""Collapse logged snapshots of growing conversations and render what is left as chat text."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from credence.session import work_dir

# Turns a running sum covers in one piece, and turns a rendered part holds.
BLOCK_TURNS = 1024
START, END = "<|im_start|>", "<|im_end|>"


def _turns(log: DataFrame) -> DataFrame:
    """One row per distinct turn with its place in the conversation (from 1)
    and a hash of all turns up to it.

    The hash adds up, over the turns so far, hashes of (place, role, text), so a
    conversation of any length is summed in blocks that carry their totals over."""
    rows = log.select("conv_id", "turn", "role", "text").where("conv_id IS NOT NULL").distinct()
    rows = rows.withColumn("block", F.floor(F.coalesce("turn", F.lit(-1)) / BLOCK_TURNS))
    in_block = Window.partitionBy("conv_id", "block").orderBy("turn", "role", "text")
    rows = rows.withColumn("row", F.row_number().over(in_block))
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("conv_id", "block").agg(F.count(F.lit(1)).alias("n"))
    starts = sizes.select("conv_id", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    rows = rows.join(starts, ["conv_id", "block"]).withColumn("place", F.col("start") + F.col("row"))
    # Hashing skips nulls, so it is told where they are. Halves of a hash add up without overflow.
    content = [F.col("place"), F.isnull("role"), F.col("role"), F.isnull("text"), F.col("text")]
    for name, seed in (("h1", 1), ("h2", 2)):
        rows = rows.withColumn(name, F.shiftright(F.xxhash64(F.lit(seed), *content), 28))
    running = in_block.rowsBetween(Window.unboundedPreceding, 0)
    totals = rows.groupBy("conv_id", "block").agg(F.sum("h1").alias("t1"), F.sum("h2").alias("t2"))
    carried = totals.select("conv_id", "block", *[F.coalesce(F.sum(t).over(earlier), F.lit(0)).alias(t) for t in ("t1", "t2")])
    return (rows.withColumns({h: F.sum(h).over(running) for h in ("h1", "h2")}).join(carried, ["conv_id", "block"])
            .select("conv_id", "turn", "role", "text", "place", (F.col("h1") + F.col("t1")).alias("h1"), (F.col("h2") + F.col("t2")).alias("h2")))


def maximal_conversations(log: DataFrame) -> DataFrame:
    """The turns of conversations that no longer one begins with, with their ``place`` from 1.

    Systems that log the whole history with every reply leave one snapshot a
    turn; each but the last is a prefix of the next. Of equal conversations the
    one with the smallest ``conv_id`` stays."""
    work_dir(log.sparkSession)
    prefix = ["place", "h1", "h2"]
    turns = _turns(log).select("conv_id", *prefix).checkpoint()
    whole = turns.groupBy("conv_id").agg(F.max(F.struct(*prefix)).alias("whole"))
    # One row per distinct conversation and per distinct prefix: no group of copies meets in a join.
    distinct = whole.groupBy("whole.place", "whole.h1", "whole.h2").agg(F.min("conv_id").alias("conv_id"))
    begun = (turns.join(whole.select("conv_id", F.col("whole.place").alias("turns")), "conv_id").where("place < turns")
             .select(*prefix).distinct())
    kept = distinct.join(begun, prefix, "left_anti").select("conv_id")
    return _turns(log.join(kept, "conv_id", "left_semi")).drop("h1", "h2")


def render_chats(log: DataFrame, part_turns: int = BLOCK_TURNS) -> DataFrame:
    """Maximal conversations as chat text: ``conv_id``, ``part`` (from 0), ``turns`` and ``text``.

    Turns go by ``turn``, then role and text; exact repeats of a turn count once.
    Each reads ``<|im_start|>role``, a line break, the text and ``<|im_end|>``; a
    null role becomes ``unknown``, a null text is empty, and markers inside a text
    are broken up with a space so that they can't open or close a turn. A
    conversation longer than ``part_turns`` continues in further parts, which
    keeps every row small. Rows with a null ``conv_id`` belong to no conversation
    and are left out, other columns are ignored."""
    turns = maximal_conversations(log)
    plain = lambda c: F.regexp_replace(c, r"<\|(im_start|im_end)\|>", "< |$1| >")
    piece = F.concat(F.lit(START), plain(F.coalesce("role", F.lit("unknown"))), F.lit("\n"), plain(F.coalesce("text", F.lit(""))), F.lit(END))
    parts = (turns.withColumn("part", F.floor((F.col("place") - 1) / part_turns))
             .groupBy("conv_id", "part").agg(F.sort_array(F.collect_list(F.struct("place", piece.alias("piece")))).alias("pieces")))
    return parts.select("conv_id", "part", F.size("pieces").alias("turns"), F.array_join("pieces.piece", "\n").alias("text"))
