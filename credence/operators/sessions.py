"""Bursts of activity per author, split where a gap exceeds the quiet time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credence.functions.columns import is_real_author
from credence.operators.windows import prefix_sum_by_time, prev_next_in_time

SESSION_BUCKET_SECONDS = 3600


def author_sessions(posts: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions of each author: a post at most ``gap_minutes`` after the
    previous one joins its session. Output: author, session_start (first post),
    session_end (last post + gap) and n_posts.

    Both the previous-post lookup and the session numbering run per author and
    hour bucket with per-bucket totals carried across, so a bot author with a
    large share of all posts is spread over many tasks."""
    gap = gap_minutes * 60
    rows = (posts.where(is_real_author("author") & F.col("post_time").isNotNull())
            .select("author", F.unix_seconds("post_time").alias("t")))
    times = rows.groupBy("author", "t").agg(F.count(F.lit(1)).alias("c"))
    linked = prev_next_in_time(times, ["author"], "t", SESSION_BUCKET_SECONDS)
    flagged = linked.withColumn(
        "start", F.when(F.col("prev_t").isNull() | (F.col("t") - F.col("prev_t") > gap), 1).otherwise(0))
    numbered = prefix_sum_by_time(flagged.withColumn("_z", F.lit(0)), ["author"], "t", "_z", "start",
                                  SESSION_BUCKET_SECONDS, "session")
    agg = numbered.groupBy("author", "session").agg(
        F.min("t").alias("_s"), F.max("t").alias("_e"), F.sum("c").alias("n_posts"))
    return agg.select("author", F.timestamp_seconds("_s").alias("session_start"),
                      F.timestamp_seconds(F.col("_e") + gap).alias("session_end"),
                      F.col("n_posts").cast("long"))
