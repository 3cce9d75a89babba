"""Small stored summaries of each day, from which reports of any period follow.

A summary holds counts, the sum of scores and a sketch of the authors, all of
which merge. So a report over years reads one row per day and community
instead of the posts, and an author active on many days counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credence.functions.columns import is_real_author, is_scored
from credence.operators.common import ratio, scalar
from credence.operators.reliability import stored_posts

SUMMARY = "subreddit string, n_posts long, n_scored long, n_fake long, sum_prob double, authors binary, post_date date"
# Sketches of 2**14 registers: distinct counts have a standard error of 0.8%, at 16 KB at most per day and community.
SKETCH_BITS = 14


def summarise_days(posts: DataFrame, location: str, days: list | None = None) -> None:
    """Store one summary per day and community of ``posts``, in place of the
    day's old ones. ``days`` limits the work to these dates, and also clears
    the summaries of those that have no posts any more."""
    rows = stored_posts(posts)
    scored = is_scored("prob_fake")
    if days is not None:
        rows = rows.where(F.col("post_date").isin(days))
    out = rows.groupBy("post_date", "subreddit").agg(
        F.count(F.lit(1)).alias("n_posts"), F.count_if(scored).alias("n_scored"),
        F.count_if(scored & (F.col("prediction") == "Fake")).alias("n_fake"),
        F.sum(F.when(scored, F.col("prob_fake").cast("double"))).alias("sum_prob"),
        F.hll_sketch_agg(F.when(is_real_author("author"), F.col("author")), SKETCH_BITS).alias("authors"))
    if days:
        # A row without a community makes sure that each day's folder is replaced.
        out = out.unionByName(posts.sparkSession.createDataFrame([(day,) for day in days], "post_date date"), allowMissingColumns=True)
    (out.hint("rebalance", F.col("post_date")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("post_date").parquet(location))


def read_summaries(spark: SparkSession, location: str, first=None, last=None) -> DataFrame:
    """Stored summaries, optionally from the day ``first`` to the day ``last``, both included."""
    rows = spark.read.schema(SUMMARY).parquet(location).where(F.col("subreddit").isNotNull())
    for day, kept in ((first, F.col("post_date") >= F.lit(first)), (last, F.col("post_date") <= F.lit(last))):
        rows = rows if day is None else rows.where(kept)
    return rows


def report(summaries: DataFrame, *keys: str) -> DataFrame:
    """Posts, scores, fakes, reliability and distinct authors per ``keys``, from summaries alone."""
    return summaries.groupBy(*keys).agg(
        *[F.sum(c).alias(c) for c in ("n_posts", "n_scored", "n_fake")],
        (1.0 - ratio(F.sum("sum_prob"), F.sum("n_scored"))).alias("reliability"),
        F.hll_sketch_estimate(F.hll_union_agg("authors")).alias("n_authors"))


def reports_by_grain(summaries: DataFrame) -> DataFrame:
    """Reports per community for every week (from Monday), every month and all days together."""
    starts = {"week": F.trunc("post_date", "week"), "month": F.trunc("post_date", "month"), "all": scalar(summaries.agg(F.min("post_date")))}
    grains = F.explode(F.array(*[F.struct(F.lit(grain).alias("grain"), start.alias("period_start")) for grain, start in starts.items()]))
    return report(summaries.withColumn("_g", grains).select("_g.*", *summaries.columns), "grain", "period_start", "subreddit")
