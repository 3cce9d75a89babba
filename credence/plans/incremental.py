"""Jobs that continue from what earlier runs stored, instead of reading everything again."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from credence.functions.columns import utc_date, utc_period_start
from credence.operators import story_growth, summaries
from credence.operators import listings as listing_ops
from credence.operators.collector import collect_run
from credence.plans.table import run_location
from credence.sources import tables

WEEK = dt.timedelta(days=7)


def _weeks(mondays) -> list[dt.date]:
    """The distinct Mondays in a one-column table, in order: one per week, however many rows it has."""
    return sorted(row[0] for row in mondays.distinct().collect() if row[0] is not None)


def grow_story_clusters(spark, base_dir, location=None):
    """Let each week's posts join, extend or merge the stored story clusters,
    and report what every week did to the clusters it reached."""
    location = location or run_location(spark, "grow_story_clusters")
    posts = tables.post_table(spark, base_dir).where(F.col("subreddit").isNotNull())
    for week in _weeks(posts.select(F.trunc("post_date", "week"))):
        batch = posts.where((F.col("post_date") >= F.lit(week)) & (F.col("post_date") < F.lit(week + WEEK)))
        story_growth.add_posts(batch, location, week)
    return story_growth.read_log(spark, location, "changes").select(F.col("batch").alias("week"), "component", "n_new", "n_rows", "n_merged")


def reports_from_daily_summaries(spark, base_dir, location=None):
    """Reliability and activity of each community by week, by month and overall,
    answered from one stored summary per day. Distinct authors are estimated."""
    location = location or run_location(spark, "daily_summaries")
    summaries.summarise_days(tables.post_table(spark, base_dir), location)
    return summaries.reports_by_grain(summaries.read_summaries(spark, location))


# The same reports from the posts themselves, with exact author counts.
REPORTS_FROM_POSTS_SQL = """
WITH p AS (SELECT *, coalesce(prob_fake >= 0 AND NOT isnan(prob_fake), false) AS scored FROM post_table WHERE subreddit IS NOT NULL),
g AS (SELECT 'week' AS grain, CAST(date_trunc('week', post_date) AS DATE) AS period_start, * FROM p
      UNION ALL SELECT 'month', CAST(date_trunc('month', post_date) AS DATE), * FROM p
      UNION ALL SELECT 'all', (SELECT min(post_date) FROM p), * FROM p)
SELECT grain, period_start, subreddit, count(*) AS n_posts, count(*) FILTER (WHERE scored) AS n_scored,
       count(*) FILTER (WHERE scored AND prediction = 'Fake') AS n_fake,
       1 - avg(CAST(prob_fake AS DOUBLE)) FILTER (WHERE scored) AS reliability,
       count(DISTINCT author) FILTER (WHERE author <> 'None') AS n_authors
FROM g GROUP BY ALL
"""


def collect_in_runs(spark, base_dir, location=None):
    """Collect week by week: each run reads only that week's listings and sends
    only posts that no earlier run sent. Reports, per run and community, the
    ids seen and sent."""
    location = location or run_location(spark, "collect_in_runs")
    listings, communities = tables.listings(spark, base_dir), tables.communities(spark, base_dir)
    for week in _weeks(listings.select(utc_date(utc_period_start("fetched_at", "week")))):
        start, end = (dt.datetime.combine(day, dt.time(), dt.timezone.utc) for day in (week, week + WEEK))
        landed = listings.where((F.col("fetched_at") >= F.lit(start)) & (F.col("fetched_at") < F.lit(end)))
        enabled = listing_ops.enabled_listings(landed, communities, keep_limit=True)
        collect_run(enabled, location, str(week)).write.mode("overwrite").parquet(f"{location}/reports/run_week={week}")
    reports = spark.read.schema("subreddit string, n_ids long, n_sent long, run_week date").parquet(f"{location}/reports")
    return reports.select("run_week", "subreddit", "n_ids", "n_sent")
