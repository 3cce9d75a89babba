"""Jobs over the stored post table: projections, backlog and latency reports,
and the keyed merges that write the table."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from credence.operators import table as table_ops
from credence.operators import table_reports as reports
from credence.operators.decode import decode_messages
from credence.operators.listings import enabled_listings
from credence.operators.reliability import reliability_by
from credence.functions.columns import is_pending
from credence.plans.sql_common import PENDING_SQL, SCORED_SQL, is_nan_sql, utc_date_sql
from credence.session import job_dir
from credence.sources import post_table as store
from credence.sources import tables


def run_location(spark, job: str) -> str:
    """A fresh table folder for one run of a job under the shared work folder."""
    return job_dir(spark, job, uuid.uuid4().hex)


def combined_text(spark, base_dir):
    """The classifier's input text of each stored post: title, one space, body."""
    return reports.combined_text(tables.post_table(spark, base_dir))


COMBINED_TEXT_SQL = """
SELECT post_date, post_time, post_id, coalesce(title, '') || ' ' || coalesce(text, '') AS combined
FROM post_table
"""


def title_previews(spark, base_dir):
    """Each stored post's title preview as the collector logs it."""
    return reports.title_previews(tables.post_table(spark, base_dir))


TITLE_PREVIEWS_SQL = """
SELECT post_date, post_time, post_id,
       CASE WHEN title IS NOT NULL THEN substring(title, 1, 50) || '...' END AS preview
FROM post_table
"""


def parse_score_times(spark, base_dir):
    """Score-update key times parsed strictly; anything else is null."""
    return reports.parse_score_times(tables.score_updates(spark, base_dir))


# Strict 'yyyy-MM-dd HH:mm:ss' in UTC.
_KEY_TIME_SQL = ("CASE WHEN regexp_full_match(post_time, "
                 "'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
                 "THEN timezone('UTC', try_strptime(post_time, '%Y-%m-%d %H:%M:%S')) END")

PARSE_SCORE_TIMES_SQL = f"""
SELECT post_id, post_time AS post_time_text, {_KEY_TIME_SQL} AS post_time FROM score_updates
"""


def unscored_posts(spark, base_dir):
    """Stored posts still waiting for a score, null probabilities included."""
    return reports.unscored_posts(tables.post_table(spark, base_dir))


UNSCORED_POSTS_SQL = f"SELECT * FROM post_table WHERE {PENDING_SQL}"


def read_day_posts(spark, base_dir, day=None):
    """One day's stored posts with the scorer's columns (all days by default)."""
    return reports.read_day_posts(tables.post_table(spark, base_dir), day)


READ_DAY_POSTS_SQL = "SELECT post_id, title, text, prob_fake, post_time FROM post_table"


def pending_backlog_by_day(spark, base_dir):
    """Per day how many stored posts are scored and how many still wait."""
    return reports.pending_backlog_by_day(tables.post_table(spark, base_dir))


PENDING_BACKLOG_BY_DAY_SQL = f"""
SELECT post_date, count(*) AS n_rows, count(*) FILTER (WHERE {PENDING_SQL}) AS n_pending,
       count(*) FILTER (WHERE {SCORED_SQL}) AS n_scored,
       min(post_time) FILTER (WHERE {PENDING_SQL}) AS oldest_pending
FROM post_table WHERE subreddit IS NOT NULL GROUP BY post_date
"""


def scoring_latency_by_day(spark, base_dir):
    """Per day how long posts waited between being posted and being scored."""
    return reports.scoring_latency_by_day(tables.post_table(spark, base_dir))


SCORING_LATENCY_BY_DAY_SQL = f"""
WITH l AS (SELECT post_date, CAST(trunc((epoch_us(last_checked) - epoch_us(post_time)) / 1000000) AS BIGINT) AS lat
           FROM post_table WHERE subreddit IS NOT NULL AND {SCORED_SQL} AND last_checked IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY post_date ORDER BY lat) AS rn,
             count(*) OVER (PARTITION BY post_date) AS n FROM l)
SELECT post_date, max(n) AS n_scored, min(lat) FILTER (WHERE rn * 2 >= n) AS p50_seconds,
       min(lat) FILTER (WHERE rn * 10 >= 9 * n) AS p90_seconds, max(lat) AS max_seconds
FROM r GROUP BY post_date
"""


def key_second_collisions(spark, base_dir):
    """Seconds shared by several stored posts under the whole-second time key."""
    return reports.key_second_collisions(tables.post_table(spark, base_dir))


KEY_SECOND_COLLISIONS_SQL = f"""
SELECT post_time, {utc_date_sql('post_time')} AS post_date, count(DISTINCT post_id) AS n_posts,
       list_sort(list_distinct(list(post_id))) AS post_ids
FROM post_table WHERE subreddit IS NOT NULL GROUP BY post_time HAVING count(DISTINCT post_id) >= 2
"""


def community_activity_hourly(spark, base_dir):
    """Stored posts per community and UTC hour, with self posts and authors."""
    return reports.community_activity_hourly(tables.post_table(spark, base_dir))


COMMUNITY_ACTIVITY_HOURLY_SQL = """
SELECT subreddit, timezone('UTC', date_trunc('hour', timezone('UTC', post_time))) AS hour_start,
       count(*) AS n_posts, count(*) FILTER (WHERE is_self) AS n_self,
       count(DISTINCT author) FILTER (WHERE author IS NOT NULL AND author <> 'None') AS n_authors
FROM post_table WHERE subreddit IS NOT NULL GROUP BY 1, 2
"""


def approx_score_quantiles(spark, base_dir):
    """p10, p50 and p90 of fake probability per community, within a stated rank error."""
    return reports.approx_score_quantiles(tables.post_table(spark, base_dir))


# --- keyed merges ---------------------------------------------------------------


def apply_score_updates(spark, base_dir, location=None):
    """Merge score updates into the post table by key and write the result
    partitioned by post_date; returns the table as it then reads."""
    location = location or run_location(spark, "apply_score_updates")
    store.load_snapshot(spark, tables.post_table(spark, base_dir), location)
    store.apply_scores(spark, table_ops.valid_score_updates(tables.score_updates(spark, base_dir)), location)
    return store.read_posts(spark, location)


# Score updates with a strictly parsed key time and a usable probability.
VALID_SCORE_UPDATES_SQL = f"""
SELECT post_date, pt AS post_time, post_id, prob_fake, prediction, last_checked FROM (
  SELECT *, {_KEY_TIME_SQL} AS pt FROM score_updates)
WHERE pt IS NOT NULL AND prob_fake IS NOT NULL AND NOT {is_nan_sql('prob_fake')}
"""

APPLY_SCORE_UPDATES_SQL = f"""
WITH v AS ({VALID_SCORE_UPDATES_SQL}),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY post_date, post_time, post_id
                     ORDER BY last_checked DESC, prob_fake DESC, prediction DESC) AS rn FROM v) WHERE rn = 1),
j AS (SELECT p.*, w.prob_fake AS u_p, w.prediction AS u_pred, w.last_checked AS u_lc,
             w.post_id IS NOT NULL AND (NOT {SCORED_SQL.replace('prob_fake', 'p.prob_fake')}
               OR p.last_checked IS NULL OR w.last_checked > p.last_checked
               OR (w.last_checked = p.last_checked AND w.prob_fake > p.prob_fake)) AS take
      FROM post_table p LEFT JOIN w USING (post_date, post_time, post_id))
SELECT post_id, title, subreddit, text, post_date, post_time,
       CASE WHEN take THEN u_p ELSE prob_fake END AS prob_fake,
       CASE WHEN take THEN u_pred ELSE prediction END AS prediction,
       CASE WHEN take THEN u_lc ELSE last_checked END AS last_checked,
       author, url, upvotes, is_self
FROM j
"""


def current_reliability_by_community(spark, base_dir):
    """Community reliability on the post table after pending score updates are merged."""
    merged = table_ops.apply_score_updates(tables.post_table(spark, base_dir),
                                           tables.score_updates(spark, base_dir))
    rel = reliability_by(merged, ["subreddit"])
    pend = (merged.where(F.col("subreddit").isNotNull()).groupBy("subreddit")
            .agg(F.count_if(is_pending("prob_fake")).alias("n_pending")))
    return rel.join(pend, "subreddit").select(
        "subreddit", "n_posts", "n_fake", "fake_rate", "reliability", "n_pending")


CURRENT_RELIABILITY_BY_COMMUNITY_SQL = f"""
WITH m AS ({APPLY_SCORE_UPDATES_SQL})
SELECT subreddit, count(*) FILTER (WHERE {SCORED_SQL}) AS n_posts,
       count(*) FILTER (WHERE {SCORED_SQL} AND prediction = 'Fake') AS n_fake,
       (count(*) FILTER (WHERE {SCORED_SQL} AND prediction = 'Fake'))::DOUBLE
         / count(*) FILTER (WHERE {SCORED_SQL}) AS fake_rate,
       1 - avg(prob_fake::DOUBLE) FILTER (WHERE {SCORED_SQL}) AS reliability,
       count(*) FILTER (WHERE {PENDING_SQL}) AS n_pending
FROM m WHERE subreddit IS NOT NULL GROUP BY subreddit HAVING count(*) FILTER (WHERE {SCORED_SQL}) > 0
"""


def merge_new_posts(spark, base_dir, reset_scores: bool = False, location=None):
    """Upsert decoded stream posts into the post table, keeping earlier scores
    unless ``reset_scores``; returns the table as it then reads."""
    location = location or run_location(spark, "merge_new_posts")
    store.load_snapshot(spark, tables.post_table(spark, base_dir), location)
    messages = decode_messages(tables.post_stream(spark, base_dir))
    incoming = table_ops.ingest_rows(messages)
    store.upsert_posts(spark, incoming, location, reset_scores=reset_scores)
    return store.read_posts(spark, location)


def backfill_posts(spark, base_dir, location=None):
    """Bulk-load landed listings into the post table as pending rows."""
    location = location or run_location(spark, "backfill_posts")
    enabled = enabled_listings(tables.listings(spark, base_dir), tables.communities(spark, base_dir))
    store.upsert_posts(spark, table_ops.backfill_rows(enabled), location)
    return store.read_posts(spark, location)


BACKFILL_POSTS_SQL = """
WITH e AS (
  SELECT l.*, c.subreddit AS canon FROM listings l
  JOIN (SELECT lower(trim(subreddit)) AS subreddit FROM communities WHERE enabled) c
    ON lower(trim(l.subreddit)) = c.subreddit
  WHERE l.id IS NOT NULL AND l.id <> '' AND l.created_utc >= 0 AND l.created_utc < 253402300800),
k AS (SELECT *, to_timestamp(floor(created_utc)) AS pt FROM e),
r AS (SELECT *, row_number() OVER (PARTITION BY CAST(timezone('UTC', pt) AS DATE), pt, id
                                   ORDER BY fetched_at DESC, canon ASC, title, selftext, author, url, score, is_self) AS rn
      FROM k)
SELECT id AS post_id, title, canon AS subreddit, selftext AS text, CAST(timezone('UTC', pt) AS DATE) AS post_date,
       pt AS post_time, CAST(-1.0 AS FLOAT) AS prob_fake, CAST(NULL AS VARCHAR) AS prediction,
       CAST(NULL AS TIMESTAMPTZ) AS last_checked, author, url, score AS upvotes, is_self
FROM r WHERE rn = 1
"""
