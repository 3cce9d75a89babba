"""Collector jobs and listing reports over landed community listings."""

from __future__ import annotations

import hashlib

from credence.operators import listings as ops
from credence.operators.collector import emit_new_posts
from credence.plans.sql_common import DOMAIN_SQL
from credence.session import job_dir
from credence.sources import tables
from credence.sources.feed import read_feed


def _enabled(spark, base_dir, keep_limit=False, only=None):
    return ops.enabled_listings(tables.listings(spark, base_dir), tables.communities(spark, base_dir),
                                only=only, keep_limit=keep_limit)


# Listing rows of enabled communities with the canonical name and post limit.
_ENABLED_SQL = """
SELECT l.id, l.title, l.author, c.subreddit, l.score, l.url, l.created_utc, l.selftext,
       l.is_self, l.fetched_at, c.post_limit
FROM listings l JOIN (SELECT lower(trim(subreddit)) AS subreddit, post_limit FROM communities
                      WHERE enabled) c
  ON lower(trim(l.subreddit)) = c.subreddit
"""


def read_feed_job(spark, base_dir, communities=None):
    """Landed listings of the enabled communities with the declared listing schema."""
    return read_feed(spark, tables.table_path(base_dir, "listings"),
                     tables.communities(spark, base_dir), only=communities)


READ_FEED_SQL = f"""
SELECT id, title, author, subreddit, score, url, created_utc, selftext, is_self, fetched_at
FROM ({_ENABLED_SQL})
"""


def normalize_listings(spark, base_dir):
    """Listing rows as the nine post message fields."""
    return ops.normalize_listings(tables.listings(spark, base_dir))


NORMALIZE_LISTINGS_SQL = """
SELECT id, title, coalesce(author, 'None') AS author, subreddit, score AS upvotes, url,
       created_utc, selftext AS text, is_self
FROM listings
"""


def newest_per_community(spark, base_dir, n=None):
    """The newest posts of each poll, as the listing request with its limit returns them."""
    return ops.newest_per_community(_enabled(spark, base_dir, keep_limit=True), n)


NEWEST_PER_COMMUNITY_SQL = f"""
WITH p AS (SELECT subreddit, fetched_at, id, max(created_utc) AS created_utc,
                  max(post_limit) AS post_limit
           FROM ({_ENABLED_SQL}) GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY subreddit, fetched_at
                                   ORDER BY created_utc DESC NULLS LAST, id DESC) AS rank FROM p)
SELECT subreddit, fetched_at, id, created_utc, CAST(rank AS INTEGER) AS rank
FROM r WHERE rank <= post_limit
"""


def first_sightings(spark, base_dir):
    """Each post's first sighting across polls of enabled communities."""
    return ops.first_sightings(_enabled(spark, base_dir))


FIRST_SIGHTINGS_SQL = f"""
WITH e AS ({_ENABLED_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at, subreddit,
                                   score DESC NULLS LAST) AS rn,
             count(DISTINCT subreddit || '|' || CAST(fetched_at AS VARCHAR)) OVER (PARTITION BY id) AS n_polls
      FROM e)
SELECT id, subreddit, fetched_at, score, created_utc, n_polls FROM r WHERE rn = 1
"""


def collect_new_posts(spark, base_dir, messages_path=None, state_path=None):
    """The collector: one outgoing JSON message per new post. Messages go to a
    folder (or a topic) and emitted ids are remembered, so later runs never
    emit them again; a rerun over the same listings returns the same rows."""
    candidates = ops.collect_new_posts(_enabled(spark, base_dir, keep_limit=True))
    tag = hashlib.sha1(base_dir.encode()).hexdigest()[:12]
    state_path = state_path or job_dir(spark, "collector", tag, "emitted")
    messages_path = messages_path or job_dir(spark, "collector", tag, "messages")
    return emit_new_posts(spark, candidates, state_path, messages_path)


COLLECT_NEW_POSTS_SQL = f"""
WITH e AS (SELECT DISTINCT * FROM ({_ENABLED_SQL})),
k AS (SELECT *, row_number() OVER (PARTITION BY subreddit, fetched_at
                                   ORDER BY created_utc DESC NULLS LAST, id DESC) AS rn FROM e),
f AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at, subreddit) AS first_rn
      FROM k WHERE rn <= post_limit)
SELECT id, title, coalesce(author, 'None') AS author, subreddit, score AS upvotes, url,
       created_utc, selftext AS text, is_self, fetched_at
FROM f WHERE first_rn = 1
"""


def vote_trajectories(spark, base_dir):
    """Each post's votes across the polls that saw it."""
    return ops.vote_trajectories(tables.listings(spark, base_dir))


VOTE_TRAJECTORIES_SQL = """
WITH a AS (SELECT id, count(DISTINCT subreddit || '|' || CAST(fetched_at AS VARCHAR)) AS n_polls,
                  min(fetched_at) AS first_seen, max(fetched_at) AS last_seen, max(score) AS max_score
           FROM listings GROUP BY id)
SELECT a.id, a.n_polls, a.first_seen, a.last_seen,
       (SELECT max(score) FROM listings l WHERE l.id = a.id AND l.fetched_at = a.first_seen) AS first_score,
       (SELECT max(score) FROM listings l WHERE l.id = a.id AND l.fetched_at = a.last_seen) AS last_score,
       a.max_score
FROM a
"""


def selftext_edits(spark, base_dir):
    """Posts whose body changed between polls."""
    return ops.selftext_edits(tables.listings(spark, base_dir))


SELFTEXT_EDITS_SQL = """
WITH r AS (SELECT id, fetched_at, selftext FROM listings WHERE selftext IS NOT NULL),
a AS (SELECT id, count(DISTINCT selftext) AS n_versions, min(fetched_at) AS first_seen
      FROM r GROUP BY id HAVING count(DISTINCT selftext) >= 2),
o AS (SELECT a.*, (SELECT min(selftext) FROM r WHERE r.id = a.id AND r.fetched_at = a.first_seen)
                  AS original FROM a)
SELECT o.id, o.n_versions, o.first_seen,
       (SELECT min(fetched_at) FROM r WHERE r.id = o.id AND r.selftext <> o.original) AS first_edit
FROM o
"""


def crossposted_ids(spark, base_dir):
    """Post ids listed under more than one community."""
    return ops.crossposted_ids(tables.listings(spark, base_dir))


CROSSPOSTED_IDS_SQL = """
SELECT id, list_sort(list_distinct(list(lower(trim(subreddit))))) AS communities, count(*) AS n_rows
FROM listings GROUP BY id HAVING count(DISTINCT lower(trim(subreddit))) >= 2
"""


def late_arrivals_by_day(spark, base_dir):
    """Per creation day how late posts were first seen."""
    return ops.late_arrivals_by_day(tables.listings(spark, base_dir))


LATE_ARRIVALS_BY_DAY_SQL = """
WITH p AS (SELECT id, min(created_utc) AS created, min(fetched_at) AS first
           FROM listings WHERE created_utc IS NOT NULL GROUP BY id),
q AS (SELECT *, epoch_us(first) / 1e6 - created AS lag,
             CASE WHEN created >= 0 AND created < 253402300800
                  THEN DATE '1970-01-01' + CAST(floor(created / 86400) AS INTEGER) END AS day
      FROM p)
SELECT day, count(*) AS n_posts, count(*) FILTER (WHERE lag > 86400) AS n_late,
       count(*) FILTER (WHERE CAST(timezone('UTC', first) AS DATE) > day) AS n_next_day,
       max(lag) AS max_lag_seconds
FROM q GROUP BY day
"""


def author_activity(spark, base_dir):
    """A profile of every author in the landed listings."""
    return ops.author_activity(tables.listings(spark, base_dir))


AUTHOR_ACTIVITY_SQL = f"""
SELECT author, count(DISTINCT id) AS n_posts, count(DISTINCT lower(trim(subreddit))) AS n_communities,
       count(DISTINCT {DOMAIN_SQL}) AS n_domains, min(created_utc) AS first_created,
       max(created_utc) AS last_created
FROM listings WHERE author IS NOT NULL GROUP BY author
"""


def community_author_overlap(spark, base_dir):
    """How much the author populations of each pair of communities overlap."""
    return ops.community_author_overlap(_enabled(spark, base_dir), tables.communities(spark, base_dir))


COMMUNITY_AUTHOR_OVERLAP_SQL = f"""
WITH pa AS (SELECT DISTINCT subreddit, author FROM ({_ENABLED_SQL}) WHERE author IS NOT NULL),
names AS (SELECT DISTINCT lower(trim(subreddit)) AS subreddit FROM communities WHERE enabled),
sz AS (SELECT n.subreddit, count(pa.author) AS n FROM names n LEFT JOIN pa USING (subreddit) GROUP BY 1),
sh AS (SELECT x.subreddit AS a, y.subreddit AS b, count(*) AS n_shared
       FROM pa x JOIN pa y ON x.author = y.author AND x.subreddit < y.subreddit GROUP BY 1, 2)
SELECT s1.subreddit AS community_a, s2.subreddit AS community_b, s1.n AS n_a, s2.n AS n_b,
       coalesce(sh.n_shared, 0) AS n_shared,
       coalesce(sh.n_shared, 0)::DOUBLE / (s1.n + s2.n - coalesce(sh.n_shared, 0)) AS jaccard
FROM sz s1 JOIN sz s2 ON s1.subreddit < s2.subreddit
LEFT JOIN sh ON sh.a = s1.subreddit AND sh.b = s2.subreddit
WHERE s1.n + s2.n > 0
"""


def approx_distinct_authors(spark, base_dir):
    """Distinct authors per enabled community from a small-memory sketch."""
    return ops.approx_distinct_authors(_enabled(spark, base_dir))


# Exact counts the sketch is held to (within 5%).
EXACT_DISTINCT_AUTHORS_SQL = f"""
SELECT subreddit, count(DISTINCT author) AS exact_authors, count(*) AS n_rows
FROM ({_ENABLED_SQL}) GROUP BY subreddit
"""


def approx_heavy_domains(spark, base_dir):
    """Domains that account for at least one percent of link listings."""
    return ops.approx_heavy_domains(tables.listings(spark, base_dir))


APPROX_HEAVY_DOMAINS_SQL = f"""
WITH d AS (SELECT {DOMAIN_SQL} AS domain FROM listings),
c AS (SELECT domain, count(*) AS approx_rows FROM d WHERE domain IS NOT NULL GROUP BY 1),
n AS (SELECT sum(approx_rows) AS n FROM c)
SELECT domain, approx_rows, approx_rows / n AS share FROM c, n WHERE approx_rows >= 0.01 * n
"""
