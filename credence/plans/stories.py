"""Story jobs: spread, virality, first reporters, near duplicates, clusters,
and trust propagation between authors and domains."""

from __future__ import annotations

from credence.operators import graph
from credence.operators import stories as ops
from credence.plans.sql_common import DOMAIN_SQL, STORY_KEY_SQL
from credence.sources import tables

STORY_ROWS_SQL = f"""
SELECT * FROM (SELECT *, {STORY_KEY_SQL} AS story_key, {DOMAIN_SQL} AS domain FROM post_table
               WHERE subreddit IS NOT NULL) WHERE story_key IS NOT NULL
"""


def story_spread(spark, base_dir):
    """How many posts, domains and communities carried each story, over what span."""
    return ops.story_spread(tables.post_table(spark, base_dir))


STORY_SPREAD_SQL = f"""
SELECT story_key, count(*) AS n_posts, count(DISTINCT domain) AS n_domains,
       count(DISTINCT subreddit) AS n_communities, min(post_time) AS first_post, max(post_time) AS last_post,
       CAST(epoch(max(post_time)) - epoch(min(post_time)) AS BIGINT) AS span_seconds
FROM ({STORY_ROWS_SQL}) GROUP BY story_key
"""


def viral_stories(spark, base_dir):
    """The ten stories carried by the most distinct domains."""
    return ops.viral_stories(tables.post_table(spark, base_dir))


VIRAL_STORIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n_domains DESC, n_posts DESC, story_key ASC) AS INTEGER) AS rank,
       story_key, n_domains, n_posts, first_post
FROM ({STORY_SPREAD_SQL}) ORDER BY rank LIMIT 10
"""


def story_first_reporters(spark, base_dir):
    """For stories on several domains, who carried it first and how soon others followed."""
    return ops.story_first_reporters(tables.post_table(spark, base_dir))


STORY_FIRST_REPORTERS_SQL = f"""
WITH f AS (SELECT story_key, domain, min(post_time) AS t FROM ({STORY_ROWS_SQL})
           WHERE domain IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY story_key ORDER BY t, domain) AS rn,
             count(*) OVER (PARTITION BY story_key) AS n FROM f)
SELECT h.story_key, h.domain AS first_domain, h.t AS first_post, h.n AS n_domains,
       CAST(epoch(m.t) - epoch(h.t) AS BIGINT) AS median_follow_seconds
FROM r h JOIN r m ON h.story_key = m.story_key AND m.rn = h.n // 2 + 1
WHERE h.rn = 1 AND h.n >= 2
"""


def near_duplicate_titles(spark, base_dir):
    """Pairs of distinct story keys with nearly the same wording (Jaccard >= 0.8)."""
    return ops.near_duplicate_titles(tables.post_table(spark, base_dir))


def story_components(spark, base_dir):
    """Connected story clusters linked by shared story keys or identical links."""
    return ops.story_components(tables.post_table(spark, base_dir))


def trust_propagation(spark, base_dir, iterations: int = 20):
    """Authors and domains rated by each other's record, 20 rounds of propagation."""
    return graph.trust_propagation(tables.post_table(spark, base_dir), iterations)


def story_lifecycle(spark, base_dir):
    """Per story the hours from first post to peak hourly volume and to the last post."""
    return ops.story_lifecycle(tables.post_table(spark, base_dir))


STORY_LIFECYCLE_SQL = f"""
WITH r AS (SELECT story_key, post_time, CAST(floor(epoch(post_time) / 3600) AS BIGINT) AS h
           FROM ({STORY_ROWS_SQL})),
hc AS (SELECT story_key, h, count(*) AS c FROM r GROUP BY 1, 2),
pk AS (SELECT story_key, h AS peak FROM (
         SELECT *, row_number() OVER (PARTITION BY story_key ORDER BY c DESC, h ASC) AS rn FROM hc)
       WHERE rn = 1),
sp AS (SELECT story_key, count(*) AS n_posts, min(post_time) AS first_post, max(post_time) AS last_post
       FROM r GROUP BY 1)
SELECT sp.story_key, n_posts, first_post, last_post, to_timestamp(peak * 3600) AS peak_hour,
       peak - CAST(floor(epoch(first_post) / 3600) AS BIGINT) AS hours_to_peak,
       (epoch(last_post) - epoch(first_post)) / 3600.0 AS hours_to_last
FROM sp JOIN pk USING (story_key)
"""
