"""Reliability reports: by community, author, domain, period and their breakdowns,
source credibility, cross-verification and per-post trust scores."""

from __future__ import annotations

from credence.operators import reliability as rel
from credence.plans.sql_common import (
    DOMAIN_SQL, RELIABILITY_AGGS, SCORED_SQL, STORY_KEY_SQL, utc_date_sql,
)
from credence.sources import tables


def reliability_by_community(spark, base_dir, posts=None):
    """How reliable the news shared in each community is, from stored scores."""
    return rel.reliability_by_community(posts if posts is not None else tables.post_table(spark, base_dir))


RELIABILITY_BY_COMMUNITY_SQL = f"""
SELECT subreddit, {RELIABILITY_AGGS}
FROM post_table WHERE subreddit IS NOT NULL AND {SCORED_SQL}
GROUP BY subreddit
"""


def reliability_by_author(spark, base_dir, min_posts: int = 1):
    """How reliable each author's shared news is, deleted authors left out."""
    return rel.reliability_by_author(tables.post_table(spark, base_dir), min_posts)


RELIABILITY_BY_AUTHOR_SQL = f"""
SELECT author, {RELIABILITY_AGGS}
FROM post_table WHERE subreddit IS NOT NULL AND {SCORED_SQL}
  AND author IS NOT NULL AND author <> 'None'
GROUP BY author
"""


def reliability_by_domain(spark, base_dir, min_posts: int = 1):
    """How reliable the news from each linked domain is."""
    return rel.reliability_by_domain(tables.post_table(spark, base_dir), min_posts)


RELIABILITY_BY_DOMAIN_SQL = f"""
SELECT domain, {RELIABILITY_AGGS}
FROM (SELECT *, {DOMAIN_SQL} AS domain FROM post_table)
WHERE subreddit IS NOT NULL AND {SCORED_SQL} AND domain IS NOT NULL
GROUP BY domain
"""


def reliability_by_period(spark, base_dir, grain: str = "day"):
    """How reliable shared news was per UTC hour, day, week or month."""
    return rel.reliability_by_period(tables.post_table(spark, base_dir), grain)


RELIABILITY_BY_PERIOD_SQL = f"""
SELECT timezone('UTC', date_trunc('day', timezone('UTC', post_time))) AS period_start, {RELIABILITY_AGGS}
FROM post_table WHERE subreddit IS NOT NULL AND {SCORED_SQL}
GROUP BY 1
"""


def community_daily_reliability(spark, base_dir):
    """Each community's reliability per UTC day of posting, for trend charts."""
    return rel.community_daily_reliability(tables.post_table(spark, base_dir))


COMMUNITY_DAILY_RELIABILITY_SQL = f"""
SELECT subreddit, {utc_date_sql('post_time')} AS day, {RELIABILITY_AGGS}
FROM post_table WHERE subreddit IS NOT NULL AND {SCORED_SQL}
GROUP BY 1, 2
"""


def community_domain_reliability(spark, base_dir):
    """Community reliability broken down by news domain."""
    return rel.community_domain_reliability(tables.post_table(spark, base_dir))


COMMUNITY_DOMAIN_RELIABILITY_SQL = f"""
SELECT subreddit, domain, {RELIABILITY_AGGS}
FROM (SELECT *, {DOMAIN_SQL} AS domain FROM post_table)
WHERE subreddit IS NOT NULL AND {SCORED_SQL} AND domain IS NOT NULL
GROUP BY 1, 2
"""


def top_fake_authors_per_community(spark, base_dir, n: int = 5):
    """Per community the authors who shared the most posts labelled fake."""
    return rel.top_fake_authors_per_community(tables.post_table(spark, base_dir), n)


TOP_FAKE_AUTHORS_PER_COMMUNITY_SQL = f"""
SELECT subreddit, rank, author, n_fake, n_posts FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY subreddit
                 ORDER BY n_fake DESC, n_posts ASC, author ASC) AS INTEGER) AS rank
  FROM (SELECT subreddit, author, count(*) AS n_posts,
               count(*) FILTER (WHERE prediction = 'Fake') AS n_fake
        FROM post_table WHERE subreddit IS NOT NULL AND {SCORED_SQL}
          AND author IS NOT NULL AND author <> 'None'
        GROUP BY 1, 2) WHERE n_fake > 0)
WHERE rank <= 5
"""


def source_credibility(spark, base_dir, k: float = 10.0):
    """Each domain's share of posts judged true, shrunk toward the overall share."""
    return rel.source_credibility(tables.post_table(spark, base_dir), k)


SOURCE_CREDIBILITY_SQL = f"""
WITH d AS (
  SELECT domain, count(*) AS n_posts, count(*) FILTER (WHERE prediction = 'True') AS n_true
  FROM (SELECT *, {DOMAIN_SQL} AS domain FROM post_table)
  WHERE subreddit IS NOT NULL AND {SCORED_SQL} AND domain IS NOT NULL GROUP BY 1),
g AS (SELECT sum(n_true)::DOUBLE / sum(n_posts) AS g FROM d)
SELECT domain, n_posts, n_true, (n_true + 10 * g) / (n_posts + 10) AS credibility FROM d, g
"""


def top_unreliable_domains(spark, base_dir, min_posts: int = 20, n: int = 20):
    """The least credible domains among those with enough scored posts."""
    return rel.top_unreliable_domains(tables.post_table(spark, base_dir), min_posts, n)


TOP_UNRELIABLE_DOMAINS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY credibility ASC, n_posts DESC, domain ASC) AS INTEGER) AS rank,
       domain, n_posts, credibility
FROM ({SOURCE_CREDIBILITY_SQL}) WHERE n_posts >= 20
ORDER BY rank LIMIT 20
"""

# Rows with a story and a domain, with epoch seconds.
_STORY_ROWS_SQL = f"""
SELECT *, epoch(post_time)::BIGINT AS t FROM (
  SELECT *, {STORY_KEY_SQL} AS story_key, {DOMAIN_SQL} AS domain FROM post_table
  WHERE subreddit IS NOT NULL)
WHERE story_key IS NOT NULL AND domain IS NOT NULL
"""

# Brute force: for each row, the other domains of its story within 24 hours.
CROSS_VERIFY_POSTS_SQL = f"""
WITH r AS ({_STORY_ROWS_SQL}),
pts AS (SELECT DISTINCT story_key, domain, t FROM r),
ans AS (
  SELECT a.story_key, a.domain, a.t,
         count(DISTINCT b.domain) FILTER (WHERE b.domain <> a.domain) AS n_other_domains
  FROM pts a JOIN pts b ON a.story_key = b.story_key AND abs(a.t - b.t) <= 86400
  GROUP BY 1, 2, 3)
SELECT r.post_date, r.post_time, r.post_id, r.story_key, r.domain, ans.n_other_domains,
       ans.n_other_domains >= 1 AS corroborated
FROM r JOIN ans USING (story_key, domain, t)
"""


def cross_verify_posts(spark, base_dir, hours: float = 24):
    """Whether other domains carried the same story within ``hours`` of each post."""
    return rel.cross_verify_posts(tables.post_table(spark, base_dir), hours)


def corroboration_by_community(spark, base_dir, hours: float = 24):
    """Per community the share of story posts other domains corroborate."""
    return rel.corroboration_by_community(tables.post_table(spark, base_dir), hours)


CORROBORATION_BY_COMMUNITY_SQL = f"""
WITH cv AS ({CROSS_VERIFY_POSTS_SQL}),
j AS (SELECT cv.corroborated, p.subreddit, p.prob_fake FROM cv JOIN post_table p
      USING (post_date, post_time, post_id) WHERE p.subreddit IS NOT NULL)
SELECT subreddit, count(*) AS n_story_posts, count(*) FILTER (WHERE corroborated) AS n_corroborated,
       (count(*) FILTER (WHERE corroborated))::DOUBLE / count(*) AS corroboration_rate,
       1 - avg(prob_fake::DOUBLE) FILTER (WHERE corroborated AND {SCORED_SQL}) AS reliability_corroborated,
       1 - avg(prob_fake::DOUBLE) FILTER (WHERE NOT corroborated AND {SCORED_SQL}) AS reliability_uncorroborated
FROM j GROUP BY subreddit
"""


def post_trust_scores(spark, base_dir, weights=(1.0, 1.0, 1.0)):
    """One trust score per post from its model score, domain credibility and corroboration."""
    return rel.post_trust_scores(tables.post_table(spark, base_dir), weights)


POST_TRUST_SCORES_SQL = f"""
WITH p AS (SELECT post_date, post_time, post_id, {DOMAIN_SQL} AS domain,
                  CASE WHEN {SCORED_SQL} THEN 1 - prob_fake::DOUBLE END AS s_model
           FROM post_table WHERE subreddit IS NOT NULL),
c AS (SELECT domain, credibility AS s_source FROM ({SOURCE_CREDIBILITY_SQL})),
x AS (SELECT DISTINCT post_date, post_time, post_id, corroborated::INTEGER::DOUBLE AS s_cross
      FROM ({CROSS_VERIFY_POSTS_SQL})),
j AS (SELECT p.post_date, p.post_time, p.post_id, s_model, s_source, s_cross
      FROM p LEFT JOIN c USING (domain) LEFT JOIN x USING (post_date, post_time, post_id))
SELECT post_date, post_time, post_id,
       CAST((s_model IS NOT NULL)::INT + (s_source IS NOT NULL)::INT + (s_cross IS NOT NULL)::INT AS INTEGER) AS n_signals,
       (coalesce(s_model, 0) + coalesce(s_source, 0) + coalesce(s_cross, 0))
         / nullif((s_model IS NOT NULL)::INT + (s_source IS NOT NULL)::INT + (s_cross IS NOT NULL)::INT, 0) AS trust_score
FROM j
"""


def domain_weekly_reliability(spark, base_dir):
    """Each news domain's reliability per UTC week, to see sources drift."""
    return rel.domain_weekly_reliability(tables.post_table(spark, base_dir))


DOMAIN_WEEKLY_RELIABILITY_SQL = f"""
SELECT domain, timezone('UTC', date_trunc('week', timezone('UTC', post_time))) AS week_start, {RELIABILITY_AGGS}
FROM (SELECT *, {DOMAIN_SQL} AS domain FROM post_table)
WHERE subreddit IS NOT NULL AND {SCORED_SQL} AND domain IS NOT NULL
GROUP BY 1, 2
"""


def author_domain_concentration(spark, base_dir):
    """How concentrated each author's links are on one news domain."""
    return rel.author_domain_concentration(tables.post_table(spark, base_dir))


AUTHOR_DOMAIN_CONCENTRATION_SQL = f"""
WITH per AS (SELECT author, domain, count(*) AS c
             FROM (SELECT *, {DOMAIN_SQL} AS domain FROM post_table)
             WHERE subreddit IS NOT NULL AND author IS NOT NULL AND author <> 'None' AND domain IS NOT NULL
             GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY author ORDER BY c DESC, domain ASC) AS rn,
             sum(c) OVER (PARTITION BY author) AS n, count(*) OVER (PARTITION BY author) AS nd FROM per)
SELECT author, CAST(n AS BIGINT) AS n_posts, nd AS n_domains, domain AS top_domain, c::DOUBLE / n AS top_share
FROM r WHERE rn = 1
"""


def community_source_mix(spark, base_dir):
    """Per community and week, the share of linked posts from the ten least credible domains."""
    return rel.community_source_mix(tables.post_table(spark, base_dir))


COMMUNITY_SOURCE_MIX_SQL = f"""
WITH low AS (SELECT domain FROM ({TOP_UNRELIABLE_DOMAINS_SQL.replace('LIMIT 20', 'LIMIT 10')})),
r AS (SELECT subreddit, timezone('UTC', date_trunc('week', timezone('UTC', post_time))) AS week_start,
             {DOMAIN_SQL} AS domain FROM post_table WHERE subreddit IS NOT NULL)
SELECT subreddit, week_start, count(*) AS n_posts, count(low.domain) AS n_low,
       count(low.domain)::DOUBLE / count(*) AS low_share
FROM r LEFT JOIN low USING (domain) WHERE r.domain IS NOT NULL GROUP BY 1, 2
"""
