"""Reports for early warnings: sources as they were known at the time, and accounts that act together."""

from __future__ import annotations

from credence.operators import foresight as ops
from credence.plans.sql_common import DOMAIN_SQL, SCORED_SQL, STORY_KEY_SQL
from credence.sources import tables


def credibility_at_posting(spark, base_dir):
    """Each post's source, rated only by scores written before the post."""
    return ops.credibility_at_posting(tables.post_table(spark, base_dir))


CREDIBILITY_AT_POSTING_SQL = f"""
WITH d AS (SELECT * FROM (SELECT *, {DOMAIN_SQL} AS domain FROM post_table WHERE subreddit IS NOT NULL) WHERE domain IS NOT NULL),
e AS (SELECT domain, last_checked AS lc, prediction = 'True' AS ok FROM d WHERE {SCORED_SQL} AND last_checked IS NOT NULL),
c AS (SELECT d.post_date, d.post_time, d.post_id, d.domain, count(*) FILTER (WHERE e.domain = d.domain) AS n_known,
             count(*) FILTER (WHERE e.domain = d.domain AND e.ok) AS n_true, count(e.domain) AS n_all, count(*) FILTER (WHERE e.ok) AS true_all
      FROM d LEFT JOIN e ON e.lc < d.post_time GROUP BY ALL)
SELECT post_date, post_time, post_id, domain, n_known, n_true,
       CASE WHEN n_all > 0 THEN (n_true + 10 * true_all::DOUBLE / n_all) / (n_known + 10) END AS credibility
FROM c
"""


def coordinated_authors(spark, base_dir):
    """Pairs of accounts that repeatedly push the same stories within an hour of each other."""
    return ops.coordinated_authors(tables.post_table(spark, base_dir))


COORDINATED_AUTHORS_SQL = f"""
WITH r AS (SELECT * FROM (SELECT author, post_time, {STORY_KEY_SQL} AS story FROM post_table
                          WHERE subreddit IS NOT NULL AND author IS NOT NULL AND author <> 'None') WHERE story IS NOT NULL AND story <> ''),
n AS (SELECT author, count(DISTINCT story) AS n FROM r GROUP BY author),
p AS (SELECT a.author AS author_a, b.author AS author_b, count(DISTINCT a.story) AS n_stories
      FROM r a JOIN r b ON a.story = b.story AND a.author < b.author AND abs(epoch(a.post_time) - epoch(b.post_time)) <= 3600
      GROUP BY 1, 2 HAVING count(DISTINCT a.story) >= 2)
SELECT author_a, author_b, n_stories, x.n AS n_a, y.n AS n_b FROM p JOIN n x ON x.author = author_a JOIN n y ON y.author = author_b
"""
