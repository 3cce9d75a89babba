"""Jobs that hold the classifier and the domains against human fact checks."""

from __future__ import annotations

from credence.operators import factchecks as ops
from credence.plans.reliability import SOURCE_CREDIBILITY_SQL
from credence.plans.sql_common import SCORED_SQL, URL_DOMAIN_SQL
from credence.sources import tables

_KIND_SQL = ("CASE WHEN lower(trim(verdict)) IN ('false', 'misleading') THEN 'fake' "
             "WHEN lower(trim(verdict)) IN ('true', 'mostly true') THEN 'true' END")
_DECIDED_SQL = f"SELECT *, {_KIND_SQL} AS kind FROM fact_checks WHERE {_KIND_SQL} IS NOT NULL"


def fact_check_labels(spark, base_dir):
    """One fake-or-true label per checked post, noting reviewer disagreement."""
    return ops.fact_check_labels(tables.fact_checks(spark, base_dir))


FACT_CHECK_LABELS_SQL = f"""
WITH d AS ({_DECIDED_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY checked_at DESC, check_id DESC) AS rn,
             count(*) OVER (PARTITION BY post_id) AS n_checks,
             count(*) FILTER (WHERE kind = 'fake') OVER (PARTITION BY post_id) AS n_fake_votes FROM d)
SELECT post_id, kind = 'fake' AS is_fake, n_checks, n_fake_votes,
       n_fake_votes > 0 AND n_fake_votes < n_checks AS conflict
FROM r WHERE rn = 1
"""

_PAIRS_SQL = f"""
SELECT p.*, l.is_fake FROM post_table p JOIN ({FACT_CHECK_LABELS_SQL}) l USING (post_id)
WHERE p.subreddit IS NOT NULL AND {SCORED_SQL.replace('prob_fake', 'p.prob_fake')}
  AND p.prediction IN ('Fake', 'True')
"""


def classifier_agreement(spark, base_dir):
    """Stored classifier labels against fact-check labels, per community."""
    return ops.classifier_agreement(tables.post_table(spark, base_dir), tables.fact_checks(spark, base_dir))


CLASSIFIER_AGREEMENT_SQL = f"""
WITH c AS (SELECT subreddit,
                  count(*) FILTER (WHERE prediction = 'Fake' AND is_fake) AS tp,
                  count(*) FILTER (WHERE prediction = 'Fake' AND NOT is_fake) AS fp,
                  count(*) FILTER (WHERE prediction = 'True' AND NOT is_fake) AS tn,
                  count(*) FILTER (WHERE prediction = 'True' AND is_fake) AS fn
           FROM ({_PAIRS_SQL}) GROUP BY subreddit)
SELECT subreddit, tp, fp, tn, fn, tp::DOUBLE / nullif(tp + fp, 0) AS precision,
       tp::DOUBLE / nullif(tp + fn, 0) AS recall, (tp + tn)::DOUBLE / nullif(tp + fp + tn + fn, 0) AS accuracy
FROM c
"""


def threshold_sweep(spark, base_dir):
    """Precision and recall against fact checks at thresholds 0.05 to 0.95."""
    return ops.threshold_sweep(tables.post_table(spark, base_dir), tables.fact_checks(spark, base_dir))


THRESHOLD_SWEEP_SQL = f"""
WITH t AS (SELECT round(0.05 * i, 2)::DOUBLE AS threshold FROM range(1, 20) r(i)),
c AS (SELECT threshold,
             count(*) FILTER (WHERE prob_fake::DOUBLE > threshold AND is_fake) AS tp,
             count(*) FILTER (WHERE prob_fake::DOUBLE > threshold AND NOT is_fake) AS fp,
             count(*) FILTER (WHERE prob_fake::DOUBLE <= threshold AND is_fake) AS fn,
             count(*) FILTER (WHERE prob_fake::DOUBLE <= threshold AND NOT is_fake) AS tn
      FROM t, ({_PAIRS_SQL}) GROUP BY threshold)
SELECT threshold, tp, fp, fn, tn, tp::DOUBLE / nullif(tp + fp, 0) AS precision,
       tp::DOUBLE / nullif(tp + fn, 0) AS recall
FROM c
"""


def calibration_bins(spark, base_dir):
    """Stated fake probability against the fact-checked fake share, in ten bins."""
    return ops.calibration_bins(tables.post_table(spark, base_dir), tables.fact_checks(spark, base_dir))


CALIBRATION_BINS_SQL = f"""
SELECT CAST(least(floor(prob_fake::DOUBLE * 10), 9) AS INTEGER) AS bin, count(*) AS n_pairs,
       avg(prob_fake::DOUBLE) AS mean_prob, (count(*) FILTER (WHERE is_fake))::DOUBLE / count(*) AS fake_share
FROM ({_PAIRS_SQL}) GROUP BY 1
"""


def reviewer_disagreement(spark, base_dir):
    """How often each reviewer checks conflicted posts and is outvoted."""
    return ops.reviewer_disagreement(tables.fact_checks(spark, base_dir))


REVIEWER_DISAGREEMENT_SQL = f"""
WITH d AS ({_DECIDED_SQL}),
p AS (SELECT post_id, count(*) AS n, count(*) FILTER (WHERE kind = 'fake') AS nf FROM d GROUP BY post_id)
SELECT reviewer, count(*) AS n_checks, count(*) FILTER (WHERE nf > 0 AND nf < n) AS n_on_conflicted,
       count(*) FILTER (WHERE 2 * (CASE WHEN kind = 'fake' THEN nf ELSE n - nf END) < n) AS n_minority
FROM d JOIN p USING (post_id) GROUP BY reviewer
"""


def domain_fact_check_rates(spark, base_dir):
    """Per domain the share of fact-checked links found fake."""
    return ops.domain_fact_check_rates(tables.fact_checks(spark, base_dir))


DOMAIN_FACT_CHECK_RATES_SQL = f"""
WITH d AS (SELECT *, {URL_DOMAIN_SQL} AS domain FROM ({_DECIDED_SQL}))
SELECT domain, count(*) AS n_checks, count(*) FILTER (WHERE kind = 'fake') AS n_fake,
       (count(*) FILTER (WHERE kind = 'fake'))::DOUBLE / count(*) AS fake_share
FROM d WHERE domain IS NOT NULL GROUP BY domain
"""


def credibility_vs_fact_checks(spark, base_dir):
    """Model-based domain credibility beside the fact-checked fake share."""
    return ops.credibility_vs_fact_checks(tables.post_table(spark, base_dir), tables.fact_checks(spark, base_dir))


CREDIBILITY_VS_FACT_CHECKS_SQL = f"""
SELECT c.domain, c.n_posts, c.credibility, r.n_checks, r.fake_share, (1 - r.fake_share) - c.credibility AS gap
FROM ({SOURCE_CREDIBILITY_SQL}) c JOIN ({DOMAIN_FACT_CHECK_RATES_SQL}) r USING (domain)
"""
