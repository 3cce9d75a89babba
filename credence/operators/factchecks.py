"""Human fact checks: labels per post, agreement with the classifier,
threshold and calibration reports, reviewer noise and per-domain rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credence.functions.columns import domain_of, fact_check_kind, is_scored
from credence.operators.common import ratio
from credence.operators.reliability import source_credibility

# Thresholds of the sweep: 0.05, 0.10, ..., 0.95.
SWEEP_THRESHOLDS = [round(0.05 * i, 2) for i in range(1, 20)]


def decided_checks(checks: DataFrame) -> DataFrame:
    """Checks with a fake or true verdict (case and surrounding spaces ignored)."""
    return checks.withColumn("kind", fact_check_kind("verdict")).where(F.col("kind").isNotNull())


def fact_check_labels(checks: DataFrame) -> DataFrame:
    """One label per post: the latest decided check (ties: higher check_id),
    with vote counts and whether reviewers disagree."""
    d = decided_checks(checks)
    agg = d.groupBy("post_id").agg(
        F.count(F.lit(1)).alias("n_checks"),
        F.count_if(F.col("kind") == "fake").alias("n_fake_votes"),
        F.max(F.struct("checked_at", "check_id", "kind")).alias("_last"))
    return agg.select(
        "post_id", (F.col("_last.kind") == "fake").alias("is_fake"), "n_checks", "n_fake_votes",
        ((F.col("n_fake_votes") > 0) & (F.col("n_fake_votes") < F.col("n_checks"))).alias("conflict"))


def labelled_pairs(posts: DataFrame, checks: DataFrame) -> DataFrame:
    """Scored stored rows with a Fake/True prediction joined to their label."""
    rows = posts.where(F.col("subreddit").isNotNull() & is_scored("prob_fake")
                       & F.col("prediction").isin("Fake", "True"))
    labels = fact_check_labels(checks).select("post_id", "is_fake")
    return rows.join(labels, "post_id")


def _confusion(called_fake, is_fake):
    return [F.count_if(called_fake & is_fake).alias("tp"),
            F.count_if(called_fake & ~is_fake).alias("fp"),
            F.count_if(~called_fake & ~is_fake).alias("tn"),
            F.count_if(~called_fake & is_fake).alias("fn")]


def classifier_agreement(posts: DataFrame, checks: DataFrame) -> DataFrame:
    """Per community: confusion counts of stored labels against fact-check labels, with precision, recall and accuracy."""
    pairs = labelled_pairs(posts, checks)
    agg = pairs.groupBy("subreddit").agg(*_confusion(F.col("prediction") == "Fake", F.col("is_fake")))
    return agg.select("subreddit", "tp", "fp", "tn", "fn",
                      ratio("tp", F.col("tp") + F.col("fp")).alias("precision"),
                      ratio("tp", F.col("tp") + F.col("fn")).alias("recall"),
                      ratio(F.col("tp") + F.col("tn"),
                            F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn")).alias("accuracy"))


def threshold_sweep(posts: DataFrame, checks: DataFrame, thresholds=None) -> DataFrame:
    """Precision and recall if the fake threshold moved. Each pair is reduced to
    how many thresholds it exceeds, so the data is aggregated in one pass and
    only a (count, label) histogram is expanded per threshold."""
    ts = sorted(thresholds or SWEEP_THRESHOLDS)
    pairs = labelled_pairs(posts, checks)
    p = F.col("prob_fake").cast("double")
    exceeded = sum((F.when(p > F.lit(t), 1).otherwise(0) for t in ts), F.lit(0))
    hist = pairs.groupBy(exceeded.alias("k"), "is_fake").agg(F.count(F.lit(1)).alias("c"))
    grid = hist.select("k", "is_fake", "c",
                       F.explode(F.array(*[F.struct(F.lit(i + 1).alias("i"), F.lit(t).alias("t"))
                                           for i, t in enumerate(ts)])).alias("_t"))
    fake = F.col("k") >= F.col("_t.i")
    agg = grid.groupBy(F.col("_t.t").alias("threshold")).agg(
        F.sum(F.when(fake & F.col("is_fake"), F.col("c")).otherwise(0)).cast("long").alias("tp"),
        F.sum(F.when(fake & ~F.col("is_fake"), F.col("c")).otherwise(0)).cast("long").alias("fp"),
        F.sum(F.when(~fake & F.col("is_fake"), F.col("c")).otherwise(0)).cast("long").alias("fn"),
        F.sum(F.when(~fake & ~F.col("is_fake"), F.col("c")).otherwise(0)).cast("long").alias("tn"))
    return agg.select("threshold", "tp", "fp", "fn", "tn",
                      ratio("tp", F.col("tp") + F.col("fp")).alias("precision"),
                      ratio("tp", F.col("tp") + F.col("fn")).alias("recall"))


def calibration_bins(posts: DataFrame, checks: DataFrame) -> DataFrame:
    """Ten probability bins (1.0 in the last): labelled pairs, mean stated probability and the fact-checked fake share."""
    pairs = labelled_pairs(posts, checks)
    p = F.col("prob_fake").cast("double")
    b = F.least(F.floor(p * 10), F.lit(9)).cast("int")
    return pairs.groupBy(b.alias("bin")).agg(
        F.count(F.lit(1)).alias("n_pairs"), F.avg(p).alias("mean_prob"),
        (F.count_if(F.col("is_fake")) / F.count(F.lit(1))).alias("fake_share"))


def reviewer_disagreement(checks: DataFrame) -> DataFrame:
    """Per reviewer: decided checks, checks on conflicted posts, and checks in
    the minority of their post (fewer than half of its decided checks)."""
    d = decided_checks(checks)
    per_post = d.groupBy("post_id").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("kind") == "fake").alias("_nf"))
    j = d.join(per_post, "post_id")
    same = F.when(F.col("kind") == "fake", F.col("_nf")).otherwise(F.col("_n") - F.col("_nf"))
    conflicted = (F.col("_nf") > 0) & (F.col("_nf") < F.col("_n"))
    return j.groupBy("reviewer").agg(
        F.count(F.lit(1)).alias("n_checks"),
        F.count_if(conflicted).alias("n_on_conflicted"),
        F.count_if(same * 2 < F.col("_n")).alias("n_minority"))


def domain_fact_check_rates(checks: DataFrame) -> DataFrame:
    """Per link domain: decided checks, fake verdicts and their share."""
    d = decided_checks(checks).withColumn("domain", domain_of("url")).where(F.col("domain").isNotNull())
    agg = d.groupBy("domain").agg(F.count(F.lit(1)).alias("n_checks"),
                                  F.count_if(F.col("kind") == "fake").alias("n_fake"))
    return agg.withColumn("fake_share", ratio("n_fake", "n_checks"))


def credibility_vs_fact_checks(posts: DataFrame, checks: DataFrame, k: float = 10.0) -> DataFrame:
    """Model-based credibility beside the fact-checked fake share, per domain present in both, and their gap."""
    cred = source_credibility(posts, k).select("domain", "n_posts", "credibility")
    rates = domain_fact_check_rates(checks).select("domain", "n_checks", "fake_share")
    j = cred.join(rates, "domain")
    return j.select("domain", "n_posts", "credibility", "n_checks", "fake_share",
                    ((1.0 - F.col("fake_share")) - F.col("credibility")).cast("double").alias("gap"))
