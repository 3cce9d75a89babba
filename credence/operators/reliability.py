"""Reliability, credibility and corroboration reports over stored posts.

Shared rules: rows with a null subreddit are score-only leftovers and are
ignored; only scored rows (prob_fake a number of at least 0) enter counts and
means, so the -1.0 pending sentinel never reaches an average; every stored
row counts, so an id stored under two times counts twice.

All reports are grouped aggregations with map-side partial aggregation, so a
hot group (one community or one bot author holding a large share of rows) is
reduced on every partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from credence.functions.columns import (
    domain_of, is_real_author, is_scored, story_key, utc_date, utc_period_start,
)
from credence.operators.common import rank_top, ratio, scalar
from credence.operators.windows import prefix_sum_by_time, prev_next_in_time


def stored_posts(posts: DataFrame) -> DataFrame:
    """Rows that are posts, not score-only leftovers."""
    return posts.where(F.col("subreddit").isNotNull())


def scored_posts(posts: DataFrame) -> DataFrame:
    """Stored rows with a score."""
    # prob_fake >= 0 is pushed to the Parquet scan; the NaN test runs after it.
    return stored_posts(posts).where((F.col("prob_fake") >= 0) & is_scored("prob_fake"))


def with_domain(df: DataFrame) -> DataFrame:
    """Add ``domain``: the news domain of the row's link (null for self posts)."""
    return df.withColumn("domain", domain_of("url", "is_self"))


def reliability_by(df: DataFrame, keys: list) -> DataFrame:
    """n_posts, n_fake, fake_rate and reliability = 1 - mean(prob_fake) per key,
    over scored rows only; groups without scored rows are absent."""
    agg = (scored_posts(df).groupBy(*keys)
           .agg(F.count(F.lit(1)).alias("n_posts"),
                F.count_if(F.col("prediction") == "Fake").alias("n_fake"),
                F.avg(F.col("prob_fake").cast("double")).alias("_mean")))
    return (agg.withColumn("fake_rate", ratio("n_fake", "n_posts"))
            .withColumn("reliability", 1.0 - F.col("_mean")).drop("_mean"))


def reliability_by_community(posts: DataFrame) -> DataFrame:
    """Reliability per community."""
    return reliability_by(posts, ["subreddit"]).select(
        "subreddit", "n_posts", "n_fake", "fake_rate", "reliability")


def reliability_by_author(posts: DataFrame, min_posts: int = 1) -> DataFrame:
    """Reliability per author, deleted authors left out; authors with fewer than ``min_posts`` scored rows dropped."""
    rows = posts.where(is_real_author("author"))
    return (reliability_by(rows, ["author"]).where(F.col("n_posts") >= min_posts)
            .select("author", "n_posts", "n_fake", "fake_rate", "reliability"))


def reliability_by_domain(posts: DataFrame, min_posts: int = 1) -> DataFrame:
    """Reliability per news domain with at least ``min_posts`` scored rows."""
    rows = with_domain(posts).where(F.col("domain").isNotNull())
    return (reliability_by(rows, ["domain"]).where(F.col("n_posts") >= min_posts)
            .select("domain", "n_posts", "n_fake", "fake_rate", "reliability"))


def reliability_by_period(posts: DataFrame, grain: str = "day") -> DataFrame:
    """Reliability per UTC hour, day, week (from Monday) or month of posting."""
    rows = posts.withColumn("period_start", utc_period_start("post_time", grain))
    return reliability_by(rows, ["period_start"]).select(
        "period_start", "n_posts", "n_fake", "fake_rate", "reliability")


def community_daily_reliability(posts: DataFrame) -> DataFrame:
    """Reliability per community and UTC day of posting."""
    rows = posts.withColumn("day", utc_date("post_time"))
    return reliability_by(rows, ["subreddit", "day"]).select(
        "subreddit", "day", "n_posts", "n_fake", "fake_rate", "reliability")


def community_domain_reliability(posts: DataFrame) -> DataFrame:
    """Reliability per community and news domain."""
    rows = with_domain(posts).where(F.col("domain").isNotNull())
    return reliability_by(rows, ["subreddit", "domain"]).select(
        "subreddit", "domain", "n_posts", "n_fake", "fake_rate", "reliability")


def top_fake_authors_per_community(posts: DataFrame, n: int = 5) -> DataFrame:
    """Per community the ``n`` authors with most posts labelled Fake
    (ties: fewer scored posts, then author); authors without fakes are left out."""
    counts = (scored_posts(posts).where(is_real_author("author"))
              .groupBy("subreddit", "author")
              .agg(F.count(F.lit(1)).alias("n_posts"),
                   F.count_if(F.col("prediction") == "Fake").alias("n_fake"))
              .where(F.col("n_fake") > 0))
    w = Window.partitionBy("subreddit").orderBy(
        F.col("n_fake").desc(), F.col("n_posts").asc(), F.col("author").asc())
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("subreddit", "rank", "author", "n_fake", "n_posts"))


def source_credibility(posts: DataFrame, k: float = 10.0) -> DataFrame:
    """Per domain (n_true + k * g) / (n_posts + k), where g is the share of
    'True' over all scored rows with a domain: a domain with few posts is
    shrunk toward the overall share."""
    per_domain = (with_domain(scored_posts(posts)).where(F.col("domain").isNotNull())
                  .groupBy("domain")
                  .agg(F.count(F.lit(1)).alias("n_posts"),
                       F.count_if(F.col("prediction") == "True").alias("n_true")))
    # The overall share is re-aggregated from the per-domain counts as a
    # scalar subquery.
    g = scalar(per_domain.agg(ratio(F.sum("n_true"), F.sum("n_posts"))))
    cred = (F.col("n_true") + F.lit(float(k)) * g) / (F.col("n_posts") + F.lit(float(k)))
    return per_domain.select("domain", "n_posts", "n_true", cred.cast("double").alias("credibility"))


def top_unreliable_domains(posts: DataFrame, min_posts: int = 20, n: int = 20,
                           k: float = 10.0) -> DataFrame:
    """The ``n`` least credible domains with at least ``min_posts`` scored rows, ranked from 1."""
    cred = source_credibility(posts, k).where(F.col("n_posts") >= min_posts)
    order = [F.col("credibility").asc(), F.col("n_posts").desc(), F.col("domain").asc()]
    return rank_top(cred, order, n).select("rank", "domain", "n_posts", "credibility")


# --- cross-verification -------------------------------------------------------

# Bucket width for the two-level time sweeps. A hot story is split into one
# task per bucket; only per-bucket totals cross buckets.
SWEEP_BUCKET_SECONDS = 3600


def story_rows(posts: DataFrame) -> DataFrame:
    """Stored rows with a story key and a domain, with epoch seconds ``t``."""
    rows = with_domain(stored_posts(posts)).withColumn("story_key", story_key("title"))
    return (rows.where(F.col("story_key").isNotNull() & F.col("domain").isNotNull())
            .withColumn("t", F.unix_seconds("post_time")))


def cross_verify_rows(posts: DataFrame, hours: float = 24) -> DataFrame:
    """Every stored row with a domain and a story, plus ``n_other_domains``:
    the distinct other domains with a row of the same story at most ``hours``
    away (inclusive), and ``corroborated``.

    Method (no pairs of posts are formed): each domain's posts of a story are
    merged into coverage intervals [first - h, last + h] wherever consecutive
    posts are at most 2h apart, so one domain's intervals never overlap. The
    number of intervals covering a post's time is then the number of domains
    within h of it, its own included; a sweep over interval starts and ends,
    ordered by time, counts them. Both the merge and the sweep run per story
    and hour bucket, with per-bucket totals carried across buckets, so a viral
    story spreads over many tasks. Rows sharing story, domain and second share
    the answer and are reduced to one point before the sweep."""
    h = int(round(hours * 3600))
    rows = story_rows(posts)
    points = rows.select("story_key", "domain", "t").distinct()

    # Coverage intervals per (story, domain): starts and ends of runs of
    # points no more than 2h apart.
    linked = prev_next_in_time(points, ["story_key", "domain"], "t", SWEEP_BUCKET_SECONDS)
    starts = (linked.where(F.col("prev_t").isNull() | (F.col("t") - F.col("prev_t") > 2 * h))
              .select("story_key", (F.col("t") - h).alias("at"), F.lit(0).alias("phase"),
                      F.lit(1).alias("delta"), F.lit(None).cast("string").alias("domain"),
                      F.lit(None).cast("long").alias("t")))
    ends = (linked.where(F.col("next_t").isNull() | (F.col("next_t") - F.col("t") > 2 * h))
            .select("story_key", (F.col("t") + h).alias("at"), F.lit(2).alias("phase"),
                    F.lit(-1).alias("delta"), F.lit(None).cast("string").alias("domain"),
                    F.lit(None).cast("long").alias("t")))
    # Queries sit between starts (phase 0) and ends (phase 2) of the same
    # second, so both interval ends are inclusive.
    queries = points.select("story_key", F.col("t").alias("at"), F.lit(1).alias("phase"),
                            F.lit(0).alias("delta"), "domain", "t")
    events = starts.unionByName(ends).unionByName(queries)
    swept = prefix_sum_by_time(events, ["story_key"], "at", "phase", "delta",
                               SWEEP_BUCKET_SECONDS, "covering")
    answers = (swept.where(F.col("phase") == 1)
               .select("story_key", "domain", "t",
                       (F.col("covering") - 1).cast("long").alias("n_other_domains")))
    out = rows.join(answers, ["story_key", "domain", "t"])
    return out.withColumn("corroborated", F.col("n_other_domains") >= 1)


def cross_verify_posts(posts: DataFrame, hours: float = 24) -> DataFrame:
    """Per stored row with a story and a domain: other domains with the same story within ``hours``."""
    return cross_verify_rows(posts, hours).select(
        "post_date", "post_time", "post_id", "story_key", "domain",
        "n_other_domains", "corroborated")


def corroboration_by_community(posts: DataFrame, hours: float = 24) -> DataFrame:
    """Per community: story posts, corroborated ones, their share, and reliability of each kind."""
    rows = cross_verify_rows(posts, hours)
    scored = is_scored("prob_fake")
    p = F.col("prob_fake").cast("double")
    corr = F.col("corroborated")
    agg = rows.groupBy("subreddit").agg(
        F.count(F.lit(1)).alias("n_story_posts"),
        F.count_if(corr).alias("n_corroborated"),
        F.avg(F.when(scored & corr, p)).alias("_mc"),
        F.avg(F.when(scored & ~corr, p)).alias("_mu"))
    return agg.select(
        "subreddit", "n_story_posts", "n_corroborated",
        ratio("n_corroborated", "n_story_posts").alias("corroboration_rate"),
        (1.0 - F.col("_mc")).alias("reliability_corroborated"),
        (1.0 - F.col("_mu")).alias("reliability_uncorroborated"))


def post_trust_scores(posts: DataFrame, weights=(1.0, 1.0, 1.0), k: float = 10.0,
                      hours: float = 24) -> DataFrame:
    """Per stored row the weighted mean of the present signals: 1 - prob_fake,
    the domain's credibility, and cross-verification as 1 or 0."""
    w_model, w_source, w_cross = (float(x) for x in weights)
    base = with_domain(stored_posts(posts)).select(
        "post_date", "post_time", "post_id", "domain",
        F.when(is_scored("prob_fake"), 1.0 - F.col("prob_fake").cast("double")).alias("s_model"))
    cred = source_credibility(posts, k).select("domain", F.col("credibility").alias("s_source"))
    cross = cross_verify_rows(posts, hours).select(
        "post_date", "post_time", "post_id",
        F.col("corroborated").cast("double").alias("s_cross"))
    # A stored key can repeat only as identical copies; keep one cross answer per key.
    cross = cross.dropDuplicates(["post_date", "post_time", "post_id"])
    rows = base.join(cred, "domain", "left").join(cross, ["post_date", "post_time", "post_id"], "left")
    signals = [(F.col("s_model"), w_model), (F.col("s_source"), w_source), (F.col("s_cross"), w_cross)]
    num = sum((F.coalesce(s * F.lit(w), F.lit(0.0)) for s, w in signals), F.lit(0.0))
    den = sum((F.when(s.isNotNull(), F.lit(w)).otherwise(F.lit(0.0)) for s, w in signals), F.lit(0.0))
    n = sum((s.isNotNull().cast("int") for s, _ in signals), F.lit(0))
    return rows.select("post_date", "post_time", "post_id", n.cast("int").alias("n_signals"),
                       F.when(den > 0, num / den).alias("trust_score"))


def domain_weekly_reliability(posts: DataFrame) -> DataFrame:
    """Reliability of each news domain per UTC week (from Monday), to see a
    source drift over time."""
    rows = with_domain(posts).where(F.col("domain").isNotNull())
    rows = rows.withColumn("week_start", utc_period_start("post_time", "week"))
    return reliability_by(rows, ["domain", "week_start"]).select(
        "domain", "week_start", "n_posts", "n_fake", "fake_rate", "reliability")


def author_domain_concentration(posts: DataFrame) -> DataFrame:
    """Per author, how concentrated their links are: rows with a domain, distinct
    domains, the most-linked domain (ties: smallest) and its share. Accounts
    that push one source are the amplifiers the credibility scores lean on."""
    rows = with_domain(stored_posts(posts)).where(is_real_author("author") & F.col("domain").isNotNull())
    per = rows.groupBy("author", "domain").agg(F.count(F.lit(1)).alias("c"))
    totals = per.groupBy("author").agg(
        F.sum("c").cast("long").alias("n_posts"), F.count(F.lit(1)).alias("n_domains"),
        F.max("c").alias("_top"))
    best = (per.join(totals.select("author", "_top"), "author").where(F.col("c") == F.col("_top"))
            .groupBy("author").agg(F.min("domain").alias("top_domain")))
    return totals.join(best, "author").select(
        "author", "n_posts", "n_domains", "top_domain", (F.col("_top") / F.col("n_posts")).alias("top_share"))


def community_source_mix(posts: DataFrame, n_low: int = 10, min_posts: int = 20) -> DataFrame:
    """Per community and UTC week, the share of its linked posts that come from
    the ``n_low`` least credible domains (those with at least ``min_posts``
    scored posts), to watch communities drift toward bad sources. The list of
    low domains is a top-k of fixed size, so it is broadcast."""
    low = top_unreliable_domains(posts, min_posts, n_low).select("domain", F.lit(True).alias("_low"))
    rows = with_domain(stored_posts(posts)).where(F.col("domain").isNotNull())
    rows = rows.withColumn("week_start", utc_period_start("post_time", "week"))
    joined = rows.join(F.broadcast(low), "domain", "left")
    agg = joined.groupBy("subreddit", "week_start").agg(
        F.count(F.lit(1)).alias("n_posts"), F.count_if(F.col("_low").isNotNull()).alias("n_low"))
    return agg.withColumn("low_share", ratio("n_low", "n_posts"))
