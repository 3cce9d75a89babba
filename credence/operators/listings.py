"""Jobs over landed community listings: the collector's selection rules
(enabled communities, newest posts per poll, first sighting) and the listing
reports that look at what those rules throw away.

A poll is one community's rows sharing ``fetched_at``. Whole polls may land
twice, so exact repeated rows are removed where a rule counts them once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from credence.functions.columns import NONE_AUTHOR, canonical_community, domain_of, epoch_is_valid, utc_date
from credence.operators.common import ratio, scalar

LISTING_COLUMNS = ["id", "title", "author", "subreddit", "score", "url", "created_utc",
                   "selftext", "is_self", "fetched_at"]


def enabled_communities(communities: DataFrame, only: list[str] | None = None) -> DataFrame:
    """Canonical names and post limits of the communities the collector reads."""
    cfg = communities.where(F.col("enabled")).select(
        canonical_community("subreddit").alias("_community"), "post_limit")
    if only:
        cfg = cfg.where(F.col("_community").isin([c.strip().lower() for c in only]))
    return cfg


def enabled_listings(listings: DataFrame, communities: DataFrame,
                     only: list[str] | None = None, keep_limit: bool = False) -> DataFrame:
    """Listing rows of enabled communities, carrying the canonical community name.
    The configuration side is a few rows; the planner broadcasts it from its
    size estimate, and AQE re-checks the size at run time."""
    cfg = enabled_communities(communities, only)
    rows = listings.withColumn("_community", canonical_community("subreddit"))
    joined = rows.join(cfg, "_community")
    cols = [F.col("_community").alias("subreddit") if c == "subreddit" else F.col(c)
            for c in LISTING_COLUMNS]
    if keep_limit:
        cols.append(F.col("post_limit"))
    return joined.select(*cols)


def normalize_listings(listings: DataFrame, *more: str) -> DataFrame:
    """The nine message fields: score becomes upvotes, selftext becomes text,
    a missing author becomes the text 'None'; nothing else changes. Columns named in ``more`` follow."""
    return listings.select(
        "id", "title", F.coalesce("author", F.lit(NONE_AUTHOR)).alias("author"), "subreddit",
        F.col("score").alias("upvotes"), "url", "created_utc",
        F.col("selftext").alias("text"), "is_self", *more)


def _newest_order():
    return [F.col("created_utc").desc_nulls_last(), F.col("id").desc()]


def newest_per_community(enabled: DataFrame, n: int | None = None) -> DataFrame:
    """Per poll the ``n`` newest posts (default: the community's post_limit),
    ties by id descending. Needs ``enabled_listings(..., keep_limit=True)``."""
    per_id = (enabled.groupBy("subreddit", "fetched_at", "id")
              .agg(F.max("created_utc").alias("created_utc"), F.max("post_limit").alias("post_limit")))
    w = Window.partitionBy("subreddit", "fetched_at").orderBy(*_newest_order())
    limit = F.lit(n) if n is not None else F.col("post_limit")
    ranked = per_id.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= limit).select(
        "subreddit", "fetched_at", "id", "created_utc", F.col("rank").cast("int"))


def first_sightings(enabled: DataFrame) -> DataFrame:
    """Per id the earliest sighting (ties: smaller community, then larger score,
    nulls last) with the votes it had then, and the number of polls seeing it.
    One partial aggregation per id; no window over a hot id."""
    first = F.min(F.struct(
        F.col("fetched_at"), F.col("subreddit"), F.col("score").isNull().alias("_null"),
        (-F.col("score").cast("long")).alias("_neg"), F.col("score"), F.col("created_utc")))
    agg = enabled.groupBy("id").agg(first.alias("_w"),
                                    F.countDistinct("subreddit", "fetched_at").alias("n_polls"))
    return agg.select("id", F.col("_w.subreddit").alias("subreddit"),
                      F.col("_w.fetched_at").alias("fetched_at"), F.col("_w.score").alias("score"),
                      F.col("_w.created_utc").alias("created_utc"), "n_polls")


def collect_new_posts(enabled: DataFrame, *more: Column) -> DataFrame:
    """The collector: from each poll keep the post_limit newest rows, emit each
    id once from its earliest kept poll (ties: smaller community), with the
    message fields and fetched_at. Needs ``keep_limit=True`` rows. Aggregates
    of an id's kept rows in ``more`` are added as columns."""
    rows = enabled.dropDuplicates()
    w = Window.partitionBy("subreddit", "fetched_at").orderBy(*_newest_order())
    kept = rows.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= F.col("post_limit"))
    fields = ["title", "author", "score", "url", "created_utc", "selftext", "is_self"]
    winner = F.min(F.struct("fetched_at", "subreddit", *fields))
    first = kept.groupBy("id").agg(winner.alias("_w"), *more)
    return first.select(
        "id", F.col("_w.title").alias("title"),
        F.coalesce(F.col("_w.author"), F.lit(NONE_AUTHOR)).alias("author"),
        F.col("_w.subreddit").alias("subreddit"), F.col("_w.score").alias("upvotes"),
        F.col("_w.url").alias("url"), F.col("_w.created_utc").alias("created_utc"),
        F.col("_w.selftext").alias("text"), F.col("_w.is_self").alias("is_self"),
        F.col("_w.fetched_at").alias("fetched_at"), *first.columns[2:])


def new_posts(candidates: DataFrame, seen: DataFrame) -> DataFrame:
    """Candidates whose id is not among the ids already emitted (anti join)."""
    return candidates.join(seen.select("id"), "id", "left_anti")


def vote_trajectories(listings: DataFrame) -> DataFrame:
    """Per id the polls that saw it and its votes at the first and last of them."""
    first = F.min(F.struct("fetched_at", F.col("score").isNull().alias("_null"),
                           (-F.col("score").cast("long")).alias("_neg"), "score"))
    last = F.max(F.struct("fetched_at", F.col("score").isNotNull().alias("_has"), "score"))
    agg = listings.groupBy("id").agg(
        F.countDistinct("subreddit", "fetched_at").alias("n_polls"),
        first.alias("_f"), last.alias("_l"), F.max("score").alias("max_score"))
    return agg.select("id", "n_polls", F.col("_f.fetched_at").alias("first_seen"),
                      F.col("_l.fetched_at").alias("last_seen"),
                      F.col("_f.score").alias("first_score"), F.col("_l.score").alias("last_score"),
                      "max_score")


def selftext_edits(listings: DataFrame) -> DataFrame:
    """Posts whose body changed between polls: the number of distinct bodies,
    when the first one was seen and when a different one first appeared."""
    rows = listings.where(F.col("selftext").isNotNull()).select("id", "fetched_at", "selftext")
    per_id = (rows.groupBy("id")
              .agg(F.countDistinct("selftext").alias("n_versions"),
                   F.min(F.struct("fetched_at", "selftext")).alias("_o"))
              .where(F.col("n_versions") >= 2)
              .select("id", "n_versions", F.col("_o.fetched_at").alias("first_seen"),
                      F.col("_o.selftext").alias("_original")))
    edits = (rows.join(per_id, "id").where(F.col("selftext") != F.col("_original"))
             .groupBy("id").agg(F.min("fetched_at").alias("first_edit")))
    return per_id.join(edits, "id").select("id", "n_versions", "first_seen", "first_edit")


def crossposted_ids(listings: DataFrame) -> DataFrame:
    """Ids listed under two or more community names, with their listing rows."""
    agg = listings.groupBy("id").agg(
        F.array_sort(F.collect_set(canonical_community("subreddit"))).alias("communities"),
        F.count(F.lit(1)).alias("n_rows"))
    return agg.where(F.size("communities") >= 2)


def late_arrivals_by_day(listings: DataFrame) -> DataFrame:
    """Per UTC creation day how late posts were first seen."""
    per_id = (listings.where(F.col("created_utc").isNotNull()).groupBy("id")
              .agg(F.min("created_utc").alias("created"), F.min("fetched_at").alias("first")))
    per_id = per_id.withColumn(
        "lag", F.unix_micros("first").cast("double") / 1e6 - F.col("created"))
    day = F.when(epoch_is_valid("created"),
                 F.date_from_unix_date(F.floor(F.col("created") / 86400).cast("int")))
    per_id = per_id.withColumn("day", day)
    return (per_id.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count_if(F.col("lag") > 86400).alias("n_late"),
        F.count_if(utc_date("first") > F.col("day")).alias("n_next_day"),
        F.max("lag").alias("max_lag_seconds")))


def author_activity(listings: DataFrame) -> DataFrame:
    """Per author: distinct posts, communities and domains, and active span."""
    rows = listings.where(F.col("author").isNotNull()).select(
        "author", "id", canonical_community("subreddit").alias("community"),
        domain_of("url", "is_self").alias("domain"), "created_utc")
    return rows.groupBy("author").agg(
        F.countDistinct("id").alias("n_posts"),
        F.countDistinct("community").alias("n_communities"),
        F.countDistinct("domain").alias("n_domains"),
        F.min("created_utc").alias("first_created"),
        F.max("created_utc").alias("last_created"))


def community_author_overlap(enabled: DataFrame, communities: DataFrame) -> DataFrame:
    """Author overlap of every pair of enabled communities (Jaccard index)."""
    pairs_of = (enabled.where(F.col("author").isNotNull())
                .select("subreddit", "author").distinct())
    sizes = pairs_of.groupBy("subreddit").agg(F.count(F.lit(1)).alias("n"))
    names = enabled_communities(communities).select(F.col("_community").alias("subreddit")).distinct()
    sized = names.join(sizes, "subreddit", "left").select("subreddit", F.coalesce("n", F.lit(0)).alias("n"))
    # Community pairs (a < b) come from the configuration's name list, a few
    # rows gathered into one array and expanded; no cross join.
    listed = names.agg(F.array_sort(F.collect_set("subreddit")).alias("names"))
    pairs = listed.select(F.explode(F.flatten(F.transform(
        "names", lambda a: F.transform(F.filter("names", lambda b: a < b),
                                       lambda b: F.struct(a.alias("community_a"), b.alias("community_b")))))
    ).alias("p")).select("p.community_a", "p.community_b")
    grid = (pairs.join(sized.select(F.col("subreddit").alias("community_a"), F.col("n").alias("n_a")), "community_a")
            .join(sized.select(F.col("subreddit").alias("community_b"), F.col("n").alias("n_b")), "community_b")
            .where((F.col("n_a") + F.col("n_b")) > 0))
    # Shared authors: each author pairs only the few communities it posts in.
    x = pairs_of.select(F.col("subreddit").alias("community_a"), "author")
    y = pairs_of.select(F.col("subreddit").alias("community_b"), "author")
    shared = (x.join(y, "author").where(F.col("community_a") < F.col("community_b"))
              .groupBy("community_a", "community_b").agg(F.count(F.lit(1)).alias("n_shared")))
    out = grid.join(shared, ["community_a", "community_b"], "left").withColumn(
        "n_shared", F.coalesce("n_shared", F.lit(0)).cast("long"))
    return out.select("community_a", "community_b", F.col("n_a").cast("long"), F.col("n_b").cast("long"),
                      "n_shared",
                      ratio(F.col("n_shared"), F.col("n_a") + F.col("n_b") - F.col("n_shared")).alias("jaccard"))


def approx_distinct_authors(enabled: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct authors per community from a HyperLogLog++ sketch (relative
    standard deviation ``rsd``), with the exact row count."""
    return enabled.groupBy("subreddit").agg(
        F.approx_count_distinct("author", rsd).alias("approx_authors"),
        F.count(F.lit(1)).alias("n_rows"))


def approx_heavy_domains(listings: DataFrame, support: float = 0.01) -> DataFrame:
    """Domains holding at least ``support`` of all link listings. Counting is a
    partial aggregation per domain, exact, so the bound holds with zero error."""
    rows = listings.select(domain_of("url", "is_self").alias("domain")).where(F.col("domain").isNotNull())
    counts = rows.groupBy("domain").agg(F.count(F.lit(1)).alias("approx_rows"))
    total = scalar(counts.agg(F.sum("approx_rows")))
    return (counts.where(F.col("approx_rows") >= F.lit(support) * total)
            .select("domain", "approx_rows", (F.col("approx_rows") / total).alias("share")))
