"""Stories: posts whose titles share a story key, how they spread across
domains and communities, near-duplicate wording, and story clusters."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from credence.operators.common import rank_top
from credence.operators.reliability import stored_posts, with_domain
from credence.operators.components import connected_components
from credence.functions.columns import story_key


def story_posts(posts: DataFrame) -> DataFrame:
    """Stored rows with a story key, and their domain."""
    rows = with_domain(stored_posts(posts)).withColumn("story_key", story_key("title"))
    return rows.where(F.col("story_key").isNotNull())


def story_spread(posts: DataFrame) -> DataFrame:
    """Per story: posts, distinct domains and communities, first and last post and the span between."""
    rows = story_posts(posts)
    agg = rows.groupBy("story_key").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.countDistinct("domain").alias("n_domains"),
        F.countDistinct("subreddit").alias("n_communities"),
        F.min("post_time").alias("first_post"), F.max("post_time").alias("last_post"))
    return agg.withColumn("span_seconds",
                          (F.unix_seconds("last_post") - F.unix_seconds("first_post")).cast("long"))


def viral_stories(posts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` stories carried by the most domains (ties: more posts, then key), ranked from 1."""
    spread = story_spread(posts)
    order = [F.col("n_domains").desc(), F.col("n_posts").desc(), F.col("story_key").asc()]
    return rank_top(spread, order, n).select("rank", "story_key", "n_domains", "n_posts", "first_post")


def story_first_reporters(posts: DataFrame) -> DataFrame:
    """Per story carried by two or more domains: the first domain (ties:
    smallest), its time, and the lower median delay of the other domains'
    first posts. Work per story is per domain, not per post."""
    rows = story_posts(posts).where(F.col("domain").isNotNull())
    firsts = rows.groupBy("story_key", "domain").agg(F.min("post_time").alias("t"))
    w = Window.partitionBy("story_key").orderBy(F.col("t").asc(), F.col("domain").asc())
    ranked = (firsts.withColumn("_rn", F.row_number().over(w))
              .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("story_key")))
              .where(F.col("_n") >= 2))
    head = ranked.where(F.col("_rn") == 1).select(
        "story_key", F.col("domain").alias("first_domain"), F.col("t").alias("first_post"),
        F.col("_n").cast("long").alias("n_domains"))
    # The others are ranks 2..n in delay order; the lower median of m = n - 1
    # values is the ceil(m / 2)-th of them.
    med = ranked.where(F.col("_rn") == F.floor(F.col("_n") / 2) + 1).select(
        "story_key", F.col("t").alias("_tm"))
    out = head.join(med, "story_key")
    return out.select("story_key", "first_domain", "first_post", "n_domains",
                      (F.unix_seconds("_tm") - F.unix_seconds("first_post")).cast("long")
                      .alias("median_follow_seconds"))


def near_duplicate_titles(posts: DataFrame, threshold: float = 0.8, min_words: int = 3) -> DataFrame:
    """All pairs of distinct story keys whose word sets have Jaccard >= threshold."""
    keys = story_posts(posts).select("story_key").distinct()
    # Only 16-byte hashes of the keys meet; a pair's wording is fetched once.
    keys = keys.select("story_key", F.unhex(F.md5("story_key")).alias("id"), F.array_distinct(F.split("story_key", " ")).alias("words"))
    pairs = pairs_sharing_rare_words(keys.where(F.size("words") >= min_words), threshold, min_words)
    for name in ("a", "b"):
        pairs = pairs.join(keys.select(F.col("id").alias(name), F.col("story_key").alias(f"key_{name}")), name)
    pairs = pairs.select(F.least("key_a", "key_b").alias("key_a"), F.greatest("key_a", "key_b").alias("key_b"))
    wa, wb = (F.split(name, " ") for name in ("key_a", "key_b"))
    inter, union = F.size(F.array_intersect(wa, wb)), F.size(F.array_union(wa, wb))
    return pairs.withColumn("jaccard", inter.cast("double") / union.cast("double")).where(F.col("jaccard") >= threshold)


def pairs_sharing_rare_words(keys: DataFrame, threshold: float, min_words: int) -> DataFrame:
    """Pairs ``a``, ``b`` of ids whose ``words`` (at least ``min_words`` distinct ones) may
    have Jaccard >= threshold. No such pair is missing.

    Two sets that share enough words also share a few of their rarest ones: of
    ``n`` words with ``t`` in common, ``k`` common ones are among the ``n - t + k``
    rarest. Sets meet where such ``k`` words agree, so words that most titles
    use don't bring unrelated ones together. Each word also flips one of 64
    bits: sets whose bits differ in more places than similar sets differ in
    words are no pair."""
    words = keys.select("id", F.explode("words").alias("w")).select("id", F.xxhash64("w").alias("w"))
    uses = words.groupBy("w").agg(F.count(F.lit(1)).alias("uses"))
    flipped = F.expr("shiftleft(1L, CAST(pmod(w, 64) AS INT))")
    rarest = (words.join(uses, "w").groupBy("id")
              .agg(F.sort_array(F.collect_list(F.struct("uses", "w"))).alias("r"), F.bit_xor(flipped).alias("bits"))
              .select("id", F.size("r").alias("n"), F.col("r.w").alias("r"), "bits"))
    k = max(1, min(3, _least_common(threshold, min_words)))

    def meeting(name: str, share: float) -> DataFrame:
        common = F.ceil(F.col("n") * share - 1e-9)
        met = _subsets(F.slice("r", 1, (F.col("n") - common + k).cast("int")), k)
        return rarest.select(F.col("id").alias(name), F.col("n").alias(f"n_{name}"), F.col("bits").alias(f"bits_{name}"), F.explode(met).alias("met"))

    # The smaller set of a pair has a larger part of its words in common.
    a, b = meeting("a", 2 * threshold / (1 + threshold)), meeting("b", threshold)
    smaller_first = (F.col("n_a") < F.col("n_b")) | ((F.col("n_a") == F.col("n_b")) & (F.col("a") < F.col("b")))
    differing = (F.col("n_a") + F.col("n_b")) * (1 - threshold) / (1 + threshold) + 1e-9
    similar = (F.col("n_a") >= F.col("n_b") * threshold - 1e-9) & (F.bit_count(F.col("bits_a").bitwiseXOR(F.col("bits_b"))) <= differing)
    return a.join(b, "met").where(smaller_first & similar).select("a", "b").distinct()


def _least_common(threshold: float, words: int) -> int:
    """How many words a set of this size shares at least with one that is similar enough."""
    return math.ceil(threshold * words - 1e-9)


def _subsets(items: Column, k: int) -> Column:
    """A hash of every choice of ``k`` items, which keep their order."""
    if k == 1:
        return F.transform(items, lambda x: F.xxhash64(x))
    return F.flatten(F.transform(items, lambda x, i: F.transform(
        _subsets(F.slice(items, i + 2, F.size(items)), k - 1), lambda rest: F.xxhash64(x, rest))))


def story_links(posts: DataFrame) -> DataFrame:
    """Stored rows with what links them to others: ``ks``, a hash of their story
    key, and ``ku``, one of their link unless it is a self post. Hashes have 128 bits, so that long titles and links
    don't travel through every step of a search for clusters."""
    link = (F.col("url") != "") & ~F.coalesce(F.col("is_self"), F.lit(False))
    return stored_posts(posts).select(
        "post_date", "post_time", "post_id", F.md5(F.concat(F.lit("s:"), story_key("title"))).alias("ks"),
        F.when(link, F.md5(F.concat(F.lit("u:"), "url"))).alias("ku"))


def story_components(posts: DataFrame) -> DataFrame:
    """Connected clusters of stored rows linked by a shared story key or an
    identical non-self link, each named by its smallest post_id.

    Rows with both are the edges between stories and links; a row belongs to
    the cluster of either. A row with neither is a cluster of its own."""
    rows = story_links(posts)
    clusters = connected_components(rows.select("ks", "ku"))
    own = F.md5(F.concat_ws("|", F.lit("r"), "post_id", F.unix_micros("post_time"), "post_date"))
    labelled = (rows.withColumn("node", F.coalesce("ks", "ku", own)).join(clusters, "node", "left")
                .withColumn("_cluster", F.coalesce("component", "node")).drop("component"))
    named = labelled.groupBy("_cluster").agg(F.min("post_id").alias("component"), F.count(F.lit(1)).alias("component_size"))
    return labelled.join(named, "_cluster").select("post_date", "post_time", "post_id", "component", "component_size")


def story_lifecycle(posts: DataFrame) -> DataFrame:
    """Per story: posts, first and last post, the UTC hour with the most posts
    (ties: the earliest), hours from the first post's hour to that peak, and
    hours from first to last post, to tell flash rumours from lasting news.
    Work per story is per hour it was active, not per post."""
    rows = story_posts(posts).withColumn("_h", F.floor(F.unix_seconds("post_time") / 3600))
    hours = rows.groupBy("story_key", "_h").agg(F.count(F.lit(1)).alias("_c"))
    peak = hours.groupBy("story_key").agg(F.max(F.struct(F.col("_c"), (-F.col("_h")).alias("_neg"))).alias("_p"))
    spans = rows.groupBy("story_key").agg(F.count(F.lit(1)).alias("n_posts"),
                                          F.min("post_time").alias("first_post"),
                                          F.max("post_time").alias("last_post"))
    out = spans.join(peak, "story_key")
    first_hour = F.floor(F.unix_seconds("first_post") / 3600)
    return out.select(
        "story_key", "n_posts", "first_post", "last_post",
        F.timestamp_seconds(-F.col("_p._neg") * 3600).alias("peak_hour"),
        (-F.col("_p._neg") - first_hour).cast("long").alias("hours_to_peak"),
        ((F.unix_seconds("last_post") - F.unix_seconds("first_post")) / 3600.0).alias("hours_to_last"))
