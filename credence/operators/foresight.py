"""What was known about a source when a post appeared, and who pushes stories together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credence.functions.columns import is_real_author, is_scored
from credence.operators.reliability import stored_posts, with_domain
from credence.operators.stories import story_posts
from credence.operators.windows import sums_before

DAY = 86400


def credibility_at_posting(posts: DataFrame, k: float = 10.0) -> DataFrame:
    """Per post with a news domain: the domain's credibility from scores written
    before the post, so nothing looks ahead.

    ``n_known`` counts the domain's rows scored by then, ``n_true`` those judged
    True; ``credibility`` is ``(n_true + k * g) / (n_known + k)`` with ``g`` the share of True
    over all domains by then, null while nothing at all is known.

    Both clocks, posting and scoring, are laid on one line of seconds. Scores and posts
    are counted per second first, so running sums go over seconds, not rows."""
    rows = with_domain(stored_posts(posts)).where(F.col("domain").isNotNull()).withColumn("t", F.unix_seconds("post_time"))
    known = rows.where(is_scored("prob_fake") & F.col("last_checked").isNotNull()).groupBy(
        "domain", F.unix_seconds("last_checked").alias("t")).agg(
        F.count(F.lit(1)).alias("n_known"), F.count_if(F.col("prediction") == "True").alias("n_true"))
    asked = rows.select("domain", "t", F.lit(0).cast("long").alias("n_known"), F.lit(0).cast("long").alias("n_true")).distinct()
    line = known.unionByName(asked).groupBy("domain", "t").agg(F.sum("n_known").alias("n_known"), F.sum("n_true").alias("n_true"))
    own = sums_before(line, ["domain"], "t", ["n_known", "n_true"], DAY)
    overall = line.groupBy("t").agg(F.sum("n_known").alias("all_known"), F.sum("n_true").alias("all_true"))
    overall = sums_before(overall, [], "t", ["all_known", "all_true"], DAY)
    share = F.col("all_true") / F.col("all_known")
    return rows.select("post_date", "post_time", "post_id", "domain", "t").join(own, ["domain", "t"]).join(overall, "t").select(
        "post_date", "post_time", "post_id", "domain", "n_known", "n_true",
        F.when(F.col("all_known") > 0, (F.col("n_true") + k * share) / (F.col("n_known") + k)).alias("credibility"))


def coordinated_authors(posts: DataFrame, window_seconds: int = 3600, min_stories: int = 2) -> DataFrame:
    """Pairs of authors who posted at least ``min_stories`` of the same stories
    within ``window_seconds`` of each other: ``author_a`` < ``author_b``, ``n_stories``, and
    ``n_a`` and ``n_b``, the stories each of them posted at all.

    Authors of fewer stories can't be part of a pair and leave first. Posts then meet
    within a story and a stretch of time, so a story that runs for weeks is
    split into many small groups."""
    rows = story_posts(posts).where(is_real_author("author")).select("story_key", "author", F.unix_seconds("post_time").alias("t")).distinct()
    active = rows.groupBy("author").agg(F.countDistinct("story_key").alias("n")).where(F.col("n") >= min_stories)
    rows = rows.join(active, "author").withColumn("slot", F.floor(F.col("t") / window_seconds))
    # The earlier post of two also stands in the next slot, where the later one may be.
    early = rows.select("story_key", F.col("author").alias("a"), F.col("t").alias("ta"), F.col("n").alias("na"),
                        F.explode(F.array("slot", F.col("slot") + 1)).alias("slot"))
    late = rows.select("story_key", F.col("author").alias("b"), F.col("t").alias("tb"), F.col("n").alias("nb"), "slot")
    met = early.join(late, ["story_key", "slot"]).where((F.col("a") != F.col("b")) & (F.col("tb") - F.col("ta")).between(0, window_seconds))
    first = F.col("a") < F.col("b")
    pairs = met.select("story_key", F.least("a", "b").alias("author_a"), F.greatest("a", "b").alias("author_b"),
                       F.when(first, F.col("na")).otherwise(F.col("nb")).alias("n_a"), F.when(first, F.col("nb")).otherwise(F.col("na")).alias("n_b")).distinct()
    counted = pairs.groupBy("author_a", "author_b", "n_a", "n_b").agg(F.count(F.lit(1)).alias("n_stories")).where(F.col("n_stories") >= min_stories)
    return counted.select("author_a", "author_b", "n_stories", "n_a", "n_b")
