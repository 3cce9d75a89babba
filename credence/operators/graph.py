"""Trust propagation between authors and the domains they link to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credence.functions.columns import is_real_author, is_scored
from credence.operators.reliability import stored_posts, with_domain
from credence.session import work_dir


def author_domain_edges(posts: DataFrame) -> DataFrame:
    """(author, domain) with the number of scored rows and the sum of
    1 - prob_fake over them; every later iteration works on this small table."""
    rows = with_domain(stored_posts(posts)).where(
        is_scored("prob_fake") & is_real_author("author") & F.col("domain").isNotNull())
    return rows.groupBy("author", "domain").agg(
        F.count(F.lit(1)).cast("double").alias("n"),
        F.sum(1.0 - F.col("prob_fake").cast("double")).alias("s"))


def trust_propagation(posts: DataFrame, iterations: int = 20, checkpoint_every: int = 5) -> DataFrame:
    """Start every author at 1; then ``iterations`` times: a domain's score is
    the author-weighted mean of 1 - prob_fake over its rows, and an author's
    score the mean of its rows' domain scores. Returns (kind, entity, score)."""
    work_dir(posts.sparkSession)
    edges = author_domain_edges(posts).checkpoint()
    authors = edges.select("author").distinct().withColumn("a", F.lit(1.0))
    domains = None
    for i in range(1, iterations + 1):
        ea = edges.join(authors, "author")
        domains = ea.groupBy("domain").agg(
            (F.sum(F.col("a") * F.col("s")) / F.sum(F.col("a") * F.col("n"))).alias("d"))
        ed = edges.join(domains, "domain")
        authors = ed.groupBy("author").agg(
            (F.sum(F.col("n") * F.col("d")) / F.sum("n")).alias("a"))
        if i % checkpoint_every == 0 and i < iterations:
            authors = authors.checkpoint()
    out_d = domains.select(F.lit("domain").alias("kind"), F.col("domain").alias("entity"),
                           F.col("d").alias("score"))
    out_a = authors.select(F.lit("author").alias("kind"), F.col("author").alias("entity"),
                           F.col("a").alias("score"))
    return out_d.unionByName(out_a)
