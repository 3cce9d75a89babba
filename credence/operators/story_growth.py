"""Story clusters that grow with the posts, without clustering old posts again.

What links posts (their id, their story, their link) is stored once, with the
cluster it belonged to when it first appeared. Clusters merge later, so a second
log says under which name each cluster goes by now. A batch looks up only
what its own posts mention, and finds clusters among these posts and the
clusters they touch. Both logs have one folder per batch and a batch reads only
earlier ones, so running it again replaces its own part and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credence.operators.components import connected_components
from credence.operators.stories import story_links
from credence.session import work_dir

LOGS = {
    # What links posts; ``post_id`` is set where the key stands for a post.
    "keys": "key string, post_id string, cluster string, batch date",
    # Every cluster name ever given: the cluster it is now part of and that cluster's rows.
    "clusters": "cluster string, component string, n_rows long, batch date",
    # What a batch did to the clusters it reached.
    "changes": "component string, n_new long, n_rows long, n_merged long, batch date",
}


def read_log(spark: SparkSession, location: str, name: str, before=None) -> DataFrame:
    """One of the logs, up to the batch before ``before``."""
    for log, schema in LOGS.items():
        spark.createDataFrame([], schema).write.mode("ignore").partitionBy("batch").parquet(f"{location}/{log}")
    log = spark.read.schema(LOGS[name]).parquet(f"{location}/{name}")
    return log if before is None else log.where(F.col("batch") < F.lit(before))


def _current(clusters: DataFrame) -> DataFrame:
    """Per cluster name the cluster it is part of now, and that cluster's rows."""
    return clusters.groupBy("cluster").agg(F.max_by(F.struct("component", "n_rows"), "batch").alias("_now")).select("cluster", "_now.*")


def post_clusters(spark: SparkSession, location: str) -> DataFrame:
    """The stored cluster of every post: ``post_id`` and ``component``, the cluster's smallest post_id."""
    posts = read_log(spark, location, "keys").where(F.col("post_id").isNotNull())
    return posts.join(_current(read_log(spark, location, "clusters")), "cluster").select("post_id", "component")


def add_posts(posts: DataFrame, location: str, batch) -> None:
    """Let ``posts`` join, extend or merge the clusters stored at ``location``.
    ``batch`` is a date; batches must come in its order, each post in one of them."""
    spark = posts.sparkSession
    work_dir(spark)
    rows = story_links(posts).select("post_id", F.md5(F.concat(F.lit("p:"), "post_id")).alias("kp"), "ks", "ku")
    # A post stands in the graph as its story or link; most posts then add no node or edge of their own.
    rows = rows.withColumn("stand_in", F.coalesce("ks", "ku", "kp"))
    links = rows.select("stand_in", F.explode(F.array_compact(F.array("kp", "ks", "ku"))).alias("key"),
                        F.when(F.col("key") == F.col("kp"), F.col("post_id")).alias("post_id")).distinct()
    # Clusters that the batch touches, by the keys that it shares with them.
    names = _current(read_log(spark, location, "clusters", batch))
    known = (read_log(spark, location, "keys", batch).select("key", "cluster").join(links.select("key").distinct(), "key", "left_semi")
             .join(names, "cluster").select("key", "component", "n_rows").checkpoint())
    old = F.concat(F.lit("c:"), "component")
    # Ids are needed only where one has rows of several stories, or came before.
    several = rows.groupBy("kp").agg(F.min("stand_in").alias("low"), F.max("stand_in").alias("high")).where("low < high")
    tied = rows.join(several.select("kp").union(known.select("key")), "kp", "left_semi")
    groups = connected_components(rows.select("ks", "ku").union(tied.select("kp", "stand_in")).union(known.select("key", old)))
    groups = groups.select("node", F.col("component").alias("group"))

    grouped = lambda df, node: df.withColumn("node", node).join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
    new = grouped(rows, F.col("stand_in")).groupBy("group").agg(F.min("post_id").alias("first"), F.count(F.lit(1)).alias("n_new"))
    touched = grouped(known.select("component", "n_rows").distinct(), old).select("group", F.col("component").alias("before"), "n_rows")
    merged = touched.groupBy("group").agg(F.min("before").alias("before"), F.sum("n_rows").alias("n_before"), F.count(F.lit(1)).alias("n_merged"))
    changes = new.join(merged, "group", "left").select(
        "group", F.least("first", "before").alias("component"), "n_new",
        (F.col("n_new") + F.coalesce("n_before", F.lit(0))).alias("n_rows"), F.coalesce("n_merged", F.lit(0)).alias("n_merged")).checkpoint()

    def write(df: DataFrame, log: str) -> None:
        df.write.mode("overwrite").parquet(f"{location}/{log}/batch={batch}")

    fresh = links.join(known, "key", "left_anti")
    write(grouped(fresh, F.col("stand_in")).join(changes, "group").select("key", "post_id", F.col("component").alias("cluster")).distinct(), "keys")
    # All names of a touched cluster now mean the one it became.
    renamed = (names.select("cluster", F.col("component").alias("before")).join(touched.select("group", "before"), "before")
               .join(changes, "group").select("cluster", "component", "n_rows"))
    write(renamed.unionByName(changes.select(F.col("component").alias("cluster"), "component", "n_rows")).distinct(), "clusters")
    write(changes.drop("group"), "changes")
