"""The collector's memory of emitted posts.

Emitted messages are kept as an append-only Parquet table of the message
fields keyed by id. A run emits only ids absent from it, writes their
messages first and records them second: a crash in between re-sends a few
messages (ingest drops repeated ids) but never loses one.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credence.operators.listings import collect_new_posts, new_posts
from credence.session import work_dir
from credence.sources.feed import publish_posts


def _read_emitted(spark: SparkSession, state_path: str, schema) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(state_path)
    except Exception as err:  # a first run has no state folder yet
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        return spark.createDataFrame([], schema)


def emit_new_posts(spark: SparkSession, candidates: DataFrame, state_path: str,
                   messages_path: str, fmt: str = "text", options: dict | None = None) -> DataFrame:
    """Emit candidates whose id was never emitted; return the emitted rows
    (earlier or now) of every candidate id, so a rerun returns the same rows.
    The candidates are checkpointed once (in the shared checkpoint folder) so
    the selection is computed a single time for all three uses."""
    work_dir(spark)
    candidates = candidates.checkpoint()
    emitted = _read_emitted(spark, state_path, candidates.schema)
    fresh = new_posts(candidates, emitted)
    publish_posts(fresh, messages_path, fmt, options)
    fresh.write.mode("append").parquet(state_path)
    recorded = _read_emitted(spark, state_path, candidates.schema)
    return recorded.join(candidates.select("id"), "id", "left_semi")


# Files that share the ids of one store; fixed, as stored files keep their place.
ID_BUCKETS = 64


def sent_ids(spark: SparkSession, location: str) -> str:
    """The table of all ids ever sent (``id, subreddit, run``), attached to the
    files at ``location``. It is bucketed by id, so that comparing with it
    moves only the new ids, however many old ones there are."""
    name = f"sent_ids_{hashlib.sha1(location.encode()).hexdigest()[:16]}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} (id STRING, subreddit STRING, run STRING) USING parquet "
              f"CLUSTERED BY (id) INTO {ID_BUCKETS} BUCKETS LOCATION '{location}'")
    return name


def collect_run(enabled: DataFrame, location: str, run: str) -> DataFrame:
    """One run of the collector over newly landed listings: send every kept
    post that no run has sent yet and remember its id for good.

    Returns, per community, the ids kept (``n_ids``) and those that this run
    sent for it (``n_sent``). Messages go to a folder that the run replaces if
    it stopped before remembering their ids, so none is there twice; a run
    that is repeated later sends only what has landed since."""
    spark = enabled.sparkSession
    work_dir(spark)
    table = sent_ids(spark, f"{location}/ids")
    found = collect_new_posts(enabled, F.collect_set("subreddit").alias("communities")).checkpoint()
    of_run = F.col("run") == F.lit(run)
    fresh = new_posts(found, spark.table(table))
    part = spark.table(table).where(of_run).count()
    if not fresh.isEmpty():
        publish_posts(fresh, f"{location}/messages/{run}/{part}", mode="overwrite")
        fresh.select("id", "subreddit", F.lit(run).alias("run")).repartition(ID_BUCKETS, "id").write.insertInto(table)
    kept = found.select(F.explode("communities").alias("subreddit")).groupBy("subreddit").agg(F.count(F.lit(1)).alias("n_ids"))
    sent = spark.table(table).where(of_run).groupBy("subreddit").agg(F.count(F.lit(1)).alias("n_sent"))
    return kept.join(sent, "subreddit", "left").select("subreddit", "n_ids", F.coalesce("n_sent", F.lit(0)).alias("n_sent"))
