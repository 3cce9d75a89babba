"""Community feeds: landed listing files in, JSON post messages out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credence.operators.listings import enabled_listings
from credence.schemas import LISTING, MESSAGE_FIELDS


def read_feed(spark: SparkSession, path: str, communities: DataFrame,
              only: list[str] | None = None, streaming: bool = False,
              fmt: str = "parquet") -> DataFrame:
    """Landed listings of the enabled communities (optionally narrowed to
    ``only``), read with the declared listing schema, never an inferred one.
    With ``streaming`` the folder is followed as new poll files land."""
    reader = (spark.readStream if streaming else spark.read).schema(LISTING)
    raw = reader.format(fmt).load(path)
    return enabled_listings(raw, communities, only)


def encode_posts(posts: DataFrame) -> DataFrame:
    """One UTF-8 JSON message per post with the nine message fields, null
    fields kept, as a binary ``value`` column (the topic's record format)."""
    body = F.to_json(F.struct(*[F.col(c) for c in MESSAGE_FIELDS]), {"ignoreNullFields": "false"})
    return posts.select(F.encode(body, "UTF-8").alias("value"))


def publish_posts(posts: DataFrame, target: str, fmt: str = "text",
                  options: dict | None = None, mode: str = "append") -> None:
    """Send each post as one JSON message. ``fmt='kafka'`` writes to a topic
    (``options`` carry the servers and topic); ``fmt='text'`` adds
    newline-delimited messages to the ``target`` folder, or replaces what it
    holds with ``mode='overwrite'``."""
    messages = encode_posts(posts)
    if fmt == "kafka":
        (messages.write.format("kafka").options(**(options or {})).save())
    else:
        messages.select(F.col("value").cast("string").alias("value")).write.mode(mode).text(target)
