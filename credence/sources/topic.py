"""The post message topic as a stream source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credence.schemas import TOPIC_RECORD

RECORD_COLUMNS = [f.name for f in TOPIC_RECORD.fields]


def read_post_stream(spark: SparkSession, fmt: str = "kafka", options: dict | None = None,
                     path: str | None = None, max_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to the post topic from its earliest offset.

    ``fmt='kafka'`` needs ``kafka.bootstrap.servers`` and ``subscribe`` in
    ``options`` (and the Kafka connector on the classpath); ``minPartitions``
    spreads a topic with few partitions over more tasks. ``fmt='parquet'``
    follows a folder of landed topic records; ``fmt='text'`` a folder of
    newline-delimited JSON messages, whose offset is the micro-batch time in
    microseconds (lines carry no position, so records of one micro-batch
    share it). Every form yields the record columns offset, partition,
    timestamp, topic, key and value. ``max_per_trigger`` caps each micro-batch
    (offsets for Kafka, files otherwise), the stream's backpressure."""
    opts = dict(options or {})
    if max_per_trigger:
        opts.setdefault("maxOffsetsPerTrigger" if fmt == "kafka" else "maxFilesPerTrigger", str(max_per_trigger))
    if fmt == "kafka":
        opts.setdefault("startingOffsets", "earliest")
        raw = spark.readStream.format("kafka").options(**opts).load()
        return raw.select(*RECORD_COLUMNS)
    if fmt == "parquet":
        return spark.readStream.schema(TOPIC_RECORD).options(**opts).parquet(path)
    if fmt == "text":
        lines = spark.readStream.options(**opts).text(path)
        return lines.select(
            F.unix_micros(F.current_timestamp()).alias("offset"), F.lit(0).alias("partition"),
            F.current_timestamp().alias("timestamp"), F.lit(None).cast("string").alias("topic"),
            F.lit(None).cast("binary").alias("key"), F.encode("value", "UTF-8").alias("value"))
    raise ValueError(f"unsupported topic format {fmt!r}")
