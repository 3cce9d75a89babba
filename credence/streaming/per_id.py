"""Streams that remember each post id by itself.

Ids are dealt into buckets by hash. Spark keeps every bucket's state apart and
durable in the checkpoint, and hands a function the bucket's new rows only: a
call for each id would cost far more than the work on its few rows. No
watermark is involved, so a record is never dropped for coming late.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from credence.operators.decode import decode_messages
from credence.operators.listings import normalize_listings
from credence.schemas import MESSAGE
from credence.session import ship_package
from credence.sources.feed import encode_posts
from credence.streaming.runner import start

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
BUCKETS = 4096
PASSED = T.StructType([T.StructField("offset", T.LongType()), T.StructField("id", T.StringType()), T.StructField("timestamp", T.TimestampType())])
SENT = T.StructType([*MESSAGE.fields, T.StructField("fetched_at", T.TimestampType())])

# Spark also loads the functions below in a process of its own, which doesn't know this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@contextmanager
def _settings(spark: SparkSession):
    """What a stream with such state needs when it starts: this state store, and no
    batches without data, which Spark would otherwise run without end."""
    needed = {"spark.sql.streaming.stateStore.providerClass": ROCKSDB, "spark.sql.streaming.noDataMicroBatches.enabled": "false"}
    before = {name: spark.conf.get(name, None) for name in needed}
    try:
        for name, value in needed.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def _bucketed(rows: DataFrame) -> GroupedData:
    return rows.withColumn("_bucket", F.pmod(F.xxhash64("id"), F.lit(BUCKETS))).groupBy("_bucket")


class _OncePerHorizon(StatefulProcessor):
    """Passes an id's record unless one was passed at most ``horizon`` microseconds
    before it. An id leaves the state ``kept_ms`` after the batch that last passed it."""

    def __init__(self, horizon: int, kept_ms: int):
        self.horizon, self.kept_ms = horizon, kept_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("last", "passed map<string, long>, until map<string, long>", self.kept_ms)

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        now = timerValues.getCurrentProcessingTimeInMs()
        known = self.state.get()
        until = {i: t for i, t in known[1].items() if t > now} if known else {}
        last = {i: known[0][i] for i in until}
        changed = False
        for offset, i, passed in sorted((r["offset"], r["id"], r["passed"]) for r in rows):
            if i not in last or passed - last[i] > self.horizon:
                last[i], until[i], changed = passed, now + self.kept_ms, True
                yield Row(offset=offset, id=i, passed=passed)
        if changed:
            self.state.update((last, until))

    def close(self) -> None:
        pass


def once_per_horizon(records: DataFrame, horizon_seconds: float = 86400, repeats_late_by: float = 7 * 86400) -> DataFrame:
    """Accepted topic records in offset order, without those whose id was passed
    at most ``horizon_seconds`` earlier by topic time: offset, id and timestamp.

    An id is forgotten once it hasn't been passed for the horizon and
    ``repeats_late_by`` seconds more, so the state holds the ids of that time only. A
    repeat that arrives later than this counts as new; a first record passes however late it is."""
    ship_package(records.sparkSession)
    rows = decode_messages(records).select("id", "offset", F.unix_micros("timestamp").alias("passed"))
    processor = _OncePerHorizon(int(horizon_seconds * 1_000_000), int((horizon_seconds + repeats_late_by) * 1000))
    passed = _bucketed(rows).transformWithState(processor, "offset long, id string, passed long", "append", "ProcessingTime")
    return passed.select("offset", "id", F.timestamp_micros("passed").alias("timestamp"))


def start_horizon_dedup(records: DataFrame, sink: str, checkpoint: str, horizon_seconds: float = 86400, trigger: dict | None = None):
    """Write the records that ``once_per_horizon`` passes to the folder ``sink``, each exactly once."""
    with _settings(records.sparkSession):
        return start(once_per_horizon(records, horizon_seconds), "dedup_post_stream_24h", checkpoint, trigger=trigger, sink_path=sink)


class _EarliestOnce(StatefulProcessor):
    """Passes the earliest row of an id's first batch and nothing after it."""

    def __init__(self, columns: list[str]):
        self.columns = columns

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.sent = handle.getValueState("sent", "ids array<string>")

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        known = self.sent.get()
        sent, first = set(known[0]) if known else set(), {}
        for row in rows:
            i, at = row["id"], (row["fetched_at"], row["subreddit"])
            if i not in sent and (i not in first or at < first[i][0]):
                first[i] = at, row
        if first:
            self.sent.update(([*sent, *first],))
        for _, row in first.values():
            yield Row(**{c: row[c] for c in self.columns})

    def close(self) -> None:
        pass


def start_collection(listings: DataFrame, sent: str, checkpoint: str, trigger: dict | None = None):
    """Find each post's first sighting in a stream of enabled listings and write
    it to the folder ``sent`` as the nine message fields and ``fetched_at``."""
    ship_package(listings.sparkSession)
    rows = listings.where(F.col("id").isNotNull())
    first = _bucketed(rows).transformWithState(_EarliestOnce(rows.columns), rows.schema, "append", "ProcessingTime")
    messages = normalize_listings(first, "fetched_at")
    with _settings(listings.sparkSession):
        return start(messages, "collect_posts", checkpoint, trigger=trigger, sink_path=sent)


def start_publishing(sent: DataFrame, target: str, checkpoint: str, trigger: dict | None = None, fmt: str = "text", options: dict | None = None):
    """Append one JSON message for each row that ``start_collection`` writes.

    The folder of a file format gets every message exactly once. With
    ``fmt='kafka'`` (``options`` carry the servers and topic) Spark may repeat
    messages of a batch that broke off; ingest drops such repeats by id."""
    messages = encode_posts(sent)
    if fmt == "kafka":
        return messages.writeStream.format("kafka").options(**(options or {})).option("checkpointLocation", checkpoint).trigger(
            **(trigger or {"processingTime": "0 seconds"})).start()
    return start(messages.select(F.col("value").cast("string")), "publish_posts", checkpoint, trigger=trigger, sink_path=target, fmt=fmt)
