"""WARC archives as a Spark data source, and archiving of pages with repeated payloads stored once.

Reading: each file is a partition. Conditions on header columns are tested on
a record's headers, and the payloads of other records are passed over.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import Any

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, In, InputPartition, IsNotNull,
                                    StringStartsWith, WriterCommitMessage)

from credence.session import ship_package

FILE_BYTES = 256 << 20
BATCH_BYTES = 4 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# The reader's columns, and the headers that the first ones come from.
HEADERS = {"record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri", "date": "warc-date",
           "payload_digest": "warc-payload-digest", "refers_to": "warc-refers-to", "content_type": "content-type"}
READ_SCHEMA = ", ".join(f"{c} string" for c in HEADERS) + ", payload_length long, payload binary, intact boolean"
# What the writer takes: a revisit has refers_to, the full payload's length and no payload.
WRITE_SCHEMA = "record_id string, target_uri string, payload_sha1 string, payload_length long, payload binary, refers_to string"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{os.path.abspath(path)}")


@dataclass
class _File(InputPartition):
    path: str


@dataclass
class _Written(WriterCommitMessage):
    paths: list


class WarcReader(DataSourceReader):
    def __init__(self, path: str):
        self.path, self.conditions = path, []

    def pushFilters(self, filters: list) -> Iterator:
        """Take the conditions that headers can answer and hand back the others."""
        for condition in filters:
            column = condition.attribute[0] if isinstance(condition, (EqualTo, In, IsNotNull, StringStartsWith)) else None
            if column in HEADERS:
                self.conditions.append(condition)
            else:
                yield condition

    def partitions(self) -> list[_File]:
        files, path = _open(self.path)
        found = files.get_file_info(path)
        inside = [found] if found.type == fs.FileType.File else files.get_file_info(fs.FileSelector(path, recursive=True))
        names = sorted(f.path for f in inside if f.type == fs.FileType.File and f.path.endswith((".warc", ".warc.gz")))
        return [_File(name) for name in names]

    def _wanted(self, record: dict[str, Any]) -> bool:
        for condition in self.conditions:
            value = record[condition.attribute[0]]
            if value is None or not (isinstance(condition, IsNotNull)
                                     or isinstance(condition, StringStartsWith) and value.startswith(condition.value)
                                     or isinstance(condition, EqualTo) and value == condition.value
                                     or isinstance(condition, In) and value in condition.value):
                return False
        return True

    def read(self, partition: _File | None) -> Iterator[pa.RecordBatch]:
        if partition is None:  # how Spark reads a folder without archives
            return
        files, _ = _open(self.path)
        rows, held = [], 0
        with files.open_input_file(partition.path) as raw:
            stream = gzip.GzipFile(fileobj=raw) if partition.path.endswith(".gz") else io.BufferedReader(raw)
            for row in _records(stream, self._wanted):
                rows.append(row)
                held += len(row["payload"] or b"") + 500
                if held > BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _READ_ARROW)
                    rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, _READ_ARROW)


_READ_ARROW = pa.schema([(c, pa.string()) for c in HEADERS]
                        + [("payload_length", pa.int64()), ("payload", pa.binary()), ("intact", pa.bool_())])


def _header_lines(stream) -> dict[str, str]:
    """Header fields up to the blank line, by lower-case name."""
    fields = {}
    while (line := stream.readline().rstrip(b"\r\n")):
        name, _, value = line.partition(b":")
        fields[name.decode("utf-8", "replace").strip().lower()] = value.decode("utf-8", "replace").strip()
    return fields


def _records(stream, wanted) -> Iterator[dict[str, Any]]:
    """The wanted records of an archive. A record that breaks off ends the file with an error."""
    while (line := stream.readline()):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:80]!r}")
        fields = _header_lines(stream)
        length = int(fields["content-length"])
        row = {column: fields.get(header) for column, header in HEADERS.items()}
        row["payload_digest"] = (row["payload_digest"] or "").removeprefix("sha1:") or None
        if not wanted(row):
            stream.seek(length, os.SEEK_CUR)
            continue
        block = stream.read(length)
        if len(block) < length:
            raise ValueError(f"record {row['record_id']} breaks off")
        row["payload"], row["payload_length"] = block, length
        if (row["content_type"] or "").startswith("application/http"):
            head, _, body = block.partition(b"\r\n\r\n")
            told = [x.split(b":")[1] for x in head.split(b"\r\n") if x.lower().startswith(b"content-length:")]
            row["payload"] = None if row["record_type"] == "revisit" else body
            row["payload_length"] = int(told[0]) if told and row["payload"] is None else len(body)
        if row["payload"] is not None and row["payload_digest"]:
            row["intact"] = _base32(hashlib.sha1(row["payload"]).digest()) == row["payload_digest"]
        yield row


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _record(row: dict[str, Any], date: str) -> bytes:
    """One WARC record: a response, or a revisit of the record it refers to."""
    revisit = row["refers_to"] is not None
    payload = row["payload"] or b""
    size = row["payload_length"] if revisit else len(payload)
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % size + payload
    fields = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": row["record_id"], "WARC-Date": date,
              "WARC-Target-URI": row["target_uri"], "WARC-Refers-To": row["refers_to"], "WARC-Profile": REVISIT_PROFILE if revisit else None,
              "WARC-Payload-Digest": "sha1:" + _base32(bytes.fromhex(row["payload_sha1"])),
              "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    lines = [f"{k}: {' '.join(v.split())}" for k, v in fields.items() if v is not None]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n"


class WarcWriter(DataSourceArrowWriter):
    """Every task writes files of its own, which get their final names once all tasks are done."""

    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _Written:
        files, folder = _open(self.path)
        files.create_dir(folder, recursive=True)
        date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        paths, out = [], None
        for batch in iterator:
            for row in batch.to_pylist():
                if out is None or out.tell() > FILE_BYTES:
                    if out is not None:
                        out.close()
                    paths.append(f"{folder}/{uuid.uuid4().hex}.warc.gz")
                    out = files.open_output_stream(f"{paths[-1]}.part", compression=None)
                out.write(gzip.compress(_record(row, date), 1, mtime=0))
        if out is not None:
            out.close()
        return _Written(paths)

    def commit(self, messages: list) -> None:
        files, _ = _open(self.path)
        for path in (p for m in messages if m for p in m.paths):
            files.move(f"{path}.part", path)

    def abort(self, messages: list) -> None:
        files, _ = _open(self.path)
        for path in (p for m in messages if m for p in m.paths):
            files.delete_file(f"{path}.part")


class WarcDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return READ_SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"])

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("WARC archives are only added to; write with mode append")
        return WarcWriter(self.options["path"])


def _register(spark: SparkSession) -> None:
    ship_package(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of a .warc or .warc.gz file, or of all such files in a folder.

    ``payload`` is the body of an HTTP record and the whole block of others, null
    for revisits; ``payload_length`` is that of the full payload; ``intact`` tells
    whether the payload fits its digest. Equality, IN, prefix and not-null
    conditions on header columns are answered before a payload is read."""
    _register(spark)
    return spark.read.format("warc").load(path)


def archive_pages(pages: DataFrame, path: str, id_col: str, payload_col: str, url_col: str, min_revisit_bytes: int = 0) -> None:
    """Write a record per row to gzipped WARC files in ``path``, a folder that all machines share.

    Of rows with equal payloads of ``min_revisit_bytes`` or more, the one with the
    largest id becomes the response and the others revisit it. A null payload is
    empty, a null URL leaves out its header. Rows that repeat an id and payload
    are all responses or all revisits. Record ids read ``<urn:record:ID>``."""
    _register(pages.sparkSession)
    body = F.encode(F.coalesce(payload_col, F.lit("")), "UTF-8")
    named = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("target_uri"), body.alias("payload"))
    named = named.withColumns({"payload_sha1": F.sha1("payload"), "payload_length": F.octet_length("payload").cast("long")})
    # Only ids and digests are compared; payloads move once, spread by id.
    digests = named.select("id", "payload_sha1", "payload_length")
    largest = digests.where(F.col("payload_length") >= min_revisit_bytes).groupBy("payload_sha1").agg(F.max("id").alias("head"))
    revisits = digests.join(largest, "payload_sha1").where(F.col("id") < F.col("head")).select("id", "payload_sha1", "head").distinct()
    record = lambda c: F.concat(F.lit("<urn:record:"), F.col(c).cast("string"), F.lit(">"))
    rows = named.join(revisits, ["id", "payload_sha1"], "left").select(
        F.coalesce(record("id"), F.lit("<urn:record:null>")).alias("record_id"), "target_uri", "payload_sha1", "payload_length",
        F.when(F.col("head").isNull(), F.col("payload")).alias("payload"), record("head").alias("refers_to"))
    rows.write.format("warc").mode("append").save(path)
