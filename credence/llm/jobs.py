"""Corpus jobs: each reads its tables from a folder, runs one operator over all rows and returns what it decided."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credence.llm.chats import render_chats
from credence.llm.decontaminate import find_leaks
from credence.llm.domain_score import score_documents
from credence.llm.language import identify_languages, markup_language, train_text_model
from credence.llm.near_text import near_duplicates
from credence.llm.near_vectors import near_duplicate_vectors
from credence.llm.packing import pack_documents
from credence.llm.phrases import mine_phrases
from credence.llm.repeated_lines import remove_repeated_lines
from credence.llm.resampling import draw_documents
from credence.llm.secret_spans import FORMS, find_secrets
from credence.llm.shards import assign_shards, rendezvous_shard
from credence.llm.warc import archive_pages, read_warc
from credence.session import job_dir
from credence.sources.tables import table_path

SHARDS = 24
SENT_LABELS = 5_000_000


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def vocabulary_path() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def duplicate_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of 0.95 or more."""
    return near_duplicate_vectors(_table(spark, base_dir, "embeddings"))


def duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share 80 % or more of their two-word shingles."""
    return near_duplicates(_table(spark, base_dir, "documents"), shingle_words=2)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each document's tokens stand in training sequences of 2048 tokens."""
    return pack_documents(_table(spark, base_dir, "documents"), vocabulary_path())


def chat_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logged conversations as chat text, without snapshots that a longer one continues."""
    return render_chats(_table(spark, base_dir, "conversations"))


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents without passages of 50 words or more that an earlier one holds."""
    return remove_repeated_lines(_table(spark, base_dir, "documents").select("doc_id", "text"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's shard of 24, its place there, and its shard should a 25th be added."""
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    records = _table(spark, base_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = assign_shards(records, "doc_id", [1.0] * SHARDS, ["size", "text_crc32"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
                         rendezvous_shard(F.col("doc_id"), [1.0] * (SHARDS + 1)).alias("grown_shard"))


def leaked_benchmark_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items that stand in documents, word for word or with up to a fifth of their words edited."""
    return find_leaks(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, from its text, its declared language and what its source usually carries."""
    docs = _table(spark, base_dir, "documents")
    model = train_text_model(docs, "text", "lang")
    return identify_languages(docs, model, "doc_id", "text", declared_col="lang", host_col="source")


def page_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every web page, from its text, its markup, its address and what its host usually carries."""
    model = train_text_model(_table(spark, base_dir, "documents"), "text", "lang")
    host = F.regexp_extract("url", r"^[a-zA-Z]+://([^/?#:]+)", 1)
    pages = _table(spark, base_dir, "pages").select(
        "page_id", "url", F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1>|<[^>]*>", " ").alias("text"),
        markup_language(F.col("html")).alias("declared"), F.when(host != "", host).alias("host"))
    pages = pages.withColumn("domain", F.regexp_extract("host", r"([^.]+\.[^.]+)$", 1))
    return identify_languages(pages, model, "page_id", "text", "declared", "url", "host", "domain")


def document_target_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much more each document reads like those labelled as good and not toxic than like the others."""
    good = _table(spark, base_dir, "labels").where("quality = 1 AND toxic = 0").select("doc_id").distinct().withColumn("good", F.lit(True))
    # Texts are shuffled for this join only if there are too many labels to send along.
    good = F.broadcast(good) if good.count() <= SENT_LABELS else good
    docs = _table(spark, base_dir, "documents").select("doc_id", "text").join(good, "doc_id", "left")
    return score_documents(docs, "doc_id", "text", "good")


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages as WARC files, repeated payloads once, and list the records read back from them."""
    path = job_dir(spark, "warc", uuid.uuid4().hex)
    archive_pages(_table(spark, base_dir, "pages"), path, "page_id", "html", "url")
    number = lambda c: F.regexp_extract(c, r"^<urn:record:(-?\d+)>$", 1).cast("long")
    return read_warc(spark, path).select(
        number("record_id").alias("page_id"), F.col("payload_length").alias("payload_bytes"), "payload_digest", "record_type",
        number("refers_to").alias("refers_to"))


def frequent_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return mine_phrases(_table(spark, base_dir, "documents"))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where documents hold credentials, by known forms and by their randomness."""
    found = find_secrets(_table(spark, base_dir, "documents"))
    written = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    count = lambda kind: F.size(F.filter("known", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, FORMS), F.sha2(written("known"), 256).alias("base_sha256"), written("spans").alias("spans"))


def benchmark_like_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """A tenth of the documents, drawn such that their words resemble the benchmark's."""
    drawn = draw_documents(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
