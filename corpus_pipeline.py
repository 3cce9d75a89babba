"""From raw documents to packed training sequences, stage by stage.

Every stage works on what the one before it kept; all but the last return the
columns of the documents table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credence.llm.decontaminate import remove_leaks
from credence.llm.jobs import vocabulary_path
from credence.llm.language import identify_languages, train_text_model
from credence.llm.near_text import near_duplicates
from credence.llm.packing import pack_documents
from credence.llm.repeated_lines import remove_repeated_lines
from credence.session import job_dir
from credence.sources.tables import table_path


ROW = "_row"


def _numbered(docs: DataFrame) -> DataFrame:
    """Stored documents with a number for each row, since ids may be missing or repeat."""
    return docs.withColumn(ROW, F.monotonically_increasing_id())


def _without(rows: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The numbered documents that ``verdicts`` doesn't reject by ``kept`` being false."""
    return rows.join(verdicts.where("NOT kept").select(ROW), ROW, "left_anti").drop(ROW)


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language: no letters, or unlike all
    labelled text. If no text is labelled, only those without letters go."""
    model, rows = train_text_model(docs, "text", "lang"), _numbered(docs)
    return _without(rows, identify_languages(rows, model, ROW, "text", declared_col="lang", host_col="source"))


def first_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds, and drop documents that held nothing else."""
    cut = remove_repeated_lines(docs)
    left = cut.where((F.col("lines_removed") == 0) | F.col("text").rlike(r"\S"))
    changed = F.when(F.col("lines_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return left.withColumn("n_chars", changed).select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: five-word shingles, similarity 0.8."""
    rows = _numbered(docs)
    return _without(rows, near_duplicates(rows, ROW))


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return remove_leaks(_numbered(docs), spark.read.parquet(table_path(sf_dir, "benchmark")), ROW).drop(ROW)


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all tokens in sequences of 2048."""
    return pack_documents(docs, vocabulary_path())


STAGES = [
    ("language", known_languages),
    ("repeated passages", first_passages),
    ("near duplicates", distinct_documents),
    ("benchmark leaks", clean_of_benchmarks),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is stored in the shared work folder."""
    folder = job_dir(spark, "corpus", uuid.uuid4().hex)
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
