"""Reading the engine's tables from a folder of Parquet tables.

Each table ``name`` lives at ``{base_dir}/{name}.parquet`` (a file or a folder
of files). Tables are read with their declared schema, never an inferred one,
so column pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from credence.schemas import TABLE_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    """Where table ``name`` lives under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


# Configuration tables stay as they are: a few rows need no spreading.
CONFIG_TABLES = {"communities"}


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A declared-schema batch scan of one table, spread over the task slots
    when it arrives as fewer splits than there are slots."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path(base_dir, name))
    return df if name in CONFIG_TABLES else spread_small_input(df)


def spread_small_input(df: DataFrame) -> DataFrame:
    """A table stored as one large file (one row group) scans as a single task.
    Spread it round-robin over the slots so per-row work runs in parallel; an
    input already split into at least as many tasks as slots, as any large
    table is, is left as it is. Filters and column pruning still reach the scan."""
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def stream_table(spark: SparkSession, base_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The same table as a stream of appended files."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_stream_glob(table_path(base_dir, name)))


def _stream_glob(path: str) -> str:
    """The file source watches folders; a glob on the last character lets it
    follow a table stored as one file as well as a folder of files."""
    return path[:-1] + "[" + path[-1] + "]"


# One reader per table, for the jobs.
def communities(spark, base_dir):
    return read_table(spark, base_dir, "communities")


def listings(spark, base_dir):
    return read_table(spark, base_dir, "listings")


def post_stream(spark, base_dir):
    return read_table(spark, base_dir, "post_stream")


def post_table(spark, base_dir):
    return read_table(spark, base_dir, "post_table")


def score_updates(spark, base_dir):
    return read_table(spark, base_dir, "score_updates")


def model_outputs(spark, base_dir):
    return read_table(spark, base_dir, "model_outputs")


def fact_checks(spark, base_dir):
    return read_table(spark, base_dir, "fact_checks")
