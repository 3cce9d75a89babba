"""Passages repeated across documents, found on line sequences and cut from all copies but the first.

Every non-blank line is a symbol. Prefix doubling ranks all suffixes of the
documents' line sequences by their first 1, 2, 4, ... lines, each rank named by
one of the places that share it. Suffixes that agree in their first L lines are
one interval of the suffix array, and two overlapping ranks of a power-of-two
length identify that interval for any L.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from credence.session import ship_package, work_dir

MIN_WORDS = 50
_LINE = "id long, version long, at int, line_a long, line_b long, forward int, backward int"


def _line_rows(min_words: int):
    """Per non-blank line: its place, two hashes of its text, and the lengths in
    lines of the shortest runs of ``min_words`` words that start and end there."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[list] = [[] for _ in range(7)]
            for key, version, text in zip(*(batch.column(i) for i in range(3))):
                lines = [s for s in map(bytes.strip, (text.as_py() or "").encode().split(b"\n")) if s]
                total = [0, *accumulate(len(s.split()) for s in lines)]
                for at, line in enumerate(lines):
                    digest = hashlib.blake2b(line, digest_size=16).digest()
                    end = bisect_left(total, total[at] + min_words)
                    begin = bisect_right(total, total[at + 1] - min_words) - 1
                    for column, value in zip(out, (
                            key.as_py(), version.as_py(), at, int.from_bytes(digest[:8], "little", signed=True),
                            int.from_bytes(digest[8:], "little", signed=True),
                            end - at if end < len(total) else None, at + 1 - begin if begin >= 0 else None)):
                        column.append(value)
                if len(out[0]) > 50_000:
                    yield _batch(out)
                    out = [[] for _ in range(7)]
            yield _batch(out)
    return run


def _batch(columns: list[list]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int32()]
    names = [c.split()[0] for c in _LINE.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   min_words: int = MIN_WORDS) -> DataFrame:
    """Columns ``id``, ``version`` (a hash of the text) and ``gone``: per
    document, the non-blank lines (counted from 0) that belong to a run of at
    least ``min_words`` words which stands earlier in the corpus, by id and line,
    and does not overlap that earlier run.

    A maximal repeated run is the union of the shortest runs of enough words
    that start or end at its lines, so those alone are looked up. They have at
    most ``min_words`` lines, which bounds the number of doubling steps."""
    ship_package(docs.sparkSession)
    work_dir(docs.sparkSession)
    place = ["id", "version", "at"]
    lines = (docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull())
             .select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("version"), F.col(text_col))
             .mapInArrow(_line_rows(min_words), _LINE))
    # A line that occurs once can't be part of a repeat and leaves the ranking here.
    ranked = _rank(lines, ["line_a", "line_b"]).select(*place, "forward", "backward", "rank").checkpoint()
    wanted = (ranked.select("id", "version", F.col("at").alias("begin"), F.col("forward").alias("length"))
              .unionByName(ranked.select("id", "version", (F.col("at") - F.col("backward") + 1).alias("begin"),
                                         F.col("backward").alias("length")))
              .where("length IS NOT NULL").distinct().checkpoint())
    longest = wanted.agg(F.max("length")).first()[0] or 0
    # Each step's runs are stored: one plan over all steps would hold all their broadcast tables at once.
    found, step = [], 1
    while True:
        begins = ranked.select("id", "version", F.col("at").alias("begin"), F.col("rank").alias("begin_rank"))
        ends = ranked.select("id", "version", F.col("at").alias("other"), F.col("rank").alias("other_rank"))
        found.append(wanted.where(F.col("length").between(step, 2 * step - 1)).join(begins, ["id", "version", "begin"])
                     .withColumn("other", F.col("begin") + F.col("length") - step)
                     .join(ends, ["id", "version", "other"])
                     .select("id", "version", "begin", "length", "begin_rank", "other_rank").checkpoint())
        if longest < 2 * step:
            break
        # The rank by 2 * step lines comes from the ranks of both halves.
        halves = ranked.withColumn("other", F.col("at") + step).join(ends, ["id", "version", "other"])
        ranked = _rank(halves.withColumnRenamed("rank", "half"), ["half", "other_rank"]).select(*place, "rank").checkpoint()
        step *= 2
    runs = found[0]
    for more in found[1:]:
        runs = runs.unionByName(more)
    interval = ["length", "begin_rank", "other_rank"]
    heads = (runs.groupBy(*interval).agg(F.min(F.struct("id", "version", "begin")).alias("head"), F.count(F.lit(1)).alias("n"))
             .where("n > 1").drop("n"))
    same_text = (F.col("id") == F.col("head.id")) & (F.col("version") == F.col("head.version"))
    copies = runs.join(heads, interval).where(~same_text | (F.col("begin") >= F.col("head.begin") + F.col("length")))
    return (copies.select("id", "version", F.explode(F.sequence("begin", F.col("begin") + F.col("length") - 1)).alias("at"))
            .groupBy("id", "version").agg(F.sort_array(F.collect_set("at")).alias("gone")))


def _rank(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose keys occur more than once, with a ``rank`` that equal keys share."""
    ranks = (rows.groupBy(*keys).agg(F.min(F.xxhash64("id", "version", "at")).alias("rank"), F.count(F.lit(1)).alias("n"))
             .where("n > 1").drop("n"))
    return rows.join(ranks, keys)


def _without(text: str, gone: set[int]) -> str:
    """The text without the given non-blank lines, and without blank ones between two of them."""
    kept, blanks, at, cut = [], [], 0, False
    for line in text.split("\n"):
        if not line.encode().strip():
            blanks.append(line)
            continue
        if at in gone:
            kept += [] if cut else blanks
        else:
            kept += [*blanks, line]
        blanks, cut, at = [], at in gone, at + 1
    return "\n".join(kept + blanks)


@F.pandas_udf(StringType())
def _cut_lines(text: pd.Series, gone: pd.Series) -> pd.Series:
    return pd.Series([None if t is None or g is None else _without(t, set(g)) for t, g in zip(text, gone)], dtype=object)


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without the lines that ``repeated_lines`` finds, plus the column
    ``lines_removed`` (a column of that name is replaced). Of a passage, the copy
    with the smallest id stays whole; a document that holds nothing but earlier
    passages ends up with an empty text.

    Lines compare without surrounding white space, blank lines don't count.
    Null texts stay null and rows with a null id stay as they are. Rows that
    repeat an id and text are one place; other rows of one id are documents of
    their own. Other columns pass through."""
    gone = repeated_lines(docs, id_col, text_col, min_words).select(
        F.col("id").alias("_id"), F.col("version").alias("_version"), F.col("gone").alias("_gone"))
    joined = docs.join(gone, (F.col(id_col) == F.col("_id")) & (F.xxhash64(text_col) == F.col("_version")), "left")
    touched = F.col("_gone").isNotNull()
    cut = joined.withColumn("_cut", _cut_lines(F.when(touched, F.col(text_col)), "_gone"))
    columns = [F.when(touched, F.col("_cut")).otherwise(F.col(c)).alias(c) if c == text_col else F.col(c)
               for c in docs.columns if c != "lines_removed"]
    return cut.select(*columns, F.when(touched, F.size("_gone")).otherwise(0).alias("lines_removed"))
