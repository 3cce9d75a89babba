"""Draw documents at random such that their words resemble a target's.

Words and word sequences fall into hashed buckets. A bucket's gain tells how
much more of the target than of the documents it holds; documents are drawn
without replacement, those with high gains most likely.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from credence.llm.words import text_slices
from credence.session import ship_package, work_dir

BUCKETS = 10_000
BLOCK_BYTES = 4 << 20
# Everything in ASCII but digits and small letters parts words.
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def hashed_features(texts: pa.Array, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket and text number of every run of 1 to ``longest`` words, and the number of words per text."""
    lists = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), _BETWEEN)
    words, text = pc.list_flatten(lists), pc.list_parent_indices(lists)
    # A text that starts or ends between words has an empty one there.
    real = pc.greater(pc.binary_length(words), 0)
    words, text = words.filter(real).dictionary_encode(), text.filter(real).to_numpy()
    spelling = words.dictionary.cast(pa.binary()).to_pylist()
    word = words.indices.to_numpy().astype(np.int64)
    run, sums = word, np.array([zlib.crc32(w) for w in spelling], dtype=np.int64)
    found, owners = [(sums % buckets)[run]], [text]
    for size in range(2, longest + 1):
        # A run's number and the next word's make the number of a longer run.
        pairs, run = np.unique(run[:-1] * len(spelling) + word[size - 1:], return_inverse=True)
        before, last = np.divmod(pairs, max(1, len(spelling)))
        sums = np.array([zlib.crc32(b" " + spelling[w], int(c)) for c, w in zip(sums[before], last)], dtype=np.int64)
        whole = text[size - 1:] == text[:len(run)]
        found.append((sums % buckets)[run[whole]])
        owners.append(text[:len(run)][whole])
    return np.concatenate(found), np.concatenate(owners), np.bincount(text, minlength=len(texts))


def _count(longest: int, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for _, texts in text_slices(batch.column(0), BLOCK_BYTES):
                total += np.bincount(hashed_features(texts, longest, buckets)[0], minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["bucket", "n"])
    return run


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many features of a one-column table fall into each bucket."""
    rows = texts.mapInArrow(_count(longest, buckets), "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(buckets)
    counts[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return counts


def _weigh(gains: np.ndarray, longest: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_slices(batch.column(1), BLOCK_BYTES):
                bucket, text, words = hashed_features(texts, longest, len(gains))
                features = np.bincount(text, minlength=len(texts))
                sums = np.bincount(text, weights=gains[bucket], minlength=len(texts)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(texts)), pa.array(words.astype(np.int64)), pa.array(features.astype(np.int64)),
                     pa.array(sums // np.maximum(features, 1))], names=["doc_id", "n_words", "n_features", "weight"])
    return run


def draw_documents(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", target_text: str = "text",
                   percent: int = 10, min_words: int = 20, longest: int = 1, buckets: int = BUCKETS, seed: int = 2024) -> DataFrame:
    """Every document with its chance to be drawn, and the place of those drawn.

    Columns: ``doc_id``; ``n_words``; ``n_features``, its runs of 1 to ``longest``
    words; ``weight``, their mean gain in thousandths of a nat, rounded down;
    ``score``, the weight plus Gumbel noise that seed and id determine; and ``rank``.
    Of the documents with ``min_words`` words or more, the highest-scoring
    ``percent`` in a hundred are drawn and ranked from 1, ties by id; the others' rank is null.

    Null texts are empty. A document without words weighs 0. Rows with a null
    id share their noise, and repeated rows are drawn one by one."""
    ship_package(docs.sparkSession)
    work_dir(docs.sparkSession)
    text = F.col(text_col).cast("string")
    own = bucket_counts(docs.select(text), longest, buckets)
    wanted = bucket_counts(target.select(F.col(target_text).cast("string")), longest, buckets)
    gains = np.floor(1000 * np.log((wanted + 1) * (own.sum() + buckets) / ((own + 1) * (wanted.sum() + buckets))))
    weighed = docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text")).mapInArrow(
        _weigh(gains, longest), "doc_id long, n_words long, n_features long, weight long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    scored = weighed.withColumns({"score": F.col("weight") + F.floor(-1000 * F.log(-F.log(share))),
                                  "able": F.col("n_words") >= min_words}).checkpoint()
    # The noise spreads documents over thousands of scores, so counting those above each
    # score ranks them without sorting all in one task.
    per_score = scored.where("able").groupBy("score").agg(F.count(F.lit(1)).alias("n"))
    above = F.coalesce(F.sum("n").over(Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    drawn = scored.where("able").count() * percent // 100
    place = F.col("above") + F.row_number().over(Window.partitionBy("score", "able").orderBy("doc_id", "n_features"))
    return scored.join(per_score.select("score", above.alias("above")), "score", "left").withColumn("place", place).select(
        "doc_id", "n_words", "n_features", "weight", "score",
        F.when(F.col("able") & (F.col("place") <= drawn), F.col("place")).cast("long").alias("rank"))
