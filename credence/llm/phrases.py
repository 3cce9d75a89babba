"""Find word sequences that stand together more often than their parts would by chance.

Phrases are counted one length after the other: a phrase can only be frequent
if both phrases that it holds with one word less are. The counts then lie in
two orders, by the first words and by the last words of a phrase. Merge joins
walk through them in step and give every phrase the counts of its parts and of
the longer phrases around it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from credence.llm.words import BLOCK_BYTES, mix, span_hasher, text_blocks, word_spans
from credence.session import ship_package, work_dir

# Punctuation and line ends part phrases; blanks part words.
_BREAK, _BLANK = 10, 32
_CLEAN = bytes(_BREAK if chr(b) in ".,;:!?\n\v\f\r" else _BLANK if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256))
_SPACE = np.isin(np.arange(256), [_BREAK, _BLANK])
# Frequent phrases mark bits of a table of this size, so that rare ones are passed over
# early. The table only saves work: all phrases that it lets through are counted.
FILTER_BITS = 26
# Hashes are shortened to so many bits for this, which saves room in the shuffle; two phrases that share one may be let through.
HASH_BITS = 44
_SPARE = np.uint64(64 - HASH_BITS)


def _blocks(texts: list[bytes]) -> Iterator[bytes]:
    """The texts in lower case, with single blanks, in blocks that end between phrases."""
    data = b"\n".join(texts).translate(_CLEAN)
    while b"  " in data:
        data = data.replace(b"  ", b" ")
    start = 0
    while len(data) - start > BLOCK_BYTES and (end := data.find(b"\n", start + BLOCK_BYTES)) >= 0:
        yield data[start:end]
        start = end
    yield data[start:]


def _frequent(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys >> np.uint64(64 - FILTER_BITS)
    return (table[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0


class _Block:
    """The phrases of one block of text, each with a hash that its language salts."""

    def __init__(self, text: bytes, salt: np.ndarray):
        self.text, self.salt, data = text, salt, np.frombuffer(text, np.uint8)
        self.starts, self.ends = word_spans(data, _SPACE)
        self.hashes = span_hasher(data)
        # How many breaks come before each word.
        self.breaks = np.cumsum(np.diff(np.cumsum(data == _BREAK)[self.starts], prepend=0) > 0)

    def keys(self, first: np.ndarray, size: int) -> np.ndarray:
        return self.hashes(self.starts[first], self.ends[first + size - 1]) ^ self.salt

    def whole(self, size: int) -> np.ndarray:
        """The first words of all phrases of ``size`` words."""
        first = np.arange(max(0, len(self.starts) - size + 1))
        return first[self.breaks[first] == self.breaks[first + size - 1]]

    def hopeful(self, size: int, table: np.ndarray) -> np.ndarray:
        """Those of them whose two phrases with one word less are frequent."""
        first = self.whole(size)
        return first[_frequent(table, self.keys(first, size - 1)) & _frequent(table, self.keys(first + 1, size - 1))] if size > 1 else first


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, _Block]]:
    for batch in batches:
        for lang in batch.column(0).unique().to_pylist():
            own = batch.filter(pc.equal(batch.column(0), lang))
            salt = np.uint64(int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest()))
            for _, texts in text_blocks(own.column(1)):
                for block in _blocks(texts):
                    yield lang, _Block(block, salt)


def _count(size: int, known):
    """How often each hopeful phrase of ``size`` words occurs, by hash alone."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.frombuffer(known.value, np.uint8)
        for _, block in _read(batches):
            keys, counts = np.unique(block.keys(block.hopeful(size, table), size) >> _SPARE << _SPARE, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], names=["key", "n"])
    return run


def _spell(longest: int, known):
    """The words and counts of all phrases that may be frequent, and the number of all words under an empty phrase."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.frombuffer(known.value, np.uint8)
        for lang, block in _read(batches):
            phrases, sizes, counts = [b""], [0], [len(block.starts)]
            for size in range(1, longest + 1):
                first = block.whole(size)
                keys = block.keys(first, size)
                likely = _frequent(table, keys)
                _, index, found = np.unique(keys[likely], return_index=True, return_counts=True)
                first = first[likely][index]
                phrases += [block.text[s:e] for s, e in zip(block.starts[first].tolist(), block.ends[first + size - 1].tolist())]
                sizes += [size] * len(first)
                counts += found.tolist()
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(phrases)), pa.array(phrases, pa.binary()).cast(pa.string()),
                                              pa.array(sizes, pa.int32()), pa.array(counts, pa.int64())], names=["lang", "phrase", "size", "n"])
    return run


def _mark(table: bytearray, keys: DataFrame) -> int:
    """Set the bits of all keys; returns how many parts of the table had any."""
    place = F.shiftrightunsigned("key", 64 - FILTER_BITS) + 1
    parts = keys.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).toArrow()
    for part, bits in zip(parts["part"].to_pylist(), parts["bits"].to_pylist()):
        own = slice((part - 1) * len(bits), part * len(bits))
        table[own] = (np.frombuffer(table[own], np.uint8) | np.frombuffer(bits, np.uint8)).tobytes()
    return len(parts)


def count_phrases(docs: DataFrame, text_col: str, lang_col: str, longest: int, min_count: int) -> DataFrame:
    """``lang``, ``phrase``, ``size`` (words) and ``a`` (occurrences) of all phrases
    that occur ``min_count`` times or more in a language, and an empty phrase with the number of all its words.

    Hashes only tell which phrases are worth spelling out; these are then counted as text."""
    spark = docs.sparkSession
    ship_package(spark)
    work_dir(spark)
    texts = docs.where(F.col(text_col).isNotNull()).select(
        F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).cast("string").alias("text"))
    table = bytearray(1 << (FILTER_BITS - 3))
    for size in range(1, longest + 1):
        counts = texts.mapInArrow(_count(size, spark.sparkContext.broadcast(bytes(table))), "key long, n long")
        if not _mark(table, counts.groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)):
            break
    return (texts.mapInArrow(_spell(size, spark.sparkContext.broadcast(bytes(table))), "lang string, phrase string, size int, n long")
            .groupBy("lang", "phrase", "size").agg(F.sum("n").alias("a")).where((F.col("a") >= min_count) | (F.col("size") == 0)).checkpoint())


def mine_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", longest: int = 5, min_count: int = 100,
                 top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how far they exceed chance.

    A-Z count as a-z. Phrases have 2 to ``longest`` words, occur ``min_count``
    times or more and never cross punctuation or a line end. With ``n`` words in
    the language, a phrase found ``a`` times whose two parts are found ``l`` and ``r``
    times scores ``floor(1000 * a * n / (l * r))``, at the cut where that is
    lowest (of equal ones, the first). Phrases that only occur inside one longer phrase are left out.

    Columns: ``lang``, ``rank`` (from 1; by score, then ``a``, then the phrase),
    ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``. A null language counts as ``und``; null and
    empty texts hold nothing; repeated rows count each time."""
    counts = count_phrases(docs, text_col, lang_col, longest, min_count)
    phrases = counts.where("size > 1")
    part = lambda name: counts.where("size > 0").select("lang", F.col("phrase").alias(name), F.col("a").alias(name[0]))
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).selectExpr(
        "lang", "phrase", "a", "k", "substring_index(phrase, ' ', k) AS left", "substring_index(phrase, ' ', k - size) AS right")
    joined = (cuts.join(part("left").hint("merge"), ["lang", "left"]).join(part("right").hint("merge"), ["lang", "right"])
              .join(counts.where("size = 0").select("lang", F.col("a").alias("n")), "lang"))
    exact = lambda c: F.col(c).cast("decimal(18,0)")
    scored = joined.withColumn("wanted", exact("a") * exact("n") * 1000).withColumn("chance", exact("l") * exact("r"))
    best = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(F.expr("wanted div chance").alias("score"), "k", "l", "r")).alias("cut"))
    # A phrase is as frequent as a longer one around it only if it never stands alone.
    around = phrases.where("size > 2").selectExpr(
        "lang", "explode(array(substring_index(phrase, ' ', size - 1), substring_index(phrase, ' ', 1 - size))) AS phrase", "a")
    own = best.join(around.hint("merge"), ["lang", "phrase", "a"], "left_anti").select("lang", "phrase", "a", "n", "cut.*")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return own.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
