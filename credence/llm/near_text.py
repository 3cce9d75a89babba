"""Near-duplicate documents by SuperMinHash signatures of their word shingles.

A signature value is the smallest of the permutation ranks that a document's
shingles draw for it. Each shingle deals its ranks out over all values by one
random permutation, so the values of a signature are correlated in a way that
lowers their variance, and dealing stops as soon as no value can fall further.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credence.llm.words import mix, shingle_sets, text_blocks
from credence.operators.components import connected_components
from credence.session import ship_package

# 42 bands of 6 values: documents at a similarity of 0.8 share no band with a
# probability of (1 - 0.8**6)**42 < 3e-6, those at 0.15 share one in 2,000 cases.
BANDS, ROWS = 42, 6
# Buckets of up to so many classes pair their members directly.
SMALL_BUCKET = 16


def super_minhash(elements: np.ndarray, sizes: np.ndarray, length: int) -> np.ndarray:
    """Signatures (texts x length) of sets given one after another with their
    sizes. Step j gives each element's j-th permuted value the rank j plus a
    random fraction; a set is done once all its values hold lower ranks."""
    texts = len(sizes)
    signature = np.full(texts * length, np.iinfo(np.uint64).max, dtype=np.uint64)
    text = np.repeat(np.arange(texts), sizes)
    row = np.arange(len(elements))
    order = None
    for step in range(length):
        if not len(row):
            break
        draw = mix(elements[row] + np.uint64((step + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1))
        pick = step + (((draw & np.uint64(0xFFFFFFFF)) * np.uint64(length - step)) >> np.uint64(32)).astype(np.int64)
        if step == 0:
            value = pick
        else:
            if order is None:
                # Permutations are needed only where one step was not enough.
                place = np.zeros(len(elements), dtype=np.int64)
                place[row] = np.arange(len(row)) * length
                order = np.tile(np.arange(length, dtype=np.uint8), len(row))
                order[place[row] + first_pick[row]] = 0
            at = place[row]
            value = order[at + pick].astype(np.int64)
            order[at + pick] = order[at + step]
        if step == 0:
            first_pick = pick
        rank = (np.uint64(step) << np.uint64(32)) | (draw >> np.uint64(32))
        np.minimum.at(signature, text[row] * length + value, rank)
        highest = signature.reshape(texts, length).max(axis=1)
        row = row[highest[text[row]] >= np.uint64((step + 1) << 32)]
    return signature.reshape(texts, length)


def _describe(shingle_words: int, bands: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_blocks(batch.column(1)):
                elements, sizes = shingle_sets(texts, shingle_words)
                # Two sums over independent hashes of a set name it.
                filled = sizes > 0
                starts = (np.cumsum(sizes) - sizes)[filled]
                names = np.zeros((2, len(texts)), dtype=np.uint64)
                for k in range(2):
                    names[k, filled] = np.add.reduceat(mix(elements ^ np.uint64(k + 1)), starts) if len(starts) else 0
                signature = super_minhash(elements, sizes, bands * rows)
                keys = np.zeros((len(texts), bands), dtype=np.uint64) + np.arange(bands, dtype=np.uint64)
                for j in range(rows):
                    keys = mix(keys ^ signature[:, j::rows])
                # Four bits a value, sixteen values a word.
                nibbles = np.zeros((len(texts), -(-bands * rows // 16) * 16), dtype=np.uint64)
                nibbles[:, :bands * rows] = mix(signature) & np.uint64(15)
                shifts = np.arange(16, dtype=np.uint64) * np.uint64(4)
                sketch = np.bitwise_or.reduce(nibbles.reshape(len(texts), -1, 16) << shifts, axis=2).view(np.int64)
                offsets = np.arange(len(texts) + 1, dtype=np.int32) * sketch.shape[1]
                ends = np.concatenate([[0], np.cumsum(np.where(filled, bands, 0))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(texts)), pa.array(sizes.astype(np.int64)),
                     pa.array(names[0].view(np.int64)), pa.array(names[1].view(np.int64)),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(keys[filled].ravel().view(np.int64))),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(sketch.ravel()))],
                    names=["id", "n_shingles", "set_a", "set_b", "bands", "sketch"])
    return run


def _shingles_of_pairs(left: pa.Array, right: pa.Array, shingle_words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of text pairs: where each starts, the set sizes of both sides, and all
    shingles of both, sorted, with the pair's number in the top 12 bits."""
    for start, texts in text_blocks(left):
        others = [x.as_py() or b"" for x in right.slice(start, len(texts)).cast(pa.binary())]
        a, a_sizes = shingle_sets(texts, shingle_words)
        b, b_sizes = shingle_sets(others, shingle_words)
        pair = np.arange(len(texts))
        both = np.concatenate([_with_pair(a, pair, a_sizes), _with_pair(b, pair, b_sizes)])
        both.sort()
        yield start, a_sizes, b_sizes, both


def _with_pair(elements: np.ndarray, pair: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return (np.repeat(pair, sizes).astype(np.uint64) << np.uint64(52)) | (elements >> np.uint64(12))


def _linked(shingle_words: int, percent: int):
    """Keep the pairs (a, b, text_a, text_b) whose full shingle sets are similar enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(batch.num_rows, dtype=bool)
            for start, a_sizes, b_sizes, both in _shingles_of_pairs(batch.column(2), batch.column(3), shingle_words):
                shared = both[1:][both[1:] == both[:-1]] >> np.uint64(52)
                common = np.bincount(shared.astype(np.int64), minlength=len(a_sizes))
                keep[start:start + len(a_sizes)] = (common > 0) & (
                    100 * common >= percent * (a_sizes + b_sizes - common))
            yield pa.RecordBatch.from_arrays([batch.column(i).filter(pa.array(keep)) for i in (0, 1)], names=["a", "b"])
    return run


def _differing(shingle_words: int):
    """For pairs (a, b, text_a, text_b, version): the sizes of both sets and the
    shingles that only one of them holds, named apart for each version of text a."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, a_sizes, b_sizes, both in _shingles_of_pairs(batch.column(2), batch.column(3), shingle_words):
                same = np.concatenate([[False], both[1:] == both[:-1], [False]])
                alone = both[~(same[1:] | same[:-1])] if len(both) else both
                ends = np.searchsorted(alone >> np.uint64(52), np.arange(len(a_sizes) + 1, dtype=np.uint64)).astype(np.int32)
                a, b, version = (batch.column(i).slice(start, len(a_sizes)) for i in (0, 1, 4))
                version = np.repeat(version.to_numpy(zero_copy_only=False).view(np.uint64), np.diff(ends))
                shingles = mix(version ^ (alone & np.uint64((1 << 52) - 1))).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [a, b, pa.array(a_sizes.astype(np.int64)), pa.array(b_sizes.astype(np.int64)),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(shingles))],
                    names=["a", "b", "n_a", "n_b", "differing"])
    return run


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5,
                    percent: int = 80, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """Groups of documents connected by near-duplicate links.

    Two documents are linked when their sets of distinct word shingles have
    ``100 * intersection >= percent * union``. Returns one row per input row:
    ``id_col``, ``n_shingles``, ``component_id`` (the smallest id reachable by
    links, itself included) and ``kept`` (id = component_id).

    Documents with equal sets are one class, compared once. Classes meet in
    signature-band buckets. Each bucket first checks its members against its
    smallest one, which joins most groups of copies with one check a member.
    Buckets that still hold several groups check their members against the one
    that meets most others anywhere, the likely source of edited copies. What is
    still apart is paired in small buckets, and in large ones where it shares rare
    differences from that source. All links are confirmed on the full texts.

    A null or empty text has no shingles and links with nothing. A null id
    links with nothing, has a null component and is kept. Rows that repeat an
    id are one node with the links of all their texts."""
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    described = texts.mapInArrow(
        _describe(shingle_words, bands, rows),
        "id long, n_shingles long, set_a long, set_b long, bands array<long>, sketch array<long>").checkpoint()
    same_set = ["n_shingles", "set_a", "set_b"]
    filled = described.where(F.col("id").isNotNull() & (F.col("n_shingles") > 0))
    classes = filled.groupBy(*same_set).agg(F.min("id").alias("class_id"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch"))
    members = classes.select(F.explode("bands").alias("bucket"), "class_id", "n_shingles").repartition("bucket")
    sizes = members.groupBy("bucket").agg(F.min(F.struct("class_id", "n_shingles")).alias("head"),
                                          F.count(F.lit(1)).alias("members")).where("members > 1")
    met = members.join(sizes, "bucket").select(
        "bucket", "members", "class_id", "n_shingles", F.col("head.class_id").alias("head"),
        F.col("head.n_shingles").alias("head_n"), (F.col("members") > 2).alias("several")).checkpoint()
    first = (met.where((F.col("class_id") != F.col("head")) & _sizes_fit("n_shingles", "head_n", percent))
             .select(F.col("head").alias("a"), F.col("class_id").alias("b")).distinct())
    links = _confirm(texts, first, shingle_words, percent).checkpoint()
    groups = connected_components(links)
    pair_up = [
        lambda split: _pairs_with_central(split, percent),
        lambda split: _remaining_pairs(split.where(F.col("members") <= SMALL_BUCKET), classes.select("class_id", "sketch"), percent, bands * rows)
        .unionByName(_pairs_by_differences(split.where(F.col("members") > SMALL_BUCKET), texts, shingle_words, percent)).distinct()]
    for pairs in pair_up:
        split = _split_buckets(met, groups).checkpoint()
        if split.isEmpty():
            break
        # Later buckets are among these, so the other texts aren't shuffled again.
        texts = texts.join(split.select(F.col("class_id").alias("id")).distinct(), "id", "left_semi").checkpoint()
        links = links.unionByName(_confirm(texts, pairs(split), shingle_words, percent).checkpoint())
        groups = connected_components(links)
    # Equal sets join their class, classes their component. Texts that share an id are one node, so they link their classes.
    ties = filled.join(classes.drop("bands", "sketch"), same_set).select("id", "class_id").checkpoint()
    shared = ties.groupBy("id").agg(F.min("class_id").alias("a"), F.max("class_id").alias("b")).where("a < b")
    if not shared.isEmpty():
        same_id = ties.join(shared.select("id", "a"), "id").select("a", F.col("class_id").alias("b"))
        groups = connected_components(links.unionByName(same_id))
    named = (ties.join(groups.withColumnRenamed("node", "class_id"), "class_id", "left")
             .groupBy("id").agg(F.min(F.coalesce("component", "class_id")).alias("component")))
    return (described.join(named, "id", "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True))))


def _sizes_fit(a: str, b: str, percent: int) -> Column:
    """Sets whose sizes differ more than this can't be similar enough."""
    return 100 * F.least(a, b) >= percent * F.greatest(a, b)


def _with_texts(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    known = texts.where(F.col("id").isNotNull())
    left = pairs.join(known.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
    both = left.join(known.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
    return both.select("a", "b", "text_a", "text_b")


def _confirm(texts: DataFrame, pairs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    return _with_texts(texts, pairs).mapInArrow(_linked(shingle_words, percent), "a long, b long")


def _split_buckets(met: DataFrame, groups: DataFrame) -> DataFrame:
    """The members of buckets that hold more than one group, with their group and
    the bucket's largest one. Pairs are settled in buckets of two."""
    # A stored flag, since for a comparison Spark builds a Bloom filter of a megabyte in each task and merges all in one.
    known = met.where("several").join(groups.withColumnRenamed("node", "class_id"), "class_id", "left").select(
        "bucket", "members", "class_id", "n_shingles", F.coalesce("component", "class_id").alias("component"))
    shares = known.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("n"))
    largest = (shares.groupBy("bucket").agg(F.max(F.struct("n", "component")).alias("top"), F.count(F.lit(1)).alias("groups"))
               .where("groups > 1").select("bucket", F.col("top.component").alias("largest")))
    return known.join(largest, "bucket")


def _with_central(split: DataFrame) -> DataFrame:
    """Adds ``c``, the member of each bucket that shares buckets with most others."""
    reach = split.groupBy("class_id").agg(F.sum("members").alias("reach"))
    central = split.join(reach, "class_id").groupBy("bucket").agg(F.max(F.struct("reach", "class_id", "n_shingles", "component")).alias("c"))
    return split.join(central, "bucket")


def _pairs_with_central(split: DataFrame, percent: int) -> DataFrame:
    """Each member with the central one of its bucket."""
    return (_with_central(split).where((F.col("component") != F.col("c.component")) & _sizes_fit("n_shingles", "c.n_shingles", percent))
            .select(F.least("class_id", "c.class_id").alias("a"), F.greatest("class_id", "c.class_id").alias("b")).distinct())


def _pairs_by_differences(split: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Pairs from different groups that can be linked, judged by how both differ from their bucket's central member.

    Sets x and y are linked when they differ in at most r * (|x| + |y|) shingles,
    r = (100 - percent) / (100 + percent). Let X and Y be the shingles in which they
    differ from the central set c. Then x and y differ in |X| + |Y| - 2 * |X & Y|.
    If both are linked to c, they are connected already. Otherwise one, say x, has
    |X| > r * (|x| + |c|), so a link needs |X & Y| > (|Y| - r * (|y| - |c|)) / 2,
    nearly half of Y. It also needs |X & Y| >= |X| - r * (|x| + |y|), and likewise
    for Y. Of shingles sorted by frequency, two lists that share k have one in common
    before their last k - 1, so only those rare ones have to be looked up."""
    central = _with_central(split).withColumn("a", F.col("c.class_id"))
    pairs = central.where("class_id != a").select("a", F.col("class_id").alias("b")).distinct()
    rows = (_with_texts(texts, pairs).withColumn("version", F.xxhash64("a", "text_a"))
            .mapInArrow(_differing(shingle_words), "a long, b long, n_a long, n_b long, differing array<long>")
            .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    groups = split.select(F.col("class_id").alias("b"), "component").distinct()
    size, near, far = F.size("differing"), 100 - percent, 100 + percent
    sized = rows.join(groups, "b").select(
        "row", "b", "n_b", "component", size.alias("size"), (far * size > near * (F.col("n_a") + F.col("n_b"))).alias("far"),
        F.floor((far * size - near * (F.col("n_b") - F.col("n_a"))) / (2 * far)).alias("half"),
        F.greatest(F.lit(1), size - F.floor(near * F.col("n_b") / percent)).alias("least"))
    each = rows.select("row", F.explode("differing").alias("shingle"))
    shared = each.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    lists = (each.join(shared, "shingle").groupBy("row")
             .agg(F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("shared")).join(sized, "row"))

    def rare(rows: DataFrame, needed: Column, side: str) -> DataFrame:
        first = F.slice("shared", F.lit(1), F.greatest(F.lit(0), F.size("shared") - needed + 1).cast("int"))
        columns = [F.col(c).alias(f"{c}_{side}") for c in ("b", "n_b", "component", "size")]
        return (rows.select(F.posexplode(first["shingle"]).alias("at", "shingle"), F.size("shared").alias("n"), *columns)
                .withColumn(f"left_{side}", F.col("n") - F.col("at")).drop("n", "at"))

    x, y = rare(lists.where("far"), F.col("least"), "x"), rare(lists, F.greatest("least", F.col("half") + 1), "y")
    # From their first common shingle on, both lists must still hold as many as a link needs.
    enough = (2 * far * F.least("left_x", "left_y")
              >= far * (F.col("size_x") + F.col("size_y")) - near * (F.col("n_b_x") + F.col("n_b_y")))
    met = x.join(y, "shingle").where((F.col("component_x") != F.col("component_y")) & _sizes_fit("n_b_x", "n_b_y", percent) & enough)
    # Members that are linked to the central one but not grouped with it yet.
    direct = rows.join(sized.where("NOT far").select("row", "component"), "row").join(
        groups.select(F.col("b").alias("a"), F.col("component").alias("group")), "a").where("component != group")
    return (met.select(F.col("b_x").alias("a"), F.col("b_y").alias("b")).unionByName(direct.select("a", "b"))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def _differing_nibbles(bits: Column) -> Column:
    """How many groups of four bits hold a set one."""
    halves = bits.bitwiseOR(F.shiftrightunsigned(bits, 1))
    return F.bit_count(halves.bitwiseOR(F.shiftrightunsigned(halves, 2)).bitwiseAND(F.lit(0x1111111111111111)))


def _remaining_pairs(split: DataFrame, sketches: DataFrame, percent: int, values: int) -> DataFrame:
    """Pairs from different groups of a bucket; members of its largest group meet only those outside it.

    Documents with one passage in common can share a bucket by chance. Their
    sketches tell them apart before a pair is made: they hold four bits of each
    signature value, of which just similar sets differ in a known share, and five
    standard deviations more are let through."""
    apart = (100 - percent) / 100 * 15 / 16
    most = math.ceil(values * apart + 5 * math.sqrt(values * apart * (1 - apart)))
    sides = split.join(sketches, "class_id")
    names = ["class_id", "n_shingles", "component", "sketch"]
    a = sides.where("component != largest").select("bucket", *[F.col(c).alias(f"{c}_a") for c in names])
    b = sides.select("bucket", *[F.col(c).alias(f"{c}_b") for c in names])
    differing = sum((_differing_nibbles(F.col("sketch_a")[i].bitwiseXOR(F.col("sketch_b")[i])) for i in range(-(-values // 16))), F.lit(0))
    return (a.join(b, "bucket").where((F.col("component_a") != F.col("component_b")) & _sizes_fit("n_shingles_a", "n_shingles_b", percent)
                                      & (differing <= most))
            .select(F.least("class_id_a", "class_id_b").alias("a"), F.greatest("class_id_a", "class_id_b").alias("b")).distinct())
