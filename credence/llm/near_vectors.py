"""Near-duplicate embeddings through iterative quantisation and multi-index Hamming tables.

A rotation learnt on a sample spreads the vectors' variance evenly over all
axes, so that their signs make balanced binary codes. Each table indexes a
substring of the code; vectors that agree in any substring are compared by
their original values.
"""

from __future__ import annotations

import bisect
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credence.operators.components import connected_components
from credence.session import ship_package, work_dir

SAMPLE_ROWS = 20_000
CODE_AXES = 128
# The share of links right at the threshold that all tables together may miss.
MISSED = 1e-3
# Vectors that the plan is measured on, and the most tables that it may have.
PLAN_ROWS, MOST_TABLES = 2000, 1 << 14
# Copying a vector into a bucket takes as long as about so many comparisons.
COPY_COST = 250
BLOCK_ROWS = 2048
ROWS_PER_TASK = 50_000


def learn_rotation(sample: np.ndarray, seed: int, steps: int = 30) -> np.ndarray:
    """Axes (dimensions x bits) whose signs lose least of the centred sample:
    its main directions, turned by alternating between the nearest corners of the
    cube and the rotation that fits them best."""
    bits = min(sample.shape[1], CODE_AXES)
    _, directions = np.linalg.eigh(sample.T @ sample)
    directions = directions[:, ::-1][:, :bits]
    projected = sample @ directions
    turn, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(bits, bits)))
    for _ in range(steps):
        left, _, right = np.linalg.svd(projected.T @ np.where(projected @ turn >= 0, 1.0, -1.0))
        turn = left @ right
    return directions @ turn


def plan_tables(sample: np.ndarray, rows: int, threshold: float) -> tuple[np.ndarray, int, int]:
    """The centre whose sides the bits tell, bits a table and number of tables.

    Two vectors agree in a bit with 1 - angle / pi, seen from the centre. For
    vectors with a common direction, a centre near their mean keeps buckets
    small but widens the angle of a link, which takes more tables. The plan is the cheapest
    that misses at most MISSED of the links right at the threshold, as measured on
    sampled vectors, each with a made neighbour at that cosine."""
    rng = np.random.default_rng(0)
    own, other = (sample[rng.permutation(len(sample))[:PLAN_ROWS]] for _ in range(2))
    mean = sample.mean(axis=0)
    aside = other - mean + rng.normal(size=own.shape) * 1e-6
    aside -= (aside * own).sum(axis=1, keepdims=True) * own
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    near = threshold * own + math.sqrt(max(0.0, 1 - threshold ** 2)) * aside
    most = max(2, min(sample.shape[1], CODE_AXES, 48, math.ceil(math.log2(max(rows, 2))) - 4))
    plans = []
    for part in (0.0, 0.25, 0.5, 0.75, 1.0):
        linked, any_two = (_agreement(own - part * mean, x - part * mean) for x in (near, other))
        for bits in range(2, most + 1):
            unseen = 1 - linked ** bits
            enough = lambda tables: (unseen ** tables).mean() <= MISSED
            if enough(MOST_TABLES):
                tables = bisect.bisect_left(range(1, MOST_TABLES), True, key=enough) + 1
                plans.append((tables * (COPY_COST + tables + rows * (any_two ** bits).mean()), part, bits, tables))
    _, part, bits, tables = min(plans)
    return part * mean, bits, tables


def _agreement(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The chance that two vectors lie on the same side of a random plane, row by row."""
    lengths = np.linalg.norm(a, axis=1) * np.linalg.norm(b, axis=1)
    return 1 - np.arccos(np.clip((a * b).sum(axis=1) / np.maximum(lengths, 1e-12), -1, 1)) / math.pi


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of length 1 in double precision; shorter ones end in zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(column), width))
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return _unit(out)


def _unit(rows: np.ndarray) -> np.ndarray:
    # Scaling by the largest component first keeps squares of extreme values finite.
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _keys(width: int, centre: np.ndarray, rotations: list[np.ndarray], bits: int, tables: int):
    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = _matrix(batch.column(1), width) - centre
            code = np.concatenate([rows @ r >= 0 for r in rotations], axis=1)
            weights = np.uint64(1) << np.arange(bits, dtype=np.uint64)
            keys = np.stack([(code[:, t * bits:t * bits + bits] * weights).sum(axis=1, dtype=np.uint64) for t in range(tables)], axis=1)
            offsets = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * tables)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(offsets, pa.array(keys.ravel().astype(np.int64)))],
                                             names=["class_id", "keys"])
    return run


def _compare(width: int, threshold: float):
    """Links within the buckets of one task: per vector, how many others it links
    with for the first time, and the smallest vector it reaches in a bucket."""
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("place", "ascending"), ("one", "ascending"), ("two", "ascending"), ("class_id", "ascending")])
        ids, copies, place, one, two, block = (table[c].to_numpy() for c in ("class_id", "copies", "place", "one", "two", "block"))
        vectors = _matrix(table["vector"], width)
        keys = table["keys"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        sizes = table["vector"].combine_chunks().value_lengths().to_numpy()
        new = np.flatnonzero(np.concatenate([[True], (place[1:] != place[:-1]) | (one[1:] != one[:-1]) | (two[1:] != two[:-1])]))
        links, lowest = np.zeros(len(ids), np.int64), ids.copy()
        out = []
        for begin, end in zip(new, [*new[1:], len(ids)]):
            own = slice(begin, end)
            near = np.triu(vectors[own] @ vectors[own].T >= threshold, 1)
            if not near.any():
                continue
            a, b = np.nonzero(near)
            a, b = a + begin, b + begin
            # Blocks of a large bucket meet in pairs; rows of one block meet where it is paired with itself.
            fits = (sizes[a] == sizes[b]) & ((one[begin] == two[begin]) | (block[a] != block[b]))
            a, b = a[fits], b[fits]
            fresh = ~(keys[a, :table_of(place[begin])] == keys[b, :table_of(place[begin])]).any(axis=1)
            np.add.at(links, a[fresh], copies[b[fresh]])
            np.add.at(links, b[fresh], copies[a[fresh]])
            while len(a):
                before = lowest[own].copy()
                low = np.minimum(lowest[a], lowest[b])
                np.minimum.at(lowest, a, low)
                np.minimum.at(lowest, b, low)
                if (before == lowest[own]).all():
                    break
        hit = (links > 0) | (lowest != ids)
        return pa.table({"class_id": ids[hit], "links": links[hit], "lowest": lowest[hit]})
    return run


# A bucket's place holds the number of its table above the bits of its key.
TABLE_SHIFT = 48


def table_of(place: int) -> int:
    return int(place) >> TABLE_SHIFT


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", threshold: float = 0.95) -> DataFrame:
    """Per row: ``id_col``, ``n_links`` (other rows with a cosine of ``threshold``
    or more), ``component_id`` (the smallest id reachable by links, itself
    included) and ``kept`` (id = component_id).

    Every reported link is checked in double precision. Tables are planned so
    that at most MISSED of the links right at the threshold go unseen; closer
    ones are found with near certainty. The rotations are learnt on about
    SAMPLE_ROWS vectors, every vector is indexed.

    Equal vectors are compared once and counted for all their copies. A bucket
    of more than BLOCK_ROWS vectors is compared block by block in separate tasks.
    Vectors that are null, empty, zero or hold null or non-finite values link with
    nothing, and neither do vectors of different lengths. A null id links with
    nothing, has a null component and is kept; rows that repeat an id count as
    separate vectors and share its component."""
    spark = vectors.sparkSession
    ship_package(spark)
    work_dir(spark)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = F.coalesce(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    same = ["name_a", "name_b"]
    named = rows.where(sound).withColumns({n: F.xxhash64(F.lit(i), F.size("vector"), "vector") for i, n in enumerate(same)})
    classes = named.groupBy(*same).agg(F.min("id").alias("class_id"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector")).checkpoint()
    total, width = classes.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    counted = named.drop("vector").join(classes.drop("vector"), same).select("id", "class_id", "copies")
    if total > 1:
        pairs = _links(classes, total, width, threshold).checkpoint()
        sums = pairs.groupBy("class_id").agg(F.sum("links").alias("links"))
        groups = connected_components(pairs.where("lowest != class_id").select("class_id", "lowest")).withColumnRenamed("node", "class_id")
        counted = counted.join(sums, "class_id", "left").join(groups, "class_id", "left")
    else:
        counted = counted.withColumns({"links": F.lit(0), "component": F.col("class_id")})
    found = counted.groupBy("id").agg(F.max(F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                                      F.min(F.coalesce("component", "class_id")).alias("component"))
    return (rows.select("id", sound.alias("sound")).join(found, "id", "left")
            .select(F.col("id").alias(id_col), F.when(F.col("sound"), F.col("n_links")).otherwise(0).cast("long").alias("n_links"),
                    F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True))))


def _links(classes: DataFrame, total: int, width: int, threshold: float) -> DataFrame:
    drawn = classes.where(F.pmod(F.xxhash64("class_id"), F.lit(1_000_000)) <= int(1_000_000 * min(1.0, SAMPLE_ROWS / total)))
    sample = drawn.select("vector").toArrow()["vector"]
    sample = _matrix(sample, width) if len(sample) else np.zeros((1, width))
    centre, bits, tables = plan_tables(sample, total, threshold)
    per_rotation = min(width, CODE_AXES)
    rotations = [learn_rotation(sample - sample.mean(axis=0), seed) for seed in range(math.ceil(bits * tables / per_rotation))]
    keyed = classes.select("class_id", "vector").mapInArrow(_keys(width, centre, rotations, bits, tables), "class_id long, keys array<long>").checkpoint()
    places = keyed.select("class_id", F.posexplode("keys").alias("table", "key")).select(
        "class_id", (F.shiftleft(F.col("table").cast("long"), TABLE_SHIFT) + F.col("key")).alias("place"))
    sizes = places.groupBy("place").agg(F.count(F.lit(1)).alias("n")).where("n > 1").withColumn("blocks", F.ceil(F.col("n") / BLOCK_ROWS).cast("int")).checkpoint()
    # Each block of a bucket meets every other one: it is copied once for each.
    copied = sizes.agg(F.sum(F.col("n") * F.col("blocks"))).first()[0] or 0
    met = (places.join(sizes, "place").withColumn("block", F.pmod(F.xxhash64("class_id"), F.col("blocks")).cast("int"))
           .select("place", "class_id", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
           .select("place", "class_id", "block", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"))
           .join(classes.select("class_id", "copies", "vector"), "class_id").join(keyed, "class_id"))
    share = F.pmod(F.xxhash64("place", "one", "two"), F.lit(math.ceil((copied + 1) / ROWS_PER_TASK)))
    return met.withColumn("share", share).groupBy("share").applyInArrow(_compare(width, threshold), "class_id long, links long, lowest long")
