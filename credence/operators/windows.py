"""Time sweeps that stay parallel when one group is huge.

A window partitioned only by a group key sends the whole group to one task.
These helpers split each group into fixed time buckets: the ordered work runs
per (group, bucket), and only one summary row per bucket is ordered across the
group, so the largest task holds one bucket of one group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def prev_next_in_time(df: DataFrame, keys: list[str], t: str, bucket_seconds: int) -> DataFrame:
    """Add ``prev_t`` and ``next_t``: the previous and next value of ``t`` among
    rows with the same ``keys`` (``t`` distinct within keys)."""
    b = F.floor(F.col(t) / bucket_seconds)
    df = df.withColumn("_b", b)
    inner = Window.partitionBy(*keys, "_b").orderBy(t)
    df = (df.withColumn("_p", F.lag(t).over(inner))
            .withColumn("_n", F.lead(t).over(inner)))
    edges = df.groupBy(*keys, "_b").agg(F.min(t).alias("_lo"), F.max(t).alias("_hi"))
    across = Window.partitionBy(*keys).orderBy("_b")
    edges = edges.select(*keys, "_b", F.lag("_hi").over(across).alias("_pb"),
                         F.lead("_lo").over(across).alias("_nb"))
    out = df.join(edges, [*keys, "_b"])
    return (out.withColumn("prev_t", F.coalesce("_p", "_pb"))
               .withColumn("next_t", F.coalesce("_n", "_nb"))
               .drop("_b", "_p", "_n", "_pb", "_nb"))


def prefix_sum_by_time(df: DataFrame, keys: list[str], t: str, tiebreak: str, value: str,
                       bucket_seconds: int, out: str) -> DataFrame:
    """Add ``out``: the running sum of ``value`` over rows with the same ``keys``
    ordered by (``t``, ``tiebreak``), this row included. Rows equal in both
    order columns are summed together, as a range frame does."""
    # One numeric order key, so a range frame can sum ties together; the
    # tiebreak must lie in 0..3.
    df = (df.withColumn("_b", F.floor(F.col(t) / bucket_seconds))
            .withColumn("_o", F.col(t).cast("long") * 4 + F.col(tiebreak)))
    inner = (Window.partitionBy(*keys, "_b").orderBy("_o")
             .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    df = df.withColumn("_in", F.sum(value).over(inner))
    totals = df.groupBy(*keys, "_b").agg(F.sum(value).alias("_tot"))
    across = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*keys, "_b", F.coalesce(F.sum("_tot").over(across), F.lit(0)).alias("_off"))
    joined = df.join(totals, [*keys, "_b"])
    return joined.withColumn(out, F.col("_in") + F.col("_off")).drop("_b", "_o", "_in", "_off")


def sums_before(df: DataFrame, keys: list[str], t: str, values: list[str], bucket_seconds: int) -> DataFrame:
    """``keys``, ``t`` and for each of ``values`` its sum over rows with the same
    keys and a smaller ``t``. There must be one row for each ``keys`` and ``t``."""
    df = df.withColumn("_b", F.floor(F.col(t) / bucket_seconds))
    inner = Window.partitionBy(*keys, "_b").orderBy(t).rowsBetween(Window.unboundedPreceding, -1)
    across = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    totals = df.groupBy(*keys, "_b").agg(*[F.sum(v).alias(f"_{v}") for v in values])
    before = totals.select(*keys, "_b", *[F.coalesce(F.sum(f"_{v}").over(across), F.lit(0)).alias(f"_{v}") for v in values])
    within = df.select(*keys, t, "_b", *[F.coalesce(F.sum(v).over(inner), F.lit(0)).alias(v) for v in values])
    return within.join(before, [*keys, "_b"]).select(*keys, t, *[(F.col(v) + F.col(f"_{v}")).alias(v) for v in values])
