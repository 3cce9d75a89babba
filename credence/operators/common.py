"""Small helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def scalar(one_value: DataFrame) -> Column:
    """The single value of a one-row, one-column aggregate as a column: a
    scalar subquery, computed once and used as a constant, with no join."""
    return one_value.scalar()


def ratio(num, den) -> Column:
    """num / den in double, null when the denominator is zero or null."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.when(d != 0, n.cast("double") / d.cast("double"))


def rank_top(df: DataFrame, order: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with a 1-based rank. The sort is a
    distributed top-k; only ``n`` rows reach the final numbering."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
