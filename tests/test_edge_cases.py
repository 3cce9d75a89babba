"""Hand-made edge cases for the column rules, the message round trip, keyed
writes and the plans Spark builds."""

from __future__ import annotations

import datetime as dt
from hypothesis import strategies as st

from credence.functions.columns import (
    combined_text, epoch_to_post_time, is_pending, parse_key_time, title_preview, utc_date,
)
from credence.operators.listings import normalize_listings
from credence.schemas import LISTING


def test_epoch_truncates_to_the_second_and_dates_in_utc(spark):
    df = spark.createDataFrame([(1704153599.9,), (1704153600.0,), (float("nan"),), (1e15,), (None,), (-1.0,)],
                               "e double")
    rows = df.select(epoch_to_post_time("e").alias("t")).select("t", utc_date("t").alias("d")).collect()
    assert rows[0].t == dt.datetime(2024, 1, 1, 23, 59, 59) and rows[0].d == dt.date(2024, 1, 1)
    assert rows[1].t == dt.datetime(2024, 1, 2, 0, 0, 0) and rows[1].d == dt.date(2024, 1, 2)
    assert [r.t for r in rows[2:]] == [None, None, None, None]


def test_combined_text_keeps_the_space(spark):
    df = spark.createDataFrame([("a", None), (None, "b"), (None, None)], "title string, text string")
    assert [r.c for r in df.select(combined_text("title", "text").alias("c")).collect()] == ["a ", " b", " "]


def test_key_time_parsing_is_strict(spark):
    df = spark.createDataFrame([("2024-01-02 03:04:05",), ("nope",), ("2024-01-02T03:04:05",),
                                ("2024-01-02 03:04:05.000",), (None,), ("2024-02-30 00:00:00",)], "s string")
    got = [r.t for r in df.select(parse_key_time("s").alias("t")).collect()]
    assert got == [dt.datetime(2024, 1, 2, 3, 4, 5), None, None, None, None, None]


def test_preview_and_pending(spark):
    df = spark.createDataFrame([("x" * 60, None), ("short", -1.0), (None, 0.0), ("é😀", 0.3)],
                               "title string, p float")
    rows = df.select(title_preview("title").alias("v"), is_pending("p").alias("pend")).collect()
    assert rows[0].v == "x" * 50 + "..." and rows[1].v == "short..." and rows[2].v is None
    assert rows[3].v == "é😀..."
    assert [r.pend for r in rows] == [True, True, False, False]


def test_missing_author_becomes_none_text(spark):
    t = dt.datetime(2026, 3, 1)
    df = spark.createDataFrame([("a", "t", None, "news", 3, "u", 1.0, None, False, t)], LISTING)
    row = normalize_listings(df).first()
    assert row.author == "None" and row.upvotes == 3 and row.text is None


# Message fields made up for the test: arbitrary text, including accents,
# emoji, quotes, backslashes and newlines.
texts = st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=40))


def _row(pid, when, prob, pred, title="t"):
    return (pid, title, "news", "", when.date(), when, prob, pred,
            dt.datetime(2026, 3, 3) if prob is not None and prob >= 0 else None, "a", "u", 1, False)


class ConstantModel:
    """A made-up classifier that gives every text the same answer."""

    def __init__(self, logit):
        self.logit = logit

    def __call__(self):
        return self

    def predict(self, texts):
        return [[0.0, self.logit]] * len(texts), [1] * len(texts)
