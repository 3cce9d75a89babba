"""Ratings known at the time of a post and coordinated accounts. Posts in the last two tests are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from credence.operators import foresight as ops
from credence.plans import foresight as plans
from credence.schemas import STORED_POST
from tests.oracle import assert_same, run_sql

CASES = [(plans.credibility_at_posting, plans.CREDIBILITY_AT_POSTING_SQL), (plans.coordinated_authors, plans.COORDINATED_AUTHORS_SQL)]
START = dt.datetime(2026, 3, 1)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_same(job(spark, base), run_sql(base, sql))


def _post(pid, hours, author="x", title="t", checked=None, label=None, host="a.example"):
    when = START + dt.timedelta(hours=hours)
    score = None if label is None else 0.9 if label == "Fake" else 0.1
    return (pid, title, "news", "", when.date(), when, score, label, checked and START + dt.timedelta(hours=checked), author, f"https://{host}/", 1, False)


def test_only_earlier_scores_count(spark):
    rows = [_post("1", 0, checked=5, label="True"), _post("2", 5), _post("3", 5.001, checked=40, label="Fake"),
            _post("4", 39, host="b.example"), _post("5", 60)]
    got = {r.post_id: (r.n_known, r.n_true, r.credibility) for r in ops.credibility_at_posting(spark.createDataFrame(rows, STORED_POST)).collect()}
    assert got == {"1": (0, 0, None), "2": (0, 0, None), "3": (1, 1, 1.0), "4": (0, 0, 1.0), "5": (2, 1, 0.5)}


def test_pairs_need_two_stories_within_the_hour(spark):
    rows = [_post("1", 0.9, "b", "One!"), _post("2", 1.9, "a", "one"), _post("3", 7, "a", "two"), _post("4", 6, "b", "Two"),
            _post("5", 7, "c", "two"), _post("6", 8.01, "c", "one"), _post("7", 7.5, "a", "two"), _post("8", 9, "a", "three")]
    got = ops.coordinated_authors(spark.createDataFrame(rows, STORED_POST)).collect()
    assert [tuple(r) for r in got] == [("a", "b", 2, 3, 2)]
