"""Reliability reports against their SQL statements, plus hand-made edge cases."""

from __future__ import annotations

import datetime as dt

import pytest

from credence.operators import reliability as rel
from credence.plans import reliability as plans
from credence.schemas import STORED_POST
from tests.oracle import assert_same, run_sql

CASES = [
    (plans.reliability_by_community, plans.RELIABILITY_BY_COMMUNITY_SQL),
    (plans.reliability_by_author, plans.RELIABILITY_BY_AUTHOR_SQL),
    (plans.reliability_by_domain, plans.RELIABILITY_BY_DOMAIN_SQL),
    (plans.reliability_by_period, plans.RELIABILITY_BY_PERIOD_SQL),
    (plans.community_daily_reliability, plans.COMMUNITY_DAILY_RELIABILITY_SQL),
    (plans.community_domain_reliability, plans.COMMUNITY_DOMAIN_RELIABILITY_SQL),
    (plans.top_fake_authors_per_community, plans.TOP_FAKE_AUTHORS_PER_COMMUNITY_SQL),
    (plans.source_credibility, plans.SOURCE_CREDIBILITY_SQL),
    (plans.top_unreliable_domains, plans.TOP_UNRELIABLE_DOMAINS_SQL),
    (plans.cross_verify_posts, plans.CROSS_VERIFY_POSTS_SQL),
    (plans.corroboration_by_community, plans.CORROBORATION_BY_COMMUNITY_SQL),
    (plans.post_trust_scores, plans.POST_TRUST_SCORES_SQL),
    (plans.domain_weekly_reliability, plans.DOMAIN_WEEKLY_RELIABILITY_SQL),
    (plans.author_domain_concentration, plans.AUTHOR_DOMAIN_CONCENTRATION_SQL),
    (plans.community_source_mix, plans.COMMUNITY_SOURCE_MIX_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_same(job(spark, base), run_sql(base, sql))


def _post(pid, prob, pred, *, sub="news", url="https://a.example.com/x", title="Same story",
          when=dt.datetime(2026, 3, 1, 12, 0, 0), author="alice", is_self=False):
    return (pid, title, sub, "", when.date(), when, prob, pred, None, author, url, 1, is_self)


def test_pending_sentinel_never_enters_the_mean(spark):
    rows = [_post("a", 0.2, "True"), _post("b", 0.9, "Fake"), _post("c", -1.0, None),
            _post("d", float("nan"), None), _post("e", None, None), _post("f", 0.5, "True", sub=None)]
    out = rel.reliability_by_community(spark.createDataFrame(rows, STORED_POST)).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.subreddit, r.n_posts, r.n_fake) == ("news", 2, 1)
    assert r.reliability == pytest.approx(0.45)


def test_domain_rules(spark):
    from pyspark.sql import functions as F
    from credence.functions.columns import domain_of
    urls = [("https://WWW.A.example.com:8/x?y#z", False), ("http://a b/", False),
            ("/r/news/x", False), ("https://m.b.example.org", False), (None, False),
            ("https://c.example.net/p", True), ("ftp://d.example.com/", False), ("", False)]
    df = spark.createDataFrame(urls, "url string, is_self boolean")
    got = [r.d for r in df.select(domain_of("url", "is_self").alias("d")).collect()]
    assert got == ["a.example.com", None, None, "b.example.org", None, None, None, None]


def test_cross_verify_boundary(spark):
    t0 = dt.datetime(2026, 3, 1, 0, 0, 0)
    rows = [_post("a", 0.1, "True", url="https://one.example/x", when=t0),
            _post("b", 0.1, "True", url="https://two.example/x", when=t0 + dt.timedelta(hours=24)),
            _post("c", 0.1, "True", url="https://one.example/y", title="Other story", when=t0),
            _post("d", 0.1, "True", url="https://two.example/y", title="other  STORY!",
                  when=t0 + dt.timedelta(hours=24, seconds=1)),
            _post("e", 0.1, "True", url="https://one.example/z", title="Other story",
                  when=t0 + dt.timedelta(hours=30))]
    df = spark.createDataFrame(rows, STORED_POST)
    got = {r.post_id: (r.n_other_domains, r.corroborated)
           for r in rel.cross_verify_posts(df).collect()}
    assert got["a"] == (1, True) and got["b"] == (1, True)
    # c and d are 24 h 1 s apart; e (one.example) lies 5 h 59 s after d.
    assert got["c"] == (0, False)
    assert got["d"] == (1, True)
    assert got["e"] == (1, True)


def test_cross_verify_on_a_hot_story_matches_a_direct_count(spark):
    import bisect
    import random

    rng = random.Random(7)
    t0 = dt.datetime(2026, 3, 1)
    domains = [f"d{i}.example" for i in range(60)]
    rows, raw = [], []
    # One story carried 3000 times by 60 domains over 60 days (gaps of a day
    # or more are common), plus a second, rarer one.
    for i in range(3200):
        story = "Hot story" if i < 3000 else "Cold story"
        when = t0 + dt.timedelta(seconds=rng.randrange(0, 60 * 86400))
        dom = rng.choice(domains if i < 3000 else domains[:2])
        rows.append(_post(f"p{i:05d}", 0.1, "True", url=f"https://{dom}/a", title=story, when=when))
        raw.append((f"p{i:05d}", story.lower(), dom, int(when.replace(tzinfo=dt.timezone.utc).timestamp())))
    got = {r.post_id: r.n_other_domains for r in
           rel.cross_verify_posts(spark.createDataFrame(rows, STORED_POST)).collect()}
    times = {}
    for _, story, dom, t in raw:
        times.setdefault((story, dom), []).append(t)
    for v in times.values():
        v.sort()
    for pid, story, dom, t in raw:
        want = 0
        for (s2, d2), ts in times.items():
            if s2 != story or d2 == dom:
                continue
            k = bisect.bisect_left(ts, t - 86400)
            if k < len(ts) and ts[k] <= t + 86400:
                want += 1
        assert got[pid] == want, pid
