"""Collector rules and listing reports against their SQL statements."""

from __future__ import annotations

import datetime as dt

import pytest

from credence.operators import listings as ops
from credence.plans import listings as plans
from credence.schemas import COMMUNITIES, LISTING
from tests.oracle import assert_same, run_sql

CASES = [
    (plans.read_feed_job, plans.READ_FEED_SQL),
    (plans.normalize_listings, plans.NORMALIZE_LISTINGS_SQL),
    (plans.newest_per_community, plans.NEWEST_PER_COMMUNITY_SQL),
    (plans.first_sightings, plans.FIRST_SIGHTINGS_SQL),
    (plans.collect_new_posts, plans.COLLECT_NEW_POSTS_SQL),
    (plans.vote_trajectories, plans.VOTE_TRAJECTORIES_SQL),
    (plans.selftext_edits, plans.SELFTEXT_EDITS_SQL),
    (plans.crossposted_ids, plans.CROSSPOSTED_IDS_SQL),
    (plans.late_arrivals_by_day, plans.LATE_ARRIVALS_BY_DAY_SQL),
    (plans.author_activity, plans.AUTHOR_ACTIVITY_SQL),
    (plans.community_author_overlap, plans.COMMUNITY_AUTHOR_OVERLAP_SQL),
    (plans.approx_heavy_domains, plans.APPROX_HEAVY_DOMAINS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_same(job(spark, base), run_sql(base, sql))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_distinct_authors_within_five_percent(spark, request, folder):
    base = request.getfixturevalue(folder)
    exact = run_sql(base, plans.EXACT_DISTINCT_AUTHORS_SQL).set_index("subreddit")
    got = plans.approx_distinct_authors(spark, base).toPandas().set_index("subreddit")
    assert sorted(got.index) == sorted(exact.index)
    for name, row in got.iterrows():
        want = exact.loc[name, "exact_authors"]
        assert abs(row.approx_authors - want) <= 0.05 * want
        assert row.n_rows == exact.loc[name, "n_rows"]


def _community_rows():
    t = dt.datetime(2026, 1, 1)
    return [("news", True, 10, 2, 60, t), ("rumormill", False, 10, 2, 60, t)]


def test_newest_ten_with_tie_and_first_sighting(spark):
    t0 = dt.datetime(2026, 3, 1, 12, 0, 0)
    poll = t0 + dt.timedelta(minutes=5)
    rows = [(f"p{i:02d}", f"title {i}", "u", " News", i, "https://a.example/x", 1000.0 + i, "", False, poll)
            for i in range(10)]
    # Two posts tie on created_utc; the higher id must win the last place.
    rows += [("q1", "t", "u", "news", 1, "u", 1000.0, "", False, poll),
             ("q2", "t", "u", "news", 1, "u", 1000.0, "", False, poll)]
    # The same post in a later poll with more votes, and a disabled community.
    rows += [("p09", "title 9", "u", "news", 99, "u", 1009.0, "", False, poll + dt.timedelta(hours=1)),
             ("z1", "t", "u", "rumormill", 1, "u", 5000.0, "", False, poll)]
    listings = spark.createDataFrame(rows, LISTING)
    comms = spark.createDataFrame(_community_rows(), COMMUNITIES)
    enabled = ops.enabled_listings(listings, comms, keep_limit=True)
    first_poll = ops.newest_per_community(enabled).where("fetched_at = '2026-03-01 12:05:00'")
    kept = {r.id for r in first_poll.collect()}
    assert "q2" in kept and "q1" not in kept and "p00" not in kept and len(kept) == 10
    sight = {r.id: (r.score, r.n_polls) for r in ops.first_sightings(enabled).collect()}
    assert sight["p09"] == (9, 2)
    assert "z1" not in sight


def test_read_feed_as_a_stream_equals_batch(spark, sf001, tmp_path):
    import os

    import pyarrow.parquet as pq

    from credence.sources import tables
    from credence.sources.feed import read_feed
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    table = pq.read_table(os.path.join(sf001, "listings.parquet"))
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), os.path.join(landing, "poll-000.parquet"))
    pq.write_table(table.slice(half), os.path.join(landing, "poll-001.parquet"))
    comms = tables.communities(spark, sf001)
    stream = read_feed(spark, landing, comms, streaming=True)
    q = (stream.writeStream.format("memory").queryName("feed_stream_test")
         .option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start())
    q.awaitTermination()
    got = spark.sql("SELECT * FROM feed_stream_test")
    batch = read_feed(spark, landing, comms)
    assert got.exceptAll(batch).count() == 0 and batch.exceptAll(got).count() == 0
    assert batch.count() > 0
