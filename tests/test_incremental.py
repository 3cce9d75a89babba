"""Jobs that continue from stored results equal those that read everything. All posts are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from credence.operators import story_growth, summaries
from credence.operators.collector import collect_run, sent_ids
from credence.operators.listings import new_posts
from credence.plans.incremental import REPORTS_FROM_POSTS_SQL, reports_from_daily_summaries
from credence.schemas import STORED_POST
from tests.oracle import run_sql

DAY = dt.datetime(2026, 3, 2)


def _post(post_id, title=None, url=None, day=0, author="a", prob=None, label=None):
    at = DAY + dt.timedelta(days=day)
    return (post_id, title, "news", "", at.date(), at, prob, label, None, author, url, 1, False)


def _clusters(rows):
    """Plain version: ids reachable over shared ids, titles and links, by repeated merging."""
    groups = []
    for row in rows:
        keys = {("p", row[0])} | ({("s", row[1])} if row[1] else set()) | ({("u", row[10])} if row[10] else set())
        hit = [g for g in groups if g[0] & keys]
        groups = [g for g in groups if not g[0] & keys]
        groups.append((keys.union(*[g[0] for g in hit]), [row, *[r for g in hit for r in g[1]]]))
    return [g[1] for g in groups]


def test_growing_clusters_equal_clustering_everything(spark, tmp_path):
    rng = random.Random(3)
    pick = lambda name, n: rng.choice([None, *[f"{name}{i}" for i in range(n)]])
    batches = [[_post(f"p{rng.randrange(60):02d}", pick("story ", 25), pick("https://a.example/", 25), 7 * week) for _ in range(14)] for week in range(3)]
    for i, rows in enumerate(batches + batches[-1:]):  # the last one runs twice
        week = min(i, 2)
        day = (DAY + dt.timedelta(days=7 * week)).date()
        story_growth.add_posts(spark.createDataFrame(rows, STORED_POST), str(tmp_path), day)
        everything = _clusters([r for batch in batches[:week + 1] for r in batch])
        expected = {row[0]: min(r[0] for r in group) for group in everything for row in group}
        assert {r.post_id: r.component for r in story_growth.post_clusters(spark, str(tmp_path)).collect()} == expected
        before = _clusters([r for batch in batches[:week] for r in batch])
        changes = {(min(r[0] for r in g), sum(r[4] == day for r in g), len(g), sum(b[0] in g for b in before))
                   for g in everything if any(r[4] == day for r in g)}
        got = story_growth.read_log(spark, str(tmp_path), "changes").where(F.col("batch") == F.lit(day))
        assert {(r.component, r.n_new, r.n_rows, r.n_merged) for r in got.collect()} == changes


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_reports_from_summaries_equal_reports_from_posts(spark, request, folder):
    base, key = request.getfixturevalue(folder), ["grain", "period_start", "subreddit"]
    got = reports_from_daily_summaries(spark, base).toPandas()
    expected = run_sql(base, REPORTS_FROM_POSTS_SQL)
    for df in (got, expected):
        df["period_start"] = df.period_start.astype("datetime64[ns]")
    both = expected.merge(got, on=key, suffixes=("", "_got"))
    assert len(both) == len(got) == len(expected)
    for name in ("n_posts", "n_scored", "n_fake"):
        assert (both[name] == both[f"{name}_got"]).all()
    assert ((both.reliability - both.reliability_got).abs().fillna(0) < 1e-9).all()
    assert (both.reliability.isna() == both.reliability_got.isna()).all()
    assert ((both.n_authors - both.n_authors_got).abs() <= (both.n_authors * 0.05).clip(lower=2)).all()


def test_a_recomputed_day_replaces_its_summary(spark, tmp_path):
    first = [_post("a", day=0, author="x", prob=0.9, label="Fake"), _post("b", day=1, author="x"), _post("c", day=2, author="y")]
    path = str(tmp_path / "days")
    summaries.summarise_days(spark.createDataFrame(first, STORED_POST), path)
    days = [(DAY + dt.timedelta(days=i)).date() for i in range(3)]
    changed = spark.createDataFrame([first[0], _post("d", day=0, author="z")], STORED_POST)
    summaries.summarise_days(changed, path, days[:2])  # nothing is left of the second day
    total = lambda *span: tuple(summaries.report(summaries.read_summaries(spark, path, *span), "subreddit").first())
    assert total() == ("news", 3, 1, 1, pytest.approx(0.1), 3)
    assert total(days[2]) == ("news", 1, 0, 0, None, 1)
    assert total(days[0], days[1]) == ("news", 2, 1, 1, pytest.approx(0.1), 2)


def test_runs_send_each_post_once(spark, tmp_path):
    schema = ("id string, title string, author string, subreddit string, score int, url string, created_utc double, "
              "selftext string, is_self boolean, fetched_at timestamp, post_limit int")
    row = lambda post, community, day: (post, "t", "a", community, 1, None, 5.0, "", True, DAY + dt.timedelta(days=day), 10)
    runs = {"one": [row("a", "news", 0), row("a", "world", 0), row("b", "world", 1)],
            "two": [row("a", "world", 8), row("c", "world", 8)], "three": [row("b", "news", 15)]}
    expected = {"one": {("news", 1, 1), ("world", 2, 1)}, "two": {("world", 2, 1)}, "three": {("news", 1, 0)}}
    root = str(tmp_path)
    for name in ["one", "two", "one", "three"]:  # the first run is repeated later
        result = collect_run(spark.createDataFrame(runs[name], schema), root, name)
        assert {tuple(r) for r in result.collect()} == expected[name]
    sent = spark.read.option("recursiveFileLookup", "true").text(f"{root}/messages")
    assert sorted(r[0] for r in sent.select(F.get_json_object("value", "$.id")).collect()) == ["a", "b", "c"]


def test_old_ids_are_not_shuffled(spark, tmp_path):
    old = spark.table(sent_ids(spark, str(tmp_path / "ids")))
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = new_posts(spark.range(100).select(F.col("id").cast("string")), old)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    assert "SortMergeJoin" in plan and plan.count("Exchange hashpartitioning") == 1
