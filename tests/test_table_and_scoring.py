"""Post-table reports, keyed merges and scoring jobs against SQL statements,
plus the scoring edge cases."""

from __future__ import annotations

import datetime as dt

import pytest

from credence.functions.columns import fake_probability, verdict
from credence.plans import scoring as splans
from credence.plans import table as tplans
from tests.oracle import assert_same, run_sql

CASES = [
    (tplans.combined_text, tplans.COMBINED_TEXT_SQL),
    (tplans.title_previews, tplans.TITLE_PREVIEWS_SQL),
    (tplans.parse_score_times, tplans.PARSE_SCORE_TIMES_SQL),
    (tplans.unscored_posts, tplans.UNSCORED_POSTS_SQL),
    (tplans.read_day_posts, tplans.READ_DAY_POSTS_SQL),
    (tplans.pending_backlog_by_day, tplans.PENDING_BACKLOG_BY_DAY_SQL),
    (tplans.scoring_latency_by_day, tplans.SCORING_LATENCY_BY_DAY_SQL),
    (tplans.key_second_collisions, tplans.KEY_SECOND_COLLISIONS_SQL),
    (tplans.community_activity_hourly, tplans.COMMUNITY_ACTIVITY_HOURLY_SQL),
    (tplans.apply_score_updates, tplans.APPLY_SCORE_UPDATES_SQL),
    (tplans.current_reliability_by_community, tplans.CURRENT_RELIABILITY_BY_COMMUNITY_SQL),
    (tplans.backfill_posts, tplans.BACKFILL_POSTS_SQL),
    (splans.stand_in_scores, splans.STAND_IN_SCORES_SQL),
    (splans.scoring_batch, splans.SCORING_BATCH_SQL),
    (splans.probabilities_from_logits, splans.PROBABILITIES_FROM_LOGITS_SQL),
    (splans.apply_model_outputs, splans.APPLY_MODEL_OUTPUTS_SQL),
    (splans.model_version_drift, splans.MODEL_VERSION_DRIFT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_same(job(spark, base), run_sql(base, sql))


def test_classify_pending_scores_every_pending_row_once(spark, sf001):
    as_of = dt.datetime(2026, 6, 1, 12, 0, 0)
    got = splans.classify_pending_posts(spark, sf001, as_of=as_of)
    expected = run_sql(sf001, f"""
        SELECT post_date, post_time, post_id, _p AS prob_fake, _pred AS prediction,
               TIMESTAMPTZ '2026-06-01 12:00:00+00' AS last_checked
        FROM ({splans.STAND_IN_TEMPLATE_SQL.format(src='post_table')})
        WHERE prob_fake IS NULL OR CAST(prob_fake AS VARCHAR) = 'nan' OR prob_fake = -1.0""")
    assert_same(got, expected)


def _pending(i, day):
    t = dt.datetime.combine(day, dt.time(0, 0)) + dt.timedelta(minutes=i)
    return (f"p{i:04d}", f"title {i}", "news", "body", day, t, -1.0, None, None, "a", "https://x.example/", 1, False)


def test_logit_and_threshold_edges(spark):
    df = spark.createDataFrame([([0.0, 0.0],), ([0.0, 1000.0],), ([1000.0, 0.0],), ([1.0],), (None,),
                                ([float("nan"), 1.0],), ([0.0, float("inf")],)], "logits array<float>")
    got = [r.p for r in df.select(fake_probability("logits").alias("p")).collect()]
    assert got[:3] == [0.5, 1.0, 0.0] and got[3:] == [None] * 4
    probs = spark.createDataFrame([(0.85, 0.85), (0.0, 0.0), (1.0, 1.0)], "d double, f float")
    rows = probs.select(verdict("d").alias("vd"), verdict("f").alias("vf")).collect()
    assert [r.vd for r in rows] == ["True", "True", "Fake"]
    assert [r.vf for r in rows] == ["Fake", "True", "Fake"]
    edge = spark.createDataFrame([(None,), (float("nan"),), (-1.0,)], "p float")
    assert [r.v for r in edge.select(verdict("p").alias("v")).collect()] == [None, None, None]


def test_scores_do_not_depend_on_batch_size(spark, sf001):
    a = splans.stand_in_scores(spark, sf001, batch_size=7)
    b = splans.stand_in_scores(spark, sf001, batch_size=1000).repartition(3)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_approx_quantiles_within_rank_error(spark, sf001):
    got = tplans.approx_score_quantiles(spark, sf001).toPandas()
    exact = run_sql(sf001, """SELECT subreddit, list_sort(list(prob_fake)) AS v FROM post_table
                              WHERE subreddit IS NOT NULL AND prob_fake IS NOT NULL AND CAST(prob_fake AS VARCHAR) <> 'nan'
                                AND prob_fake >= 0 GROUP BY subreddit""").set_index("subreddit")
    assert len(got) == len(exact)
    for _, row in got.iterrows():
        values = list(exact.loc[row.subreddit, "v"])
        n = len(values)
        assert row.n == n
        for q, est in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            ranks = [i + 1 for i, v in enumerate(values) if abs(v - est) < 1e-7]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1
