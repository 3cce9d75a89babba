"""Fact-check and story jobs against SQL statements or brute-force versions."""

from __future__ import annotations

import itertools

import pandas as pd
import pytest

from credence.operators.stories import pairs_sharing_rare_words
from credence.plans import factchecks as fplans
from credence.plans import stories as splans
from tests.oracle import assert_same, run_sql

CASES = [
    (fplans.fact_check_labels, fplans.FACT_CHECK_LABELS_SQL),
    (fplans.classifier_agreement, fplans.CLASSIFIER_AGREEMENT_SQL),
    (fplans.threshold_sweep, fplans.THRESHOLD_SWEEP_SQL),
    (fplans.calibration_bins, fplans.CALIBRATION_BINS_SQL),
    (fplans.reviewer_disagreement, fplans.REVIEWER_DISAGREEMENT_SQL),
    (fplans.domain_fact_check_rates, fplans.DOMAIN_FACT_CHECK_RATES_SQL),
    (fplans.credibility_vs_fact_checks, fplans.CREDIBILITY_VS_FACT_CHECKS_SQL),
    (splans.story_spread, splans.STORY_SPREAD_SQL),
    (splans.viral_stories, splans.VIRAL_STORIES_SQL),
    (splans.story_first_reporters, splans.STORY_FIRST_REPORTERS_SQL),
    (splans.story_lifecycle, splans.STORY_LIFECYCLE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_same(job(spark, base), run_sql(base, sql))


def _story_keys(base):
    keys = run_sql(base, f"SELECT DISTINCT story_key FROM ({splans.STORY_ROWS_SQL})").story_key
    return [k for k in keys if k is not None]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_near_duplicates_against_all_pairs(spark, request, folder):
    base = request.getfixturevalue(folder)
    sets = {k: frozenset(k.split(" ")) for k in _story_keys(base)}
    sets = {k: v for k, v in sets.items() if len(v) >= 3}
    truth = set()
    for a, b in itertools.combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= 0.8:
            truth.add((a, b))
    got = {(r.key_a, r.key_b): r.jaccard for r in splans.near_duplicate_titles(spark, base).collect()}
    for (a, b), j in got.items():
        assert a < b and j >= 0.8
        assert j == pytest.approx(len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
    if truth:
        assert len(truth & set(got)) >= 0.9 * len(truth)


def test_common_words_bring_no_titles_together(spark):
    # Titles made up for the test: seven words that all of them use and three of their own, and one reworded copy.
    common = "after and for in of report the".split()
    titles = [(i, common + [f"x{i}", f"y{i}", f"z{i}"]) for i in range(300)] + [(300, common + ["x7", "y7", "other"])]
    keys = spark.createDataFrame(titles, "id long, words array<string>")
    assert [tuple(r) for r in pairs_sharing_rare_words(keys, 0.8, 3).collect()] == [(7, 300)]


def test_story_components_against_union_find(spark, sf001):
    rows = run_sql(sf001, f"""SELECT post_date, post_time, post_id, {splans.STORY_KEY_SQL} AS ks,
        CASE WHEN url IS NOT NULL AND url <> '' AND NOT coalesce(is_self, false) THEN url END AS ku
        FROM post_table WHERE subreddit IS NOT NULL""")
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, r in rows.iterrows():
        for node in (("s", r.ks), ("u", r.ku)):
            if node[1] is not None and not (isinstance(node[1], float)):
                parent[find(("r", i))] = find(node)
    comp = {}
    for i, r in rows.iterrows():
        comp.setdefault(find(("r", i)), []).append(r.post_id)
    expected = []
    for i, r in rows.iterrows():
        members = comp[find(("r", i))]
        expected.append((r.post_date, r.post_time, r.post_id, min(members), len(members)))
    exp = pd.DataFrame(expected, columns=["post_date", "post_time", "post_id", "component", "component_size"])
    assert_same(splans.story_components(spark, sf001), exp)


def test_trust_propagation_against_pandas(spark, sf001):
    from credence.plans.sql_common import DOMAIN_SQL, SCORED_SQL
    rows = run_sql(sf001, f"""SELECT author, domain, prob_fake::DOUBLE AS p FROM (
        SELECT *, {DOMAIN_SQL} AS domain FROM post_table) WHERE subreddit IS NOT NULL AND {SCORED_SQL}
        AND author IS NOT NULL AND author <> 'None' AND domain IS NOT NULL""")
    a = {x: 1.0 for x in rows.author.unique()}
    d = {}
    for _ in range(20):
        rows["a"] = rows.author.map(a)
        g = rows.assign(num=rows.a * (1 - rows.p)).groupby("domain")
        d = (g.num.sum() / g.a.sum()).to_dict()
        rows["d"] = rows.domain.map(d)
        a = rows.groupby("author").d.mean().to_dict()
    exp = pd.DataFrame([("domain", k, v) for k, v in d.items()] + [("author", k, v) for k, v in a.items()],
                       columns=["kind", "entity", "score"])
    assert_same(splans.trust_propagation(spark, sf001), exp, float_tol=1e-9)


def test_story_components_collapse_a_long_chain(spark):
    import datetime as dt

    from credence.operators.stories import story_components
    from credence.schemas import STORED_POST
    t = dt.datetime(2026, 3, 1)
    rows = []
    # Row i carries story i // 2 and link (i + 1) // 2, so all 40 rows chain up.
    for i in range(40):
        rows.append((f"p{i:03d}", f"story {i // 2}", "news", "", t.date(), t + dt.timedelta(seconds=i),
                     None, None, None, "a", f"https://x.example/{(i + 1) // 2}", 1, False))
    rows.append(("z", "alone here", "news", "", t.date(), t, None, None, None, "a", None, 1, False))
    got = {r.post_id: (r.component, r.component_size)
           for r in story_components(spark.createDataFrame(rows, STORED_POST)).collect()}
    assert all(got[f"p{i:03d}"] == ("p000", 40) for i in range(40))
    assert got["z"] == ("z", 1)
