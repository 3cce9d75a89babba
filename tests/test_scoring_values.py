"""Scoring jobs whose values have no single SQL statement, checked against
DuckDB over plainly decoded records, or against direct library calls."""

from __future__ import annotations

import os

import duckdb
import pandas as pd
import pytest

from credence.plans import scoring as splans
from tests import plain_decoder as ref
from tests.oracle import assert_same, run_sql

STAND_IN = splans.STAND_IN_TEMPLATE_SQL


def _con(frame: pd.DataFrame, name: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.register(name, frame)
    return con


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_least_reliable_communities(spark, request, folder):
    base = request.getfixturevalue(folder)
    dec = ref.decoded_frame(pd.read_parquet(os.path.join(base, "post_stream.parquet")))
    best = dec.sort_values("offset").drop_duplicates(["post_date", "post_time", "id"], keep="last")
    con = _con(best[["subreddit", "title", "text"]], "ing")
    expected = con.execute(f"""
        SELECT subreddit, count(*) AS n_posts, count(*) FILTER (WHERE _pred = 'Fake') AS n_fake,
               (count(*) FILTER (WHERE _pred = 'Fake'))::DOUBLE / count(*) AS fake_rate,
               1 - avg(_p::DOUBLE) AS reliability
        FROM ({STAND_IN.format(src='ing')}) GROUP BY subreddit""").df()
    assert_same(splans.least_reliable_communities(spark, base), expected)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_capped_pass_scores_the_first_pending_rows_of_the_day(spark, request, folder):
    base = request.getfixturevalue(folder)
    day = run_sql(base, "SELECT max(post_date) AS d FROM post_table").d[0]
    day = pd.Timestamp(day).date()
    got = splans.capped_scoring_pass(spark, base, day=day).drop("last_checked")
    expected = run_sql(base, f"""
        WITH d AS (SELECT * FROM post_table WHERE post_date = DATE '{day}'
                   ORDER BY post_time, post_id LIMIT 150),
        p AS (SELECT * FROM d WHERE prob_fake IS NULL OR CAST(prob_fake AS VARCHAR) = 'nan'
                                 OR prob_fake = -1.0
              ORDER BY post_time, post_id LIMIT 50)
        SELECT post_date, post_time, post_id, _p AS prob_fake, _pred AS prediction
        FROM ({STAND_IN.format(src='p')})""")
    assert_same(got, expected)
