"""Author sessions for a prolific account, against a direct scan."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd

from credence.operators.sessions import author_sessions
from tests.oracle import assert_same


def test_sessions_of_a_prolific_author(spark):
    rng = random.Random(11)
    t0 = dt.datetime(2026, 3, 1)
    rows = []
    for i in range(4000):
        author = "busy_bot" if i < 3000 else rng.choice(["a1", "a2", "None", None])
        gap = rng.choice([0, 60, 1799, 1800, 1801, 7200]) if i < 3000 else rng.randrange(0, 90 * 86400)
        rows.append((author, gap))
    times, when = [], {}
    for author, gap in rows:
        base = when.get(author, t0)
        t = base + dt.timedelta(seconds=gap) if author == "busy_bot" else t0 + dt.timedelta(seconds=gap)
        when[author] = t
        times.append((author, t))
    df = spark.createDataFrame(times, "author string, post_time timestamp")
    expected = []
    frame = pd.DataFrame(times, columns=["author", "post_time"])
    frame = frame[frame.author.notna() & (frame.author != "None")].sort_values(["author", "post_time"])
    for author, grp in frame.groupby("author"):
        ts = list(grp.post_time)
        start = prev = ts[0]
        n = 1
        for t in ts[1:]:
            if t - prev > pd.Timedelta(minutes=30):
                expected.append((author, start, prev + pd.Timedelta(minutes=30), n))
                start, n = t, 0
            n += 1
            prev = t
        expected.append((author, start, prev + pd.Timedelta(minutes=30), n))
    exp = pd.DataFrame(expected, columns=["author", "session_start", "session_end", "n_posts"])
    assert_same(author_sessions(df), exp)
