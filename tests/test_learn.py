"""The learned classifier: complete, bounded, reproducible scores and a
held-out AUC that beats chance."""

from __future__ import annotations

import datetime as dt
import json
import os
import random

from pyspark.sql import functions as F

from credence.operators import learn
from credence.plans.learn import train_fake_classifier
from credence.schemas import STORED_POST
from credence.sources import tables


def test_scores_every_stored_post_reproducibly(spark, sf001, tmp_path):
    a = train_fake_classifier(spark, sf001, location=str(tmp_path / "m1"))
    b = train_fake_classifier(spark, sf001, location=str(tmp_path / "m2"))
    n_posts = tables.post_table(spark, sf001).where(F.col("subreddit").isNotNull()).count()
    assert a.count() == n_posts
    assert a.where(F.col("prob_fake").isNull() | (F.col("prob_fake") < 0) | (F.col("prob_fake") > 1)).count() == 0
    assert a.exceptAll(b).count() == 0
    meta = json.loads(spark.read.text(str(tmp_path / "m1" / "metrics")).first()[0])
    assert meta["n_train_labels"] > 0
    assert os.path.isdir(tmp_path / "m1" / "model")


def test_held_out_auc_beats_chance(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    posts = tables.post_table(spark, base).where(F.col("subreddit").isNotNull())
    checks = tables.fact_checks(spark, base)
    model, n = learn.fit_classifier(posts, checks)
    held = learn.labelled_rows(posts, checks).where(learn.is_held_out("post_id"))
    train = learn.labelled_rows(posts, checks).where(~learn.is_held_out("post_id"))
    assert held.join(train, "post_id", "left_semi").count() == 0
    auc, rows = learn.held_out_auc(model, posts, checks)
    assert rows == held.count()
    # Fewer rows say too little about a model.
    assert rows < 200 or auc >= 0.6


def test_learns_what_marks_fakes(spark):
    """Made-up posts, whose fakes use some words and sources more often, with over 200 held-out labels."""
    rng = random.Random(5)
    day = dt.datetime(2026, 3, 1)
    posts, checks = [], []
    for i in range(600):
        fake = rng.random() < 0.5
        words = rng.choices(["shock", "secret", "report", "council", "river", "budget"], [3, 3, 1, 1, 2, 2] if fake else [1, 1, 3, 3, 2, 2], k=4)
        host = rng.choices(["a.example", "b.example"], [2, 1] if fake else [1, 2])[0]
        posts.append((f"p{i}", " ".join(words), "news", "", day.date(), day, None, None, None, f"u{i % 50}", f"https://{host}/{i}", 1, False))
        checks.append((i, f"p{i}", None, "false" if fake else "true", "r", day))
    posts = spark.createDataFrame(posts, STORED_POST)
    checks = spark.createDataFrame(checks, "check_id long, post_id string, url string, verdict string, reviewer string, checked_at timestamp")
    model, _ = learn.fit_classifier(posts, checks)
    auc, rows = learn.held_out_auc(model, posts, checks)
    assert rows >= 200 and auc >= 0.6


def test_every_field_reaches_the_model(spark):
    row = ("p1", "Two Words", "a body\nof five words", "https://www.site.example/x", False, "someone")
    posts = spark.createDataFrame([row, (None,) * 6], "post_id string, title string, text string, url string, is_self boolean, author string")
    full, empty = sorted(learn.post_tokens(posts).collect(), key=lambda r: r.post_id is None)
    assert full.title_tokens == ["", "two", "words"]
    assert full.opening_tokens == ["", "two"]
    assert full.body_tokens == ["", "a", "body", "of", "five", "words"]
    assert full.domain_tokens == ["", "site.example"]
    assert full.author_tokens == ["", "someone"]
    assert [empty[f"{field}_tokens"] for field in learn.FIELDS] == [[""]] * 5
