"""Learning a fake-news classifier from fact checks."""

from __future__ import annotations

from pyspark.sql import functions as F

from credence.operators import learn
from credence.plans.scoring import classify_pending_posts
from credence.plans.table import run_location
from credence.sources import tables


def train_fake_classifier(spark, base_dir, location=None):
    """Fit a classifier on fact-checked posts (held-out ids excluded), save it
    with its label count and held-out AUC, and score every stored post."""
    posts = tables.post_table(spark, base_dir).where(F.col("subreddit").isNotNull())
    checks = tables.fact_checks(spark, base_dir)
    model, n_train = learn.fit_classifier(posts, checks)
    auc, n_held_out = learn.held_out_auc(model, posts, checks)
    learn.save_model(spark, model, location or run_location(spark, "train_fake_classifier"), n_train, auc, n_held_out)
    scored = learn.score_with(model, posts)
    return scored.select("post_date", "post_time", "post_id", "prob_fake")


def classify_with_trained_model(spark, base_dir, location=None, as_of=None):
    """Fit a text classifier on fact-checked posts (held-out ids excluded), save
    it with its label count and held-out AUC, load it again and let it score
    all pending posts of the post table."""
    posts, checks = tables.post_table(spark, base_dir), tables.fact_checks(spark, base_dir)
    location = location or run_location(spark, "classify_with_trained_model")
    model, n_train = learn.fit_classifier(posts, checks, fields=learn.TEXT_FIELDS)
    learn.save_model(spark, model, f"{location}/classifier", n_train, *learn.held_out_auc(model, posts, checks))
    return classify_pending_posts(spark, base_dir, learn.TrainedClassifier(spark, f"{location}/classifier"), as_of, f"{location}/posts")
