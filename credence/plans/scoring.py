"""Scoring jobs: the stand-in classifier at full scale, scoring passes that
write back by key, logits to probabilities, and model comparisons."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from credence.operators import scoring as ops
from credence.operators.decode import decode_messages
from credence.operators.table import ingest_rows
from credence.operators.common import ratio
from credence.plans.sql_common import PENDING_SQL
from credence.plans.table import run_location
from credence.sources import post_table as store
from credence.sources import tables

KEY = ["post_date", "post_time", "post_id"]

# Stand-in scores per stored row, restated in SQL.
STAND_IN_TEMPLATE_SQL = r"""
WITH t AS (SELECT *, coalesce(title, '') || ' ' || coalesce(text, '') AS _txt FROM {src}),
k AS (SELECT *, list_slice(regexp_extract_all(_txt, '[^ \t\r\n]+'), 1, 510) AS _used FROM t),
z AS (SELECT *, len(_used) AS _n,
             coalesce(list_sum(list_transform(_used, lambda x: (unicode(x) + length(x)) % 7 - 3)), 0) AS _s
      FROM k),
p AS (SELECT *, CAST(1 / (1 + exp(-(_s / sqrt(greatest(_n, 1))))) AS FLOAT) AS _p FROM z)
SELECT *, CASE WHEN CAST(_p AS DOUBLE) > 0.85 THEN 'Fake' ELSE 'True' END AS _pred FROM p
"""


def stand_in_scores(spark, base_dir, batch_size: int = 256):
    """Every stored post scored by the deterministic stand-in classifier,
    through the same executor-side inference path a real model uses."""
    posts = tables.post_table(spark, base_dir)
    scored = ops.score_posts(posts, ops.StandInFactory(), batch_size)
    return scored.select(*KEY, F.col("n_tokens").cast("int"), "prob_fake", "prediction")


STAND_IN_SCORES_SQL = f"""
SELECT post_date, post_time, post_id, CAST(_n AS INTEGER) AS n_tokens, _p AS prob_fake, _pred AS prediction
FROM ({STAND_IN_TEMPLATE_SQL.format(src='post_table')})
"""


def scoring_batch(spark, base_dir, day=None, scan_limit=None, limit=None):
    """The rows one scoring pass picks: scan cap in key order, pending, score cap."""
    return ops.scoring_batch(tables.post_table(spark, base_dir), day, scan_limit, limit).select(
        "post_id", "title", "text", "prob_fake", "post_time", F.col("position").cast("int"))


SCORING_BATCH_SQL = f"""
SELECT post_id, title, text, prob_fake, post_time,
       CAST(row_number() OVER (ORDER BY post_time, post_id) AS INTEGER) AS position
FROM post_table WHERE {PENDING_SQL}
"""


def classify_pending(spark, location: str, model, as_of=None, day=None,
                     scan_limit=None, limit=None, batch_size: int = 256):
    """One scoring pass over the post table at ``location``: pick pending rows,
    score them once on the executors, store the scores by key. Returns the
    score rows (read back from where they were written) and their count."""
    current = store.read_posts(spark, location, day)
    if day is not None or scan_limit is not None or limit is not None:
        pending = ops.scoring_batch(current, day, scan_limit, limit).drop("position")
    else:
        pending = ops.unscored(current)
    scores = ops.classify(pending, model, as_of, batch_size)
    out = f"{location}/_scores/{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}"
    scores.write.mode("overwrite").parquet(out)
    written = spark.read.parquet(out)
    n = written.count()
    if n:
        store.apply_scores(spark, written, location)
    return written, n


def classify_pending_posts(spark, base_dir, model=None, as_of=None, location=None):
    """Score every pending post with the supplied classifier (the stand-in by
    default) and write probability, label and check time back by key."""
    location = location or run_location(spark, "classify_pending_posts")
    store.load_snapshot(spark, tables.post_table(spark, base_dir), location)
    scores, _ = classify_pending(spark, location, model or ops.StandInFactory(),
                                 as_of if as_of is not None else _now())
    return scores


def capped_scoring_pass(spark, base_dir, day=None, scan_limit: int = 150, limit: int = 50,
                        as_of=None, model=None, location=None):
    """One capped scoring pass: a day's first 150 rows in key order, of which at
    most 50 pending ones are scored. Because the scan cap comes before the
    pending filter, later posts of a busy day are never reached. The day
    defaults to the newest day in the table (the scorer's "today")."""
    posts = tables.post_table(spark, base_dir)
    if day is None:
        day = posts.agg(F.max("post_date")).first()[0]
    location = location or run_location(spark, "capped_scoring_pass")
    store.load_snapshot(spark, posts.where(F.col("post_date") == F.lit(day)), location)
    scores, _ = classify_pending(spark, location, model or ops.StandInFactory(),
                                 as_of if as_of is not None else _now(), day=day,
                                 scan_limit=scan_limit, limit=limit)
    return scores


def _now():
    """The pass's check time: now, to the second, as an aware UTC instant."""
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)


def probabilities_from_logits(spark, base_dir):
    """Fake-class probability and label from raw logits; failed outputs dropped."""
    return ops.probabilities_from_logits(tables.model_outputs(spark, base_dir)).select(
        "post_id", "model_version", "prob_fake", "prediction")


_USABLE_OUTPUTS_SQL = """
SELECT *, CASE WHEN CAST(_p AS DOUBLE) > 0.85 THEN 'Fake' ELSE 'True' END AS prediction FROM (
  SELECT *, CAST(1 / (1 + exp(least(logits[1]::DOUBLE - logits[2]::DOUBLE, 700))) AS FLOAT) AS _p
  FROM model_outputs
  WHERE logits IS NOT NULL AND len(logits) = 2 AND isfinite(logits[1]) AND isfinite(logits[2]))
"""

PROBABILITIES_FROM_LOGITS_SQL = f"""
SELECT post_id, model_version, _p AS prob_fake, prediction FROM ({_USABLE_OUTPUTS_SQL})
"""


def apply_model_outputs(spark, base_dir):
    """The newest usable classifier output of each stored post as a score update."""
    return ops.apply_model_outputs(tables.model_outputs(spark, base_dir), tables.post_table(spark, base_dir))


APPLY_MODEL_OUTPUTS_SQL = f"""
WITH u AS ({_USABLE_OUTPUTS_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY post_date, post_time, post_id
                                   ORDER BY scored_at DESC, model_version DESC) AS rn FROM u)
SELECT post_date, post_time, post_id, _p AS prob_fake, prediction, model_version, scored_at AS last_checked
FROM r WHERE rn = 1 AND EXISTS (SELECT 1 FROM post_table p WHERE p.post_date = r.post_date
                                 AND p.post_time = r.post_time AND p.post_id = r.post_id)
"""


def model_version_drift(spark, base_dir):
    """How two classifier versions differ on the posts both scored."""
    return ops.model_version_drift(tables.model_outputs(spark, base_dir))


MODEL_VERSION_DRIFT_SQL = f"""
WITH u AS (SELECT post_id, model_version, _p::DOUBLE AS p, prediction FROM ({_USABLE_OUTPUTS_SQL}))
SELECT a.model_version AS version_a, b.model_version AS version_b, count(*) AS n_posts,
       avg(abs(a.p - b.p)) AS mean_abs_diff,
       (count(*) FILTER (WHERE a.prediction = b.prediction))::DOUBLE / count(*) AS agreement,
       count(*) FILTER (WHERE a.prediction = 'True' AND b.prediction = 'Fake') AS n_flips_to_fake
FROM u a JOIN u b ON a.post_id = b.post_id AND a.model_version < b.model_version
GROUP BY 1, 2
"""


def tokenize_posts(spark, base_dir, tokenizer_path=None, max_length: int = 512):
    """Each stored post's combined text as at most 512 token ids, boundary
    tokens included, with the byte-level BPE vocabulary by default."""
    path = tokenizer_path or ops.default_tokenizer_path()
    if path is None:
        raise FileNotFoundError("no tokenizer file given and none installed")
    from tokenizers import Tokenizer
    boundary = Tokenizer.from_file(path).token_to_id("<|endoftext|>")
    posts = tables.post_table(spark, base_dir)
    out = ops.tokenize(posts, path, max_length, boundary, boundary)
    return out.select(*KEY, "input_ids", F.size("input_ids").alias("n_ids"))


def score_posts_with_model(spark, base_dir, model=None, batch_size: int = 256):
    """Run a supplied classifier over every stored post in Arrow batches on the
    executors, loading it once per worker (the stand-in by default)."""
    posts = tables.post_table(spark, base_dir)
    scored = ops.score_posts(posts, model or ops.StandInFactory(), batch_size)
    return scored.select(*KEY, "n_tokens", "prob_fake", "prediction")


def least_reliable_communities(spark, base_dir, model=None):
    """From the raw message stream: decode, keep one row per key (highest
    offset), score each post and report per community how reliable its news
    is; a null community is its own group."""
    rows = ingest_rows(decode_messages(tables.post_stream(spark, base_dir)))
    scored = ops.score_posts(rows, model or ops.StandInFactory())
    agg = scored.groupBy("subreddit").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count_if(F.col("prediction") == "Fake").alias("n_fake"),
        F.avg(F.col("prob_fake").cast("double")).alias("_m"))
    return agg.select("subreddit", "n_posts", "n_fake", ratio("n_fake", "n_posts").alias("fake_rate"),
                      (1.0 - F.col("_m")).alias("reliability"))
