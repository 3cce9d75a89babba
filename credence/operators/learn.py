"""A fake-news classifier learned from human fact checks with Spark ML.

Features are the words of the whole title and the whole body, the title's
opening word, the news domain and the author; a model for scoring passes sees
only the text. Each field has a vocabulary and IDF weights of its own and is scaled to its weight in ``FIELDS``, so a long body
counts as much as a short one and does not drown the title. The strength of
regularisation is chosen on the fitting labels alone, by cross-validation.
Training and scoring both run as distributed Spark ML stages; nothing is
collected. Posts whose id ends in 0 to 5 are held out of fitting and give the
reported AUC.
"""

from __future__ import annotations

import json
import math

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import IDF, CountVectorizer, CountVectorizerModel, ElementwiseProduct, Normalizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credence.functions.columns import combined_text, domain_of
from credence.operators.factchecks import fact_check_labels
from credence.streaming.runner import is_complete

HELD_OUT_SUFFIXES = list("012345")
# Length of each field's part of a post's feature vector.
FIELDS = {"title": 1.0, "opening": 1.0, "body": 0.3, "domain": 0.3, "author": 0.3}
# The same for a model that knows only the combined text: its first word, its first dozen, and all of it.
TEXT_FIELDS = {"first": 1.0, "start": 1.0, "whole": 0.3}
REGULARISATIONS = (0.003, 0.01, 0.1)
FOLDS = 3
ROWS_PER_TASK = 20_000


def _words(text) -> F.Column:
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def post_tokens(posts: DataFrame, fields=tuple(FIELDS)) -> DataFrame:
    """Adds ``<field>_tokens`` for each field. Each starts with the empty token,
    which weighs nothing as all posts have it, so that no vocabulary is empty."""
    whole = _words(combined_text("title", "text"))
    single = lambda value: F.array_compact(F.array(value))
    tokens = {"title": _words("title"), "opening": F.slice(_words("title"), 1, 1), "body": _words("text"),
              "domain": single(domain_of("url", "is_self")), "author": single(F.col("author")),
              "first": F.slice(whole, 1, 1), "start": F.slice(whole, 1, 12), "whole": whole}
    return posts.withColumns({f"{field}_tokens": F.array_prepend(tokens[field], "") for field in fields})


def is_held_out(post_id) -> F.Column:
    """Posts kept out of fitting: ids ending in 0 to 5."""
    return F.substring(post_id, -1, 1).isin(HELD_OUT_SUFFIXES)


def labelled_rows(posts: DataFrame, checks: DataFrame) -> DataFrame:
    """Stored rows joined to their fact-check label (1.0 fake, 0.0 true)."""
    labels = fact_check_labels(checks).select("post_id", F.col("is_fake").cast("double").alias("label"))
    return posts.join(labels, "post_id")


def _fit_features(rows: DataFrame, count: int, fields: dict) -> list:
    """Fitted stages that turn the fields' tokens into ``features``. A vocabulary
    holds every token of two or more of these posts, which people have labelled
    one by one, so it stays small; tokens of a single post tell nothing about others."""
    stages = []
    by_field = F.explode(F.array(*[F.struct(F.lit(field).alias("field"), F.col(f"{field}_tokens").alias("tokens")) for field in fields])).alias("f")
    tokens = rows.select(by_field).select("f.field", F.explode("f.tokens").alias("token"))
    sizes = dict(tokens.groupBy("field").agg(F.countDistinct("token")).collect())
    for field, weight in fields.items():
        words = CountVectorizer(inputCol=f"{field}_tokens", outputCol=f"{field}_tf", vocabSize=sizes[field], minDF=min(2, count), binary=True).fit(rows)
        idf = IDF(inputCol=f"{field}_tf", outputCol=f"{field}_idf").fit(words.transform(rows))
        stages += [words, idf, Normalizer(inputCol=f"{field}_idf", outputCol=f"{field}_unit"),
                   ElementwiseProduct(inputCol=f"{field}_unit", outputCol=f"{field}_part", scalingVec=Vectors.dense([weight] * len(words.vocabulary)))]
    return [*stages, VectorAssembler(inputCols=[f"{field}_part" for field in fields], outputCol="features")]


def _fit(rows: DataFrame, reg: float, max_iter: int):
    return LogisticRegression(
        featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg, elasticNetParam=0.0, standardization=False,
        predictionCol="_predicted", probabilityCol="_probability", rawPredictionCol="_raw").fit(rows)


def _log_loss(scored: DataFrame) -> float:
    """Summed log loss of the fitted probability over labelled rows."""
    p = vector_to_array("_probability")[F.col("label").cast("int")]
    return scored.agg(F.sum(-F.log(F.greatest(p, F.lit(1e-9))))).first()[0] or 0.0


def choose_regularisation(rows: DataFrame, max_iter: int) -> float:
    """The strength with the lowest log loss on rows left out of each fold's fit.
    Rows of one post share a fold; without rows on both sides a fold says nothing."""
    loss = dict.fromkeys(REGULARISATIONS, 0.0)
    fold = F.pmod(F.xxhash64("post_id"), F.lit(FOLDS))
    for k in range(FOLDS):
        fit, test = rows.where(fold != k), rows.where(fold == k)
        if fit.isEmpty() or test.isEmpty():
            continue
        for reg in REGULARISATIONS:
            loss[reg] += _log_loss(_fit(fit, reg, max_iter).transform(test))
    return min(REGULARISATIONS, key=lambda reg: (loss[reg], -reg))


def fit_classifier(posts: DataFrame, checks: DataFrame, max_iter: int = 25, fields: dict = FIELDS) -> tuple[PipelineModel, int]:
    """Fit on labelled posts outside the held-out set; returns the model and
    the number of training rows, which also sets the number of tasks."""
    rows = post_tokens(labelled_rows(posts, checks), fields).where(~is_held_out("post_id")).select(
        "post_id", "label", *[f"{field}_tokens" for field in fields])
    rows = rows.cache()
    n = rows.count()
    if not n:
        raise ValueError("no stored post outside the held-out set has a fact-check label")
    features = PipelineModel(_fit_features(rows, n, fields))
    train = features.transform(rows).select("post_id", "label", "features")
    train = train.repartition(math.ceil(n / ROWS_PER_TASK), "post_id").sortWithinPartitions("post_id", F.xxhash64("features")).cache()
    model = _fit(train, choose_regularisation(train, max_iter), max_iter)
    train.unpersist()
    rows.unpersist()
    return PipelineModel([*features.stages, model]), n


def score_with(model: PipelineModel, posts: DataFrame) -> DataFrame:
    """prob_fake in [0, 1] for every row, from the fitted model; to six places,
    so that the order in which tasks add up their shares of the fit does not show."""
    fields = [stage.getInputCol().removesuffix("_tokens") for stage in model.stages if isinstance(stage, CountVectorizerModel)]
    out = model.transform(post_tokens(posts, fields).drop("prob_fake"))
    return out.select(*[c for c in posts.columns if c != "prob_fake"], F.round(vector_to_array("_probability")[1], 6).alias("prob_fake"))


def held_out_auc(model: PipelineModel, posts: DataFrame, checks: DataFrame) -> tuple[float | None, int]:
    """Area under the ROC curve of the model's probability on held-out labelled
    rows (none without such rows), and how many rows it rests on."""
    scored = score_with(model, labelled_rows(posts, checks).where(is_held_out("post_id"))).select("prob_fake", "label").cache()
    n = scored.count()
    ev = BinaryClassificationEvaluator(rawPredictionCol="prob_fake", labelCol="label", metricName="areaUnderROC")
    auc = float(ev.evaluate(scored)) if n else None
    scored.unpersist()
    return auc, n


def save_model(spark, model: PipelineModel, path: str, n_train: int, auc: float | None, n_held_out: int) -> None:
    """Store the fitted pipeline with its training label count, held-out AUC and the rows behind that AUC."""
    model.write().overwrite().save(f"{path}/model")
    meta = json.dumps({"n_train_labels": n_train, "held_out_auc": auc, "n_held_out_labels": n_held_out})
    spark.createDataFrame([(meta,)], "value string").coalesce(1).write.mode("overwrite").text(f"{path}/metrics")


class TrainedClassifier:
    """A saved model as the classifier of a scoring pass. It scores posts with
    Spark's own operators, so no Python runs on the executors. A missing or half-written model
    fails here, before a pass starts."""

    def __init__(self, spark, path: str):
        if not is_complete(spark, f"{path}/metrics"):
            raise FileNotFoundError(f"no trained model at {path}")
        self.model = PipelineModel.load(f"{path}/model")

    def score(self, posts: DataFrame) -> DataFrame:
        """Posts with ``prob_fake`` (float) by the model, and their number of words as ``n_tokens``."""
        scored = score_with(self.model, posts).withColumn("prob_fake", F.col("prob_fake").cast("float"))
        return scored.withColumn("n_tokens", F.size(_words(combined_text("title", "text"))))
