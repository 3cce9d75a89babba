"""Cross-entropy difference against plain counting. All texts are made up for the tests."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from credence.llm import domain_score
from credence.llm.jobs import document_target_scores


def plain(rows, folds):
    """Both losses of every text, by dictionaries of counts."""
    words = {i: (t or "").lower().split() for i, t, _ in rows}
    kind = {i: (bool(target), folds[i]) for i, _, target in rows}
    vocabulary = {w for own in words.values() for w in own}
    single, pairs = Counter(), Counter()
    for i, own in words.items():
        single.update((kind[i], w) for w in own)
        pairs.update((kind[i], a, b) for a, b in zip([None, *own], own))
    totals = Counter()
    for (k, _), n in single.items():
        totals[k] += n
    out = {}
    for i, own in words.items():
        losses = []
        for target in (True, False):
            k = (target, 1 - folds[i])
            losses.append(sum(-math.log((pairs[k, a, b] + 2 * (single[k, b] + 1) / (totals[k] + len(vocabulary) + 1)) / (single[k, a] + 2))
                              for a, b in zip([None, *own], own)) / len(own) if own else None)
        out[i] = losses
    return out


def test_losses_equal_plain_counting(spark, monkeypatch):
    monkeypatch.setattr(domain_score, "TOKENS_PER_PART", 1500)
    rng = random.Random(4)
    formal, loose = [f"f{i}" for i in range(40)], [f"l{i}" for i in range(40)]
    rows = [(i, " ".join(rng.choices(formal + loose[:5] if i % 3 == 0 else loose + formal[:5], k=rng.choice([1, 9, 80]))), i % 6 == 0) for i in range(200)]
    rows += [(900, None, True), (901, "", None), (902, "never seen words", None), (903, rows[0][1].upper(), None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, wanted boolean").repartition(3)
    folds = {r.doc_id: r.fold for r in df.select("doc_id", F.pmod(F.xxhash64("text"), F.lit(2)).alias("fold")).collect()}
    got = {r.doc_id: r for r in domain_score.score_documents(df, "doc_id", "text", "wanted").collect()}
    expected = plain(rows, folds)
    assert got.keys() == expected.keys()
    for i, (target, background) in expected.items():
        if target is None:
            assert got[i].difference is None and got[i].n_words == 0
        else:
            assert (got[i].target_loss, got[i].background_loss) == pytest.approx((target, background), rel=1e-4)
    unlabelled = [i for i in range(200) if i % 6 and len(rows[i][1].split()) == 80]
    assert max(got[i].difference for i in unlabelled if i % 3 == 0) < min(got[i].difference for i in unlabelled if i % 3)


def test_rare_words_keep_their_own_counts(spark):
    rare = [f"r{i}" for i in range(70_000)]
    rows = [(i, " ".join(rare[i % 70 * 1000:][:1000]) + f" end{i}", i % 70 < 20) for i in range(140)]
    df = spark.createDataFrame(rows, "doc_id long, text string, wanted boolean").repartition(3)
    folds = {r.doc_id: r.fold for r in df.select("doc_id", F.pmod(F.xxhash64("text"), F.lit(2)).alias("fold")).collect()}
    got = {r.doc_id: (r.target_loss, r.background_loss) for r in domain_score.score_documents(df, "doc_id", "text", "wanted").collect()}
    expected = plain(rows, folds)
    assert all(got[i] == pytest.approx(expected[i], rel=1e-4) for i in expected)


def test_a_repeated_bigram_weighs_one_entry_a_group(spark):
    df = spark.createDataFrame([(i, 0, "again " * 5000) for i in range(100)], "id long, kind int, text string").coalesce(1)
    dealt = df.mapInArrow(domain_score._deal(4), domain_score._DEALT_SCHEMA).where("part >= 0")
    assert dealt.agg(F.sum(F.length("words") + F.length("numbers"))).first()[0] < 1000


def test_toxic_documents_are_background(spark, tmp_path):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(30)]
    docs = spark.createDataFrame([(i, " ".join(rng.choices(words, k=20))) for i in range(40)], "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 > 0), int(i % 3 == 0)) for i in range(30)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    wanted = docs.withColumn("wanted", F.expr("doc_id < 30 AND doc_id % 4 > 0 AND doc_id % 3 > 0"))
    losses = lambda scores: {r.doc_id: pytest.approx((r.target_loss, r.background_loss)) for r in scores.collect()}
    expected = losses(domain_score.score_documents(wanted, "doc_id", "text", "wanted"))
    got = {r.doc_id: (r.target_loss, r.background_loss) for r in document_target_scores(spark, str(tmp_path)).collect()}
    assert got == expected


def test_empty_table(spark):
    assert domain_score.score_documents(spark.createDataFrame([], "doc_id long, text string, wanted boolean"), "doc_id", "text", "wanted").count() == 0
