"""Near-duplicate documents against a comparison of all pairs. All texts are made up for the tests."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from credence.llm import near_text
from credence.llm.near_text import _confirm, _split_buckets, near_duplicates, super_minhash
from credence.llm.words import shingle_sets

WORDS = [f"w{i}" for i in range(400)]


def plain_sets(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return set()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))}


def plain_groups(rows, size):
    sets = {i: plain_sets(t, size) for i, t in rows}
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                group[y] = x
    return {i: (len(s), root(i)) for i, s in sets.items()}


def corpus(seed):
    rng = random.Random(seed)
    rows, shared = [], " ".join(rng.choices(WORDS, k=30))
    for i in range(60):
        base = rng.choices(WORDS, k=rng.choice([1, 2, 5, 40, 150, 600]))
        rows.append(" ".join(base))
        for _ in range(rng.choice([0, 0, 1, 5])):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 12))):
                copy[rng.randrange(len(copy))] = rng.choice(WORDS)
            rows.append(rng.choice(["  ", "\n", " "]).join(copy).upper())
        if i % 3 == 0:
            rows.append(shared + " " + " ".join(rng.choices(WORDS, k=40)))
    rows += [None, "", " \n\t ", "one", "ONE", "Été à la", "été à la", "x" * 3000, "a b " * 5000, "b a " * 5000]
    rng.shuffle(rows)
    return list(enumerate(rows))


@pytest.mark.parametrize("size", [2, 5])
def test_groups_equal_a_comparison_of_all_pairs(spark, size):
    rows = corpus(size)
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(df, shingle_words=size).collect()}
    assert got == plain_groups(rows, size)


def test_large_group_of_near_copies_is_one_component(spark):
    rng = random.Random(3)
    base = rng.choices(WORDS, k=200)
    rows = []
    for i in range(400):
        copy = list(base)
        for _ in range(6):
            copy[rng.randrange(200)] = rng.choice(WORDS)
        rows.append((i + 10, " ".join(copy)))
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=2).collect()
    assert {r.component_id for r in got} == {v[1] for v in plain_groups(rows, 2).values()}
    assert sum(r.kept for r in got) == len({r.component_id for r in got})


def test_odd_rows(spark):
    rows = [(1, "a b c", 0), (1, "a b c", 0), (None, "a b c", 1), (2, "A B C", 2), (3, None, 3), (4, None, 4)]
    df = spark.createDataFrame(rows, "doc_id long, text string, bands int")
    got = sorted(near_duplicates(df, shingle_words=2).collect(), key=str)
    assert sorted((str(r.doc_id), str(r.component_id), r.kept) for r in got) == [
        ("1", "1", True), ("1", "1", True), ("2", "1", False), ("3", "3", True), ("4", "4", True), ("None", "None", True)]
    assert near_duplicates(df.where("false")).count() == 0


def test_signatures_estimate_similarity():
    texts = [" ".join(WORDS[:300]).encode(), " ".join(WORDS[30:330]).encode()]
    elements, sizes = shingle_sets(texts, 1)
    signature = super_minhash(elements, sizes, 252)
    assert abs(np.mean(signature[0] == signature[1]) - 270 / 330) < 0.08
    assert signature.max() < 252 << 32


def test_texts_under_one_id_link_their_groups(spark):
    rows = [(3, "x y z"), (5, "x y z"), (5, "p q r"), (6, "p q r"), (7, "s t u")]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=2).collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == [(3, 3), (5, 3), (5, 3), (6, 3), (7, 7)]


@pytest.mark.parametrize("size", [2, 5])
def test_heavily_edited_copies_meet_few_of_a_large_group(spark, monkeypatch, size):
    rng = random.Random(5)
    words = [f"v{i}" for i in range(5000)]
    base = rng.choices(words, k=200)

    def edited(text, edits):
        copy = list(text)
        for at in rng.sample(range(len(copy)), edits):
            copy[at] = rng.choice(words)
        return copy

    light = [edited(base, rng.randint(1, 4 // size + 1)) for _ in range(250)]
    heavy = [edited(base, {2: 12, 5: 5}[size]) for _ in range(100)]
    # Some heavily edited copies were copied again, with one more edit.
    texts = light + heavy + [edited(text, 1) for text in heavy[:20]]
    rng.shuffle(texts)
    rows = [(i, " ".join(text)) for i, text in enumerate(texts)]
    checked = []

    def confirm(texts, pairs, *args):
        checked.append(pairs.count())
        return _confirm(texts, pairs, *args)

    monkeypatch.setattr(near_text, "_confirm", confirm)
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=size).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == plain_groups(rows, size)
    assert checked[-1] < len(heavy) * len(light) / 4


def test_open_buckets_are_found_without_a_filter_merged_in_one_task(spark):
    met = spark.range(5).selectExpr(
        "IF(id < 3, 1L, 2L) AS bucket", "IF(id < 3, 3L, 2L) AS members", "10 + id % 3 AS class_id", "5L AS n_shingles",
        "id < 3 AS several").checkpoint()
    groups = spark.range(10, 12).selectExpr("id AS node", "10L AS component").checkpoint()
    # Plan as for large tables.
    large = {"spark.sql.autoBroadcastJoinThreshold": "-1",
             "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0"}
    before = {key: spark.conf.get(key) for key in large}
    try:
        for key, value in large.items():
            spark.conf.set(key, value)
        split = _split_buckets(met, groups)
        assert sorted((r.bucket, r.class_id, r.component, r.largest) for r in split.collect()) == [
            (1, 10, 10, 10), (1, 11, 10, 10), (1, 12, 12, 10)]
        assert "bloom" not in split._jdf.queryExecution().optimizedPlan().toString().lower()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
