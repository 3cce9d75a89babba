"""Importance resampling against plain arithmetic. All texts are made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from credence.llm import resampling


def features(text, longest, buckets):
    words = re.findall("[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1)]
    return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]


def plain(docs, target, longest, buckets, percent, min_words):
    own, wanted = Counter(), Counter()
    for _, text in docs:
        own.update(features(text, longest, buckets)[1])
    for text in target:
        wanted.update(features(text, longest, buckets)[1])
    S, T = own.total(), wanted.total()
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (S + buckets) / ((own[b] + 1) * (T + buckets))))
    rows = []
    for i, text in docs:
        words, found = features(text, longest, buckets)
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows.append((i, words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))))
    able = sorted((r for r in rows if r[1] >= min_words), key=lambda r: (-r[4], r[0]))
    rank = {r[0]: n for n, r in enumerate(able[:percent * len(able) // 100], 1)}
    return sorted((*r, rank.get(r[0])) for r in rows)


@pytest.mark.parametrize("longest, block", [(1, 4 << 20), (3, 200)])
def test_equals_plain_arithmetic(spark, monkeypatch, longest, block):
    monkeypatch.setattr(resampling, "BLOCK_BYTES", block)
    rng = random.Random(2)
    words = ["Alpha", "beta", "été", "日本", "x1", "2", "gamma", "delta"]
    text = lambda own: "".join(rng.choice(own) + rng.choice([" ", "-", "\n", ". "]) for _ in range(rng.randrange(30)))
    docs = [(i, text(words[i % 4:])) for i in range(300)] + [(300, None), (301, ""), (302, "..."), (303, "\x00a"), (304, "beta " * 3000)]
    target = [text(words[5:]) for _ in range(40)] + [None]
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, n string").repartition(4)
    got = resampling.draw_documents(frame, spark.createDataFrame([(t,) for t in target], "text string"), percent=30, min_words=5,
                                    longest=longest, buckets=50).collect()
    assert sorted(map(tuple, got), key=lambda r: r[0]) == plain(docs, target, longest, 50, 30, 5)


def test_repeated_and_missing_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")] * 3 + [(None, "a b")] * 2, "doc_id long, text string")
    nothing = spark.createDataFrame([], "doc_id long, text string")
    drawn = resampling.draw_documents(docs, nothing, percent=100, min_words=1).collect()
    assert sorted(r["rank"] for r in drawn) == [1, 2, 3, 4, 5]
    assert resampling.draw_documents(nothing, docs).collect() == []
