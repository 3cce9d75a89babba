"""Secrets against Python's regular expressions. All credentials are made up for the tests."""

import base64
import random
import re

from pyspark.sql import functions as F

from credence.llm import secret_spans


def known(text):
    out = []
    for place, (kind, (pattern, group, fewest)) in enumerate(secret_spans.FORMS.items()):
        out += [(m.start(), place, m.end(), kind) for m in re.finditer(pattern, text or "") if len(m[group]) >= fewest]
    return [(s, e, kind) for s, _, e, kind in sorted(out)]


def test_known_forms_equal_a_plain_search(spark):
    rng = random.Random(3)
    parts = ["password", "PassWD=", "token: ", "api_key='", "apikey\"=\"", "abc", "abcdef0123456789", "AKIA", "ABCDEF2345", "é", "😀", "\n", " ", "=", ":",
             "0123456789abcdef01234567", "secret", "x.y/z"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(400)]
    texts += [None, "", "token:token:abcdef", "password=abcde", "é password = \"hunter22\"", "token=abcdef, " * 700]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, found int").repartition(4)
    rows = secret_spans.find_secrets(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert [tuple(x) for x in r.known] == known(texts[r.doc_id])
        assert set(r.known) <= set(r.spans) and list(r.spans) == sorted(r.spans, key=lambda x: x.start)


def test_generated_tokens_are_told_from_ordinary_ones(spark):
    rng = random.Random(4)
    keys = [base64.b64encode(rng.randbytes(30)).decode() for _ in range(300)]
    parts = ["user", "settings", "home", "archive", "download", "images", "report", "final", "version", "library"]
    paths = ["/".join(rng.choices(parts, k=5)) for _ in range(300)] + ["donaudampfschifffahrt", "-" * 40, "0123456789" * 4, "ab" * 20]
    docs = spark.createDataFrame([(i, f"see {t} there") for i, t in enumerate(keys + paths)], "doc_id long, text string")
    hit = {r.doc_id for r in secret_spans.find_secrets(docs).where(F.size("spans") > 0).collect()}
    assert len([i for i in hit if i < 300]) >= 255
    assert len([i for i in hit if i >= 300]) <= 15


def test_empty_tables_and_repeated_ids(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert secret_spans.find_secrets(nothing).collect() == []
    twice = spark.createDataFrame([(None, "password=abcdef")] * 2, "doc_id long, text string")
    assert [len(r.spans) for r in secret_spans.find_secrets(twice).collect()] == [1, 1]
