"""Phrase mining against plain counting. All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import pytest

from credence.llm import phrases


def plain(rows, longest, min_count, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, own in counts.items():
        n = totals[lang]
        frequent = {p: a for p, a in own.items() if len(p) > 1 and a >= min_count}
        inner = {(q[i:i + k], a) for q, a in frequent.items() for k in range(2, len(q)) for i in range(len(q) - k + 1)}
        found = []
        for p, a in frequent.items():
            if (p, a) not in inner:
                score, _, l, r = min((1000 * a * n // (own[p[:k]] * own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [1 << 20, 300])
def test_equals_plain_counting(spark, monkeypatch, block):
    monkeypatch.setattr(phrases, "BLOCK_BYTES", block)
    rng = random.Random(1)
    words = ["new", "York", "city", "été", "日本", "a", "the", "of", "x'y", "B-2"]
    text = lambda: "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ", ", " . ", "\n"]) for _ in range(rng.randrange(80)))
    rows = [(rng.choice(["en", "fr", None]), text()) for _ in range(120)]
    rows += [("en", None), ("en", ""), (None, "  ,, "), ("de", "only here")] + [("fr", "never apart words " * 30)] * 2 + [("und", "of the new York")]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "lang string, text string, phrase int, n int").repartition(5)
    got = phrases.mine_phrases(docs, min_count=5, top=40).collect()
    want = plain(rows, 5, 5, 40)
    assert len({r[0] for r in want}) == 3 and sorted(map(tuple, got)) == want


def test_empty_table_has_no_phrases(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], "text string, lang string")).collect() == []
