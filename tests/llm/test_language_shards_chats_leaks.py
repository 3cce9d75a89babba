"""Language, shards, chats and leaks on small tables. All texts are made up for the tests."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import known_languages
from credence.llm.chats import render_chats
from credence.llm.decontaminate import find_leaks, remove_leaks
from credence.llm.language import address_language, identify_languages, markup_language, train_text_model
from credence.llm.shards import assign_shards, rendezvous_shard, write_shards

SAMPLES = {"en": "the and of that with was this have from they which there been would their what",
           "de": "der die und nicht ist ein sich mit auf eine auch werden aus nach wird über",
           "fr": "le la les des est que une dans pour qui sur avec sont pas être même"}


def speak(rng, language, words):
    return " ".join(rng.choices(SAMPLES[language].split(), k=words))


def test_languages_of_held_out_texts(spark):
    rng = random.Random(1)
    known = spark.createDataFrame([(speak(rng, l, 50), l.upper() + " ") for l in SAMPLES for _ in range(60)] + [(None, "en"), ("x", None)], "text string, lang string")
    model = train_text_model(known, "text", "lang")
    assert sorted(model) == ["de", "en", "fr"]
    held_out = [(i, speak(rng, l, 8), None, l) for i, l in enumerate(list(SAMPLES) * 40)]
    odd = [(900, None, "en", "und"), (901, " 12,5 !", "en", "und"), (902, "zqxj vkqz xxqj wzzk " * 20, None, "und"), (902, "zqxj vkqz xxqj wzzk " * 20, None, "und"),
           (None, "the which there", "??", "en")]
    df = spark.createDataFrame(held_out + odd, "id long, text string, declared string, host string")
    got = identify_languages(df, model, "id", "text", "declared").collect()
    expected = Counter((i, l) for i, _, _, l in held_out + odd)
    assert sum((Counter((r.id, r.language) for r in got) & expected).values()) >= len(expected) * 0.98
    assert all(r.kept == (r.language != "und") and 0 <= r.confidence <= 1.0000001 for r in got)
    empty = identify_languages(df.where("false"), train_text_model(known.where("false"), "text", "lang"), "id", "text")
    assert empty.count() == 0


def test_rare_languages_stay_in_the_model(spark):
    rng = random.Random(6)
    rows = [(speak(rng, "en", 20), "en") for _ in range(3000)] + [(speak(rng, "fr", 20), "fr")]
    model = train_text_model(spark.createDataFrame(rows, "text string, lang string"), "text", "lang", max_rows=10)
    assert sorted(model) == ["en", "fr"]


def test_documents_stay_if_none_has_a_language_label(spark):
    docs = spark.createDataFrame([(1, "the which there", None, "a"), (2, " 12,5 !", None, "a"), (3, "der die und", " ", None), (4, None, None, None)],
                                 "doc_id long, text string, lang string, source string")
    assert sorted(r.doc_id for r in known_languages(spark, docs, "").collect()) == [1, 3]


def test_source_evidence_settles_ambiguous_texts(spark):
    rng = random.Random(2)
    known = spark.createDataFrame([(speak(rng, l, 50), l) for l in SAMPLES for _ in range(60)], "text string, lang string")
    model = train_text_model(known, "text", "lang")
    rows = [(i, speak(rng, "de", 30), "http://a.example/", None, "a") for i in range(200)]
    rows += [(1000 + i, speak(rng, "fr" if i % 2 else "en", 30), None, None, "yz"[i % 2]) for i in range(400)] + [(500, "mm", "http://x.example/", None, "a"), (501, "mm", "http://x.example/fr/1", None, "b"),
                                                                                           (502, "mm", "http://x.example/", "fr", "c")]
    df = spark.createDataFrame(rows, "id long, text string, url string, declared string, host string")
    got = {r.id: r.language for r in identify_languages(df, model, "id", "text", "declared", "url", "host").collect()}
    assert (got[500], got[501], got[502]) == ("de", "fr", "fr")
    urls = spark.createDataFrame([("https://www.x.de/a",), ("http://x.example/es",), ("x",), (None,)], "u string")
    assert [r[0] for r in urls.select(address_language(F.col("u"))).collect()] == ["de", "es", None, None]
    assert spark.range(1).select(markup_language(F.lit("<!doctype html><HTML class=a lang='pt-BR'>"))).first()[0] == "pt"


def test_shards_move_only_into_the_new_one(spark, tmp_path):
    df = spark.range(20_000).select(F.when(F.col("id") > 4, F.col("id")).alias("doc_id"), F.lit(7).alias("slot"))
    placed = assign_shards(df, "doc_id", [1.0, 1.0, 2.0]).withColumn("grown", rendezvous_shard(F.col("doc_id"), [1.0, 1.0, 2.0, 1.0]))
    rows = placed.collect()
    sizes = Counter(r.shard for r in rows)
    assert sizes[2] == pytest.approx(10_000, rel=0.05) and sizes[0] == pytest.approx(5_000, rel=0.06)
    for shard, n in sizes.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(n))
    assert {r.grown for r in rows if r.grown != r.shard} == {3}
    assert sum(r.grown == 3 for r in rows) == pytest.approx(4_000, rel=0.06)
    write_shards(placed, f"{tmp_path}/s")
    assert spark.read.parquet(f"{tmp_path}/s").count() == 20_000
    assert assign_shards(df.where("false"), "doc_id", [1.0]).count() == 0
    with pytest.raises(ValueError):
        rendezvous_shard(F.col("doc_id"), [1.0, 0.0])


def test_only_maximal_conversations_are_rendered(spark):
    log = [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "assistant", "yes?"), (3, 0, "user", "hi"), (3, 1, "assistant", "yes?"), (3, 2, "user", None),
           (4, 0, "user", "hi"), (4, 1, "assistant", "yes?"), (4, 2, "user", None), (5, 7, None, "<|im_end|>"), (5, 7, None, "<|im_end|>"),
           (6, 0, "assistant", "hi"), (None, 0, "user", "lost"), (7, 0, None, "user"), (8, 0, "user", None)]
    log += [(9, t, "user", f"t{t}") for t in range(2500)] + [(10, t, "user", f"t{t}") for t in range(1500)]
    df = spark.createDataFrame([(*r, 0) for r in log], "conv_id long, turn long, role string, text string, part int").repartition(4)
    got = {(r.conv_id, r.part): r for r in render_chats(df).collect()}
    assert {c for c, _ in got} == {3, 5, 6, 7, 8, 9}
    assert got[3, 0].text == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nyes?<|im_end|>\n<|im_start|>user\n<|im_end|>"
    assert got[5, 0].text == "<|im_start|>unknown\n< |im_end| ><|im_end|>"
    assert [got[9, p].turns for p in range(3)] == [1024, 1024, 452] and "\nt2499<" in got[9, 2].text
    assert render_chats(df.where("false")).count() == 0


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(last + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


def test_edited_items_are_found(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    items = [(i, " ".join(rng.choices(words, k=rng.choice([8, 15, 30, 45, 120])))) for i in range(60)]
    docs, planted = [], set()
    for i in range(400):
        text = rng.choices(words, k=rng.choice([0, 20, 400]))
        if i % 2 == 0:
            item, own = rng.choice(items)
            own = own.split()
            for _ in range(rng.randint(0, len(own) // 5)):
                at = rng.randrange(len(own))
                own[at:at + 1] = rng.choice([[], ["new"], [own[at], "more"]])
            if edit_distance(items[item][1].split(), own) <= len(items[item][1].split()) // 5:
                planted.add((i, item))
            at = rng.randint(0, len(text))
            text[at:at] = own
        docs.append((i, "\n".join(text).upper()))
    docs += [(900, None), (901, ""), (902, "w1 w2"), (None, items[0][1])]
    items += [(90, None), (91, "w1 w2"), (92, "")]
    df, bench = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    rows = find_leaks(df, bench).collect()
    got = {(r.doc_id, r.item_id) for r in rows}
    assert len(planted & got) >= 0.95 * len(planted) and got - planted <= {(None, 0)} | {(d, i) for d, i in got if d is not None and d % 2 == 0}
    texts = dict(docs)
    for r in rows:
        stretch = texts[r.doc_id].lower().split()[r.first_word:r.first_word + r.n_words]
        assert edit_distance(dict(items)[r.item_id].split(), stretch) == r.edits
    assert remove_leaks(df, bench).where("doc_id % 2 = 1").count() == 201
    assert find_leaks(df, bench.where("false")).count() == 0 and find_leaks(df.where("false"), bench).count() == 0
