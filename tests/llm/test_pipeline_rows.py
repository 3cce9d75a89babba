"""The corpus pipeline's filters judge rows, not ids. All texts are made up for the tests."""

import pytest

import corpus_pipeline

FIRST = "one small step for the village was a long walk for its oldest dog"
OTHER = "nobody remembers who painted the blue door at the end of our street"
ROWS = [(1, FIRST), (1, OTHER), (2, FIRST), (None, FIRST), (None, OTHER + " again"), (3, OTHER), (3, OTHER)]


@pytest.fixture
def docs(spark, tmp_path):
    rows = [(i, text, "en", "a", len(text)) for i, text in ROWS]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3).write.parquet(f"{tmp_path}/d")
    return spark.read.parquet(f"{tmp_path}/d")


def test_each_distinct_text_survives_once(spark, docs):
    kept = corpus_pipeline.distinct_documents(spark, docs, "")
    assert kept.columns == docs.columns
    texts = sorted(r.text.removesuffix(" again") for r in kept.collect())
    assert texts == sorted([FIRST, OTHER])


def test_only_rows_with_a_benchmark_item_go(spark, docs, tmp_path):
    spark.createDataFrame([(9, OTHER)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = corpus_pipeline.clean_of_benchmarks(spark, docs, str(tmp_path)).collect()
    assert sorted(str(r.doc_id) for r in kept) == ["1", "2", "None"] and {r.text for r in kept} == {FIRST}


def test_only_rows_without_language_go(spark, docs):
    blank = docs.limit(1).selectExpr("1L AS doc_id", "'12 34' AS text", "lang", "source", "n_chars")
    kept = corpus_pipeline.known_languages(spark, docs.unionByName(blank), "")
    assert sorted(map(str, (r.doc_id for r in kept.collect()))) == sorted(str(i) for i, _ in ROWS)
