"""The corpus pipeline on a small table with one case for each stage. Texts, the password
and the benchmark item are made up."""

import corpus_pipeline
from pyspark.sql import functions as F


def test_each_stage_takes_effect(spark, scratch):
    base = " ".join(f"word{i} the" for i in range(60))
    item = " ".join(f"question{i}" for i in range(20))
    rows = [(1, base, "en", "s", 1), (2, base + " end", "en", "s", 1), (3, "12345 !", None, "s", 1), (4, item, "en", "s", 1),
            (5, "my password: abcdefgh1 is safe", None, "s", 1), (6, None, "en", "s", 1), (None, base, "en", "s", 1)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert set(found) == {1, 5} and all(r.restored and r.n_tokens == len(r.token_ids) for r in found.values())
    assert found[5].lang == "en"


def test_documents_stay_where_no_language_is_given(spark, scratch):
    docs = spark.createDataFrame([(1, "some words", None), (2, "12 !", None), (3, None, None)], "doc_id long, text string, lang string")
    assert [tuple(r) for r in corpus_pipeline.keep_known_languages(spark, docs, scratch).collect()] == [(1, "some words", None)]


def test_rows_are_judged_by_their_own_text(spark, scratch):
    item, clean = " ".join(f"question{i}" for i in range(20)), " ".join(f"word{i}" for i in range(30))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(7, item), (7, clean), (None, item), (None, clean), (8, clean), (8, clean), (None, "other text"), (None, "other text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    clean_rows = corpus_pipeline.keep_uncontaminated(spark, docs, scratch)
    assert sorted(map(str, clean_rows.collect())) == sorted(map(str, docs.where(F.col("text") != item).collect()))
    single = corpus_pipeline.keep_one_of_each_group(spark, docs, scratch)
    assert {tuple(r) for r in single.collect()} == {(7, item), (7, clean), (None, "other text")} and single.count() == 3
