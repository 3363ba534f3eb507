"""Stages of the corpus pipeline on small made-up rows, and all of it on the smallest tables."""

from corpus_pipeline import keep_clean_of_benchmarks, run


def test_benchmark_stage_keeps_own_columns(spark, tmp_path):
    passage = "ba be bi bo bu da de di do du fa fe"
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(7, 1, f"ga {passage} ge", "a"), (8, 2, "ga ge gi", "b"), (9, 3, None, None), (9, 3, None, None), (5, None, "", "c")]
    docs = spark.createDataFrame(rows, "n_words int, doc_id long, text string, items string")
    kept = keep_clean_of_benchmarks(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(rows[1:], key=str)
    assert keep_clean_of_benchmarks(spark, docs.limit(0), str(tmp_path)).count() == 0


def test_tokens_lie_one_after_another(spark, small_dir):
    rows = sorted((r.start, r.n_tokens) for r in run(spark, small_dir).collect())
    assert rows and rows[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(rows, rows[1:]))
