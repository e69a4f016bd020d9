"""The corpus pipeline on the smallest tables: every stage keeps the columns and its decisions take effect."""

import corpus_pipeline


def test_stages(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        docs = corpus_pipeline.staged(stage(spark, docs, sf0001), "test-stage")
        assert docs.columns == columns if i < 4 else set(columns) < set(docs.columns)
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] >= counts[3] > counts[4] > 0


def test_clashing_columns_and_repeated_rows(spark, sf0001):
    """Columns with the names that stages use themselves pass through, and one of two identical rows stays."""
    names = ["quality", "id", "quality_score", "component_id", "keep_id", "size", "mix_row", "kept", "digest"]
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    docs = corpus_pipeline.staged(docs.union(docs).selectExpr("*", *[f"doc_id * 2 as {n}" for n in names]), "test-clash")
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        if i == 4:
            assert docs.count() == docs.select("doc_id").distinct().count()
        docs = corpus_pipeline.staged(stage(spark, docs, sf0001), "test-clash")
    assert docs.count() > 0 and docs.where(" or ".join(f"{n} <> doc_id * 2" for n in names)).isEmpty()
