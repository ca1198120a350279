import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark, odd_root):
    docs = spark.read.parquet(f"{odd_root}/documents.parquet")
    before, columns = docs.count(), docs.columns
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES):
        out = corpus_pipeline.staged(stage(spark, docs, odd_root), name)
        if k < len(corpus_pipeline.STAGES) - 1:
            assert out.columns == columns
            rows = out.count()
            assert rows < before if name in ("toxicity", "near_dedup") else rows == before
            assert out.where("text is not null and n_chars <> length(text)").count() == 0 or name == "near_dedup"
            before, docs = rows, out
    assert out.select("doc_id").distinct().count() == before
    assert out.where("offset = 0").count() == out.agg({"sequence_id": "max"}).first()[0] + 1
