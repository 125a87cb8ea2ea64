"""The pipeline's stages, one after another, over odd rows."""

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs.count(), stage(spark, docs, odd).cache()
        assert docs.columns == columns and 0.8 * before < docs.count() <= before, name
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, odd)
    assert packed.select("doc_id").distinct().count() == docs.count()
    assert corpus_pipeline.run(spark, odd).count() == packed.count()
