import corpus_pipeline


def test_stages_keep_the_columns_of_documents(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    docs = corpus_pipeline.read_table(spark, folder, "documents")
    columns, left = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), name)
        assert docs.columns == columns
        assert 0.5 * left < docs.count() <= left
        left = docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.selectExpr("explode(doc_ids)").distinct().count() == left
