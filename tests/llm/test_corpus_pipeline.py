import corpus_pipeline


def test_stages_hand_documents_on(spark, odd_documents, no_documents):
    for docs in (odd_documents, no_documents):
        columns = docs.columns
        for name, stage in corpus_pipeline.STAGES:
            assert docs.columns == columns, name
            docs = stage(spark, docs, "")
        assert {"doc_id", "sequence_id", "offset", "length"} <= set(docs.columns)


def test_run_packs_the_documents_table(spark, small_dir):
    packed = corpus_pipeline.run(spark, small_dir)
    assert packed.count() > 100
