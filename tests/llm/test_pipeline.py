"""The stages one after another, on the smallest tables."""

import corpus_pipeline
from reelcast.llm.common import documents


def test_stages(spark, data_root):
    root = data_root("sf0.001")
    docs = documents(spark, root)
    for name, step in corpus_pipeline.STAGES[:-1]:
        kept = step(spark, docs, root).cache()
        assert kept.columns == docs.columns and kept.count(), name
        if name != "mixture":
            assert kept.count() <= docs.count() and kept.select("doc_id").distinct().count() == kept.count()
        docs = kept
    packed = corpus_pipeline.packing(spark, docs, root)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
    assert corpus_pipeline.run(spark, root).count() > 0
