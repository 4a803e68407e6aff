"""The corpus pipeline over the smallest stored tables."""

import os

import corpus_pipeline
from cardtrail.sources.tables import read_table


def test_stages_pass_documents_on(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    first = docs = read_table(spark, data_dir, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.saved(stage(spark, docs, data_dir), "stage")
        assert docs.columns == first.columns
        assert docs.count() > first.count() / 2
        assert docs.filter("text is null or text = ''").count() <= first.count() / 20
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    assert packed.agg({"length": "sum"}).first()[0] > docs.count() * 100
    assert packed.filter("ids is null or length(ids) != 4 * length").count() == 0
