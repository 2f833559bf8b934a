import os

import corpus_pipeline
from panelwise.session import ensure_checkpoint_dir


def test_stages_keep_clean_documents_and_columns(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf001)
        assert kept.columns == docs.columns
        assert 0.9 * docs.count() < kept.count() <= docs.count()


def test_run_packs_what_the_stages_keep(spark, sf001):
    root = ensure_checkpoint_dir(spark).removeprefix("file:")
    before = set(os.listdir(root))
    found = corpus_pipeline.run(spark, sf001)
    new = {name.rsplit("-", 1)[0] for name in set(os.listdir(root)) - before}
    assert "packing" in new and not new & {"language", "exact-copies", "near-copies", "benchmarks"}
    assert found.where("length > 2048 OR offset != 0").count() == 0
    assert 850 < found.select("doc_id").distinct().count() < 930
