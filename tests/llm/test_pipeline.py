"""The whole corpus pipeline on a table with nulls, repeated rows and repeated ids."""

from __future__ import annotations

import corpus_pipeline
from ridelake.llm.text import documents


def test_token_files_hold_what_the_stages_keep(spark, odd_dir):
    got = sorted(corpus_pipeline.run(spark, odd_dir).collect(), key=lambda r: r.start)
    ids = {r.doc_id for r in documents(spark, odd_dir).select("doc_id").collect()}
    assert got and {r.doc_id for r in got} < ids
    assert [r.start for r in got] == [sum(r.n_tokens for r in got[:i]) for i in range(len(got))]
    # Texts without words don't pass the quality rules.
    assert min(r.n_tokens for r in got) > 20


def test_no_documents(spark, odd_dir, scratch):
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{odd_dir}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    documents(spark, odd_dir).limit(0).write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).collect() == []
