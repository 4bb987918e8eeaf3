"""The corpus pipeline on ordinary, empty and odd tables."""

from __future__ import annotations

import pytest

import corpus_pipeline


@pytest.mark.parametrize("table", ["small", "odd", "empty"])
def test_pipeline(spark, request, tmp_path, table):
    if table == "empty":
        small = request.getfixturevalue("small")
        folder = str(tmp_path)
        for name in ("documents", "benchmark"):
            spark.read.parquet(f"{small}/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    else:
        folder = request.getfixturevalue(table)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = corpus_pipeline.run(spark, folder).collect()
    assert sum(r.n_tokens for r in found) == max((r.start + r.n_tokens for r in found), default=0)
    ids = {r.doc_id for r in docs.collect()}
    assert {r.doc_id for r in found} <= ids | {-1}
    assert len(found) > 0.5 * len(ids) or table == "empty"
