"""Documents without an id, made up for the test."""

from __future__ import annotations

from dimsmith.llm.mixing import mix_sources
from dimsmith.llm.near_duplicates import near_duplicate_groups


def test_documents_without_an_id_are_kept(spark):
    rows = [(None, "one two three", "s"), (None, "one two three", "s"), (None, "other", "s"), (1, "one two three", "s"), (2, "one two three", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = [(r.doc_id, r.component_id, r.kept) for r in near_duplicate_groups(docs).collect()]
    assert sorted(got, key=str) == [(1, 1, True), (2, 1, False)] + [(None, None, True)] * 3
    assert mix_sources(docs).count() == 5
