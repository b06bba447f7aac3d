"""Source mixing with weights that are no whole shares of a frame, on made-up rows."""

from __future__ import annotations

from dimsmith.llm.mixing import schedule_sources


def test_sources_keep_their_exact_weight_over_a_long_run(spark):
    rows = [(i, "x" * 10, "a" if i < 3000 else "b") for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = schedule_sources(docs, {"a": 0.5004, "b": 0.4996}, block_chars=10).select("source", "slot").collect()
    order = [source for slot, source in sorted((r.slot, r.source) for r in plan)]
    done = 0
    for slot, source in enumerate(order[:5900], 1):
        done += source == "a"
        assert abs(done - slot * 0.5004) < 1
