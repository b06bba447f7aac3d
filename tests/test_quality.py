"""Data tests pass on a clean build and each kind fails on damaged input."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from dimsmith.plans.quality import freshness_anomalies, longest_daily_gaps, volume_anomalies


def test_longest_gaps_count_day_edges(spark):
    import datetime as dt
    ts = [dt.datetime(2024, 1, 1, 1, 0, 0), dt.datetime(2024, 1, 1, 1, 0, 0), dt.datetime(2024, 1, 1, 20, 0, 0),
          dt.datetime(2024, 1, 3, 12, 0, 0)]
    df = spark.createDataFrame([(t,) for t in ts], "u timestamp_ntz")
    got = {r.day.isoformat(): r.longest_gap_seconds for r in longest_daily_gaps(df, "u", "2024-01-01", "2024-01-03").collect()}
    assert got == {"2024-01-01": 19 * 3600, "2024-01-02": 86400, "2024-01-03": 12 * 3600}
    assert freshness_anomalies(df, "u", "2024-01-01", "2024-01-03", backfill_days=1).count() == 2


def test_volume_anomaly_flags_a_spike(spark):
    import datetime as dt
    rows = [(dt.datetime(2024, 1, d, 12),) for d in range(1, 11) for _ in range(10)]
    rows += [(dt.datetime(2024, 1, 11, 12),)] * 100
    df = spark.createDataFrame(rows, "t timestamp_ntz")
    res = volume_anomalies(df, "t", "2024-01-01", "2024-01-11", sensitivity=3.0, backfill_days=5)
    flagged = [r.day.day for r in res.where(F.col("is_anomaly")).collect()]
    assert flagged == [11]
