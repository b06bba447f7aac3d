"""Type-2 history and the customer replica, against hand-worked cases and a
brute-force replay of monthly snapshots."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dimsmith.operators.history import current_rows, rows_as_of, scd2_check, scd2_timestamp
from dimsmith.plans.customers import (
    HISTORY_COLUMNS, STATE_COLUMNS, apply_changes, history_from_snapshots, replica, visible,
)
from dimsmith.workspace import Warehouse

SCHEMA = ("customer_id string, full_name string, email string, city string, "
          "created_at timestamp_ntz, updated_at timestamp_ntz")
T0 = dt.datetime(2024, 1, 1)


def _t(days):
    return T0 + dt.timedelta(days=days)


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def _snap(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_scd2_check_cases(spark):
    # Made-up customers: a value set to NULL, A to B and back to A, a name-only change, a vanished key.
    s1 = _snap(spark, [("c1", "Ann", "a@x", "Tokyo", _t(0), _t(0)),
                       ("c2", "Bo", "b@x", "Osaka", _t(0), _t(1)),
                       ("c3", "Cy", "c@x", "Kyoto", _t(0), _t(1))])
    h = scd2_check(None, s1, "customer_id", ["email", "city"])
    s2 = _snap(spark, [("c1", "Ann", None, "Tokyo", _t(0), _t(5)),
                       ("c2", "Bo", "b@x", "Nara", _t(0), _t(6)),
                       ("c3", "CY", "c@x", "Kyoto", _t(0), _t(7))])
    h = scd2_check(h, s2, "customer_id", ["email", "city"])
    s3 = _snap(spark, [("c1", "Ann", None, "Tokyo", _t(0), _t(5)),
                       ("c2", "Bo", "b@x", "Osaka", _t(0), _t(9))])
    h = scd2_check(h, s3, "customer_id", ["email", "city"])
    again = scd2_check(h, s3, "customer_id", ["email", "city"])
    rows = _sorted((r.customer_id, r.city, r.email, r.valid_from, r.valid_to) for r in h.collect())
    assert rows == _sorted([
        ("c1", "Tokyo", None, _t(5), None), ("c1", "Tokyo", "a@x", _t(0), _t(5)),
        ("c2", "Nara", "b@x", _t(6), _t(9)), ("c2", "Osaka", "b@x", _t(1), _t(6)),
        ("c2", "Osaka", "b@x", _t(9), None), ("c3", "Kyoto", "c@x", _t(1), None)])
    assert _sorted(map(tuple, again.collect())) == _sorted(map(tuple, h.collect()))
    assert h.select("version_id").distinct().count() == h.count()
    # A lookup exactly at valid_to returns the version that starts there.
    at = {r.customer_id: r.city for r in rows_as_of(h, "2024-01-07 00:00:00").collect()}
    assert at == {"c1": "Tokyo", "c2": "Nara", "c3": "Kyoto"}
    assert current_rows(h).count() == 3


def test_scd2_rejects_repeated_keys_and_early_versions(spark):
    s1 = _snap(spark, [("c1", "Ann", "a@x", "Tokyo", _t(0), _t(3))])
    h = scd2_check(None, s1, "customer_id", ["email", "city"])
    dup = _snap(spark, [("c1", "Ann", "a@x", "Tokyo", _t(0), _t(4)),
                        ("c1", "Ann", "b@x", "Tokyo", _t(0), _t(4))])
    with pytest.raises(Exception, match="repeats"):
        scd2_check(h, dup, "customer_id", ["email", "city"]).collect()
    early = _snap(spark, [("c1", "Ann", "z@x", "Tokyo", _t(0), _t(2))])
    with pytest.raises(Exception, match="at or before"):
        scd2_check(h, early, "customer_id", ["email", "city"]).collect()


def test_scd2_timestamp_opens_on_newer_update_only(spark):
    s1 = _snap(spark, [("c1", "Ann", "a@x", "Tokyo", _t(0), _t(3))])
    h = scd2_timestamp(None, s1, "customer_id")
    h = scd2_timestamp(h, _snap(spark, [("c1", "Ann", "a@x", "Tokyo", _t(0), _t(3))]), "customer_id")
    assert h.count() == 1
    h = scd2_timestamp(h, _snap(spark, [("c1", "Ann", "a@x", "Tokyo", _t(0), _t(8))]), "customer_id")
    assert sorted((r.valid_from, r.valid_to) for r in h.collect()) == [(_t(3), _t(8)), (_t(8), None)]


FEED_SCHEMA = SCHEMA + ", change_type string"


def _feed(spark):
    # Made-up change feed: ties at one time, a delete, a late older change after the delete.
    rows = [("c1", "Ann", "a@x", "Tokyo", _t(0), _t(0), "I"),
            ("c1", "Ann", "a@x", "Osaka", _t(0), _t(40), "U"),
            ("c1", "Ann", "a@x", "Nara", _t(0), _t(40), "U"),
            ("c2", "Bo", "b@x", "Kobe", _t(0), _t(2), "I"),
            ("c2", "Bo", "b@x", "Kobe", _t(0), _t(70), "D"),
            ("c2", "Bo", "b2@x", "Kobe", _t(0), _t(50), "U"),
            ("c3", "Cy", None, "Kyoto", _t(0), _t(10), "I"),
            ("c3", "Cy", None, "Kyoto", _t(0), _t(10), "I"),
            ("c3", "Cy", "c@x", "Kyoto", _t(0), _t(95), "U")]
    return spark.createDataFrame(rows, FEED_SCHEMA)


def test_apply_changes_in_any_batches(spark):
    feed = _feed(spark)
    whole = _sorted(map(tuple, replica(feed).collect()))
    assert [r[0] for r in whole] == ["c1", "c3"]
    assert whole[0][3] == "Osaka"  # equal times: the greater city wins
    late_first = apply_changes(apply_changes(None, feed.where(F.col("updated_at") >= _t(45))),
                               feed.where(F.col("updated_at") < _t(45)))
    assert _sorted(map(tuple, visible(late_first).collect())) == whole
    twice = apply_changes(late_first.select(*STATE_COLUMNS), feed)
    assert _sorted(map(tuple, visible(twice).collect())) == whole


def _brute_force_history(feed_rows, months, mode="check"):
    """Replay month-end snapshots in plain Python: ``check`` tracks email and city,
    ``timestamp`` opens a version whenever the update time advances."""
    rank = {"I": 1, "U": 2, "D": 3}
    history, open_v = [], {}
    for end in months:
        snap = {}
        for r in feed_rows:
            if r[5] < end:
                best = snap.get(r[0])
                key = (r[5], rank[r[6]], r[3] or "", r[2] or "", r[1] or "")
                if best is None or key > best[0]:
                    snap[r[0]] = (key, r)
        for cid, (_, r) in sorted(snap.items()):
            if r[6] == "D":
                continue
            cur = open_v.get(cid)
            changed = cur is None or (
                (cur["email"], cur["city"]) != (r[2], r[3]) if mode == "check"
                else r[5] > cur["updated_at"])
            if changed:
                if cur is not None:
                    cur["valid_to"] = r[5]
                v = {"customer_id": cid, "email": r[2], "city": r[3], "valid_from": r[5],
                     "valid_to": None, "updated_at": r[5]}
                history.append(v)
                open_v[cid] = v
    return _sorted((v["customer_id"], v["email"], v["city"], v["valid_from"], v["valid_to"])
                   for v in history)


@pytest.mark.parametrize("mode", ["check", "timestamp"])
def test_history_from_monthly_snapshots_matches_brute_force(spark, mode):
    feed = _feed(spark)
    root = Warehouse.for_run(spark, f"test_history_{mode}").root
    hist = history_from_snapshots(spark, feed, root, mode, "2024-01-01", "2024-04-01")
    got = _sorted((r.customer_id, r.email, r.city, r.valid_from, r.valid_to) for r in hist.collect())
    months = [dt.datetime(2024, m, 1) for m in (2, 3, 4, 5)]
    assert got == _brute_force_history([tuple(r) for r in feed.collect()], months, mode)
    assert hist.columns == list(HISTORY_COLUMNS)


def test_history_update_is_one_join_without_a_broadcast(spark, capsys):
    # a made-up customer
    row = [("c1", "Ann", "a@x", "Tokyo", _t(0), _t(3))]
    scd2_timestamp(scd2_timestamp(None, _snap(spark, row), "customer_id"), _snap(spark, row), "customer_id").explain()
    plan = capsys.readouterr().out
    assert plan.count("Join") == 1 and "Broadcast" not in plan
