"""Rankings, stock snapshots, backups and data-test reports on hand-made rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from dimsmith.plans.analytics import periodic_snapshot, product_ranking
from dimsmith.plans.catalog import run_table_backup
from dimsmith.plans.quality import require_passed
from dimsmith.workspace import Warehouse
from tests.conftest import data_dir


def test_ties_share_a_rank_and_stay_at_the_boundary(spark):
    rows = [(1, 10, Decimal(9)), (1, 11, Decimal(5)), (1, 12, Decimal(2)), (1, 12, Decimal(3)), (1, 13, Decimal(1))]
    fact = spark.createDataFrame(rows, "branch_key long, product_key long, contract_amount decimal(15,2)")
    got = {r.product_key: r["rank"] for r in product_ranking(fact, 2).collect()}
    assert got == {10: 1, 11: 2, 12: 2}


def test_stock_without_a_place_keeps_its_movements(spark):
    day = dt.date(2024, 1, 5)
    moves = spark.createDataFrame([("p", None, day, 4.0), ("p", None, dt.date(2024, 3, 1), -1.0), ("p", "w", day, 2.0)],
                                  "product string, place string, day date, qty double")
    got = {(r.place, r.month.month): r.quantity_on_hand for r in periodic_snapshot(moves, ["product", "place"], "day", "qty").collect()}
    assert got == {(None, 1): 4, (None, 2): 4, (None, 3): 3, ("w", 1): 2, ("w", 2): 2, ("w", 3): 2}


def test_second_backup_replaces_the_first(spark):
    store = Warehouse.for_run(spark, "test_backup")
    first = run_table_backup(spark, data_dir("sf0.001"), "stages", store).count()
    again = run_table_backup(spark, data_dir("sf0.001"), "stages", store)
    assert first == again.count() == 7


def test_failed_data_test_ends_in_an_error(spark):
    results = spark.createDataFrame([("a", True), ("b", False)], "check_name string, passed boolean")
    require_passed(results.where("passed"))
    with pytest.raises(ValueError, match="1 data tests failed: b"):
        require_passed(results)
