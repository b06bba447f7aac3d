"""The customer master, teams and the development copy. All names, addresses and numbers are made up for the tests."""

from __future__ import annotations

import hashlib
import hmac
from collections import Counter

import pytest

from dimsmith.plans.parties import customer_master, run_customer_master
from dimsmith.plans.pseudonyms import PERSONAL, development_copy
from dimsmith.plans.shop_star import dim_shop_customer, monthly_category_sales
from dimsmith.plans.teams import team_members, team_sales
from dimsmith.sources.tables import ALL_SOURCES, source_path
from dimsmith.workspace import Warehouse
from tests.conftest import data_dir, duck

CONTACTS = """
SELECT 'crm:' || trim(customer_id, ' ') AS account, 'e' || lower(trim(email, ' ')) AS email, 'p' || regexp_replace(phone_number, '[^0-9]', '', 'g') AS phone
FROM customers WHERE customer_id IS NOT NULL
UNION ALL SELECT 'shop:' || customer_id, 'e' || lower(trim(email, ' ')), NULL FROM customer_profiles WHERE customer_id IS NOT NULL
UNION ALL SELECT 'shop:' || customer_id, 'e' || lower(trim(customer_email, ' ')), 'p' || regexp_replace(customer_phone, '[^0-9]', '', 'g')
FROM order_sheets WHERE customer_id IS NOT NULL"""


def parties_by_merging(rows):
    """Party of each account, found by merging sets one row at a time."""
    party, members = {}, {}
    for account, *contacts in rows:
        for name in (account, *(c for c in contacts if c and len(c) > 1)):
            if name not in party:
                party[name], members[name] = name, [name]
            a, b = party[account], party[name]
            if a != b:
                for moved in members[b]:
                    party[moved] = a
                members[a] += members.pop(b)
    return {name: min(x for x in members[party[name]] if ":" in x) for name in party if ":" in name.split("@")[0]}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_customer_master_equals_merging_one_by_one(spark, folder):
    want = parties_by_merging(duck(data_dir(folder)).sql(CONTACTS).fetchall())
    got = [(f"{r.source}:{r.account_id}", r.party_id) for r in run_customer_master(spark, data_dir(folder)).collect()]
    assert len(got) == len(want) and dict(got) == want


def test_accounts_meet_through_chains_and_shared_numbers(spark):
    crm = [("a", " X@example.com ", None), ("b", None, "03-1"), ("c", "", "()"), ("d", "", "-"), (None, "x@example.com", "031"), ("a", None, None)]
    shop = [("b", "x@example.com"), ("e", None), ("e", None)]
    orders = [("f", "x@EXAMPLE.com", "0 3 1"), *((f"n{i}", None, "999") for i in range(300)), ("g", "~email:x@example.com", None)]
    got = customer_master(spark.createDataFrame(crm, "customer_id string, email string, phone_number string"),
                          spark.createDataFrame(shop, "customer_id string, email string"),
                          spark.createDataFrame(orders, "customer_id string, customer_email string, customer_phone string"),
                          Warehouse.for_run(spark, "test"))
    rows = {(r.source, r.account_id): r.party_id for r in got.collect()}
    assert got.count() == len(rows) == 308
    assert {k: v for k, v in rows.items() if not k[1].startswith("n")} == {
        ("crm", "a"): "crm:a", ("crm", "b"): "crm:a", ("shop", "b"): "crm:a", ("shop", "f"): "crm:a",
        ("crm", "c"): "crm:c", ("crm", "d"): "crm:d", ("shop", "e"): "shop:e", ("shop", "g"): "shop:g"}
    assert {v for k, v in rows.items() if k[1].startswith("n")} == {"shop:n0"}


def test_teams_reach_through_levels_and_circles(spark):
    chain = [(f"p{i}", f"p{i - 1}") for i in range(1, 20)] + [("p0", None)]
    others = [("x", "y"), ("y", "x"), ("z", "y"), ("z", "x"), ("z", "z"), ("q", "nobody"), (None, "x"), ("z", "y")]
    persons = spark.createDataFrame(chain + others, "sales_person_id string, manager_id string")
    teams = team_members(persons, Warehouse.for_run(spark, "test"))
    sizes = Counter(r.manager_id for r in teams.collect())
    assert sizes == {**{f"p{i}": 20 - i for i in range(19)}, "x": 3, "y": 3, "z": 1}
    events = spark.sql("""select * from values ('z', timestamp_ntz'2024-03-31 23:59:59', 5.00BD), ('z', timestamp_ntz'2024-04-01', -2.00BD),
                          ('p19', timestamp_ntz'2024-01-01', 0.00BD), ('q', timestamp_ntz'2024-01-01', 1.00BD)
                          as t(sales_person_id, event_timestamp, contract_amount)""")
    sales = {(r.manager_id, r.quarter): (r.team_size, r.contracts, float(r.contract_amount)) for r in team_sales(events, teams).collect()}
    assert sales[("x", "2024-Q1")] == (3, 1, 5) and sales[("y", "2024-Q2")] == (3, 0, -2) and sales[("p0", "2024-Q1")] == (20, 0, 0)
    assert len(sales) == 6 + 19


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_copy_holds_keyed_pseudonyms_and_all_else(spark, folder):
    secret = b"made up for this test"
    tables = {name: spark.read.parquet(source_path(data_dir(folder), name)) for name in ALL_SOURCES}
    copied = development_copy(tables, secret, Warehouse.for_run(spark, "test"))

    def pseudonym(value):
        return value if value is None else "p1-" + hmac.new(secret, value.encode(), hashlib.sha256).hexdigest()

    for name, table in tables.items():
        assert copied[name].dtypes == table.dtypes
        want = Counter(tuple(pseudonym(v) if c in PERSONAL.get(name, ()) else v for c, v in r.asDict().items()) for r in table.collect())
        assert Counter(map(tuple, copied[name].collect())) == want
    # a copy of the copy under the same secret meets none of the pseudonyms in it
    again = development_copy(copied, secret, Warehouse.for_run(spark, "test"))
    assert again["customers"].where("email like 'p2-%'").count() == copied["customers"].where("email is not null").count()


def test_shop_star_groups_lines_by_the_product_dimension(spark):
    fact = spark.createDataFrame([("o1", 20240131, "a", 1, 10), ("o1", 20240131, "b", 2, None), ("o2", 20240201, "a", None, None),
                                  ("o3", 20240131, None, 4, 1), ("o3", 20240131, "c", 1, 1)],
                                 "order_id string, order_date_key long, product_id string, quantity int, total_amount int")
    products = spark.createDataFrame([("a", "k", "K"), ("b", "k", "K"), ("c", None, None)], "product_id string, category_id string, category_name string")
    assert sorted((tuple(r)[:2] + tuple(r)[3:] for r in monthly_category_sales(fact, products).collect()), key=str) == sorted([
        ("2024-01", "k", 1, 3, 10), ("2024-01", None, 1, 5, 2), ("2024-02", "k", 1, None, None)], key=str)
    people = spark.sql("""select id as customer_id, 'n' as full_name, 'e' as email, 'c' as city, at as created_at
                          from values ('1', timestamp_ntz'2024-01-01'), ('2', timestamp_ntz'2024-03-01') as t(id, at)""")
    assert {r.customer_id: r.is_new_customer for r in dim_shop_customer(people).collect()} == {"1": False, "2": True}
