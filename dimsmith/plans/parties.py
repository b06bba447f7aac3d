"""One customer master over the CRM and the shop.

Accounts that share an e-mail address or a phone number belong to one party,
also through a chain of other accounts from either source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimsmith.functions import trim_spaces
from dimsmith.operators.cleanse import stage
from dimsmith.operators.components import connected_components
from dimsmith.sources.tables import Sources
from dimsmith.workspace import Warehouse


def _contacts(rows: DataFrame, source: str, account: str, email: str, phone: str | None = None) -> DataFrame:
    """``source``, ``account_id`` and ``contact`` of every row, without repeats; accounts without contacts have a NULL.

    A contact begins with ``~``, so it sorts behind all accounts and never names a party.
    """
    def marked(kind: str, value: Column) -> Column:
        return F.when(value != "", F.concat(F.lit(f"~{kind}:"), value))

    found = [marked("email", F.lower(trim_spaces(F.col(email))))]
    if phone:
        found.append(marked("phone", F.regexp_replace(phone, "[^0-9]", "")))
    return (rows.where(F.col(account).isNotNull())
            .select(F.lit(source).alias("source"), F.col(account).alias("account_id"), F.explode(F.array(*found)).alias("contact")).distinct())


def customer_master(customers: DataFrame, profiles: DataFrame, orders: DataFrame, store: Warehouse) -> DataFrame:
    """``source``, ``account_id`` and ``party_id`` of every account in staged CRM customers, shop profiles and orders.

    Each account is linked to its contacts, not to other accounts, so a number
    that very many accounts share adds one link for each of them. A party is
    named by its smallest account.
    """
    rows = store.write(_contacts(customers, "crm", "customer_id", "email", "phone_number")
                       .union(_contacts(profiles, "shop", "customer_id", "email"))
                       .union(_contacts(orders, "shop", "customer_id", "customer_email", "customer_phone")), "account_contacts")
    name = F.concat_ws(":", "source", "account_id")
    parties = connected_components(rows.where("contact is not null").select(name.alias("account"), "contact"), "account", "contact", store)
    accounts = rows.select("source", "account_id").distinct().withColumn("name", name)
    return (accounts.join(parties, accounts["name"] == parties["vertex"], "left")
            .select("source", "account_id", F.coalesce("component", "name").alias("party_id")))


def run_customer_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer master, stored as a table that both sides' facts can join."""
    src, store = Sources(spark, data_dir), Warehouse.for_run(spark, "parties")
    master = customer_master(stage(src.customers, "customers"), src.customer_profiles, src.order_sheets, store)
    return store.write(master, "customer_master")
