"""A copy of the source tables for development, with pseudonyms instead of personal data."""

from __future__ import annotations

import secrets
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimsmith.sources.tables import ALL_SOURCES, source_path
from dimsmith.workspace import Warehouse

PERSONAL = {
    "order_sheets": ("customer_name", "customer_email", "customer_phone", "postal_code", "street_address"),
    "customer_profiles": ("full_name", "email"),
    "customers": ("email", "phone_number", "representative_name", "manager_name"),
    "sales_persons": ("sales_person_name", "email", "phone_number"),
}
RETURNED = ("order_id", "updated_at", "customer_id", "customer_name", "customer_email", "customer_phone", "postal_code",
            "street_address", "total_amount")
BLOCK = 64  # bytes in a block of SHA-256


def keyed_hash(value: Column, secret: bytes) -> Column:
    """HMAC-SHA256 of a string's UTF-8 bytes under ``secret``, of at most 64 bytes, in hexadecimal."""
    if len(secret) > BLOCK:
        raise ValueError(f"the secret has {len(secret)} bytes; at most {BLOCK} are allowed")
    key = secret.ljust(BLOCK, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, value.cast("binary")), 256))), 256)


def pseudonym_series(tables: dict[str, DataFrame]) -> int:
    """A number above that of every pseudonym already among the personal values, so that new ones equal none of them."""
    def highest(name: str) -> DataFrame:
        numbers = [F.regexp_extract(c, "^p([0-9]{1,17})-[0-9a-f]{64}$", 1).try_cast("long") for c in PERSONAL[name]]
        return tables[name].select(F.explode(F.array(*numbers)).alias("n")).agg(F.max("n").alias("n"))

    return (reduce(DataFrame.union, map(highest, PERSONAL)).agg(F.max("n")).first()[0] or 0) + 1


def development_copy(tables: dict[str, DataFrame], secret: bytes, store: Warehouse) -> dict[str, DataFrame]:
    """Store every table with its personal columns replaced; rows, other columns and NULLs stay.

    A value has the same pseudonym in all columns, so joins on them still work.
    Pseudonyms are keyed hashes: who lacks ``secret`` cannot find that of a
    known value by trying. The secret is part of the query plan, so keep it out of
    shared event logs (``spark.redaction.string.regex``); the copy does not hold it.
    """
    series = pseudonym_series(tables)

    def replaced(name: str) -> DataFrame:
        return tables[name].withColumns({c: F.concat(F.lit(f"p{series}-"), keyed_hash(F.col(c), secret)) for c in PERSONAL.get(name, ())})

    return {name: store.write(replaced(name), name) for name in tables}


def run_development_copy(spark: SparkSession, data_dir: str, secret: bytes | None = None) -> DataFrame:
    """Copy all source tables with all their columns; returns the copied orders.

    Without a ``secret`` the copy takes a random one that is kept nowhere, so
    that nobody can repeat or reverse it.
    """
    tables = {name: spark.read.parquet(source_path(data_dir, name)) for name in ALL_SOURCES}
    copied = development_copy(tables, secret or secrets.token_bytes(32), Warehouse.for_run(spark, "development"))
    return copied["order_sheets"].select(*RETURNED)
