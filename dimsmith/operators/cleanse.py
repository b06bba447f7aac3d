"""Staging: one projection per source that cleans columns and keeps every row.

Staging never deduplicates and never turns an empty string into NULL. Each
rule set maps a column to the cleaning it needs; ``cleanse`` applies a rule set
as a single ``select``, which Catalyst fuses with the scan.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimsmith.functions import trim_spaces

Rule = Callable[[Column], Column]


def trim(c: Column) -> Column:
    return trim_spaces(c)


def trim_lower(c: Column) -> Column:
    return F.lower(trim_spaces(c))


def zero_if_null(c: Column) -> Column:
    """NULL amounts become 0.00; the type stays ``decimal(15,2)``."""
    return F.coalesce(c, F.lit(0).cast("decimal(15,2)"))


def to_int(c: Column) -> Column:
    return c.cast("int")


def to_long(c: Column) -> Column:
    return c.cast("long")


def cleanse(df: DataFrame, rules: Mapping[str, Rule]) -> DataFrame:
    """Apply ``rules`` column by column in one projection; other columns pass through."""
    return df.select(*[rules[c](F.col(c)).alias(c) if c in rules else F.col(c)
                       for c in df.columns])


STAGING_RULES: dict[str, dict[str, Rule]] = {
    "sales_persons": {"sales_person_id": trim, "sales_person_name": trim,
                      "phone_number": trim, "email": trim_lower, "manager_id": trim},
    "customers": {"customer_id": trim, "customer_name": trim, "account_name": trim,
                  "phone_number": trim, "email": trim_lower, "representative_name": trim,
                  "channel_id": trim, "manager_name": trim},
    "channels": {"channel_id": trim, "channel_name": trim},
    "regions": {"region_id": trim, "region_name": trim},
    "branches": {"branch_id": trim, "branch_name": trim, "region_id": trim},
    "stages": {"stage_id": trim, "stage_name": trim, "stage_order": to_int},
    "opportunity_events": {"event_id": trim, "sales_person_id": trim, "customer_id": trim,
                           "product_id": trim, "branch_id": trim, "stage_id": trim,
                           "expected_amount": zero_if_null, "contract_amount": zero_if_null},
    "categories": {"category_id": to_long, "category_name": trim},
    "services": {"service_id": to_long, "service_name": trim},
    "products": {"product_id": to_long, "product_name": trim, "category_id": to_long,
                 "service_id": to_long},
}


def stage(df: DataFrame, source: str) -> DataFrame:
    """Stage a source table with its rule set."""
    return cleanse(df, STAGING_RULES[source])
