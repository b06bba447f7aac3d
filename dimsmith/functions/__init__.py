"""Column expressions shared by the operators.

Every function here builds a ``Column`` from built-in Spark functions, so the
expressions stay inside whole-stage code generation; none is a Python UDF.
"""

from dimsmith.functions.dates import (
    date_key, day_start, first_instant_of_year, month_label, ts_literal, weekday_name,
)
from dimsmith.functions.numeric import pct_change, ratio, round_half_away_div
from dimsmith.functions.text import (
    code_to_number, hash_key, initial_mask, lower, segment, sha256_hex, trim_spaces,
)

__all__ = [
    "code_to_number", "date_key", "day_start", "first_instant_of_year", "hash_key",
    "initial_mask", "lower", "month_label", "pct_change", "ratio", "round_half_away_div",
    "segment", "sha256_hex", "trim_spaces", "ts_literal", "weekday_name",
]
