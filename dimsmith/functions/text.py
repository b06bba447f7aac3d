"""String expressions: trimming, codes, hashes, masks and bands."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: ColumnOrName) -> Column:
    """Strip leading and trailing U+0020 spaces only; tabs and U+3000 stay."""
    return F.trim(_col(c))


def lower(c: ColumnOrName) -> Column:
    return F.lower(_col(c))


def code_to_number(c: ColumnOrName, prefix: str = "PROD", strict: bool = False) -> Column:
    """Read the number inside a prefixed code: ``PROD000042`` and ``42`` both give 42.

    A code that starts with ``prefix`` loses it; the rest must be a base-10
    integer. An empty or non-integer rest is NULL, or an error when ``strict``.
    NULL codes stay NULL.
    """
    code = _col(c)
    rest = F.when(code.startswith(prefix), code.substr(len(prefix) + 1, 1 << 30)).otherwise(code)
    is_int = rest.rlike(r"^[+-]?[0-9]+$")
    number = F.when(is_int, rest.try_cast("long"))
    if not strict:
        return number
    bad = F.concat(F.lit(f"not a {prefix} code with an integer: "), code)
    return F.when(code.isNull(), F.lit(None).cast("long")).when(
        number.isNull(), F.raise_error(bad).cast("long")).otherwise(number)


def hash_key(cols: Sequence[ColumnOrName]) -> Column:
    """Lower-case hex MD5 of the values as text joined by ``-``, NULL as empty.

    NULL and the empty string give the same key, and ``('a-b', 'c')`` collides
    with ``('a', 'b-c')``; use it as a key, never to detect changes.
    """
    parts = [F.coalesce(_col(c).cast("string"), F.lit("")) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def sha256_hex(c: ColumnOrName) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 text; NULL stays NULL."""
    return F.sha2(_col(c), 256)


def initial_mask(c: ColumnOrName, mask: str = "***") -> Column:
    """First code point followed by ``mask``; NULL for NULL or empty text."""
    s = _col(c)
    return F.when(F.length(s) > 0, F.concat(F.substring(s, 1, 1), F.lit(mask)))


# Amount bands of a customer or order segment: lower bound and label, highest first.
SEGMENT_BANDS: tuple[tuple[int, str], ...] = ((10000, "premium"), (1000, "regular"))
SEGMENT_DEFAULT = "light"


def segment(amount: ColumnOrName, bands: Sequence[tuple[int, str]] = SEGMENT_BANDS,
            default: str = SEGMENT_DEFAULT) -> Column:
    """Band an amount: the first band whose bound it reaches; ``default`` otherwise, NULL too."""
    a = _col(amount)
    expr = None
    for bound, label in bands:
        expr = (F.when(a >= bound, label) if expr is None else expr.when(a >= bound, label))
    return F.lit(default) if expr is None else expr.otherwise(default)
