"""Delimited text files: UTF-8, a header line, fields quoted with ``"`` when
they hold the separator, a quote or a line break (inner quotes doubled).

NULL is an empty unquoted field and the empty string is ``""``. Reads use a
declared schema and fail on the first malformed line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Read marker for an empty unquoted field. Spark turns a field equal to its null
# value into NULL, so NULL and "" can only be told apart when the marker for an
# unquoted empty field differs from the empty string that "" reads as.
_UNQUOTED_EMPTY = "\u0000"
# A quoted field may hold line breaks, so one task reads a whole file.
ROWS_PER_FILE = 500_000


def _options(sep: str) -> dict[str, str]:
    return {"sep": sep, "header": "true", "quote": '"', "escape": '"', "nullValue": "",
            "encoding": "UTF-8", "timestampNTZFormat": TIMESTAMP_FORMAT,
            "timestampFormat": TIMESTAMP_FORMAT, "dateFormat": "yyyy-MM-dd",
            # Leading and trailing spaces are data; the writer would strip them by default.
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_delimited(spark: SparkSession, path: str, schema: T.StructType,
                   sep: str = "\t") -> DataFrame:
    """Read delimited files against ``schema``; a malformed line fails the job."""
    return (spark.read.options(**_options(sep)).option("mode", "FAILFAST")
            .option("multiLine", "true").option("nullValue", _UNQUOTED_EMPTY)
            .option("emptyValue", "").option("enforceSchema", "false").schema(schema).csv(path))


def write_delimited(df: DataFrame, path: str, sep: str = "\t", rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write ``df`` as delimited text with a header to a new path; empty strings become ``""``.

    Each file gets ``rows_per_file`` rows at most, so that many tasks can read a large table.
    """
    (df.write.mode("errorifexists").options(**_options(sep)).option("emptyValue", '""')
     .option("quoteAll", "false").option("maxRecordsPerFile", rows_per_file).csv(path))
