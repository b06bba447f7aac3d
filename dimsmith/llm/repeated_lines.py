"""Lines that repeat across documents, kept only in the first document that holds them.

Every line becomes a small row: a digest of its content, the document and the
position. These rows are range-partitioned by digest and sorted by document and
position, so the first row of a digest names the document that keeps the line,
and all rows behind it follow in a stream. What comes back is not text but one
bitmap per document of the lines to keep, and none for a document that keeps all.

A line found very often would bring all its rows to one task. There can be only
few such lines, so their first documents are found by an aggregation, which
folds repeats before it shuffles them, and are sent to every task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimsmith.workspace import Warehouse

WHITE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A line with more than one in so many of all lines is common. There are at most so many of them.
COMMON_SHARE = 10_000
WORD = 64


def _lower(text: Column) -> Column:
    """``text`` with A-Z in lower case; texts of single-byte characters take the faster way."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def line_rows(docs: DataFrame, least: int) -> DataFrame:
    """``doc_id``, ``content``, ``line`` and ``digest`` of every line whose key has at least ``least`` characters.

    ``content`` tells different texts of one id apart.
    """
    lines = docs.filter("doc_id is not null").select("doc_id", F.xxhash64("text").alias("content"),
                                                     F.posexplode(F.split(_lower(F.col("text")), "\n")).alias("line", "said"))
    key = F.btrim("said", F.lit(WHITE))
    return (lines.select("doc_id", "content", "line", key.alias("key")).filter(F.length("key") >= least)
            .select("doc_id", "content", "line", F.unhex(F.md5("key")).alias("digest")))


def repeats(lines: DataFrame) -> DataFrame:
    """The rows of ``lines`` whose digest already occurs in a document with a smaller id."""
    total = lines.count()
    common = (lines.groupBy("digest").agg(F.count("*").alias("n"), F.min("doc_id").alias("first"))
              .filter(F.col("n") * COMMON_SHARE > total).select("digest", "first"))
    # at most COMMON_SHARE rows, whatever the size of the table
    known = lines.join(F.broadcast(common), "digest", "left")
    streamed = Window.partitionBy("digest").orderBy("doc_id", "line")
    rare = (known.filter("first is null").drop("first").repartitionByRange("digest")
            .withColumn("first", F.first("doc_id").over(streamed)))
    return known.filter("first is not null").unionByName(rare).filter("doc_id != first").drop("first")


def keep_bitmaps(docs: DataFrame, least: int = 10) -> DataFrame:
    """``doc_id``, ``content`` and ``keep`` of the documents that lose lines.

    Bit ``i % 64`` of ``keep[i / 64]`` is set if line ``i`` stays. The array ends
    behind the last line that goes; all lines after it stay. ``content`` is the
    xxhash64 of the text.

    Two lines are equal if they differ only in the case of A-Z and in white space
    at their ends. Lines with fewer than ``least`` characters always stay, as do
    those of documents without an id. Rows of one id count as one document, so
    a line repeated only within them stays. An empty table gives no rows.
    """
    store = Warehouse.for_run(docs.sparkSession, "lines")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    gone = repeats(store.write(line_rows(texts, least), "lines"))
    words = (gone.groupBy("doc_id", "content", F.expr(f"line div {WORD}").cast("int").alias("word"))
             .agg(F.expr(f"bit_or(shiftleft(1L, line % {WORD}))").alias("gone")))
    found = words.groupBy("doc_id", "content").agg(F.max("word").alias("last"), F.map_from_entries(
        F.collect_list(F.struct("word", F.bitwise_not("gone")))).alias("words"))
    keep = F.transform(F.sequence(F.lit(0), "last"), lambda i: F.coalesce(F.try_element_at("words", i), F.lit(-1).cast("long")))
    return found.select("doc_id", "content", keep.alias("keep"))


def drop_repeated_lines(docs: DataFrame, least: int = 10) -> DataFrame:
    """``doc_id``, ``text`` without the lines that earlier documents hold, ``n_lines`` before that and ``n_dropped``.

    One row per row of ``docs``. A null text is an empty one, which has one empty
    line. See ``keep_bitmaps`` for what counts as repeated.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("content", F.xxhash64("text"))
    lines = F.split("text", "\n")

    def stays(line: Column, at: Column) -> Column:
        word = F.coalesce(F.get("keep", F.floor(at / WORD).cast("int")), F.lit(-1).cast("long"))
        return F.getbit(word, at % WORD) == 1

    kept = F.when(F.col("keep").isNotNull(), F.filter(lines, stays))
    return (texts.join(keep_bitmaps(docs, least), ["doc_id", "content"], "left")
            .select("doc_id", "text", F.size(lines).cast("long").alias("n_lines"), kept.alias("kept"))
            .select("doc_id", F.coalesce(F.array_join("kept", "\n"), "text").alias("text"), "n_lines",
                    F.when(F.col("kept").isNull(), 0).otherwise(F.col("n_lines") - F.size("kept")).cast("long").alias("n_dropped")))


def run_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document keeps when every line of ten or more characters stays only in the first document with it."""
    kept = drop_repeated_lines(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
