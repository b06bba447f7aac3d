"""Documents drawn by how much they resemble a target collection.

Runs of words are hashed into a fixed number of buckets. A bucket that the
target fills more than the corpus does speaks for a document, and the mean of
these gains over its words is the document's weight. Adding random noise of the
right shape to the logarithmic weights and taking the highest sums draws
documents without replacement, each with a chance in proportion to its weight.

Words are found on bytes: a table of 256 entries lower-cases A-Z and turns every
other ASCII character but digits and letters into a blank.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimsmith.llm.batches import by_size, utf8
from dimsmith.operators.keys import sequence_key
from dimsmith.workspace import Warehouse

LETTERS = bytes(ord(chr(i).lower()) if i < 128 and chr(i).isalnum() else i if i > 127 else 32 for i in range(256))
BLOCK_BYTES = 1 << 20


@dataclass(frozen=True)
class Resampling:
    """``longest`` run of words that is a feature, number of ``buckets``, and what to draw.

    Of the documents with at least ``words`` words, ``percent`` are drawn. ``seed`` decides the noise.
    """

    longest: int = 2
    buckets: int = 10_000
    words: int = 20
    percent: int = 10
    seed: int = 2024


def run_sums(text: bytes, longest: int) -> Iterator[tuple[int, list[int]]]:
    """Length and checksums of all runs of one to ``longest`` words, block by block of a whole text.

    The checksum of a run is that of its words joined by blanks, and goes on from the one of the shorter run.
    """
    text, start, before = text.translate(LETTERS), 0, []
    while start < len(text):
        end = text.find(b" ", start + BLOCK_BYTES)
        end = len(text) if end < 0 else end
        words = before + text[start:end].split()
        sums = list(map(crc32, words))
        yield 1, sums[len(before):]
        for length in range(2, longest + 1):
            sums = [crc32(b" " + word, done) for done, word in zip(sums, words[length - 1:])]
            yield length, sums[max(0, len(before) - length + 1):]
        before, start = words[len(words) - longest + 1:] if len(words) >= longest > 1 else words * (longest > 1), end


def bucket_counts(texts: DataFrame, how: Resampling) -> list[int]:
    """How many features of all ``texts`` fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()
        for batch in by_size(batches, 0):
            for text in utf8(batch.column(0)):
                for _, sums in run_sums(text, how.longest):
                    found.update([each % how.buckets for each in sums])
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.int32()), pa.array(found.values(), pa.int64())], names=["bucket", "n"])

    # as many rows as there are buckets
    rows = texts.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    counts = [0] * how.buckets
    for row in rows:
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: list[int], target: list[int]) -> list[int]:
    """Per bucket a thousand times the logarithm of its share in the target over that in the corpus, rounded down."""
    all_corpus, all_target = sum(corpus) + len(corpus), sum(target) + len(target)
    return [math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target))) for s, t in zip(corpus, target)]


def noise(doc_id: int | None, seed: int) -> int:
    """A Gumbel variate in thousandths, rounded down, that depends on the id alone."""
    drawn = int(sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32)))


def weigh_documents(docs: DataFrame, gains: list[int], how: Resampling) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight`` and ``score`` (the weight with noise) of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gains = shared.value
        for batch in by_size(batches, 1):
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1))):
                words = features = total = 0
                for length, sums in run_sums(text, how.longest):
                    words += len(sums) * (length == 1)
                    features += len(sums)
                    total += sum([gains[each % how.buckets] for each in sums])
                weight = total // features if features else 0
                rows.append((doc_id, words, features, weight, weight + noise(doc_id, how.seed)))
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*rows)],
                                             names=["doc_id", "n_words", "n_features", "weight", "score"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long, score long"))


def resample_documents(docs: DataFrame, target: DataFrame, how: Resampling = Resampling()) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every document of ``docs``.

    ``rank`` numbers the drawn documents from 1, highest score first, ties by
    id, and is null for all others. ``docs`` needs ``doc_id`` and ``text``,
    ``target`` only ``text``; other columns are not read. A null text is an
    empty one. Without words a document has weight 0. Repeated rows are drawn one
    by one, a null id counts as an id of its own, and an empty table gives no rows.
    """
    gains = bucket_gains(bucket_counts(docs, how), bucket_counts(target, how))
    weighed = Warehouse.for_run(docs.sparkSession, "resampling").write(weigh_documents(docs, gains, how), "weights")
    able = F.col("n_words") >= how.words
    drawn = weighed.filter(able).count() * how.percent // 100
    placed = sequence_key(weighed, [~able, -F.col("score"), "doc_id"], "place")
    return placed.select("doc_id", "n_features", "weight", "score", F.when(able & (F.col("place") <= drawn), F.col("place")).alias("rank"))


def run_target_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark's texts in their single words."""
    docs, target = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return resample_documents(docs, target, Resampling(longest=1))
