"""Token counts that are computed once per text and tokenizer, then looked up.

A stored table maps the digest of a text and the digest of a tokenizer file to a
count. Counting documents joins them to that table, runs the tokenizer over the
texts that are missing, each once, and appends the new counts.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimsmith.llm.batches import by_size
from dimsmith.llm.chunks import cut_at_spaces
from dimsmith.llm.contents import distinct_texts, with_content
from dimsmith.operators.versioned import VersionedTable
from dimsmith.workspace import Warehouse

KNOWN_CHUNKS = 500_000


class ChunkCounter:
    """Counts for byte-level tokenizers, which give a chunk the same tokens wherever it stands."""

    def __init__(self, count: Callable[[list[str]], list[int]]):
        self.count = count
        self.known: dict[str, int] = {}

    def __call__(self, texts: list[str]) -> list[int]:
        if len(self.known) > KNOWN_CHUNKS:
            self.known.clear()  # bounds the memory; what is needed again is counted again
        new: set[str] = set()
        for text in texts:
            new.update(cut_at_spaces(text) or ())
        chunks = list(new - self.known.keys())
        for start in range(0, len(chunks), 20_000):
            part = chunks[start:start + 20_000]
            self.known.update(zip(part, self.count(part)))
        out = []
        for text in texts:
            cut = cut_at_spaces(text)
            out.append(self.count([text])[0] if cut is None else sum(map(self.known.__getitem__, cut)))
        return out


@lru_cache(maxsize=2)
def token_counter(name: str, data: bytes) -> Callable[[list[str]], list[int]]:
    """The counting function of a tokenizer file: ``.json`` for tokenizers, ``.model`` for sentencepiece."""
    if name.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_proto=data)
        return lambda texts: [len(ids) for ids in pieces.encode(texts, num_threads=1)]
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
    import json

    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(data.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def count(texts: list[str]) -> list[int]:
        return [len(found) for found in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    rules = json.loads(data)
    splitter = rules.get("pre_tokenizer") or {}
    free = rules.get("normalizer") is None and all(
        " " not in token["content"] and not (token["lstrip"] or token["rstrip"] or token["single_word"])
        for token in rules.get("added_tokens", ()))
    if free and splitter.get("type") == "ByteLevel" and splitter.get("use_regex") and not splitter.get("add_prefix_space"):
        return ChunkCounter(count)
    return count


def count_tokens(docs: DataFrame, cache: VersionedTable, name: str, tokenizer: bytes) -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` of every whole text.

    ``cache`` holds the counts of earlier runs and receives the new ones.
    ``tokenizer`` is the content of the file ``name``; another content is another
    version and gets counts of its own. Special tokens are not added, but where
    one stands inside a text it counts as one, as the library does by default. A
    null text counts as empty. Repeated rows each get their count; other columns
    are not read.
    """
    version = hashlib.sha256(tokenizer).digest()
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(name, shared.value)
        for batch in by_size(batches, 1):
            counts = counter(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([version] * len(batch), pa.binary()), pa.array(counts, pa.int64())],
                names=["content", "tokenizer", "n_tokens"])

    missing = distinct_texts(docs)
    have = cache.current()
    if have is not None:
        missing = missing.join(have.filter(F.col("tokenizer") == F.lit(version)), "content", "left_anti")
    known = cache.append(missing.mapInArrow(count, "content binary, tokenizer binary, n_tokens long"))
    known = known.filter(F.col("tokenizer") == F.lit(version)).select("content", "n_tokens")
    return (with_content(docs, "doc_id").select("doc_id", "content", F.octet_length("text").cast("long").alias("n_bytes"))
            .join(known, "content").select("doc_id", "n_bytes", "n_tokens"))


def run_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every document and whether they exceed a context of 1,024, from an empty cache."""
    name = "byte_bpe_50k.json"
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        tokenizer = file.read()
    cache = VersionedTable(spark, Warehouse.for_run(spark, "token-counts").path("counts"), new=True)
    counted = count_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), cache, name, tokenizer)
    return counted.withColumn("over_limit", F.col("n_tokens") > 1024)
