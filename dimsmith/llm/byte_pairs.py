"""Byte-level BPE over a corpus: token ids for whole texts, and back.

The merges are not applied word by word. All new words of a batch lie in one
array, and an index lists, for every mergeable pair of neighbours, the positions
where it stands. Merges are then replayed in rank order, each at all its
positions at once, and only the pairs beside a merged one are looked up again.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimsmith.llm.batches import by_size
from dimsmith.llm.chunks import cut_at_spaces

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KNOWN_CHUNKS = 200_000
_NONE = np.int32(2**31 - 1)


class BytePairs:
    """A vocabulary of ranked byte strings, with the pairs that merge into each."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks = ranks
        self.pattern = regex.compile(pattern)
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.single = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        pairs = [(ranks[token[:k]] << 32 | ranks[token[k:]], rank) for token, rank in ranks.items()
                 for k in range(1, len(token)) if token[:k] in ranks and token[k:] in ranks]
        pairs.sort()
        self.pair_keys = np.array([key for key, _ in pairs], dtype=np.int64)
        self.pair_ranks = np.array([rank for _, rank in pairs], dtype=np.int32)
        self.known: dict[str, bytes] = {}

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that two neighbours form, or a number above all ranks."""
        keys = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where((self.pair_keys[at] == keys) & (left >= 0) & (right >= 0), self.pair_ranks[at], _NONE)

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """Packed little-endian 32-bit token ids of each word."""
        if not words:
            return []
        text = np.frombuffer(b"\0" + b"\0".join(words) + b"\0", dtype=np.uint8)
        ends = np.cumsum([len(word) + 1 for word in words])
        token = self.single[text]
        token[0] = -1
        token[ends] = -1
        after = np.arange(1, len(token) + 1, dtype=np.int32)
        before = np.arange(-1, len(token) - 1, dtype=np.int32)
        pair = np.full(len(token), _NONE, dtype=np.int32)
        pair[:-1] = self._rank_of(token[:-1], token[1:])
        index: dict[int, list[np.ndarray]] = {}
        queue: list[int] = []

        def enter(places: np.ndarray) -> None:
            places = places[pair[places] != _NONE]
            if not len(places):
                return
            order = np.argsort(pair[places], kind="stable")
            places, ranks = places[order], pair[places[order]]
            cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(places)]
            for start, end in zip(cuts, cuts[1:]):
                rank = int(ranks[start])
                if rank not in index:
                    index[rank] = []
                    heapq.heappush(queue, rank)
                index[rank].append(places[start:end])

        enter(np.arange(len(token), dtype=np.int32))
        while queue:
            rank = heapq.heappop(queue)
            lists = index.pop(rank)
            at = lists[0] if len(lists) == 1 else np.sort(np.concatenate(lists))
            at = at[pair[at] == rank]
            if len(at) > 1:
                chained = after[at[:-1]] == at[1:]
                if chained.any():
                    # a run of overlapping pairs merges every second one, from the left
                    first = np.concatenate(([True], ~chained))
                    run_start = np.maximum.accumulate(np.where(first, np.arange(len(at)), 0))
                    at = at[(np.arange(len(at)) - run_start) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            rest = after[gone]
            token[at], token[gone] = rank, -2
            pair[gone] = _NONE
            after[at], before[rest] = rest, at
            touched = np.sort(np.concatenate((before[at], at)))
            touched = touched[np.concatenate(([True], touched[1:] != touched[:-1]))]
            pair[touched] = self._rank_of(token[touched], token[after[touched]])
            enter(touched)
        live = token >= 0
        places = np.concatenate(([0], np.cumsum(live)[ends])) * 4
        packed = token[live].astype("<u4").tobytes()
        return [packed[a:b] for a, b in zip(places.tolist(), places[1:].tolist())]

    def _learn(self, chunks: set[str]) -> None:
        new = chunks - self.known.keys()
        # most chunks are a space and a plain word, which the pattern never splits
        mixed = [chunk for chunk in new if not (chunk.isascii() and chunk[1:].isalpha() and chunk[0] == " ")]
        new.difference_update(mixed)
        for chunk in mixed:
            new.update(self.pattern.findall(chunk))
        words = list(new - self.known.keys())
        raw = [word.encode() for word in words]
        self.known.update(zip(words, self.encode_words(raw)))
        for word, data in zip(words, raw):
            if data in self.ranks:
                self.known[word] = self.ranks[data].to_bytes(4, "little")
        for chunk in mixed:
            self.known[chunk] = b"".join([self.known[piece] for piece in self.pattern.findall(chunk)])

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed token ids of each whole text."""
        if len(self.known) > KNOWN_CHUNKS:
            self.known.clear()  # bounds the memory; what is needed again is encoded again
        chunks: set[str] = set()
        for text in texts:
            chunks.update(cut_at_spaces(text) or self.pattern.findall(text))
        self._learn(chunks)
        del chunks
        known = self.known.__getitem__
        return [b"".join(map(known, cut_at_spaces(text) or self.pattern.findall(text))) for text in texts]

    def decode(self, packed: bytes) -> bytes:
        """The bytes that packed token ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(packed, dtype="<u4").tolist()))


@lru_cache(maxsize=2)
def _from_file(data: bytes, pattern: str) -> BytePairs:
    return BytePairs({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines()) if token},
                     pattern)


def encode_texts(docs: DataFrame, vocabulary: bytes, pattern: str = PATTERN, keep: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, the columns to ``keep`` and ``tokens``: the token ids of the whole text, as little-endian 32-bit integers.

    ``vocabulary`` is the content of a rank file: a base64 token and its rank per
    line. Control strings inside a text are ordinary text. A null or empty text
    has no tokens. Other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _from_file(shared.value, pattern)
        for batch in by_size(batches, 1):
            tokens = coder.encode([text or "" for text in batch.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column(0), *batch.columns[2:], pa.array(tokens, pa.binary())],
                                             names=["doc_id", *keep, "tokens"])

    kept = [T.StructField(name, docs.schema[name].dataType) for name in ("doc_id", *keep)]
    return docs.select("doc_id", "text", *keep).mapInArrow(encode, T.StructType([*kept, T.StructField("tokens", T.BinaryType())]))


def decode_tokens(encoded: DataFrame, vocabulary: bytes, pattern: str = PATTERN) -> DataFrame:
    """``encoded`` with a column ``decoded``: the bytes that ``tokens`` stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)
    at = encoded.columns.index("tokens")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _from_file(shared.value, pattern)
        for batch in by_size(batches, at):
            decoded = pa.array([coder.decode(packed or b"") for packed in batch.column(at).to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, decoded], names=[*batch.schema.names, "decoded"])

    return encoded.mapInArrow(decode, T.StructType([*encoded.schema.fields, T.StructField("decoded", T.BinaryType())]))


def read_vocabulary(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """A rank file from ``folder``, by default the one that TOKENIZER_DIR names; about a megabyte."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def run_token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document and decode it again: token count and digests of both."""
    vocabulary = read_vocabulary()
    encoded = encode_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), vocabulary)
    return decode_tokens(encoded, vocabulary).select(
        "doc_id", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
