"""Nearest neighbours by largest inner product, through multi-index hashing.

Vectors become binary codes by learned rotations. A code is split into bytes, and
every byte position has its own index. If two codes differ in at most r bits, then
some pair of their bytes differs in at most r / 16 bits, so probing each index for
near bytes finds every code within the radius. The radius grows until a nearer
vector outside it has become unlikely; what was found is ranked by the exact
product of the original vectors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BYTES = 16
BITS = 8 * BYTES
SHARD_ROWS = 16_384
QUERY_ROWS = 1024
#: Standard deviations of code distance by which the search radius exceeds the expected distance.
SPREAD = 1.0


@dataclass(frozen=True)
class CodeModel:
    """``planes`` turn a vector into signs; ``longest`` is the greatest length of any indexed vector."""

    planes: np.ndarray
    longest: float

    def index_codes(self, vectors: np.ndarray) -> np.ndarray:
        """Codes of indexed vectors, which get one more coordinate that makes them all equally long."""
        scaled = vectors / self.longest
        rest = np.sqrt(np.maximum(0, 1 - (scaled ** 2).sum(axis=1, keepdims=True)))
        return np.packbits(np.hstack((scaled, rest)) @ self.planes > 0, axis=1)

    def query_codes(self, vectors: np.ndarray) -> np.ndarray:
        return np.packbits(vectors @ self.planes[:-1] > 0, axis=1)


def learn_rotations(sample: np.ndarray, longest: float, turns: int = 15) -> CodeModel:
    """Rotate a sample so that its coordinates lie close to their signs; repeated from several starts to fill the code."""
    scaled = sample / longest
    data = np.hstack((scaled, np.sqrt(np.maximum(0, 1 - (scaled ** 2).sum(axis=1, keepdims=True)))))
    draw = np.random.default_rng(5)
    planes: list[np.ndarray] = []
    while sum(part.shape[1] for part in planes) < BITS:
        rotation = np.linalg.qr(draw.normal(size=(data.shape[1], data.shape[1])))[0]
        for _ in range(turns):
            left, _, right = np.linalg.svd(data.T @ np.sign(data @ rotation))
            rotation = left @ right
        planes.append(rotation)
    return CodeModel(np.hstack(planes)[:, :BITS], longest)


class CodeIndex:
    """One shard of vectors; each byte position of their codes has a bitmap of rows per byte value.

    Bitmaps of all rows within one bit of a value, two bits and so on are made
    from one another when first needed.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, model: CodeModel):
        self.ids, self.vectors, self.model = ids, vectors, model
        codes = model.index_codes(vectors)
        self.left, self.right = codes.view(np.uint64).T.copy()
        self.maps = [np.stack([np.packbits(codes[:, k] == np.arange(256, dtype=np.uint8)[:, None], axis=1) for k in range(BYTES)])]

    def _probe(self, code: np.ndarray, bits: int) -> np.ndarray:
        """Bitmap of the rows that have a byte within ``bits`` of the query's byte in the same position."""
        while len(self.maps) <= bits:
            last = self.maps[-1]
            wider = last.copy()
            for bit in range(8):
                wider |= last[:, np.arange(256) ^ (1 << bit)]
            self.maps.append(wider)
        return np.bitwise_or.reduce(self.maps[bits][np.arange(BYTES), code], axis=0)

    def _needed_radius(self, worst: float, length: float) -> float:
        """Bits within which nearly all vectors with a product above ``worst`` have their codes."""
        share = np.arccos(np.clip(worst / length, -1, 1)) / np.pi
        return BITS * share + SPREAD * np.sqrt(BITS * share * (1 - share))

    def nearest(self, own: int, vector: np.ndarray, code: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and products of the ``k`` best rows other than ``own``, best first, equal ones by id."""
        length = float(np.linalg.norm(vector)) * self.model.longest
        seen = np.zeros(self.maps[0].shape[2], dtype=np.uint8)
        left, right = code.view(np.uint64)
        waiting, away = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint8)
        found, scores, needed = waiting, np.zeros(0), np.inf
        for step in range(9):
            hits = self._probe(code, step)
            new = np.flatnonzero(np.unpackbits(hits & ~seen, count=len(self.ids)).view(bool))
            seen |= hits
            waiting = np.concatenate((waiting, new))
            away = np.concatenate((away, np.bitwise_count(self.left[new] ^ left) + np.bitwise_count(self.right[new] ^ right)))
            limit, radius = BYTES * (step + 1) - 1 if step < 8 else BITS, -1.0
            while radius < min(needed, limit):
                radius = min(needed, limit)
                if needed == np.inf and len(away) > 2 * k:  # the nearest codes first show how far to look
                    radius = min(limit, np.partition(away, 2 * k)[2 * k])
                inside = away <= radius
                rows = waiting[inside]
                rows = rows[self.ids[rows] != own]
                waiting, away = waiting[~inside], away[~inside]
                found = np.concatenate((found, rows))
                scores = np.concatenate((scores, self.vectors[rows] @ vector))
                if len(found) >= k:
                    needed = self._needed_radius(np.partition(scores, len(scores) - k)[len(scores) - k], length)
            if needed <= limit:
                break
        best = np.lexsort((self.ids[found], -scores))[:k]
        return self.ids[found[best]], scores[best]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def usable_vectors(rows: DataFrame, vector: str) -> DataFrame:
    """``id`` and ``vector`` in double precision, without null, zero or non-finite vectors."""
    values = F.col(vector).cast("array<double>")
    bad = F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (rows.select(F.col("vec_id").cast("long").alias("id"), values.alias("vector"))
            .filter(F.col("vector").isNotNull() & ~bad & F.exists("vector", lambda x: x != 0)))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, sample_rows: int = 5000) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product, for each of ``queries``.

    Both have ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``; a row is no neighbour of its own id, and equal
    scores are ordered by id. Vectors that are null, zero, or hold a null or
    non-finite number take no part, nor do those whose length is not the most
    frequent one. The rotations are learned on at most ``sample_rows`` vectors
    picked by a hash of their id; every vector is indexed. Shards of the index
    meet blocks of queries, so no task holds more than a fixed number of either.
    """
    base, asked = usable_vectors(vectors, "embedding"), usable_vectors(queries, "embedding")
    sizes = base.groupBy(F.size("vector").alias("size")).agg(
        F.count("*").alias("rows"), F.sqrt(F.max(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))).alias("longest"))
    common = sizes.orderBy(F.desc("rows"), "size").first()
    shape = "query_id long, vec_id long, score double"
    if common is None:
        found = vectors.sparkSession.createDataFrame([], shape)
        return found.select("query_id", F.lit(1).alias("rank"), "vec_id", "score")
    base, asked = (df.filter(F.size("vector") == common["size"]) for df in (base, asked))
    sample = base.orderBy(F.xxhash64("id"), "id").limit(sample_rows).select("vector").toArrow()
    model = learn_rotations(_matrix(sample["vector"]), common["longest"])
    shards, blocks = -(-common["rows"] // SHARD_ROWS), max(1, -(-asked.count() // QUERY_ROWS))

    def search(key: tuple, index: pa.Table, block: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if len(index) and len(block):
            shard = CodeIndex(index["id"].to_numpy(), _matrix(index["vector"]), model)
            wanted = _matrix(block["vector"])
            for own, vector, code in zip(block["id"].to_numpy(), wanted, model.query_codes(wanted)):
                ids, scores = shard.nearest(own, vector, code, k)
                out.append((np.full(len(ids), own), ids, scores))
        columns = [np.concatenate(part) for part in zip(*out)] if out else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    def dealt(df: DataFrame, own: str, own_parts: int, other: str, other_parts: int) -> DataFrame:
        return df.select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(own_parts)).cast("int").alias(own),
                         F.explode(F.sequence(F.lit(0), F.lit(other_parts - 1))).alias(other))

    found = (dealt(base, "shard", shards, "block", blocks).groupBy("shard", "block")
             .cogroup(dealt(asked, "block", blocks, "shard", shards).groupBy("shard", "block")).applyInArrow(search, shape))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def run_nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors to every twentieth one."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"))
