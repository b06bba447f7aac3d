"""Quality classifier: averaged vectors of hashed words and character n-grams.

Every word and every run of two to four bytes has a learned vector, found by its
hash. A document is the average of its vectors, and a softmax over that average
gives the chance of each label. Training is stochastic gradient descent in numpy
in one task, on a bounded sample of labelled documents; scoring runs over all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimsmith.llm.batches import by_size, utf8
from dimsmith.llm.word_hashes import BLOCK_BYTES, hash_words

BITS = 14
WORDS, REPEATS = 3 << BITS, 4 << BITS
BUCKETS = (4 << BITS) + 1


@dataclass(frozen=True)
class Training:
    """``rows`` bounds the labelled sample that is trained on, ``mb`` the memory that its features take."""

    rows: int = 4000
    mb: int = 400
    size: int = 16
    epochs: int = 12
    rate: float = 0.5
    seed: int = 3


@dataclass(frozen=True)
class QualityModel:
    """``pull`` is what each feature's vector adds to the log-odds of label 1.

    The output layer is linear in the averaged vector, so the average of these
    numbers plus ``bias`` is the log-odds of the document itself.
    """

    pull: np.ndarray
    bias: float

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Chance of label 1 per text; one without any feature gets the share of the bias alone."""
        odds = np.full(len(texts), self.bias)
        for i, text in enumerate(texts):
            total, count = 0.0, 0
            for features in text_features(text):
                total += float(self.pull[features].sum(dtype=np.float64))
                count += len(features)
            if count:
                odds[i] += total / count
        return 1 / (1 + np.exp(-np.clip(odds, -40, 40)))


def text_features(text: bytes) -> Iterator[np.ndarray]:
    """Hashed features of a whole text: n-grams of 2, 3 and 4 bytes, words, and repeats of the word before."""
    for start in range(0, len(text), BLOCK_BYTES):
        raw = np.frombuffer(text, dtype=np.uint8, offset=start, count=min(BLOCK_BYTES + 3, len(text) - start)).astype(np.uint32)
        gram = raw
        for k in (1, 2, 3):
            if len(gram) < 2:
                break
            gram = gram[:-1] | (raw[k:] << np.uint32(8 * k))
            yield ((gram * np.uint32(2654435761)) >> np.uint32(32 - BITS)).astype(np.intp) + ((k - 1) << BITS)
    words, _ = hash_words([text])
    if len(words):
        features = (words >> np.uint64(64 - BITS)).astype(np.intp) + WORDS
        features[1:][words[1:] == words[:-1]] = REPEATS
        yield features


def _feature_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in by_size(batches, 2):
        found, shares = [], []
        for text in utf8(batch.column(2)):
            counts = np.zeros(BUCKETS, dtype=np.float32)
            for features in text_features(text):
                counts += np.bincount(features, minlength=BUCKETS)
            present = np.flatnonzero(counts)
            found.append(present.astype("<i4").tobytes())
            shares.append((counts[present] / max(counts.sum(), 1)).astype("<f4").tobytes())
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.binary()),
                                          pa.array(shares, pa.binary())], names=["doc_id", "label", "features", "shares"])


def _fit(examples: list[tuple[int, np.ndarray, np.ndarray]], training: Training) -> QualityModel:
    """Stochastic gradient descent over labels, features and shares of documents."""
    draw = np.random.default_rng(training.seed)
    vectors = draw.normal(0, 0.1, (BUCKETS, training.size)).astype(np.float32)
    output, bias = np.zeros((training.size, 2), dtype=np.float32), np.zeros(2, dtype=np.float32)
    steps, step = training.epochs * len(examples), 0
    for _ in range(training.epochs):
        for at in draw.permutation(len(examples)):
            label, features, shares = examples[at]
            rate = training.rate * (1 - step / steps)
            step += 1
            mean = shares @ vectors[features]
            odds = mean @ output + bias
            chance = np.exp(odds - odds.max())
            error = chance / chance.sum()
            error[label] -= 1
            # the vectors see shares of about a thousandth each, so they take larger steps
            vectors[features] -= (rate * 50) * np.outer(shares, output @ error)
            output -= rate * np.outer(mean, error)
            bias -= rate * 0.1 * error
    model = QualityModel((vectors @ (output[:, 1] - output[:, 0])).astype(np.float32), float(bias[1] - bias[0]))
    if not (np.isfinite(model.pull).all() and np.isfinite(model.bias)):
        raise ArithmeticError("training did not converge; try a smaller rate")
    return model


def train_quality_model(docs: DataFrame, labels: DataFrame, training: Training = Training()) -> QualityModel:
    """Fit the classifier on labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1; null rows are skipped). At
    most ``training.rows`` of them are used, picked by a hash of their id, so the
    choice is the same in every run. The tasks turn whole texts into feature
    shares, one task trains on them, ``training.mb`` of them at most, and only
    the model reaches the driver. Without labelled documents every score is one
    half.
    """
    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples, room = [], training.mb * 1_000_000
        for batch in batches:
            for label, features, shares in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3))):
                room -= len(features) + len(shares)
                if room >= 0:
                    examples.append((label, np.frombuffer(features, dtype="<i4"), np.frombuffer(shares, dtype="<f4")))
        if examples:
            model = _fit(examples, training)
            yield pa.RecordBatch.from_arrays([pa.array([model.pull.tobytes()]), pa.array([model.bias])], names=["pull", "bias"])

    chosen = (labels.filter("quality is not null").select("doc_id", F.col("quality").cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(training.rows))
    examples = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "label", "text")
                .mapInArrow(_feature_counts, "doc_id long, label int, features binary, shares binary"))
    fitted = (examples.repartition(1).sortWithinPartitions("doc_id", "label", "features")
              .mapInArrow(fit, "pull binary, bias double").first())
    if fitted is None:
        return QualityModel(np.zeros(BUCKETS, dtype=np.float32), 0.0)
    return QualityModel(np.frombuffer(fitted["pull"], dtype=np.float32), fitted["bias"])


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with a column ``score``, the chance that the text is good; a column of that name is replaced.

    Null and empty texts have no features and all get the same score.
    """
    docs = docs.drop("score")
    known = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, at):
            scores = pa.array(known.value.scores(utf8(batch.column(at))))
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], names=[*batch.schema.names, "score"])

    return docs.mapInArrow(score, T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType())]))


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of all documents whose labels are kept for testing."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def run_quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels outside the held-out fifth."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").filter(~held_out())
    scored = score_quality(docs, train_quality_model(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
