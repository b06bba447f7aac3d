"""Document fingerprints by consistent weighted sampling.

The terms of a document are its pairs of neighbouring words, weighted by how
often they occur. For every sample a term gets two gamma variates r and c and a
uniform one b, all derived from its hash. Its weight w is rounded down to y, one
of the steps exp(r (t - b)) for whole t, and the term with the smallest
c / (y exp(r)) is drawn, together with t. Two documents draw the same with a
probability equal to their generalised Jaccard similarity: the sum of the
smaller weights over the sum of the larger ones. Weights need not be whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimsmith.llm.batches import by_size, utf8
from dimsmith.llm.word_hashes import hash_words, mix, word_sequences

SAMPLES = 128
#: Bytes of text that share one table of draws, and terms drawn at once, so that both stay in the processor's cache.
SHARED_BYTES = 500_000
BLOCK_TERMS = 1 << 16
#: Terms are first compared with this over a bag's total weight; the smallest value of a bag is above it once in e^7 samples.
REACH = 7.0
_KEYS = np.random.default_rng(7).integers(0, 1 << 63, SAMPLES, dtype=np.uint64)
_GRID = np.linspace(0, 30, 300_000)
#: Quantiles of the gamma distribution with shape 2, of which 16 bits of a hash pick one, and exp(-r) of the largest for their first 12 bits.
_GAMMA = np.interp((np.arange(1 << 16) + 0.5) / (1 << 16), 1 - (1 + _GRID) * np.exp(-_GRID), _GRID).astype(np.float32)
_SHRINK = np.exp(-_GAMMA[15::16]) * np.float32(0.999)
_UNDRAWN = np.uint32(0xFFFFFFFF)


def _draws(terms: np.ndarray, log_weights: np.ndarray, limits: np.ndarray, sample: int) -> np.ndarray:
    """For each term a number that orders terms by c / (y exp(r)), with a byte at its end that stands for term and t.

    Terms whose value is certainly above their limit times their weight are not
    worked out: c is at least the sum of its two uniform numbers, and y at most the
    weight. A first hash has the leading digits, which is enough to tell; a second one has the rest.
    """
    first = (terms ^ _KEYS[sample]) * np.uint64(0xBF58476D1CE4E5B9)
    first ^= first >> np.uint64(32)
    first *= np.uint64(0x94D049BB133111EB)
    low, high = first.view(np.uint32)[0::2], first.view(np.uint32)[1::2]
    least_c = low.astype(np.float32) * np.float32(2.0 ** -32)
    least_c += (high & np.uint32(0xFFFFF)).astype(np.float32) * np.float32(2.0 ** -20)
    least_c *= _SHRINK.take((high >> np.uint32(20)).astype(np.intp), mode="clip")
    near = np.flatnonzero(least_c < limits)
    low, high, rest = low[near], high[near], mix(first[near])
    r = _GAMMA.take(((high >> np.uint32(20)) * np.uint32(16) + (rest & np.uint64(15))).astype(np.intp), mode="clip")
    b = ((rest >> np.uint64(4)) & np.uint64(0xFFFFFF)).astype(np.float32) * np.float32(2.0 ** -24)
    more = (rest >> np.uint64(36)).astype(np.float64) * 2.0 ** -28
    c = -np.log((1 - (low + 0.5) * 2.0 ** -32) * (1 - ((high & np.uint32(0xFFFFF)) + more) * 2.0 ** -20))
    t = np.floor(log_weights[near] / r + b)
    value = c.astype(np.float32) * np.exp(r * (b - t - np.float32(1)))
    name = (rest >> np.uint64(28)).astype(np.uint32) + t.astype(np.int64).astype(np.uint32) * np.uint32(0x9D)
    out = np.full(len(terms), _UNDRAWN)
    out[near] = (value.view(np.uint32) & np.uint32(0xFFFFFF00)) | (name & np.uint32(0xFF))
    return out


def weighted_samples(bags: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """One byte per bag and sample, standing for the term and t drawn; zeros for an empty bag.

    A bag has the 64-bit hashes of its terms, each once, and their weights
    above zero. Terms that several bags hold at the same weight are drawn once.
    """
    out = np.zeros((len(bags), SAMPLES), dtype=np.uint8)
    full = np.array([i for i, (terms, _) in enumerate(bags) if len(terms)], dtype=np.int64)
    if not len(full):
        return out
    ends = np.cumsum([len(bags[i][0]) for i in full])
    starts = np.append(0, ends[:-1])
    terms, weights = (np.concatenate([bags[i][part] for i in full]) for part in (0, 1))
    reach = (REACH / np.add.reduceat(weights.astype(np.float64), starts)).astype(np.float32)
    logs = np.log(weights).astype(np.float32)
    _, once, places = np.unique(mix(terms + mix(logs.view(np.uint32).astype(np.uint64))), return_index=True, return_inverse=True)
    limits = np.zeros(len(once), dtype=np.float32)
    np.maximum.at(limits, places, np.repeat(reach, ends - starts))
    terms, logs, limits = terms[once], logs[once], limits * weights[once].astype(np.float32)
    drawn, spread = np.empty(len(terms), dtype=np.uint32), np.empty(len(places), dtype=np.uint32)
    within = reach.view(np.uint32) & np.uint32(0xFFFFFF00)
    for sample in range(SAMPLES):
        for at in range(0, len(terms), BLOCK_TERMS):
            block = slice(at, at + BLOCK_TERMS)
            drawn[block] = _draws(terms[block], logs[block], limits[block], sample)
        smallest = np.minimum.reduceat(np.take(drawn, places, out=spread, mode="clip"), starts)
        again = np.flatnonzero(smallest >= within)  # a term that was left out may be smaller
        if len(again):
            own = np.concatenate([places[starts[bag]:ends[bag]] for bag in again])
            at = np.cumsum([0, *(ends[again] - starts[again])[:-1]])
            smallest[again] = np.minimum.reduceat(_draws(terms[own], logs[own], np.full(len(own), np.inf, dtype=np.float32), sample), at)
        out[full, sample] = smallest & np.uint32(0xFF)
    return out


def _fingerprints(texts: list[bytes]) -> list[str]:
    distinct = list(dict.fromkeys(texts))
    pairs, at = word_sequences(*hash_words(distinct), 2)
    drawn = weighted_samples([np.unique(pairs[a:b], return_counts=True) for a, b in zip(at, at[1:])])
    made = {text: row.tobytes().hex() for text, row in zip(distinct, drawn)}
    return [made[text] for text in texts]


def add_fingerprints(docs: DataFrame, **columns: str) -> DataFrame:
    """``docs`` with a fingerprint of the whole text in column ``value`` under the name ``key``, for each pair given.

    Equal texts have equal fingerprints. Letter case of A-Z and the kind and
    amount of white space do not matter. A null text counts as empty; a text of
    one word has that word as its only term. The text columns themselves are
    left out of the result, and columns with the new names are replaced.
    """
    kept = [field for field in docs.schema if field.name not in columns and field.name not in columns.values()]

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, len(kept), SHARED_BYTES):
            # all texts of a row go together, since they may have terms in common
            made = _fingerprints([text for column in batch.columns[len(kept):] for text in utf8(column)])
            added = [pa.array(made[at:at + len(batch)], pa.string()) for at in range(0, len(made), len(batch))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(kept)], *added],
                                             names=[*(field.name for field in kept), *columns])

    return docs.select(*(field.name for field in kept), *(F.col(text).alias(f"{name}_text") for name, text in columns.items())).mapInArrow(
        fingerprint, T.StructType([*kept, *(T.StructField(name, T.StringType()) for name in columns)]))


def likeness(left: Column, right: Column) -> Column:
    """Estimated similarity of two fingerprints, from 0 to 1, corrected for samples that agree by chance."""
    places = F.sequence(F.lit(1), F.lit(2 * SAMPLES - 1), F.lit(2))
    equal = F.size(F.filter(places, lambda at: F.substring(left, at, F.lit(2)) == F.substring(right, at, F.lit(2))))
    return F.greatest(F.lit(0.0), (equal / SAMPLES - 1 / 256) / (1 - 1 / 256))
