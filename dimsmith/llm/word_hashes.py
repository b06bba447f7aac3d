"""Vectorized 64-bit hashes of the words of many texts at once.

A word is a run of bytes other than ASCII white space, with A-Z taken as a-z,
so equal words hash equally wherever they stand. The text operators that
compare word sequences share this helper; it works on the UTF-8 bytes of whole
texts in blocks of about a megabyte, which bounds its memory whatever the size
of a text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BLOCK_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(name: str, base: np.uint64, n: int) -> np.ndarray:
    """1, base, base^2, ... modulo 2^64, at least n of them."""
    have = _powers.get(name)
    if have is None or len(have) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        have = _powers[name] = np.multiply.accumulate(steps)
    return have


def _block_words(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start offset and hash of each word of ``data``."""
    raw = np.frombuffer(data.translate(_LOWER), dtype=np.uint8)
    solid = np.zeros(len(raw) + 2, dtype=np.int8)
    solid[1:-1] = ~_IS_SPACE[raw]
    edges = np.diff(solid)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    if not len(starts):
        return starts, np.zeros(0, dtype=np.uint64)
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum((raw + np.uint64(1)) * _power("up", _BASE, len(raw))[: len(raw)], out=sums[1:])
    return starts, mix((sums[ends] - sums[starts]) * _power("down", _INVERSE, len(raw))[starts])


def _blocks(texts: list[bytes]) -> Iterator[tuple[list[int], bytes]]:
    """The texts as blocks of whole words: several short texts, or a part of a long one."""
    ids: list[int] = []
    parts: list[bytes] = []
    size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > BLOCK_BYTES:
            yield ids, b"\n".join(parts)
            ids, parts, size = [], [], 0
        at = 0
        while len(text) - at > BLOCK_BYTES:
            end = at + BLOCK_BYTES
            while end < len(text) and not _IS_SPACE[text[end]]:
                end += 1
            yield [i], text[at:end]
            at = end
        ids.append(i)
        parts.append(text[at:] if at else text)
        size += len(text) - at + 1
    if ids:
        yield ids, b"\n".join(parts)


def hash_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the offset at which each text's words begin.

    The offsets have one entry more than there are texts; text i has the hashes
    from ``offsets[i]`` to ``offsets[i + 1]``.
    """
    counts = np.zeros(len(texts) + 1, dtype=np.int64)
    hashes = []
    for ids, data in _blocks(texts):
        starts, found = _block_words(data)
        hashes.append(found)
        if len(ids) == 1:
            counts[ids[0] + 1] += len(found)
            continue
        sizes = np.fromiter((len(texts[i]) + 1 for i in ids), dtype=np.int64, count=len(ids))
        # the first of the ids may end a long text, of which only the rest is here
        sizes[0] += len(data) + 1 - sizes.sum()
        places = np.searchsorted(starts, np.concatenate(([0], np.cumsum(sizes))))
        np.add.at(counts, np.asarray(ids) + 1, np.diff(places))
    return (np.concatenate(hashes) if hashes else np.zeros(0, dtype=np.uint64)), np.cumsum(counts)


def word_sequences(hashes: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` words within a text, and where each text's runs begin.

    A text with fewer words, but at least one, has one run: all of its words.
    """
    words = np.diff(offsets)
    runs = np.where(words >= length, words - length + 1, np.minimum(words, 1))
    places = np.concatenate(([0], np.cumsum(runs)))
    out = np.zeros(places[-1], dtype=np.uint64)
    first = np.repeat(offsets[:-1] - places[:-1], runs) + np.arange(places[-1])
    last = np.repeat(offsets[1:], runs)
    for k in range(length):
        at = first + k
        inside = at < last
        word = np.where(inside, hashes[np.minimum(at, max(len(hashes) - 1, 0))], np.uint64(k + 1)) if len(hashes) else out
        out = mix(out * _BASE + word)
    return out, places


def least_hashes(sets: list[np.ndarray], hashes: int) -> np.ndarray:
    """One byte per set and hash function, standing for the smallest hash value in the set.

    The functions are fixed by their number. An empty set has zeros.
    """
    draw = np.random.default_rng(7)
    scale = draw.integers(0, 1 << 63, hashes, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    flip = draw.integers(0, 1 << 63, hashes, dtype=np.uint64) * np.uint64(2)
    out = np.zeros((len(sets), hashes), dtype=np.uint8)
    full = [i for i, found in enumerate(sets) if len(found)]
    for start in range(0, len(full), 100):
        rows = full[start:start + 100]
        at = np.cumsum([0, *(len(sets[i]) for i in rows)])[:-1]
        values = np.concatenate([sets[i] for i in rows])
        for k in range(hashes):
            out[rows, k] = mix(np.minimum.reduceat((values ^ flip[k]) * scale[k], at)) >> np.uint64(56)
    return out
