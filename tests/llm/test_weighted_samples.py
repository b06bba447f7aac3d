"""Weighted samples agree as often as generalised Jaccard similarity says, also for weights that are no whole numbers."""

from __future__ import annotations

import numpy as np
import pytest

from dimsmith.llm import fingerprints
from dimsmith.llm.fingerprints import SAMPLES, weighted_samples


@pytest.mark.parametrize("terms", [3, 300, 20_000])
def test_agreement_equals_similarity_of_fractional_weights(terms):
    draw = np.random.default_rng(1)
    off = []
    for _ in range(20):
        names = draw.integers(0, 1 << 63, terms, dtype=np.uint64)
        left = draw.gamma(1, 3, terms) + 0.01
        right = np.where(draw.random(terms) < 0.5, left, draw.gamma(1, 3, terms) + 0.01)
        a, b = weighted_samples([(names, left), (names[::-1], right[::-1])])
        off.append((a == b).mean() - np.minimum(left, right).sum() / np.maximum(left, right).sum())
    error = 0.5 / np.sqrt(SAMPLES)
    assert abs(np.mean(off)) < 4 * error / np.sqrt(20) and np.max(np.abs(off)) < 4 * error


def test_empty_bags_and_single_terms():
    none = np.zeros(0, dtype=np.uint64)
    one = np.array([5], dtype=np.uint64)
    made = weighted_samples([(none, none), (one, np.array([2.0])), (none, none), (one, np.array([2.0]))])
    assert not made[0].any() and not made[2].any() and (made[1] == made[3]).all() and made[1].any()
    assert weighted_samples([]).shape == (0, SAMPLES)


def test_terms_left_out_at_first_change_no_draw(monkeypatch):
    draw = np.random.default_rng(2)
    names = draw.integers(0, 1 << 63, 5000, dtype=np.uint64)
    bags = [(names[a:a + n], draw.integers(1, 4, n)) for a, n in zip(draw.integers(0, 3000, 60), draw.integers(1, 2000, 60))]
    quick = weighted_samples(bags)
    monkeypatch.setattr(fingerprints, "REACH", np.inf)
    assert (weighted_samples(bags) == quick).all()
    monkeypatch.setattr(fingerprints, "REACH", 0.5)
    assert (weighted_samples(bags) == quick).all()
