"""The quality model's gradient against numerical differences, on made-up features."""

from __future__ import annotations

import numpy as np

from lotline.llm import quality_model


def likelihood(bins, offsets, grades, values):
    cuts = [-np.inf, values[-2], values[-2] + np.exp(values[-1]), np.inf]
    total = 0.0
    for k, grade in enumerate(grades):
        own = values[bins[offsets[k]:offsets[k + 1]]]
        score = own.sum() / max(len(own), 1) ** .5
        at, low = (1 / (1 + np.exp(score - cuts[g])) for g in (grade + 1, grade))
        total -= np.log(at - low)
    return total


def test_gradient_equals_numerical_differences():
    rng = np.random.default_rng(6)
    offsets = np.cumsum([0, 5, 0, 9, 3, 30])
    bins, grades = rng.integers(0, 12, 47).astype(np.int32), np.array([0, 2, 1, 2, 0])
    values = np.zeros(quality_model.BINS + 2)
    values[:12], values[-2:] = rng.normal(0, 1, 12), (-0.4, 0.3)
    gradient = quality_model.likelihood_gradient(bins, offsets, grades, values)
    for at in (*range(12), -2, -1):
        ends = []
        for step in (1e-6, -1e-6):
            moved = values.copy()
            moved[at] += step
            ends.append(likelihood(bins, offsets, grades, moved))
        assert abs(gradient[at] - (ends[0] - ends[1]) / 2e-6) < 1e-6
    assert not gradient[12:-2].any()
