"""Sums of mass over distance for many targets and sources in the plane."""

from __future__ import annotations

import numpy as np

#: Sources farther from a group of targets than this many of its radii count by a power series.
REACH = 4.0
#: With so many terms the series is right to about one millionth.
TERMS = 10
#: Factors of the power series of ``(1 - x) ** -0.5``.
FACTORS = np.cumprod([1.0, *((2 * k - 1) / (2 * k) for k in range(1, TERMS))])[:, None]
SLICE = 1 << 14
PAIRS = 1 << 21


def inverse_distance_sums(targets: np.ndarray, sources: np.ndarray, mass: np.ndarray) -> np.ndarray:
    """Per target, the sum of ``mass / distance`` over all sources that are not at its own position.

    Positions are complex numbers. Targets are halved until few are left together; at each
    halving, the sources far from a group are summed for the whole group at once, and only
    those near it are passed on. The last near ones are summed pair by pair.
    """
    out = np.zeros(len(targets))
    todo = [(np.arange(len(targets)), sources, mass)]
    while todo:
        group, s, m = todo.pop()
        t = targets[group]
        middle = complex(t.real.min() + t.real.max(), t.imag.min() + t.imag.max()) / 2
        near = np.abs(s - middle) <= REACH * np.abs(t - middle).max()
        out[group] += _far_sums(t - middle, s[~near] - middle, m[~near])
        s, m = s[near], m[near]
        if len(group) == 1 or (len(group) <= 64 and len(group) * len(s) <= PAIRS):
            apart = np.hypot(t.real[:, None] - s.real, t.imag[:, None] - s.imag)
            out[group] += np.divide(1.0, apart, out=np.zeros_like(apart), where=apart > 0) @ m
            continue
        along = t.real if np.ptp(t.real) > np.ptp(t.imag) else t.imag
        order = np.argpartition(along, len(group) // 2)
        todo += [(group[half], s, m) for half in np.array_split(order, 2)]
    return out


def _far_sums(t: np.ndarray, s: np.ndarray, m: np.ndarray) -> np.ndarray:
    """``1 / |s - t|`` is ``(1 - t/s) ** -0.5`` times its conjugate over ``|s|``: a product of two power series."""
    powers = np.arange(TERMS)[:, None]
    moments = np.zeros((TERMS, TERMS), complex)
    for i in range(0, len(s), SLICE):
        inverse = 1 / s[i : i + SLICE]
        series = np.cumprod(np.vstack([np.ones_like(inverse), *[inverse] * (TERMS - 1)]), axis=0)
        moments += (series * (m[i : i + SLICE] * np.abs(inverse))) @ series.conj().T
    terms = FACTORS * t**powers
    return (terms * (moments @ terms.conj())).sum(axis=0).real
