"""The cube method of balanced sampling, for units of varying size.

Inclusion probabilities follow a random walk that preserves their expectation and stays in the null
space of two constraints: the expected total size and the expected number of units. Each step ends
when a probability reaches 0 or 1. Once no feasible direction remains, at most two units are
undecided, and only those need rounding.
"""

from __future__ import annotations

from itertools import product

import numpy as np

_TOLERANCE = 1e-10


def run_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, max_undecided: int, rng: np.random.Generator
) -> np.ndarray:
    """Decide all but at most ``max_undecided`` (>= 2) units, updating adjacent triples at once."""
    probs = probs.copy()
    while len(undecided := _undecided_indices(probs)) > max_undecided:
        triples = undecided[
            : 3 * min(len(undecided) // 3, len(undecided) - max_undecided)
        ].reshape(-1, 3)
        directions = np.cross(sizes[triples], np.ones(3))
        directions[~directions.any(axis=1)] = (1, -1, 0)
        probs[triples] = _random_step(probs[triples], directions, rng)
    return probs


def run_flight_phase_largest_first(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Decide all but at most two units of a small set, tending to leave small units for rounding.

    Each step moves the probability of the largest unit that can move. The other units compensate,
    weighted by their slack.
    """
    probs = probs.copy()
    while len(undecided := _undecided_indices(probs)) > 2:
        active_probs = probs[undecided]
        active_sizes = sizes[undecided]
        slack = np.sqrt(active_probs * (1 - active_probs))
        basis, _ = np.linalg.qr(np.column_stack([slack, slack * active_sizes]))
        null_space = np.eye(len(slack)) - basis @ basis.T
        largest_idx = np.where(
            null_space.diagonal() > _TOLERANCE, active_sizes, -1
        ).argmax()
        probs[undecided] = _random_step(
            active_probs[None], slack * null_space[[largest_idx]], rng
        )[0]
    return probs


def land(probs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Run the landing phase: round undecided units to minimise size error, then count error."""
    probs, undecided = probs.copy(), _undecided_indices(probs)

    def rounding_error(outcome: tuple[int, ...]) -> tuple[float, float]:
        delta = outcome - probs[undecided]
        return round(abs(delta @ sizes[undecided]), 6), abs(delta.sum())

    probs[undecided] = min(product((0, 1), repeat=len(undecided)), key=rounding_error)
    return probs


def _undecided_indices(probs: np.ndarray) -> np.ndarray:
    return np.flatnonzero((probs > 0) & (probs < 1))


def _random_step(
    probs: np.ndarray, directions: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Step each row forward or backward to a face of the unit cube, preserving its expectation."""
    with np.errstate(divide="ignore"):
        to_one = (1 - probs) / np.abs(directions)
        to_zero = probs / np.abs(directions)
    forward = np.where(directions > 0, to_one, to_zero).min(axis=1)
    backward = np.where(directions > 0, to_zero, to_one).min(axis=1)
    steps = np.where(
        rng.random(len(probs)) * (forward + backward) < backward, forward, -backward
    )
    updated = probs + steps[:, None] * directions
    rounded = (updated > 0.5).astype(float)
    return np.where(np.abs(updated - rounded) < _TOLERANCE, rounded, updated)
