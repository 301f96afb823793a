"""Balanced sampling using the cube method of Deville and Tillé, "Efficient Balanced Sampling" (2004).

Inclusion probabilities follow a random walk that preserves two balancing totals, with each step moving until one
probability reaches 0 or 1. Steps have zero mean, so each unit's probability is preserved in expectation. Units are
supplied and resolved largest first, leaving the smallest for the landing phase, where totals can no longer be exact.
"""

from itertools import product

import numpy as np

# Maximum number of units left undecided after the flight phase.
LANDING_UNITS = 8
_OUTLIER_RATIO = 1.25
_TOLERANCE = 1e-9


def fractional_indices(probs: np.ndarray) -> np.ndarray:
    """Return the indices of probabilities strictly between 0 and 1."""
    return np.flatnonzero((probs > 0) & (probs < 1))


def run_flight_phase(
    probs: np.ndarray, constraints: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Resolve units to 0 or 1 until at most ``LANDING_UNITS`` remain, preserving ``constraints @ probs``."""
    probs = probs.copy()
    while len(units := fractional_indices(probs)) > LANDING_UNITS:
        # Adjacent units cannot offset a much larger one, so balance an outlier against all remaining units.
        is_outlier = (
            constraints[0, units[0]]
            > _OUTLIER_RATIO * constraints[0, units[LANDING_UNITS]]
        )
        if (
            is_outlier
            and (
                direction := _null_space_direction(probs[units], constraints[:, units])
            )
            is not None
        ):
            probs[units] = _step_to_boundary(probs[None, units], direction[None], rng)[
                0
            ]
            continue
        # Update similarly sized units in a vectorized batch of triples.
        triples = units[: 3 * max(1, len(units) // 6)].reshape(-1, 3)
        first, second = constraints[:, triples]
        # The null space of two constraints on three units is their cross product, unless the two are parallel.
        directions = np.cross(first, second)
        is_parallel = ~directions.any(axis=1)
        directions[is_parallel] = np.cross(second[is_parallel], [0.0, 0.0, 1.0])
        probs[triples] = _step_to_boundary(probs[triples], directions, rng)
    return probs


def run_landing_phase(probs: np.ndarray, constraints: np.ndarray) -> np.ndarray:
    """Round the undecided units by exhaustive search, minimizing the squared relative error in the totals."""
    units = fractional_indices(probs)
    rounded = probs.copy()
    roundings = np.array(list(product((0.0, 1.0), repeat=len(units))))
    errors = (
        (roundings - probs[units])
        @ constraints[:, units].T
        / np.maximum(constraints.sum(axis=1), 1)
    )
    rounded[units] = roundings[np.square(errors).sum(axis=1).argmin()]
    return rounded


def _null_space_direction(
    probs: np.ndarray, constraints: np.ndarray
) -> np.ndarray | None:
    """Return a variance-weighted null-space direction that increases ``probs[0]``, or None if rank deficient."""
    std_devs = np.sqrt(probs[1:] * (1 - probs[1:]))
    solution, _, rank, _ = np.linalg.lstsq(
        constraints[:, 1:] * std_devs, -constraints[:, 0], rcond=1e-12
    )
    return np.append(1.0, solution * std_devs) if rank == len(constraints) else None


def _step_to_boundary(
    probs: np.ndarray, directions: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Randomly move each row forward or backward along its direction until it reaches a face of the unit cube."""
    magnitudes = np.abs(directions)
    forward_slack = np.where(directions > 0, 1 - probs, probs)
    slack = np.array([forward_slack, 1 - forward_slack])
    forward, backward = np.divide(
        slack, magnitudes, out=np.full_like(slack, np.inf), where=magnitudes > 0
    ).min(axis=2)
    step_sizes = np.where(
        rng.random(len(probs)) * (forward + backward) < backward, forward, -backward
    )
    updated = probs + step_sizes[:, None] * directions
    return np.where(
        np.abs(updated - np.round(updated)) < _TOLERANCE, np.round(updated), updated
    )
