"""BagMinHash (Ertl, 2018): signatures whose per-position collision probability is the weighted Jaccard similarity.

Weights are integers. Each unit of an element's weight runs a Poisson process of rate 1 whose points are assigned to
random signature positions, and each position keeps its minimum arrival time. Two bags match at a position if and only
if the earliest point of their union comes from a shared unit, which makes the estimate unbiased.

Units are not enumerated individually. The weight axis is partitioned into (0, 1], (1, 2], (2, 4], (4, 8] and so on, and
each range starts as one process whose rate is its width. A range is split only if its first point arrives before the
time horizon, so the cost per element is logarithmic in its weight. The work is vectorised over all bags in a block.
"""

from typing import NamedTuple

import numpy as np

from pannier.llm.arrays import GOLDEN_GAMMA, mix64, get_parent_indices, concat_ranges

# Points are sampled up to a time horizon at which a signature is incomplete with probability exp(-HORIZON_MARGIN).
HORIZON_MARGIN = 2.5

# When few processes remain, each samples several points per step, up to about this many in total.
POINTS_PER_STEP = 8192


class _Processes(NamedTuple):
    """Poisson processes, each for an element's weight range (``low``, ``high``], with their first arrival times."""

    bag: np.ndarray
    element: np.ndarray
    weight: np.ndarray
    low: np.ndarray
    high: np.ndarray
    state: np.ndarray
    time: np.ndarray

    def where(self, condition: np.ndarray) -> "_Processes":
        indices = np.flatnonzero(condition)
        return _Processes(*(column[indices] for column in self))


def compute_signatures(
    bag: np.ndarray,
    element: np.ndarray,
    weight: np.ndarray,
    num_bags: int,
    num_hashes: int,
) -> np.ndarray:
    """Compute signatures for ``num_bags`` bags from rows of bag index, 64-bit element hash and positive integer weight.

    Returns one row of ``num_hashes`` arrival times per bag. All values are infinite for an empty bag.
    """
    signatures = np.full((num_bags, num_hashes), np.inf)
    horizon = (
        num_hashes
        * (np.log(num_hashes) + HORIZON_MARGIN)
        / np.maximum(np.bincount(bag, weight, num_bags), 1)
    )
    while len(bag):
        _update_signatures(
            signatures,
            _find_units_before_horizon(bag, element, weight, horizon),
            horizon,
        )
        unfinished = np.isinf(signatures).any(axis=1)[bag]
        bag = bag[unfinished]
        element = element[unfinished]
        weight = weight[unfinished]
        horizon = horizon * 2
    return signatures


def _find_units_before_horizon(
    bag: np.ndarray, element: np.ndarray, weight: np.ndarray, horizon: np.ndarray
) -> _Processes:
    """Split weight ranges down to the units whose first point arrives before their bag's ``horizon``."""
    range_counts = np.frexp(weight - 1)[1].astype(np.int64) + 1
    row = get_parent_indices(range_counts)
    high = 1 << concat_ranges(0, range_counts)
    pending = _start_processes(
        bag[row], element[row], weight[row], high >> 1, high, 0.0
    )
    units = []
    while len(pending.bag):
        is_relevant = (pending.time < horizon[pending.bag]) & (
            pending.low < pending.weight
        )
        is_unit = pending.high - pending.low == 1
        units.append(pending.where(is_relevant & is_unit))
        pending = _split_processes(pending.where(is_relevant & ~is_unit))
    return _concat_processes(units)


def _split_processes(parents: _Processes) -> _Processes:
    """Bisect each range. A uniformly chosen half inherits the first point; the other has none yet and restarts then."""
    state = mix64(parents.state + GOLDEN_GAMMA)
    midpoint = (parents.low + parents.high) >> 1
    is_upper = state >> 63 == 1
    low = np.where(is_upper, midpoint, parents.low)
    high = np.where(is_upper, parents.high, midpoint)
    sibling_bounds = np.where(is_upper, parents.low, midpoint), np.where(
        is_upper, midpoint, parents.high
    )
    siblings = _start_processes(
        parents.bag, parents.element, parents.weight, *sibling_bounds, parents.time
    )
    return _concat_processes(
        [parents._replace(low=low, high=high, state=state), siblings]
    )


def _start_processes(
    bag: np.ndarray,
    element: np.ndarray,
    weight: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    start_time: np.ndarray | float,
) -> _Processes:
    state = mix64(element + (low << 32 | high).astype(np.uint64) * GOLDEN_GAMMA)
    return _Processes(
        bag,
        element,
        weight,
        low,
        high,
        state,
        start_time + _to_exponential(state) / (high - low),
    )


def _update_signatures(
    signatures: np.ndarray, units: _Processes, horizon: np.ndarray
) -> None:
    """Advance units to their bag's ``horizon``. A draw's low bits set the position, its high bits the next arrival."""
    bag = units.bag
    state = units.state
    time = units.time
    num_hashes = signatures.shape[1]
    while len(bag):
        steps = (
            np.arange(
                1,
                min(max(POINTS_PER_STEP // len(bag), 1), num_hashes) + 1,
                dtype=np.uint64,
            )
            * GOLDEN_GAMMA
        )
        draws = mix64(steps[:, None] + state)
        arrival_times = np.cumsum(np.vstack([time, _to_exponential(draws)]), axis=0)
        flat_indices = bag * num_hashes + (
            (draws & 0xFFFFFF) * num_hashes >> 24
        ).astype(np.int64)
        in_horizon = arrival_times < horizon[bag]
        np.minimum.at(
            signatures.ravel(),
            flat_indices[in_horizon[:-1]],
            arrival_times[:-1][in_horizon[:-1]],
        )
        bag = bag[in_horizon[-1]]
        state = state[in_horizon[-1]] + steps[-1]
        time = arrival_times[-1, in_horizon[-1]]


def _to_exponential(draws: np.ndarray) -> np.ndarray:
    return -np.log(((draws >> 24) + 0.5) / 2.0**40)


def _concat_processes(parts: list[_Processes]) -> _Processes:
    return _Processes(*map(np.concatenate, zip(*parts, strict=True)))
