"""NumPy building blocks for work inside a task: hashes of spans, and ragged lists held as one flat array."""

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one, so that every bit of the result depends on all of the input's."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


class RollingHash:
    """A polynomial hash modulo 2**64. After one running sum, a span of any length costs a subtraction and a product."""

    def __init__(self) -> None:
        self._powers = self._inverses = np.zeros(0, np.uint64)

    def spans(
        self, symbols: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        """Hash each ``symbols[start:end]``. Equal spans get equal hashes wherever they lie."""
        if len(self._powers) <= len(symbols):
            size = len(symbols) * 5 // 4 + 1
            self._powers = np.cumprod(np.full(size, GOLDEN_GAMMA))
            self._inverses = np.cumprod(
                np.full(size, np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64)))
            )
        sums = np.zeros(len(symbols) + 1, np.uint64)
        np.multiply(symbols, self._powers[: len(symbols)], out=sums[1:])
        np.cumsum(sums, out=sums)
        return mix64((sums[ends] - sums[starts]) * self._inverses[starts])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several lists starts when they are laid end to end, and last where they all end."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """The list that each item belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Every ``range(start, start + length)``, laid end to end."""
    shifts = np.repeat(starts + lengths - np.cumsum(lengths), lengths)
    return shifts + np.arange(len(shifts))


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and the length of each stretch of rows that are equal in all ``columns``."""
    changes = np.ones(len(columns[0]), bool)
    changes[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    starts = np.flatnonzero(changes)
    return starts, np.diff(starts, append=len(changes))
