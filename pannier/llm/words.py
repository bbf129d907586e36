"""Vectorized word tokenization that avoids allocating a Python object per word."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pannier.llm.arrays import RollingHash, lengths_to_offsets, concat_ranges

# Masks of UTF-8 word bytes. Both exclude ASCII spaces and controls; ALPHANUMERIC also excludes ASCII punctuation.
NON_SPACE = np.arange(256) > 32
ALPHANUMERIC = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])

# Texts are processed in blocks that fit in the CPU cache. Each row adds a fixed overhead, even if its text is empty.
BLOCK_BYTES = 1 << 18
ROW_BYTES = 256


def split_into_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Return slices that divide ``texts`` into blocks of about ``block_bytes`` bytes without splitting any text."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + ROW_BYTES
    )
    boundaries = np.flatnonzero(np.diff(end_offsets // block_bytes)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(texts)])
    )


class Words:
    """A batch of tokenized texts, stored as spans of a single byte array in which each text ends with a newline.

    Text i is ``data[text_bounds[i]:text_bounds[i + 1]]`` and has ``counts[i]`` words, starting at word ``bounds[i]``.
    Word j is ``data[starts[j]:ends[j]]``. A null text has no words.
    """

    def __init__(self, texts: pa.Array, word_byte_mask: np.ndarray = NON_SPACE) -> None:
        terminated_texts = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", "\n"
        )
        self.text_bounds = lengths_to_offsets(
            pc.binary_length(terminated_texts).to_numpy()
        )
        self.data = np.frombuffer(
            terminated_texts.buffers()[2] or b"", np.uint8, self.text_bounds[-1]
        )
        self._inside = word_byte_mask.take(self.data)
        word_boundaries = np.flatnonzero(np.diff(self._inside, prepend=False))
        self.starts = word_boundaries[0::2]
        self.ends = word_boundaries[1::2]
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def hashes(self, hasher: RollingHash) -> np.ndarray:
        """Return one hash per word."""
        return hasher.spans(self.data, self.starts, self.ends)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(self.ends - self.starts)),
            pa.py_buffer(self.data[self._inside]),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.starts), buffers)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start and exclusive end word indices of each ``width``-word shingle, and the count per text.

        A text with at least one word but fewer than ``width`` produces a single shingle.
        """
        counts = np.maximum(self.counts - width + 1, np.minimum(self.counts, 1))
        starts = concat_ranges(self.bounds[:-1], counts)
        return (
            starts,
            starts + np.repeat(np.minimum(self.counts, width), counts),
            counts,
        )
