"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003).

A fingerprint is a list of entries, each holding the hash of a character k-gram and its start position. It is stored in
a binary column with 12 bytes per entry, laid out as ``FINGERPRINT_ENTRY_DTYPE``.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from pannier.llm.arrays import RollingHash

FINGERPRINT_ENTRY_DTYPE = np.dtype([("hash", "<u8"), ("position", "<u4")])

LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class Winnowing:
    """Hash every k-gram of ``gram`` code points and select the minimum of every ``window`` consecutive hashes.

    Two texts that share a passage of ``guarantee`` code points share a selected hash within it, at the same offset
    from its start. Passages shorter than ``gram`` never match. About 2 in ``window + 1`` hashes are selected.
    """

    gram: int = 19
    window: int = 32

    def __post_init__(self) -> None:
        if self.gram < 1 or self.window < 1:
            raise ValueError("Grams and windows must have a positive length.")

    @property
    def guarantee(self) -> int:
        return self.gram + self.window - 1

    def hashes(self, text: str | None, hasher: RollingHash) -> np.ndarray:
        """Return each k-gram's rolling hash. Text shorter than ``gram`` yields one hash, or none if null or empty."""
        code_points = np.frombuffer((text or "").encode("utf-32-le"), "<u4") + 1
        gram_size = max(min(self.gram, len(code_points)), 1)
        return hasher.spans(
            code_points, slice(len(code_points) - gram_size + 1), slice(gram_size, None)
        )

    def marks(self, text: str | None, hasher: RollingHash) -> np.ndarray:
        """Return fingerprint entries by position. Hashes rank by their upper 32 bits; ties go to the rightmost."""
        hashes = self.hashes(text, hasher)
        minima = hashes & ~LOW_32_BITS_MASK | (
            LOW_32_BITS_MASK - np.arange(len(hashes), dtype=np.uint64)
        )
        span = 1
        window_size = min(self.window, len(hashes))
        while span < window_size:
            step = min(span, window_size - span)
            minima = np.minimum(minima[:-step], minima[step:])
            span = span + step
        positions = ~_drop_consecutive_duplicates(minima) & LOW_32_BITS_MASK
        entries = np.empty(len(positions), FINGERPRINT_ENTRY_DTYPE)
        entries["hash"], entries["position"] = hashes[positions], positions
        return entries


def with_fingerprints(
    docs: DataFrame, winnowing: Winnowing = Winnowing(), column: str = "fingerprint"
) -> DataFrame:
    """Set ``column`` to the fingerprint of each row's full text, without a shuffle.

    Identical texts have identical fingerprints. Null or empty text has an empty fingerprint, and any other text has at
    least one entry regardless of length. Other columns are unchanged, including nulls.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        hasher = RollingHash()
        return pa.array(
            [winnowing.marks(text.as_py(), hasher).tobytes() for text in texts],
            pa.binary(),
        )

    return docs.withColumn(column, arrow_udf(compute_fingerprints, "BINARY")("text"))


def compare_versions(
    text: Column | str, *versions: Column | str, winnowing: Winnowing = Winnowing()
) -> Column:
    """Fingerprint ``text`` and other ``versions`` of it in one pass.

    Returns an array of ``fingerprint`` and ``likeness`` (similarity to ``text``) structs: ``text``, then each version.
    """
    result_type = pa.struct({"fingerprint": pa.binary(), "likeness": pa.float64()})

    def compare_rows(*columns: pa.Array) -> Iterator[list[tuple[bytes, float]]]:
        hasher = RollingHash()
        for texts in zip(*columns, strict=True):
            reference, *others = (
                winnowing.marks(text.as_py(), hasher) for text in texts
            )
            yield [
                (reference.tobytes(), 1.0),
                *((other.tobytes(), likeness(reference, other)) for other in others),
            ]

    return_type = "ARRAY<STRUCT<fingerprint: BINARY, likeness: DOUBLE>>"
    return arrow_udf(
        lambda *columns: pa.array(compare_rows(*columns), pa.list_(result_type)),
        return_type,
    )(text, *versions)


def likeness(left: np.ndarray, right: np.ndarray) -> float:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1.0 if both are empty."""
    left_hashes = _drop_consecutive_duplicates(np.sort(left["hash"]))
    right_hashes = _drop_consecutive_duplicates(np.sort(right["hash"]))
    union_size = len(
        _drop_consecutive_duplicates(
            np.sort(np.concatenate([left_hashes, right_hashes]))
        )
    )
    return (
        (len(left_hashes) + len(right_hashes) - union_size) / union_size
        if union_size
        else 1.0
    )


def matches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Locate shared passages, returning one row per common hash with its earliest position in each text."""
    _, left_idx, right_idx = np.intersect1d(
        left["hash"], right["hash"], return_indices=True
    )
    return np.column_stack([left["position"][left_idx], right["position"][right_idx]])[
        np.argsort(left_idx)
    ]


def _drop_consecutive_duplicates(values: np.ndarray) -> np.ndarray:
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
