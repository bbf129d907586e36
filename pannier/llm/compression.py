"""Score the word windows of a text by comparing their compressed sizes under two zstandard dictionaries."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from pannier.llm.arrays import (
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
    find_runs,
)
from pannier.llm.words import ALPHANUMERIC, Words, split_into_blocks

COMPRESSION_LEVEL = 6

# Shorter matches occur by chance in any dictionary.
MIN_MATCH_LENGTH = 6

# Surround each window with spaces so that it only fully matches at word boundaries.
WINDOW_TEMPLATE = b" %s "

# Zstandard stores very short inputs uncompressed. This much compressible padding ensures it always compresses.
PADDING = bytes(24)

# The trainer needs several reasonably long samples, so windows are split into this many, each passed twice.
TRAINING_SAMPLES = 8

# Length of the segments the trainer copies into the dictionary. Long segments rarely split a window.
SEGMENT_BYTES = 2048

# A text's score is the mean of its top k window scores, including duplicate windows.
TOP_K_WINDOWS = 2

# A stem is a window truncated to one of these byte lengths, with a marker replacing the suffix.
STEM_BYTES, STEM_MARK = range(4, 9), b"-"


def extract_windows(texts: pa.Array, width: int) -> tuple[pa.Array, np.ndarray]:
    """Return all windows of ``width`` words, lowercased and without punctuation, and the window count per text."""
    words = Words(pc.utf8_lower(texts), ALPHANUMERIC)
    if width == 1:
        return words.strings(), words.counts
    starts, ends, counts = words.shingles(width)
    lists = pa.LargeListArray.from_arrays(
        lengths_to_offsets(ends - starts),
        words.strings().take(concat_ranges(starts, ends - starts)),
    )
    return pc.binary_join(lists, pa.scalar(b" ", pa.large_binary())), counts


def with_stems(windows: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return ``windows`` followed by all their stems, and the source window index of each element."""
    lengths = pc.binary_length(windows).to_numpy()
    rows_by_size = {size: np.flatnonzero(lengths > size) for size in STEM_BYTES}
    end = lengths.max(initial=0)
    stems = (
        pc.binary_replace_slice(windows.take(rows), size, end, STEM_MARK)
        for size, rows in rows_by_size.items()
    )
    return pa.concat_arrays([windows, *stems]), np.concatenate(
        [np.arange(len(windows)), *rows_by_size.values()]
    )


def train_dictionary(windows: Sequence[bytes]) -> bytes:
    """Train a zstandard dictionary large enough to hold all ``windows``."""
    delimited = [WINDOW_TEMPLATE % window for window in windows]
    filler = b"\n" * 16
    samples = [
        filler + b"".join(delimited[start::TRAINING_SAMPLES]) + filler
        for start in range(TRAINING_SAMPLES)
    ]
    dict_size = 2 * (sum(map(len, samples)) + SEGMENT_BYTES)
    settings = {
        "k": SEGMENT_BYTES,
        "d": MIN_MATCH_LENGTH,
        "level": COMPRESSION_LEVEL,
        "split_point": 1.0,
    }
    return zstandard.train_dictionary(dict_size, samples * 2, **settings).as_bytes()


@dataclass(frozen=True)
class DictionaryPair:
    """Zstandard dictionaries trained on ``toxic`` and ``ordinary`` text, for windows of ``window_words`` words."""

    toxic: bytes
    ordinary: bytes
    window_words: int

    def leanings(self, windows: Sequence[bytes]) -> np.ndarray:
        """Return each window's relative size reduction with the toxic versus the ordinary dictionary, from -1 to 1."""
        padded = [WINDOW_TEMPLATE % window + PADDING for window in windows]
        toxic_sizes, ordinary_sizes = (
            _lengths(_make_compressor(dictionary), padded)
            for dictionary in (self.toxic, self.ordinary)
        )
        return (ordinary_sizes - toxic_sizes) / np.maximum(
            np.maximum(ordinary_sizes, toxic_sizes), 1
        )

    def suspicion(self, texts: pa.Array) -> np.ndarray:
        """Score each text's toxicity from 0 to 1 by averaging its top window scores. Every window is evaluated."""
        windows, counts = zip(
            *(
                extract_windows(texts[block], self.window_words)
                for block in split_into_blocks(texts)
            ),
            strict=True
        )
        encoded = pa.concat_arrays(windows).dictionary_encode()
        distinct = encoded.dictionary
        indices = encoded.indices.to_numpy()
        scores = np.concatenate(
            [
                self._greatest_leanings(distinct[block])
                for block in split_into_blocks(distinct, 1 << 24)
            ]
        )

        positions = np.flatnonzero((scores > 0)[indices])
        text_ids = get_parent_indices(np.concatenate(counts))[positions]
        window_ids = indices[positions]
        order = np.lexsort((-scores[window_ids], text_ids))
        top_k = order[concat_ranges(0, find_runs(text_ids)[1]) < TOP_K_WINDOWS]
        return (
            np.bincount(text_ids[top_k], scores[window_ids[top_k]], len(texts))
            / TOP_K_WINDOWS
        )

    def _greatest_leanings(self, windows: pa.Array) -> np.ndarray:
        """Return the maximum toxicity score over each window and its stems, floored at 0."""
        variants, window_ids = with_stems(windows)
        encoded = variants.dictionary_encode()
        max_scores = np.zeros(len(windows))
        np.maximum.at(
            max_scores,
            window_ids,
            self.leanings(encoded.dictionary.to_pylist())[encoded.indices.to_numpy()],
        )
        return max_scores


def _make_compressor(dictionary: bytes) -> Callable[[bytes], bytes]:
    parameters = zstandard.ZstdCompressionParameters.from_level(
        COMPRESSION_LEVEL,
        source_size=64,
        dict_size=len(dictionary),
        min_match=MIN_MATCH_LENGTH,
        write_content_size=False,
    )
    compression_dict = zstandard.ZstdCompressionDict(dictionary)
    compression_dict.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(
        dict_data=compression_dict, compression_params=parameters
    ).compress


def _lengths(compress: Callable[[bytes], bytes], padded: list[bytes]) -> np.ndarray:
    return np.maximum(
        np.fromiter(map(len, map(compress, padded)), np.int64) - len(compress(PADDING)),
        0,
    )
