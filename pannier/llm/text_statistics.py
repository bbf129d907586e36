"""Numeric text features that need no word list and therefore work for any space-delimited language."""

import string

import numpy as np
import pyarrow as pa

from pannier.llm.arrays import RollingHash, get_parent_indices, find_runs
from pannier.llm.words import Words, split_into_blocks

BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "stops": b".,;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "beyond_ascii": bytes(range(128, 256)),
}

STATISTICS = (
    *BYTE_CLASSES,
    "byte_entropy",
    "log_words",
    "log_word_length",
    "short_words",
    "long_words",
    "stutters",
    "commonest_word",
    "repeated_words",
    "repeated_trigrams",
    "repeated_lines",
    "log_words_per_line",
)

NOT_LINE_FEED = np.arange(256) != ord("\n")


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of ``STATISTICS`` per text, computed over the full text. Null texts are treated as empty."""
    hasher = RollingHash()
    return np.vstack(
        [
            _compute_block_statistics(texts[block], hasher)
            for block in split_into_blocks(texts)
        ]
    )


def _compute_block_statistics(texts: pa.Array, hasher: RollingHash) -> np.ndarray:
    words = Words(texts)
    lines = Words(texts, NOT_LINE_FEED)
    sizes = np.diff(words.text_bounds)
    word_counts = np.maximum(words.counts, 1)
    byte_freqs = (
        np.bincount(
            get_parent_indices(sizes) * 256 + words.data, minlength=len(texts) * 256
        ).reshape(-1, 256)
        / sizes[:, None]
    )
    text_indices = get_parent_indices(words.counts)
    hashes = words.hashes(hasher)
    lengths = words.ends - words.starts
    starts, ends, trigram_counts = words.shingles(3)

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, values, len(texts)) / word_counts

    repeated_word_ratio, top_word_ratio = _compute_repetition_ratios(
        hashes, words.counts
    )
    word_run_counts = np.bincount(
        text_indices[find_runs(text_indices, hashes)[0]], minlength=len(texts)
    )
    stats = {
        name: byte_freqs[:, list(members)].sum(axis=1)
        for name, members in BYTE_CLASSES.items()
    } | {
        "byte_entropy": -(
            byte_freqs * np.log2(np.where(byte_freqs > 0, byte_freqs, 1))
        ).sum(axis=1),
        "log_words": np.log1p(words.counts),
        "log_word_length": np.log1p(average_over_words(lengths)),
        "short_words": average_over_words(lengths <= 3),
        "long_words": average_over_words(lengths >= 12),
        "stutters": (words.counts - word_run_counts) / word_counts,
        "commonest_word": top_word_ratio,
        "repeated_words": repeated_word_ratio,
        "repeated_trigrams": _compute_repetition_ratios(
            hasher.spans(hashes, starts, ends), trigram_counts
        )[0],
        "repeated_lines": _compute_repetition_ratios(
            lines.hashes(hasher), lines.counts
        )[0],
        "log_words_per_line": np.log1p(words.counts / np.maximum(lines.counts, 1)),
    }
    return np.column_stack([stats[name] for name in STATISTICS])


def _compute_repetition_ratios(
    hashes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the fractions of each text's items that repeat any earlier item and that repeat its most frequent item."""
    keys = np.sort(get_parent_indices(counts) << 44 | (hashes >> 20).astype(np.int64))
    starts, lengths = find_runs(keys)
    text_indices = keys[starts] >> 44
    max_repeats = np.zeros(len(counts), np.int64)
    np.maximum.at(max_repeats, text_indices, lengths - 1)
    return np.bincount(text_indices, lengths - 1, len(counts)) / np.maximum(
        counts, 1
    ), max_repeats / np.maximum(counts, 1)
