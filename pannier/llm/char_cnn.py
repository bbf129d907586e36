"""A small character-level CNN, implemented in NumPy, that classifies candidates as secrets or false positives.

Its inputs are *frames*: fixed-length windows holding a chunk of a candidate with its left and right context. Characters
are embedded and convolved; the feature maps are max-pooled over the frame and mean-pooled over the candidate;
and a hidden layer maps the pooled features to a logit.
"""

import string
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

BEFORE, CORE, AFTER = 24, 48, 8
FRAME_LENGTH = BEFORE + CORE + AFTER

# A symbol is an ASCII code, with this bit set if the character is part of the candidate. 0 is padding.
CANDIDATE_FLAG = 128

EMBEDDING, KERNEL, FILTERS, HIDDEN = 12, 5, 32, 16
EPOCHS, BATCH, LEARNING_RATE = 8, 64, 0.01

# Each character class is initialised with its own embedding dimension, so that training needs few examples.
CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "aeiouAEIOU",
    string.punctuation,
)

_CANDIDATE_FLAG_TABLE = bytes(byte | CANDIDATE_FLAG for byte in range(256))


def build_frames(before: str, candidate: str, after: str) -> list[bytes]:
    """Split a candidate of any length into fixed-length frames, each including the surrounding context."""
    left, core, right = (
        part.encode("ascii", "replace")
        for part in (before[-BEFORE:], candidate, after[:AFTER])
    )
    left, core = left.rjust(BEFORE, b"\0"), core.translate(_CANDIDATE_FLAG_TABLE)
    starts = [*range(0, len(core) - CORE, CORE), max(len(core) - CORE, 0)]
    return [
        (left + core[start : start + CORE] + right).ljust(FRAME_LENGTH, b"\0")
        for start in starts
    ]


def frames_to_matrix(frames: Iterable[bytes]) -> np.ndarray:
    """Stack frames into the model's input matrix."""
    return np.frombuffer(b"".join(frames), np.uint8).reshape(-1, FRAME_LENGTH)


class _Activations(NamedTuple):
    patches: np.ndarray
    responses: np.ndarray
    shares: np.ndarray
    pooled: np.ndarray
    hidden: np.ndarray
    logits: np.ndarray


class CharCnn(NamedTuple):
    """The model's weights, or the gradients with respect to them."""

    embedding: np.ndarray
    kernels: np.ndarray
    kernel_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "CharCnn":
        """Create a model with random weights, using He initialisation to preserve activation variance."""

        def init_layer(fan_in: int, *output_dims: int) -> tuple[np.ndarray, np.ndarray]:
            return rng.normal(0, np.sqrt(2 / fan_in), (fan_in, *output_dims)), np.zeros(
                output_dims or 1
            )

        embedding = rng.normal(0, 0.2, (2 * CANDIDATE_FLAG, EMBEDDING))
        embedding[CANDIDATE_FLAG:, -1] += 1
        for dimension, chars in enumerate(CHARACTER_CLASSES):
            embedding[
                [ord(char) + flag for char in chars for flag in (0, CANDIDATE_FLAG)],
                dimension,
            ] += 1
        layers = (
            *init_layer(KERNEL * EMBEDDING, FILTERS),
            *init_layer(2 * FILTERS, HIDDEN),
            *init_layer(HIDDEN),
        )
        return cls(*(weights.astype(np.float32) for weights in (embedding, *layers)))

    @classmethod
    def trained(cls, symbols: np.ndarray, labels: np.ndarray, seed: int) -> "CharCnn":
        """Train a model on 0/1 ``labels`` with cross-entropy loss, Adam and a learning rate that decays to zero."""
        rng = np.random.default_rng(seed)
        model = cls.untrained(rng)
        order = np.concatenate([rng.permutation(len(labels)) for _ in range(EPOCHS)])
        first_moments, second_moments = (
            [np.zeros_like(weights) for weights in model] for _ in range(2)
        )
        for step, offset in enumerate(range(0, len(order), BATCH), start=1):
            batch = order[offset : offset + BATCH]
            gradients = model.gradient(symbols[batch], labels[batch].astype(np.float32))
            step_size = (
                LEARNING_RATE
                * (1 - offset / len(order))
                * (1 - 0.999**step) ** 0.5
                / (1 - 0.9**step)
            )
            for weights, grad, m, v in zip(
                model, gradients, first_moments, second_moments, strict=True
            ):
                m += 0.1 * (grad - m)
                v += 0.001 * (grad**2 - v)
                weights -= step_size * m / (np.sqrt(v) + 1e-8)
        return model

    def logits(self, symbols: np.ndarray) -> np.ndarray:
        """Return the log-odds that each frame contains a secret."""
        batches = np.split(symbols, range(BATCH, len(symbols), BATCH))
        return np.concatenate([self._forward(batch).logits for batch in batches])

    def gradient(self, symbols: np.ndarray, labels: np.ndarray) -> "CharCnn":
        """Compute the gradient of the mean cross-entropy loss by backpropagation."""
        activations = self._forward(symbols)
        d_logits = ((1 + np.tanh(activations.logits / 2)) / 2 - labels) / len(labels)
        d_hidden = np.outer(d_logits, self.output) * (activations.hidden > 0)
        d_max, d_mean = np.hsplit(d_hidden @ self.hidden.T, 2)
        d_responses = activations.shares[:, :, None] * d_mean[:, None, :]
        d_responses[
            np.arange(len(labels))[:, None],
            activations.responses.argmax(axis=1),
            np.arange(FILTERS),
        ] += d_max
        d_responses = (d_responses * (activations.responses > 0)).reshape(-1, FILTERS)

        d_patches = (d_responses @ self.kernels.T).reshape(
            len(labels), -1, KERNEL, EMBEDDING
        )
        d_embedded = np.zeros((len(labels), FRAME_LENGTH, EMBEDDING), d_patches.dtype)
        for shift in range(KERNEL):
            d_embedded[:, shift : shift + d_patches.shape[1]] += d_patches[:, :, shift]
        d_embedding_cols = [
            np.bincount(symbols.ravel(), grad, 2 * CANDIDATE_FLAG)
            for grad in d_embedded.reshape(-1, EMBEDDING).T
        ]
        return CharCnn(
            np.column_stack(d_embedding_cols),
            activations.patches.T @ d_responses,
            d_responses.sum(axis=0),
            activations.pooled.T @ d_hidden,
            d_hidden.sum(axis=0),
            activations.hidden.T @ d_logits,
            d_logits.sum(keepdims=True),
        )

    def _forward(self, symbols: np.ndarray) -> _Activations:
        windows = np.lib.stride_tricks.sliding_window_view(symbols, KERNEL, axis=1)
        patches = self.embedding.take(windows, axis=0).reshape(-1, KERNEL * EMBEDDING)
        responses = np.maximum(patches @ self.kernels + self.kernel_bias, 0).reshape(
            *windows.shape[:2], FILTERS
        )
        candidate_mask = (windows[:, :, KERNEL // 2] >= CANDIDATE_FLAG).astype(
            responses.dtype
        )
        pool_weights = candidate_mask / np.maximum(
            candidate_mask.sum(axis=1, keepdims=True), 1
        )
        pooled = np.hstack(
            [responses.max(axis=1), (pool_weights[:, None, :] @ responses)[:, 0]]
        )
        hidden = np.maximum(pooled @ self.hidden + self.hidden_bias, 0)
        return _Activations(
            patches,
            responses,
            pool_weights,
            pooled,
            hidden,
            hidden @ self.output + self.output_bias,
        )
