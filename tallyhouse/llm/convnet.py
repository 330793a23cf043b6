"""A small character-level convolutional network that scores a token in its context.

Characters inside and outside the token use separate embeddings. These feed one convolution with
ReLU activation, max and mean pooling per filter, and a linear output layer. Examples are
concatenated rather than padded to a fixed size, so they can have any length.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallyhouse.llm.calibration import sigmoid

# (left context, token, right context)
Example = tuple[str, str, str]

ASCII_SIZE = 128
EMBEDDING, WIDTH, FILTERS = 8, 5, 32
STEPS = 600
BATCH = 64
LEARNING_RATE = 0.01
WEIGHT_DECAY = 0.02
FORWARD_BATCH_SIZE = 512


class Network(NamedTuple):
    """Network parameters, or their gradients."""

    embedding: np.ndarray
    kernel: np.ndarray
    kernel_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def logits(self, examples: Sequence[Example]) -> np.ndarray:
        """Return the logit of each example; higher means the positive class is more likely."""
        starts = range(0, len(examples), FORWARD_BATCH_SIZE)
        batch_logits = (
            self._forward(examples[i : i + FORWARD_BATCH_SIZE])[-1] for i in starts
        )
        return np.concatenate([np.empty(0), *batch_logits])

    def gradient(self, examples: Sequence[Example], labels: np.ndarray) -> "Network":
        """Compute the gradient of the mean cross-entropy loss."""
        char_ids, lengths, patches, activations, pooled, logits = self._forward(
            examples
        )
        example_idx = np.repeat(np.arange(len(lengths)), lengths)
        d_logits = ((sigmoid(logits) - labels) / len(labels)).astype(activations.dtype)
        d_max, d_mean = np.split(np.outer(d_logits, self.output), 2, axis=1)
        is_max = (activations == pooled[example_idx, :FILTERS]).astype(
            activations.dtype
        )
        tie_counts = np.add.reduceat(is_max, np.cumsum(lengths) - lengths)
        d_mean /= lengths[:, None]
        d_conv = (is_max * (d_max / tie_counts)[example_idx] + d_mean[example_idx]) * (
            activations > 0
        )
        d_patches = (d_conv @ self.kernel.T).reshape(-1, EMBEDDING)
        d_embedding = [
            np.bincount(char_ids.ravel(), grad, 2 * ASCII_SIZE) for grad in d_patches.T
        ]
        return Network(
            np.column_stack(d_embedding),
            patches.T @ d_conv,
            d_conv.sum(axis=0),
            pooled.T @ d_logits,
            d_logits.sum(keepdims=True),
        )

    def _forward(self, examples: Sequence[Example]) -> tuple[np.ndarray, ...]:
        char_ids, lengths = _extract_patches(examples)
        patches = self.embedding.take(char_ids, axis=0).reshape(len(char_ids), -1)
        activations = np.maximum(patches @ self.kernel + self.kernel_bias, 0)
        offsets = np.cumsum(lengths) - lengths
        means = np.add.reduceat(activations, offsets) / lengths[:, None].astype(
            activations.dtype
        )
        pooled = np.hstack([np.maximum.reduceat(activations, offsets), means])
        return (
            char_ids,
            lengths,
            patches,
            activations,
            pooled,
            pooled @ self.output + self.output_bias,
        )


def init_network(rng: np.random.Generator) -> Network:
    """Initialise random weights, scaled to preserve variance across layers."""
    fan_in = WIDTH * EMBEDDING
    params = (
        rng.normal(0, 0.3, (2 * ASCII_SIZE, EMBEDDING)),
        rng.normal(0, (2 / fan_in) ** 0.5, (fan_in, FILTERS)),
        np.zeros(FILTERS),
        rng.normal(0, 1 / FILTERS, 2 * FILTERS),
        np.zeros(1),
    )
    return Network(*(param.astype(np.float32) for param in params))


def train(
    positives: Sequence[Example], negatives: Sequence[Example], rng: np.random.Generator
) -> Network:
    """Train a network with AdamW on class-balanced batches."""
    network = init_network(rng)
    exp_avgs, exp_avg_sqs = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    labels = np.repeat([1.0, 0.0], BATCH // 2)
    for step in range(1, STEPS + 1):
        batch = [
            examples[sample_idx]
            for examples in (positives, negatives)
            for sample_idx in rng.integers(len(examples), size=BATCH // 2)
        ]
        lr = LEARNING_RATE * (1 - step / (STEPS + 1))
        grads = network.gradient(batch, labels)
        for weights, grad, exp_avg, exp_avg_sq in zip(
            network, grads, exp_avgs, exp_avg_sqs
        ):
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.001 * (grad**2 - exp_avg_sq)
            update = (
                exp_avg
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq / (1 - 0.999**step)) + 1e-8)
            )
            weights -= lr * (update + WEIGHT_DECAY * weights)
    return network


def _extract_patches(examples: Sequence[Example]) -> tuple[np.ndarray, np.ndarray]:
    """Return the character ids in each convolution window and each example's character count."""
    padding = "\0" * (WIDTH // 2)
    padded = (
        (padding + left, token, right + padding) for left, token, right in examples
    )
    segments = [segment for example in padded for segment in example]
    segment_lengths = np.fromiter(map(len, segments), np.int64, len(segments))
    code_points = np.frombuffer("".join(segments).encode("utf-32-le"), np.uint32)
    in_token = np.repeat(np.tile([0, 1, 0], len(examples)), segment_lengths)
    char_ids = np.minimum(code_points, ASCII_SIZE - 1) + ASCII_SIZE * in_token
    example_lengths = segment_lengths.reshape(-1, 3).sum(axis=1) - 2 * len(padding)
    starts = np.arange(example_lengths.sum()) + 2 * len(padding) * np.repeat(
        np.arange(len(example_lengths)), example_lengths
    )
    return sliding_window_view(char_ids, WIDTH)[starts], example_lengths
