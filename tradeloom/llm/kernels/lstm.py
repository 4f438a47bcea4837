"""A bidirectional LSTM (Graves and Schmidhuber, 2005) that outputs one logit per sequence item.

Sequences are concatenated into one matrix. Each time step processes both directions of all active
sequences, so there is no padding and no maximum sequence length.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tradeloom.llm.kernels.texts import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)

EMBEDDED, HIDDEN = 32, 16
SEQUENCES_PER_STEP = 24
LEARNING_RATE = 0.02
WEIGHT_DECAY = 0.05


class Network(NamedTuple):
    """Model weights. Arrays with a leading axis of size two hold one set per direction."""

    embedding: np.ndarray
    embedding_bias: np.ndarray
    gates: np.ndarray
    gate_bias: np.ndarray
    readout: np.ndarray
    shortcut: np.ndarray

    @classmethod
    def random(cls, n_inputs: int, rng: np.random.Generator) -> "Network":
        shapes = (
            (n_inputs, EMBEDDED),
            (EMBEDDED,),
            (2, EMBEDDED + HIDDEN, 4 * HIDDEN),
            (2, 1, 4 * HIDDEN),
            (2, HIDDEN, 1),
            (EMBEDDED,),
        )
        return cls(*(rng.normal(0, 0.1, shape).astype(np.float32) for shape in shapes))

    def embed(self, features: np.ndarray) -> np.ndarray:
        """Project feature vectors to compact embeddings, the only input the LSTM needs per item."""
        return np.tanh(features @ self.embedding + self.embedding_bias)


class _Step(NamedTuple):
    items: np.ndarray
    inputs: np.ndarray
    gates: np.ndarray
    cell_before: np.ndarray
    squashed: np.ndarray
    state: np.ndarray


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _split_gates(gates: np.ndarray) -> list[np.ndarray]:
    return [
        gates[..., start : start + HIDDEN] for start in range(0, 4 * HIDDEN, HIDDEN)
    ]


def _forward_steps(
    network: Network, embeddings: np.ndarray, lengths: np.ndarray
) -> Iterator[_Step]:
    longest_first = np.argsort(-lengths, kind="stable")
    n_active = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    seq_idx = longest_first[concat_ranges(np.zeros_like(n_active), n_active)]
    time_idx = parent_indices(n_active)
    offsets = lengths_to_offsets(lengths)
    order = np.stack([offsets[seq_idx] + time_idx, offsets[seq_idx + 1] - 1 - time_idx])
    hidden = cell = np.zeros((2, len(lengths), HIDDEN), embeddings.dtype)
    for start, end in pairwise(lengths_to_offsets(n_active)):
        item_idx = order[:, start:end]
        prev_cell = cell[:, : end - start]
        inputs = np.concatenate(
            [embeddings[item_idx], hidden[:, : end - start]], axis=2
        )
        gates = sigmoid(inputs @ network.gates + network.gate_bias)
        input_gate, forget_gate, output_gate, cell_gate = _split_gates(gates)
        cell = forget_gate * prev_cell + input_gate * (2 * cell_gate - 1)
        cell_tanh = np.tanh(cell)
        hidden = output_gate * cell_tanh
        yield _Step(item_idx, inputs, gates, prev_cell, cell_tanh, hidden)


def _output_layer(
    network: Network, embeddings: np.ndarray, steps: Iterator[_Step]
) -> np.ndarray:
    direction_logits = np.zeros((2, len(embeddings)), embeddings.dtype)
    for step in steps:
        direction_logits[[[0], [1]], step.items] = (step.state @ network.readout)[
            ..., 0
        ]
    return direction_logits.sum(axis=0) + embeddings @ network.shortcut


def log_odds(
    network: Network, embeddings: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return each item's logit given its full sequence. ``lengths`` delimits the sequences."""
    return _output_layer(
        network, embeddings, _forward_steps(network, embeddings, lengths)
    )


def gradient(
    network: Network, features: np.ndarray, labels: np.ndarray, lengths: np.ndarray
) -> Network:
    """Compute the gradient of the summed logistic loss. Items labelled NaN only provide context."""
    embeddings = network.embed(features)
    steps = list(_forward_steps(network, embeddings, lengths))
    d_logits = np.nan_to_num(
        sigmoid(_output_layer(network, embeddings, iter(steps))) - labels
    )
    d_hidden_next, d_cell_next = np.zeros(
        (2, 2, len(lengths), HIDDEN), embeddings.dtype
    )
    d_embeddings = np.zeros((2, *embeddings.shape), embeddings.dtype)
    d_gate_weights, d_gate_bias, d_readout = map(np.zeros_like, network[2:5])
    for step in reversed(steps):
        d_step_logits = d_logits[step.items, None]
        n_active = step.items.shape[1]
        input_gate, forget_gate, output_gate, cell_gate = _split_gates(step.gates)
        d_hidden = d_hidden_next[:, :n_active] + d_step_logits * network.readout.mT
        d_cell = d_cell_next[:, :n_active] + d_hidden * output_gate * (
            1 - step.squashed**2
        )
        local_grads = (
            2 * cell_gate - 1,
            step.cell_before,
            step.squashed,
            2 * input_gate,
        )
        gate_grads = [
            a * b for a, b in zip((d_cell, d_cell, d_hidden, d_cell), local_grads)
        ]
        d_gates = np.concatenate(gate_grads, axis=2) * step.gates * (1 - step.gates)
        d_inputs = d_gates @ network.gates.mT
        d_embeddings[[[0], [1]], step.items] = d_inputs[..., :EMBEDDED]
        d_hidden_next[:, :n_active] = d_inputs[..., EMBEDDED:]
        d_cell_next[:, :n_active] = d_cell * forget_gate
        d_gate_weights += step.inputs.mT @ d_gates
        d_gate_bias += d_gates.sum(axis=1, keepdims=True)
        d_readout += step.state.mT @ d_step_logits
    d_projection = (d_embeddings.sum(axis=0) + np.outer(d_logits, network.shortcut)) * (
        1 - embeddings**2
    )
    return Network(
        features.T @ d_projection,
        d_projection.sum(axis=0),
        d_gate_weights,
        d_gate_bias,
        d_readout,
        d_logits @ embeddings,
    )


def train(
    sequences: Sequence[tuple[np.ndarray, np.ndarray]],
    n_steps: int,
    rng: np.random.Generator,
) -> Network:
    """Fit (features, labels) pairs using Adam (Kingma and Ba, 2015) with learning rate decay."""
    network = Network.random(sequences[0][0].shape[1], rng)
    # Zero the weights of unseen features, which would otherwise stay random and skew inference.
    network.embedding[
        ~np.any([features.any(axis=0) for features, _ in sequences], axis=0)
    ] = 0
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    for step in range(1, n_steps + 1):
        batch_indices = rng.integers(len(sequences), size=SEQUENCES_PER_STEP)
        features, labels = zip(*(sequences[i] for i in batch_indices))
        lengths = np.array(list(map(len, labels)))
        grads = gradient(network, np.vstack(features), np.concatenate(labels), lengths)
        learning_rate = LEARNING_RATE * min(1, 2 * (1 - step / (n_steps + 1)))
        for weights, grad, m, v in zip(
            network, grads, first_moments, second_moments, strict=True
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            denominator = np.sqrt(v / (1 - 0.99**step)) + 1e-6
            weights -= learning_rate * (
                m / (1 - 0.9**step) / denominator + WEIGHT_DECAY * weights
            )
    return network
