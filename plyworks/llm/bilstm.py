"""A bidirectional LSTM for binary sequence labelling."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from plyworks.llm.arrays import expand_ranges, lengths_to_offsets


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _pack_sequences(lengths: np.ndarray) -> tuple[np.ndarray, list[slice]]:
    """Pack sequences in time-major order, longest first, to avoid padding.

    Returns the packed row indices for each direction, and the slice of them for each time step.
    """
    by_length = np.argsort(-lengths, kind="stable")
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    sequences = by_length[expand_ranges(np.zeros_like(batch_sizes), batch_sizes)]
    steps = np.repeat(np.arange(len(batch_sizes)), batch_sizes)
    starts = lengths_to_offsets(lengths)
    bounds = lengths_to_offsets(batch_sizes).tolist()
    rows = np.array([starts[sequences] + steps, starts[sequences + 1] - 1 - steps])
    return rows, list(map(slice, bounds, bounds[1:]))


class BiLstm(NamedTuple):
    """BiLSTM weights, indexed by direction. Gate order is input, forget, output, cell candidate."""

    input_weights: np.ndarray
    state_weights: np.ndarray
    gate_bias: np.ndarray
    output_weights: np.ndarray

    @classmethod
    def untrained(
        cls, input_size: int, hidden_size: int, rng: np.random.Generator
    ) -> "BiLstm":
        """Initialise small random weights, so features unseen in training have negligible effect."""
        shapes = (
            (input_size, 4 * hidden_size),
            (hidden_size, 4 * hidden_size),
            (1, 4 * hidden_size),
            (hidden_size, 1),
        )
        scales = 0.03, 0.1, 0.0, 0.3
        initial_weights = (
            rng.normal(0, scale, (2, *shape)) for shape, scale in zip(shapes, scales)
        )
        model = cls(*(weights.astype(np.float32) for weights in initial_weights))
        model.gate_bias[:, :, hidden_size : 2 * hidden_size] = 1
        return model

    def _forward(
        self, vectors: np.ndarray, rows: np.ndarray, steps: list[slice]
    ) -> tuple:
        hidden_size = self.state_weights.shape[1]
        inputs = [
            (vectors @ weights)[order]
            for weights, order in zip(self.input_weights, rows)
        ]
        gates = np.array(inputs) + self.gate_bias
        cells, states = np.zeros((2, 2, len(vectors), hidden_size), gates.dtype)
        cell = state = np.zeros_like(cells[:, : steps[0].stop if steps else 0])
        for step in steps:
            batch_size, step_gates = step.stop - step.start, gates[:, step]
            step_gates += state[:, :batch_size] @ self.state_weights
            step_gates[..., : 3 * hidden_size] = _sigmoid(
                step_gates[..., : 3 * hidden_size]
            )
            step_gates[..., 3 * hidden_size :] = np.tanh(
                step_gates[..., 3 * hidden_size :]
            )
            in_gate, forget_gate, out_gate, candidate = (
                step_gates[..., n * hidden_size : (n + 1) * hidden_size]
                for n in range(4)
            )
            cell = cells[:, step] = (
                forget_gate * cell[:, :batch_size] + in_gate * candidate
            )
            state = states[:, step] = out_gate * np.tanh(cell)
        log_odds = np.bincount(
            rows.ravel(), (states @ self.output_weights).ravel(), len(vectors)
        )
        return log_odds, gates, cells, states

    def log_odds(self, vectors: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the positive-class log odds for each row of concatenated sequences of `lengths`."""
        return self._forward(vectors, *_pack_sequences(lengths))[0]

    def gradients(
        self,
        vectors: np.ndarray,
        lengths: np.ndarray,
        labels: np.ndarray,
        sample_weights: np.ndarray,
    ) -> "BiLstm":
        """Compute the gradient of the weighted cross-entropy by backpropagation through time."""
        rows, steps = _pack_sequences(lengths)
        log_odds, gates, cells, states = self._forward(vectors, rows, steps)
        d_logits = ((_sigmoid(log_odds) - labels) * sample_weights).astype(gates.dtype)[
            rows
        ][..., None]
        prev_cells = np.zeros_like(cells)
        prev_states = np.zeros_like(states)
        prev_steps = [
            slice(a.start, a.start + b.stop - b.start) for a, b in zip(steps, steps[1:])
        ]
        for step, prev_step in zip(steps[1:], prev_steps):
            prev_cells[:, step], prev_states[:, step] = (
                cells[:, prev_step],
                states[:, prev_step],
            )

        in_gate, forget_gate, out_gate, candidate = np.split(gates, 4, axis=2)
        tanh_cells = np.tanh(cells)
        d_gates = np.concatenate([candidate, prev_cells, tanh_cells, in_gate], axis=2)
        activation_grads = [
            gate * (1 - gate) for gate in (in_gate, forget_gate, out_gate)
        ] + [1 - candidate**2]
        d_gates *= np.concatenate(activation_grads, axis=2)
        d_state_d_cell = out_gate * (1 - tanh_cells**2)
        d_states = d_logits * self.output_weights.mT
        d_cells = np.zeros_like(cells)
        for step, prev_step in reversed(list(zip(steps, [None, *prev_steps]))):
            d_state = d_states[:, step]
            d_cell = d_cells[:, step] + d_state * d_state_d_cell[:, step]
            d_gates[:, step] *= np.concatenate(
                [d_cell, d_cell, d_state, d_cell], axis=2
            )
            if prev_step:
                d_states[:, prev_step] += d_gates[:, step] @ self.state_weights.mT
                d_cells[:, prev_step] = d_cell * forget_gate[:, step]
        d_input_weights = vectors[rows].mT @ d_gates
        d_state_weights = prev_states.mT @ d_gates
        return BiLstm(
            d_input_weights,
            d_state_weights,
            d_gates.sum(axis=1, keepdims=True),
            states.mT @ d_logits,
        )


def train(
    vectors: np.ndarray,
    lengths: Sequence[int],
    labels: np.ndarray,
    hidden_size: int = 16,
    updates: int = 800,
    batch_size: int = 32,
    learning_rate: float = 0.02,
    weight_decay: float = 0.05,
    seed: int = 1,
) -> BiLstm:
    """Train a BiLSTM with AdamW. Labels are 0 or 1, or NaN to mask a context-only step from the loss."""
    rng = np.random.default_rng(seed)
    lengths = np.asarray(lengths)
    model = BiLstm.untrained(vectors.shape[1], hidden_size, rng)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in model] for _ in range(2)
    )
    starts = lengths_to_offsets(lengths)
    for update in range(1, updates + 1):
        batch = rng.integers(len(lengths), size=batch_size)
        rows = expand_ranges(starts[batch], lengths[batch])
        sample_weights = ~np.isnan(labels[rows]) / batch_size
        gradients = model.gradients(
            vectors[rows], lengths[batch], labels[rows] == 1, sample_weights
        )
        lr = learning_rate * (1 - (update - 1) / updates)
        for weights, gradient, exp_avg, exp_avg_sq in zip(
            model, gradients, first_moments, second_moments
        ):
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.01 * (gradient**2 - exp_avg_sq)
            denom = np.sqrt(exp_avg_sq / (1 - 0.99**update)) + 1e-4
            weights -= lr * (
                exp_avg / (1 - 0.9**update) / denom + weight_decay * weights
            )
    return model
