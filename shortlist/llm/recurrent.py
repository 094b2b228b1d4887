"""Bidirectional GRU and LSTM layers in NumPy, with backpropagation and an Adam optimizer.

A layer processes a batch of variable-length sequences without padding. Within a timestep, arrays
have shape (direction, feature, sequence), so that every gate is a long contiguous slice.
Each forward function returns its output and a backward function that computes the gradients.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence

import numpy as np

State = tuple[np.ndarray, ...]
BackwardFn = Callable[[np.ndarray], tuple[np.ndarray, list[np.ndarray]]]

_DIRECTIONS = np.array([[0], [1]])


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 * np.tanh(0.5 * values) + 0.5


def init_weights(rng: np.random.Generator, *shape: int) -> np.ndarray:
    """Sample normal weights scaled to preserve input variance, with the last axis as fan-in."""
    return rng.standard_normal(shape, np.float32) / shape[-1] ** 0.5


class Bidirectional(ABC):
    """Base RNN layer that concatenates each element's forward and reverse hidden states."""

    gates: int
    state_parts: int

    def __init__(self, input_size: int, size: int, rng: np.random.Generator) -> None:
        self.size = size
        self.weights = [
            init_weights(rng, 2, self.gates * size, input_size),
            init_weights(rng, 2, self.gates * size, size),
            np.zeros((2, self.gates * size, 1), np.float32),
        ]

    def __call__(
        self, inputs: np.ndarray, offsets: np.ndarray, training: bool = False
    ) -> tuple[np.ndarray, BackwardFn]:
        """Run the layer. ``inputs`` has one row per element and ``offsets`` delimits the sequences.

        The returned backward function maps output gradients to gradients of the inputs and the
        ``weights``. The activations it needs are saved only when ``training`` is true.
        """
        w_input, w_hidden, bias = self.weights
        outputs = np.empty((len(inputs), 2, self.size), inputs.dtype)
        tape = []
        state_shape = (self.state_parts, 2, self.size, len(offsets) - 1)
        state = np.zeros(state_shape, inputs.dtype)
        for rows in _iter_timesteps(offsets):
            state, x = [part[..., : rows.shape[1]] for part in state], inputs.take(
                rows, axis=0
            )
            next_state, grad_fn = self._step(
                w_input @ x.mT + bias, w_hidden @ state[0], *state
            )
            if training:
                tape.append((rows, x, state[0], grad_fn))
            outputs[rows, _DIRECTIONS], state = next_state[0].mT, next_state

        def backward(d_outputs: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
            d_outputs = d_outputs.reshape(outputs.shape)
            d_inputs = np.zeros((2, *inputs.shape))
            d_weights = [np.zeros_like(weights) for weights in self.weights]
            d_states = np.zeros(state_shape, inputs.dtype)
            for rows, x, prev_hidden, grad_fn in reversed(tape):
                d_state = d_states[..., : rows.shape[1]]
                d_state[0] += d_outputs[rows, _DIRECTIONS].mT
                d_x_proj, d_h_proj, d_state[:] = grad_fn(*d_state)
                d_state[0] += w_hidden.mT @ d_h_proj
                d_inputs[_DIRECTIONS, rows] = d_x_proj.mT @ w_input
                d_weights[0] += d_x_proj @ x
                d_weights[1] += d_h_proj @ prev_hidden.mT
                d_weights[2] += d_x_proj.sum(axis=-1, keepdims=True)
            return d_inputs.sum(axis=0, dtype=inputs.dtype), d_weights

        return outputs.reshape(len(inputs), 2 * self.size), backward

    @abstractmethod
    def _step(
        self, x_proj: np.ndarray, h_proj: np.ndarray, *state: np.ndarray
    ) -> tuple:
        """Compute the next state from the input and hidden projections and the current state.

        Also return a backward function that computes the gradients of all three.
        """


class GRU(Bidirectional):
    """Gated recurrent units (Cho et al., 2014)."""

    gates, state_parts = 3, 1

    def _step(
        self, x_proj: np.ndarray, h_proj: np.ndarray, *state: np.ndarray
    ) -> tuple:
        size, (hidden,) = self.size, state
        gates = sigmoid(x_proj[:, : 2 * size] + h_proj[:, : 2 * size])
        reset = gates[:, :size]
        update = gates[:, size:]
        h_candidate = h_proj[:, 2 * size :]
        candidate = np.tanh(x_proj[:, 2 * size :] + reset * h_candidate)

        def backward(d_hidden: np.ndarray) -> tuple[np.ndarray, np.ndarray, State]:
            d_candidate = d_hidden * (1 - update) * (1 - candidate**2)
            d_gates = np.hstack(
                [d_candidate * h_candidate, d_hidden * (hidden - candidate)]
            )
            d_gates *= gates * (1 - gates)
            d_h_proj = np.hstack([d_gates, d_candidate * reset])
            return np.hstack([d_gates, d_candidate]), d_h_proj, (d_hidden * update,)

        return (candidate + update * (hidden - candidate),), backward


class LSTM(Bidirectional):
    """Long short-term memory (Hochreiter and Schmidhuber, 1997) with a forget gate."""

    gates, state_parts = 4, 2

    def __init__(self, input_size: int, size: int, rng: np.random.Generator) -> None:
        super().__init__(input_size, size, rng)
        # A positive forget gate bias lets gradients reach distant timesteps early in training.
        self.weights[2][:, size : 2 * size] = 2

    def _step(
        self, x_proj: np.ndarray, h_proj: np.ndarray, *state: np.ndarray
    ) -> tuple:
        size, (_, prev_cell), preact = self.size, state, x_proj + h_proj
        gates = sigmoid(preact[:, : 3 * size])
        candidate = np.tanh(preact[:, 3 * size :])
        in_gate = gates[:, :size]
        forget_gate = gates[:, size : 2 * size]
        out_gate = gates[:, 2 * size :]
        cell = forget_gate * prev_cell + in_gate * candidate
        tanh_cell = np.tanh(cell)

        def backward(
            d_hidden: np.ndarray, d_cell: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray, State]:
            d_cell = d_cell + d_hidden * out_gate * (1 - tanh_cell**2)
            d_gates = np.hstack(
                [d_cell * candidate, d_cell * prev_cell, d_hidden * tanh_cell]
            )
            d_preact = np.hstack(
                [d_gates * gates * (1 - gates), d_cell * in_gate * (1 - candidate**2)]
            )
            return d_preact, d_preact, (np.zeros_like(cell), d_cell * forget_gate)

        return (out_gate * tanh_cell, cell), backward


class Adam:
    """Adam (Kingma and Ba, 2015) with in-place updates and linear learning rate decay to zero."""

    def __init__(
        self, weights: Sequence[np.ndarray], rate: float, total_steps: int
    ) -> None:
        self._weights = weights
        self._rate = rate
        self._updates = total_steps
        self._done = 0
        self._moments = [np.zeros((2, *param.shape), param.dtype) for param in weights]

    def update(self, gradients: Sequence[np.ndarray]) -> None:
        """Apply one optimizer step. ``gradients`` must be in the same order as the weights."""
        rate = self._rate * (1 - self._done / self._updates)
        self._done += 1
        rate *= (1 - 0.99**self._done) ** 0.5 / (1 - 0.9**self._done)
        for weights, (mean, mean_square), gradient in zip(
            self._weights, self._moments, gradients
        ):
            mean += 0.1 * (gradient - mean)
            mean_square += 0.01 * (gradient**2 - mean_square)
            weights -= rate * mean / (np.sqrt(mean_square) + 1e-6)


def _iter_timesteps(offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Yield each timestep's input row indices for both directions, longest sequence first."""
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    starts = np.stack([offsets[order], offsets[order + 1] - 1])
    strides = 1 - 2 * _DIRECTIONS
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    return (
        starts[:, :count] + step * strides
        for step, count in enumerate(batch_sizes.tolist())
    )
