"""Finite-difference gradient checks for the recurrent layers."""

import numpy as np
import pytest

from shortlist.llm.recurrent import GRU, LSTM
from shortlist.llm.toxicity_network import ToxicityNetwork

OFFSETS = np.array([0, 2, 2, 7, 8])


def to_float64(layer):
    layer.weights = [weights.astype(float) for weights in layer.weights]
    return layer


def assert_gradients(loss_fn, arrays, gradients):
    """Assert that each array's gradient matches a finite difference along a random direction."""
    rng = np.random.default_rng(1)
    for array, gradient in zip(arrays, gradients, strict=True):
        step = 1e-7 * rng.normal(size=array.shape)
        base_loss = loss_fn()
        array += step
        assert loss_fn() - base_loss == pytest.approx((gradient * step).sum(), rel=1e-3)
        array -= step


@pytest.mark.parametrize("kind", [GRU, LSTM])
def test_gradients_through_variable_length_sequences(kind):
    rng = np.random.default_rng(0)
    layer = to_float64(kind(3, 4, rng))
    inputs = rng.normal(size=(8, 3))
    d_outputs = rng.normal(size=(8, 8))
    d_inputs, d_weights = layer(inputs, OFFSETS, training=True)[1](d_outputs)
    assert_gradients(
        lambda: (layer(inputs, OFFSETS)[0] * d_outputs).sum(),
        [inputs, *layer.weights],
        [d_inputs, *d_weights],
    )


@pytest.mark.parametrize("kind", [GRU, LSTM])
def test_input_propagates_bidirectionally_only_within_its_sequence(kind):
    rng = np.random.default_rng(0)
    layer = to_float64(kind(3, 4, rng))
    inputs = rng.normal(size=(8, 3))
    baseline = layer(inputs, OFFSETS)[0]
    inputs[4] += 1
    changed = (
        ~np.isclose(layer(inputs, OFFSETS)[0], baseline).reshape(8, 2, 4).all(axis=2)
    )
    assert [np.flatnonzero(direction).tolist() for direction in changed.T] == [
        [4, 5, 6],
        [2, 3, 4],
    ]


def test_gradients_through_attention_pooling():
    rng = np.random.default_rng(0)
    network = ToxicityNetwork(rng)
    to_float64(network.layer)
    network.query, network.readout, network.bias = (
        w.astype(float) for w in network.weights[-3:]
    )
    inputs = rng.normal(size=(3, 5, network.layer.weights[0].shape[-1]))
    d_logits = rng.normal(size=3)
    d_inputs, d_weights = network.window_logits(inputs, training=True)[1](d_logits)
    assert_gradients(
        lambda: network.window_logits(inputs)[0] @ d_logits,
        [inputs, *network.weights],
        [d_inputs.reshape(inputs.shape), *d_weights],
    )
