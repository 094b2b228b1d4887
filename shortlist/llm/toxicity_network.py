"""A bidirectional GRU with attention pooling for scoring word windows, and its training loop.

Each word's features are its word embedding, its mean character n-gram embedding, and one evidence
score per channel. Evidence is a target encoding: how overrepresented the word's most predictive
hash bucket is in toxic versus clean training texts. It lets the network identify the few relevant
words from only a few dozen texts.

Labels are document-level, and a document's score is the maximum over its windows. Training
therefore uses each document's current highest-scoring window, as in multiple-instance learning.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from shortlist.llm.arrays import RaggedArray
from shortlist.llm.recurrent import GRU, Adam, BackwardFn, init_weights, sigmoid
from shortlist.llm.toxicity_inputs import NUM_BUCKETS, NUM_CHANNELS, TokenizedBatch

_EMBEDDING_ROWS = 2**15
_EMBEDDING_SIZE = 6
_HIDDEN_SIZE = 12

_NUM_FOLDS = 5
_NUM_ROUNDS = 3
_STEPS_PER_ROUND = 60
_BATCH_SIZE = 64
_LEARNING_RATE = 0.03
_EMBEDDING_LEARNING_RATE = 0.02

# Pseudocount added to each bucket's clean count, so that rare buckets get low evidence scores.
_SMOOTHING = 3.0

# Scoring batch size, chosen so that each step's arrays fit in the CPU cache.
_WINDOWS_PER_BATCH = 1024


class ToxicityNetwork:
    """A window classifier whose weights take about 6 MB regardless of the training data."""

    def __init__(self, rng: np.random.Generator) -> None:
        self.evidence = np.zeros(NUM_BUCKETS, np.float32)
        self.embeddings = np.zeros((2, _EMBEDDING_ROWS, _EMBEDDING_SIZE), np.float32)
        self.layer = GRU(2 * _EMBEDDING_SIZE + NUM_CHANNELS, _HIDDEN_SIZE, rng)
        self.query, self.readout = init_weights(rng, 2, 2 * _HIDDEN_SIZE)
        self.bias = np.zeros(1, np.float32)

    @classmethod
    def fit(
        cls, texts: pa.Array, toxic: np.ndarray, prior: float, seed: int
    ) -> ToxicityNetwork:
        """Train on texts of both classes and adjust the bias to the corpus toxic rate ``prior``."""
        rng = np.random.default_rng(seed)
        network = cls(rng)
        _Trainer(network, TokenizedBatch.of(texts), toxic, rng).run()
        network.bias += np.log(prior / (1 - prior))
        return network

    @property
    def weights(self) -> list[np.ndarray]:
        """The dense weights, in the same order as the gradients from :meth:`window_logits`."""
        return [*self.layer.weights, self.query, self.readout, self.bias]

    def score(self, texts: pa.Array) -> pa.Array:
        """Return each text's maximum toxicity probability across its windows."""
        tokenized = TokenizedBatch.of(texts)
        windows = tokenized.windows()
        logits = self.logits(
            self.inputs(tokenized.channels, self.evidence), windows.values
        )
        return pa.array(
            sigmoid(np.maximum.reduceat(logits, windows.starts).astype(float))
        )

    def inputs(
        self, channels: Sequence[RaggedArray], evidence: np.ndarray
    ) -> np.ndarray:
        """Build the feature matrix, with one row per word in ``channels``."""
        embedded = np.zeros((2, len(channels[0]), _EMBEDDING_SIZE), np.float32)
        for channel_idx, channel in enumerate(channels):
            table_idx = min(channel_idx, 1)
            rows = self.embeddings[table_idx].take(
                channel.values % _EMBEDDING_ROWS, axis=0
            )
            embedded[table_idx] += (
                np.add.reduceat(rows, channel.starts) / channel.lengths[:, None]
            )
        max_evidence = [
            np.maximum.reduceat(evidence.take(c.values), c.starts) for c in channels
        ]
        return np.column_stack([*embedded, *max_evidence])

    def adjust_embeddings(
        self, channels: Sequence[RaggedArray], delta: np.ndarray
    ) -> None:
        """Propagate an update to the rows of :meth:`inputs` back to the embedding tables."""
        for channel_idx, channel in enumerate(channels):
            table_idx = min(channel_idx, 1)
            table_delta = delta[
                :, table_idx * _EMBEDDING_SIZE : (table_idx + 1) * _EMBEDDING_SIZE
            ]
            updates = (
                (table_delta / channel.lengths[:, None])
                .astype(np.float32)
                .repeat(channel.lengths, 0)
            )
            for column, values in zip(self.embeddings[table_idx].T, updates.T):
                np.add.at(column, channel.values % _EMBEDDING_ROWS, values)

    def logits(self, inputs: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """Compute logits in batches for windows given as rows of indices into ``inputs``."""
        batches = np.split(
            windows, range(_WINDOWS_PER_BATCH, len(windows), _WINDOWS_PER_BATCH)
        )
        return np.concatenate(
            [self.window_logits(inputs.take(batch, axis=0))[0] for batch in batches]
        )

    def window_logits(
        self, inputs: np.ndarray, training: bool = False
    ) -> tuple[np.ndarray, BackwardFn]:
        """Return logits and a backward function for ``inputs`` of shape (window, word, feature)."""
        batch_size, seq_len, _ = inputs.shape
        flat = inputs.reshape(batch_size * seq_len, -1)
        offsets = seq_len * np.arange(batch_size + 1)
        states, layer_backward = self.layer(flat, offsets, training)
        attention = np.exp((states @ self.query).reshape(batch_size, seq_len))
        attention /= attention.sum(axis=1, keepdims=True)
        values = (states @ self.readout).reshape(batch_size, seq_len)
        pooled = (attention * values).sum(axis=1)

        def backward(d_logits: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
            d_values = d_logits[:, None] * attention
            d_scores = (d_values * (values - pooled[:, None])).ravel()
            d_values = d_values.ravel()
            d_states = np.outer(d_scores, self.query) + np.outer(d_values, self.readout)
            d_inputs, d_layer = layer_backward(d_states)
            return d_inputs, [
                *d_layer,
                d_scores @ states,
                d_values @ states,
                d_logits.sum()[None],
            ]

        return pooled + self.bias, backward


class _Trainer:
    """Trains the network on out-of-fold evidence scores to avoid target leakage."""

    def __init__(
        self,
        network: ToxicityNetwork,
        tokenized: TokenizedBatch,
        toxic: np.ndarray,
        rng: np.random.Generator,
    ) -> None:
        self._network = network
        self._reading = tokenized
        self._toxic = toxic
        self._random = rng
        self._windows = tokenized.windows()
        by_class = np.argsort(toxic, kind="stable")
        self._folds = [
            by_class[fold::_NUM_FOLDS] for fold in range(min(_NUM_FOLDS, len(toxic)))
        ]

        def count_buckets(indices: np.ndarray) -> np.ndarray:
            return np.stack(
                [tokenized.bucket_counts(indices[toxic[indices] == c]) for c in (0, 1)]
            )

        totals = count_buckets(by_class)
        self._evidence = [
            _evidence(*(totals - count_buckets(indices))) for indices in self._folds
        ]
        network.evidence = np.mean(self._evidence, axis=0)

    def run(self) -> None:
        optimiser = Adam(
            self._network.weights, _LEARNING_RATE, _NUM_ROUNDS * _STEPS_PER_ROUND
        )
        class_weights = 1 / np.bincount(self._toxic)
        for round_idx in range(_NUM_ROUNDS):
            top_windows = [
                self._worst_windows(fold, round_idx > 0)
                for fold in range(len(self._folds))
            ]
            for step in range(_STEPS_PER_ROUND):
                fold = step % len(self._folds)
                labels = self._toxic[self._folds[fold]]
                sample_probs = class_weights[labels] / class_weights[labels].sum()
                batch = self._random.choice(len(labels), _BATCH_SIZE, p=sample_probs)
                optimiser.update(
                    self._learn(
                        top_windows[fold][batch], labels[batch], self._evidence[fold]
                    )
                )

    def _worst_windows(self, fold: int, use_network: bool) -> np.ndarray:
        """Return the top window per text in the fold, by logit or, during warm-up, by evidence."""
        windows = self._windows.take(self._folds[fold])
        channels, local_ids = self._own_words(windows.values)
        inputs = self._network.inputs(channels, self._evidence[fold])
        if use_network:
            scores = self._network.logits(inputs, local_ids)
        else:
            scores = inputs[:, -NUM_CHANNELS:].sum(axis=1)[local_ids].max(axis=1)
        return windows.values[np.lexsort((-scores, windows.owners))[windows.starts]]

    def _learn(
        self, windows: np.ndarray, toxic: np.ndarray, evidence: np.ndarray
    ) -> list:
        """Update the batch's embeddings and return the dense weights' cross-entropy gradients."""
        channels, local_ids = self._own_words(windows)
        inputs = self._network.inputs(channels, evidence)
        logits, backward = self._network.window_logits(inputs[local_ids], training=True)
        d_inputs, d_weights = backward(
            (sigmoid(logits) - toxic).astype(np.float32) / len(toxic)
        )
        d_words = np.column_stack(
            [np.bincount(local_ids.ravel(), column) for column in d_inputs.T]
        )
        self._network.adjust_embeddings(channels, -_EMBEDDING_LEARNING_RATE * d_words)
        return d_weights

    def _own_words(self, windows: np.ndarray) -> tuple[list[RaggedArray], np.ndarray]:
        """Return the channels restricted to the words in ``windows``, and the reindexed windows."""
        word_ids, local_ids = np.unique(windows, return_inverse=True)
        return [channel.take(word_ids) for channel in self._reading.channels], local_ids


def _evidence(clean: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Score each bucket in [0, 4), with 0 for a smoothed toxic rate at or below the base rate."""
    base_rate = (toxic.sum() + 1) / (toxic.sum() + clean.sum() + 2)
    toxic_rate = toxic / (toxic + clean + _SMOOTHING)
    return 4 * np.maximum((toxic_rate - base_rate) / (1 - base_rate), 0) ** 2
