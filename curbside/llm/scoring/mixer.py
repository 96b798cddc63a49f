"""Logistic mixing of bit predictions with gated weights, refined by an adaptive probability map.

Each predictor outputs the log-odds of a 1 and a confidence level based on its observation count.
The confidence levels of the longest contexts select a weight set, so the mixer can favour frequent
contexts over sparse ones. The adaptive map then adds a learned correction, indexed by node and
quantized log-odds. Both are trained online, with one gradient step on the coding cost per
mini-batch. Mixers trained on different parts of a corpus are merged by averaging each parameter,
weighted by the number of decisions that used it.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

from curbside.llm.scoring.bit_contexts import NUM_PREDICTORS, to_bit_decisions

# A prediction is packed into 16 bits: the log-odds in steps of 1/256, then three confidence bits.
_STEPS_PER_NAT, _MOST_NATS = 256, 12
_CONFIDENCE_BITS = 3
_CONFIDENCE_THRESHOLDS = (1, 2, 4, 10, 32, 256, 4096)
_PRIOR_COUNT = 0.1

_GATED_PREDICTORS = 3
_NUM_GATES = 1 << _CONFIDENCE_BITS * _GATED_PREDICTORS
_MAP_BUCKETS = 2 * _MOST_NATS + 1
_WEIGHT_RATE, _MAP_RATE = 0.06, 0.03

_NODES, _BITS = to_bit_decisions(np.arange(256, dtype=np.uint8))
_SIGNS = (2 * _BITS - 1).astype(np.float32)


def predict_from_counts(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Return a packed prediction for each pair of zero and one counts."""
    log_odds = np.log((ones + _PRIOR_COUNT) / (zeros + _PRIOR_COUNT)).clip(
        -_MOST_NATS, _MOST_NATS
    )
    confidence = np.searchsorted(_CONFIDENCE_THRESHOLDS, zeros + ones, "right").astype(
        np.int16
    )
    return (
        np.rint(log_odds * _STEPS_PER_NAT).astype(np.int16) << _CONFIDENCE_BITS
        | confidence
    )


class BitDecisions(NamedTuple):
    """Bits to encode: predictions (one row per predictor), nodes, and signs (+1 for 1, -1 for 0)."""

    opinions: np.ndarray
    nodes: np.ndarray
    signs: np.ndarray

    @classmethod
    def of_bytes(cls, symbols: np.ndarray, predictions: np.ndarray) -> BitDecisions:
        """Build decisions from bytes and predictions indexed by predictor, byte and decision."""
        nodes = _NODES.take(symbols, axis=0)
        signs = _SIGNS.take(symbols, axis=0)
        return cls(
            predictions.reshape(NUM_PREDICTORS, -1), nodes.ravel(), signs.ravel()
        )


class Mixer:
    """A logistic mixer with gated weights and an adaptive probability map."""

    def __init__(self) -> None:
        self.parameters = np.zeros(
            NUM_PREDICTORS * _NUM_GATES + 32 * _MAP_BUCKETS, np.float32
        )
        """Weights by predictor and gate, followed by the adaptive map's corrections."""
        self.parameters[: NUM_PREDICTORS * _NUM_GATES] = 1 / NUM_PREDICTORS
        self.uses = np.zeros(len(self.parameters), np.int64)
        """Number of decisions each parameter was trained on."""
        self._energy = np.ones(len(self.parameters))

    def cost(self, decisions: BitDecisions) -> np.ndarray:
        """Return the ideal coding cost (log loss) of each decision, in bits."""
        refined_logits = self._predict(decisions)[-1]
        return np.log1p(np.exp(-decisions.signs * refined_logits)) / math.log(2)

    def learn(self, decisions: BitDecisions, counts: np.ndarray) -> None:
        """Take one AdaGrad step on the given decisions, weighted by ``counts``."""
        inputs, gates, mixed_logits, map_indices, refined_logits = self._predict(
            decisions
        )
        (
            (weights, corrections),
            (weight_accumulator, map_accumulator),
            (weight_uses, map_uses),
        ) = map(_split_parameters, (self.parameters, self._energy, self.uses))
        error = counts * _prediction_error(mixed_logits, decisions.signs)
        weight_gradient = np.stack(
            [np.bincount(gates, error * logits, _NUM_GATES) for logits in inputs]
        )
        _adagrad_step(weights, weight_accumulator, weight_gradient, _WEIGHT_RATE)
        map_gradient = np.bincount(
            map_indices,
            counts * _prediction_error(refined_logits, decisions.signs),
            len(corrections),
        )
        _adagrad_step(corrections, map_accumulator, map_gradient, _MAP_RATE)
        weight_uses += np.bincount(gates, counts, _NUM_GATES).astype(np.int64)
        map_uses += np.bincount(map_indices, counts, len(corrections)).astype(np.int64)

    def _predict(self, decisions: BitDecisions) -> tuple[np.ndarray, ...]:
        inputs = (decisions.opinions >> _CONFIDENCE_BITS) * np.float32(
            1 / _STEPS_PER_NAT
        )
        gates = np.zeros(len(decisions.nodes), np.int16)
        for prediction in decisions.opinions[-_GATED_PREDICTORS:]:
            gates = gates << _CONFIDENCE_BITS | prediction & (1 << _CONFIDENCE_BITS) - 1
        gates = gates.astype(np.intp)
        weights, corrections = _split_parameters(self.parameters)
        mixed_logits = sum(
            gate_weights.take(gates) * logits
            for gate_weights, logits in zip(weights, inputs)
        )
        mixed_logits = mixed_logits.clip(-_MOST_NATS, _MOST_NATS)
        map_indices = decisions.nodes * _MAP_BUCKETS + (
            mixed_logits + (_MOST_NATS + 0.5)
        ).astype(np.int16)
        return (
            inputs,
            gates,
            mixed_logits,
            map_indices,
            mixed_logits + corrections.take(map_indices),
        )


def _split_parameters(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split a per-parameter array into views for the weights (predictor by gate) and the map."""
    return (
        values[: NUM_PREDICTORS * _NUM_GATES].reshape(NUM_PREDICTORS, _NUM_GATES),
        values[NUM_PREDICTORS * _NUM_GATES :],
    )


def _prediction_error(log_odds: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Return the observed bit minus the predicted probability of a 1."""
    return signs / (1 + np.exp(signs * log_odds))


def _adagrad_step(
    values: np.ndarray,
    accumulator: np.ndarray,
    gradient: np.ndarray,
    learning_rate: float,
) -> None:
    accumulator += gradient**2
    values += learning_rate * gradient / np.sqrt(accumulator)
