"""A NumPy implementation of a bidirectional GRU with attention pooling, including backpropagation.

The batch is the last array axis, so each gate is a contiguous block. Both directions are stacked along an axis of
length two and computed together.
"""

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]


def init_weights(n_inputs: int, n_hidden: int, rng: np.random.Generator) -> Weights:
    def sample_normal(*shape: int) -> np.ndarray:
        return (rng.normal(size=shape) / np.sqrt(shape[-1])).astype(np.float32)

    return {
        "input": sample_normal(2, 3 * n_hidden, n_inputs),
        "recurrent": sample_normal(2, 3 * n_hidden, n_hidden),
        "gate_bias": np.zeros((2, 3 * n_hidden, 1), np.float32),
        "attention": sample_normal(2 * n_hidden),
        "output": sample_normal(2 * n_hidden),
        "output_bias": np.zeros(1, np.float32),
    }


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def forward(weights: Weights, inputs: np.ndarray) -> tuple[np.ndarray, Callable]:
    """Compute one logit per sequence from inputs of shape (steps, features, batch).

    Also returns a backward function that maps the logit gradients to the weight and input gradients.
    """
    n_steps = len(inputs)
    n_hidden = weights["recurrent"].shape[-1]
    bidir_inputs = np.stack((inputs, inputs[::-1]), axis=1)
    states = np.zeros((n_steps + 1, 2, n_hidden, inputs.shape[-1]), inputs.dtype)
    activations = []
    for step in range(n_steps):
        input_proj = weights["input"] @ bidir_inputs[step] + weights["gate_bias"]
        hidden_proj = weights["recurrent"] @ states[step]
        gates = sigmoid(input_proj[:, : 2 * n_hidden] + hidden_proj[:, : 2 * n_hidden])
        update, reset, recurrent_term = (
            gates[:, :n_hidden],
            gates[:, n_hidden:],
            hidden_proj[:, 2 * n_hidden :],
        )
        candidate = np.tanh(input_proj[:, 2 * n_hidden :] + reset * recurrent_term)
        states[step + 1] = candidate + update * (states[step] - candidate)
        activations.append((update, reset, recurrent_term, candidate))
    outputs = np.concatenate((states[1:, 0], states[:0:-1, 1]), axis=1)
    scores = weights["attention"] @ outputs
    values = weights["output"] @ outputs
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = (attention * values).sum(axis=0)

    def backward(d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        d_values = attention * d_logits
        d_scores = d_values * (values - pooled)
        d_outputs = (
            weights["output"][:, None] * d_values[:, None]
            + weights["attention"][:, None] * d_scores[:, None]
        )
        d_states = np.stack(
            (d_outputs[:, :n_hidden], d_outputs[::-1, n_hidden:]), axis=1
        )
        d_input_proj, d_hidden_proj = np.empty(
            (2, n_steps, 2, 3 * n_hidden, len(d_logits)), inputs.dtype
        )
        d_state = 0
        for step, (update, reset, recurrent_term, candidate) in reversed(
            list(enumerate(activations))
        ):
            d_state = d_state + d_states[step]
            d_candidate = d_state * (1 - update) * (1 - candidate**2)
            d_update = d_state * (states[step] - candidate) * update * (1 - update)
            d_reset = d_candidate * recurrent_term * reset * (1 - reset)
            d_input_proj[step] = np.concatenate(
                (d_update, d_reset, d_candidate), axis=1
            )
            d_hidden_proj[step] = np.concatenate(
                (d_update, d_reset, d_candidate * reset), axis=1
            )
            d_state = d_state * update + weights["recurrent"].mT @ d_hidden_proj[step]
        gradients = {
            "input": (d_input_proj @ bidir_inputs.mT).sum(axis=0),
            "recurrent": (d_hidden_proj @ states[:-1].mT).sum(axis=0),
            "gate_bias": d_input_proj.sum(axis=(0, -1))[..., None],
            "attention": np.einsum("tfn,tn->f", outputs, d_scores),
            "output": np.einsum("tfn,tn->f", outputs, d_values),
            "output_bias": d_logits.sum(keepdims=True),
        }
        d_bidir_inputs = weights["input"].mT @ d_input_proj
        return gradients, d_bidir_inputs[:, 0] + d_bidir_inputs[::-1, 1]

    return pooled + weights["output_bias"], backward


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015). Updates the weights in place."""

    def __init__(self, weights: Weights, learning_rates: dict[str, float]):
        self._weights = weights
        self._rates = learning_rates
        self._steps = 0
        self._moments = {
            name: np.zeros((2, *value.shape), value.dtype)
            for name, value in weights.items()
        }

    def step(self, gradients: Weights) -> None:
        self._steps += 1
        for name, gradient in gradients.items():
            exp_avg, exp_avg_sq = self._moments[name]
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.01 * (gradient**2 - exp_avg_sq)
            direction = (
                exp_avg
                / (1 - 0.9**self._steps)
                / (np.sqrt(exp_avg_sq / (1 - 0.99**self._steps)) + 1e-6)
            )
            self._weights[name] -= self._rates[name] * direction
