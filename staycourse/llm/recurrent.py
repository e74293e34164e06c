"""Forward and backward passes of a bidirectional GRU with attention pooling.

Inputs have shape (step, feature, window). Both directions are computed together, stacked on an axis of size two.
"""

import numpy as np

from staycourse.llm.training import Weights, random_weights, sigmoid, softmax


def initial_weights(
    rng: np.random.Generator, input_size: int, hidden_size: int
) -> Weights:
    return random_weights(
        rng,
        input=(input_size**-0.5, (2, 3 * hidden_size, input_size)),
        recurrent=(0.5 * hidden_size**-0.5, (2, 3 * hidden_size, hidden_size)),
        gate_bias=(0.0, (2, 3 * hidden_size, 1)),
        attention=(0.1, (2 * hidden_size,)),
        output=(0.1, (2 * hidden_size,)),
        output_bias=(0.0, (1,)),
    )


def _stack_bidirectional(values: np.ndarray) -> np.ndarray:
    return np.stack([values, values[::-1]], axis=1)


class Pass:
    """A forward pass over a batch of windows. ``mask`` is true for non-padding steps; ``logits`` holds the output."""

    def __init__(
        self,
        weights: Weights,
        inputs: np.ndarray,
        mask: np.ndarray,
        *,
        training: bool = False
    ):
        hidden_size = weights["recurrent"].shape[2]
        self._weights = weights
        self._inputs = _stack_bidirectional(inputs)
        self._tape = []
        self._live = _stack_bidirectional(mask.astype(inputs.dtype))[:, :, None]
        self._states = np.empty(
            (len(inputs), 2 * hidden_size, inputs.shape[2]), inputs.dtype
        )
        state = np.zeros((2, hidden_size, inputs.shape[2]), inputs.dtype)
        for step, (step_input, step_mask) in enumerate(zip(self._inputs, self._live)):
            input_proj = weights["input"] @ step_input + weights["gate_bias"]
            hidden_proj = weights["recurrent"] @ state
            gates = sigmoid(
                input_proj[:, :-hidden_size] + hidden_proj[:, :-hidden_size]
            )
            update = gates[:, :hidden_size]
            reset = gates[:, hidden_size:]
            candidate = np.tanh(
                input_proj[:, -hidden_size:] + reset * hidden_proj[:, -hidden_size:]
            )
            if training:
                self._tape.append(
                    (state, update, reset, candidate, hidden_proj[:, -hidden_size:])
                )
            state = state + step_mask * update * (candidate - state)
            self._states[step, :hidden_size], self._states[-1 - step, hidden_size:] = (
                state
            )

        self._attention = softmax(
            np.where(mask, weights["attention"] @ self._states, -np.inf), axis=0
        )
        self._votes = weights["output"] @ self._states
        self._pooled = (self._attention * self._votes).sum(axis=0)
        self.logits = self._pooled + weights["output_bias"]

    def gradients(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate through time and return the gradients with respect to the weights and the inputs."""
        weights = self._weights
        hidden_size = self._states.shape[1] // 2
        d_step_logits = d_logits * self._attention
        d_attention_scores = d_step_logits * (self._votes - self._pooled)
        d_states = weights["output"][:, None] * d_step_logits[:, None]
        d_states += weights["attention"][:, None] * d_attention_scores[:, None]
        d_states = np.stack(
            [d_states[:, :hidden_size], d_states[::-1, hidden_size:]], axis=1
        )

        d_input_proj, d_hidden_proj, d_state = [], [], 0
        for activations, step_mask, d_output in zip(
            self._tape[::-1], self._live[::-1], d_states[::-1]
        ):
            state, update, reset, candidate, hidden_proj = activations
            d_state = d_state + d_output
            d_candidate = d_state * step_mask * update
            d_preactivation = d_candidate * (1 - candidate * candidate)
            d_gates = [
                d_candidate * (candidate - state) * (1 - update),
                d_preactivation * hidden_proj * reset * (1 - reset),
            ]
            d_input_proj.append(np.concatenate([*d_gates, d_preactivation], axis=1))
            d_hidden_proj.append(
                np.concatenate([*d_gates, d_preactivation * reset], axis=1)
            )
            d_state = (
                d_state - d_candidate + weights["recurrent"].mT @ d_hidden_proj[-1]
            )

        d_input_proj = np.stack(d_input_proj[::-1])
        d_hidden_proj = np.stack(d_hidden_proj[::-1])
        gradients = {
            "input": (d_input_proj @ self._inputs.mT).sum(axis=0),
            "recurrent": (
                d_hidden_proj
                @ np.stack([activations[0] for activations in self._tape]).mT
            ).sum(axis=0),
            "gate_bias": d_input_proj.sum(axis=(0, 3))[..., None],
            "attention": np.einsum("tb,thb->h", d_attention_scores, self._states),
            "output": np.einsum("tb,thb->h", d_step_logits, self._states),
            "output_bias": d_logits.sum(keepdims=True),
        }
        d_inputs = weights["input"].mT @ d_input_proj
        return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]
