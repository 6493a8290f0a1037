"""A bidirectional GRU with attention pooling and its training routines, implemented in NumPy.

Each word is represented by its word embedding concatenated with its pooled character n-gram
embeddings. A forward and a backward GRU encode a window of words, and attention pools the hidden
states to produce the window's log-odds. Activations have shape (time step, unit, window).
"""

from typing import NamedTuple

import numpy as np

Weights = dict[str, np.ndarray]

_DIRECTIONS = (slice(None), slice(None, None, -1))


class WordFeatures(NamedTuple):
    """Embedding indices for distinct words: one per word, plus any number for its n-grams."""

    word_rows: np.ndarray
    gram_rows: np.ndarray
    gram_words: np.ndarray


def init_weights(
    feature_scores: np.ndarray,
    rng: np.random.Generator,
    embedding: int = 6,
    hidden: int = 12,
) -> Weights:
    """Initialize the embeddings from ``feature_scores`` and the layer weights randomly."""

    def normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-1] ** -0.5, shape)

    table = np.zeros((len(feature_scores), embedding))
    table[:, 0] = feature_scores
    weights = {
        "words": table,
        "grams": table / 8,
        "input": normal(2, 3 * hidden, 2 * embedding),
        "recurrent": normal(2, 3 * hidden, hidden),
        "bias": np.zeros((2, 3 * hidden, 1)),
        "attention": normal(2 * hidden),
        "output": normal(2 * hidden),
        "prior": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def embed(weights: Weights, features: WordFeatures) -> np.ndarray:
    """Return the input vector for each distinct word."""
    word_emb = weights["words"][features.word_rows]
    grams = _scatter_add(
        len(word_emb), features.gram_words, weights["grams"][features.gram_rows]
    )
    return np.hstack([word_emb, np.tanh(grams)])


def log_odds(weights: Weights, vectors: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Score ``windows``, a (time step, window) array of row indices into ``vectors``."""
    return _ForwardPass(weights, vectors, windows, remember=False).log_odds


def loss_and_gradients(
    weights: Weights, features: WordFeatures, windows: np.ndarray, labels: np.ndarray
) -> tuple[float, Weights]:
    """Return the mean logistic loss over the windows and its gradient for every weight."""
    vectors = embed(weights, features)
    forward = _ForwardPass(weights, vectors, windows, remember=True)
    loss = np.mean(np.logaddexp(0, forward.log_odds) - labels * forward.log_odds)
    gradients, d_input = forward.backward(
        (sigmoid(forward.log_odds) - labels) / len(labels)
    )

    d_tokens = d_input.transpose(0, 2, 1).reshape(windows.size, -1)
    d_words, d_pooled = np.hsplit(
        _scatter_add(len(vectors), windows.ravel(), d_tokens), 2
    )
    d_grams = d_pooled * (1 - np.hsplit(vectors, 2)[1] ** 2)
    size = len(weights["words"])
    gradients["words"] = _scatter_add(size, features.word_rows, d_words)
    gradients["grams"] = _scatter_add(
        size, features.gram_rows, d_grams[features.gram_words]
    )
    return float(loss), gradients


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates ``weights`` in place."""

    def __init__(self, weights: Weights, learning_rates: dict[str, float]) -> None:
        self._weights = weights
        self._rates = learning_rates
        self._steps = 0
        self._mean = {name: np.zeros_like(values) for name, values in weights.items()}
        self._square = {name: np.zeros_like(values) for name, values in weights.items()}

    def step(self, gradients: Weights, pace: float = 1) -> None:
        """Apply one update, scaling each weight's learning rate by ``pace``."""
        self._steps += 1
        bias_correction = (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            self._mean[name] += 0.1 * (gradient - self._mean[name])
            self._square[name] += 0.001 * (gradient**2 - self._square[name])
            direction = self._mean[name] / (np.sqrt(self._square[name]) + 1e-6)
            self._weights[name] -= (
                pace * self._rates[name] * bias_correction * direction
            )


def _scatter_add(size: int, indices: np.ndarray, values: np.ndarray) -> np.ndarray:
    sums = [np.bincount(indices, column, size) for column in values.T]
    return np.stack(sums, axis=1).astype(values.dtype)


class _ForwardPass:
    """Forward-pass activations for a batch of windows."""

    def __init__(
        self, weights: Weights, vectors: np.ndarray, windows: np.ndarray, remember: bool
    ) -> None:
        inputs = np.ascontiguousarray(vectors.take(windows, axis=0).transpose(0, 2, 1))
        self._weights = weights
        self._readers = [
            _GRULayer(weights, side, inputs[order], remember)
            for side, order in enumerate(_DIRECTIONS)
        ]
        states = [
            layer.states[1:][order] for layer, order in zip(self._readers, _DIRECTIONS)
        ]
        self._states = np.concatenate(states, axis=1)
        attn_scores = weights["attention"] @ self._states
        self._attention = np.exp(attn_scores - attn_scores.max(axis=0))
        self._attention /= self._attention.sum(axis=0)
        self._votes = weights["output"] @ self._states
        self._pooled = (self._attention * self._votes).sum(axis=0)
        self.log_odds = self._pooled + weights["prior"]

    def backward(self, d_log_odds: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Return the gradients with respect to the non-embedding weights and the inputs."""
        d_step_logits = self._attention * d_log_odds
        d_attn_scores = d_step_logits * (self._votes - self._pooled)
        gradients = {"prior": d_log_odds.sum(keepdims=True)}
        d_states = 0
        for name, d_projection in (
            ("output", d_step_logits),
            ("attention", d_attn_scores),
        ):
            gradients[name] = np.einsum("tub,tb->u", self._states, d_projection)
            d_states = d_states + self._weights[name][:, None] * d_projection[:, None]

        layers = zip(self._readers, np.split(d_states, 2, axis=1), _DIRECTIONS)
        (d_fwd, dx_fwd), (d_bwd, dx_bwd) = (
            gru.backward(dh[order]) for gru, dh, order in layers
        )
        gradients |= {name: np.stack([d_fwd[name], d_bwd[name]]) for name in d_fwd}
        return gradients, dx_fwd + dx_bwd[::-1]


class _GRULayer:
    """A single-direction GRU layer. ``states[0]`` is the all-zero initial state."""

    def __init__(
        self, weights: Weights, side: int, inputs: np.ndarray, remember: bool
    ) -> None:
        self._input = weights["input"][side]
        self._recurrent = weights["recurrent"][side]
        self._inputs, self._steps = inputs, []
        hidden = self._recurrent.shape[1]
        self.states = np.zeros((len(inputs) + 1, hidden, inputs.shape[2]), inputs.dtype)
        for t, x in enumerate(inputs):
            state = self.states[t]
            x_proj = self._input @ x + weights["bias"][side]
            h_proj = self._recurrent @ state
            gates = sigmoid(x_proj[hidden:] + h_proj[hidden:])
            reset, update = gates[:hidden], gates[hidden:]
            candidate = np.tanh(x_proj[:hidden] + reset * h_proj[:hidden])
            self.states[t + 1] = candidate + update * (state - candidate)
            if remember:
                self._steps.append((reset, update, candidate, h_proj[:hidden]))

    def backward(self, d_states: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate through time and return the weight and input gradients."""
        reset, update, candidate, h_proj = map(np.stack, zip(*self._steps))
        prev_states = self.states[:-1]
        d_candidate = (1 - update) * (1 - candidate**2)
        d_reset = d_candidate * h_proj * reset * (1 - reset)
        d_update = (prev_states - candidate) * update * (1 - update)
        d_x_proj = np.stack([d_candidate, d_reset, d_update], axis=1)
        d_h_proj = np.stack([d_candidate * reset, d_reset, d_update], axis=1)
        flat_shape = (len(prev_states), -1, prev_states.shape[2])
        d_next = 0
        for t in reversed(range(len(prev_states))):
            d_state = d_states[t] + d_next
            d_x_proj[t] *= d_state
            d_h_proj[t] *= d_state
            d_next = (
                self._recurrent.T @ d_h_proj.reshape(flat_shape)[t]
                + d_state * update[t]
            )

        d_x_proj = d_x_proj.reshape(flat_shape)
        d_h_proj = d_h_proj.reshape(flat_shape)
        gradients = {
            "input": (d_x_proj @ self._inputs.transpose(0, 2, 1)).sum(axis=0),
            "recurrent": (d_h_proj @ prev_states.transpose(0, 2, 1)).sum(axis=0),
            "bias": d_x_proj.sum(axis=(0, 2))[:, None],
        }
        return gradients, self._input.T @ d_x_proj
