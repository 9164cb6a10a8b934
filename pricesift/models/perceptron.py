"""NumPy routines for network training: the forward pass, backpropagation and optimiser updates for one mini-batch."""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np

_FORWARD_BATCH_SIZE = 2048
_BETA1 = 0.9
_BETA2 = 0.999
# Added to squared gradients to avoid division by zero, and slow subnormal floats for weights that get no gradient.
_VARIANCE_FLOOR = 1e-14


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _tanh_derivative(output: np.ndarray) -> np.ndarray:
    squares = np.square(output)
    return np.subtract(1, squares, out=squares)


# Name -> (activation, derivative in terms of the activation's output). Activations may modify their input in place.
ACTIVATIONS = {
    "tanh": (lambda values: np.tanh(values, out=values), _tanh_derivative),
    "relu": (
        lambda values: np.maximum(values, 0, out=values),
        lambda output: output > 0,
    ),
    "logistic": (_sigmoid, lambda output: output * (1 - output)),
}


@dataclass(frozen=True)
class Architecture:
    """A dense network with one sigmoid output. Its input is the features concatenated with a shop embedding.

    All weights are stored in one flat array so they can be averaged across tasks in a single operation.
    """

    inputs: int
    hidden: tuple[int, ...]
    activation: str
    shops: int
    shop_dimensions: int

    @property
    def _shapes(self) -> list[tuple[int, int]]:
        return list(pairwise([self.inputs + self.shop_dimensions, *self.hidden, 1]))

    @cached_property
    def _vector_entries(self) -> np.ndarray:
        """Each shop's indices into the flattened embedding table."""
        return np.arange(self.shops * self.shop_dimensions).reshape(
            self.shops, self.shop_dimensions
        )

    def initial_weights(self, rng: np.random.Generator) -> np.ndarray:
        """Initialise layers per Glorot and Bengio (2010). Embeddings start at zero and remain zero for unseen shops."""
        layers = [
            np.append(
                rng.normal(0, np.sqrt(2 / (fan_in + fan_out)), fan_in * fan_out),
                np.zeros(fan_out),
            )
            for fan_in, fan_out in self._shapes
        ]
        return np.concatenate(
            [*layers, np.zeros(self.shops * self.shop_dimensions)]
        ).astype(np.float32)

    def unpack(self, weights: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        """Return views of each layer's weight matrix (bias in the last row) and of the shop embeddings."""
        matrices, offset = [], 0
        for fan_in, fan_out in self._shapes:
            matrices.append(
                weights[offset : offset + (fan_in + 1) * fan_out].reshape(-1, fan_out)
            )
            offset += matrices[-1].size
        return matrices, weights[offset:].reshape(self.shops, self.shop_dimensions)

    def _activations(
        self, weights: np.ndarray, inputs: np.ndarray, shops: np.ndarray
    ) -> list[np.ndarray]:
        (*hidden_layers, output_layer), embeddings = self.unpack(weights)
        activations = [
            (
                np.hstack([inputs, embeddings.take(shops, axis=0)])
                if self.shop_dimensions
                else inputs
            )
        ]
        activate, _ = ACTIVATIONS[self.activation]
        for layer in hidden_layers:
            pre_activation = activations[-1] @ layer[:-1]
            pre_activation += layer[-1]
            activations.append(activate(pre_activation))
        return [
            *activations,
            _sigmoid(activations[-1] @ output_layer[:-1] + output_layer[-1]),
        ]

    def probabilities(
        self, weights: np.ndarray, inputs: np.ndarray, shops: np.ndarray
    ) -> np.ndarray:
        """Return the positive-class probability for each row."""
        result = np.empty(len(inputs))
        for start in range(0, len(inputs), _FORWARD_BATCH_SIZE):
            batch = slice(start, start + _FORWARD_BATCH_SIZE)
            result[batch] = self._activations(weights, inputs[batch], shops[batch])[-1][
                :, 0
            ]
        return result

    def gradients(
        self,
        weights: np.ndarray,
        inputs: np.ndarray,
        shops: np.ndarray,
        labels: np.ndarray,
        sample_weights: np.ndarray,
        alpha: float = 0.0,
    ) -> list[tuple[slice | np.ndarray, np.ndarray]]:
        """Return the gradient of the mean L2-regularised log loss, as (positions, values) for layers and shops present."""
        layers, embeddings = self.unpack(weights)
        *activations, output = self._activations(weights, inputs, shops)
        error = (output - labels[:, None]) * sample_weights[:, None] / len(labels)
        _, derivative = ACTIVATIONS[self.activation]
        grad_parts = []
        for depth in reversed(range(len(layers))):
            grad_parts[:0] = [(activations[depth].T @ error).ravel(), error.sum(axis=0)]
            if depth or self.shop_dimensions:
                # For a single column, matmul is several times slower than the equivalent element-wise product.
                error = (np.multiply if error.shape[1] == 1 else np.matmul)(
                    error, layers[depth][:-1].T
                )
            if depth:
                error *= derivative(activations[depth])

        embedding_offset = weights.size - embeddings.size
        layer_grads = np.concatenate(grad_parts)
        if alpha:
            layer_grads += alpha / len(labels) * weights[:embedding_offset]
        if not self.shop_dimensions:
            return [(slice(embedding_offset), layer_grads)]

        def get_flat_indices(shop_indices: np.ndarray) -> np.ndarray:
            return self._vector_entries.take(shop_indices, axis=0).ravel()

        batch_shops = np.flatnonzero(np.bincount(shops) > 0)
        embedding_grads = np.zeros(
            len(batch_shops) * self.shop_dimensions, weights.dtype
        )
        np.add.at(
            embedding_grads,
            get_flat_indices(batch_shops.searchsorted(shops)),
            error[:, self.inputs :].ravel(),
        )
        return [
            (slice(embedding_offset), layer_grads),
            (embedding_offset + get_flat_indices(batch_shops), embedding_grads),
        ]


def _adam_update(
    state: np.ndarray,
    positions: slice | np.ndarray,
    gradient: np.ndarray,
    step: int,
    rate: float,
) -> None:
    """Apply an Adam step (Kingma and Ba, 2015) in place. The rows of ``state`` are weights, momentum and variance."""
    weights, momentum, variance = selected_state = [row[positions] for row in state]
    momentum += (1 - _BETA1) * (gradient - momentum)
    variance += (1 - _BETA2) * (np.square(gradient) + _VARIANCE_FLOOR - variance)
    bias_corrected_rate = rate * (1 - _BETA2**step) ** 0.5 / (1 - _BETA1**step)
    weights -= bias_corrected_rate * momentum / np.sqrt(variance)
    if not isinstance(positions, slice):
        for row, values in zip(state, selected_state):
            row[positions] = values


def _sgd_update(
    state: np.ndarray,
    positions: slice | np.ndarray,
    gradient: np.ndarray,
    step: int,
    rate: float,
) -> None:
    """Apply an SGD step with momentum in place."""
    weights, momentum, _ = state
    momentum[positions] = _BETA1 * momentum[positions] + gradient
    weights[positions] -= rate * momentum[positions]


SOLVERS = {"adam": _adam_update, "sgd": _sgd_update}
