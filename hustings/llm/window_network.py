"""A feed-forward network that predicts a masked token from its left and right context.

The context embeddings pass through one tanh layer (Bengio et al., 2003). The output is a
hierarchical softmax (Morin and Bengio, 2005): a token ID is predicted digit by digit, each digit
conditioned on the previous ones. Each branch uses its corpus frequency as a prior, so an untrained
network is the unigram model, and training learns only what the context adds.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

# Clip logits to this magnitude so that softmax neither overflows nor underflows in float32.
_LOGIT_LIMIT = 40


@dataclass(frozen=True)
class NetworkShape:
    """Network dimensions: ``radius`` context tokens per side, ``branches ** depth`` token IDs."""

    radius: int = 2
    embedding: int = 12
    hidden: int = 24
    branches: int = 16
    depth: int = 3

    @property
    def n_units(self) -> int:
        """The vocabulary size, also used as the padding ID for positions outside a document."""
        return self.branches**self.depth

    @property
    def unit_type(self) -> np.dtype:
        """The smallest dtype that can hold a token ID."""
        return np.min_scalar_type(self.n_units)

    def layers(self) -> list[tuple[int, int]]:
        return [
            (self.n_units + 1, self.embedding),
            (2 * self.radius * self.embedding, self.hidden),
            *[(self.branches**level, self.hidden) for level in range(self.depth)],
            *[(self.hidden, self.branches)] * self.depth,
        ]

    def initial_parameters(self, seed: int) -> np.ndarray:
        sizes = [math.prod(layer) for layer in self.layers()]
        parameters = np.zeros(sum(sizes), np.float32)
        n_random = sum(sizes[: -self.depth])
        parameters[:n_random] = np.random.default_rng(seed).normal(0, 0.1, n_random)
        return parameters


def _sum_by_row(row_indices: np.ndarray, values: np.ndarray, n_rows: int) -> np.ndarray:
    if n_rows <= values.shape[1]:
        return np.eye(n_rows, dtype=values.dtype).take(row_indices, axis=0).T @ values
    return np.stack(
        [np.bincount(row_indices, column, n_rows) for column in values.T], axis=1
    )


class WindowNetwork:
    """A context-window network whose layers are views into one flat ``parameters`` vector.

    Each row of the input ``sequences`` holds consecutive token IDs. All but the first and last
    ``radius`` tokens are prediction targets.
    """

    def __init__(
        self, shape: NetworkShape, parameters: np.ndarray, token_counts: np.ndarray
    ):
        self.shape = shape
        self.parameters = parameters.copy()
        layer_ends = np.cumsum([math.prod(layer) for layer in shape.layers()])
        layers = map(
            np.reshape, np.split(self.parameters, layer_ends[:-1]), shape.layers()
        )
        self.embeddings, self.mixing, *tree_layers = layers
        self.nodes = tree_layers[: shape.depth]
        self.outputs = tree_layers[shape.depth :]
        self.priors = []
        for nodes in self.nodes:
            branch_counts = token_counts.reshape(len(nodes), shape.branches, -1).sum(
                axis=2
            )
            branch_probs = branch_counts / branch_counts.sum(axis=1, keepdims=True)
            self.priors.append(np.log(branch_probs).astype(parameters.dtype))
        self._squared_gradients = np.ones_like(self.parameters)

    def _neighbours(self, sequences: np.ndarray) -> list[slice]:
        radius = self.shape.radius
        width = sequences.shape[1] - 2 * radius
        return [
            slice(start, start + width)
            for start in range(2 * radius + 1)
            if start != radius
        ]

    def _read(self, sequences: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the context embeddings, target ID and non-padding mask for each position."""
        context_ids = np.stack(
            [sequences[:, cols] for cols in self._neighbours(sequences)], axis=2
        )
        context = self.embeddings.take(context_ids, axis=0).reshape(
            -1, len(self.mixing)
        )
        targets = sequences[:, self.shape.radius : -self.shape.radius].ravel()
        mask = targets < self.shape.n_units
        return context, targets * mask, mask

    def _descend(self, context: np.ndarray, targets: np.ndarray):
        """Yield each level's node IDs, flat target indices, hidden activations and softmax."""
        branches = self.shape.branches
        projected = context @ self.mixing
        for level, (nodes, output, prior) in enumerate(
            zip(self.nodes, self.outputs, self.priors)
        ):
            node, branch = np.divmod(
                targets // branches ** (self.shape.depth - 1 - level), branches
            )
            hidden = nodes.take(node, axis=0)
            hidden += projected
            np.tanh(hidden, out=hidden)
            probs = hidden @ output
            probs += prior.take(node, axis=0)
            np.exp(probs.clip(-_LOGIT_LIMIT, _LOGIT_LIMIT, out=probs), out=probs)
            probs /= probs @ np.ones((branches, branches), probs.dtype)
            yield node, np.arange(0, probs.size, branches) + branch, hidden, probs

    def log_probabilities(self, sequences: np.ndarray) -> np.ndarray:
        """Return ln P(token | context) for each target position, or 0 for padding."""
        context, targets, mask = self._read(sequences)
        levels = self._descend(context, targets)
        return mask * sum(
            np.log(probs.take(target_idx)) for _, target_idx, _, probs in levels
        )

    def gradient(self, sequences: np.ndarray) -> np.ndarray:
        """Return the gradient of the summed negative log-likelihood."""
        context, targets, mask = self._read(sequences)
        grad_nodes = []
        grad_outputs = []
        grad_projected = 0
        for level, (node, target_idx, hidden, error) in enumerate(
            self._descend(context, targets)
        ):
            error.ravel()[target_idx] -= 1
            error[~mask] = 0
            grad_outputs.append(hidden.T @ error)
            grad_hidden = error @ self.outputs[level].T
            grad_hidden *= 1 - hidden * hidden
            grad_nodes.append(_sum_by_row(node, grad_hidden, len(self.nodes[level])))
            grad_projected += grad_hidden

        grad_inputs = np.zeros((*sequences.shape, self.shape.embedding), context.dtype)
        context_slices = self._neighbours(sequences)
        for cols, mixing in zip(
            context_slices, np.split(self.mixing, len(context_slices))
        ):
            grad_inputs[:, cols] += (grad_projected @ mixing.T).reshape(
                len(sequences), -1, len(mixing)
            )
        grad_embeddings = _sum_by_row(
            sequences.ravel(),
            grad_inputs.reshape(sequences.size, -1),
            len(self.embeddings),
        )
        layer_grads = [
            grad_embeddings,
            context.T @ grad_projected,
            *grad_nodes,
            *grad_outputs,
        ]
        return np.concatenate(
            [grad.ravel() for grad in layer_grads], dtype=self.parameters.dtype
        )

    def learn(self, sequences: np.ndarray, learning_rate: float) -> None:
        """Take one AdaGrad step."""
        gradient = self.gradient(sequences)
        self._squared_gradients += gradient * gradient
        self.parameters -= learning_rate * gradient / np.sqrt(self._squared_gradients)
