"""A linear-chain conditional random field with two labels (Lafferty, McCallum and Pereira, 2001)."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import repeat

import numpy as np

# One position in a chain: (features, binary type of the incoming edge, label).
Position = tuple[Sequence[str], bool, bool]

# Training chains are split into segments of this length so that they can be batched in one array.
_SEGMENT_LENGTH = 24


@dataclass(frozen=True)
class ChainModel:
    """Binary CRF. ``weights`` score the positive label; ``transitions`` is indexed by edge type, previous label, label."""

    weights: dict[str, float]
    transitions: list[list[list[float]]]

    @classmethod
    def fit(
        cls,
        chains: Iterable[Sequence[Position]],
        steps: int = 120,
        l2_penalty: float = 0.1,
    ) -> "ChainModel":
        """Fit with Adam, maximising the log-likelihood minus ``l2_penalty`` times half the sum of squared weights."""
        segments = [
            chain[i : i + _SEGMENT_LENGTH]
            for chain in chains
            for i in range(0, len(chain), _SEGMENT_LENGTH)
        ]
        positions = [position for segment in segments for position in segment]
        names, feature_ids = np.unique(
            [name for features, _, _ in positions for name in features],
            return_inverse=True,
        )
        mask = (
            np.arange(_SEGMENT_LENGTH)
            < np.array([len(segment) for segment in segments])[:, None]
        )
        position_ids = np.flatnonzero(mask).repeat(
            [len(features) for features, _, _ in positions]
        )
        edge_types, labels = np.zeros((2, *mask.shape), int)
        edge_types[mask], labels[mask] = np.array(
            [position[1:] for position in positions]
        ).T
        edge_one_hot = (np.eye(2)[edge_types] * mask[..., None])[:, 1:].reshape(-1, 2)
        observed_pairs = np.eye(4)[2 * labels[:, :-1] + labels[:, 1:]].reshape(-1, 4)

        params, first_moment, second_moment = np.zeros((3, len(names) + 8))
        for step in range(1, steps + 1):
            scores = np.bincount(position_ids, params[feature_ids], mask.size).reshape(
                mask.shape
            )
            unary, pairwise = compute_marginals(
                scores, params[-8:].reshape(2, 2, 2)[edge_types] * mask[..., None, None]
            )
            feature_gradient = np.bincount(
                feature_ids, (labels - unary).ravel()[position_ids]
            )
            transition_gradient = edge_one_hot.T @ (
                observed_pairs - pairwise.reshape(-1, 4)
            )
            gradient = (
                np.append(feature_gradient, transition_gradient) - l2_penalty * params
            )
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.1 * (gradient**2 - second_moment)
            params += (
                0.2
                * (1 - step / (steps + 1))
                * first_moment
                / (np.sqrt(second_moment) + 1e-8)
            )
        return cls(
            dict(zip(names.tolist(), params.tolist())),
            params[-8:].reshape(2, 2, 2).tolist(),
        )

    def decode(
        self, features: Sequence[Sequence[str]], edge_types: Sequence[bool]
    ) -> list[bool]:
        """Return the most likely labels for a chain of any length, using the Viterbi algorithm."""
        neg, pos, backpointers = 0.0, 0.0, []
        for names, edge_type in zip(features, edge_types):
            (neg_neg, neg_pos), (pos_neg, pos_pos) = (
                self.transitions[edge_type] if backpointers else ((0, 0), (0, 0))
            )
            backpointers.append(
                (pos + pos_neg > neg + neg_neg, pos + pos_pos > neg + neg_pos)
            )
            score = sum(map(self.weights.get, names, repeat(0.0)))
            neg, pos = (
                max(neg + neg_neg, pos + pos_neg),
                max(neg + neg_pos, pos + pos_pos) + score,
            )
        label, labels = pos > neg, []
        for backpointer in reversed(backpointers):
            labels.append(label)
            label = backpointer[label]
        return labels[::-1]


def compute_marginals(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positive-label marginal at each position and the pairwise marginals of adjacent positions.

    ``scores`` is indexed by chain and position; ``transitions`` by chain, position, previous label and label.
    """
    emissions = np.exp(np.stack([-scores, scores], axis=-1) / 2)
    factors = np.exp(transitions[:, 1:]) * emissions[:, 1:, None, :]
    forward = emissions.copy()
    backward = np.ones_like(emissions)
    for t in range(factors.shape[1]):
        forward[:, t + 1] = _normalize(
            np.einsum("ni,nij->nj", forward[:, t], factors[:, t]), -1
        )
        backward[:, -t - 2] = _normalize(
            np.einsum("nij,nj->ni", factors[:, -t - 1], backward[:, -t - 1]), -1
        )
    pairwise = forward[:, :-1, :, None] * factors * backward[:, 1:, None, :]
    return _normalize(forward * backward, -1)[..., 1], _normalize(pairwise, (-2, -1))


def _normalize(values: np.ndarray, axis: int | tuple[int, ...]) -> np.ndarray:
    return values / values.sum(axis=axis, keepdims=True)
