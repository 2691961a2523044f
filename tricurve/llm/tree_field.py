"""Exact inference and training for a binary conditional random field (CRF) on a forest."""

from dataclasses import dataclass

import numpy as np

from tricurve.llm.fitting import logistic, minimise

_MAX_ITERATIONS = 150


class Forest:
    """Trees stored in a single ``parents`` array, with -1 for roots. All trees are traversed together by level."""

    def __init__(self, parents: np.ndarray):
        self.parents, self.is_root = parents, parents < 0
        self.root, depths = np.where(self.is_root, np.arange(len(parents)), parents), (
            ~self.is_root
        ).astype(np.int64)
        while not self.is_root[self.root].all():
            self.root, depths = self.root[self.root], depths + depths[self.root]
        order = np.argsort(depths, kind="stable")
        self.levels = np.split(order, np.flatnonzero(np.diff(depths[order])) + 1)[1:]

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        sums = values.astype(np.float64)
        for level in reversed(self.levels):
            np.add.at(sums, self.parents[level], sums[level])
        return sums

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its ancestors."""
        sums = values.astype(np.float64)
        for level in self.levels:
            sums[level] += sums[self.parents[level]]
        return sums

    def nearest(self, is_marked: np.ndarray) -> np.ndarray:
        """Return each node's nearest marked ancestor (including itself), falling back to its root."""
        ancestors = np.arange(len(is_marked))
        for level in self.levels:
            ancestors[level] = np.where(
                is_marked[level], level, ancestors[self.parents[level]]
            )
        return ancestors

    def best(self, scores: np.ndarray) -> np.ndarray:
        """Return a mask selecting the node with the highest positive score in each tree. Ties go to the last node."""
        order = np.lexsort((scores, self.root))
        is_best = np.zeros(len(scores), bool)
        is_best[order[np.diff(self.root[order], append=-1) != 0]] = True
        return is_best & (scores > 0)


def sum_product(
    forest: Forest, logits: np.ndarray, potentials: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the marginals of label 1, its conditionals indexed ``[node, parent label]``, and the log partition.

    ``logits`` holds the unary log-odds, and ``potentials[node, a, b]`` is the log potential of label ``b`` given
    parent label ``a``. Belief propagation passes messages up from the leaves, then beliefs down from the roots.
    """
    inside = np.column_stack([np.zeros_like(logits), logits])
    conditionals = np.zeros_like(inside)
    for level in reversed(forest.levels):
        joint = potentials[level] + inside[level, None, :]
        conditionals[level] = logistic(joint[..., 1] - joint[..., 0])
        np.add.at(
            inside, forest.parents[level], np.logaddexp(joint[..., 0], joint[..., 1])
        )

    marginals = logistic(inside[:, 1] - inside[:, 0])
    for level in forest.levels:
        p_parent = marginals[forest.parents[level]]
        marginals[level] = (1 - p_parent) * conditionals[
            level, 0
        ] + p_parent * conditionals[level, 1]
    return marginals, conditionals, np.logaddexp(*inside[forest.is_root].T).sum()


@dataclass(frozen=True)
class TreeCRF:
    """CRF parameters: node feature weights and a 2 x 2 table of parent-child potentials per child node type."""

    weights: np.ndarray
    potentials: np.ndarray

    def chances(
        self, forest: Forest, features: np.ndarray, node_types: np.ndarray
    ) -> np.ndarray:
        """Return each node's marginal probability of label 1."""
        return sum_product(
            forest, features @ self.weights, self.potentials[node_types]
        )[0]


def fit_tree_crf(
    forest: Forest,
    features: np.ndarray,
    node_types: np.ndarray,
    labels: np.ndarray,
    prior: TreeCRF,
    ridge: float = 2.0,
) -> TreeCRF:
    """Fit a CRF to ``labels`` by maximum likelihood, with a ``ridge`` penalty on the distance from ``prior``."""
    children = np.flatnonzero(~forest.is_root)
    parents = forest.parents[children]
    type_one_hot = np.eye(len(prior.potentials))[node_types[children]].T
    observed = (
        type_one_hot @ np.eye(4)[2 * labels[parents] + labels[children]]
    ).ravel()
    initial_params = np.append(prior.weights, prior.potentials)
    num_weights = len(prior.weights)

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ params[:num_weights]
        delta = params - initial_params
        marginals, conditionals, log_z = sum_product(
            forest, logits, params[num_weights:].reshape(-1, 2, 2)[node_types]
        )
        p_parent = np.column_stack([1 - marginals[parents], marginals[parents]])
        p_child = conditionals[children]
        expected = type_one_hot @ np.stack(
            [p_parent * (1 - p_child), p_parent * p_child], axis=2
        ).reshape(-1, 4)
        loss = (
            log_z
            - logits @ labels
            - params[num_weights:] @ observed
            + ridge * (delta @ delta) / 2
        )
        return (
            loss,
            np.append((marginals - labels) @ features, expected.ravel() - observed)
            + ridge * delta,
        )

    fitted_params = minimise(loss_and_gradient, initial_params, _MAX_ITERATIONS)
    return TreeCRF(
        fitted_params[:num_weights], fitted_params[num_weights:].reshape(-1, 2, 2)
    )
