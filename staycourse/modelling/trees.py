"""Tree ensembles stored as node tables and evaluated on columnar batches inside Spark tasks.

Scores are computed with NumPy because the same trees written as CASE expressions compile to one method that
is too large for the JVM to optimise, and run several times slower.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from functools import cache, cached_property
from typing import NamedTuple

import numpy as np

from staycourse.columns import MODULE_PREFIX

Batch = Mapping[str, np.ndarray]

# Up to this depth, Shapley values are precomputed for every combination of split decisions on a path.
_MAX_LOOKUP_DEPTH = 8
_QUADRATURES = {size: np.polynomial.legendre.leggauss(size) for size in range(1, 33)}


class Node(NamedTuple):
    tree_no: int
    node_no: int
    left_no: int
    right_no: int
    feature: str
    split_value: float
    missing_left: bool
    leaf_value: float
    cover: int


class _Leaf(NamedTuple):
    """A leaf's value and, for each ancestor, the branch that leads to it and that branch's fraction of the cover."""

    value: float
    turns: tuple[tuple[bool, float], ...]


def _get_input_name(feature: str) -> str:
    return "code_module" if feature.startswith(MODULE_PREFIX) else feature


def _compute_path_shapley_values(
    path: tuple[Node, ...], leaves: list[_Leaf], left_masks: list[np.ndarray]
) -> dict[str, np.ndarray]:
    """Compute the exact Shapley values that one path's leaves contribute to the inputs on that path.

    A leaf's expected contribution is a product with one factor per feature: whether the row follows the path
    if the feature is known, otherwise the fraction of training rows that did. A Shapley value of such a game
    is the integral of a polynomial (Owen, 1972), so Gauss-Legendre quadrature is exact with only a few points.
    """
    points, weights = _QUADRATURES[(len(path) + 1) // 2]
    p_known = (points[:, None] + 1) / 2
    shapley_values = defaultdict(float)
    for leaf in leaves:
        on_path, fractions = defaultdict(lambda: 1.0), defaultdict(lambda: 1.0)
        for node, left_mask, (is_left, cover_fraction) in zip(
            path, left_masks, leaf.turns
        ):
            on_path[node.feature] = on_path[node.feature] * (left_mask == is_left)
            fractions[node.feature] *= cover_fraction
        factors = {
            feature: p_known * on_path[feature] + (1 - p_known) * fractions[feature]
            for feature in fractions
        }
        expected = leaf.value * np.prod(list(factors.values()), axis=0)
        for feature, factor in factors.items():
            shapley_values[_get_input_name(feature)] += (
                on_path[feature] - fractions[feature]
            ) * (weights / 2 @ (expected / factor))
    return shapley_values


class TreeEnsemble:
    """An ensemble whose leaf values sum to a margin: log-odds for boosted trees, a probability for a random forest.

    A batch holds one array per input, with NaN for null and the module encoded as its index in ``modules``.
    """

    def __init__(self, nodes: Iterable[Iterable], algorithm: str = "boosted_trees"):
        self.nodes = sorted(Node(*node) for node in nodes)
        self.algorithm = algorithm
        self.margin_is_log_odds = algorithm != "random_forest"
        self._trees: dict[int, dict[int, Node]] = {}
        for node in self.nodes:
            self._trees.setdefault(node.tree_no, {})[node.node_no] = node
        split_features = sorted(
            {node.feature for node in self.nodes if node.left_no != -1}
        )
        self.modules = [
            name.removeprefix(MODULE_PREFIX)
            for name in split_features
            if name.startswith(MODULE_PREFIX)
        ]
        self.inputs = sorted({"code_module", *map(_get_input_name, split_features)})

    def parameters(self) -> dict:
        return {"algorithm": self.algorithm, "nodes": self.nodes}

    @property
    def tree_count(self) -> int:
        return len(self._trees)

    @property
    def depth(self) -> int:
        return max(map(len, self._paths()), default=0)

    @property
    def base_value(self) -> float:
        """The mean margin of the training rows."""
        leaves = (leaf for leaves in self._paths().values() for leaf in leaves)
        return float(
            sum(
                leaf.value * np.prod([fraction for _, fraction in leaf.turns])
                for leaf in leaves
            )
        )

    def _paths(self) -> dict[tuple[Node, ...], list[_Leaf]]:
        def traverse(
            tree: dict[int, Node], node: Node, path: tuple, branches: tuple
        ) -> Iterator[tuple]:
            if node.left_no == -1:
                yield path, _Leaf(node.leaf_value, branches)
                return
            for is_left, child in (
                (True, tree[node.left_no]),
                (False, tree[node.right_no]),
            ):
                yield from traverse(
                    tree,
                    child,
                    (*path, node),
                    (*branches, (is_left, child.cover / node.cover)),
                )

        paths = defaultdict(list)
        for tree in self._trees.values():
            for path, leaf in traverse(tree, tree[0], (), ()):
                paths[path].append(leaf)
        return paths

    @cached_property
    def _effect_tables(self) -> list[tuple]:
        def build_lookup_table(
            path: tuple[Node, ...], leaves: list[_Leaf]
        ) -> dict | None:
            if len(path) > _MAX_LOOKUP_DEPTH:
                return None
            bitmasks = np.arange(2 ** len(path))
            return _compute_path_shapley_values(
                path, leaves, [(bitmasks >> bit) & 1 for bit in range(len(path))]
            )

        return [
            (path, leaves, build_lookup_table(path, leaves))
            for path, leaves in self._paths().items()
            if path
        ]

    def _router(self, batch: Batch):
        """Return a function that maps a node to a mask of the rows that go left. Repeated splits are cached."""

        @cache
        def evaluate_split(
            feature: str, split_value: float, missing_left: bool
        ) -> np.ndarray:
            values = batch[_get_input_name(feature)]
            if feature.startswith(MODULE_PREFIX):
                values = values == self.modules.index(
                    feature.removeprefix(MODULE_PREFIX)
                )
            return (
                ~(values >= split_value) if missing_left else values < split_value
            ).view(np.uint8)

        return lambda node: evaluate_split(
            node.feature, node.split_value, node.missing_left
        )

    def margins(self, batch: Batch) -> np.ndarray:
        get_left_mask = self._router(batch)

        def find_leaf_index(tree: dict[int, Node], node: Node, index_type: type):
            if node.left_no == -1:
                return index_type(node.node_no)
            left, right = (
                find_leaf_index(tree, tree[child], index_type)
                for child in (node.left_no, node.right_no)
            )
            return right ^ (get_left_mask(node) * (left ^ right))

        total = np.zeros(len(batch["code_module"]))
        for tree in self._trees.values():
            leaf_values = np.zeros(max(tree) + 1)
            leaf_values[list(tree)] = [node.leaf_value for node in tree.values()]
            total += leaf_values.take(
                find_leaf_index(tree, tree[0], np.min_scalar_type(max(tree)).type)
            )
        return total

    def effects(self, batch: Batch) -> dict[str, np.ndarray]:
        """Return the Shapley values for each input. Together with `base_value`, they sum to the margin."""
        get_left_mask = self._router(batch)
        shapley_values = {
            name: np.zeros(len(batch["code_module"])) for name in self.inputs
        }
        for path, leaves, lookup_table in self._effect_tables:
            left_masks = [get_left_mask(node) for node in path]
            if lookup_table is None:
                contributions = _compute_path_shapley_values(path, leaves, left_masks)
            else:
                bitmasks = sum(
                    left_mask << bit for bit, left_mask in enumerate(left_masks)
                ).astype(np.intp)
                contributions = {
                    name: values.take(bitmasks) for name, values in lookup_table.items()
                }
            for name, contribution in contributions.items():
                shapley_values[name] += contribution
        return shapley_values
