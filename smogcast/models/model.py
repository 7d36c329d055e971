"""Fitted models stored as NumPy arrays, independent of the training backend."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, fields, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from smogcast.schema import FEATURES

RIDGE = "ridge"
FOREST = "forest"
BOOSTING = "boosting"
# Listed in tie-break order for models that are equally accurate.
MODEL_KINDS = [RIDGE, FOREST, BOOSTING]

# Maximum rows and (tree, row) pairs per traversal batch, sized to fit in the CPU cache.
_TRAVERSAL_BATCH_ROWS = 2_048
_TRAVERSAL_BATCH_PAIRS = 16_384


def gather(values: np.ndarray, indices: np.ndarray, axis: int = 0) -> np.ndarray:
    """Take values at indices known to be valid. Wrap mode is much faster than bounds checking."""
    return values.take(indices, axis, mode="wrap")


def to_matrix(batch: pa.RecordBatch | pa.Table, columns: Sequence[str]) -> np.ndarray:
    """Convert numeric Arrow columns to a float64 matrix with one row per record."""
    return np.stack(
        [np.asarray(batch.column(name)) for name in columns], axis=1, dtype=float
    )


@dataclass(frozen=True, eq=False)
class Trees:
    """An ensemble of regression trees stored in flat node arrays.

    A row goes left when its `feature` is at most the `threshold`. A leaf has feature -1 and holds
    a `value`; `cover` is the total weight of the training rows that reached a node.
    """

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    cover: np.ndarray

    @staticmethod
    def from_nodes(nodes: pa.Table) -> "Trees":
        """Build the trees of one model from its rows of the `tree_nodes` table."""
        nodes = nodes.sort_by([("tree_no", "ascending"), ("node_no", "ascending")])
        columns = {name: nodes[name].to_numpy() for name in nodes.column_names}
        tree_key = columns["tree_no"].astype(np.int64) << 32

        def find_node_indices(node_no: np.ndarray) -> np.ndarray:
            indices = np.searchsorted(tree_key + columns["node_no"], tree_key + node_no)
            return np.where(node_no < 0, -1, indices)

        return Trees(
            np.flatnonzero(columns["node_no"] == 0),
            columns["feature_index"],
            columns["threshold"],
            find_node_indices(columns["left_no"]),
            find_node_indices(columns["right_no"]),
            columns["leaf_value"],
            columns["cover"],
        )

    @staticmethod
    def by_depth(
        n_trees: int,
        feature: np.ndarray,
        threshold: np.ndarray,
        value: np.ndarray,
        cover: np.ndarray,
    ) -> "Trees":
        """Build trees from nodes in breadth-first order: all roots, then each pair of children."""
        is_internal = feature >= 0
        first_child = n_trees + 2 * (is_internal.cumsum(dtype=np.int32) - 1)
        left = np.where(is_internal, first_child, -1)
        right = np.where(is_internal, first_child + 1, -1)
        return Trees(
            np.arange(n_trees), feature, threshold, left, right, value, cover * 1.0
        )

    @staticmethod
    def concat(parts: Sequence["Trees"]) -> "Trees":
        """Concatenate `parts` into one ensemble, preserving tree order."""
        offsets = np.cumsum([0, *[len(part.feature) for part in parts[:-1]]])
        shifted = [part._moved(offset) for part, offset in zip(parts, offsets)]
        return Trees(
            *[
                np.concatenate([getattr(p, f.name) for p in shifted])
                for f in fields(Trees)
            ]
        )

    def _moved(self, offset: int) -> "Trees":
        shift = np.int32(offset) * (self.feature >= 0)
        return replace(
            self,
            roots=self.roots + offset,
            left=self.left + shift,
            right=self.right + shift,
        )

    def __len__(self) -> int:
        return len(self.roots)

    def levels(self, tree_slice: slice = slice(None)) -> list[np.ndarray]:
        """Return the node indices of the selected trees grouped by depth, roots first."""
        levels = [self.roots[tree_slice]]
        while len(parents := levels[-1][self.feature[levels[-1]] >= 0]):
            levels.append(
                np.stack([self.left[parents], self.right[parents]], axis=1).ravel()
            )
        return levels

    def __getitem__(self, tree_slice: slice) -> "Trees":
        """Return the selected trees with their nodes in breadth-first order (see `by_depth`)."""
        levels = self.levels(tree_slice)
        nodes = np.concatenate(levels)
        columns = self.feature, self.threshold, self.value, self.cover
        return Trees.by_depth(len(levels[0]), *[column[nodes] for column in columns])

    def __iter__(self) -> Iterator["Trees"]:
        return (self[i : i + 1] for i in range(len(self)))

    @cached_property
    def _steps(self) -> tuple[np.ndarray, np.ndarray, int]:
        """Traversal lookup tables and depth. Leaves self-loop so all rows take equally many steps."""
        node_indices = np.arange(len(self.feature))[:, None]
        children = np.stack([self.left, self.right], axis=1)
        successors = np.where(children < 0, node_indices, children).ravel()
        return (
            self.feature.clip(0).astype(np.intp),
            successors,
            max(len(self.levels()) - 1, 1),
        )

    def _walk(self, roots: np.ndarray, x: np.ndarray) -> np.ndarray:
        feature, successors, n_steps = self._steps
        x_flat = x.ravel()
        row_offsets = np.arange(len(x)) * x.shape[1]
        node = roots[:, None]
        for _ in range(n_steps):
            feature_values = gather(x_flat, row_offsets + gather(feature, node))
            node = gather(
                successors, 2 * node + (feature_values > gather(self.threshold, node))
            )
        return node

    def leaves(self, x: np.ndarray) -> Iterator[np.ndarray]:
        """Yield, for each tree, the index of the leaf that each row of `x` reaches."""
        batches = np.array_split(x, 1 + len(x) // _TRAVERSAL_BATCH_ROWS)
        trees_per_batch = _TRAVERSAL_BATCH_PAIRS // max(len(batches[0]), 1)
        for start in range(0, len(self), trees_per_batch):
            roots = self.roots[start : start + trees_per_batch]
            yield from np.hstack([self._walk(roots, batch) for batch in batches])

    def total(self, x: np.ndarray) -> np.ndarray:
        """Sum the leaf values across all trees for each row of `x`."""
        return sum(gather(self.value, leaf) for leaf in self.leaves(x))


@dataclass(frozen=True, eq=False)
class Model:
    """A fitted model for one horizon: `weights` for ridge, `trees` for forest and boosting."""

    horizon: int
    kind: str
    intercept: float
    weights: np.ndarray | None = None
    trees: Trees | None = None
    model_id: int | None = None
    version: int | None = None

    @property
    def tree_divisor(self) -> int:
        """Divisor for the summed tree outputs: forests average them and boosted models sum them."""
        return len(self.trees) if self.kind == FOREST else 1

    def predict(self, x: np.ndarray) -> np.ndarray:
        if self.kind == RIDGE:
            return self.intercept + x @ self.weights
        return self.intercept + self.trees.total(x) / self.tree_divisor

    def to_record(self) -> dict:
        """Serialize the model to a `MODEL_SCHEMA` record."""
        record = {field.name: getattr(self, field.name) for field in fields(self)}
        trees = self.trees and {
            f.name: getattr(self.trees, f.name) for f in fields(Trees)
        }
        return record | {"features": FEATURES, "trees": trees}

    @staticmethod
    def from_record(record: pa.StructScalar) -> "Model":
        """Rebuild a model from a row of `MODEL_SCHEMA`, refusing one made for other features."""
        if record["features"].as_py() != FEATURES:
            raise ValueError(
                f"The model was fitted on other features: {record['features']}"
            )
        weights = record["weights"]
        trees = record["trees"]
        arrays = [
            np.array(trees[f.name].values) for f in fields(Trees) if trees.is_valid
        ]
        return Model(
            record["horizon"].as_py(),
            record["kind"].as_py(),
            record["intercept"].as_py(),
            np.array(weights.values) if weights.is_valid else None,
            Trees(*arrays) if arrays else None,
            record["model_id"].as_py(),
            record["version"].as_py(),
        )


class EvaluationResult(NamedTuple):
    """A model and its test set metrics."""

    model: Model
    n_test: int
    rmse: float
    mae: float
    r2: float


_INTEGERS = pa.list_(pa.int32())
_DOUBLES = pa.list_(pa.float64())
MODEL_SCHEMA = pa.schema(
    {
        "horizon": pa.int32(),
        "kind": pa.string(),
        "model_id": pa.int64(),
        "version": pa.int32(),
        "features": pa.list_(pa.string()),
        "intercept": pa.float64(),
        "weights": _DOUBLES,
        "trees": pa.struct(
            {
                "roots": _INTEGERS,
                "feature": _INTEGERS,
                "threshold": _DOUBLES,
                "left": _INTEGERS,
                "right": _INTEGERS,
                "value": _DOUBLES,
                "cover": _DOUBLES,
            }
        ),
    }
)
