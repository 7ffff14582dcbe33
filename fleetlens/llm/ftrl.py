"""Sparse multinomial logistic regression, trained by follow-the-regularised-leader with elastic-net penalties.

The update is FTRL-Proximal (McMahan et al., "Ad click prediction: a view from the trenches", 2013). Shards of the
examples are trained in parallel, and their states are averaged after every pass (iterative parameter mixing).

A feature has a weight only for the classes in whose examples it occurs (Sha and Pereira's supported features), so the
state scales with the number of observed (feature, class) pairs rather than with features times classes.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, pmod, xxhash64

from fleetlens.llm.batches import concat_ranges
from fleetlens.sources.scratch import cached

SHARD_EXAMPLES = 1000


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class SparsityPattern:
    """The (feature, class) *cells* that have a weight, in CSR layout: ``bounds`` holds offsets into ``classes``."""

    bounds: np.ndarray
    classes: np.ndarray
    n_classes: int

    @property
    def features(self) -> np.ndarray:
        return np.repeat(
            np.arange(len(self.bounds) - 1, dtype=np.int32), np.diff(self.bounds)
        )


@dataclass(frozen=True)
class FtrlLearner:
    """FTRL-Proximal with per-weight learning rate ``alpha / (beta + sqrt(n))``, where ``n`` sums squared gradients."""

    alpha: float = 1.0
    beta: float = 0.05
    l1: float = 0.02
    l2: float = 0.01
    passes: int = 3

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the weights. A weight is exactly zero where the accumulated gradient satisfies ``|z| <= l1``."""
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def step(
        self,
        state: np.ndarray,
        pattern: SparsityPattern,
        features: np.ndarray,
        values: np.ndarray,
        label: int,
    ) -> None:
        """Update ``state`` in place from one example. Its two rows are ``z`` and ``n``, indexed by cell."""
        cell_counts = pattern.bounds[features + 1] - pattern.bounds[features]
        cells = concat_ranges(pattern.bounds[features], cell_counts)
        values = np.repeat(values, cell_counts)
        (z, n), classes = state.take(cells, axis=1), pattern.classes.take(cells)
        weights = self.weights(z, n)
        errors = softmax(
            np.bincount(classes, values * weights, pattern.n_classes)
        ).astype(state.dtype)
        errors[label] -= 1
        gradients = values * errors.take(classes)
        updated_n = n + gradients**2
        state[0][cells] = (
            z + gradients - (np.sqrt(updated_n) - np.sqrt(n)) / self.alpha * weights
        )
        state[1][cells] = updated_n


def _sum_shard_updates(
    learner: FtrlLearner,
    shards: DataFrame,
    pattern: SparsityPattern,
    initial_state: np.ndarray,
) -> pa.Table:
    """Train one pass on each shard from the same initial state, and sum the state deltas per ``cell``."""
    state_broadcast = shards.sparkSession.sparkContext.broadcast(
        (initial_state, vars(pattern))
    )

    def train_shard(shard: pa.Table) -> pa.Table:
        start_state, pattern_fields = state_broadcast.value
        state = start_state.copy()
        local_pattern = SparsityPattern(**pattern_fields)
        shard = shard.sort_by([("ticket", "ascending"), ("label", "ascending")])
        for features, values, label in zip(
            shard["features"], shard["values"], shard["label"].to_pylist()
        ):
            learner.step(
                state,
                local_pattern,
                features.values.to_numpy(),
                values.values.to_numpy(),
                label,
            )
        changed_cells = np.flatnonzero((state != start_state).any(axis=0))
        z, n = state[:, changed_cells] - start_state[:, changed_cells]
        return pa.table({"cell": changed_cells, "z": z, "n": n})

    shard_deltas = shards.groupBy("shard").applyInArrow(
        train_shard, "cell BIGINT, z FLOAT, n FLOAT"
    )
    total_deltas = (
        shard_deltas.groupBy("cell")
        .agg(F.sum("z").alias("z"), F.sum("n").alias("n"))
        .toArrow()
    )
    state_broadcast.destroy()
    return total_deltas


def _build_sparsity_pattern(
    examples: DataFrame, n_features: int, n_classes: int
) -> SparsityPattern:
    cells = examples.select("label", explode("features").alias("feature"))
    cells = np.sort(
        cells.selectExpr(f"feature * {n_classes}L + label AS cell")
        .distinct()
        .toArrow()["cell"]
    )
    bounds = np.searchsorted(cells, np.arange(n_features + 1) * n_classes)
    return SparsityPattern(bounds, (cells % n_classes).astype(np.int32), n_classes)


def fit(
    learner: FtrlLearner, examples: DataFrame, n_features: int, n_classes: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Train the model and return each class's non-zero features and weights. ``examples`` should be materialized.

    Each example has distinct ``features`` with their ``values``, a zero-based ``label``, and a pseudo-random
    ``ticket``. The ticket determines its shard and training order, so the result is independent of input partitioning.
    """
    n_shards = examples.count() // SHARD_EXAMPLES + 1
    pattern = _build_sparsity_pattern(examples, n_features, n_classes)
    sharded_examples = examples.withColumn(
        "shard", pmod(xxhash64("ticket"), lit(n_shards))
    )
    state = np.zeros((2, len(pattern.classes)), np.float32)
    with cached(sharded_examples.repartition(n_shards, "shard")) as shards:
        for _ in range(learner.passes):
            deltas = _sum_shard_updates(learner, shards, pattern, state)
            state[:, deltas["cell"]] += np.array([deltas["z"], deltas["n"]]) / n_shards
    weights = learner.weights(*state)
    nonzero_cells = np.flatnonzero(weights)
    nonzero_cells = nonzero_cells[
        np.argsort(pattern.classes[nonzero_cells], kind="stable")
    ]
    class_ends = np.searchsorted(
        pattern.classes[nonzero_cells], np.arange(1, n_classes)
    )
    return list(
        zip(
            np.split(pattern.features[nonzero_cells], class_ends),
            np.split(weights[nonzero_cells], class_ends),
        )
    )
