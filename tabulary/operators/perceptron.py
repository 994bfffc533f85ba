"""Perceptron network trained over packed rows.

Spark ML's trainer multiplies feature vectors in double precision and reads
the training rows more than twice in each iteration. Here the rows are packed
once (a feature that is only 0 or 1 within a block takes one bit, any other
four bytes) and kept by Spark. Each pass sums loss and gradient over the
blocks on the executors; only these sums reach the driver.
"""

from __future__ import annotations

import math
import pickle
from collections import deque
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.classification import MultilayerPerceptronClassificationModel, MultilayerPerceptronClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows multiplied at a time, so that their features and activations stay in the processor's cache.
BLOCK_ROWS = 1024
#: Partitions that one task of a pass reads at most; a task's own costs then weigh little and its size stays bounded.
TASK_PARTITIONS = 8
#: Larger features saturate the hidden units alike; their sums must stay within single precision.
LARGEST = 1e30
#: Input beyond which a hidden unit counts as saturated; smaller activations would be subnormal numbers, which multiply slowly.
SATURATION = 30.0
#: Earlier steps from which L-BFGS estimates the curvature.
CORRECTIONS = 10
#: A step must lower the loss by this share of what the slope promises, and flatten the slope to the second share.
DECREASE, FLATTENING = 1e-4, 0.9
#: Steps tried along one direction.
TRIALS = 20

Loss = Callable[[np.ndarray], tuple[float, np.ndarray]]


class PackedPerceptronClassifier(MultilayerPerceptronClassifier):
    """Spark ML's perceptron network with a trainer over packed rows.

    Parameters, first weights, loss and the kind of model are Spark ML's. The
    model has no summary of its training rows.
    """

    def _fit(self, dataset: DataFrame) -> MultilayerPerceptronClassificationModel:
        if self.getSolver() != "l-bfgs":
            return super()._fit(dataset)
        layers = self.getLayers()
        rows = dataset.select(
            F.col(f"`{self.getLabelCol()}`").cast("double").alias("label"),
            vector_to_array(F.col(self.getFeaturesCol())).alias("features"),
        )
        packed = rows.mapInArrow(_pack(layers), "block binary").rdd.map(lambda row: pickle.loads(row.block))
        packed.persist(StorageLevel.MEMORY_AND_DISK)
        partitions = packed.getNumPartitions()
        tasks = max(math.ceil(partitions / TASK_PARTITIONS), dataset.sparkSession.sparkContext.defaultParallelism)
        blocks = packed.coalesce(tasks) if tasks < partitions else packed

        def loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
            n, total, slope = blocks.mapPartitions(_sums(weights, layers)).reduce(_add)
            if n == 0:
                raise ValueError("there are no rows to train on")
            return total / n, slope / n

        try:
            weights = minimize(loss, self._untrained(dataset).weights.toArray(), self.getMaxIter(), self.getTol())
        finally:
            packed.unpersist()
        return self._untrained(dataset, weights)

    def _untrained(self, dataset: DataFrame, weights: np.ndarray | None = None) -> MultilayerPerceptronClassificationModel:
        """The model before any iteration: with ``weights``, or with those that training starts from."""
        start = self.copy({self.maxIter: 0})
        if weights is not None:
            start.setInitialWeights(Vectors.dense(weights))
        row = (0.0, Vectors.sparse(self.getLayers()[0], {}))
        one = dataset.sparkSession.createDataFrame([row], [self.getLabelCol(), self.getFeaturesCol()])
        model = MultilayerPerceptronClassifier._fit(start, one)
        if not self.isSet(self.initialWeights):
            model.clear(model.initialWeights)
        return self._copyValues(model)


def _pack(layers: list[int]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Blocks of (binary features, their bits, other features, labels), features by rows."""
    width, classes = layers[0], layers[-1]

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch["label"].to_numpy(zero_copy_only=False)
            features = batch["features"].flatten().to_numpy(zero_copy_only=False).reshape(len(labels), width)
            if not np.isin(labels, np.arange(classes)).all():
                raise ValueError(f"labels must be whole numbers from 0 to {classes - 1}")
            if not np.isfinite(features).all():
                raise ValueError("features must be finite")
            blocks = []
            for i in range(0, len(labels), BLOCK_ROWS):
                x = np.clip(features[i : i + BLOCK_ROWS].T, -LARGEST, LARGEST).astype(np.float32)
                binary = ((x == 0) | (x == 1)).all(axis=1)
                bits = np.packbits(x[binary].astype(bool), axis=1)
                blocks.append(pickle.dumps((binary, bits, x[~binary], labels[i : i + BLOCK_ROWS].astype(np.int32))))
            yield pa.RecordBatch.from_arrays([pa.array(blocks, pa.binary())], ["block"])

    return pack


def _sums(weights: np.ndarray, layers: list[int]) -> Callable[[Iterable[tuple]], Iterator[tuple[int, float, np.ndarray]]]:
    """Rows, summed cross-entropy and summed gradient of the blocks of one task."""

    def sums(blocks: Iterable[tuple]) -> Iterator[tuple[int, float, np.ndarray]]:
        matrices = _matrices(weights.astype(np.float32), layers)
        n, total, slope = 0, 0.0, np.zeros(len(weights))
        for binary, bits, others, labels in blocks:
            x = np.empty((layers[0], len(labels)), np.float32)
            x[binary] = np.unpackbits(bits, axis=1, count=len(labels))
            x[~binary] = others
            total += _backpropagate(matrices, x, labels, _matrices(slope, layers))
            n += len(labels)
        yield n, total, slope

    return sums


def _matrices(weights: np.ndarray, layers: list[int]) -> list[np.ndarray]:
    """Views of each layer's weights, inputs by outputs with the intercepts as last row, as Spark ML stores them."""
    out, first = [], 0
    for inputs, outputs in zip(layers, layers[1:]):
        out.append(weights[first : first + (inputs + 1) * outputs].reshape(inputs + 1, outputs))
        first += (inputs + 1) * outputs
    return out


def _backpropagate(matrices: list[np.ndarray], x: np.ndarray, labels: np.ndarray, slopes: list[np.ndarray]) -> float:
    """Summed cross-entropy of a block; its gradient is added to ``slopes``."""
    inputs = [x]
    for m in matrices[:-1]:
        z = m[:-1].T @ inputs[-1]
        z += m[-1][:, None]
        np.clip(z, -SATURATION, SATURATION, out=z)
        np.exp(np.negative(z, out=z), out=z)
        z += 1
        inputs.append(np.reciprocal(z, out=z))
    scores = matrices[-1][:-1].T @ inputs[-1] + matrices[-1][-1][:, None]
    scores -= scores.max(axis=0)
    rows = np.arange(len(labels))
    error = np.exp(scores)
    norm = error.sum(axis=0)
    loss = float((np.log(norm) - scores[labels, rows]).sum(dtype=np.float64))
    error /= norm
    error[labels, rows] -= 1
    for k in range(len(matrices) - 1, -1, -1):
        slopes[k][:-1] += inputs[k] @ error.T
        slopes[k][-1] += error.sum(axis=1)
        if k:
            error = matrices[k][:-1] @ error
            error *= inputs[k]
            error *= np.subtract(1, inputs[k], out=inputs[k])
    return loss


def _add(a: tuple[int, float, np.ndarray], b: tuple[int, float, np.ndarray]) -> tuple[int, float, np.ndarray]:
    return a[0] + b[0], a[1] + b[1], a[2] + b[2]


def minimize(loss: Loss, weights: np.ndarray, max_iter: int, tol: float) -> np.ndarray:
    """Weights after at most ``max_iter`` L-BFGS iterations.

    Ends earlier once the last iterations lower the loss by no more than
    ``tol`` of its first value, or the gradient vanishes.
    """
    value, slope = loss(weights)
    first, recent, steps = value, deque([value], maxlen=CORRECTIONS), deque(maxlen=CORRECTIONS)
    for _ in range(max_iter):
        if np.linalg.norm(slope) <= max(tol * value, 1e-8):
            break
        direction = _direction(slope, steps)
        found = _search(loss, weights, value, slope, direction, 1.0 if steps else 1 / np.linalg.norm(slope))
        if found is None and steps:
            steps.clear()
            found = _search(loss, weights, value, slope, -slope, 1 / np.linalg.norm(slope))
        if found is None:
            break
        moved, value, new_slope = found
        if (moved - weights) @ (new_slope - slope) > 0:
            steps.append((moved - weights, new_slope - slope))
        weights, slope = moved, new_slope
        if len(recent) > 1 and max(recent) - value <= tol * first:
            break
        recent.append(value)
    return weights


def _direction(slope: np.ndarray, steps: deque) -> np.ndarray:
    """Descent direction by the two-loop recursion over earlier steps and their changes of the gradient."""
    out, shares = -slope, []
    for moved, change in reversed(steps):
        shares.append((moved @ out) / (moved @ change))
        out = out - shares[-1] * change
    if steps:
        moved, change = steps[-1]
        out = out * ((moved @ change) / (change @ change))
    for (moved, change), share in zip(steps, reversed(shares)):
        out = out + (share - (change @ out) / (moved @ change)) * moved
    return out


def _search(
    loss: Loss, weights: np.ndarray, value: float, slope: np.ndarray, direction: np.ndarray, step: float
) -> tuple[np.ndarray, float, np.ndarray] | None:
    """Weights, loss and gradient after a step along ``direction`` that lowers the loss enough, or None."""
    steepness = slope @ direction
    low, high, best = (0.0, value, steepness), None, None
    for _ in range(TRIALS):
        moved = weights + step * direction
        new_value, new_slope = loss(moved)
        here = (step, new_value, new_slope @ direction)
        if not new_value <= value + DECREASE * step * steepness:
            high = here
        else:
            if best is None or new_value < best[1]:
                best = moved, new_value, new_slope
            if here[2] >= FLATTENING * steepness:
                return best
            low = here
        step = 4 * step if high is None else _between(low, high)
    return best


def _between(low: tuple[float, float, float], high: tuple[float, float, float]) -> float:
    """The minimum of the cubic through two steps' losses and slopes, kept off both ends."""
    (a, f, s), (b, g, t) = low, high
    with np.errstate(all="ignore"):
        d = s + t - 3 * (f - g) / (a - b)
        root = np.sqrt(d * d - s * t)
        share = 1 - (t + root - d) / (t - s + 2 * root)
    return a + (b - a) * (min(max(share, 0.1), 0.9) if np.isfinite(share) else 0.5)
