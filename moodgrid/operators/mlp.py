"""A small feed-forward regression network as a Spark ML estimator.

The network maps a feature vector to one value with a sigmoid on every layer,
the output included, and is fitted by minimising mean squared error with
full-batch L-BFGS. Training rows never leave the executors: every loss and
gradient evaluation is one Spark job in which each partition runs the forward
and backward pass on its rows with NumPy and returns one partial sum; the
driver only adds those partial sums (one per partition) and updates the few
hundred weights. The input is persisted for the duration of the fit.

Scoring runs the forward pass as a pandas UDF on Arrow batches. Written as
Spark column expressions (one per unit) the pass compiles into one generated
method far above the JVM's JIT size limit and runs interpreted, several times
slower than the vectorised NumPy pass.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasMaxIter, HasPredictionCol, HasSeed, HasTol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql import types as T

log = logging.getLogger("moodgrid")

GRADIENT_SCHEMA = T.StructType(
    [
        T.StructField("rows", T.LongType()),
        T.StructField("loss", T.DoubleType()),
        T.StructField("grad", T.ArrayType(T.DoubleType())),
    ]
)


# ---------------------------------------------------------------- network maths


def weight_count(layers: Sequence[int]) -> int:
    return sum((a + 1) * b for a, b in zip(layers[:-1], layers[1:]))


def unpack(layers: Sequence[int], flat: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Split a flat parameter vector into (W, b) per layer; W has shape (out, in)."""
    out, pos = [], 0
    for a, b in zip(layers[:-1], layers[1:]):
        w = flat[pos : pos + a * b].reshape(b, a)
        pos += a * b
        bias = flat[pos : pos + b]
        pos += b
        out.append((w, bias))
    return out


def initial_weights(layers: Sequence[int], seed: int) -> np.ndarray:
    """Uniform Glorot initialisation, repeatable for a seed."""
    rng = np.random.default_rng(seed)
    parts = []
    for a, b in zip(layers[:-1], layers[1:]):
        limit = math.sqrt(6.0 / (a + b))
        parts.append(rng.uniform(-limit, limit, size=a * b))
        parts.append(np.zeros(b))
    return np.concatenate(parts)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-z))


def forward(layers: Sequence[int], flat: np.ndarray, x: np.ndarray) -> np.ndarray:
    a = x
    for w, b in unpack(layers, flat):
        a = _sigmoid(a @ w.T + b)
    return a


def loss_and_gradient(layers: Sequence[int], flat: np.ndarray, x: np.ndarray, y: np.ndarray) -> tuple[float, np.ndarray]:
    """Sum over rows of half the squared error of the first output, and its gradient."""
    params = unpack(layers, flat)
    acts = [x]
    for w, b in params:
        acts.append(_sigmoid(acts[-1] @ w.T + b))
    out = acts[-1][:, 0]
    err = out - y
    loss = 0.5 * float(np.dot(err, err))
    delta = np.zeros_like(acts[-1])
    delta[:, 0] = err
    delta = delta * acts[-1] * (1.0 - acts[-1])
    grads = []
    for i in range(len(params) - 1, -1, -1):
        w, _ = params[i]
        grads.append((delta.T @ acts[i], delta.sum(axis=0)))
        if i > 0:
            delta = (delta @ w) * acts[i] * (1.0 - acts[i])
    grads.reverse()
    return loss, np.concatenate([np.concatenate([gw.ravel(), gb]) for gw, gb in grads])


# ---------------------------------------------------------------- distributed objective


def _partition_gradient(layers: list[int], flat: np.ndarray):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, loss, grad = 0, 0.0, np.zeros_like(flat)
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.vstack(pdf["x"].to_numpy()).astype(float)
            y = pdf["y"].to_numpy(dtype=float)
            l, g = loss_and_gradient(layers, flat, x, y)
            rows += len(y)
            loss += l
            grad += g
        yield pd.DataFrame({"rows": [rows], "loss": [loss], "grad": [grad.tolist()]})

    return run


def distributed_objective(data: DataFrame, layers: list[int]):
    """f(w) -> (mean loss, mean gradient) over ``data`` (columns x: array<double>, y: double)."""

    def f(flat: np.ndarray) -> tuple[float, np.ndarray]:
        parts = data.mapInPandas(_partition_gradient(layers, flat), GRADIENT_SCHEMA).collect()
        rows = sum(p["rows"] for p in parts)
        if rows == 0:
            raise ValueError("no training rows")
        loss = sum(p["loss"] for p in parts) / rows
        grad = np.sum([np.asarray(p["grad"]) for p in parts if p["rows"]], axis=0) / rows
        return loss, grad

    return f


def lbfgs(f, x0: np.ndarray, max_iter: int, tol: float, history: int = 10, window: int = 10) -> tuple[np.ndarray, float, int]:
    """Minimise ``f`` with L-BFGS and a backtracking line search.

    Stops when the objective improved by less than ``tol`` (relative) over the
    last ``window`` iterations, when the gradient vanishes, when no step
    decreases the objective, or after ``max_iter`` iterations.
    """
    x = x0.copy()
    fx, g = f(x)
    values = [fx]
    s_hist: list[np.ndarray] = []
    y_hist: list[np.ndarray] = []
    it = 0
    for it in range(1, max_iter + 1):
        q = g.copy()
        alphas = []
        for s, yv in zip(reversed(s_hist), reversed(y_hist)):
            rho = 1.0 / float(np.dot(yv, s))
            a = rho * float(np.dot(s, q))
            alphas.append((rho, a, s, yv))
            q -= a * yv
        if y_hist:
            gamma = float(np.dot(s_hist[-1], y_hist[-1]) / np.dot(y_hist[-1], y_hist[-1]))
        else:
            gamma = 1.0 / max(float(np.linalg.norm(g)), 1e-12)
        r = gamma * q
        for rho, a, s, yv in reversed(alphas):
            b = rho * float(np.dot(yv, r))
            r += s * (a - b)
        direction = -r
        slope = float(np.dot(g, direction))
        if slope >= 0:
            direction, slope = -g, -float(np.dot(g, g))
            s_hist.clear()
            y_hist.clear()
        step, accepted = 1.0, False
        for _ in range(20):
            x_new = x + step * direction
            f_new, g_new = f(x_new)
            if np.isfinite(f_new) and f_new <= fx + 1e-4 * step * slope:
                accepted = True
                break
            step *= 0.5
        if not accepted:
            break
        s, yv = x_new - x, g_new - g
        if float(np.dot(s, yv)) > 1e-12:
            s_hist.append(s)
            y_hist.append(yv)
            if len(s_hist) > history:
                s_hist.pop(0)
                y_hist.pop(0)
        x, fx, g = x_new, f_new, g_new
        values.append(fx)
        if len(values) > window:
            before = values[-window - 1]
            if (before - fx) / max(abs(before), abs(fx), 1e-12) < tol:
                break
        if float(np.linalg.norm(g)) < 1e-10:
            break
    return x, fx, it


# ---------------------------------------------------------------- Spark expressions


def network_udf(layers: Sequence[int], flat: Sequence[float]):
    """Vectorised forward pass as a pandas UDF over a struct of the input columns."""
    sizes = list(layers)
    weights = np.asarray(flat, dtype=float)

    @pandas_udf("double")
    def run(x: pd.DataFrame) -> pd.Series:
        return pd.Series(forward(sizes, weights, x.to_numpy(dtype=float))[:, 0])

    return run


def apply_network(df: DataFrame, layers: Sequence[int], flat: Sequence[float], inputs: list[Column], output_col: str) -> DataFrame:
    """Add ``output_col``: the network's first output for the given input columns.

    Rows are handed to NumPy in Arrow batches; a row with a null input gives null.
    """
    return df.withColumn(output_col, network_udf(layers, flat)(F.struct(*[c.cast("double") for c in inputs])))


# ---------------------------------------------------------------- ML stages


class _NetworkParams(HasFeaturesCol, HasLabelCol, HasPredictionCol):
    layers = Param(Params._dummy(), "layers", "layer sizes, input first", TypeConverters.toListInt)


class RegressionNetwork(Estimator, _NetworkParams, HasMaxIter, HasTol, HasSeed, DefaultParamsReadable, DefaultParamsWritable):
    """Fits a sigmoid feed-forward network from a vector column to a numeric label."""

    def __init__(self, featuresCol: str = "input", labelCol: str = "label", predictionCol: str = "prediction",
                 layers: Sequence[int] = (3, 10, 10, 10, 1), maxIter: int = 100, tol: float = 1e-4, seed: int = 42):
        super().__init__()
        self._setDefault(featuresCol="input", labelCol="label", predictionCol="prediction",
                         layers=[3, 10, 10, 10, 1], maxIter=100, tol=1e-4, seed=42)
        self._set(featuresCol=featuresCol, labelCol=labelCol, predictionCol=predictionCol,
                  layers=list(layers), maxIter=maxIter, tol=tol, seed=seed)

    def _fit(self, dataset: DataFrame) -> RegressionNetworkModel:
        layers = self.getOrDefault(self.layers)
        data = dataset.select(
            vector_to_array(F.col(self.getFeaturesCol())).alias("x"),
            F.col(self.getLabelCol()).cast("double").alias("y"),
        ).where(F.col("y").isNotNull())
        data = data.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            stats = data.agg(F.count(F.lit(1)).alias("n"), F.avg("y").alias("mean")).first()
            if not stats["n"]:
                raise ValueError("no training rows with a label")
            flat = initial_weights(layers, self.getOrDefault(self.seed))
            # Start the output unit at the label mean so the fit begins at the mean predictor.
            mean = min(max(float(stats["mean"]), 1e-6), 1 - 1e-6)
            flat[-1] = math.log(mean / (1 - mean))
            flat, loss, iters = lbfgs(distributed_objective(data, layers), flat,
                                      self.getOrDefault(self.maxIter), self.getOrDefault(self.tol))
        finally:
            data.unpersist()
        log.info("network %s fitted on %s rows: %s iterations, mean half squared error %.6g", layers, stats["n"], iters, loss)
        model = RegressionNetworkModel(
            featuresCol=self.getFeaturesCol(), predictionCol=self.getPredictionCol(), layers=layers,
            weights=[float(v) for v in flat],
        )
        model._set(iterations=iters, trainingLoss=float(loss), trainingRows=int(stats["n"]))
        return model


class RegressionNetworkModel(Model, _NetworkParams, DefaultParamsReadable, DefaultParamsWritable):
    """A fitted network: layer sizes and flat weights (per layer W row-major, then b)."""

    weights = Param(Params._dummy(), "weights", "flat weights", TypeConverters.toListFloat)
    iterations = Param(Params._dummy(), "iterations", "optimiser iterations used", TypeConverters.toInt)
    trainingLoss = Param(Params._dummy(), "trainingLoss", "final mean half squared error", TypeConverters.toFloat)
    trainingRows = Param(Params._dummy(), "trainingRows", "rows fitted on", TypeConverters.toInt)

    def __init__(self, featuresCol: str = "input", predictionCol: str = "prediction",
                 layers: Sequence[int] = (3, 10, 10, 10, 1), weights: Sequence[float] | None = None):
        super().__init__()
        self._setDefault(featuresCol="input", predictionCol="prediction", layers=[3, 10, 10, 10, 1],
                         iterations=0, trainingLoss=float("nan"), trainingRows=0)
        self._set(featuresCol=featuresCol, predictionCol=predictionCol, layers=list(layers))
        if weights is not None:
            if len(weights) != weight_count(layers):
                raise ValueError(f"layers {list(layers)} need {weight_count(layers)} weights, got {len(weights)}")
            self._set(weights=list(weights))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        layers = self.getOrDefault(self.layers)
        arr = vector_to_array(F.col(self.getFeaturesCol()))
        inputs = [arr.getItem(i) for i in range(layers[0])]
        return apply_network(dataset, layers, self.getOrDefault(self.weights), inputs, self.getPredictionCol())
