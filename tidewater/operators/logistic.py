"""Class-weighted, L2-regularised logistic regression trained by mini-batch descent
over sparse feature rows, with a choice of update rule.

Spark does the data work of every step: each partition scores its documents of the
batch against the current weights and sums their weighted gradient. The driver keeps
only the weight vector and optimiser state (one number per feature), adds up one
partial gradient per partition and applies the update.

Mini-batches do not depend on the weights, so all of them are drawn in one pass: each
row is tested against every step's seeded hash and the rows of all batches are cached
together. Steps then read that small cached frame instead of rescanning the data.

Step ``i`` keeps each row with probability ``batch / n`` under seed ``1 + i``. With
``z = w.x``, class weight ``c`` and ``B`` rows in the batch::

    cost = sum(c * (ln(1 + e^z) - y z)) / B + l2 * |w|^2
    g    = sum(c * (sigmoid(z) - y) x) / B + 2 l2 w

The intercept is the last weight and is regularised like the others. Training stops
after the update of the first step whose cost differs from the previous one (0 at
the start) by less than ``tol``; an empty batch is skipped.
"""

from __future__ import annotations

import logging
import sys
import time
from dataclasses import dataclass, field

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.columns import stable_uniform

# The step function runs in Python workers; shipping this module by value lets them
# run it without the package installed on every node.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

log = logging.getLogger(__name__)

OPTIMIZERS = ("sgd", "momentum", "nesterov", "adam", "adagrad", "rmsprop")


@dataclass
class LogisticFit:
    """Trained weights (intercept last), the steps taken with the cost of each, and
    whether training ended because the cost had settled."""

    weights: np.ndarray
    costs: list[float] = field(default_factory=list)
    steps: list[int] = field(default_factory=list)
    settled: bool = False


class _Optimizer:
    """The update rules. ``beta`` is the momentum or first-moment factor, ``beta2`` the
    second-moment factor of Adam."""

    def __init__(self, kind: str, d: int, lr: float, beta: float, beta2: float, eps: float, adam_v0: float):
        if kind not in OPTIMIZERS:
            raise ValueError(f"unknown optimizer {kind!r}")
        self.kind, self.lr, self.beta, self.beta2, self.eps = kind, lr, beta, beta2, eps
        self.m = np.zeros(d)
        self.p = np.zeros(d)
        self.v = np.full(d, float(adam_v0))
        self.g2 = np.zeros(d)

    def step(self, w: np.ndarray, g: np.ndarray, i: int) -> np.ndarray:
        """New weights after step ``i`` (from 0) with gradient ``g``."""
        lr, b = self.lr, self.beta
        if self.kind == "sgd":
            return w - lr * g
        if self.kind == "momentum":
            self.m = b * self.m + lr * g
            return w - self.m
        if self.kind == "nesterov":
            # As specified: the step uses the momentum of two steps back.
            w = w - (b * self.p + lr * g)
            self.p = self.m
            self.m = b * self.m + lr * g
            return w
        if self.kind == "adam":
            self.m = b * self.m + (1 - b) * g
            self.v = self.beta2 * self.v + (1 - self.beta2) * g * g
            m_hat = self.m / (1 - b ** (i + 1))
            v_hat = self.v / (1 - self.beta2 ** (i + 1))
            return w - lr * m_hat / (np.sqrt(v_hat) + self.eps)
        if self.kind == "adagrad":
            self.g2 = self.g2 + g * g
            return w - lr * g / (np.sqrt(self.g2) + self.eps)
        # rmsprop, with the running mean of squared gradients as specified
        e = b * self.g2 / (i + 1) + (1 - b) * g * g
        w = w - lr * g / np.sqrt(e + self.eps)
        self.g2 = self.g2 + g * g
        return w


def with_intercept(entries: DataFrame, rows: DataFrame, key: str, intercept_idx: int) -> DataFrame:
    """Add a constant 1 feature at ``intercept_idx`` for every row key in ``rows``."""
    ones = rows.select(key, F.lit(intercept_idx).cast("int").alias("idx"), F.lit(1.0).alias("value"))
    return entries.select(key, "idx", "value").unionByName(ones)


def draw_batches(rows: DataFrame, key: str, n_rows: int, batch: int, steps: int) -> DataFrame:
    """``(step, key)`` for every row of every step's Bernoulli batch."""
    frac = min(1.0, batch / max(n_rows, 1))
    chosen = F.filter(F.sequence(F.lit(0), F.lit(steps - 1)), lambda s: stable_uniform(s + 1, F.col(key)) < frac)
    return rows.select(key, F.explode(chosen).alias("step"))


def _step_function(models: dict[str, np.ndarray], key: str):
    """Per-partition work of one step: margins, residuals and a partial gradient.

    Rows of one document share a partition (the batch table is partitioned by key), so
    each partition sees whole documents. It emits one row per model: the gradient sum as a
    dense array, the loss sum and the number of documents.
    """

    def run(batches):
        import pyarrow as pa

        tables = [b for b in batches if b.num_rows]
        if not tables:
            return
        t = pa.Table.from_batches(tables)
        keys = t.column(key).to_numpy()
        idx = t.column("idx").to_numpy().astype(np.int64)
        val = t.column("value").to_numpy().astype(np.float64)
        uniq, first, inv = np.unique(keys, return_index=True, return_inverse=True)
        y = t.column("label").to_numpy().astype(np.float64)[first]
        c = t.column("weight").to_numpy().astype(np.float64)[first]
        found = {"model": list(models), "g": [], "loss": [], "n": [len(uniq)] * len(models)}
        for w in models.values():
            z = np.bincount(inv, weights=val * w[idx], minlength=len(uniq))
            r = c * (1.0 / (1.0 + np.exp(-z)) - y)
            loss = c * (np.maximum(z, 0.0) + np.log1p(np.exp(-np.abs(z))) - y * z)
            found["g"].append(np.bincount(idx, weights=r[inv] * val, minlength=len(w)))
            found["loss"].append(float(loss.sum()))
        yield pa.RecordBatch.from_pydict(
            found, schema=pa.schema([("model", pa.string()), ("g", pa.list_(pa.float64())), ("loss", pa.float64()), ("n", pa.int64())]),
        )

    return run


def fit_logistic(entries: DataFrame, rows: DataFrame, dim: int, key: str = "line_id", optimizer: str = "rmsprop", **options) -> LogisticFit:
    """Train under one update rule; see :func:`fit_all`."""
    return fit_all(entries, rows, dim, (optimizer,), key, **options)[optimizer]


def fit_all(
    entries: DataFrame,
    rows: DataFrame,
    dim: int,
    optimizers: tuple[str, ...],
    key: str = "line_id",
    lr: float = 0.05,
    l2: float = 0.05,
    batch: int = 512,
    max_steps: int = 50,
    tol: float = 1e-7,
    beta: float = 0.9,
    beta2: float = 0.999,
    eps: float = 1e-7,
    adam_v0: float = 0.0,
    init_seed: int = 0,
) -> dict[str, LogisticFit]:
    """Train on sparse ``entries (key, idx, value)`` with ``rows (key, label, weight)``.

    Each update rule in ``optimizers`` gets a model of its own. All start from the same
    weights and see the same batches, so one pass per step serves them together.

    ``dim`` counts the features including the intercept, whose entries must already be
    in ``entries`` (see :func:`with_intercept`). Initial weights are Normal(0, 0.1)
    from a NumPy generator seeded with ``init_seed``.

    The table of all batches holds about ``max_steps * batch`` documents whatever the
    corpus size, so it is cached in a few partitions; each step is then one pass over
    it without a shuffle, and the driver sums one partial gradient per partition.
    """
    spark = entries.sparkSession
    n_rows = rows.count()
    batches = draw_batches(rows, key, n_rows, batch, max_steps)
    expected_docs = max_steps * min(batch, max(n_rows, 1))
    n_parts = max(1, min(spark.sparkContext.defaultParallelism, expected_docs // 4096 + 1))
    batch_rows = (
        batches.join(rows, key).join(entries, key)
        .select("step", key, "idx", "value", "label", "weight")
        .repartition(n_parts, key)
        .cache()
    )
    start = np.random.RandomState(init_seed).normal(0.0, 0.1, dim)
    rules = {name: _Optimizer(name, dim, lr, beta, beta2, eps, adam_v0) for name in optimizers}
    fits = {name: LogisticFit(start) for name in optimizers}
    out_schema = "model string, g array<double>, loss double, n long"
    try:
        for i in range(max_steps):
            going = {name: fit.weights for name, fit in fits.items() if not fit.settled}
            if not going:
                break
            started = time.perf_counter()
            part = batch_rows.where(F.col("step") == i).select(key, "idx", "value", "label", "weight")
            partials = part.mapInArrow(_step_function(going, key), out_schema).collect()
            for name, w in going.items():
                own, fit = [p for p in partials if p.model == name], fits[name]
                b = sum(int(p.n) for p in own)
                if b == 0:
                    continue
                g = np.sum([np.asarray(p.g) for p in own], axis=0) / b + 2.0 * l2 * w
                cost = sum(float(p.loss) for p in own) / b + l2 * float(w @ w)
                log.info("%s step %d: %d rows, cost %.6g, %.2f s", name, i, b, cost, time.perf_counter() - started)
                fit.settled = abs(cost - (fit.costs[-1] if fit.costs else 0.0)) < tol
                fit.costs.append(cost)
                fit.steps.append(i)
                fit.weights = rules[name].step(w, g, i)
    finally:
        batch_rows.unpersist()
    return fits


def margins(entries: DataFrame, weights: np.ndarray, key: str) -> DataFrame:
    """``(key, z)`` with ``z = w.x`` for every row that has entries."""
    spark = entries.sparkSession
    wdf = spark.createDataFrame(list(enumerate(weights.tolist())), "idx int, w double")
    return entries.join(F.broadcast(wdf), "idx").groupBy(key).agg(F.sum(F.col("value") * F.col("w")).alias("z"))
