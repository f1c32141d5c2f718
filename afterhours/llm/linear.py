"""What the trained text classifiers share: labelled samples, a linear SVM and probabilities."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def held_out(id_column: str = "doc_id") -> Column:
    """Whether a document is kept from training: one id in ``FOLDS`` is, by its checksum."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % FOLDS == 0, F.lit(False))


def labelled_sample(labels: DataFrame, target: str, limit: int) -> tuple[DataFrame, dict[int, int]]:
    """Up to ``limit`` labelled ids of each class outside the held-out fold, and the class sizes.

    Ids are taken in hash order, so the sample does not depend on how the table is laid out.
    Missing and contradictory labels are left out.
    """
    rows = labels.where(F.col("doc_id").isNotNull() & F.col(target).isin(0, 1) & ~held_out())
    rows = rows.groupBy("doc_id").agg(F.min(target).alias("label"), F.max(target).alias("most")).where("label = most")
    sizes = {r.label: r.n for r in rows.groupBy("label").agg(F.count("*").alias("n")).collect()}
    order = F.xxhash64("doc_id")
    parts = [rows.where(F.col("label") == c).orderBy(order, "doc_id").limit(limit).select("doc_id", "label") for c in (0, 1)]
    return parts[0].unionByName(parts[1]), sizes


def train_svm(rows: list[tuple[np.ndarray | slice, np.ndarray]], labels: np.ndarray, size: int, cost: float = 1.0,
              rounds: int = 15, seed: int = 0) -> np.ndarray:
    """Weights of a linear hinge-loss classifier by dual coordinate descent.

    Each row is an index into the ``size`` weights and the values there; ``labels`` are -1 and 1.
    Every step solves for one row's dual variable exactly, within 0 and ``cost``.
    """
    weights = np.zeros(size)
    dual = np.zeros(len(rows))
    norms = np.array([max(float(v @ v), 1e-12) for _, v in rows])
    rng = np.random.default_rng(seed)
    for _ in range(rounds):
        for i in rng.permutation(len(rows)):
            at, values = rows[i]
            slack = 1 - labels[i] * float(weights[at] @ values)
            new = min(max(dual[i] + slack / norms[i], 0.0), cost)
            if new != dual[i]:
                weights[at] += (new - dual[i]) * labels[i] * values
                dual[i] = new
    return weights


def fit_probability(scores: np.ndarray, labels: np.ndarray, sizes: dict[int, int]) -> tuple[float, float]:
    """``a`` and ``b`` so that ``1 / (1 + exp(-(a * score + b)))`` is the chance of label 1.

    Rows count in proportion to their class's size in the whole labelled table.
    """
    counts = np.array([(labels == c).sum() for c in (0, 1)])
    if not counts.all():
        return 0.0, 30.0 * (int(counts[1] > 0) - int(counts[0] > 0))
    weight = (np.array([sizes[0], sizes[1]]) / counts)[labels]
    weight = weight / weight.mean()
    target = np.where(labels == 1, (counts[1] + 1) / (counts[1] + 2), 1 / (counts[0] + 2))
    scale = max(float(np.abs(scores).mean()), 1e-9)
    x = np.stack([scores / scale, np.ones(len(scores))], axis=1)
    fitted = np.zeros(2)
    for _ in range(100):
        chance = 1 / (1 + np.exp(-np.clip(x @ fitted, -500, 500)))
        slope = x.T @ (weight * (chance - target)) + 1e-3 * fitted
        bend = (x * (weight * chance * (1 - chance))[:, None]).T @ x + 1e-3 * np.eye(2)
        step = np.linalg.solve(bend, slope)
        fitted -= step / max(1.0, float(np.abs(step).max()))
        if np.abs(step).max() < 1e-8:
            break
    return float(fitted[0] / scale), float(fitted[1])
