"""Logistic regression for a handful of features, and drawing the labelled documents it learns from."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcast.llm.common import held_out


def fit_logistic(x: np.ndarray, y: np.ndarray, prior: np.ndarray, strength: float = 1.0) -> np.ndarray:
    """Weights (the last one for a constant) by Newton's method, held near ``prior`` where data say little."""
    x = np.column_stack([x, np.ones(len(x))]).astype(float)
    w = prior.astype(float).copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + strength * (w - prior)
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + strength * np.eye(len(w)), slope)
        w -= step * min(1.0, 5 / max(1e-9, np.abs(step).max()))
        if np.abs(step).max() < 1e-6:
            break
    return w


def logistic(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ w[:-1] + w[-1], -30, 30)))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, size: int, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """At most ``size`` labelled documents: ``id``, ``text``, ``label``. Those held out are never among them.

    They are drawn by a hash of the id, from the labels alone; one with several labels gets the largest.
    """
    known = (labels.where(F.col(label).isNotNull() & F.col(id_column).isNotNull() & ~held_out(id_column))
             .groupBy(F.col(id_column).alias("id")).agg(F.max(label).cast("int").alias("label")))
    drawn = known.orderBy(F.xxhash64("id"), "id").limit(size)
    return (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
            .join(F.broadcast(drawn), "id"))  # ``size`` rows of two numbers
