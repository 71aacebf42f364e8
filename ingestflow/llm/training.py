"""Small models fitted on a bounded sample of labelled documents."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, id_col: str, text_col: str,
                    per_label: int, values: list) -> pd.DataFrame:
    """Columns ``text`` and ``label``: the distinct texts of up to ``per_label`` documents for each of
    ``values``.

    ``labels`` has ids and labels. Documents are picked by a hash of their id, before any text is
    read, so only the picked ids (at most ``per_label`` for each value) travel to the texts.
    """
    picked = reduce(DataFrame.unionByName, [
        labels.where(F.col(label_col) == value).select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
        .orderBy(F.xxhash64("id", F.lit(11)), "id").limit(per_label) for value in values])
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return (texts.join(F.broadcast(picked), "id").select("text", "label").toPandas()
            .drop_duplicates().sort_values(["label", "text"], ignore_index=True)
            .sample(frac=1, random_state=1, ignore_index=True))


def descend(values: list[np.ndarray], gradients: Callable, steps: int, rate: float = 0.02) -> None:
    """Minimise by Adam; ``gradients(*values)`` gives one gradient per array, changed in place."""
    mean, square = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, steps + 1):
        for v, g, m, s in zip(values, gradients(*values), mean, square, strict=True):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            v -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))
