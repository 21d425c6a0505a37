"""Bounded samples of labelled documents, and the curve that turns a number into a chance."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled documents that a classifier learns from, about; and characters of the longest of them.
#: Longer documents are scored like all others, but not learned from.
TRAIN_DOCS, TRAIN_CHARS = 6_000, 20_000


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id",
                    text_col: str = "text", train_docs: int = TRAIN_DOCS,
                    train_chars: int = TRAIN_CHARS) -> pd.DataFrame:
    """An even sample of labelled texts: columns ``text`` and ``label`` (0 or 1), in order of ids.

    Labels are thinned by a hash of their id before they meet the texts, so only a table of about
    ``train_docs`` rows is broadcast, and texts are not shuffled. Null labels and texts are left out.
    """
    labels = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
    share = min(1.0, train_docs / max(1, labels.count()))
    kept = (labels.where(F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < int(1_000_000 * share))
            .select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("label")))
    texts = docs.where(F.length(text_col) <= train_chars).select(F.col(id_col).alias("_id"), F.col(text_col).alias("text"))
    return (texts.join(F.broadcast(kept), "_id").toPandas()
            .sort_values(["_id", "text", "label"], ignore_index=True)[["text", "label"]])


def logistic(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -40, 40)))


def fit_curve(values: np.ndarray, labels: np.ndarray) -> tuple[list[float], list[float]]:
    """Points of the rising curve that best turns ``values`` into the chance of label 1.

    Isotonic regression: neighbours out of order are pooled until chances rise throughout. Each
    end is drawn half an observation towards the middle, so no chance is exactly 0 or 1.
    """
    pools: list[list[float]] = []  # labels summed, observations, values summed
    for value, label in sorted(zip(values.tolist(), labels.tolist())):
        pools.append([label, 1, value])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            ones, seen, total = pools.pop()
            pools[-1] = [pools[-1][0] + ones, pools[-1][1] + seen, pools[-1][2] + total]
    return ([total / seen for _, seen, total in pools] or [0.0],
            [(ones + 0.5) / (seen + 1) for ones, seen, _ in pools] or [0.5])
