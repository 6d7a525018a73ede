"""Bounded samples of labelled documents for fitting classifiers, and the held-out fold."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_column: str) -> Column:
    """Whether a row belongs to the fifth of all ids that no classifier may learn from."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 5 == 0


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, rows_per_class: int) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Texts, labels (0 or 1) and weights of up to ``rows_per_class`` documents of each class, in order of their ids' hashes.

    Weights restore the classes' shares among all labelled rows. Rows of the
    held-out fold and rows without a label take no part.
    """
    usable = labels.where(~held_out("doc_id") & F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("label"))
    counts = dict(usable.groupBy("label").count().collect())
    chosen = [usable.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_class) for value in (0, 1)]
    sample = documents.select("doc_id", "text").join(chosen[0].unionByName(chosen[1]), "doc_id").select("doc_id", "text", "label").toArrow().sort_by("doc_id")
    y = sample["label"].to_numpy().astype(np.float64)
    weight = np.array([counts.get(value, 0) / max(1, (y == value).sum()) for value in (0, 1)])[y.astype(int)] if len(y) else y
    return [text or "" for text in sample["text"].to_pylist()], y, weight
