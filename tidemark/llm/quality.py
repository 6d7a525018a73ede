"""Quality scores from a small convolutional network over bytes.

A text is read as overlapping chunks of bytes that cover it wholly. Learned
filters slide over each chunk, each filter keeps its strongest response per
chunk, and the document's highest and mean responses, with its length, give one
probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.labels import held_out, labelled_sample

WIDTH, FILTERS = 6, 16  # bytes that a filter sees, and filters
CHUNK, STEP = 512, 480  # bytes of a chunk, and from one chunk's start to the next
CHUNKS_TOGETHER = 64
TRAINING_CHUNKS = 6  # chunks of a document that one training step reads


def chunks(text: bytes) -> np.ndarray:
    """Overlapping chunks, one a row; the last is padded with zero bytes."""
    n = max(1, -(-(len(text) - CHUNK + STEP) // STEP))
    padded = np.zeros((n - 1) * STEP + CHUNK, np.uint8)
    padded[:len(text)] = np.frombuffer(text, np.uint8)
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[::STEP]


@dataclass
class ByteNetwork:
    filters: np.ndarray  # (WIDTH, 256, FILTERS): response to each byte at each place
    head: np.ndarray  # highest and mean responses, length, bias

    def responses(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Strongest response of each filter in each chunk, and where it starts."""
        span = CHUNK - WIDTH + 1
        total = self.filters[0][rows[:, :span]]
        for j in range(1, WIDTH):
            total += self.filters[j][rows[:, j:j + span]]
        at = total.argmax(axis=1)
        return np.take_along_axis(total, at[:, None], axis=1)[:, 0], at

    def pooled(self, text: bytes) -> np.ndarray:
        rows = chunks(text)
        span, found = CHUNK - WIDTH + 1, []
        for some in (rows[i:i + CHUNKS_TOGETHER] for i in range(0, len(rows), CHUNKS_TOGETHER)):
            total = self.filters[0][some[:, :span]]
            for j in range(1, WIDTH):
                total += self.filters[j][some[:, j:j + span]]
            found.append(total.max(axis=1))
        return self._pool(np.tanh(np.concatenate(found)), len(text))

    @staticmethod
    def _pool(strongest: np.ndarray, size: int) -> np.ndarray:
        return np.concatenate([strongest.max(axis=0), strongest.mean(axis=0), [np.log1p(size) / 10, 1.0]])

    def score(self, text: bytes) -> float:
        return float(1 / (1 + np.exp(-self.pooled(text) @ self.head)))


def fit_network(texts: list[bytes], y: np.ndarray, weight: np.ndarray, epochs: int = 8, batch: int = 32, rate: float = 0.01) -> ByteNetwork:
    """Fit by gradient steps of adaptive size; each step reads a few random chunks of its documents."""
    rng = np.random.default_rng(7)
    net = ByteNetwork(rng.normal(0, 0.2, (WIDTH, 256, FILTERS)).astype(np.float32), np.zeros(2 * FILTERS + 2))
    net.head[:2 * FILTERS] = rng.normal(0, 0.3, 2 * FILTERS)
    parts, weight = [chunks(text) for text in texts], weight / weight.mean()
    moments = [np.zeros_like(net.filters), np.zeros_like(net.filters), np.zeros_like(net.head), np.zeros_like(net.head)]
    step = 0
    for epoch in range(epochs):
        order = rng.permutation(len(texts))
        for start in range(0, len(order), batch):
            picked = order[start:start + batch]
            rows = [parts[i] if len(parts[i]) <= TRAINING_CHUNKS else parts[i][rng.choice(len(parts[i]), TRAINING_CHUNKS, replace=False)] for i in picked]
            stacked, edge = np.concatenate(rows), np.cumsum([0, *map(len, rows)])
            raw, at = net.responses(stacked)
            strongest = np.tanh(raw)
            slope_filters, slope_head, slope = np.zeros_like(net.filters), np.zeros_like(net.head), np.zeros_like(strongest)
            for k, i in enumerate(picked):
                own = strongest[edge[k]:edge[k + 1]]
                pooled = net._pool(own, len(texts[i]))
                error = weight[i] * (1 / (1 + np.exp(-pooled @ net.head)) - y[i]) / len(picked)
                slope_head += error * pooled
                slope[edge[k]:edge[k + 1]] += error * net.head[FILTERS:2 * FILTERS] / len(own)
                slope[edge[k] + own.argmax(axis=0), np.arange(FILTERS)] += error * net.head[:FILTERS]
            slope *= 1 - strongest**2
            for j in range(WIDTH):
                np.add.at(slope_filters[j], (np.take_along_axis(stacked, at + j, axis=1), np.arange(FILTERS)), slope)
            step += 1
            pace = rate * (1 - epoch / epochs)
            for value, slope_, m, v in ((net.filters, slope_filters, *moments[:2]), (net.head, slope_head, *moments[2:])):
                m += 0.1 * (slope_ - m)
                v += 0.01 * (slope_**2 - v)
                value -= (pace * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)).astype(value.dtype)
    return net


def fit_quality(documents: DataFrame, labels: DataFrame, rows_per_class: int = 2000) -> ByteNetwork:
    """Fit on a sample of at most ``rows_per_class`` good and as many poor labelled documents.

    With labels of one class only, or none, every score is 0.5.
    """
    texts, y, weight = labelled_sample(documents, labels, "quality", rows_per_class)
    if len(set(y.tolist())) < 2:
        return ByteNetwork(np.zeros((WIDTH, 256, FILTERS), np.float32), np.zeros(2 * FILTERS + 2))
    return fit_network([text.encode() for text in texts], y, weight)


def score_quality(documents: DataFrame, network: ByteNetwork, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score whole texts from 0 to 1.

    Returns the id column, ``held_out`` and ``score``. Null texts are scored as
    empty ones. Other columns are ignored, whatever their names.
    """
    shared = documents.sparkSession.sparkContext.broadcast(network)  # 100 kB

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(text.as_py() or b"") for text in batch.column(2)]
            yield pa.record_batch([*batch.columns[:2], pa.array(scores, pa.float64())], names=["id", "held_out", "score"])

    id_type = documents.schema[id_column].dataType.simpleString()
    return (documents.select(F.col(id_column).alias("id"), held_out(id_column).alias("held_out"), F.col(text_column).cast("binary").alias("text"))
            .mapInArrow(run, f"id {id_type}, held_out boolean, score double").withColumnRenamed("id", id_column))
