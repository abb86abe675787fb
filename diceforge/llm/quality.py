"""Text quality by a small convolutional network over bytes, trained and run in numpy.

A text's UTF-8 bytes are embedded, and learned filters slide over them in windows that overlap by
half. Windows are gathered into chunks that cover the whole text; each filter keeps its largest
response per chunk, and the mean and the largest of these over all chunks give one probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from diceforge.llm.sampling import sample_per_label

STEP = 8  # bytes between windows; a window spans two steps
WINDOWS = 32  # per chunk
CHUNK = STEP * WINDOWS
BATCH_BYTES = 1 << 20  # texts are run together up to this many bytes


@dataclass
class ByteCnn:
    """``embed`` (256 x d), ``filters`` (8d x 2K: both halves of a window), ``bias`` (K), ``top`` (2K + 1)."""

    embed: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    top: np.ndarray

    @classmethod
    def fresh(cls, seed: int = 7, width: int = 8, n_filters: int = 24) -> ByteCnn:
        rng = np.random.default_rng(seed)
        draw = lambda scale, *shape: rng.normal(0, scale, shape).astype(np.float32)
        return cls(
            draw(0.5, 256, width),
            draw(1 / np.sqrt(STEP * width), STEP * width, 2 * n_filters),
            np.zeros(n_filters, np.float32),
            np.zeros(2 * n_filters + 1, np.float32),
        )

    def weights(self) -> list[np.ndarray]:
        return [self.embed, self.filters, self.bias, self.top]

    def forward(self, texts: list[bytes]) -> tuple[np.ndarray, dict]:
        """The probability of each text, and what the training step needs of the way there."""
        n_filters = len(self.bias)
        chunks = np.array([len(t) // CHUNK + 1 for t in texts])  # room for at least one zero byte at the end
        data = np.zeros(chunks.sum() * CHUNK, np.uint8)
        starts = np.concatenate(([0], np.cumsum(chunks)[:-1]))
        for text, start in zip(texts, starts.tolist()):
            data[start * CHUNK : start * CHUNK + len(text)] = np.frombuffer(text, np.uint8)
        steps = self.embed[data].reshape(len(data) // STEP, -1)
        halves = steps @ self.filters
        response = halves[:, :n_filters] + self.bias
        response[:-1] += halves[1:, n_filters:]
        ends = (starts + chunks) * WINDOWS - 1  # the last window of a text reaches into the next text
        response[ends] = halves[ends, :n_filters] + self.bias
        response = response.reshape(-1, WINDOWS, n_filters)
        at = response.argmax(axis=1)
        pooled = np.maximum(np.take_along_axis(response, at[:, None], 1)[:, 0], 0)
        mean = np.add.reduceat(pooled, starts, axis=0) / chunks[:, None]
        largest = np.maximum.reduceat(pooled, starts, axis=0)
        features = np.hstack([mean, largest, np.ones((len(texts), 1), np.float32)])
        scores = 1 / (1 + np.exp(-np.clip(features @ self.top, -30, 30)))
        return scores, locals()

    def gradients(self, texts: list[bytes], labels: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean log loss, in the order of :meth:`weights`."""
        scores, way = self.forward(texts)
        n_filters, chunks, starts, pooled = len(self.bias), way["chunks"], way["starts"], way["pooled"]
        error = ((scores - labels) / len(texts)).astype(np.float32)
        owner = np.repeat(np.arange(len(texts)), chunks)
        back = (error[:, None] * self.top[:n_filters] / chunks[:, None])[owner]
        largest = pooled == way["largest"][owner]
        ties = np.add.reduceat(largest.astype(np.float32), starts, axis=0)
        back += largest * (error[:, None] * self.top[n_filters:-1] / ties)[owner]
        back *= pooled > 0
        window = way["at"] + np.arange(len(pooled))[:, None] * WINDOWS
        d_halves = np.zeros_like(way["halves"])
        columns = np.arange(n_filters)
        d_halves[window, columns] = back
        inside = ~np.isin(window, way["ends"])
        d_halves[np.where(inside, window + 1, 0), columns + n_filters] += back * inside
        d_bytes = (d_halves @ self.filters.T).reshape(len(way["data"]), -1)
        d_embed = np.stack([np.bincount(way["data"], weights=d, minlength=256) for d in d_bytes.T], axis=1)
        return [d_embed.astype(np.float32), way["steps"].T @ d_halves, back.sum(axis=0), error @ way["features"]]

    def score(self, texts: list[bytes]) -> np.ndarray:
        """The probability of each whole text, with memory bounded by the longest text."""
        found, size, batch = [], 0, []
        for text in texts:
            if batch and size + len(text) > BATCH_BYTES:
                found.append(self.forward(batch)[0])
                size, batch = 0, []
            batch.append(text)
            size += len(text) + CHUNK
        return np.concatenate([*found, self.forward(batch)[0]]) if batch else np.empty(0)

    def probability(self, text: Column) -> Column:
        """The probability of the positive label as a column; a null text scores like an empty one."""

        @F.pandas_udf("double")
        def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                yield pd.Series(self.score([t or b"" for t in texts]), dtype="float64")

        return scored.asNondeterministic()(text.cast("binary"))


def train(texts: list[bytes], labels: np.ndarray, epochs: int = 8, batch: int = 32, rate: float = 0.01, seed: int = 7) -> ByteCnn:
    """Fit by Adam over shuffled batches, with a rate that falls to zero."""
    net, rng = ByteCnn.fresh(seed), np.random.default_rng(seed)
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in net.weights()]
    share = min(max(float(np.mean(labels)), 0.01), 0.99) if len(labels) else 0.5
    net.top[-1] = np.log(share / (1 - share))
    n_steps, step = epochs * -(-len(texts) // batch), 0
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for start in range(0, len(texts), batch):
            picked = order[start : start + batch]
            step += 1
            now = rate * (1 - (step - 1) / n_steps)
            for w, g, (m, v) in zip(net.weights(), net.gradients([texts[i] for i in picked], labels[picked]), moments):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= now * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return net


def fit_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", docs_per_label: int = 1000
) -> ByteCnn:
    """Train on about ``docs_per_label`` whole texts of each label (0 and 1); null texts count as empty.

    ``labels`` has ``id_col`` and ``label_col``. Other labels, nulls and ids without a document teach
    nothing. Without usable rows every text scores 0.5. Only the sample's texts are moved.
    """
    labels = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).filter(F.col("label").isin(0, 1))
    labels = labels.join(docs.select(F.col(id_col).alias("id")), "id", "left_semi")
    sample = sample_per_label(labels, F.col("label"), F.col("id").cast("string"), docs_per_label).distinct()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    found = texts.join(F.broadcast(sample), "id").orderBy("id", "text").select("text", "label").toPandas()
    return train([bytes(t or b"") for t in found["text"]], found["label"].to_numpy(np.float32))


def score_quality(docs: DataFrame, net: ByteCnn, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``score`` (0 to 1) for every row, repeated rows and null texts included."""
    return docs.select(id_col, net.probability(F.col(text_col)).alias("score"))
