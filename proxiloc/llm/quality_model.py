"""A byte-level convolutional network in numpy that scores the quality of whole documents.

Each byte has a learned vector. Filters of ``WIDTH`` bytes run over overlapping chunks that cover the whole
document, the strongest response of each filter is kept (max pooling), and a small dense layer combines
these into one probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes that a filter reads, and bytes between its places.
WIDTH, STEP = 8, 4
DIMENSIONS, FILTERS = 8, 16
#: Bytes of a document whose responses are held at a time.
CHUNK = 1 << 17
#: A model is fitted on so many labelled documents at most, each of so many bytes at most.
SAMPLE_DOCUMENTS, SAMPLE_BYTES = 3000, 200_000


@dataclass
class QualityModel:
    """The weights: byte vectors, filters, their offsets, and the dense layer with its offset (as last value)."""

    letters: np.ndarray
    filters: np.ndarray
    offsets: np.ndarray
    dense: np.ndarray

    @classmethod
    def fresh(cls, seed: int = 0) -> QualityModel:
        draw = np.random.default_rng(seed).normal
        return cls(
            draw(0, 0.5, (256, DIMENSIONS)).astype(np.float32),
            draw(0, (WIDTH * DIMENSIONS) ** -0.5, (WIDTH * DIMENSIONS, FILTERS)).astype(np.float32),
            np.zeros(FILTERS, np.float32),
            np.append(draw(0, FILTERS**-0.5, FILTERS), 0).astype(np.float32),
        )

    def strongest(self, text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's strongest response over the whole text, and the bytes that it read there."""
        data = np.frombuffer(text or b"", np.uint8)
        best, place = np.full(FILTERS, -np.inf, np.float32), np.zeros(FILTERS, np.int64)
        data = np.pad(data, (0, max(WIDTH - len(data), -len(data) % STEP)))
        half = STEP * DIMENSIONS
        for start in range(0, len(data) - STEP, CHUNK):
            steps = self.letters[data[start : start + CHUNK + STEP]].reshape(-1, half)
            responses = steps[:-1] @ self.filters[:half] + steps[1:] @ self.filters[half:]
            top = responses.argmax(0)
            value = responses[top, np.arange(FILTERS)]
            place = np.where(value > best, start + top * STEP, place)
            best = np.maximum(value, best)
        return best, data[place[:, None] + np.arange(WIDTH)]

    def score(self, text: bytes | None) -> float:
        """The probability that a text is of good quality. Null and empty texts count as zero bytes."""
        active = np.maximum(self.strongest(text)[0] + self.offsets, 0)
        return float(1 / (1 + np.exp(-np.clip(active @ self.dense[:-1] + self.dense[-1], -30, 30))))

    def fit(self, texts: list[bytes], good: np.ndarray, rounds: int = 8, rate: float = 0.01, seed: int = 0) -> QualityModel:
        """Fits the weights to labels 0 and 1 by Adam on the cross-entropy, in batches of 32 documents."""
        weights = [self.letters, self.filters, self.offsets, self.dense]
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
        order, turn = np.random.default_rng(seed), 0
        for _ in range(rounds):
            mixed = order.permutation(len(texts))
            for batch in np.array_split(mixed, max(1, len(texts) // 32)):
                change = [np.zeros_like(w) for w in weights]
                for i in batch:
                    best, read = self.strongest(texts[i])
                    active = np.maximum(best + self.offsets, 0)
                    error = 1 / (1 + np.exp(-np.clip(active @ self.dense[:-1] + self.dense[-1], -30, 30))) - good[i]
                    back = np.where(active > 0, error * self.dense[:-1], 0)
                    change[3] += error * np.append(active, 1)
                    change[2] += back
                    change[1] += self.letters[read].reshape(FILTERS, -1).T * back
                    np.add.at(change[0], read, (self.filters * back).T.reshape(FILTERS, WIDTH, DIMENSIONS))
                turn += 1
                for weight, slope, (mean, square) in zip(weights, change, moments, strict=True):
                    slope = slope / len(batch)
                    mean += 0.1 * (slope - mean)
                    square += 0.001 * (slope**2 - square)
                    weight -= rate * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.999**turn)) + 1e-8)
        return self


def fit_quality_model(documents: DataFrame, labels: DataFrame, most: int = SAMPLE_DOCUMENTS, most_bytes: int = SAMPLE_BYTES) -> QualityModel:
    """A model fitted on at most ``most`` labelled documents, drawn by a hash of doc_id.

    ``labels`` has doc_id and quality (1 good, 0 bad); rows with neither value, and those with texts beyond
    ``most_bytes``, are left out of the fit. Without any usable row the model scores every text alike.
    """
    usable = labels.where("quality in (0, 1)").select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text")).where(F.octet_length("text") <= most_bytes)
    # At most ``most`` pairs of numbers are broadcast.
    sample = texts.join(F.broadcast(usable), "doc_id").toArrow().sort_by("doc_id")
    if not sample.num_rows:
        model = QualityModel.fresh()
        model.dense[:] = 0
        return model
    return QualityModel.fresh().fit(sample.column("text").to_pylist(), np.array(sample.column("quality"), np.float32))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Every row of ``documents`` with column ``score``: the probability of good quality, from its whole text.

    Null and empty texts get the score of an empty one. A column named score gives way to the new one.
    """
    documents = documents.drop("score")

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [model.score(x.as_py()) for x in batch.column("text").cast(pa.large_binary())]
            yield pa.record_batch([*batch.columns, pa.array(values, pa.float64())], [*batch.schema.names, "score"])

    schema = ", ".join(f"`{x.name}` {x.dataType.simpleString()}" for x in documents.schema)
    return documents.mapInArrow(scored, f"{schema}, score double")
