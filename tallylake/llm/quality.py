"""Text quality by a regularised quadratic discriminant over document statistics.

Every document is described by a few transformed shares (letters, symbols,
repeated words and so on).  Each class gets a mean and a covariance shrunk
towards a multiple of the identity.  A score compares the two log densities; the
Cholesky factors that give the Mahalanobis distances are computed once and sent
along with the model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from tallylake.llm.batches import with_columns
from tallylake.llm.text_arrays import slices, word_hashes, words

# Kinds of bytes whose shares of a text are measured.
BYTE_KINDS = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "line": b"\n",
    "stop": b".,;:?",
    "shout": b"!",
    "bar": b"|",
    "symbol": b"#$%&*^~=+_@<>/\\{}[]",
}
STATISTICS = [*BYTE_KINDS, "word_length", "long_words", "repeated_next", "repeated_any", "length"]

_KIND = np.zeros(256, dtype=np.int64)
for _number, _bytes in enumerate(BYTE_KINDS.values(), 1):
    _KIND[list(_bytes)] = _number


def document_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of transformed statistics per text; an empty text has zeros."""
    documents, size = len(offsets) - 1, np.diff(offsets)
    kinds = len(BYTE_KINDS) + 1
    owner = np.repeat(np.arange(documents) * kinds, size)
    shares = np.bincount(owner + _KIND[data], minlength=documents * kinds).reshape(documents, kinds)[:, 1:]
    first, end, doc = words(data, offsets)
    hashes = word_hashes(data, first, end)
    count = np.maximum(np.bincount(doc, minlength=documents), 1)
    order = np.lexsort((hashes, doc))
    total = lambda flags: np.bincount(doc[1:][flags], minlength=documents) / count
    same = doc[1:] == doc[:-1]
    ordered = hashes[order]
    log_length = np.log1p(np.bincount(doc, minlength=documents))
    return np.column_stack(
        [
            # The logarithm tells a text without bars from one with a few.
            np.log1p(1000 * shares / np.maximum(size, 1)[:, None]),
            np.log1p(np.bincount(doc, weights=end - first, minlength=documents) / count),
            np.bincount(doc, weights=end - first > 20, minlength=documents) / count,
            np.log1p(100 * total(same & (hashes[1:] == hashes[:-1]))),
            total(same & (ordered[1:] == ordered[:-1])),
            log_length,
        ]
    )


def with_statistics(docs: DataFrame, text: str = "text", name: str = "statistics") -> DataFrame:
    """Add the statistics of every whole text as an array of doubles and drop the text.

    A null text counts as empty.
    """
    kept = docs.drop(name)
    others = [c for c in kept.columns if c != text]

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in slices(batch, text):
                values = document_statistics(data, offsets)
                ends = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
                column = pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel()))
                yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in others), column], names=[*others, name])

    fields = [kept.schema[c] for c in others]
    return kept.mapInArrow(measured, StructType(fields).add(name, ArrayType(DoubleType())))


@dataclass(frozen=True)
class Discriminant:
    """Two Gaussian classes: means, inverse Cholesky factors and log determinants."""

    means: np.ndarray
    inverses: np.ndarray
    log_dets: np.ndarray
    scale: np.ndarray
    temperature: float

    @classmethod
    def from_moments(cls, moments: np.ndarray, shrinkage: float, temperature: float) -> Discriminant:
        """``moments`` holds, per class, the sums of z zᵀ for z = (1, statistics).

        With fewer than two documents of a class there is nothing to tell them apart
        by: the classes are taken as alike, and every score is 0.5."""
        counts = moments[:, 0, 0]
        if counts.min() < 2:
            alike = np.zeros((2, moments.shape[1] - 1))
            return cls(alike, np.stack([np.eye(alike.shape[1])] * 2), np.zeros(2), np.ones(alike.shape[1]), temperature)
        means = moments[:, 0, 1:] / counts[:, None]
        covariances = moments[:, 1:, 1:] / counts[:, None, None] - means[:, :, None] * means[:, None, :]
        scale = np.sqrt(np.maximum(np.einsum("kii->ki", covariances).mean(axis=0), 1e-6))
        covariances /= scale[:, None] * scale
        identity = np.eye(len(scale))
        spread = np.einsum("kii->k", covariances)[:, None, None] / len(scale)
        factors = np.linalg.cholesky((1 - shrinkage) * covariances + shrinkage * np.maximum(spread, 1e-3) * identity)
        return cls(
            means / scale,
            np.linalg.inv(factors),
            2 * np.log(np.einsum("kii->ki", factors)).sum(axis=1),
            scale,
            temperature,
        )

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """How much likelier class 1 is, from 0 to 1; classes weigh the same."""
        scaled = statistics / self.scale
        distance = [(((scaled - m) @ inverse.T) ** 2).sum(axis=1) for m, inverse in zip(self.means, self.inverses, strict=True)]
        log_odds = (distance[0] + self.log_dets[0] - distance[1] - self.log_dets[1]) / 2
        return 1 / (1 + np.exp(-np.clip(log_odds / self.temperature, -500, 500)))


def fit(labelled: DataFrame, shrinkage: float = 0.01, temperature: float = 4.0) -> Discriminant:
    """Fit on all rows of (statistics, label 0 or 1); only sums reach the driver.

    ``temperature`` divides the log odds, which overstate what correlated
    statistics prove.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, len(STATISTICS) + 1, len(STATISTICS) + 1))
        for batch in batches:
            label = batch.column("label").to_numpy(zero_copy_only=False)
            values = batch.column("statistics").flatten().to_numpy().reshape(len(label), -1)
            z = np.column_stack([np.ones(len(label)), values])
            for k in (0, 1):
                total[k] += z[label == k].T @ z[label == k]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["place", "part"])

    used = labelled.where("label IN (0, 1)").select("statistics", F.col("label").cast("int").alias("label"))
    rows = used.mapInArrow(sums, "place long, part double").groupBy("place").agg(F.sum("part").alias("part")).collect()
    moments = np.zeros((2, len(STATISTICS) + 1, len(STATISTICS) + 1))
    for place, part in rows:
        moments.flat[place] = part
    return Discriminant.from_moments(moments, shrinkage, temperature)


def score_documents(measured: DataFrame, model: Discriminant, name: str = "score", statistics: str = "statistics") -> DataFrame:
    """Replace the statistics of every row by its score."""
    others = [c for c in measured.columns if c not in (statistics, name)]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(statistics).flatten().to_numpy().reshape(batch.num_rows, len(STATISTICS))
            columns = [*(batch.column(c) for c in others), pa.array(model.score(values))]
            yield pa.RecordBatch.from_arrays(columns, names=[*others, name])

    return measured.mapInArrow(scored, StructType([measured.schema[c] for c in others]).add(name, "double"))


def score_texts(docs: DataFrame, model: Discriminant, text: str = "text", name: str = "score") -> DataFrame:
    """Add every row's score, measured from its whole text in the same pass.

    Texts go to one Python worker per task and only once.  A null text counts as empty."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in slices(batch, text):
                yield with_columns(rows, {name: pa.array(model.score(document_statistics(data, offsets)))})

    return docs.mapInArrow(scored, StructType(list(docs.schema)).add(name, "double"))


def held_out(row_id: str = "doc_id") -> Column:
    """A fifth of the documents, chosen by id, that the model never learns from."""
    return F.coalesce(F.crc32(F.col(row_id).cast("string").cast("binary")) % 5 == 0, F.lit(True))
