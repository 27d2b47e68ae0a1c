"""A quality score from a regularised quadratic discriminant over statistics of a text's form.

Each class is a normal distribution over the statistics, with its own covariance, shrunk towards the
common one and towards its diagonal. The score is the posterior of the good class. Means and
covariances come from sums over all labelled rows, which Spark adds up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitscore.llm.text_arrays import BYTES, NOT_SPACE, flat_bytes, owners, pieces, words_of

CAPITALS = (BYTES >= 65) & (BYTES <= 90)
SMALL = (BYTES >= 97) & (BYTES <= 122)
DIGITS = (BYTES >= 48) & (BYTES <= 57)
SYMBOLS = np.isin(BYTES, np.frombuffer(b"#$%&*+/<=>@[\\]^_`{|}~", np.uint8))
MARKS = np.isin(BYTES, np.frombuffer(b"!?", np.uint8))
STOPS = np.isin(BYTES, np.frombuffer(b".,;:", np.uint8))

STATISTICS = (
    "words", "capitals", "digits", "symbols", "marks", "stops", "word_length", "repeated_pairs",
    "worst_capitals", "worst_symbols", "worst_marks", "worst_repeats",
)


def _shares(kind: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The share of bytes of a kind in each span of ``offsets``; short spans count as 60 bytes."""
    total = np.concatenate([[0], np.cumsum(kind[data])])
    return np.diff(total[offsets]) / np.maximum(np.diff(offsets), 60)


def statistics(column: pa.Array) -> np.ndarray:
    """A row of transformed statistics for each text; finite for any text.

    Besides shares of the whole text there are those of its worst line, as a bad passage in a long
    text hardly moves the former.
    """
    words, data = words_of(column, NOT_SPACE)
    offsets = flat_bytes(column)[1]
    count = np.diff(words.first)
    text = owners(words.first)
    size = np.maximum(count, 1)

    def per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(text, values, len(count))

    same = np.zeros(len(text), bool)
    same[1:] = (words.hash[1:] == words.hash[:-1]) & (text[1:] == text[:-1])

    lines = np.unique(np.concatenate([offsets, np.flatnonzero(data == 10)]))
    owner = np.searchsorted(offsets, lines[:-1], "right") - 1
    length = np.diff(lines)

    def worst(share: np.ndarray) -> np.ndarray:
        out = np.zeros(len(count))
        np.maximum.at(out, owner, share)
        return out

    line = np.searchsorted(lines, words.start, "right") - 1
    repeats = np.bincount(line, same, len(length)) / np.maximum(np.bincount(line, minlength=len(length)), 10)
    shares = [_shares(kind, data, offsets) for kind in (CAPITALS, DIGITS, SYMBOLS, MARKS, STOPS)]
    return np.stack(
        [
            np.log1p(count),
            *(np.sqrt(s) for s in shares),
            np.log1p(per_text((words.end - words.start).astype(float)) / size),
            np.sqrt(per_text(same) / size),
            *(np.sqrt(worst(_shares(kind, data, lines))) for kind in (CAPITALS, SYMBOLS, MARKS)),
            np.sqrt(worst(repeats)),
        ],
        axis=1,
    )


class Discriminant(NamedTuple):
    """For the poor and the good class: mean, inverse Cholesky factor of the covariance, log weight."""

    means: np.ndarray
    factors: np.ndarray
    weights: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """The posterior of the good class for each row of statistics."""
        away = np.einsum("cij,cnj->cni", self.factors, rows[None] - self.means[:, None])
        density = self.weights[:, None] - 0.5 * (away**2).sum(axis=2)
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700)))


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per label the number, sum and products of statistics, each a row to be added up."""
    for batch in batches:
        rows = _matrix(batch.column("stats"))
        rows = np.concatenate([np.ones((len(rows), 1)), rows], axis=1)
        label = batch.column("label").to_numpy(zero_copy_only=False)
        for value in (0, 1):
            own = rows[label == value]
            products = (own.T @ own).ravel()
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(products), value, np.int32)), pa.array(np.arange(len(products), dtype=np.int32)), pa.array(products)],
                ["label", "entry", "value"],
            )


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(STATISTICS))


def fitted(labelled: DataFrame, to_common: float = 0.1, to_diagonal: float = 0.05) -> Discriminant | None:
    """Fits the classes of ``labelled`` (``stats``, ``label`` 0 or 1); None if one has under two rows."""
    sums = labelled.mapInArrow(_sums, "label int, entry int, value double").groupBy("label", "entry").agg(F.sum("value").alias("value"))
    size = len(STATISTICS) + 1
    total = np.zeros((2, size * size))
    for label, entry, value in sums.collect():
        total[label, entry] = value
    total = total.reshape(2, size, size)
    count = total[:, 0, 0]
    if count.min() < 2:
        return None

    def covariance(part: np.ndarray) -> np.ndarray:
        mean = part[0, 1:] / part[0, 0]
        return part[1:, 1:] / part[0, 0] - np.outer(mean, mean)

    common = covariance(total.sum(axis=0))
    factors, weights = [], []
    for part in total:
        own = (1 - to_common) * covariance(part) + to_common * common
        own = (1 - to_diagonal) * own + np.diag(to_diagonal * np.diag(own) + 1e-6)
        factor = np.linalg.cholesky(own)
        factors.append(np.linalg.inv(factor))
        weights.append(np.log(part[0, 0] / count.sum()) - np.log(np.diag(factor)).sum())
    return Discriminant(total[:, 0, 1:] / count[:, None], np.array(factors), np.array(weights))


def quality_score(
    documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    label_col: str = "quality", learn_from: Column | None = None,
) -> Callable[[Column], Column]:
    """Learns from labelled documents to score any text column by the chance (0 to 1) of good quality.

    ``labels`` has 0 or 1 for some ids; only those that meet ``learn_from`` (a condition on the id
    column) are learned from. Null ids and labels teach nothing, labels given twice count twice. Without
    two rows of either label every score is 1. Null texts count as empty, and these are scored too.
    """
    docs = documents.select(F.col(id_col), F.col(text_col).alias("text"))
    id_type = docs.schema[id_col].dataType.simpleString()

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            rows = statistics(batch.column("text"))
            offsets = np.arange(len(rows) + 1, dtype=np.int32) * len(STATISTICS)
            yield pa.RecordBatch.from_arrays([batch.column(id_col), pa.ListArray.from_arrays(offsets, rows.ravel())], [id_col, "stats"])

    known = labels.select(F.col(id_col), F.col(label_col).cast("int").alias("label")).filter("label in (0, 1)")
    if learn_from is not None:
        known = known.filter(learn_from)
    stats = docs.mapInArrow(described, f"`{id_col}` {id_type}, stats array<double>")
    model = fitted(stats.join(known, id_col).select("stats", "label"))
    if model is None:
        return lambda text: F.lit(1.0)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = pieces(iter([pa.RecordBatch.from_arrays([texts], ["text"])]))
        return pa.array(np.concatenate([np.zeros(0), *(model.scores(statistics(p.column("text"))) for p in parts)]))

    return score


def quality_scores(
    documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    label_col: str = "quality", learn_from: Column | None = None,
) -> DataFrame:
    """The id and ``score`` of every document, as :func:`quality_score` judges its text; a row for each input row."""
    score = quality_score(documents, labels, id_col, text_col, label_col, learn_from)
    return documents.select(id_col, score(F.col(text_col)).alias("score"))
