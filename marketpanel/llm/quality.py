"""Document quality by a support-vector machine on naive Bayes features.

A document is described by indicators of its byte trigrams and of words said twice or more
in a row. Each indicator is scaled by the log ratio of its share among good and poor labelled
documents, then a linear hinge-loss model is fitted by dual coordinate descent and its margin
is turned into a probability on labelled rows the fit has not seen.

The fit uses at most ``sample_rows`` labelled documents, chosen by a hash of their id; scoring
runs over all documents and whole texts. Null and empty texts carry only the constant feature
and get a score like any other. With labels of one kind only, every score is that of the kind,
and without any it is 1. Labels without a document, and those without an id or a value, don't count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BITS = 16
SIZE = 1 << BITS
CONSTANT, REPEATS = 0, (1, 2, 3)
DRAWS = 4096


def features(text: str | None) -> np.ndarray:
    """Numbers of the features that the text has, sorted."""
    present = np.zeros(SIZE, bool)
    present[CONSTANT] = True
    raw = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    for start in range(0, max(0, len(raw) - 2), 1 << 20):
        part = raw[start : start + (1 << 20) + 2].astype(np.uint32)
        grams = (part[:-2] << 16 | part[1:-1] << 8 | part[2:]) * np.uint32(2654435761)
        present[(grams >> np.uint32(32 - BITS)) % (SIZE - 4) + 4] = True
    run, last = 0, None
    for word in (text or "").split():
        run = run + 1 if word == last else 0
        last = word
        if run:
            present[min(run, len(REPEATS))] = True
            if run == len(REPEATS):
                break
    return np.flatnonzero(present)


@dataclass
class QualityModel:
    weights: np.ndarray
    slope: float
    shift: float

    def margin(self, found: np.ndarray) -> float:
        return float(self.weights[found].sum() / np.sqrt(len(found)))

    def score(self, text: str | None) -> float:
        x = self.slope * self.margin(features(text)) + self.shift
        return float(1 / (1 + np.exp(-np.clip(x, -500, 500))))


def log_count_ratios(rows: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    counts = np.ones((2, SIZE))
    for found, label in zip(rows, good):
        counts[int(label), found] += 1
    shares = counts / counts.sum(axis=1, keepdims=True)
    return np.log(shares[1] / shares[0])


def dual_coordinate_descent(
    rows: list[np.ndarray], good: np.ndarray, scale: np.ndarray, cost: float = 1.0, epochs: int = 20
) -> np.ndarray:
    """Weights of the hinge-loss model over rows of scaled indicators, each row of unit length in its count."""
    order, weights, alpha = np.random.default_rng(7), np.zeros(SIZE), np.zeros(len(rows))
    signs = np.where(good, 1.0, -1.0)
    values = [scale[r] / np.sqrt(len(r)) for r in rows]
    norms = np.array([max(float(v @ v), 1e-9) for v in values])
    for _ in range(epochs):
        largest = 0.0
        for i in order.permutation(len(rows)):
            gradient = signs[i] * float(weights[rows[i]] @ values[i]) - 1
            new = min(max(alpha[i] - gradient / norms[i], 0.0), cost)
            if new != alpha[i]:
                largest = max(largest, abs(new - alpha[i]))
                weights[rows[i]] += (new - alpha[i]) * signs[i] * values[i]
                alpha[i] = new
        if largest < 1e-3:
            break
    return weights * scale


def calibrate(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve through the margins, by Newton steps with a small ridge."""
    x, w = np.column_stack([margins, np.ones(len(margins))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + 1e-3 * np.eye(2), x.T @ (good - p) - 1e-3 * w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return float(w[0]), float(w[1])


def packed(found: np.ndarray) -> bytes:
    """Feature numbers as a list or, from 4096 on, as one bit each: at most 8 kB."""
    if len(found) < SIZE // 16:
        return found.astype(np.uint16).tobytes()
    present = np.zeros(SIZE, bool)
    present[found] = True
    return np.packbits(present).tobytes()


def unpacked(data: bytes) -> np.ndarray:
    if len(data) < SIZE // 8:
        return np.frombuffer(data, np.uint16).astype(np.int64)
    return np.flatnonzero(np.unpackbits(np.frombuffer(data, np.uint8)))


def _featured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame(
            {
                "doc_id": batch["doc_id"],
                "good": batch["good"],
                "found": [packed(features(t)) for t in batch["text"]],
            }
        )


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 12_000) -> QualityModel:
    """Fit on at most ``sample_rows`` rows of ``labels(doc_id, quality)`` that have a document.

    Rows are taken by a hash of their id, up to a limit that follows from counts of the hashes.
    """
    labelled = (
        labels.where("doc_id is not null and quality is not null")
        .select("doc_id", (F.col("quality") > 0).alias("good"), F.pmod(F.xxhash64("doc_id"), F.lit(DRAWS)).alias("draw"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    counts = dict(map(tuple, labelled.groupBy("draw").count().collect()))  # DRAWS rows at most
    upto = np.cumsum([counts.get(draw, 0) for draw in range(DRAWS)])
    chosen = labelled.where(F.col("draw") < int(np.searchsorted(upto, sample_rows, side="right"))).drop("draw")
    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")  # no more than sample_rows rows of two numbers
        .mapInPandas(_featured, "doc_id long, good boolean, found binary")
        .toPandas()
        .sort_values("doc_id")
    )
    good = rows["good"].to_numpy(bool)
    if len(set(good)) < 2:
        return QualityModel(np.zeros(SIZE), 0.0, 500.0 if good.all() else -500.0)
    found = [unpacked(x) for x in rows["found"]]
    unseen = np.arange(len(found)) % 5 == 4
    if len(set(good[unseen])) < 2 or len(set(good[~unseen])) < 2:
        unseen = np.ones(len(found), bool)
        fitted = list(range(len(found)))
    else:
        fitted = list(np.flatnonzero(~unseen))
    fit_rows = [found[i] for i in fitted]
    scale = log_count_ratios(fit_rows, good[fitted])
    model = QualityModel(dual_coordinate_descent(fit_rows, good[fitted], scale), 1.0, 0.0)
    margins = np.array([model.margin(found[i]) for i in np.flatnonzero(unseen)])
    model.slope, model.shift = calibrate(margins, good[unseen])
    return model


def quality_score(spark: SparkSession, model: QualityModel, text: str = "text") -> Column:
    """The probability, 0 to 1, that a document is good."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t) for t in texts], dtype="float64")

    return score(F.col(text))


def is_held_out(folds: int, fold: int) -> Column:
    """Whether a document's checksum puts it in ``fold``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def quality_report(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """Quality score of every document; a quarter of the labels is held out of the fit."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~is_held_out(4, 2))
    model = fit_quality(docs, labels)
    return docs.select(
        "doc_id", is_held_out(4, 2).alias("held_out"), quality_score(spark, model).alias("score")
    ).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """The documents that the classifier accepts, with their columns."""
    model = fit_quality(docs, labels)
    return docs.where(quality_score(docs.sparkSession, model) >= threshold)
