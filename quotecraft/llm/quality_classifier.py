"""Quality scores from a kernel ridge model on document statistics.

Random Fourier features approximate a Gaussian kernel over about twenty
statistics of a text. The normal equations of the ridge fit are sums over
partitions. Isotonic regression, on labelled documents that the ridge fit did
not see, turns its output into the share of good documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression, LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotecraft.llm.text import Words, by_bytes, repeated_words, texts_of
from quotecraft.session import checkpoint_root


def _bytes(values) -> np.ndarray:
    marked = np.zeros(256, bool)
    marked[list(values)] = True
    return marked


UPPER, LOWER, DIGIT = _bytes(range(65, 91)), _bytes(range(97, 123)), _bytes(range(48, 58))
SYMBOL, SHOUT, BAR, STOP = _bytes(b"#*$%&<>@^~=+{}[]\\_/"), _bytes(b"!?"), _bytes(b"|"), _bytes(b".,;:")
#: Words whose shares are also taken over the worst stretch of a document, as junk may fill a part of it.
STRETCH = 40


def text_statistics(texts: list[bytes]) -> np.ndarray:
    """One row of statistics per text, all of them finite; zeros for a text without words."""
    words = Words([t.split() for t in texts])
    n, doc = words.counts, words.doc
    size = words.sums(np.ones(256, bool)) - 1
    one = words.ranges(np.arange(len(doc)), np.arange(len(doc)) + 1)
    same = np.r_[False, (one[1:] == one[:-1]) & (doc[1:] == doc[:-1])] if len(doc) else np.zeros(0, bool)
    upper = words.sums(UPPER)
    marks = [
        (upper > 1) & (words.sums(LOWER) == 0),
        words.sums(SYMBOL) > 0,
        words.sums(SHOUT) > 0,
        words.sums(BAR) > 0,
        same,
    ]
    total = np.maximum(n, 1)

    def share(of: np.ndarray) -> np.ndarray:
        return np.bincount(doc, of, minlength=len(n)) / total

    columns = [np.log1p(n), share(size), share(size * size) ** 0.5, repeated_words(words) / total]
    columns += [share(words.sums(m) > 0) for m in (UPPER, DIGIT, STOP)]
    columns.append(np.array([t.count(b"\n") for t in texts]) / total)
    # Stretches do not cross texts: each text's words are numbered from its own first word.
    place = np.arange(len(doc)) - words.first[doc]
    cut = np.flatnonzero(place % STRETCH == 0)
    lengths = np.diff(np.r_[cut, len(doc)])
    for m in marks:
        columns.append(share(m))
        worst = np.zeros(len(n))
        if len(cut):
            np.maximum.at(worst, doc[cut], np.add.reduceat(m.astype(float), cut) / np.maximum(lengths, STRETCH // 4))
        columns.append(worst)
    return np.column_stack(columns)


@dataclass
class QualityModel:
    """A fitted model: centre and scale of the statistics, the random features, ridge weights, calibration."""

    centre: np.ndarray
    scale: np.ndarray
    seed: int
    n_features: int
    width: float
    weights: np.ndarray | None = None
    intercept: float = 0.0
    steps: tuple[np.ndarray, np.ndarray] | None = None

    def features(self, stats: np.ndarray) -> np.ndarray:
        """Random Fourier features of the standardised statistics."""
        r = np.random.default_rng(self.seed)
        directions = r.normal(size=(len(self.centre), self.n_features)) / self.width
        shifts = r.uniform(0, 2 * np.pi, self.n_features)
        x = np.clip((stats - self.centre) / self.scale, -8, 8)
        return np.sqrt(2 / self.n_features) * np.cos(x @ directions + shifts)

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights + self.intercept

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.raw(stats), *self.steps), 0, 1)


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id, stats`` of each row of ``docs(doc_id, text)``, stored in the checkpoint folder."""
    checkpoint_root(docs.sparkSession)

    def measure(batches):
        for batch in by_bytes(batches, "text"):
            stats = pa.array(list(text_statistics(texts_of(batch, "text"))), pa.list_(pa.float64()))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "stats": stats})

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).where("doc_id is not null")
    return rows.mapInArrow(measure, "doc_id long, stats array<double>").checkpoint()


def _map_stats(rows: DataFrame, keep: str, out: str, of) -> DataFrame:
    """``keep`` and the column ``out`` that ``of`` makes from the statistics of a batch."""
    kind = dict(rows.dtypes)[keep]
    listed = out.endswith("array<double>")

    def apply(batches):
        for batch in batches:
            stats = batch.column("stats")
            found = of(stats.flatten().to_numpy(zero_copy_only=False).reshape(len(stats), -1)) if len(stats) else []
            values = pa.array(list(found) if listed else found, pa.list_(pa.float64()) if listed else pa.float64())
            yield pa.record_batch({keep: batch.column(keep), out.split()[0]: values})

    return rows.select(keep, "stats").mapInArrow(apply, f"{keep} {kind}, {out}")


def fit_quality_model(labelled: DataFrame, n_features: int = 256, ridge: float = 1e-4, width: float = 4.0, seed: int = 7) -> QualityModel | None:
    """Fit on ``labelled(stats, label, part)``, all rows of it.

    Rows with ``part`` 0 calibrate, the others fit the ridge weights. Labels
    are 0 or 1. None without rows in either part.
    """
    labelled = labelled.where("label is not null").withColumn("label", F.col("label").cast("double")).persist()
    try:
        width_of = labelled.agg(F.max(F.size("stats")), F.min("part"), F.max("part")).first()
        if not width_of[0] or width_of[1] or not width_of[2]:
            return None
        moments = labelled.agg(*[f(F.col("stats")[i]) for i in range(width_of[0]) for f in (F.avg, F.stddev_pop)]).first()
        model = QualityModel(np.array(moments[::2]), np.array(moments[1::2]) + 1e-6, seed, n_features, width)
        rows = _map_stats(labelled.where("part > 0"), "label", "features array<double>", model.features)
        rows = rows.select("label", array_to_vector("features").alias("features"))
        fit = LinearRegression(solver="normal", regParam=ridge, standardization=False).fit(rows)
        model.weights, model.intercept = fit.coefficients.toArray(), fit.intercept
        held = _map_stats(labelled.where("part = 0"), "label", "raw double", model.raw)
        # Equal to the third decimal is equal enough; that bounds what the isotonic fit gathers.
        held = held.groupBy(F.round("raw", 3).alias("raw")).agg(F.avg("label").alias("label"), F.count("*").cast("double").alias("weight"))
        steps = IsotonicRegression(featuresCol="raw", weightCol="weight").fit(held)
        model.steps = steps.boundaries.toArray(), steps.predictions.toArray()
        return model
    finally:
        labelled.unpersist()


def score_quality(docs: DataFrame, labels: DataFrame, learn: str = "true") -> DataFrame:
    """``doc_id, score`` of each row of ``docs(doc_id, text)``; higher is likelier good.

    ``labels`` has ``doc_id, quality``. Only labels that meet the SQL condition
    ``learn`` on ``doc_id`` are used. Scores see nothing but the text. Without
    labels for both the fit and its calibration, each score is 0.5.
    """
    stats = document_statistics(docs)
    known = labels.where(learn).select(F.col("doc_id").cast("long"), F.col("quality").alias("label"))
    part = F.pmod(F.xxhash64("doc_id"), F.lit(3)).alias("part")
    model = fit_quality_model(stats.join(known, "doc_id").select("stats", "label", part))
    if model is None:
        return stats.select("doc_id", F.lit(0.5).alias("score"))
    return _map_stats(stats, "doc_id", "score double", model.score)
