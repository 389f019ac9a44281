"""Document quality by co-training two classifiers.

One sees only the text (how often its character triples occur), the other only what is known
about the page (source, language, length). In each round both score every unlabelled document, and
either one learns from documents that the other is sure of. Both are calibrated on labelled
documents that neither was trained on, and their calibrated votes are combined.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.llm.hashed_text import text_slices
from canopy.session import fresh_dir

#: Labelled documents that the classifiers are fitted on, and documents that one labels for the other, at most about.
TRAINING_DOCUMENTS = 3_000

#: Calibrated log odds from which a view hands a label on: nine to one.
SURE = 2.2

_TEXT_FEATURES, _PAGE_FEATURES = 2048, 256


def text_features(column: pa.Array) -> np.ndarray:
    """Square roots of the shares of hashed byte triples, a row per text; none for under three bytes."""
    parts = []
    for _, _, data, offsets in text_slices(column):
        rows = len(offsets) - 1
        wide = data.astype(np.uint32)
        triples = (wide[:-2] * 0x9E3779B1 + wide[1:-1] * 0x85EBCA77 + wide[2:] * 0xC2B2AE3D) if len(data) > 2 else wide[:0]
        slot = ((triples ^ (triples >> 15)) * np.uint32(0x2C1B3C6D)) >> np.uint32(21)
        row = np.repeat(np.arange(rows), np.diff(offsets))
        inside = row[:len(slot)] == row[2:]
        counts = np.bincount(row[:len(slot)][inside] * _TEXT_FEATURES + slot[inside], minlength=rows * _TEXT_FEATURES).reshape(rows, _TEXT_FEATURES)
        parts.append(np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1)).astype(np.float32))
    return np.concatenate(parts) if parts else np.zeros((0, _TEXT_FEATURES), np.float32)


def page_features(columns: list[pa.Array]) -> np.ndarray:
    """Hashed values of text columns and orders of magnitude of numbers; null is a value."""
    rows = len(columns[0]) if columns else 0
    found = np.zeros((rows, _PAGE_FEATURES), np.float32)
    for k, column in enumerate(columns):
        for row, value in enumerate(column.to_pylist()):
            if isinstance(value, (int, float)):
                value = f"10^{np.log10(abs(value) + 1):.1f}" if np.isfinite(value) else None
            found[row, zlib.crc32(f"{k}={value}".encode()) % _PAGE_FEATURES] = 1
    return found


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-4, rounds: int = 300) -> np.ndarray:
    """Weights and intercept of a logistic regression, by accelerated gradient steps."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)]).astype(np.float64)
    step = 4 / max((x * x).sum(1).mean(), 1e-9)
    w = ahead = np.zeros(x.shape[1])
    for k in range(rounds):
        slope = x.T @ (1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30))) - y) / len(y) + penalty * ahead
        new = ahead - step * slope
        w, ahead = new, new + k / (k + 3) * (new - w)
    return w


def _logit(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return np.clip(x @ w[:-1] + w[-1], -30, 30)


@dataclass
class QualityModel:
    """Weights of both views, and for each the slope and intercept that calibrate its log odds."""

    text: np.ndarray
    page: np.ndarray
    scales: tuple[np.ndarray, np.ndarray]
    prior: float

    def votes(self, text: np.ndarray, page: np.ndarray) -> np.ndarray:
        """Calibrated log odds of good quality: by the text, by the page, and both combined."""
        own = [s[0] * _logit(x, w) + s[1] for x, w, s in zip((text, page), (self.text, self.page), self.scales)]
        return np.column_stack([*own, own[0] + own[1] - self.prior])


def _calibrate(votes: np.ndarray, labels: np.ndarray, prior: float) -> np.ndarray:
    """Slope and intercept from log odds to those seen; a view that misleads gets no say."""
    scale = fit_logistic(votes[:, None] / 10, labels, 1e-3) / [10, 1] if len(labels) else np.array([1.0, 0.0])
    return scale if scale[0] > 0 else np.array([0.0, prior])


#: What a view learns from: features and labels (1 or 0).
Examples = tuple[np.ndarray, np.ndarray]


def fit_views(known: tuple[Examples, Examples], handed: tuple[Examples, Examples] | None = None) -> QualityModel:
    """Fit the text view and the page view on known labels and on those that the other one handed over.

    A quarter of the known labels is left out for calibration.
    """
    labels = known[0][1]
    held = np.arange(len(labels)) % 4 == 0
    prior = float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
    weights, scales = [], []
    for k, (view, own) in enumerate(known):
        x, y = view[~held], own[~held]
        if handed:
            x, y = np.concatenate([x, handed[k][0]]), np.concatenate([y, handed[k][1]])
        weights.append(fit_logistic(x, y) if len(y) else np.zeros(view.shape[1] + 1))
        scales.append(_calibrate(_logit(view[held], weights[k]), own[held], prior))
    return QualityModel(*weights, tuple(scales), prior)


def _part(name: str, wanted: float, found: int, seed: int) -> Column:
    """Whether a row is among about ``wanted`` of ``found`` ones, told by a hash of the id in ``name``."""
    return F.pmod(F.xxhash64(name, F.lit(seed)), F.lit(1_000_000_007)) < 1_000_000_007 * wanted / max(found, 1)


def fit_quality(docs: DataFrame, labels: DataFrame, page_cols: tuple[str, ...] = ("source", "lang", "n_chars"),
                id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
                documents: int = TRAINING_DOCUMENTS, rounds: int = 3) -> QualityModel:
    """Fit the classifiers on about ``documents`` labelled ones and, in each round, as many that either labels.

    The latter are drawn from all unlabelled documents that a view is sure of, good and bad ones in the
    proportion of the known labels. Rows are chosen by a hash of the ids, so reruns agree. Without
    labels every document gets even odds.
    """
    spark = docs.sparkSession
    folder, pages = fresh_dir(spark, "quality"), tuple(f"page_{k}" for k in range(len(page_cols)))
    known = labels.where(F.col(label_col).isNotNull()).groupBy(F.col(id_col).cast("long").alias("own_id")) \
        .agg(F.max(label_col).cast("int").alias("own_label"))
    texts = docs.select(F.col(id_col).cast("long").alias("own_id"), F.col(text_col).cast("string").alias("own_text"),
                        *[F.col(f"`{c}`").alias(name) for name, c in zip(pages, page_cols)])

    def features(chosen: DataFrame) -> tuple[np.ndarray, np.ndarray, pa.Table]:
        rows = texts.join(F.broadcast(chosen), "own_id").toArrow().sort_by("own_id")  # a few times `documents` rows
        return text_features(rows["own_text"]), page_features([rows[name] for name in pages]), rows

    text, page, rows = features(known.where(_part("own_id", documents, known.count(), 3)))
    truth = rows["own_label"].to_numpy().astype(float)
    examples = (text, truth), (page, truth)
    model, good = fit_views(examples), truth.mean() if len(truth) else 0.5
    labelled = known.select(F.col("own_id").alias("doc_id"))
    for turn in range(rounds if len(truth) else 0):
        # Labelled documents are left out after scoring, so that votes are exchanged and not texts.
        score_quality(texts, model, pages, id_col="own_id", text_col="own_text") \
            .where(F.greatest(F.abs("text_vote"), F.abs("page_vote")) > SURE).select("doc_id", "text_vote", "page_vote") \
            .join(labelled, "doc_id", "left_anti").write.parquet(f"{folder}/{turn}")
        sure = spark.read.parquet(f"{folder}/{turn}")
        kinds = {(view, label): F.col(f"{view}_vote") * (1 if label else -1) > SURE for view in ("text", "page") for label in (0, 1)}
        found = sure.agg(*[F.count_if(kind) for kind in kinds.values()]).first()
        given = {"text": F.lit(None), "page": F.lit(None)}
        for ((view, label), kind), n in zip(kinds.items(), found):
            drawn = kind & _part("doc_id", documents * (good if label else 1 - good), n, turn)
            given[view] = F.when(drawn, F.lit(float(label))).otherwise(given[view])
        chosen = sure.select(F.col("doc_id").alias("own_id"), *[given[v].cast("double").alias(f"by_{v}") for v in given]) \
            .where("by_text IS NOT NULL OR by_page IS NOT NULL").dropDuplicates(["own_id"])
        text, page, rows = features(chosen)
        by_text, by_page = (rows[f"by_{v}"].to_numpy() for v in ("text", "page"))
        model = fit_views(examples, ((text[~np.isnan(by_page)], by_page[~np.isnan(by_page)]),
                                     (page[~np.isnan(by_text)], by_text[~np.isnan(by_text)])))
    return model


def score_quality(docs: DataFrame, model: QualityModel, page_cols: tuple[str, ...] = ("source", "lang", "n_chars"),
                  threshold: float = 0.5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text: one row per document.

    Returns ``doc_id``, ``score`` (probability of good quality), ``text_vote`` and ``page_vote`` (log
    odds of either view) and ``kept`` (score of at least ``threshold``). A null text and one of under
    three bytes score 0.
    """
    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                text = text_features(part["text"])
                found = model.votes(text, page_features([part[f"page_{k}"] for k in range(len(page_cols))]))
                chance = np.where(text.any(1), 1 / (1 + np.exp(-np.clip(found[:, 2], -30, 30))), 0.0)
                yield pa.RecordBatch.from_arrays([part["doc_id"], *map(pa.array, (chance, found[:, 0], found[:, 1], chance >= threshold))],
                                                 ["doc_id", "score", "text_vote", "page_vote", "kept"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"),
                       *[F.col(f"`{c}`").alias(f"page_{k}") for k, c in enumerate(page_cols)]) \
        .mapInArrow(score, "doc_id long, score double, text_vote double, page_vote double, kept boolean")
