"""Document quality: fixed limits and a classifier learned from labels.

The classifier is a logistic regression on hashed features: the shares of
words, word pairs and runs of four bytes that fall into each of ``BINS`` bins.
It is fitted on labelled documents, its scores are calibrated to probabilities
on labelled documents kept apart from the fit, and documents are scored in
Arrow batches against a fixed threshold.
"""

from __future__ import annotations

from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame, functions as F

from ..session import stage

BINS = 1 << 13
GROUPS = 3  # words, word pairs, runs of bytes
# Labelled documents used at most: those whose ids have the smallest hashes.
TRAINING_ROWS = 2000
# Bytes of a text that are hashed at a time, to bound memory.
CHUNK = 1 << 20
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
_MIX = np.uint32(2654435761)
_SHIFT = np.uint32(32 - BINS.bit_length() + 1)


class QualityModel(NamedTuple):
    """Weights by bin for each group of features, and the calibration of the summed score."""
    weights: np.ndarray
    slope: float
    intercept: float


def _numbered(words: list[bytes]) -> tuple[np.ndarray, dict[bytes, int]]:
    """Each word's number, equal words having equal numbers, and the numbers by word."""
    numbers: dict[bytes, int] = {}
    return np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64), numbers


def _bins(raw: bytes, ids: np.ndarray, numbers: dict[bytes, int]) -> list[np.ndarray]:
    """Bins of a text's words, word pairs and byte runs."""
    hashes = np.fromiter(map(crc32, numbers), np.uint32, len(numbers))[ids]
    pairs = hashes[:-1] * np.uint32(31) + hashes[1:]
    runs = []
    for i in range(0, max(0, len(raw) - 3), CHUNK):
        part = np.frombuffer(raw[i:i + CHUNK + 3], np.uint8)
        runs.append(np.ndarray(len(part) - 3, "<u4", part, strides=(1,)) * _MIX >> _SHIFT)
    return [hashes * _MIX >> _SHIFT, pairs * _MIX >> _SHIFT, np.concatenate(runs) if runs else np.array([], np.uint32)]


def _features(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text in texts:
        raw = (text or "").encode("utf-8", "replace")
        ids, numbers = _numbered(raw.split())
        shares = [np.bincount(b, minlength=BINS) / max(1, len(b)) for b in _bins(raw, ids, numbers)]
        whole = np.concatenate(shares)
        at = np.flatnonzero(whole)
        rows.append((at, whole[at]))
    return pd.DataFrame(rows, columns=["at", "share"])


def train_quality_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        label_col: str = "quality", rows: int = TRAINING_ROWS) -> QualityModel | None:
    """Fit on up to ``rows`` labelled documents (1 is good, 0 bad), a quarter of
    them for the calibration.  None when there are too few labels of either kind."""
    chosen = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))
              .filter("id is not null and label in (0.0, 1.0)").orderBy(F.xxhash64("id"), "id", "label").limit(rows))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    features = F.pandas_udf(_features, "at array<int>, share array<double>")
    vector = F.udf(lambda at, share: Vectors.sparse(GROUPS * BINS, at, share), VectorUDT())
    known = stage(texts.join(F.broadcast(chosen), "id").select("id", "label", features("text").alias("f"))
                  .select("id", "label", vector("f.at", "f.share").alias("features")))
    held_out = F.pmod(F.xxhash64(F.lit("held out"), "id"), F.lit(4)) == 0
    fit_on, calibrate_on = known.filter(~held_out), known.filter(held_out)
    if min(df.select("label").distinct().count() for df in (fit_on, calibrate_on)) < 2:
        return None
    model = LogisticRegression(regParam=1e-5, standardization=False, maxIter=25).fit(fit_on)
    weights = model.coefficients.toArray()
    score = F.udf(lambda v: Vectors.dense([float(weights[v.indices] @ v.values)]), VectorUDT())
    scored = stage(calibrate_on.select("label", score("features").alias("features")))
    scale = LogisticRegression(regParam=1e-3).fit(scored)
    return QualityModel(weights.reshape(GROUPS, BINS), float(scale.coefficients[0]), float(scale.intercept))


def probability_good(bins: list[np.ndarray], model: QualityModel) -> float:
    """Calibrated probability that a text with these bins is good."""
    score = sum(float(w[b].mean()) for w, b in zip(model.weights, bins) if len(b))
    return float(1 / (1 + np.exp(-np.clip(model.slope * score + model.intercept, -50, 50))))


def repeated_words(ids: np.ndarray) -> int:
    """Words that stand in a run of three words found more than once."""
    if len(ids) < 4:
        return 0
    n = int(ids.max()) + 1
    pairs = ids[:-1] * n + ids[1:]
    if n >= 1 << 20:  # keeps the next product below 2 ** 63
        pairs = np.unique(pairs, return_inverse=True)[1]
    _, which, counts = np.unique(pairs[:-1] * n + ids[2:], return_inverse=True, return_counts=True)
    again = counts[which] > 1
    covered = np.zeros(len(ids), bool)
    for i in range(3):
        covered[i:len(ids) - 2 + i] |= again
    return int(covered.sum())


def _repeated_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return len(lines) - len(set(lines))


RATING = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, p_good double"


def rate(text: Column, model: QualityModel | None) -> Column:
    """Counts of a text with the model's probability that it is good (null
    without a model).  Words are split at ASCII white space; null has none."""
    def rows(texts: pd.Series) -> pd.DataFrame:
        out = []
        for t in texts:
            t = t or ""
            raw = t.encode("utf-8", "replace")
            ids, numbers = _numbered(raw.split())
            out.append((len(ids), len(t) - sum(map(t.count, SPACES)), sum(map(t.count, SYMBOLS)), _repeated_lines(t),
                        repeated_words(ids), probability_good(_bins(raw, ids, numbers), model) if model else None))
        return pd.DataFrame(out, columns=[c.split()[0] for c in RATING.split(", ")])
    return F.pandas_udf(rows, RATING)(text)


# Below these limits a text is rejected whatever the model says.
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
LEAST_PROBABILITY = 0.5


def fails_limits(rating: Column) -> Column:
    return (rating.n_words < LEAST_WORDS) | (rating.n_repeat_words * 100 > rating.n_words * MOST_REPEATED_PERCENT)


def is_kept(rating: Column) -> Column:
    """Whether a rated text passes the limits and the model does not reject it."""
    return ~fails_limits(rating) & (F.coalesce(rating.p_good, F.lit(1.0)) >= LEAST_PROBABILITY)
