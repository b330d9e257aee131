"""Grades documents with a cumulative-link regression on hashed words.

The grades are ordered. One weight per hashed feature gives a document a single value s, and ordered thresholds t_k turn it into
P(grade >= k) = sigmoid(s - t_k). The expected grade is the sum of these, and the highest of them is what documents are selected by.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Hashed features, and the most rows that a model is fitted on.
FEATURES, FIT_ROWS = 1 << 18, 8_000
_TOKEN = re.compile(r"\w+|[^\w\s]+")


class OrdinalModel(NamedTuple):
    weights: np.ndarray
    thresholds: np.ndarray


def _features(text: str | None) -> np.ndarray:
    """Hashed distinct words and punctuation runs of a whole text, and its share of punctuation, repeats and capitals."""
    tokens = _TOKEN.findall(text.lower()) if isinstance(text, str) else []
    kinds = set(tokens)
    n = max(1, len(tokens))
    marks = sum(not t[0].isalnum() for t in tokens)
    shape = [
        f"\0marks{round(8 * marks / n)}",
        f"\0new{round(8 * (len(kinds) / n) ** 0.5)}",
        f"\0length{len(tokens).bit_length()}",
        f"\0lines{round(8 * text.count(chr(10)) / n) if tokens else 0}",
    ]
    return np.unique(np.array([zlib.crc32(t.encode("utf-8", "replace")) % FEATURES for t in (*kinds, *shape)], np.int32))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_grades(examples: DataFrame, rows: int = FIT_ROWS, least: int = 3, steps: int = 300, sparsity: float = 0.5) -> OrdinalModel:
    """Fits on about ``rows`` rows of ``examples(text, grade)`` at most, chosen by the hash of their text.

    Grades are whole numbers from 0. Rows with a null are left out. Features in fewer than ``least`` rows get no weight, and
    ``sparsity`` (an L1 penalty) takes it from those that tell little, so that long texts don't add up noise.
    """
    examples = examples.select("text", F.col("grade").cast("int").alias("grade")).dropna()
    share = rows / max(1, examples.count())
    chosen = examples.withColumn("key", F.xxhash64("text")).filter(F.pmod("key", F.lit(1 << 20)) < share * (1 << 20))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"key": batch["key"], "grade": batch["grade"], "features": [_features(t) for t in batch["text"]]})

    # A fixed order, because sums of floating-point numbers depend on it.
    sample = chosen.mapInPandas(run, "key long, grade int, features array<int>").toPandas().sort_values(["key", "grade"], ignore_index=True)
    grades = sample["grade"].to_numpy(int)
    top = int(grades.max(initial=1))
    lengths = np.array([len(x) for x in sample["features"]], int)
    at = np.concatenate([*sample["features"], np.empty(0, np.int32)]).astype(int)
    row = np.repeat(np.arange(len(sample)), lengths)
    often = np.bincount(at, minlength=FEATURES) >= least
    row, at = row[often[at]], at[often[at]]
    above = grades[:, None] >= np.arange(1, top + 1)
    weights, cuts = np.zeros(FEATURES), np.linspace(-1.0, 1.0, top)
    speed_w, speed_t, rate = np.full(FEATURES, 1e-8), np.full(top, 1e-8), 0.3
    for _ in range(steps if len(sample) else 0):
        value = np.bincount(row, weights=weights[at], minlength=len(sample))
        error = _sigmoid(value[:, None] - cuts) - above
        slope = np.bincount(at, weights=error.sum(axis=1)[row], minlength=FEATURES)
        lean = -error.sum(axis=0)
        speed_w += slope**2
        speed_t += lean**2
        step = rate / np.sqrt(speed_w)
        weights -= step * slope
        weights = np.sign(weights) * np.maximum(np.abs(weights) - sparsity * step, 0)
        cuts = np.sort(cuts - rate * lean / np.sqrt(speed_t))
    return OrdinalModel(weights.astype(np.float32), cuts)


def grade_documents(docs: DataFrame, model: OrdinalModel, at_least: float = 0.6) -> DataFrame:
    """``docs`` with ``expected_grade``, ``p_top`` (chance of the highest grade) and ``kept`` (``p_top`` reaches ``at_least``).

    Null and empty texts are graded as texts without words. Columns of ``docs`` with these names are replaced.
    """

    @F.pandas_udf("expected_grade double, p_top double")
    def grade(texts: pd.Series) -> pd.DataFrame:
        values = np.array([model.weights[_features(t)].sum(dtype=float) for t in texts])
        chances = _sigmoid(values[:, None] - model.thresholds)
        return pd.DataFrame({"expected_grade": chances.sum(axis=1), "p_top": chances[:, -1]})

    kept = [c for c in docs.columns if c not in ("expected_grade", "p_top", "kept")]
    return (
        docs.select(*kept, grade("text").alias("__grade"))
        .select(*kept, "__grade.*")
        .withColumn("kept", F.col("p_top") >= at_least)
    )


def graded_examples(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> DataFrame:
    """``text, grade`` of at most ``rows`` labelled documents: 0 toxic, 1 neither toxic nor good, 2 good.

    The labels are chosen first, by the hash of their doc_id, and only they are sent to where the texts are. Labels with a null are left
    out, and each of several labels of one document gives an example.
    """
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("toxic") == 0, 1 + F.col("quality"))
    chosen = labels.select("doc_id", grade.alias("grade")).dropna().orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
