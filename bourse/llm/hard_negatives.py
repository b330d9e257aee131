"""Hard negatives for contrastive training: rows of another label that score just below an anchor's positives.

Anchors meet all rows in blocks of bounded size. A first pass finds each anchor's positives. The second knows their
scores, so a block passes on only the few negatives that could come first in a positive's window. What is left is shuffled
by anchor and sorted by descending score inside the partitions, so one pass over the sorted rows opens a
window at each positive and gives out its negatives, with only the open windows of the current anchor in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bourse.llm.stored import stored

#: Vectors in a block, at most on average, and pairs that are scored at once.
BLOCK, PAIRS = 1 << 17, 1 << 22
#: Scaled components from here on would give scores that don't fit 64 bits.
LARGEST = 1 << 28
_LOWEST = np.iinfo(np.int64).min


def _matrix(frame: pd.DataFrame) -> np.ndarray:
    return np.stack(frame["scaled"].to_list()).astype(np.int64)


def _scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer inner products; the floating-point product is exact while all sums fit its 53 bits."""
    if int(np.abs(a).max()) * int(np.abs(b).max()) * a.shape[1] < 1 << 53:
        return (a.astype(float) @ b.T.astype(float)).astype(np.int64)
    return a @ b.T


def _highest(scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each row's ``count`` highest scores; ties go to the earlier column, and excluded pairs hold ``_LOWEST``."""
    if scores.shape[1] > count:
        least = np.partition(scores, scores.shape[1] - count, axis=1)[:, -count, None]
        above, level = scores > least, scores == least
        scores = np.where(above | (level & (level.cumsum(axis=1) <= count - above.sum(axis=1, keepdims=True))), scores, _LOWEST)
    return np.nonzero(scores != _LOWEST)


def _met(anchors: DataFrame, rows: DataFrame, anchor_parts: int, row_parts: int, score, schema: str) -> DataFrame:
    """``score(anchors, rows)`` for every block of anchors with every block of rows."""

    def dealt(df: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(parts))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long")))
        )

    left = dealt(anchors, "anchor_part", anchor_parts, "row_part", row_parts)
    right = dealt(rows, "row_part", row_parts, "anchor_part", anchor_parts)
    right = right.toDF(*right.columns)  # columns of its own, as both sides come from one table
    keys = "anchor_part", "row_part"

    def run(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(a) and len(b):
            b = b.sort_values("vec_id", ignore_index=True)
            size = max(1, PAIRS // len(b))
            found = [score(a.iloc[k : k + size], b) for k in range(0, len(a), size)]
        return pd.concat(found) if found else pd.DataFrame({"anchor_id": [], "vec_id": [], "score": []}, dtype=np.int64)

    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(run, schema)


def _found(a: pd.DataFrame, b: pd.DataFrame, scores: np.ndarray, i: np.ndarray, j: np.ndarray) -> pd.DataFrame:
    return pd.DataFrame({"anchor_id": a["vec_id"].to_numpy()[i], "vec_id": b["vec_id"].to_numpy()[j], "score": scores[i, j]})


def hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, scale: int = 256
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` from ``vectors(vec_id, embedding, label)``.

    Components are multiplied by ``scale`` and rounded down, and a score is their integer inner product, so results don't
    depend on the order of additions. ``anchors`` is a condition on ``vec_id``. An anchor's positives are its ``positives``
    highest-scoring other rows of the same label. Each gets the ``negatives`` highest-scoring rows of other labels whose score
    lies between ``low`` and ``high`` percent of its own. Ties go to the smaller vec_id.

    Rows with a null vec_id or label, a null or empty vector, or a null, non-finite or huge component (``LARGEST`` after scaling)
    take no part. Of rows that share a vec_id, the one with the smallest label, then vector, counts. All vectors have the
    length that most of them have; others take no part. Other columns are not read.
    """
    scaled = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * scale))
    usable = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x.cast("double")) * scale < LARGEST), F.lit(False)))
    rows = (
        vectors.filter(usable & (F.size("embedding") > 0))
        .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), scaled.cast("array<int>").alias("scaled"))
        .dropna()
        .groupBy("vec_id")
        .agg(F.min(F.struct("label", "scaled")).alias("row"))
        .select("vec_id", "row.*")
    )
    rows = stored(rows, "scaled_vectors")
    lengths = rows.groupBy(F.size("scaled").alias("length")).agg(F.count("*").alias("n"), F.count_if(anchors).alias("anchors")).orderBy(F.desc("n"), "length").first()
    length, n, n_anchors = lengths or (0, 0, 0)
    rows = rows.filter(F.size("scaled") == length)
    blocks = max(1, -(-n_anchors // BLOCK)), max(1, -(-n // BLOCK), rows.sparkSession.sparkContext.defaultParallelism)
    pair = "anchor_id long, vec_id long, score long"

    def best_positives(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        out = []
        for label in a["label"].unique():
            mine, same = a[a["label"] == label], b[b["label"] == label]
            if len(same):
                scores = _scores(_matrix(mine), _matrix(same))
                scores[mine["vec_id"].to_numpy()[:, None] == same["vec_id"].to_numpy()] = _LOWEST
                out.append(_found(mine, same, scores, *_highest(scores, positives)))
        return pd.concat(out) if out else pd.DataFrame({"anchor_id": [], "vec_id": [], "score": []}, dtype=np.int64)

    chosen = rows.filter(anchors)
    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    near = _met(chosen, rows, *blocks, best_positives, pair)
    near = stored(near.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= positives).drop("place"), "positives")

    def window_negatives(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        scores = _scores(_matrix(a), _matrix(b))
        other = a["label"].to_numpy()[:, None] != b["label"].to_numpy()
        wanted = np.zeros(scores.shape, bool)
        tops = a["tops"].to_list()
        for k in range(max(map(len, tops))):
            has = np.array([k < len(t) for t in tops])[:, None]
            top = np.array([t[k] if k < len(t) else 0 for t in tops])[:, None]
            inside = has & other & (100 * scores >= low * top) & (100 * scores <= high * top)
            wanted[_highest(np.where(inside, scores, _LOWEST), negatives)] = True
        return _found(a, b, scores, *np.nonzero(wanted))

    tops = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list("score").alias("tops"))
    far = _met(chosen.join(tops, "vec_id"), rows, *blocks, window_negatives, pair)
    both = near.withColumn("negative", F.lit(False)).union(far.withColumn("negative", F.lit(True)))

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        anchor, windows = None, []
        for batch in batches:
            out = []
            for own, vec_id, score, negative in zip(*(batch[c].tolist() for c in ("anchor_id", "vec_id", "score", "negative"))):
                if own != anchor:
                    anchor, windows = own, []
                if not negative:
                    windows.append([vec_id, score, 0])
                    continue
                for window in windows:
                    positive, top, given = window
                    if given < negatives and low * top <= 100 * score <= high * top:
                        window[2] += 1
                        out.append((anchor, positive, window[2], vec_id, top, score))
            yield pd.DataFrame(out, columns=["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"])

    return (
        both.repartition("anchor_id")
        .sortWithinPartitions("anchor_id", F.desc("score"), "negative", "vec_id")
        .mapInPandas(walk, "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    )
