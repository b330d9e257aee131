"""Near copies among embeddings, by hashing random projections to points of the E8 lattice.

Each table rotates a unit vector into eight dimensions and rounds it to the nearest point of the E8 lattice, the densest
packing there, whose cells are close to balls. Close vectors mostly round to the same point or to one of its neighbours,
so each vector is entered under its nearest point and under the points that slightly shifted copies of it round to. Vectors that share a point
are compared by their cosine in double precision.

A pair can meet under several points. It counts only under the first that both are entered at, which either
side can tell from its own list, so links are counted without writing a row for each pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.llm.components import connected_components
from bourse.llm.groups import whole_groups
from bourse.llm.shingles import mixed
from bourse.llm.stored import cut, stored

#: Tables, and lattice points that a vector is entered under in each.
TABLES, PROBES = 12, 3
#: Length of a lattice step, as a multiple of the distance between unit vectors right at the threshold.
SPREAD = 3.0
#: Vectors in a block; a fuller point is compared block by block.
BLOCK = 1024


def nearest_e8(x: np.ndarray) -> np.ndarray:
    """The nearest E8 points, doubled so that they are whole numbers.

    E8 is D8 (whole coordinates with an even sum) together with D8 shifted by a half in each coordinate.
    """

    def nearest_d8(y: np.ndarray) -> np.ndarray:
        whole = np.rint(y)
        odd = np.flatnonzero(whole.sum(axis=1) % 2 != 0)
        worst = np.abs(y - whole)[odd].argmax(axis=1)
        whole[odd, worst] += np.where(y[odd, worst] >= whole[odd, worst], 1, -1)
        return whole

    a, b = nearest_d8(x), nearest_d8(x - 0.5) + 0.5
    closer = ((x - a) ** 2).sum(axis=1) <= ((x - b) ** 2).sum(axis=1)
    return np.rint(2 * np.where(closer[:, None], a, b)).astype(np.int64)


def lattice_keys(vectors: np.ndarray, cosine: float) -> np.ndarray:
    """Hashed lattice points of unit vectors, ``PROBES`` for each table; a repeated point is 0."""
    rng = np.random.default_rng(23)
    keys = np.zeros((len(vectors), TABLES * PROBES), np.int64)
    step = SPREAD * np.sqrt(2 - 2 * cosine)
    for t in range(TABLES):
        flat = vectors @ rng.normal(size=(vectors.shape[1], 8)) / step + rng.random(8)
        home = nearest_e8(flat)
        away = flat - home / 2
        for p in range(PROBES):
            point = home if p == 0 else nearest_e8(flat + away * (0.5 * p))
            key = np.full(len(vectors), t * 131 + 7, np.uint64)
            with np.errstate(over="ignore"):
                for c in range(8):
                    key = mixed(key * np.uint64(31) + point[:, c].astype(np.uint64))
            keys[:, t * PROBES + p] = key.view(np.int64)
        for p in range(1, PROBES):
            mine = keys[:, t * PROBES : t * PROBES + p]
            keys[(mine == keys[:, t * PROBES + p, None]).any(axis=1), t * PROBES + p] = 0
    return keys


def _first_shared(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """For each pair of key lists, the first key of ``x`` that ``y`` has in the same table, with ``x`` the lower node."""
    tables = x.reshape(len(x), -1, PROBES), y.reshape(len(y), -1, PROBES)
    same = ((tables[0][:, :, :, None] == tables[1][:, :, None, :]) & (tables[0][:, :, :, None] != 0)).any(axis=3)
    return x[np.arange(len(x)), same.reshape(len(x), -1).argmax(axis=1)]


def _links(cosine: float):
    """Per vector of a block the linked vectors that it first meets there, and enough links to connect them all."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, ends in whole_groups(batches, ["key", "low", "high"]):
            node, weight = frame["node"].to_numpy(), frame["copies"].to_numpy()
            part, key = frame["part"].to_numpy(), frame["key"].to_numpy()
            low, high = frame["low"].to_numpy(), frame["high"].to_numpy()
            vectors = np.frombuffer(b"".join(frame["unit"]), "<f8").reshape(len(frame), -1)
            keys = np.frombuffer(b"".join(frame["keys"]), "<i8").reshape(len(frame), -1)
            out = []
            for lo, hi in zip(ends[:-1], ends[1:]):
                if hi - lo < 2:
                    continue
                near = np.triu(vectors[lo:hi] @ vectors[lo:hi].T >= cosine, 1)
                if low[lo] != high[lo]:
                    near &= part[lo:hi, None] != part[None, lo:hi]
                i, j = (x + lo for x in np.nonzero(near))
                for k in range(0, len(i), 1 << 16):  # bounds the memory of a block in which all are alike
                    a, b = i[k : k + (1 << 16)], j[k : k + (1 << 16)]
                    swap = node[a] > node[b]
                    a, b = np.where(swap, b, a), np.where(swap, a, b)
                    mine = _first_shared(keys[a], keys[b]) == key[lo]
                    out.append((a[mine], b[mine]))
            if out:
                a, b = (np.concatenate(x) for x in zip(*out))
                found = np.bincount(a, weights=weight[b], minlength=len(frame)) + np.bincount(b, weights=weight[a], minlength=len(frame))
                more = np.stack([a, b])[:, _forest(a, b, len(frame))]
                yield pd.DataFrame({"a": node, "b": node, "n": found.astype(np.int64)}).query("n > 0")
                yield pd.DataFrame({"a": node[more[0]], "b": node[more[1]], "n": 0})

    return run


def _forest(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """Positions of links that connect what all the links ``(a, b)`` connect, fewer than ``size``."""
    label, chosen = np.arange(size), []
    while True:
        x, y = label[a], label[b]
        apart = np.flatnonzero(x != y)
        if not len(apart):
            return np.concatenate([*chosen, np.empty(0, int)]).astype(int)
        upper, lower = np.maximum(x, y)[apart], np.minimum(x, y)[apart]
        _, first = np.unique(upper, return_index=True)
        chosen.append(apart[first])
        hang = np.arange(size)
        hang[upper[first]] = lower[first]
        while (hang != hang[hang]).any():
            hang = hang[hang]
        label = hang[label]


def embedding_links(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors(vec_id, embedding)``.

    ``n_links`` counts the other rows found with at least this cosine; ``component_id`` is the smallest vec_id that
    links reach, the own one included, and ``kept`` marks it. Null, zero and empty vectors and those with null or non-finite
    components link with nothing. Equal vectors link with each other and are compared as one; rows that share a
    vec_id count one by one. Vectors of different lengths never link. Other columns are not read.
    """

    def enter(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            raw = [np.zeros(0) if x is None else np.array([np.nan if y is None else y for y in x], float) for x in batch["embedding"]]
            good = [len(x) > 0 and np.isfinite(x).all() and x.any() for x in raw]
            units: list[bytes | None] = [None] * len(raw)
            keys: list[bytes | None] = [None] * len(raw)
            for size in {len(x) for x, ok in zip(raw, good) if ok}:
                rows = [k for k, x in enumerate(raw) if good[k] and len(x) == size]
                unit = np.stack([raw[k] for k in rows])
                unit /= np.abs(unit).max(axis=1)[:, None]
                unit /= np.linalg.norm(unit, axis=1)[:, None]
                for k, u, own in zip(rows, unit, lattice_keys(unit, cosine)):
                    units[k], keys[k] = u.astype("<f8").tobytes(), own.astype("<i8").tobytes()
            yield pd.DataFrame({"vec_id": batch["vec_id"], "unit": units, "keys": keys})

    rows = stored(
        vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
        .mapInPandas(enter, "vec_id long, unit binary, keys binary")
        .withColumn("same", F.md5("unit")),
        "vectors",
    )
    classes = stored(
        rows.filter("same is not null")
        .groupBy("same")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.first("unit").alias("unit"), F.first("keys").alias("keys"))
        .filter("node is not null"),
        "vector_classes",
    )

    def unfold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = [np.frombuffer(x, "<i8") for x in batch["keys"]]
            out = pd.DataFrame({"node": np.repeat(batch["node"].to_numpy(), [len(x) for x in own]), "key": np.concatenate([*own, np.empty(0, np.int64)])})
            yield out[out["key"] != 0]

    entered = stored(classes.select("node", "keys").mapInPandas(unfold, "node long, key long"), "vector_entries")
    full = cut(entered.groupBy("key").agg(F.count("*").alias("size")).filter("size > 1"))
    parts = F.ceil(F.col("size") / BLOCK)
    others = F.sequence(F.lit(0).cast("long"), parts - 1)
    blocks = (
        entered.join(full, "key")
        .withColumn("part", F.pmod(F.xxhash64("node"), parts))
        .withColumn("other", F.explode(others))
        .select("key", "node", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
        .join(classes.select("node", "copies", "unit", "keys"), "node")
        .repartition("key", "low", "high")
        .sortWithinPartitions("key", "low", "high", "node")
    )
    found = stored(blocks.mapInPandas(_links(cosine), "a long, b long, n long"), "vector_links")
    counts = found.filter("n > 0").groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
    labels = connected_components(found.filter("n = 0").select("a", "b"))
    named = stored(
        classes.select("same", "node", "copies")
        .join(counts, "node", "left")
        .join(labels, "node", "left")
        .select("same", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id")),
        "vector_labels",
    )
    return rows.join(named, "same", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("component_id", "vec_id"), F.lit(True)).alias("kept"),
    )
