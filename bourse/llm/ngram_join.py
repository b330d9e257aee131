"""Similarity self-join of documents on word n-grams, with a count-vector R-tree.

Two documents link when the Jaccard similarity of their sets of distinct word n-grams reaches a
threshold. The join runs in these steps:

1. One pass over the texts reduces each to its set size, a set signature, a count vector and min-hash keys.
   Documents with the same set become one class.
2. Classes that share a key meet in a block of bounded size. An R-tree over the block's count vectors
   bounds the overlap of each pair by the summed minima of the coordinates. Each class keeps its best
   earlier partner there; the exact similarity is then taken from the n-grams themselves.
3. The links found so far form components. Only keys that still join different components are searched
   again, now for every pair of classes from different components that passes the bound.

So a group of thousands of copies costs about one check per copy and not one per pair, while a link between
two components cannot be missed once their documents share a key. The number of keys is set so that a
pair right at the threshold shares none with a probability below ``MISS``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bourse.llm.components import connected_components
from bourse.llm.count_tree import count_vector, overlap_pairs
from bourse.llm.groups import whole_groups
from bourse.llm.shingles import mixed, shingle_sets
from bourse.llm.stored import cut, stored

#: Min-hashes that make one key.
ROWS = 4
#: Highest chance that a pair right at the threshold shares no key.
MISS = 1e-7
#: Classes in a block.
BLOCK = 256
#: Blocks' worth of classes in a part of a crowded key; two parts at most meet in one place.
WIDE = 8

_SKETCH = "doc_id long, n_shingles long, sig_a long, sig_b long, keys array<long>, counts binary"


def key_count(percent: int) -> int:
    """How many keys keep the chance of a missed pair at the threshold under ``MISS``."""
    return math.ceil(math.log(MISS) / math.log(1 - (percent / 100) ** ROWS))


def _sketches(width: int, keys: int):
    rng = np.random.default_rng(5)
    flips = rng.integers(0, 1 << 63, keys * ROWS, dtype=np.uint64)
    factors = rng.integers(0, 1 << 63, keys * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    places = mixed(np.arange(1, keys + 1, dtype=np.uint64))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_id, own in zip(batch["doc_id"], shingle_sets(batch["text"], width)):
                if not len(own):
                    out.append((doc_id, 0, 0, 0, [], b""))
                    continue
                least = np.min(
                    [((own[k : k + 4096, None] ^ flips) * factors).min(axis=0) for k in range(0, len(own), 4096)],
                    axis=0,
                )
                key = places.copy()
                for part in least.reshape(keys, ROWS).T:
                    key = mixed(key ^ part)
                signature = np.array([own.sum(dtype=np.uint64), mixed(own).sum(dtype=np.uint64)]).view(np.int64)
                out.append((doc_id, len(own), *signature.tolist(), key.view(np.int64), count_vector(own).tobytes()))
            yield pd.DataFrame(out, columns=["doc_id", "n_shingles", "sig_a", "sig_b", "keys", "counts"])

    return run


def _points(frame: pd.DataFrame) -> np.ndarray:
    return np.frombuffer(b"".join(frame["counts"]), "<u4").reshape(len(frame), -1)


def _best_partners(percent: int):
    """Of each class, its partner with the highest bound among those before it in its block."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, ends in whole_groups(batches, ["key", "part"]):
            points, node = _points(frame), frame["node"].to_numpy()
            a, b = [], []
            for lo, hi in zip(ends[:-1], ends[1:]):
                if hi - lo < 2:
                    continue
                i, j, shared = overlap_pairs(points[lo:hi], percent)
                order = np.lexsort((-shared, j))
                i, j = i[order], j[order]
                best = np.flatnonzero(np.diff(j, prepend=-1))
                a.append(node[lo + i[best]])
                b.append(node[lo + j[best]])
            if a:
                yield pd.DataFrame({"a": np.concatenate(a), "b": np.concatenate(b)}).drop_duplicates()

    return run


def _bridges(percent: int):
    """Every pair of classes from different components that passes the bound."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, ends in whole_groups(batches, ["key", "low", "high"]):
            points, node, component = _points(frame), frame["node"].to_numpy(), frame["component"].to_numpy()
            part, low, high = (frame[c].to_numpy() for c in ("part", "low", "high"))
            for lo, hi in zip(ends[:-1], ends[1:]):
                side = part[lo:hi] == low[lo] if low[lo] != high[lo] else None
                i, j, _ = overlap_pairs(points[lo:hi], percent, side)
                apart = component[lo + i] != component[lo + j]
                if apart.any():
                    yield pd.DataFrame({"a": node[lo + i[apart]], "b": node[lo + j[apart]]})

    return run


def _meetings(placed: DataFrame) -> DataFrame:
    """``key, node, component, part, low, high``: where classes of different components under one key meet.

    The classes of ``placed(key, node, component)`` are dealt to parts of bounded size, and parts ``low`` and ``high`` meet
    in one place, so each pair meets once for each key. Parts of a crowded key's largest component have negative numbers and
    don't meet each other. Keys with a single component are left out.
    """
    mixed_keys = cut(
        placed.groupBy("key", "component")
        .agg(F.count("*").alias("n"))
        .groupBy("key")
        .agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.max("n").alias("most"), F.sum("n").alias("all"), F.count("*").alias("kinds"))
        .filter("kinds > 1")
    )
    crowded = F.col("all") > BLOCK
    in_main = crowded & (F.col("component") == F.col("main"))
    mains = F.when(crowded, F.ceil(F.col("most") / (WIDE * BLOCK))).otherwise(0)
    rests = F.when(crowded, F.ceil((F.col("all") - F.col("most")) / (WIDE * BLOCK))).otherwise(1)
    part = F.when(in_main, -1 - F.pmod(F.xxhash64("node"), mains)).otherwise(F.pmod(F.xxhash64("node"), rests))
    others = F.sequence(F.when(in_main, F.lit(0).cast("long")).otherwise(-mains), rests - 1)
    return (
        placed.join(mixed_keys, "key")
        .select("key", "node", "component", part.alias("part"), F.explode(others).alias("other"))
        .select("key", "node", "component", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    )


def _verified(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose n-gram sets reach the threshold, counted exactly."""

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = [x.tobytes() for x in shingle_sets(batch["text"], width)]
            yield pd.DataFrame({"node": batch["doc_id"], "grams": own})

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            good = []
            for x, y in zip(batch["x"], batch["y"]):
                p, q = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                p, q = (p, q) if len(p) < len(q) else (q, p)
                at = np.searchsorted(q, p)
                shared = int((q[np.minimum(at, len(q) - 1)] == p).sum())
                good.append((100 + percent) * shared >= percent * (len(p) + len(q)))
            yield batch.loc[good, ["a", "b"]]

    pairs = cut(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    wanted = cut(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    grams = stored(
        docs.join(wanted, "doc_id", "left_semi").mapInPandas(sets, "node long, grams binary"), "ngram_sets"
    )
    return (
        pairs.join(grams.select(F.col("node").alias("a"), F.col("grams").alias("x")), "a")
        .join(grams.select(F.col("node").alias("b"), F.col("grams").alias("y")), "b")
        .mapInPandas(check, "a long, b long")
    )


def _sorted_blocks(rows: DataFrame, part: Column) -> DataFrame:
    """Rows of one key and part side by side in one task, smaller sets first."""
    return rows.withColumn("part", part).repartition("key", "part").sortWithinPartitions("key", "part", "n_shingles", "node")


def ngram_components(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest doc_id that links of at least ``percent`` Jaccard similarity reach,
    the document's own included. Words are runs of non-white-space with A-Z in lower case; a text with
    fewer than ``width`` words has its whole sequence as its only n-gram. Null, empty and blank
    texts have no n-grams and link with nothing. Repeated rows give repeated results; rows that share a
    doc_id count as one document. A row without a doc_id takes part through equal texts only.
    Other columns of ``docs`` are not read.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = stored(docs.mapInPandas(_sketches(width, key_count(percent)), _SKETCH), "ngram_sketches")
    classes = stored(
        sketches.filter("n_shingles > 0")
        .groupBy("sig_a", "sig_b", "n_shingles")
        .agg(F.min("doc_id").alias("node"), F.first("keys").alias("keys"), F.first("counts").alias("counts"))
        .filter("node is not null"),
        "ngram_classes",
    )

    keyed = classes.select("node", F.explode("keys").alias("key"))
    shared = cut(keyed.groupBy("key").agg(F.count("*").alias("size"), F.min("node").alias("head")).filter("size > 1"))
    members = stored(keyed.join(shared, "key"), "ngram_members")
    points = classes.select("node", "n_shingles", "counts")
    parts = F.ceil(F.col("size") / BLOCK)
    blocks = _sorted_blocks(members.join(points, "node"), F.pmod(F.xxhash64("node"), parts))
    near = blocks.select("key", "part", "node", "counts").mapInPandas(_best_partners(percent), "a long, b long")
    between_parts = (
        members.filter(parts > 1)
        .groupBy("key", "head", F.pmod(F.xxhash64("node"), parts))
        .agg(F.min("node").alias("b"))
        .select(F.col("head").alias("a"), "b")
        .filter("a <> b")
    )
    links = cut(_verified(near.union(between_parts), docs, width, percent))
    labels = cut(connected_components(links))

    placed = members.join(labels, "node", "left").select("key", "node", F.coalesce("component", "node").alias("component"))
    bridges = (
        _meetings(placed)
        .join(points, "node")
        .repartition("key", "low", "high")
        .sortWithinPartitions("key", "low", "high", "n_shingles", "node")
        .select("key", "part", "low", "high", "node", "component", "counts")
        .mapInPandas(_bridges(percent), "a long, b long")
    )
    more = cut(_verified(bridges, docs, width, percent))
    labels = connected_components(links.union(more))

    named = stored(
        classes.join(labels, classes["node"] == labels["node"], "left").select(
            "sig_a", "sig_b", "n_shingles", F.coalesce("component", classes["node"]).alias("component")
        ),
        "ngram_labels",
    )
    return sketches.select("doc_id", "n_shingles", "sig_a", "sig_b").join(
        named, ["sig_a", "sig_b", "n_shingles"], "left"
    ).select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def one_per_component(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near copies: the one with the smallest doc_id, then the smallest text hash.

    Different texts with the same doc_id are judged one by one, and rows without a doc_id come last in their group.
    Rows without words are all kept, unless they repeat both doc_id and text. All columns of ``docs`` are returned.
    """
    row = F.xxhash64(F.col("doc_id").isNull(), "doc_id", F.col("text").isNull(), "text")
    found = ngram_components(docs.select(row.alias("doc_id"), "text"), width, percent)
    groups = found.select(F.col("doc_id").alias("__row"), "component_id").distinct()
    ids = docs.select(row.alias("__row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash")).distinct()
    first = ids.join(groups, "__row").groupBy("component_id").agg(F.min(F.struct(F.col("id").isNull(), "id", "hash", "__row"))["__row"].alias("__row"))
    kept = docs.withColumn("__row", row).join(first.select("__row"), "__row", "left_semi")
    return kept.dropDuplicates(["__row"]).select(*docs.columns)
