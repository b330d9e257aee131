"""Language identification with hyperdimensional letter vectors.

Every letter has a fixed random vector of +1 and -1. A trigram's vector binds its letters: the first rotated by two places,
the second by one, multiplied place by place. A text's vector bundles (adds) its trigrams, a language's prototype
bundles all texts known to be in that language, and a text gets the language whose prototype has the highest cosine.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bourse.llm.shingles import mixed

DIMENSIONS = 1024
#: Characters handled at once; a longer text is handled alone, whole.
BATCH_CHARS = 1 << 19
UNKNOWN = "und"
#: Cosines of unrelated vectors stay below this, four times their standard deviation.
NOISE = 4 / DIMENSIONS**0.5
#: A language's floor is this percentile of the cosines that texts in other languages have with it, counted in so many steps up to 1.
STRANGE, STEPS = 99, 10_000
_SPACE = 32


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or a space if it is none."""
    table = np.full(sys.maxunicode + 1, _SPACE, np.uint32)
    for point in range(sys.maxunicode + 1):
        c = chr(point)
        if c.isalpha():
            low = c.lower()
            table[point] = ord(low) if len(low) == 1 else point
    return table


def _letter_vectors(points: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        seeds = mixed(points.astype(np.uint64) + np.uint64(977))
        words = mixed(seeds[:, None] + np.arange(1, DIMENSIONS // 64 + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return np.unpackbits(words.view(np.uint8), axis=1).astype(np.int8) * 2 - 1


def _trigram_vectors(codes: np.ndarray) -> np.ndarray:
    letters = [(codes >> shift) & 0x1FFFFF for shift in (42, 21, 0)]
    known, at = np.unique(np.concatenate(letters), return_inverse=True)
    vectors = _letter_vectors(known)
    a, b, c = at.reshape(3, -1)
    return np.roll(vectors, 2, axis=1)[a] * np.roll(vectors, 1, axis=1)[b] * vectors[c]


def _codes(text: str) -> np.ndarray:
    """The trigrams of a text's letters; runs of other characters count as one space."""
    if not isinstance(text, str):
        return np.empty(0, np.int64)
    points = _letters()[np.frombuffer(f" {text} ".encode("utf-32-le", "surrogatepass"), "<u4")].astype(np.int64)
    points = points[(points != _SPACE) | (np.append(0, points[:-1]) != _SPACE)]
    return points[:-2] << 42 | points[1:-1] << 21 | points[2:] if len(points) > 2 else np.empty(0, np.int64)


def _bundles(texts) -> Iterator[np.ndarray]:
    """Vectors of the texts, in blocks; a text without letters has a zero vector."""
    held: list[np.ndarray] = []
    size = 0

    def done() -> np.ndarray:
        found, at = np.unique(np.concatenate(held), return_inverse=True)
        out = np.zeros((len(held), DIMENSIONS), np.float32)
        row = np.repeat(np.arange(len(held)), [len(x) for x in held])
        for k in range(0, len(found), 8192):  # bounds the memory of texts in scripts with many letters
            part = (at >= k) & (at < k + 8192)
            width = min(8192, len(found) - k)
            counts = np.bincount(row[part] * width + at[part] - k, minlength=len(held) * width)
            out += counts.reshape(len(held), width).astype(np.float32) @ _trigram_vectors(found[k : k + width]).astype(np.float32)
        return out

    for text in texts:
        codes = _codes(text)
        if held and (size + len(codes) > BATCH_CHARS or len(held) >= 512):
            yield done()
            held, size = [], 0
        held.append(codes)
        size += len(codes)
    if held:
        yield done()


def learn_languages(examples: DataFrame) -> dict[str, np.ndarray]:
    """Unit prototypes by language from all rows of ``examples(text, lang)``; rows with a null in either are left out.

    Each task adds up its texts, and Spark the tasks' sums, so what reaches the caller is one vector for each language.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            done = 0
            for block in _bundles(batch["text"]):
                langs = batch["lang"].iloc[done : done + len(block)].to_numpy()
                done += len(block)
                for lang in set(langs):
                    sums[lang] = sums.get(lang, 0) + block[langs == lang].sum(axis=0, dtype=np.float64)
        if sums:
            yield pd.DataFrame({"lang": list(sums), "bundle": list(sums.values())})

    parts = examples.select("text", "lang").dropna().mapInPandas(run, "lang string, bundle array<double>")
    rows = parts.select("lang", F.posexplode("bundle")).groupBy("lang", "pos").agg(F.sum("col").alias("v"))
    vectors: dict[str, np.ndarray] = {}
    for lang, cells in rows.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("pos", "v")))["v"]).collect():
        vector = np.array(cells)
        if vector.any():
            vectors[lang] = vector / np.linalg.norm(vector)
    return dict(sorted(vectors.items()))


def _cosines(texts: pd.Series, prototypes: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Cosines of each text with each prototype, and whether it has letters."""
    matrix = np.array([*prototypes.values()], np.float32).reshape(-1, DIMENSIONS)
    cosines, lettered = [np.empty((0, len(matrix)), np.float32)], [np.empty(0, bool)]
    for block in _bundles(texts):
        norms = np.linalg.norm(block, axis=1)
        cosines.append(block @ matrix.T / np.maximum(norms, 1e-9)[:, None])
        lettered.append(norms > 0)
    return np.concatenate(cosines), np.concatenate(lettered)


def _prediction(text: str, prototypes: dict[str, np.ndarray]) -> Column:
    """``lang_pred`` and ``score`` of a text column, as a struct."""
    names = np.array([*prototypes, UNKNOWN], dtype=object)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        cosines, lettered = _cosines(texts, prototypes)
        best = cosines.argmax(axis=1) if len(prototypes) else np.zeros(len(texts), int)
        best = np.where(lettered & bool(prototypes), best, len(prototypes))
        score = np.where(best < len(prototypes), np.clip(cosines.max(axis=1, initial=0), 0, 1), 0)
        return pd.DataFrame({"lang_pred": names[best], "score": score.astype(float)})

    return predict(text)


def identify_languages(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the cosine with that language's prototype, 0 at least.

    Null texts and texts without letters get ``und`` and 0, as every text does if there are no prototypes. Ties go to the first
    language by name. Columns of ``docs`` with these names are replaced; no column but ``text`` is looked at.
    """
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.select(*kept, _prediction("text", prototypes).alias("__found")).select(*kept, "__found.*")


def language_floors(examples: DataFrame, prototypes: dict[str, np.ndarray]) -> dict[str, float]:
    """For each language the score below which a text is as unlike it as texts in the other languages are.

    Taken from all rows of ``examples(text, lang)``: each task counts its cosines by steps, Spark adds the counts up, and the floor is the
    percentile's step. A floor is never below what chance gives.
    """
    names = np.array([*prototypes], dtype=object)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros((len(names), 2 * STEPS + 1), np.int64)
        for batch in batches:
            cosines, lettered = _cosines(batch["text"], prototypes)
            steps = np.clip(np.ceil(cosines * STEPS), -STEPS, STEPS).astype(int) + STEPS
            for k, lang in enumerate(names):
                counts[k] += np.bincount(steps[lettered & (batch["lang"] != lang).to_numpy(), k], minlength=2 * STEPS + 1)
        k, step = counts.nonzero()
        yield pd.DataFrame({"lang": names[k], "step": step - STEPS, "n": counts[k, step]})

    parts = examples.select("text", "lang").dropna().mapInPandas(run, "lang string, step long, n long")
    by_lang = Window.partitionBy("lang")
    counted = parts.groupBy("lang", "step").agg(F.sum("n").alias("n")).select(
        "lang", "step", F.sum("n").over(by_lang.orderBy("step")).alias("up_to"), F.sum("n").over(by_lang).alias("total")
    )
    found = dict(counted.filter(F.col("up_to") * 100 >= F.col("total") * STRANGE).groupBy("lang").agg(F.min("step")).collect())
    return {lang: max(NOISE, found.get(lang, 0) / STEPS) for lang in prototypes}


def in_known_languages(docs: DataFrame, examples: Column) -> DataFrame:
    """The rows of ``docs(text, lang)`` whose text is like one of the languages of those that ``examples`` selects.

    A text must score higher with its language than texts in other languages do. All columns stay as they are.
    """
    known = docs.filter(examples)
    prototypes = learn_languages(known)
    floors = F.create_map(*[F.lit(x) for pair in language_floors(known, prototypes).items() for x in pair]) if prototypes else F.lit(None).cast("map<string,double>")
    found = _prediction("text", prototypes)
    return docs.withColumn("__found", found).filter(F.col("__found.score") >= F.try_element_at(floors, F.col("__found.lang_pred"))).drop("__found")


def is_held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, by id, that prototypes are not learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))
