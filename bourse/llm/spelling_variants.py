"""Groups spelling variants of words with an index of variable-length grams.

Two words are near if one inserted, deleted or replaced letter turns one into the other. They are found like this:

1. The gram dictionary holds all pairs of letters, and a longer gram only if it extends a frequent one, so common beginnings
   get long grams. A word is cut into the longest dictionary gram at each place, without those inside another.
2. One edit changes only the grams around it. For each word the highest number of grams that any edit can change is
   counted. Near words share all others, so they share one of the rarest grams, one more than that number.
3. Each word is listed under those rarest grams. An edit lies on one side of a shared gram and the other side is
   the same in both words, so that side is part of the list's key. Crowded lists are split once more, by the edited side
   with one letter left out.
4. Words that meet in a list are compared.

All tables here grow with the vocabulary, and Spark takes those with exploded rows for much smaller than they are. So their joins ask
for a sort-merge join, which never gathers a side in the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.llm.stored import cut, stored

LETTERS = r"A-Za-zÀ-ÿ"
SHORTEST = 2
#: A gram that occurs more often is extended, and a list with more words is split.
FREQUENT, CROWDED = 256, 64
_ASCII = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def document_words(docs: DataFrame, least: int = 6) -> DataFrame:
    """``doc_id, word`` for every run of at least ``least`` letters, A-Z in lower case. Null texts have none."""
    found = F.regexp_extract_all(F.translate("text", *_ASCII), F.lit(f"[{LETTERS}]{{{least},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(found).alias("word"))


def grams_of(word: str, lengths: list[int]) -> list[tuple[int, int]]:
    """``start, end`` of the grams of a word, from the longest gram at each start; one inside another is left out."""
    kept: list[tuple[int, int]] = []
    for start, length in enumerate(lengths):
        if not kept or start + length > kept[-1][1]:
            kept.append((start, start + length))
    return kept


def most_affected(grams: list[tuple[int, int]], size: int, longest: int) -> int:
    """The highest number of ``grams`` that one edit of a word of ``size`` letters can change.

    A gram that the edit touches changes. One to its right can vanish inside a new, longer gram that starts at or before the edit.
    """
    changed = [sum(a <= at < b or at < a and b <= at + longest for a, b in grams) for at in range(size)]
    inserted = [sum(a < at < b or at <= a and b < at + longest for a, b in grams) for at in range(size + 1)]
    return max(changed + inserted)


def _listed(longest: int):
    """The lists that each word stands in: ``gram, side`` that must agree, and ``rest``, where the edit is."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for word, n, found in zip(batch["word"], batch["n"], batch["counts"]):
                padded = f"\x02{word}\x03"
                counts = {(x["start"], x["length"]): x["count"] for x in found}
                lengths = []
                for start in range(len(padded) - SHORTEST + 1):
                    length = SHORTEST
                    while length < longest and start + length < len(padded) and counts[start, length] > FREQUENT:
                        length += 1
                    lengths.append(length)
                grams = grams_of(padded, lengths)
                rarest = sorted((counts[a, b - a], padded[a:b], a) for a, b in grams)[: most_affected(grams, len(padded), longest) + 1]
                for _, gram, a in rarest:
                    before, after = padded[:a], padded[a + len(gram) :]
                    out.append((word, n, gram, f"<{before}", after))
                    out.append((word, n, gram, f">{after}", before))
            yield pd.DataFrame(out, columns=["word", "n", "gram", "side", "rest"])

    return run


def near_words(words: DataFrame, least: int) -> DataFrame:
    """``word, near, n`` in both directions for all near pairs of ``words(word, n)``; ``n`` belongs to ``near``.

    Words are distinct and have at least ``least`` letters, four or more. Grams are at most so long that near words share one.
    """
    if least < 4:
        raise ValueError("words need at least four letters")
    longest = (least + 2) // 2
    padded = F.concat(F.lit("\x02"), F.col("word"), F.lit("\x03"))
    places = F.flatten(F.transform(F.sequence(F.lit(SHORTEST), F.lit(longest)), lambda q: F.transform(
        F.sequence(F.lit(0), F.length(padded) - q), lambda at: F.struct(at.alias("start"), q.alias("length"), F.substring(padded, at + 1, q).alias("gram")))))
    grams = words.select("word", "n", F.explode(places).alias("g")).select("word", "n", "g.*")
    counted = grams.groupBy("gram").agg(F.count("*").alias("count"))
    spelled = grams.hint("merge").join(counted, "gram").groupBy("word", "n").agg(F.collect_list(F.struct("start", "length", "count")).alias("counts"))
    listed = stored(spelled.mapInPandas(_listed(longest), "word string, n long, gram string, side string, rest string"), "gram_lists")
    crowded = cut(listed.groupBy("gram", "side").agg(F.count("*").alias("size")).filter(F.col("size") > CROWDED))
    shorter = F.transform(F.sequence(F.lit(1), F.length("rest")), lambda at: F.concat(F.substring("rest", F.lit(1), at - 1), F.substring("rest", at + 1, F.length("rest"))))
    split = F.when(F.col("size").isNull(), F.array(F.lit(""))).when(F.length("rest") > 0, F.array_distinct(F.array_append(shorter, F.col("rest")))).otherwise(F.array("rest"))
    placed = listed.hint("merge").join(crowded, ["gram", "side"], "left").select("word", "n", F.xxhash64("gram", "side").alias("list"), F.explode(split).alias("part"))
    placed = stored(placed.select("word", "n", F.xxhash64("list", "part").alias("list")), "gram_places")
    a, b = placed.alias("a").hint("merge"), placed.alias("b")
    close = (F.col("a.word") < F.col("b.word")) & (F.levenshtein("a.word", "b.word", 1) == 1)
    pairs = a.join(b, (F.col("a.list") == F.col("b.list")) & close).select(F.col("a.word").alias("x"), F.col("a.n").alias("nx"), F.col("b.word").alias("y"), F.col("b.n").alias("ny"))
    pairs = stored(pairs.distinct(), "near_words")
    return pairs.select(F.col("x").alias("word"), F.col("y").alias("near"), F.col("ny").alias("n")).union(pairs.select("y", "x", "nx"))


def spelling_variants(words: DataFrame, least: int = 6, often: int = 5, ratio: int = 5) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each distinct word in ``words(word)``, one row for each occurrence.

    Words with fewer than ``least`` letters or ``often`` occurrences (``n``) are left out, as nulls are. ``n_near`` counts the near words.
    ``form`` is the near word with the most occurrences (ties: the smallest), if it has at least ``ratio`` times as many as the word;
    ``form_n`` is its count. ``root`` is where the forms lead, the word itself if it has none. Other columns are not read.
    """
    if ratio < 2:
        raise ValueError("a form must be more frequent than its variants")
    counted = words.filter(F.length("word") >= least).groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= often)
    counted = stored(counted, "word_counts")
    near = near_words(counted, least).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("n")).alias("less"), "near")).alias("best"))
    good = -F.col("best.less") >= ratio * F.col("n")
    forms = stored(
        counted.hint("merge").join(near, "word", "left").select(
            "word", F.when(good, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(good, -F.col("best.less")).alias("form_n")
        ),
        "word_forms",
    )
    # A form is at least ``ratio`` times as frequent, so chains are short, and each pass doubles the steps taken.
    roots, steps = cut(forms.filter("form is not null").select("word", F.col("form").alias("root"))), 0
    while steps != (steps := roots.agg(F.bit_xor(F.xxhash64("word", "root"))).first()[0]):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = cut(roots.hint("merge").join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return forms.hint("merge").join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
