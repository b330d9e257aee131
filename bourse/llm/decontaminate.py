"""Finds and removes passages of benchmark items in training documents, with DataFrame functions only.

A window is a run of ``window`` consecutive words of an item; a shorter item is one window as a whole. The scan
doesn't compare every window of every document. An occurrence of L words covers at least one block of
(L + 1) // 2 words that starts at a multiple of that length in the document, so only those blocks are hashed and looked
up in the set of item blocks. Texts with a hit are then searched for the windows themselves, word by word.

Words are runs of ASCII digits, letters and all characters beyond ASCII; A-Z count as a-z.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bourse.llm.stored import cut, stored

_OTHER = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD = f"[^{_OTHER}]+"
#: Rows of item blocks or windows that are sent to every executor (8 to 200 bytes each); more are joined by a shuffle.
BROADCAST_ROWS = 200_000


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_WORD), F.lit(0))


def _plain(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _sized(df: DataFrame) -> DataFrame:
    """A stored table, marked for broadcast only if its counted rows are few."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def _windows(benchmark: DataFrame, window: int) -> DataFrame:
    """``item_id, length, words`` of every window."""
    items = benchmark.select("item_id", _words(_plain(F.col("text"))).alias("all")).filter("size(all) > 0")
    items = items.withColumn("length", F.least(F.size("all"), F.lit(window)))
    starts = F.sequence(F.lit(1), F.size("all") - F.col("length") + 1)
    return items.withColumn("at", F.explode(starts)).select("item_id", "length", F.slice("all", F.col("at"), F.col("length")).alias("words"))


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> tuple[DataFrame, DataFrame]:
    """``(documents, hits)``.

    ``documents``: ``doc_id, text_key, n_words`` for every row of ``docs``. ``hits``: for each text that holds a window,
    ``text_key``, ``hit_words`` (sorted positions, from 0, of words inside any occurrence) and ``items``
    (ids of the items with a window in it). Equal texts share a key and are searched once.
    Null texts have no words. An empty benchmark gives no hits.
    """
    windows = stored(_windows(benchmark, window).distinct(), "benchmark_windows")
    lengths = sorted(r["length"] for r in windows.select("length").distinct().collect())
    sizes = sorted({(n + 1) // 2 for n in lengths})

    def blocks_of(size: int, step: int) -> Column:
        """Hashes of the runs of ``size`` words that start at every ``step``-th word."""
        starts = F.sequence(F.lit(1), F.size("words") - size + 1, F.lit(step))
        hashes = F.transform(starts, lambda at: F.xxhash64(F.slice(F.col("words"), at, size)))
        return F.when(F.size("words") >= size, hashes).otherwise(F.array().cast("array<long>"))

    def runs_of(length: int) -> Column:
        def run(at: Column) -> Column:
            gram = F.array_join(F.slice(F.col("words"), at + 1, length), " ")
            return F.struct(at.alias("at"), F.lit(length).alias("length"), gram.alias("gram"))

        runs = F.transform(F.sequence(F.lit(0), F.size("words") - length), run)
        return F.when(F.size("words") >= length, runs).otherwise(F.array().cast("array<struct<at:int,length:int,gram:string>>"))

    text = F.coalesce("text", F.lit(""))
    low = docs.select("doc_id", F.md5(text).alias("text_key"), _words(_plain(text)).alias("words"))
    blocks = F.flatten(F.array(*[blocks_of(n, n) for n in sizes])) if sizes else F.array().cast("array<long>")
    scanned = stored(
        low.select("doc_id", "text_key", F.size("words").alias("n_words"), blocks.alias("blocks")),
        "scanned_documents",
    )
    known = windows.select(F.lit(0).cast("long").alias("block")).limit(0)
    for n in sizes:
        mine = windows.filter((F.col("length") + 1).between(2 * n, 2 * n + 1))
        known = known.union(mine.select(F.explode(blocks_of(n, 1))))
    known = stored(known.distinct(), "benchmark_blocks")
    suspects = cut(
        scanned.select("text_key", F.explode("blocks").alias("block")).join(_sized(known), "block", "left_semi").select("text_key").distinct()
    )

    texts = (
        docs.select(F.md5(text).alias("text_key"), "text")
        .join(suspects, "text_key", "left_semi")
        .groupBy("text_key")
        .agg(F.first("text").alias("text"))
        .select("text_key", _words(_plain(F.col("text"))).alias("words"))
    )
    grams = stored(windows.select("item_id", F.array_join("words", " ").alias("gram")), "benchmark_grams")
    found = (
        texts.select("text_key", F.explode(F.flatten(F.array(*map(runs_of, lengths)))).alias("run")).select("text_key", "run.*")
        if lengths
        else texts.select("text_key", F.lit(0).alias("at"), F.lit(0).alias("length"), F.lit("").alias("gram")).limit(0)
    )
    hits = (
        found.join(_sized(grams), "gram")
        .groupBy("text_key")
        .agg(F.collect_set(F.struct("at", "length")).alias("runs"), F.collect_set("item_id").alias("items"))
        .select(
            "text_key",
            F.array_sort(F.array_distinct(F.flatten(F.transform("runs", lambda r: F.sequence(r["at"], r["at"] + r["length"] - 1))))).alias("hit_words"),
            "items",
        )
    )
    return scanned.select("doc_id", "text_key", "n_words"), stored(hits, "benchmark_hits")


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Per document the number of words, of words inside benchmark windows, and of items found in it.

    ``items_sha256`` is the hash of the found item ids, sorted as strings and joined by commas.
    Every row of ``docs`` gives one row; null texts have no words.
    """
    documents, hits = find_passages(docs, benchmark, window)
    ids = F.array_sort(F.transform(F.coalesce("items", F.array().cast("array<long>")), lambda x: x.cast("string")))
    return documents.join(hits, "text_key", "left").select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.coalesce(F.size("hit_words"), F.lit(0)).cast("long").alias("n_hit"),
        F.size(ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
        F.col("hit_words").isNotNull().alias("contaminated"),
    )


def remove_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, whole_documents: bool = False) -> DataFrame:
    """``docs`` without the benchmark's passages, or without the documents that hold any.

    A removed word goes together with what separates it from the word before. All columns and clean rows stay as they are.
    """
    _, hits = find_passages(docs, benchmark, window)
    key = F.md5(F.coalesce(docs["text"], F.lit("")))
    if whole_documents:
        return docs.join(hits, key == hits["text_key"], "left_anti")
    pieces = F.regexp_extract_all(docs["text"], F.lit(f"[{_OTHER}]*{_WORD}"), F.lit(0))
    tail = F.regexp_extract(docs["text"], f"[{_OTHER}]*$", 0)
    kept = F.filter(pieces, lambda piece, at: ~F.array_contains(hits["hit_words"], at))
    cleaned = F.when(hits["text_key"].isNull(), docs["text"]).otherwise(F.concat(F.array_join(kept, ""), tail))
    return docs.join(hits, key == hits["text_key"], "left").select(
        *[cleaned.alias(c) if c == "text" else docs[c] for c in docs.columns]
    )
