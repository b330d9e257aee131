"""The corpus pipeline: raw documents to token files, one stage after the other.

Each stage takes the session, the documents that its predecessor kept and the folder of the other tables, and returns
the documents that it keeps. ``run`` writes every stage's result to the shared checkpoint folder and reads it back,
so a stage never repeats the work of those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.llm.decontaminate import remove_passages
from bourse.llm.language_vectors import in_known_languages, is_held_out
from bourse.llm.ngram_join import one_per_component
from bourse.llm.poisson_mix import balanced_weights, mix_sources
from bourse.llm.stored import passing_tables
from bourse.llm.token_planes import read_tokens, write_tokens
from bourse.workspace import new_run_dir, remove_run_dir

#: Seed of the order in which documents are written.
SEED = 29


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents whose language can't be told: those without a letter, and those unlike every language."""
    return in_known_languages(docs, ~is_held_out(F.col("doc_id")))


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group that shares 80 % or more of its five-word sequences."""
    return one_per_component(docs, width=5, percent=80)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold ten consecutive words of a benchmark item."""
    return remove_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), whole_documents=True)


def balanced_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats or thins out documents so that small sources weigh more, and shuffles them."""
    return mix_sources(docs, balanced_weights(docs), copy="__copy").select(*docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Writes the token files in random order, so that copies stand apart, and returns each document's ids as read back."""
    path = new_run_dir(spark, "pipeline_tokens")
    write_tokens(docs.withColumn("place", F.rand(SEED)), path, order="place")
    return read_tokens(spark, path)


STAGES = [
    ("language", known_language),
    ("near copies", without_near_copies),
    ("benchmark", without_benchmark),
    ("mixing", balanced_sources),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents of ``folder``; what a stage stored on its way is removed after it."""
    docs, before = spark.read.parquet(f"{folder}/documents.parquet"), None
    for name, stage in STAGES:
        path = new_run_dir(spark, f"pipeline_{name.replace(' ', '_')}")
        with passing_tables(spark):
            out = stage(spark, docs, folder)
            out.write.parquet(path)
        docs = spark.read.schema(out.schema).parquet(path)
        if before:
            remove_run_dir(spark, before)
        before = path
    return docs
