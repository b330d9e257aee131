"""Corpus jobs over a folder of Parquet tables, each a function of the session and the folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.llm.decontaminate import contamination
from bourse.llm.extendible import write_shards
from bourse.llm.host_paths import extract_pages
from bourse.llm.language_vectors import identify_languages, is_held_out, learn_languages
from bourse.llm.lattice_links import embedding_links
from bourse.llm.ngram_join import ngram_components
from bourse.llm.ordinal_quality import fit_grades, grade_documents, graded_examples
from bourse.llm.poisson_mix import balanced_weights, mix_sources
from bourse.llm.token_planes import read_tokens, write_tokens
from bourse.llm.web_archive import capture_index, write_archives
from bourse.workspace import new_run_dir

#: Most bytes of text in a shard.
SHARD_BYTES = 64 << 20


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes all documents, writes their ids as byte planes and returns each document's place and checksum."""
    path = new_run_dir(spark, "token_planes")
    write_tokens(_table(spark, folder, "documents"), path)
    return read_tokens(spark, path, with_ids=False)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of all pages, without their side parts."""
    return extract_pages(_table(spark, folder, "pages"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups documents that share at least 85 % of their four-word sequences."""
    return ngram_components(_table(spark, folder, "documents"), width=4, percent=85)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of all documents, learned from those that aren't held out."""
    docs = _table(spark, folder, "documents")
    held_out = is_held_out(F.col("doc_id"))
    prototypes = learn_languages(docs.filter(~held_out))
    found = identify_languages(docs.select("doc_id", "text"), prototypes)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents repeated or thinned out so that small sources weigh more, in a global random order."""
    docs = _table(spark, folder, "documents")
    return mix_sources(docs, balanced_weights(docs))


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of all documents, and whether each is good enough to keep."""
    docs = _table(spark, folder, "documents")
    model = fit_grades(graded_examples(docs, _table(spark, folder, "labels")))
    return grade_documents(docs.select("doc_id", "text"), model).drop("text")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in a benchmark item."""
    return contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups embeddings by links of cosine 0.95 or more."""
    return embedding_links(_table(spark, folder, "embeddings"), cosine=0.95)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Writes documents to shards of bounded size and returns where each went."""
    path = new_run_dir(spark, "document_shards")
    return write_shards(_table(spark, folder, "documents"), path, SHARD_BYTES).select("doc_id", "n_bytes", "shard", "shard_bytes")


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages to web archives and returns what each capture read back from them is."""
    path = new_run_dir(spark, "web_archives")
    write_archives(_table(spark, folder, "pages"), path)
    return capture_index(spark, path).drop("intact")
