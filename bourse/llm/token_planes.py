"""Token ids of a corpus in a compact columnar file format.

The ids of whole documents, in ascending order of doc_id or another column, are cut into chunks. A chunk's ids are split into blocks of
a fixed size, each block is transposed into byte planes (all lowest bytes, all second bytes, and so on) and each
plane is compressed with zstandard; the high planes of small ids are almost free. Chunks are rows of a Parquet
folder, so Spark's committer handles lost tasks and any file system works, and their other columns are the index:
which documents a chunk holds, how long each is, and where the chunk stands.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Ids in a block, and in a chunk before it is closed at the end of a document.
BLOCK, CHUNK = 1 << 16, 1 << 18
WIDTH = 4
#: Bytes of text that are cut into words at once.
TOGETHER = 4 << 20

_CHUNKS = "shard int, chunk int, n_ids long, doc_ids array<long>, lengths array<long>, planes array<binary>"
_ARROW_CHUNKS = pa.schema(
    {"shard": pa.int32(), "chunk": pa.int32(), "n_ids": pa.int64(), "doc_ids": pa.list_(pa.int64()), "lengths": pa.list_(pa.int64()), "planes": pa.list_(pa.binary())}
)


#: Letters and ASCII punctuation, the apostrophe left out; the tokenizer always splits where they meet.
_LETTER, _SIGN = "([A-Za-z\xdf-\xf6\xf8-\xff])", r"([!-&(-/:-@\[-`{-~])"


def _words(texts: pa.Array) -> pa.Array:
    """The runs between white space, with A-Z in lower case and letters parted from punctuation.

    A text that may hold a special token is only cut at white space, as that token's case and punctuation count.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    parted = texts
    for seam in (_LETTER + _SIGN, _SIGN + _LETTER):
        parted = pc.replace_substring_regex(parted, seam, r"\1 \2")
    plain = pc.ascii_lower(parted)  # only of a new array: it garbles slices of a larger one
    return pc.ascii_split_whitespace(pc.if_else(pc.match_substring(texts, "<|"), texts, plain))


class WordIds(dict):
    """Little-endian ids of each word, from the tokenizer the first time.

    Only for tokenizers that split at white space and between letters and punctuation, ignore case and drop white space, so
    that a text's ids are those of its words.
    """

    #: Words that are kept, and new words in one call; the tokenizer needs far more memory for a word than its ids take.
    MOST, CALL = 750_000, 20_000

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        ids = self.tokenizer.get_vocab()
        self.last = np.zeros(max(ids.values(), default=0) + 1, bool)
        self.last[[k for token, k in ids.items() if token.endswith("</w>")]] = True

    def __missing__(self, word: str) -> bytes:
        ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        self[word] = found = np.array(ids, "<u4").tobytes()
        return found

    def learn(self, words: list[str]) -> None:
        """Encodes new runs of letters with few calls, and finds their borders by the word-end tokens."""
        if len(self) >= self.MOST:
            self.clear()
        new = [word for word in words if word not in self and word.lower().isalpha()]
        for k in range(0, len(new), self.CALL):
            runs = new[k : k + self.CALL]
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(runs)], add_special_tokens=False)[0].ids, "<u4")
            ends = (np.flatnonzero(self.last[ids]) + 1) * WIDTH
            if len(ends) == len(runs):  # else the tokenizer marks no word ends, and each is encoded by itself
                raw, ends = ids.tobytes(), ends.tolist()
                self.update((word, raw[a:b]) for word, a, b in zip(runs, [0, *ends], ends))

    def encoded(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text. Every distinct word is looked up once."""
        words = _words(texts)
        coded = words.values.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        self.learn(distinct)
        ids = pa.array([self[word] for word in distinct], pa.large_binary()).take(coded.indices)
        _, ends, raw = ids.buffers()
        cuts = np.frombuffer(ends, np.int64)[words.offsets.to_numpy()].tolist()
        return [raw[a:b].to_pybytes() for a, b in zip(cuts, cuts[1:])]


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with up to TOGETHER bytes of text, or one longer text."""
    ends = np.cumsum(pc.binary_length(batch["text"]).fill_null(0), dtype=np.int64)
    at = 0
    while at < len(batch):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + TOGETHER, "right")))
        yield batch.slice(at, to - at)
        at = to


@lru_cache(maxsize=2)
def _word_ids(path: str) -> WordIds:
    return WordIds(path)


def planes(ids: np.ndarray) -> list[bytes]:
    """The compressed byte planes of each block."""
    pack = zstandard.ZstdCompressor(level=3).compress
    blocks = (ids[k : k + BLOCK].astype("<u4").view(np.uint8).reshape(-1, WIDTH) for k in range(0, len(ids), BLOCK))
    return [pack(np.ascontiguousarray(block[:, p]).tobytes()) for block in blocks for p in range(WIDTH)]


def from_planes(packed: list[bytes]) -> np.ndarray:
    """The ids that ``planes`` was given."""
    unpack = zstandard.ZstdDecompressor().decompress
    raw = [np.frombuffer(unpack(x), np.uint8) for x in packed]
    blocks = [np.stack(raw[k : k + WIDTH], axis=1).reshape(-1).view("<u4") for k in range(0, len(raw), WIDTH)]
    return np.concatenate(blocks) if blocks else np.empty(0, "<u4")


def write_tokens(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = 1, order: str = "doc_id") -> None:
    """Encodes ``docs(doc_id, text)`` and writes the ids, each document closed by ``end_id``, to ``path``.

    ``tokenizer`` is a file of the tokenizers library that splits at white space and drops it; every executor needs it. By
    default it is ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names. Null texts are empty. Documents stand in
    ascending order of the column ``order``, nulls first, and those with the same value in the order of their text's hash.
    """
    file = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, shard, chunk = _word_ids(file), TaskContext.get().partitionId(), 0
        size = 0
        doc_ids, lengths, held = [], [], []

        def closed() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(held), "<u4")
            row = {"shard": shard, "chunk": chunk, "n_ids": len(ids), "doc_ids": doc_ids, "lengths": lengths, "planes": planes(ids)}
            return pa.RecordBatch.from_pylist([row], _ARROW_CHUNKS)

        for batch in batches:
            for some in _slices(batch):
                for doc_id, raw in zip(some["doc_id"].to_pylist(), words.encoded(some["text"])):
                    ids = raw + end
                    doc_ids.append(doc_id)
                    lengths.append(len(ids) // WIDTH)
                    held.append(ids)
                    size += lengths[-1]
                    if size >= CHUNK:
                        yield closed()
                        chunk, size = chunk + 1, 0
                        doc_ids, lengths, held = [], [], []
        if doc_ids:
            yield closed()

    places = [F.col(order), F.xxhash64("text")]
    others = [order] if order not in ("doc_id", "text") else []
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), *others)
    rows.repartitionByRange(*places).sortWithinPartitions(*places).mapInArrow(run, _CHUNKS).write.parquet(path)


def chunk_index(spark: SparkSession, path: str) -> DataFrame:
    """``shard, chunk, n_ids, start``: the number of ids before each chunk. Reads no ids."""
    chunks = spark.read.parquet(path).select("shard", "chunk", "n_ids")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    shards = chunks.groupBy("shard").agg(F.sum("n_ids").alias("n")).select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    return chunks.join(shards, "shard").select(
        "shard", "chunk", "n_ids", (F.col("base") + F.coalesce(F.sum("n_ids").over(inside), F.lit(0))).alias("start")
    )


def read_tokens(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Per document of a written folder: ``doc_id, start, n_tokens, ids_crc32`` and, if wanted, ``ids``.

    ``start`` counts the ids of all documents before it; the checksum is over its ids as little-endian 32-bit integers.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start, doc_ids, lengths, packed in zip(batch["start"], batch["doc_ids"], batch["lengths"], batch["planes"]):
                ids, ends = from_planes(list(packed)), np.cumsum(lengths)
                cuts = [ids[b - n : b] for b, n in zip(ends, lengths)]
                out = pd.DataFrame({"doc_id": pd.array(doc_ids, dtype="Int64"), "start": start + ends - lengths, "n_tokens": lengths})
                out["ids_crc32"] = [zlib.crc32(x.tobytes()) for x in cuts]
                if with_ids:
                    out["ids"] = [x.astype(np.int32) for x in cuts]
                yield out

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids
    chunks = spark.read.parquet(path).drop("n_ids")
    index = chunk_index(spark, path).select("shard", "chunk", "start")
    return chunks.join(index, ["shard", "chunk"]).mapInPandas(run, schema)
