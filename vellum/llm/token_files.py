"""Token ids as compact files that give quick access to single documents.

A file set is a folder with two Parquet tables:

* ``blocks``: runs of documents in ascending id order. ``frames`` holds one
  zstandard frame per document, one after another, all compressed with a shared
  dictionary (documents are short, so without one each would start from nothing).
  ``ends`` is the offset index: where each document's frame stops.
* ``dictionary``: the dictionary and its hash, which every block repeats.

Parquet carries the bytes, so the files can live wherever Spark can write, and
the blocks' id ranges let a reader skip to one document.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vellum.llm.tokens import encoder_for, share_tokenizer

#: A block closes once it holds as many compressed bytes or documents.
BLOCK_BYTES, BLOCK_DOCUMENTS = 1 << 20, 4096
SAMPLE_BYTES = 4096

BLOCKS = ("part int, block int, dictionary string, first_id long, last_id long, tokens_before long, "
          "doc_ids array<long>, counts array<long>, ends array<long>, frames binary, n_tokens long")


def train_dictionary(docs: DataFrame, tokenizer_file: str, texts: int = 1000,
                     samples: int = 4000, size: int = 65536) -> bytes:
    """A dictionary for serialized ids, from a bounded sample: the ``texts`` different texts
    with the smallest hashes, of which ``samples`` runs of ``SAMPLE_BYTES`` are used.

    Empty if there is too little text to train one; frames then stand alone.
    """
    shared = share_tokenizer(docs.sparkSession, tokenizer_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column("text").to_pylist():
                ids = encoder_for(shared.value).encode(text or "")
                cut = [ids[i:i + SAMPLE_BYTES] for i in range(0, len(ids), SAMPLE_BYTES)]
                yield pa.RecordBatch.from_arrays([pa.array(cut, pa.binary())], names=["ids"])

    # Only hashes and ids are compared to choose the texts; one row stands for all copies.
    own = docs.select(F.xxhash64("text").alias("own_hash"), "doc_id", "text")
    chosen = (own.groupBy(F.col("own_hash").alias("hash")).agg(F.min("doc_id").alias("least"))
              .orderBy("hash").limit(texts))
    same = (F.col("own_hash") == F.col("hash")) & F.col("doc_id").eqNullSafe(F.col("least"))
    picked = own.join(F.broadcast(chosen), same, "left_semi").dropDuplicates(["own_hash"]).select("text")
    rows = (picked.mapInArrow(run, "ids binary").orderBy(F.xxhash64("ids")).limit(samples).collect())
    try:
        return zstandard.train_dictionary(size, [bytes(r.ids) for r in rows]).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode whole documents, each closed by ``end_id``, into a new file set at ``path``.

    ``docs`` needs ``doc_id`` and ``text``. NULL texts count as empty, rows with
    a NULL id come first, repeated rows are all written. Documents are put in
    order before they are encoded, so tokens are made once and never shuffled.
    """
    spark = docs.sparkSession
    content = train_dictionary(docs, tokenizer_file)
    name = f"{crc32(content):08x}"
    spark.createDataFrame([(name, bytearray(content))], "hash string, content binary").coalesce(
        1).write.parquet(f"{path}/dictionary")
    tokenizer = share_tokenizer(spark, tokenizer_file)
    dictionary = spark.sparkContext.broadcast(content)
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = encoder_for(tokenizer.value), TaskContext.get().partitionId()
        shared = zstandard.ZstdCompressionDict(dictionary.value) if dictionary.value else None
        pack = zstandard.ZstdCompressor(level=3, dict_data=shared).compress
        frames, ids, counts, ends, before, number = [], [], [], [], 0, 0

        def block() -> pa.RecordBatch:
            nonlocal before, number
            known = [i for i in ids if i is not None]
            row = {"part": part, "block": number, "dictionary": name,
                   "first_id": min(known, default=None), "last_id": max(known, default=None),
                   "tokens_before": before, "doc_ids": [*ids], "counts": [*counts],
                   "ends": [*ends], "frames": b"".join(frames), "n_tokens": sum(counts)}
            before, number = before + sum(counts), number + 1
            for x in (frames, ids, counts, ends):
                x.clear()
            return pa.RecordBatch.from_pylist([row], schema=schema)

        for batch in batches:
            for doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text"))):
                tokens = encoder.encode(text or "") + end
                frames.append(pack(tokens))
                ids.append(doc_id)
                counts.append(len(tokens) // 4)
                ends.append(len(frames[-1]) + (ends[-1] if ends else 0))
                if ends[-1] >= BLOCK_BYTES or len(ids) >= BLOCK_DOCUMENTS:
                    yield block()
        if ids:
            yield block()

    schema = to_arrow_schema(StructType.fromDDL(BLOCKS))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    (rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
     .mapInArrow(run, BLOCKS).write.option("compression", "none").parquet(f"{path}/blocks"))


def _dictionary(spark: SparkSession, path: str) -> tuple[str, bytes]:
    row = spark.read.parquet(f"{path}/dictionary").first()
    return row.hash, bytes(row.content)


def _unpacker(name: str, content: bytes, expected: str) -> zstandard.ZstdDecompressor:
    if name != expected:
        raise ValueError(f"block needs dictionary {name}, the folder has {expected}")
    return zstandard.ZstdDecompressor(
        dict_data=zstandard.ZstdCompressionDict(content) if content else None)


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """All documents of a file set: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``, ``ids``.

    ``start`` counts the tokens of all documents before; ``ids`` is binary,
    little-endian unsigned 32-bit integers, and left out if not ``with_ids``.
    """
    width = 5 if with_ids else 4
    name, content = _dictionary(spark, path)
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    totals = {r.part: r.n for r in blocks.groupBy("part").agg(F.sum("n_tokens").alias("n")).collect()}
    starts, at = {}, 0  # one number per written part
    for part in sorted(totals):
        starts[part], at = at, at + totals[part]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in batch.to_pylist():
                unpack = _unpacker(b["dictionary"], content, name).decompress
                frames, begin, start, out = b["frames"], 0, starts[b["part"]] + b["tokens_before"], []
                for doc_id, n, stop in zip(b["doc_ids"], b["counts"], b["ends"]):
                    ids = unpack(frames[begin:stop])
                    out.append((doc_id, start, len(ids) // 4, crc32(ids), ids)[:width])
                    begin, start = stop, start + n
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), [pa.int64()] * 4 + [pa.binary()])],
                    names=["doc_id", "start", "n_tokens", "ids_crc32", "ids"][:width])

    return blocks.drop("first_id", "last_id", "n_tokens").mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids binary" * with_ids)


def read_document(spark: SparkSession, path: str, doc_id: int) -> list[np.ndarray]:
    """The ids of one document (of each row that had this id), unpacking nothing else."""
    name, content = _dictionary(spark, path)
    rows = (spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
            .filter((F.col("first_id") <= doc_id) & (F.col("last_id") >= doc_id)))
    at = F.explode(F.sequence(F.lit(0), F.size("doc_ids") - 1)).alias("i")
    begin = F.when(F.col("i") > 0, F.get("ends", F.col("i") - 1)).otherwise(0)
    frames = (rows.select("*", at).filter(F.get("doc_ids", "i") == doc_id)
              .select("dictionary", F.substring("frames", (begin + 1).cast("int"), (
                  F.get("ends", "i") - begin).cast("int")).alias("frame")).collect())
    return [np.frombuffer(_unpacker(r.dictionary, content, name).decompress(bytes(r.frame)), "<u4")
            for r in frames]
