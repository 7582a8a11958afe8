"""The text operators as jobs over a folder of tables: ``(spark, root)`` to a DataFrame.

``root`` holds ``documents.parquet`` (``doc_id``, ``text``) and, where needed,
``labels.parquet``, ``embeddings.parquet`` and ``benchmark.parquet``. Jobs that tokenize take the folder
of the tokenizer files as an argument, by default from ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.llm import alignment, fingerprints, language_model, licenses, near_duplicates, packing
from vellum.llm import pieces, quality, repeated_lines, sharding, text_search, token_files
from vellum.llm import vector_search
from vellum.llm.common import id_remainder, read_table, settled
from vellum.session import new_run_dir


def _tokenizer(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each document's SimHash fingerprint and near-duplicate group (2 bits, 3-word shingles)."""
    groups = near_duplicates.near_duplicate_groups(read_table(spark, root, "documents"),
                                                   radius=2, shingle=3)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias(
        "fingerprint"), "component_id")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of each document; a fifth of the ids is held out of the labels learned from."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    model = quality.fit_quality(docs, labels.filter(id_remainder("doc_id", 5) != 0))
    held_out = (id_remainder("doc_id", 5) == 0).alias("held_out")
    return quality.score_quality(docs.select("doc_id", held_out, "text"), model, threshold=0.3)


def piece_round_trip(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of each text's SentencePiece ids and of the text decoded from them."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return pieces.round_trip_digest(docs, _tokenizer(tokenizers, "piece_bpe_32k.model"))


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases, notices and texts of each document: places, labels and the best match."""
    found = licenses.scan_licenses(read_table(spark, root, "documents").select("doc_id", "text"))
    starts = F.transform("phrases", lambda p: p.first_word)
    base = F.transform("phrases", lambda p: p.label)
    every = F.concat("phrases", "notices", "texts")

    def joined(labels):
        return F.concat_ws(",", F.array_sort(F.array_distinct(labels)))

    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        joined(base).alias("base_labels"),
        joined(F.transform(every, lambda p: p.label)).alias("labels"),
        F.coalesce(F.array_max(F.transform(every, lambda p: p.share)), F.lit(0.0)).alias("score"))


def token_file_index(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents as token files in a new run folder, and list what they hold."""
    path = new_run_dir(spark, "token-files")
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    token_files.write_token_files(docs, path, _tokenizer(tokenizers, "word_bpe_49k.json"), end_id=1)
    return token_files.read_token_files(spark, path, with_ids=False)


def packed_sequences(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens: where each piece of them lies."""
    return packing.pack_documents(read_table(spark, root, "documents"),
                                  _tokenizer(tokenizers, "byte_bpe_50k.json"),
                                  capacity=2048, end_id=0)


def without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents without passages of three or more lines that occur earlier."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return repeated_lines.drop_repeated_lines(docs, window=3, removed="lines_removed")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """MinHash fingerprints of each document and of an edited version of it.

    The edited text's second half is the beginning of the next document, so the
    fingerprints' likeness can be judged for related and for unrelated texts.
    """
    docs = read_table(spark, root, "documents").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = fingerprints.add_fingerprint(docs, "text", "own")
    docs = fingerprints.with_next(docs, "doc_id", {"next_text": "text", "next_own": "own"})
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    docs = docs.select("doc_id", "own", "next_own", n.cast("long").alias("n_chars"), F.concat(
        F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half)).alias("edited"))
    docs = fingerprints.add_fingerprint(docs, "edited", "changed")
    return docs.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.as_text("own").alias("fingerprint"),
        fingerprints.as_text("changed").alias("edited_fingerprint"),
        fingerprints.similarity("own", "changed").alias("near_edited"),
        fingerprints.similarity("own", "next_own").alias("near_next"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by exact integer inner product."""
    return vector_search.nearest(read_table(spark, root, "embeddings"),
                                 F.coalesce(F.col("vec_id") % 20 == 0, F.lit(False)), k=20)


def text_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Language-model score of each document; a seventh of the ids is held out of training."""
    scored = language_model.score_texts(read_table(spark, root, "documents"),
                                        id_remainder("doc_id", 7) != 2)
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that match each benchmark item best by their words, to find leaked items."""
    return text_search.search(read_table(spark, root, "documents"),
                              read_table(spark, root, "benchmark"), k=20)


def token_alignment(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """How two vocabularies' tokens line up in each document, and how usual its token pairs are."""
    path, pieces_file = new_run_dir(spark, "aligned-tokens"), _tokenizer(tokenizers, "piece_bpe_32k.model")
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    alignment.summarize_alignment(docs, _tokenizer(tokenizers, "byte_bpe_50k.json"), pieces_file).write.option(
        "compression", "zstd").parquet(path)
    summary = spark.read.parquet(path)
    rated = alignment.rate_links(summary, alignment.count_links(summary), alignment.piece_count(pieces_file))
    return rated.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_shards(spark: SparkSession, root: str, shards: int = 24) -> DataFrame:
    """Deal all documents into shards of nearly equal bytes; ``slot`` is the place in the shard."""
    text = F.coalesce("text", F.lit(""))
    hashed = sharding.record_hash("doc_id", "text")
    records = settled(read_table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), hashed.alias("hashed"),
        sharding.slot_of(hashed).alias("slot")))
    slots = sharding.store_map(sharding.balance(sharding.slot_sizes(records), shards),
                               new_run_dir(spark, "shard-map"), version=1)
    placed = sharding.number_in_shard(sharding.assign_shards(records, slots), "hashed",
                                      ["doc_id", "text_crc32"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("place").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
                         F.col("slot").alias("map_slot"))
