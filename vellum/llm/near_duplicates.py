"""Near-duplicate documents by SimHash fingerprints, compared bit-sliced.

Each text becomes a 64-bit fingerprint; texts whose fingerprints differ in few
bits are linked, and linked texts form a group. Equal fingerprints are merged
first, so any number of copies costs one comparison.

Candidates: the 64 bits are cut into ``4 * radius`` blocks. Two fingerprints
within the radius differ in at most ``radius`` blocks, so they agree on all the
others; one lookup table per choice of left-out blocks brings them together.
The left-out bits number 16, which bounds a bucket at 65,536 fingerprints
whatever the data. Inside buckets, bit ``b`` of all fingerprints is one long
integer (a bit plane). One XOR compares that bit for thousands of pairs, and
carry-save counters made of such integers add up the differing bits.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vellum.llm.common import per_text, settled, split_by_keys
from vellum.operators.components import connected_components

BITS = 64
#: Fingerprints compared together; a larger bucket is a block of its own.
BLOCK = 4096


def simhash(text: str, shingle: int = 3) -> int:
    """The fingerprint: a bit is set if over half the shingles' hashes have it.

    Shingles are ``shingle`` white-space separated words, A-Z in lower case,
    repeats included; a shorter text is one shingle, one without words gives 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    totals = np.zeros(BITS, dtype=np.int64)
    for at in range(0, n, 1 << 16):  # long texts in parts, to bound memory
        part = words[at:min(n, at + (1 << 16)) + shingle - 1]
        runs = zip(*(part[i:] for i in range(shingle))) if len(words) >= shingle else [part]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(r), 42) for r in runs], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        totals += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * totals > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, text: str = "text", shingle: int = 3) -> DataFrame:
    """Replace the text by ``fingerprint``, the SimHash's 64 bits as a long."""
    def compute(texts: Sequence[str]) -> list:
        return [np.array([simhash(t, shingle) for t in texts], dtype=np.uint64).view(np.int64)]

    return per_text(docs, "fingerprint long", compute, text)


def _as_int(bits: np.ndarray) -> int:
    return int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")


def close_pairs(prints: np.ndarray, bucket: np.ndarray, radius: int) -> Iterator[tuple]:
    """Positions ``(i, j)`` of fingerprints of one bucket that differ in at most ``radius`` bits.

    ``prints`` (uint64) lie bucket by bucket. Shifting the planes by ``s`` places
    compares every fingerprint with the one ``s`` places on, all at once.
    """
    n = len(prints)
    everyone = (1 << n) - 1
    planes = [_as_int((prints >> np.uint64(b)) & np.uint64(1) == 1) for b in range(BITS)]
    counters = radius.bit_length()
    start = (1 << counters) - 1 - radius  # difference number radius + 1 overflows
    for shift in range(1, n):
        same = bucket[shift:] == bucket[:-shift]
        if not same.any():
            return
        far = everyone ^ _as_int(same)
        count = [everyone if start >> c & 1 else 0 for c in range(counters)]
        for plane in planes:
            carry = plane ^ (plane >> shift)
            for c in range(counters):
                count[c], carry = count[c] ^ carry, count[c] & carry
            far |= carry
            if far == everyone:  # no pair of the block is left within the radius
                break
        else:
            near = (everyone ^ far).to_bytes(n // 8 + 1, "little")
            for i in np.flatnonzero(np.unpackbits(np.frombuffer(near, np.uint8),
                                                  bitorder="little")):
                yield int(i), int(i) + shift


def _links(buckets: list[np.ndarray], radius: int) -> tuple[list[int], list[int]]:
    """Links that join the near fingerprints of each bucket: no more than it has members."""
    prints = np.concatenate(buckets)
    number = np.repeat(np.arange(len(buckets)), [len(b) for b in buckets])
    up = list(range(len(prints)))

    def root(x: int) -> int:
        while up[x] != x:
            up[x] = x = up[up[x]]
        return x

    for i, j in close_pairs(prints.view(np.uint64), number, radius):
        up[root(j)] = root(i)
    ends = [(i, root(i)) for i in range(len(up)) if root(i) != i]
    return [int(prints[i]) for i, _ in ends], [int(prints[j]) for _, j in ends]


def near_links(prints: DataFrame, radius: int = 2) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints within ``radius`` bits."""
    blocks = np.array_split(np.arange(BITS), max(1, 4 * radius))
    masks = []
    for left_out in combinations(blocks, radius):
        mask = (1 << BITS) - 1
        for b in left_out:
            mask ^= sum(1 << int(x) for x in b)
        masks.append(mask - (1 << BITS) if mask >> (BITS - 1) else mask)
    fp = F.col("fingerprint")
    tables = F.posexplode(F.array(*[fp.bitwiseAND(F.lit(m).cast("long")) for m in masks]))
    buckets = (prints.select("fingerprint", tables.alias("table", "key"))
               .groupBy("table", "key").agg(F.collect_list("fingerprint").alias("members"))
               .filter(F.size("members") > 1).select("members"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = sorted((np.array(x, dtype=np.int64) for x in batch.column(0).to_pylist()),
                           key=len)
            while lists:  # buckets of like size make a block
                size, take = 0, 0
                while take < len(lists) and (not take or size + len(lists[take]) <= BLOCK):
                    size += len(lists[take])
                    take += 1
                a, b = _links(lists[:take], radius)
                lists = lists[take:]
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())],
                                                 names=["a", "b"])

    return buckets.mapInArrow(run, "a long, b long").distinct()


def near_duplicate_groups(docs: DataFrame, radius: int = 2, shingle: int = 3) -> DataFrame:
    """The near-duplicate group of every document.

    ``docs`` needs ``doc_id`` and ``text``. Returns one row per input row:
    ``doc_id``, ``text_hash``, ``fingerprint`` (long), ``component_id`` (smallest
    id reachable over links, itself included) and ``first`` (true for the row,
    or equal rows, that stand for the group).

    NULL, empty and blank texts have fingerprint 0 and are linked like any
    other. Repeated rows are copies of each other. Rows with a NULL id take
    part; their group's id is NULL only if no member has one. An empty table
    gives an empty result.
    """
    rows = settled(fingerprints(docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                                            "text"), shingle=shingle))
    head = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_hash")
    prints = settled(rows.groupBy("fingerprint").agg(F.min(head).alias("head")))
    linked = connected_components(near_links(prints, radius))
    joined = (prints.join(linked, prints.fingerprint == linked.node)
              .select("component", "fingerprint", "head"))
    heads = joined.groupBy("component").agg(F.min("head").alias("group_head"))
    heads = (joined.join(heads, "component")
             .select(F.col("fingerprint").alias("node"), "group_head"))
    groups = settled(prints.join(heads, prints.fingerprint == heads.node, "left")
                     .select("fingerprint", F.coalesce("group_head", "head").alias("head")))
    return rows.join(groups, "fingerprint").select(
        "doc_id", "text_hash", "fingerprint", F.col("head.doc_id").alias("component_id"),
        (F.col("head.doc_id").eqNullSafe(F.col("doc_id"))
         & (F.col("head.text_hash") == F.col("text_hash"))).alias("first"))


def drop_near_duplicates(docs: DataFrame, radius: int = 2, shingle: int = 3) -> DataFrame:
    """Keep one document of each near-duplicate group, with all its columns.

    The document with the smallest id stays (then the smallest text hash). Of
    rows that repeat an id and a text, one stays.
    """
    id_text = F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id_text")
    groups = (near_duplicate_groups(docs, radius, shingle)
              .groupBy(id_text, F.col("doc_id").isNull().alias("no_id"), "text_hash")
              .agg(F.bool_or("first").alias("stays"), F.count("*").alias("copies")))
    # Texts that neither go nor repeat stay where they are; only the others are looked at.
    doubtful = settled(groups.filter("copies > 1 OR NOT stays"))
    keys = [id_text, F.col("doc_id").isNull().alias("no_id"), F.xxhash64("text").alias("text_hash")]
    names = ["id_text", "no_id", "text_hash"]
    possible, others = split_by_keys(docs, F.xxhash64(*keys), doubtful.select(F.xxhash64(*names)))
    # The table's own columns travel in a struct, so that none can clash with the keys.
    rows = possible.select(*keys, F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    gone = doubtful.filter("NOT stays").select(*names)
    kept = rows.join(gone, names, "left_anti").dropDuplicates(names).select("row.*")
    return kept.union(others)
