"""Score texts with a word bigram model smoothed by deleted interpolation.

The probability of a word mixes three estimates: how often it followed the word
before it, how often it occurs at all, and one share for every known word. The
weights depend on how often the word before was seen (in powers of two), and
expectation-maximisation finds those that make held-out text likeliest. Held-out
text is a tenth of the training documents, whose own counts are deleted.

Counts cover every document. Documents are gathered into chunks of some million
words. A chunk asks for the count of each of its distinct words and pairs once,
as sorted arrays of hashes; the hash ranges are summed in parallel and the sums
go back. So frequent words are no heavier than rare ones.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from vellum.llm.common import settled

#: Words after which a chunk closes, and distinct hashes that are summed together (on average).
CHUNK_WORDS, RANGE_KEYS = 2_000_000, 4_000_000
END = b" "  # closes a text and stands before its first word; no word can hold a space
BUCKETS = 40
#: Probabilities are told apart in steps of a quarter of a power of two when weights are learned.
STEPS = 4

CHUNK = pa.schema({"chunk": pa.int64(), "tuning": pa.bool_(), "doc_ids": pa.list_(pa.int64()),
                   "learn": pa.list_(pa.bool_()), "ends": pa.list_(pa.int64()),
                   "words": pa.binary(), "stream": pa.binary(), "keys": pa.int64()})


def _pack(a: np.ndarray) -> bytes:
    return zstandard.compress(np.ascontiguousarray(a).tobytes(), 1)


def _unpack(data: bytes, kind: str) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), kind)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as streams of word numbers, with the words' hashes; tuning texts apart."""
    numbers = count(TaskContext.get().partitionId() << 32)

    class Chunk:
        def __init__(self, tuning: bool):
            self.tuning, self.docs, self.learn, self.ends, self.streams = tuning, [], [], [], []
            self.number: dict[bytes, int] = defaultdict(count().__next__)
            self.end = self.number[END]

        def add(self, doc_id: int, learn: bool, text: str) -> None:
            words = text.encode().lower().split()
            words.append(END)
            self.streams.append(np.fromiter(map(self.number.__getitem__, words), "<u4", len(words)))
            self.docs.append(doc_id)
            self.learn.append(learn)
            self.ends.append(len(words) + (self.ends[-1] if self.ends else 0))

        def row(self) -> pa.RecordBatch:
            hashes = np.array([xxhash.xxh64_intdigest(w) for w in self.number], "<u8")
            stream = np.concatenate(self.streams)
            pairs = _pairs(stream, len(hashes))[0]
            return pa.RecordBatch.from_pylist([{
                "chunk": next(numbers), "tuning": self.tuning, "doc_ids": self.docs,
                "learn": self.learn, "ends": self.ends, "words": hashes.tobytes(),
                "stream": _pack(stream), "keys": len(hashes) + len(pairs)}], schema=CHUNK)

    open_chunks = {t: Chunk(t) for t in (False, True)}
    for batch in batches:
        for doc_id, learn, tuning, text in zip(*(c.to_pylist() for c in batch.columns)):
            chunk = open_chunks[tuning]
            chunk.add(doc_id, learn, text or "")
            if chunk.ends[-1] >= CHUNK_WORDS:
                yield chunk.row()
                open_chunks[tuning] = Chunk(tuning)
    for chunk in open_chunks.values():
        if chunk.docs:
            yield chunk.row()


def _pairs(stream: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of neighbours as ``before * n + word``, and each word's pair."""
    before = np.concatenate([stream[-1:], stream[:-1]]).astype(np.uint64)  # the last is an end
    return np.unique(before * np.uint64(n) + stream, return_inverse=True)


def _keys(words: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Hashes of all words (odd numbers), then of all pairs (even numbers)."""
    n = np.uint64(len(words))
    both = words[pairs // n] * np.uint64(0x9E3779B97F4A7C15) + words[pairs % n]
    both = (both ^ both >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    both ^= both >> np.uint64(32)
    return np.concatenate([words | np.uint64(1), both & ~np.uint64(1)])


def _questions(ranges: int):
    """Each chunk's distinct hashes and training counts, cut into hash ranges."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words, stream = np.frombuffer(row["words"], "<u8"), _unpack(row["stream"], "<u4")
                pairs, pair = _pairs(stream, len(words))
                keys = _keys(words, pairs)
                learn = np.repeat(row["learn"], np.diff([0, *row["ends"]]))
                counts = np.concatenate([np.bincount(stream[learn], minlength=len(words)),
                                         np.bincount(pair[learn], minlength=len(pairs))])
                order = np.argsort(keys, kind="stable")
                keys, counts = keys[order], counts[order].astype("<u4")
                cuts = np.searchsorted(keys, _range_starts(ranges)).tolist() + [len(keys)]
                parts = [(r, row["chunk"], keys[a:b].tobytes(), _pack(counts[a:b]))
                         for r, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*parts)],
                                                 names=["range", "chunk", "keys", "counts"])
    return run


def _range_starts(ranges: int) -> np.ndarray:
    return np.array([(r << 64) // ranges for r in range(ranges)], np.uint64)


def _answers(part: pa.Table) -> pa.Table:
    """Sum the counts of one hash range, and give every chunk the sums it asked for."""
    keys = [np.frombuffer(k.as_py(), "<u8") for k in part["keys"]]
    counts = np.concatenate([_unpack(c.as_py(), "<u4") for c in part["counts"]])
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(place, weights=counts, minlength=len(distinct)).astype("<u8")
    known = int(((distinct & np.uint64(1) == 1) & (totals > 0)).sum())
    cuts = np.cumsum([0, *map(len, keys)])
    sums = [_pack(totals[place[a:b]]) for a, b in zip(cuts, cuts[1:])]
    return pa.table({"range": part["range"], "chunk": part["chunk"], "sums": pa.array(sums, pa.binary()),
                     "vocabulary": pa.array([known] + [0] * (len(sums) - 1), pa.int64())})


def _counted(row: dict) -> tuple[np.ndarray, ...]:
    """A chunk's stream with, for each word, its count, its pair's and the one's before."""
    words, stream = np.frombuffer(row["words"], "<u8"), _unpack(row["stream"], "<u4")
    pairs, pair = _pairs(stream, len(words))
    parts = sorted(row["answers"], key=lambda a: a["range"])
    totals = np.empty(len(words) + len(pairs), np.float64)
    totals[np.argsort(_keys(words, pairs), kind="stable")] = np.concatenate(
        [_unpack(a["sums"], "<u8") for a in parts])
    before = np.concatenate([stream[-1:], stream[:-1]])
    return stream, before, pair, totals[stream], totals[len(words) + pair], totals[before]


def _bucket(contexts: np.ndarray) -> np.ndarray:
    return np.minimum(BUCKETS - 1, np.log2(contexts + 1).astype(np.int64))


def _own(doc: np.ndarray, what: np.ndarray) -> np.ndarray:
    """How often each position's value occurs in its own document."""
    _, place, n = np.unique(doc.astype(np.int64) << 32 | what, return_inverse=True, return_counts=True)
    return n[place]


def _held_out_counts(total: int):
    """Tuning words, counted by context bucket and by both estimates without their own text."""
    def level(p: np.ndarray) -> np.ndarray:
        return np.where(p > 0, np.round(-STEPS * np.log2(np.maximum(p, 1e-300))), -1).astype(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                stream, before, pair, word_n, pair_n, before_n = _counted(row)
                sizes = np.diff([0, *row["ends"]])
                doc = np.repeat(np.arange(len(sizes)), sizes)
                before_n = before_n - _own(doc, before)
                after = np.maximum(0, pair_n - _own(doc, pair)) / np.maximum(1, before_n)
                alone = (word_n - _own(doc, stream)) / np.maximum(1, total - sizes[doc])
                cells, n = np.unique(np.stack([_bucket(np.maximum(0, before_n)), level(after),
                                               level(alone)]), axis=1, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*cells, n)],
                                                 names=["bucket", "after", "alone", "n"])
    return run


def learn_weights(cells: np.ndarray, uniform: float, rounds: int = 200) -> np.ndarray:
    """Weights of the three estimates for each context bucket, by expectation-maximisation.

    ``cells`` has columns bucket, level of the pair estimate, level of the word
    estimate (-1: zero) and number of held-out words. A bucket without any gets
    the weights of all buckets together.
    """
    p = np.stack([np.where(cells[:, i] < 0, 0.0, 2.0 ** (-cells[:, i] / STEPS)) for i in (1, 2)]
                 + [np.full(len(cells), uniform)], axis=1)

    def fit(chosen: np.ndarray) -> np.ndarray:
        w, n = np.full(3, 1 / 3), cells[chosen, 3]
        for _ in range(rounds):
            share = p[chosen] * w
            new = (share / share.sum(axis=1, keepdims=True) * n[:, None]).sum(axis=0) + 1e-3
            new /= new.sum()
            if np.abs(new - w).max() < 1e-7:
                break
            w = new
        return w

    whole = fit(np.ones(len(cells), bool)) if len(cells) else np.array([0.4, 0.4, 0.2])
    held = [cells[:, 0] == b for b in range(BUCKETS)]
    return np.array([fit(h) if h.any() else whole for h in held])


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """Log10 probability of every text under a model of the texts for which ``learn`` holds.

    ``docs`` needs ``doc_id`` and ``text``. Words are separated by white space,
    with A-Z in lower case, and an end mark counts as a word. Returns per row
    ``doc_id``, ``learned``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (words alone, one added to each count) and
    ``score``. NULL and empty texts are just the end mark; repeated rows count
    and are scored each; without training texts every token is equally unlikely.
    """
    tuning = learn & (F.pmod(F.xxhash64("doc_id"), F.lit(10)) == 0)
    chunks = settled(docs.select(F.col("doc_id").cast("long").alias("doc_id"), learn.alias("learn"),
                                 F.coalesce(tuning, F.lit(False)).alias("tuning"), "text")
                     .mapInArrow(_chunks, from_arrow_schema(CHUNK)))
    spans = F.transform("ends", lambda e, i: F.when(F.get("learn", i), e - F.when(
        i > 0, F.get("ends", i - 1)).otherwise(0)).otherwise(0))
    keys, total = chunks.agg(F.sum("keys"), F.sum(F.aggregate(
        spans, F.lit(0).cast("long"), lambda a, n: a + n))).first()
    ranges, total = -(-(keys or 1) // RANGE_KEYS), total or 0
    ranges = max(ranges, 2 * docs.sparkSession.sparkContext.defaultParallelism)
    asked = chunks.select("chunk", "words", "stream", "ends", "learn").mapInArrow(
        _questions(ranges), "range long, chunk long, keys binary, counts binary")
    answers = settled(asked.groupBy("range").applyInArrow(
        _answers, "range long, chunk long, sums binary, vocabulary long"))
    vocabulary = answers.agg(F.sum("vocabulary")).first()[0] or 0
    uniform = 1 / (vocabulary + 1)

    def answered(some: DataFrame) -> DataFrame:
        of_chunk = (answers.join(some.select("chunk"), "chunk", "left_semi").groupBy("chunk")
                    .agg(F.collect_list(F.struct("range", "sums")).alias("answers")))
        return some.join(of_chunk, "chunk")

    cells = (answered(chunks.filter("tuning"))
             .mapInArrow(_held_out_counts(total), "bucket long, after long, alone long, n long")
             .groupBy("bucket", "after", "alone").agg(F.sum("n")).collect())  # as many as levels
    weights = learn_weights(np.array([tuple(c) for c in cells], float).reshape(-1, 4), uniform)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                _, _, _, word_n, pair_n, before_n = _counted(row)
                w = weights[_bucket(before_n)]
                p = (w[:, 0] * pair_n / np.maximum(1, before_n) + w[:, 1] * word_n / max(1, total)
                     + w[:, 2] * uniform)
                starts = np.array([0, *row["ends"][:-1]])
                per_text = [np.add.reduceat(v, starts) for v in (
                    (word_n > 0).astype(np.int64), np.log10((word_n + 1) / (total + vocabulary + 1)),
                    np.log10(p))]
                n = np.diff([0, *row["ends"]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(row["learn"], pa.bool_()),
                     pa.array(n), pa.array(per_text[0]), pa.array(np.full(len(n), total)),
                     pa.array(per_text[1]), pa.array(per_text[2])], names=names)

    schema = ("doc_id long, learned boolean, n_tokens long, n_known long, train_tokens long, "
              "base_score double, score double")
    names = [c.split()[0] for c in schema.split(", ")]
    return answered(chunks).mapInArrow(run, schema)
