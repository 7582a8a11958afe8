"""Align two tokenizers' tokens of the same text, for moving labels or losses between models.

Both encodings spell the same bytes. Where a token of each ends at the same
byte, the text can be cut: the tokens between two cuts form a group that stands
for the same piece of text on both sides. The ends of each encoding are the keys
of a dictionary that maps them to token positions; the keys common to both, in
order, slice the two id lists.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache
from hashlib import sha256
from itertools import count

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from sentencepiece import sentencepiece_model_pb2

from vellum.llm.common import per_text
from vellum.llm.tokens import ByteEncoder

SPACE = "▁"
BYTE = 6
NOTHING = (b"",) * 4
#: Lists of ids and sizes travel as little-endian unsigned 32-bit integers.
NUMBER = "<u4"


class Aligner:
    """Encodes a text with a byte-level and a SentencePiece vocabulary and slices both at common ends."""

    def __init__(self, byte_level: str, pieces: bytes):
        self.first = ByteEncoder(byte_level, special=False)
        self.first_lengths = np.array([len(b) for b in self.first.token_bytes()])
        self.second = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        proto = sentencepiece_model_pb2.ModelProto.FromString(pieces)
        self.second_bytes = [bytes([int(p.piece[3:5], 16)]) if p.type == BYTE
                             else p.piece.replace(SPACE, " ").encode() for p in proto.pieces]
        self.second_lengths = np.array([len(b) for b in self.second_bytes])
        if len(self.first_lengths) * len(self.second_bytes) >= 1 << 32:
            raise ValueError("the two vocabularies have too many token pairs for 32 bits")

    def align(self, text: str) -> tuple[bytes, ...]:
        """Both id lists, and how many tokens of each the groups hold; all empty if the pieces
        spell other bytes than a space and the text."""
        if not text:
            return NOTHING
        pieces = self.second.encode(text)
        if b"".join([self.second_bytes[i] for i in pieces]) != (" " + text).encode():
            return NOTHING
        a, b = self.first.encode(" " + text), np.array(pieces, NUMBER)
        ends_a = np.cumsum(self.first_lengths[np.frombuffer(a, NUMBER)]).tolist()
        ends_b = np.cumsum(self.second_lengths[b]).tolist()
        at_a, at_b = dict(zip(ends_a, count(1))), dict(zip(ends_b, count(1)))
        common = [*filter(at_b.__contains__, ends_a)]  # ends ascend, so these are in order
        cuts = (np.array([*map(at.__getitem__, common)], NUMBER) for at in (at_a, at_b))
        return (a, b.tobytes(), *(np.diff(c, prepend=np.uint32(0)).tobytes() for c in cuts))


_aligners: dict[tuple[str, bytes], Aligner] = {}


def _aligner(*files) -> Aligner:
    """One aligner per worker process, kept between its tasks."""
    if files not in _aligners:
        _aligners.clear()
        _aligners[files] = Aligner(*files)
    return _aligners[files]


def align_tokens(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Replace ``text`` by its tokens in both vocabularies and the groups that match.

    ``a_ids`` and ``b_ids`` are the ids of the byte-level and the SentencePiece
    encoding, without special tokens; special tokens' strings in a text are plain
    text. Group g holds the next ``a_sizes[g]`` and ``b_sizes[g]`` tokens of them.
    All four are binary, little-endian unsigned 32-bit integers.

    SentencePiece puts a space in front of a text, so the other side gets one too.
    NULL and empty texts have no tokens, nor have texts that a vocabulary cannot
    spell exactly. Rows are handled one by one: repeated ones stay, an empty
    table gives no rows, and other columns pass through.
    """
    with open(byte_file, encoding="utf-8") as f, open(piece_file, "rb") as g:
        shared = docs.sparkSession.sparkContext.broadcast((f.read(), g.read()))

    def compute(texts: Sequence[str]) -> list:
        align = _aligner(*shared.value).align
        return [*zip(*map(align, texts))]

    return per_text(docs, "a_ids binary, b_ids binary, a_sizes binary, b_sizes binary", compute)


def summarize_alignment(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """As :func:`align_tokens`, but ``text`` gives way to what the groups look like in short.

    ``n_a``, ``n_b``, ``n_groups`` are numbers of tokens and groups, ``groups_sha256`` the
    digest of the groups as text, ``1,2|3;4|5,6`` (ids of both sides in order; empty without
    tokens). ``links`` holds the pairs of tokens that end together, one per group, each as
    the number ``a_id * pieces + b_id`` in 32 bits, ``pieces`` being the second vocabulary's size.
    """
    with open(byte_file, encoding="utf-8") as f, open(piece_file, "rb") as g:
        shared = docs.sparkSession.sparkContext.broadcast((f.read(), g.read()))

    def compute(texts: Sequence[str]) -> list:
        aligner = _aligner(*shared.value)
        columns = [*zip(*map(aligner.align, texts))]
        a, b, sizes_a, sizes_b = (np.frombuffer(b"".join(c), NUMBER).astype(np.int64) for c in columns)
        n_a, n_b, n_groups = (np.array([len(x) // 4 for x in c]) for c in columns[:3])
        pairs = a[np.cumsum(sizes_a) - 1] * len(aligner.second_bytes) + b[np.cumsum(sizes_b) - 1]
        pairs, ends = pairs.astype(NUMBER), np.cumsum(n_groups)
        links = [pairs[i:j].tobytes() for i, j in zip(ends - n_groups, ends)]
        return [pa.array(n_a), pa.array(n_b), pa.array(n_groups),
                _digests(a, b, sizes_a, sizes_b, n_a + n_b), links]

    return per_text(docs, "n_a long, n_b long, n_groups long, groups_sha256 string, links binary", compute)


@cache
def _decimals(size: int, mark: str) -> np.ndarray:
    """The numbers below ``size`` as text, each closed by ``mark``."""
    return np.array([f"{i}{mark}" for i in range(size)], object)


def _digests(a: np.ndarray, b: np.ndarray, sizes_a: np.ndarray, sizes_b: np.ndarray,
             tokens: np.ndarray) -> list[str]:
    """SHA-256 of each row's groups as text; the rows' tokens are laid out in one go."""
    ends_a, ends_b = np.cumsum(sizes_a), np.cumsum(sizes_b)
    laid = np.empty(len(a) + len(b), object)
    for ids, sizes, ends, others, last in ((a, sizes_a, ends_a, ends_b - sizes_b, "|"),
                                           (b, sizes_b, ends_b, ends_a, ";")):
        size = 1 << int(ids.max(initial=1)).bit_length()
        text = _decimals(size, ",")[ids]
        text[ends - 1] = _decimals(size, last)[ids[ends - 1]]
        laid[np.arange(len(ids)) + np.repeat(others, sizes)] = text
    stops = np.cumsum(tokens)
    return [sha256("".join(laid[i:j])[:-1].encode()).hexdigest() if j > i else ""
            for i, j in zip(stops - tokens, stops)]


def count_links(summary: DataFrame) -> DataFrame:
    """How often each pair of tokens is linked in the whole corpus: ``link, count``.

    Linked tokens end at the same byte, so one spells the end of the other. There
    are never more such pairs than the two vocabularies have bytes.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links, counts = np.unique(_packed(batch), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(links.astype(np.int64)), pa.array(counts)],
                                             names=["link", "count"])

    return summary.select("links").mapInArrow(run, "link long, count long").groupBy("link").agg(
        F.sum("count").alias("count"))


def _packed(batch: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(batch.column("links").to_pylist()), NUMBER)


def rate_links(summary: DataFrame, counts: DataFrame, pieces: int) -> DataFrame:
    """Replace ``links`` by ``n_links``, ``n_best`` and ``count_sum``: how usual they are.

    ``n_best`` counts the links that are the most frequent one of their second
    token (ties included); ``count_sum`` adds up the counts of all links.
    ``pieces`` is the size of the second vocabulary.
    """
    table = counts.toPandas().sort_values("link")  # bounded by the vocabularies, see count_links
    most = table.groupby(table["link"] % pieces)["count"].transform("max")
    shared = summary.sparkSession.sparkContext.broadcast(
        (table["link"].to_numpy(np.uint32), table["count"].to_numpy(), (table["count"] == most).to_numpy()))
    kept = summary.drop("links")
    names = [*kept.columns, "n_links", "n_best", "count_sum"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, how_often, is_best = shared.value
        for batch in batches:
            at = np.searchsorted(links, _packed(batch))
            n = np.array([len(x) // 4 for x in batch.column("links").to_pylist()], np.int64)

            def per_row(values: np.ndarray) -> pa.Array:
                sums, ends = np.append(0, np.cumsum(values)), np.cumsum(n)
                return pa.array(sums[ends] - sums[ends - n])

            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in names[:-3]]
                + [pa.array(n), per_row(is_best[at]), per_row(how_often[at])], names=names)

    schema = StructType(kept.schema.fields)
    for name in names[-3:]:
        schema = schema.add(name, "long")
    return summary.mapInArrow(run, schema)


def piece_count(piece_file: str) -> int:
    return sentencepiece.SentencePieceProcessor(model_file=piece_file).get_piece_size()
