"""SentencePiece BPE encoding by a table of each prefix's last token.

In a BPE encoding every prefix of the text has exactly one last token: of the
vocabulary pieces that end there, the one that may follow the last token of the
prefix before it. Two tokens may stand side by side if merging their joined
text gives back those two. So one pass with an automaton that reports all pieces
ending at each position fills the table in linear time, and following it from
the end of the text backwards recovers the token ids.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from hashlib import sha256
from itertools import chain

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2

from vellum.llm.common import per_text

SPACE = "▁"
NORMAL, BYTE = 1, 6
#: Words and tested pairs that a worker remembers; all are forgotten at once beyond that.
REMEMBERED = 1_000_000


class PieceEncoder:
    """Encodes text exactly as the library does with a byte-fallback BPE model."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        norm, kinds = proto.normalizer_spec, {p.type for p in proto.pieces}
        if (proto.trainer_spec.model_type != 2 or 4 in kinds or norm.precompiled_charsmap
                or norm.remove_extra_whitespaces or not norm.add_dummy_prefix
                or not proto.trainer_spec.byte_fallback):
            raise ValueError("only BPE models with byte fallback and plain text are supported")
        self.id = {}
        scores = {}
        self.bytes = [0] * 256
        self.automaton = ahocorasick.Automaton()
        for i, p in enumerate(proto.pieces):
            if p.type == BYTE:
                self.bytes[int(p.piece[3:5], 16)] = i
            elif p.type == NORMAL:
                scores[p.piece], self.id[p.piece] = (-p.score, i), i
                self.automaton.add_word(p.piece, p.piece)
        self.automaton.make_automaton()
        self.rank = {piece: n for n, piece in enumerate(sorted(scores, key=scores.get))}
        # Pieces hold spaces only in front, so no merge reaches across a word's start.
        if any(SPACE in p.lstrip(SPACE) for p in self.id):
            raise ValueError("pieces with inner spaces are not supported")
        self.words = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+").findall
        # Characters that no piece holds side by side never merge either.
        self.neighbours = {p[i:i + 2] for p in self.id for i in range(len(p) - 1)}
        self.compatible: dict[tuple[str, str], bool] = {}
        self.known: dict[str, tuple[int, ...]] = {}

    def merge(self, text: str) -> list[str]:
        """Plain BPE: join the best-ranked neighbours, leftmost first, while any pair is a piece."""
        parts = list(text)
        rank, never = self.rank.get, len(self.rank)
        ranks = [rank(a + b, never) for a, b in zip(parts, parts[1:])]
        while ranks and (best := min(ranks)) < never:
            i = ranks.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank(parts[i - 1] + parts[i], never)
            if i < len(ranks):
                ranks[i] = rank(parts[i] + parts[i + 1], never)
        return parts

    def may_follow(self, left: str, right: str) -> bool:
        """Whether merging the joined text gives back the two tokens; remembered."""
        if len(self.compatible) >= REMEMBERED:
            self.compatible.clear()
        fits = self.merge(left + right) == ([left, right] if left else [right])
        self.compatible[left, right] = fits
        return fits

    def encode_word(self, word: str) -> tuple[int, ...]:
        last: list[str | None] = [None] * (len(word) + 1)  # by the prefix's length
        known = self.compatible.get
        for end, piece in self.automaton.iter(word):
            end += 1
            if last[end] is None:
                # Nothing precedes a first piece, and a character outside the vocabulary never merges.
                before = last[end - len(piece)] or ""
                fits = known((before, piece))
                if fits or fits is None and self.may_follow(before, piece):
                    last[end] = piece
        ids: list[int] = []
        at = len(word)
        while at:
            piece = last[at]
            if piece is None:
                ids.extend(self.bytes[b] for b in reversed(word[at - 1].encode()))
            else:
                ids.append(self.id[piece])
            at -= len(piece or " ")
        return tuple(reversed(ids))

    def word_ids(self, word: str) -> tuple[int, ...]:
        """The word's ids, from memory if it was seen before."""
        ids = self.known.get(word)
        if ids is None:
            if len(word) > 64:
                return self.encode_word(word)
            # Closing punctuation mostly stands alone: the word before it is often known.
            cut = next((i for i in range(len(word) - 1, max(0, len(word) - 4), -1)
                        if word[i - 1:i + 1] not in self.neighbours), 0)
            ids = self.encode_word(word[cut:])
            if cut:
                ids = self.word_ids(word[:cut]) + ids
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            self.known[word] = ids
        return ids

    def encode(self, text: str) -> list[int]:
        if not text:
            return []
        known = self.known.get
        words = self.words(SPACE + text.replace(" ", SPACE))
        return list(chain.from_iterable([known(w) or self.word_ids(w) for w in words]))


_encoders: dict[bytes, tuple[PieceEncoder, sentencepiece.SentencePieceProcessor]] = {}


def _encoder(model: bytes) -> tuple[PieceEncoder, sentencepiece.SentencePieceProcessor]:
    """One encoder per worker process, kept between its tasks."""
    if model not in _encoders:
        _encoders.clear()
        _encoders[model] = (PieceEncoder(model),
                            sentencepiece.SentencePieceProcessor(model_proto=model))
    return _encoders[model]


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """Replace ``text`` by ``ids`` (array of int): no begin or end ids, NULL as empty text.

    The model file is read where this is called and shipped to the tasks.
    """
    shared = _share(docs, model_file)

    def compute(texts: Sequence[str]) -> list:
        encoder, _ = _encoder(shared.value)
        return [[encoder.encode(t) for t in texts]]

    return per_text(docs, "ids array<int>", compute)


def _share(docs: DataFrame, model_file: str):
    with open(model_file, "rb") as f:
        return docs.sparkSession.sparkContext.broadcast(f.read())


def round_trip_digest(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode and decode every text; replace ``text`` by the digests of both results.

    ``n_tokens`` counts all ids, ``ids_sha256`` is of the decimal ids joined by
    commas, ``decoded_sha256`` of the text that decoding the ids gives back.
    """
    shared = _share(docs, model_file)

    def compute(texts: Sequence[str]) -> list:
        encoder, library = _encoder(shared.value)
        counts, of_ids, of_text = [], [], []
        decimal = [*map(str, range(library.get_piece_size()))]
        for text in texts:
            ids = encoder.encode(text)
            counts.append(len(ids))
            of_ids.append(sha256(",".join([decimal[i] for i in ids]).encode()).hexdigest())
            of_text.append(sha256((library.decode(ids) if ids else "").encode()).hexdigest())
        return [pa.array(counts, pa.int64()), of_ids, of_text]

    return per_text(docs, "n_tokens long, ids_sha256 string, decoded_sha256 string", compute)
