"""Fast exact token ids from tokenizer files, for whole documents in Spark tasks.

Encoders return a text's ids as little-endian unsigned 32-bit integers. They add
no special tokens; where a special token's own string stands in a text, it gives
that token's id, as in the tokenizers library.
"""

from __future__ import annotations

import json
import os
import unicodedata
from string import punctuation

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: How byte-level tokenizers without an own pattern cut a text into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_letters() -> dict[int, int]:
    """Byte-level vocabularies write each byte as a visible character."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {b: b for b in visible} | {b: 256 + i for i, b in enumerate(hidden)}


def _special(parts: dict) -> list[str]:
    return [t["content"] for t in parts["added_tokens"]]


def _merged(model: dict) -> list[str]:
    """What the merges make, in their order."""
    return ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]


def _library_ids(tokenizer: Tokenizer, text: str) -> bytes:
    return np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


class ByteEncoder:
    """For plain byte-level BPE, whose ids are the merges' ranks: the rank-based library.

    Without ``special``, the strings of special tokens are ordinary text.
    """

    def __init__(self, definition: str, special: bool = True):
        parts = json.loads(definition)
        self.special = _special(parts) if special else []
        self.tokenizer = Tokenizer.from_str(definition) if special else None
        vocabulary = parts["model"]["vocab"]
        if any(vocabulary[m] != 256 + i for i, m in enumerate(_merged(parts["model"]))):
            raise ValueError("this vocabulary's ids do not follow the order of its merges")
        added = {*_special(parts)}
        back = {chr(letter): byte for byte, letter in _byte_letters().items()}
        ranks = {bytes(back[c] for c in piece): i for piece, i in vocabulary.items()
                 if piece not in added}
        self.ranked = tiktoken.Encoding("ranks", pat_str=WORDS, mergeable_ranks=ranks,
                                        special_tokens={})

    def token_bytes(self) -> list[bytes]:
        """What each id stands for, special tokens left out."""
        return [self.ranked.decode_single_token_bytes(i) for i in range(self.ranked.n_vocab)]

    def encode(self, text: str) -> bytes:
        if any(s in text for s in self.special):
            return _library_ids(self.tokenizer, text)
        return self.ranked.encode_to_numpy(text, disallowed_special=()).astype("<u4").tobytes()


class WordEncoder:
    """For lower-case BPE that drops white space and marks where words end: the rank-based library.

    A blank after each word stands for the mark. It joins the word's last byte
    before anything else merges, as those pairs have the lowest ranks.
    """

    def __init__(self, definition: str):
        parts = json.loads(definition)
        self.special = _special(parts)
        self.tokenizer = Tokenizer.from_str(definition)
        self.cut = self.tokenizer.pre_tokenizer[0].pre_tokenize_str
        self.ranked = self._ranked(parts["model"], {*self.special})

    @staticmethod
    def _ranked(model: dict, added: set[str]) -> tiktoken.Encoding | None:
        """None if the ids do not rank the merges; the tokenizers library then encodes all texts."""
        vocabulary, mark = model["vocab"], model["end_of_word_suffix"]
        letters = {chr(letter): byte for byte, letter in _byte_letters().items()}
        if not mark or any(c not in vocabulary or c + mark not in vocabulary for c in letters):
            return None
        order = [max(vocabulary[c + mark] for c in letters), *(vocabulary[m] for m in _merged(model))]
        if order != sorted({*order}):
            return None
        ranks = {}
        for piece, i in vocabulary.items():
            if piece not in added:
                bare = piece.removesuffix(mark)
                ranks[bytes(letters[c] for c in bare) + b" " * (bare != piece)] = i
        return tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})

    def _pieces(self, word: str) -> str:
        bare = word.rstrip(punctuation)
        if not bare or bare.isalpha():  # letters and punctuation are a piece each
            return f"{bare} {word[len(bare):]}"
        if not word.isascii():  # the library knows the case of newer letters too
            word = self.tokenizer.normalizer.normalize_str(word)
        return " ".join([piece for piece, _ in self.cut(word)])

    def encode(self, text: str) -> bytes:
        # Python and the tokenizer agree on lower case, normal form and white space
        # but for these few characters; such texts take the plain way.
        low = text.lower()
        if not text.isascii() and ("\u03a3" in text or not unicodedata.is_normalized("NFC", text)
                                   or not unicodedata.is_normalized("NFC", low)):
            return _library_ids(self.tokenizer, text)
        if not self.ranked or any(c in text for c in ("\x1c", "\x1d", "\x1e", "\x1f", *self.special)):
            return _library_ids(self.tokenizer, text)
        words = [w if w.isalpha() else self._pieces(w) for w in low.split()]
        return np.array(self.ranked.encode_ordinary(" ".join(words) + " "), "<u4").tobytes()


def _build(definition: str) -> ByteEncoder | WordEncoder:
    """Choose the encoder by the steps that the tokenizer file declares."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
    parts = json.loads(definition)
    cut, norm = parts["pre_tokenizer"] or {}, parts["normalizer"] or {}
    if cut.get("type") == "ByteLevel" and not cut["add_prefix_space"] and not norm:
        return ByteEncoder(definition)
    steps = cut.get("pretokenizers", [])
    kinds = {n["type"] for n in norm.get("normalizers", [])}
    if (kinds == {"NFC", "Replace", "Lowercase"} and steps[0].get("behavior") == "Removed"
            and steps[-1]["type"] == "ByteLevel" and not steps[-1]["add_prefix_space"]):
        return WordEncoder(definition)
    raise ValueError("this kind of tokenizer is not supported")


_encoders: dict[str, ByteEncoder | WordEncoder] = {}


def encoder_for(definition: str) -> ByteEncoder | WordEncoder:
    """One encoder per worker process, kept between its tasks."""
    if definition not in _encoders:
        _encoders.clear()
        _encoders[definition] = _build(definition)
    return _encoders[definition]


def share_tokenizer(spark, tokenizer_file: str):
    """Broadcast a tokenizer file's text, so that executors need no copy of the file."""
    with open(tokenizer_file, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())
