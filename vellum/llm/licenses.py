"""Find licence statements in whole texts through a positional index of rare words.

Common words such as "the" say nothing about a licence. The index holds each
statement's words of highest inverse document frequency, with their places in
it. Looking a text's words up in the index therefore yields its rarest licence
words. Each of them proposes where a statement would begin. Where several
different words agree on a beginning, up to a few inserted or missing words, the
statement is compared, and its key phrases must stand there complete.
"""

from __future__ import annotations

from bisect import bisect
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vellum.llm.common import ROWS_AT_ONCE, folded_words, per_text


@dataclass(frozen=True)
class Statement:
    """A licence statement: its label, its text, and the phrases that must be present.

    ``cover`` is the share of the text's pairs of neighbouring words that must be
    found; 1 asks for the text exactly as it is.
    """

    label: str
    text: str
    keys: tuple[str, ...] = ()
    cover: float = 0.6


#: Short phrases that name a licence; they count only when complete.
PHRASES = (
    Statement("mit", "under the mit license", cover=1),
    Statement("apache-2", "apache license version 2", cover=1),
    Statement("cc-by-nc", "cc by nc", cover=1),
)

#: Usual notices of public licences.
NOTICES = (
    Statement("gpl-3", "this work is licensed under the GNU General Public License, version 3",
              ("general public license version 3",)),
    Statement("gpl-3", "you can redistribute it and/or modify it under the terms of the GNU General "
              "Public License as published by the Free Software Foundation, either version "
              "3 of the License",
              ("gnu general public license", "version 3")),
    Statement("gpl-2", "this work is licensed under the GNU General Public License, version 2",
              ("general public license version 2",)),
    Statement("lgpl", "under the terms of the GNU Lesser General Public License",
              ("gnu lesser general public license",)),
    Statement("agpl-3", "under the terms of the GNU Affero General Public License",
              ("gnu affero general public license",)),
    Statement("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy "
              "of this software and associated documentation files",
              ("permission is hereby granted",)),
    Statement("bsd", "Redistribution and use in source and binary forms, with or without "
              "modification, are permitted provided that the following conditions are met",
              ("redistribution and use in source and binary forms",)),
    Statement("isc", "Permission to use, copy, modify, and/or distribute this software for any "
              "purpose with or without fee is hereby granted",
              ("with or without fee",)),
    Statement("mpl-2", "subject to the terms of the Mozilla Public License, v. 2.0",
              ("mozilla public license",)),
    Statement("cc-by-sa", "licensed under CC BY-SA",
              ("cc by sa",)),
    Statement("cc0", "dedicated to the public domain under CC0",
              ("cc0",)),
    Statement("unlicense", "free and unencumbered software released into the public domain",
              ("released into the public domain",)),
    Statement("all-rights-reserved", "all rights reserved", cover=1),
)

#: Phrases that must be present for a whole licence text, by the name of its file.
TEXT_KEYS = {
    "apache-2": ("apache license version 2 0", "grant of patent license"),
    "bsd-2": ("redistributions of source code must retain",),
    "bsd-3": ("redistributions of source code must retain", "endorse or promote products"),
    "cc0": ("cc0 1 0 universal",),
    "gpl-2": ("gnu general public license version 2",),
    "gpl-3": ("gnu general public license version 3",),
    "isc": ("with or without fee is hereby granted",),
    "lgpl-2.1": ("gnu lesser general public license version 2 1",),
    "lgpl-3": ("gnu lesser general public license version 3",),
    "mit": ("permission is hereby granted free of charge", "the software is provided as is"),
    "mpl-2": ("mozilla public license version 2 0",),
    "zlib": ("altered source versions must be plainly marked",),
}


def whole_texts() -> tuple[Statement, ...]:
    """The full texts of the common licences, as they come with this package."""
    folder = files(__package__) / "license_texts"
    return tuple(Statement(label, (folder / f"{label}.txt").read_text("utf-8"), keys)
                 for label, keys in TEXT_KEYS.items())


def word_rarity(docs: DataFrame, statements: Sequence[Statement]) -> dict[bytes, float]:
    """Inverse document frequency, over all documents, of every word of the statements."""
    vocabulary = frozenset(w for s in statements for w in folded_words(s.text))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One count per statement word and task: as small as the statements are.
        seen, documents = Counter(), 0
        for batch in batches:
            documents += batch.num_rows
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                for text in batch.column(0).slice(at, ROWS_AT_ONCE).to_pylist():
                    seen.update(vocabulary.intersection(folded_words(text or "")))
        seen[b""] = documents  # no word is empty
        yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.binary()),
                                          pa.array(seen.values(), pa.int64())], ["word", "n"])

    counts = {bytes(r.word): r.n for r in docs.select("text").mapInArrow(count, "word binary, n long")
              .groupBy("word").agg(F.sum("n").alias("n")).collect()}
    documents = counts.get(b"", 0)
    return {w: float(np.log((documents + 1) / (counts.get(w, 0) + 1))) for w in vocabulary}


class IndexedStatement:
    """A statement's words, and the rare ones among them that it is found by."""

    def __init__(self, statement: Statement, rarity: dict[bytes, float]):
        self.label, self.cover = statement.label, statement.cover
        self.words = folded_words(statement.text)
        self.keys = [b" %s " % b" ".join(folded_words(k)) for k in statement.keys]
        self.pairs = Counter(zip(self.words, self.words[1:]))
        places = defaultdict(list)
        for i, word in enumerate(self.words):
            places[word].append(i)
        # A word that the statement itself repeats often tells little about its beginning.
        rarest = sorted(places, key=lambda w: (len(places[w]) > 3, -rarity[w], w))
        exact = self.cover == 1
        rarest = rarest[:2 if exact else max(6, len(places) // 4)]
        self.rare = {w: np.array(places[w]) for w in rarest}
        #: So many different rare words must agree, with so many words inserted or missing.
        self.needed = len(rarest) if exact else min(len(rarest), max(2, len(rarest) // 4))
        self.slack = 0 if exact else 2 + len(self.words) // 20

    def share(self, words: list[bytes], begin: int) -> float:
        """How much of the statement stands at ``begin``; 0 if a key phrase is missing."""
        size = len(self.words)
        if self.cover == 1:
            return float(begin >= 0 and words[begin:begin + size] == self.words)
        there = words[max(0, begin - self.slack):max(0, begin + size + self.slack)]
        joined = b" %s " % b" ".join(there)
        if not all(k in joined for k in self.keys):
            return 0.0
        return (Counter(zip(there, there[1:])) & self.pairs).total() / self.pairs.total()

    def places(self, words: list[bytes], hits: dict[bytes, np.ndarray]) -> Iterator[tuple[int, float]]:
        """``(first word, share)`` of each place; ``hits`` are the places of rare words in the text."""
        held = [w for w in self.rare if w in hits]
        begins = [(hits[w][:, None] - self.rare[w]).ravel() for w in held]
        which = np.repeat(np.arange(len(held)), [len(b) for b in begins])
        begins = np.concatenate(begins)
        # Beginnings are gathered in strips as wide as the slack; two neighbours make a window.
        width = self.slack + 1
        strips = begins // width
        windows = strips if self.cover == 1 else np.concatenate([strips, strips - 1])
        agreeing = np.unique(windows * len(held) + np.resize(which, len(windows))) // len(held)
        windows, support = np.unique(agreeing, return_counts=True)
        begins.sort()
        enough = support >= self.needed
        # The best supported beginning of a place comes first and rules out its neighbours.
        order = np.argsort(-support[enough], kind="stable")
        taken: list[int] = []
        tried = set()
        for window in windows[enough][order].tolist():
            end = (window + (1 if self.cover == 1 else 2)) * width
            inside = begins[np.searchsorted(begins, window * width):np.searchsorted(begins, end)]
            values, votes = np.unique(inside, return_counts=True)
            begin = int(values[votes.argmax()])
            near = bisect(taken, begin)
            apart = 1 if self.cover == 1 else len(self.words) - self.slack
            if begin in tried or any(abs(begin - x) < apart for x in taken[max(0, near - 1):near + 1]):
                continue
            tried.add(begin)
            share = self.share(words, begin)
            if share >= self.cover:
                taken.insert(near, begin)
                yield max(0, begin), share


class StatementIndex:
    """From each rare word to the statements that hold it."""

    def __init__(self, statements: Sequence[Statement], rarity: dict[bytes, float]):
        self.statements = [IndexedStatement(s, rarity) for s in statements]
        self.postings: dict[bytes, list[int]] = defaultdict(list)
        for number, statement in enumerate(self.statements):
            for word in statement.rare:
                self.postings[word].append(number)

    def search(self, words: list[bytes]) -> list[tuple[int, int, float]]:
        """``(statement number, first word, share)`` for each place found, in text order."""
        held = self.postings.keys() & set(words)
        agreeing = Counter(number for w in held for number in self.postings[w])
        possible = [n for n, count in agreeing.items() if count >= self.statements[n].needed]
        rare = {w for n in possible for w in self.statements[n].rare} & held
        if not rare:
            return []
        hits = defaultdict(list)
        for at, word in enumerate(words):
            if word in rare:
                hits[word].append(at)
        hits = {w: np.array(at) for w, at in hits.items()}
        found = [(n, at, share) for n in possible
                 for at, share in self.statements[n].places(words, hits)]
        return sorted(found, key=lambda x: (x[1], x[0]))

    def strongest(self, found: list[tuple[int, int, float]], n_words: int) -> list[tuple[int, int, float]]:
        """Of places that share most of their words, only the one with most words found."""
        free = np.ones(n_words, bool)
        kept = []
        for number, at, share in sorted(
                found, key=lambda x: (-x[2] * len(self.statements[x[0]].words), x[1], x[0])):
            own = free[at:at + len(self.statements[number].words)]
            if own.mean() >= 0.5:
                kept.append((number, at, share))
                own[:] = False
        return sorted(kept, key=lambda x: (x[1], x[0]))


def scan_licenses(docs: DataFrame, phrases: Sequence[Statement] = PHRASES,
                  notices: Sequence[Statement] = NOTICES,
                  texts: Sequence[Statement] | None = None) -> DataFrame:
    """Replace ``text`` by the licence statements in it.

    ``n_words`` counts the text's words; ``phrases``, ``notices`` and ``texts``
    are arrays of ``(label, first_word, share)`` in text order, for every place
    of each kind, words counted from 0. Lightly edited notices and texts are
    found too; their first word is then right up to a few words. ``texts`` are
    whole licences, by default those of :func:`whole_texts`; where two of them
    fit the same words, the fuller one counts. Repeated rows are scanned each;
    NULL and empty texts have no words and no places; an empty table gives no
    rows. A column named like a new one is an error.
    """
    kinds = [phrases, notices, whole_texts() if texts is None else texts]
    statements = [s for kind in kinds for s in kind]
    index = StatementIndex(statements, word_rarity(docs, statements))
    first_text = len(phrases) + len(notices)

    def compute(texts: Sequence[str]) -> list:
        counts, of_phrases, of_notices, of_texts = [], [], [], []
        for text in texts:
            words = folded_words(text)
            found = index.search(words)
            whole = index.strongest([x for x in found if x[0] >= first_text], len(words))
            counts.append(len(words))
            for column, places in ((of_phrases, [x for x in found if x[0] < len(phrases)]),
                                   (of_notices, [x for x in found if len(phrases) <= x[0] < first_text]),
                                   (of_texts, whole)):
                column.append([(statements[i].label, at, share) for i, at, share in places])
        return [counts, of_phrases, of_notices, of_texts]

    place = "array<struct<label: string, first_word: long, share: double>>"
    return per_text(docs, f"n_words long, phrases {place}, notices {place}, texts {place}", compute)
