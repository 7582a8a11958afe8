"""Pack documents into as few fixed-length training sequences as possible.

Documents are tokenized and only those longer than a sequence are cut. The
pieces are placed best-fit, largest first. Then a local search works on the
sequences with room left: a fuller one takes a piece from an emptier one, or
swaps one or two of its pieces for a larger one. Every step raises the sum of
squared fills, so the search ends, and the emptiest sequences run empty.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import combinations
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vellum.llm.common import per_text, settled
from vellum.llm.tokens import encoder_for, share_tokenizer

#: Pieces that are packed together. Each such share leaves less than one sequence of room more.
SHARE = 50_000


def cut_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048,
                  end_id: int = 0) -> DataFrame:
    """One row per piece: ``piece``, ``start``, ``length`` and ``ids_crc32`` replace ``text``.

    A document is its token ids and ``end_id``; NULL counts as empty text. One
    longer than ``capacity`` is cut into full pieces, the first may be shorter.
    """
    shared = share_tokenizer(docs.sparkSession, tokenizer_file)
    end = np.array([end_id], "<u4").tobytes()

    def compute(texts: Sequence[str]) -> list:
        encoder = encoder_for(shared.value)
        starts, sums, totals = [], [], []
        for text in texts:
            ids = encoder.encode(text) + end
            n = len(ids) // 4
            at = [0, *range(n % capacity or capacity, n, capacity)]
            starts.append(at)
            totals.append(n)
            sums.append([crc32(ids[4 * a:4 * b]) for a, b in zip(at, [*at[1:], n])])
        return [starts, sums, totals]

    rows = per_text(docs, "starts array<long>, sums array<long>, total long", compute)
    kept = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    rows = rows.select(*kept, "starts", "sums", "total", F.posexplode("starts").alias("piece", "start"))
    following = F.coalesce(F.get("starts", F.col("piece") + 1), "total")
    return rows.select(*kept, "piece", "start", (following - F.col("start")).alias("length"),
                       F.get("sums", "piece").alias("ids_crc32"))


def best_fit(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Place items, largest first, where the least room stays; returns the items of each bin."""
    bins: list[list[int]] = []
    by_room: dict[int, list[int]] = defaultdict(list)
    rooms = 0  # bit r is set if some bin has room r
    for item in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        size = int(lengths[item])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen = capacity, len(bins)
            bins.append([])
        bins[chosen].append(item)
        by_room[room - size].append(chosen)
        rooms |= 1 << (room - size)
    return bins


def local_search(bins: list[list[int]], lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Move and exchange items between underfull bins until no step raises the squared fill."""
    fill = [sum(int(lengths[i]) for i in b) for b in bins]
    improved = True
    while improved:
        improved = False
        open_bins = sorted((b for b in range(len(bins)) if 0 < fill[b] < capacity),
                           key=lambda b: -fill[b])
        holders: dict[int, Counter] = defaultdict(Counter)  # size -> bins that have such items
        for b in open_bins:
            for i in bins[b]:
                holders[int(lengths[i])][b] += 1
        sizes = sum(1 << s for s in holders)

        def count(b: int, item: int, by: int) -> None:
            nonlocal sizes
            size = int(lengths[item])
            holders[size][b] += by
            if not holders[size][b]:
                del holders[size][b]
            if holders[size]:
                sizes |= 1 << size
            else:
                sizes &= ~(1 << size)

        for taker in open_bins:  # the fullest first; those after it are the givers
            for i in bins[taker]:
                count(taker, i, -1)
            while 0 < fill[taker] < capacity:
                room = capacity - fill[taker]
                mine = {int(lengths[i]): i for i in bins[taker]}
                # Give back nothing (a move), one item, or two, for one larger item.
                offers = [(), *((i,) for i in mine.values()), *combinations(mine.values(), 2)]
                best = (0, None, None)
                for given in offers:
                    back = sum(int(lengths[i]) for i in given)
                    size = (sizes & ((1 << (back + room + 1)) - 1)).bit_length() - 1
                    if size - back > best[0]:
                        giver = min(holders[size], key=lambda b: fill[b])
                        if fill[taker] + size - back > fill[giver]:
                            best = (size - back, given, (giver, size))
                gain, given, source = best
                if not gain:
                    break
                giver, size = source
                item = next(i for i in bins[giver] if lengths[i] == size)
                bins[giver].remove(item)
                count(giver, item, -1)
                for i in given:
                    bins[taker].remove(i)
                    bins[giver].append(i)
                    count(giver, i, 1)
                bins[taker].append(item)
                fill[taker] += gain
                fill[giver] -= gain
                improved = True
    return [b for b in bins if b]


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (the place in the sequence) to each piece.

    ``pieces`` needs ``length``, 1 to ``capacity``. Pieces are dealt evenly to
    shares of bounded size, whatever their ids, and each share is packed in
    memory; only lengths matter, so no key can make a share large.
    """
    pieces = settled(pieces)
    shares = -(-max(1, pieces.count()) // SHARE)
    columns = pieces.columns

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sequence = TaskContext.get().partitionId() << 40
        held: list[pd.DataFrame] = []

        def packed() -> pd.DataFrame:
            nonlocal sequence
            rows = pd.concat(held, ignore_index=True)
            held.clear()
            lengths = rows["length"].tolist()
            ids, offsets = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
            for b in local_search(best_fit(lengths, capacity), lengths, capacity):
                at = 0
                for i in b:
                    ids[i], offsets[i] = sequence, at
                    at += lengths[i]
                sequence += 1
            return rows.assign(sequence_id=ids, offset=offsets)[[*columns, "sequence_id", "offset"]]

        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= 2 * SHARE:
                yield packed()
        if held:
            yield packed()

    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")
    return pieces.repartition(shares).mapInPandas(run, schema)


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048,
                   end_id: int = 0) -> DataFrame:
    """Tokenize, cut and pack whole documents: one row per piece, with its place.

    ``docs`` needs ``doc_id`` and ``text``. NULL and empty texts are documents of
    one token, repeated rows are packed once each, an empty table gives no rows.
    """
    pieces = cut_documents(docs.select("doc_id", "text"), tokenizer_file, capacity, end_id)
    return pack_pieces(pieces, capacity)
