"""Ranked lexical search: the best documents for each text of a query set, exactly.

Documents are indexed in blocks: for every word of the query set, the documents
of the block that hold it and how often. A query then works through its words
one by one, the rarest first, and adds each word's gain to one accumulator per
document. Once the words that are left cannot lift a new document to the k-th
best score, no accumulators are added; those that exist are still updated by
every word, so the scores stay exact.

Only the blocks and k documents per query and task ever move between machines.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vellum.llm.common import folded_words, settled, whole_ids

#: A block of the index closes at so many documents or index entries.
BLOCK_DOCUMENTS, BLOCK_ENTRIES = 16_384, 2_000_000
#: Query text whose words one pass over the documents looks for; larger query sets take more passes.
QUERY_BYTES = 16 << 20
#: Stands for a NULL id where ids are compared.
NO_ID = np.iinfo(np.int64).min

#: ``ends`` says where each word's entries stop in ``places`` (document numbers) and ``counts``.
BLOCK = ("doc_ids array<long>, lengths array<long>, words array<int>, ends array<int>, "
         "places binary, counts binary")


@dataclass(frozen=True)
class Ranking:
    """Corpus statistics and the score's constants: whole numbers, so that all machines agree."""

    documents: int
    words: int

    def weight(self, holders: int) -> int:
        """How much a word counts that so many documents hold."""
        return int(1000 * log((2 * self.documents + 2) / (2 * holders + 1)))

    def gains(self, counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """What a word's occurrences give in a text of that length, below one million."""
        size = 75 + 25 * lengths * self.documents // max(1, self.words)
        return 1_000_000_000 * counts // (1000 * counts + 12 * size)


def index_documents(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """The documents' index for the words of ``vocabulary``, one row per block."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)
    schema = to_arrow_schema(StructType.fromDDL(BLOCK))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held = known.value, set(known.value)
        ids, lengths, words, places, counts = [], [], [], [], []

        def block() -> pa.RecordBatch:
            word, place, count = (np.array(x, np.int32) for x in (words, places, counts))
            order = np.argsort(word, kind="stable")
            present, first = np.unique(word[order], return_index=True)
            row = {"doc_ids": [*ids], "lengths": [*lengths], "words": present,
                   "ends": np.append(first[1:], len(word)) if len(word) else first,
                   "places": place[order].tobytes(), "counts": count[order].tobytes()}
            for x in (ids, lengths, words, places, counts):
                x.clear()
            return pa.RecordBatch.from_pylist([row], schema=schema)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = folded_words(text.as_py() or "")
                found = Counter(own)
                for word in held.intersection(found):
                    words.append(number[word])
                    places.append(len(ids))
                    counts.append(found[word])
                ids.append(doc_id)
                lengths.append(len(own))
                if len(ids) >= BLOCK_DOCUMENTS or len(words) >= BLOCK_ENTRIES:
                    yield block()
        if ids:
            yield block()

    return docs.select("doc_id", "text").mapInArrow(run, BLOCK)


class Postings:
    """One block of the index, with each entry's gain."""

    def __init__(self, row: dict, ranking: Ranking):
        places = np.frombuffer(row["places"], np.int32)
        gains = ranking.gains(np.frombuffer(row["counts"], np.int32).astype(np.int64),
                              np.array(row["lengths"], np.int64)[places])
        begins = [0, *row["ends"]]
        self.size = len(row["doc_ids"])
        self.of = {w: (places[a:b], gains[a:b]) for w, a, b in zip(row["words"], begins, begins[1:])}
        highest = np.maximum.reduceat(gains, begins[:-1]) if len(gains) else []
        self.highest = dict(zip(row["words"], map(int, highest)))


def search_block(block: Postings, query: Sequence[tuple[int, int]], k: int,
                 least: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Documents that may be among the ``k`` best, with their exact scores.

    ``query`` lists ``(word, weight)``, the rarest first, repeats folded into the
    weight. ``least`` is a score that ``k`` documents elsewhere have already.
    """
    query = [(word, weight) for word, weight in query if weight and word in block.of]
    left = [0]  # the most that the last 0, 1, 2 ... words can still add
    for word, weight in reversed(query):
        left.append(left[-1] + weight * block.highest[word])
    scores = np.zeros(block.size, np.int64)
    members = None  # all documents until no accumulator may be added
    for word, weight in query:
        rest, enough = left.pop(), least
        if members is None:
            if rest >= enough and block.size > k and scores.max() > rest:
                enough = max(least, int(np.partition(scores, -k)[-k]))
            if rest < enough:  # an equal score may still win by its smaller id
                members = np.flatnonzero(scores)
        places, gains = block.of[word]
        if members is None:
            scores[places] += weight * gains
        elif len(members):
            at = np.minimum(np.searchsorted(places, members), len(places) - 1)
            holds = places[at] == members
            scores[members[holds]] += weight * gains[at[holds]]
    if block.size > k:
        least = max(least, int(np.partition(scores, -k)[-k]))
    found = np.flatnonzero(scores >= max(1, least))
    return found, scores[found]


def search(docs: DataFrame, queries: DataFrame, k: int = 20, item: str = "item_id") -> DataFrame:
    """The ``k`` best documents of each query text: ``<item>, rank, doc_id, score``.

    ``docs`` needs ``doc_id`` (a whole number) and ``text``, ``queries`` needs
    ``item`` and ``text``; other columns are ignored. Words are runs of letters,
    digits and non-ASCII characters, A-Z as a-z. Equal scores go to the smaller
    id, documents without any of the words are left out. NULL texts hold no words.
    Repeated documents are ranked each, repeated queries are asked once, and an
    empty table on either side gives no rows. A NULL id comes before all others.
    """
    docs = docs.select(whole_ids(docs, "doc_id"), "text")
    queries = queries.select(item, "text").filter("text IS NOT NULL").distinct()
    size = queries.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    groups = -(-size // QUERY_BYTES) or 1
    results = [_search_group(docs, queries.filter(F.pmod(F.xxhash64(item, "text"), F.lit(groups)) == g),
                             k, item) for g in range(groups)]
    return reduce(DataFrame.unionByName, results)


def _search_group(docs: DataFrame, queries: DataFrame, k: int, item: str) -> DataFrame:
    """Answer as many queries as one pass over the documents can."""
    spark = docs.sparkSession
    asked = [(row[0], Counter(folded_words(row[1]))) for row in queries.collect()]
    vocabulary = {w: i for i, w in enumerate(sorted({w for _, words in asked for w in words}))}
    index = settled(index_documents(docs, vocabulary))

    of_documents = index.select(F.explode("lengths").alias("n")).agg(
        F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    ranking = Ranking(*of_documents)
    entries = index.select("ends", F.posexplode("words").alias("i", "word"))
    begin = F.when(F.col("i") > 0, F.get("ends", F.col("i") - 1)).otherwise(0)
    holders = {r.word: r.n for r in entries.groupBy("word").agg(
        F.sum(F.get("ends", "i") - begin).alias("n")).collect()}  # a number per query word

    rarest_first = []
    for _, words in asked:
        own = sorted((holders.get(vocabulary[w], 0), vocabulary[w], n) for w, n in words.items())
        rarest_first.append([(w, n * ranking.weight(held)) for held, w, n in own])
    plans = spark.sparkContext.broadcast(rarest_first)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(plans.value)
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                block = Postings(row, ranking)
                ids = np.array([NO_ID if i is None else i for i in row["doc_ids"]], np.int64)
                for q, query in enumerate(plans.value):
                    known_ids, known = best[q]
                    found, scores = search_block(block, query, k, int(known[-1]) if len(known) == k else 0)
                    if len(found):
                        every, scores = np.append(known_ids, ids[found]), np.append(known, scores)
                        order = np.lexsort((every, -scores))[:k]
                        best[q] = every[order], scores[order]
        numbers = np.repeat(np.arange(len(best)), [len(ids) for ids, _ in best])
        if len(numbers):
            ids, scores = (np.concatenate(x) for x in zip(*best))
            yield pa.RecordBatch.from_arrays(
                [pa.array(numbers, pa.int64()), pa.array(ids, mask=ids == NO_ID), pa.array(scores)],
                names=["query", "doc_id", "score"])

    found = index.mapInArrow(run, "query long, doc_id long, score long")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    names = spark.createDataFrame([(i, name) for i, (name, _) in enumerate(asked)],
                                  StructType().add("query", "long").add(queries.schema[item]))
    return (found.withColumn("rank", place).filter(F.col("rank") <= k).join(names, "query")
            .select(item, "rank", "doc_id", "score"))
