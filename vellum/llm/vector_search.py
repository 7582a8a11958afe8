"""Exact nearest vectors by inner product, reading sorted lists without random access.

For every component, the candidates of a block are held in sorted order: a list
that a query reads from its best end. Each entry read is added once to the score
of its candidate. What is unread bounds the rest: a component not yet read lies
between the last value read and the far end of its list. Candidates whose upper
bound is below the k-th best score are out. Once few are left, none unseen among
them, a query stops reading and their scores are completed; a query for which
many stay possible reads on, at last to the ends of the lists.

Queries of a block read together, so what a stretch of the lists adds to all
scores is one matrix product over its entries. Vectors hold whole numbers, kept in
a float type that represents every sum exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vellum.llm.common import settled

#: Vectors in one task's share of the queries and of the candidates, at most (on average).
SHARE = 32_768
#: Candidates of one set of lists, and queries that read them together.
ROWS, QUERIES = 4096, 512
#: Shares of the lists after which the bounds are looked at.
DEPTHS = (1 / 16, 1 / 4, 1 / 2, 3 / 4, 1)


def whole_vectors(df: DataFrame, vector: str, scale: float = 64.0) -> Column:
    """Components times ``scale``, rounded down; NULL if any is NULL or not finite."""
    x = F.col(vector)
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return F.when(~bad, F.transform(x, lambda v: F.floor(v.cast("double") * scale)))


def _exact_type(a: np.ndarray, b: np.ndarray) -> type:
    """A type in which all inner products of the two sets' rows, and their parts, are exact."""
    most = a.shape[1] * float(np.abs(a).max(initial=1)) * float(np.abs(b).max(initial=1)) * 2
    return np.float32 if most < 2**24 else np.float64 if most < 2**53 else np.int64


class Lists:
    """A block of candidates, each component in ascending order, cut at the depths of reading."""

    def __init__(self, x: np.ndarray):
        self.x, n = x, len(x)
        self.values = np.sort(x, axis=0)
        rank = np.argsort(np.argsort(x, axis=0, kind="stable"), axis=0)
        self.depths = sorted({int(n * share) for share in DEPTHS} - {0})
        # Per depth: the entries that reading on to it adds, from the top and from the bottom of
        # the lists (0 where a candidate has none), and which are still unread after it.
        self.added, self.unread = [], []
        for start, stop in zip([0, *self.depths], self.depths):
            self.added.append([np.where((r >= start) & (r < stop), x, 0) for r in (n - 1 - rank, rank)])
            self.unread.append([(r >= stop).astype(x.dtype) for r in (n - 1 - rank, rank)])
        self.entries_read = 0

    def read(self, scores: np.ndarray, queries: np.ndarray, step: int) -> None:
        """Add the entries up to the next depth to ``scores``, from each query's best end."""
        top, bottom = self.added[step]
        scores += top @ np.maximum(queries, 0).T + bottom @ np.minimum(queries, 0).T
        self.entries_read += (self.depths[step] - (self.depths[step - 1] if step else 0)) * queries.size

    def bounds(self, scores: np.ndarray, queries: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
        """The least and the most that each candidate's score can be after reading to a depth."""
        n, depth = len(self.x), self.depths[step]
        if depth == n:
            return scores, scores
        plus, minus = np.maximum(queries, 0).T, np.minimum(queries, 0).T
        top, bottom = self.unread[step]
        v = self.values[:, :, None]
        upper = scores + top @ (v[n - 1 - depth] * plus) + bottom @ (v[depth] * minus)
        lower = scores + top @ (v[0] * plus) + bottom @ (v[-1] * minus)
        return lower, upper


def _read_block(lists: Lists, queries: np.ndarray, least: np.ndarray, k: int) -> list[tuple[np.ndarray, ...]]:
    """(query, candidate, score) of all candidates that may be among each query's ``k`` best."""
    n, todo, found = len(lists.x), np.arange(len(queries)), []
    scores = np.zeros((n, len(queries)), lists.x.dtype)
    for step, depth in enumerate(lists.depths):
        lists.read(scores, queries[todo], step)
        lower, upper = lists.bounds(scores, queries[todo], step)
        enough = least[todo]
        if n > k:
            enough = np.maximum(enough, np.partition(lower, n - k, axis=0)[n - k])
        possible = upper >= enough  # an equal score may win by its smaller id
        done = (possible.sum(axis=0) <= max(k, n // 16)) | (depth == n)
        c, q = np.nonzero(possible[:, done])
        q = todo[done][q]
        exact = np.einsum("ij,ij->i", lists.x[c], queries[q]) if depth < n else scores[:, done][possible[:, done]]
        found.append((q, c, exact.astype(np.int64)))
        todo, scores = todo[~done], scores[:, ~done]
        if not len(todo):
            break
    return found


def best_matches(queries: np.ndarray, candidates: np.ndarray, query_rows: np.ndarray,
                 rows: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Query number, candidate number and score of each query's ``k`` best candidates.

    A candidate is skipped where its row is the query's own. Ties go to the smaller id.
    """
    kind = _exact_type(queries, candidates)
    queries, candidates = queries.astype(kind), candidates.astype(kind)
    found = [np.zeros(0, np.int64)] * 3
    least = np.full(len(queries), -np.inf if kind != np.int64 else np.iinfo(np.int64).min)
    for start in range(0, len(candidates), ROWS):
        lists = Lists(candidates[start:start + ROWS])
        parts = [found]
        for at in range(0, len(queries), QUERIES):
            # One more than k: the query itself may be among them.
            parts += [(q + at, c + start, s) for q, c, s in _read_block(
                lists, queries[at:at + QUERIES], least[at:at + QUERIES], k + 1)]
        q, c, s = (np.concatenate(p) for p in zip(*parts))
        other = query_rows[q] != rows[c]
        q, c, s = q[other], c[other], s[other]
        order = np.lexsort((ids[c], -s, q))
        q, c, s = q[order], c[order], s[order]
        place = np.arange(len(q)) - np.searchsorted(q, q)
        found = [v[place < k] for v in (q, c, s)]
        full = place == k - 1
        least[q[full]] = s[full]
    return tuple(found)


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, id_column: str = "vec_id",
            vector: str = "embedding", scale: float = 64.0) -> DataFrame:
    """Each query's ``k`` rows of highest inner product: ``query_id, rank, vec_id, score``.

    Queries are rows of ``vectors`` themselves, compared with every row but
    their own; equal scores go to the smaller id. Rows whose vector is NULL or
    holds a NULL or non-finite component take no part; missing trailing
    components count as 0. Repeated rows are rows like any other.

    Queries and candidates are dealt into shares by row number, so that neither
    copies nor frequent ids gather anywhere. Every share of queries meets every
    share of candidates in a task of its own, which returns k rows a query.
    """
    rows = settled(vectors.select(F.col(id_column).cast("long").alias("id"), is_query.alias("asks"),
                                  whole_vectors(vectors, vector, scale).alias("v"))
                   .filter("v IS NOT NULL").withColumn("row", F.monotonically_increasing_id()))
    n, asked = rows.agg(F.count("*"), F.count_if("asks")).first()
    parallel = rows.sparkSession.sparkContext.defaultParallelism
    q_shares = -(-asked // SHARE) or 1
    c_shares = max(-(-n // SHARE), min(2 * parallel, -(-n // ROWS))) or 1

    def dealt(df: DataFrame, own: str, shares: int, other: str, others: int) -> DataFrame:
        return df.select("id", "row", "v", F.pmod(F.xxhash64("row"), F.lit(shares)).alias(own),
                         F.explode(F.expr(f"sequence(0L, {others - 1}L)")).alias(other))

    def matrix(column: pd.Series, width: int) -> np.ndarray:
        out = np.zeros((len(column), width), np.int64)
        for i, v in enumerate(column):
            out[i, :len(v)] = v
        return out

    def compare(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        width = max([1, *map(len, a["v"]), *map(len, b["v"])])
        if not len(a) or not len(b):
            return pd.DataFrame({c: [] for c in ("row", "query_id", "vec_id", "score")})
        ids = b["id"].astype("Int64")
        order = ids.fillna(-2**63).to_numpy(np.int64)
        q, c, s = best_matches(matrix(a["v"], width), matrix(b["v"], width), a["row"].to_numpy(),
                               b["row"].to_numpy(), order, k)
        return pd.DataFrame({"row": a["row"].to_numpy()[q], "query_id": a["id"].to_numpy()[q],
                             "vec_id": ids.take(c).array, "score": s})

    asks = dealt(rows.filter("asks"), "q", q_shares, "c", c_shares).groupBy("q", "c")
    held = dealt(rows, "c", c_shares, "q", q_shares).groupBy("q", "c")
    best = asks.cogroup(held).applyInPandas(compare, "row long, query_id long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("row").orderBy(F.desc("score"), "vec_id"))
    return (best.withColumn("rank", place).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
