"""Text quality by compression: which of two dictionaries makes a text smaller?

One zstandard dictionary is built from well-written labelled texts, one from
poor ones. A text is cut into short pieces (a dictionary only helps at the
start of what it compresses), every piece is compressed with both, and the
difference of the two total sizes per byte of text tells the classes apart. A
logistic curve fitted on other labelled texts turns it into a probability.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vellum.llm.common import per_text, settled

PIECE_BYTES = 512
LEVEL = 3


def pieces(text: str) -> list[bytes]:
    """The whole text in pieces of ``PIECE_BYTES``."""
    data = text.encode()
    return [data[i:i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries and the logistic curve ``1 / (1 + exp(-(slope * x + offset)))``."""

    good: bytes
    poor: bytes
    slope: float
    offset: float

    def probability(self, difference: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * difference + self.offset, -30, 30)))


def size_differences(texts: Sequence[str], good: bytes, poor: bytes) -> np.ndarray:
    """Per text: (size with the poor dictionary - size with the good one) / text size."""
    coders = []
    for content in (good, poor):
        coders.append(zstandard.ZstdCompressor(
            level=LEVEL, dict_data=zstandard.ZstdCompressionDict(content) if content else None,
            write_content_size=False, write_checksum=False, write_dict_id=False))
    out = np.zeros(len(texts))
    for i, text in enumerate(texts):
        parts = pieces(text)
        a, b = (sum(len(c.compress(p)) for p in parts) for c in coders)
        out[i] = (b - a) / max(1, sum(map(len, parts)))
    return out


def fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton's method with a slight prior."""
    if len(x) == 0:
        return 0.0, 0.0
    scale = x.std() or 1.0
    a = np.column_stack([x / scale, np.ones(len(x))])
    w = np.zeros(2)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        slope = a.T @ (y - p) - 1e-2 * w
        step = np.linalg.solve((a * (p * (1 - p))[:, None]).T @ a + 1e-2 * np.eye(2), slope)
        w += step
        if np.abs(step).max() < 1e-9:
            break
    return float(w[0] / scale), float(w[1])


def _dictionary(samples: list[bytes], size: int) -> bytes:
    """A trained dictionary; empty where there is too little text to train one."""
    try:
        return zstandard.train_dictionary(size, samples, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b""


def fit_quality(docs: DataFrame, labels: DataFrame, texts_per_class: int = 4000,
                pieces_per_class: int = 20000, dictionary_bytes: int = 112640) -> QualityModel:
    """Fit the classifier on labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 poor; other values and
    NULL ids are ignored). Training needs only a bounded sample: for each class
    and each of the two steps (dictionary, curve), the ``texts_per_class``
    labelled ids with the smallest hashes, and for a dictionary
    ``pieces_per_class`` of their pieces. Without labels every score is 0.5.
    """
    known = labels.filter("doc_id IS NOT NULL").select(
        "doc_id", F.col("quality").cast("int").alias("quality"),
        (F.xxhash64("doc_id") % 2 == 0).alias("for_curve"))
    picked = None
    for value in (0, 1):
        for step in (False, True):
            part = (known.filter((F.col("quality") == value) & (F.col("for_curve") == step))
                    .orderBy(F.xxhash64("doc_id"), "doc_id").limit(texts_per_class))
            picked = part if picked is None else picked.unionByName(part)
    # At most 4 * texts_per_class short rows: small enough to broadcast by construction.
    sample = settled(docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id"))
    cut = per_text(sample.filter("NOT for_curve").select("quality", "text"),
                   "parts array<binary>", lambda texts: [[pieces(t) for t in texts]])
    cut = cut.select("quality", F.explode("parts").alias("part"))
    dictionaries = []
    for value in (1, 0):
        chosen = (cut.filter(F.col("quality") == value)
                  .orderBy(F.xxhash64("part"), "part").limit(pieces_per_class).collect())
        dictionaries.append(_dictionary([bytes(r.part) for r in chosen], dictionary_bytes))
    good, poor = dictionaries
    measured = per_text(sample.filter("for_curve").select("quality", "text"), "x double",
                        lambda texts: [size_differences(texts, good, poor)]).collect()
    # The classes' shares among all labels, not in the balanced sample, set the offset.
    shares = {r.quality: r["count"] for r in known.groupBy("quality").count().collect()}
    x = np.array([r.x for r in measured])
    y = np.array([float(r.quality) for r in measured])
    slope, offset = fit_curve(x, y)
    ones, zeros = y.sum(), len(y) - y.sum()
    if ones and zeros:
        offset += np.log((shares[1] / shares[0]) / (ones / zeros))
    return QualityModel(good, poor, slope, float(offset))


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """Replace ``text`` by ``score`` (0 to 1) and ``predicted`` (1 if score >= threshold).

    NULL and empty texts have no size difference and get the curve's value at 0.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)

    def compute(texts: Sequence[str]) -> list:
        m = shared.value
        score = m.probability(size_differences(texts, m.good, m.poor))
        return [score, (score >= threshold).astype(np.int32)]

    return per_text(docs, "score double, predicted int", compute)


def keep_good(docs: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """Drop the documents that score below ``threshold``; the others keep all their columns."""
    columns = [F.col(f"`{c}`") for c in docs.columns]
    scored = score_quality(docs.select(F.struct(*columns).alias("row"), "text"), model, threshold)
    return scored.filter("predicted = 1").select("row.*")
