"""Document fingerprints by one-permutation MinHash, on Spark's own functions.

Every five-word shingle is hashed once. The hash's top bits choose one of 256
bins, and each bin keeps its smallest hash. An empty bin borrows from another:
it tries the bins in a random order of its own until one is filled (optimal
densification), so short texts compare without bias. Of each bin only the four
lowest bits are stored; two different hashes agree on them in one case of 16,
which the similarity estimate subtracts.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BINS, BITS = 256, 4
WORDS = 5
#: Borrowing attempts by fixed random places; texts that need more rank all filled bins.
ATTEMPTS = 12


def _mixed(x: int) -> int:
    """Scramble a number (the finalizer of a 64-bit multiplicative hash)."""
    x = (x + 1) * 0x9E3779B97F4A7C15 % 2**64
    x = (x ^ x >> 30) * 0xBF58476D1CE4E5B9 % 2**64
    return x ^ x >> 31


def _constants(numbers: Iterable[int], kind: str = "int") -> Column:
    return F.expr(f"cast(array({', '.join(map(str, numbers))}) as array<{kind}>)")


def _bin(h: Column) -> Column:
    return F.shiftrightunsigned(h, 64 - BINS.bit_length() + 1).cast("int")


def add_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add ``name``: 256 bins of 4 bits, packed into an array of 16 longs.

    Words are separated by white space and compared in lower case. A text of
    fewer than five words is one shingle; NULL counts as the empty text.
    """
    own = [F.col(f"`{c}`") for c in df.columns]

    def once(value: Column) -> Column:
        # A second use of x keeps the optimizer from moving its computation into the
        # loops of ``value``, where it would run again for every element.
        return F.when(F.size("x") >= 0, value)

    def step(frame: DataFrame, value: Column) -> DataFrame:
        return frame.select("kept", *[c for c in ("low",) if c in frame.columns],
                            once(value).alias("x"))

    frame = df.select(F.struct(*own).alias("kept"), F.split(
        F.trim(F.lower(F.coalesce(F.col(f"`{text}`"), F.lit("")))), r"\s+").alias("x"))
    x = F.col("x")
    frame = step(frame, F.sort_array(F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(x) - WORDS, F.lit(0))),
        lambda i: F.xxhash64(*[F.get(x, i + k) for k in range(WORDS)]))))
    # Sorted hashes lie bin by bin (signed order only turns the halves round).
    frame = step(frame, F.filter(
        x, lambda h, i: (i == 0) | (_bin(h) != _bin(F.get(x, i - 1)))))
    frame = frame.select("kept", x.alias("low"), F.map_from_arrays(
        F.transform(x, _bin), x).alias("x"))
    frame = step(frame, F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)),
                                    lambda b: F.element_at(x, b)))
    tries = [_constants(_mixed(b * ATTEMPTS + t) % BINS for b in range(BINS))
             for t in range(ATTEMPTS)]

    def filled(h: Column, b: Column) -> Column:
        ranked = F.array_min(F.transform("low", lambda v: F.struct(
            F.xxhash64(b, _bin(v)).alias("rank"), v.alias("h"))))
        return F.coalesce(h, *[F.get(x, F.get(t, b)) for t in tries], ranked["h"])

    frame = step(frame, F.transform(x, filled))
    per_long = 64 // BITS
    packed = F.transform(F.sequence(F.lit(0), F.lit(BINS - 1), F.lit(per_long)), lambda at: F.aggregate(
        F.slice(x, at + 1, per_long), F.lit(0).cast("long"),
        lambda acc, h: F.shiftleft(acc, BITS).bitwiseOR(h.bitwiseAND(F.lit(2**BITS - 1)))))
    return frame.select(*[F.col(f"kept.`{c}`") for c in df.columns], once(packed).alias(name))


def as_text(fingerprint: str) -> Column:
    """A fingerprint as lower-case hexadecimal digits, one per bin."""
    return F.lower(F.array_join(F.transform(
        fingerprint, lambda x: F.lpad(F.hex(x), 16, "0")), ""))


def similarity(a: str, b: str) -> Column:
    """Estimated share of common shingles (0 to 1) of two texts, from their fingerprints."""
    ones = F.lit(0x1111111111111111)

    def different(x: Column, y: Column) -> Column:
        d = x.bitwiseXOR(y)
        folded = d
        for k in range(1, BITS):
            folded = folded.bitwiseOR(F.shiftrightunsigned(d, k))
        return F.bit_count(folded.bitwiseAND(ones))

    differing = F.aggregate(F.zip_with(a, b, different), F.lit(0), lambda s, n: s + n)
    chance = 2.0 ** -BITS
    equal = 1 - differing / BINS
    return F.greatest(F.lit(0.0), (equal - chance) / (1 - chance))


def with_next(df: DataFrame, key: str, columns: dict[str, str]) -> DataFrame:
    """Add values of the next row in ascending order of ``key``; the last row gets the first's.

    ``columns`` maps new names to columns of ``df``. Rows are dealt into ranges of
    the key, and the first row of each range is also given to the range before
    it. So each task orders its own range only. NULL keys come first; rows with
    equal keys follow each other by their hash.
    """
    parts = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = F.coalesce(F.col(key).cast("long"), F.lit(-2**63))
    cuts = df.select(order.alias("k")).agg(F.percentile_approx(
        "k", [i / parts for i in range(1, parts)], 20 * parts)).first()[0]
    cuts = _constants(sorted(set(cuts or [0])), "bigint")
    # The range of a key by binary search in the sorted cuts.
    halves = [1 << i for i in reversed(range(parts.bit_length()))]
    place = F.aggregate(_constants(halves), F.lit(0), lambda at, half: F.when(
        F.get(cuts, at + half - 1) <= order, at + half).otherwise(at))
    heads = sorted(df.select(order.alias("k"), place.alias("part")).groupBy("part")
                   .agg(F.min("k").alias("k")).collect())
    before = {h.k: heads[i - 1].part for i, h in enumerate(heads)}  # at most one per range
    also = F.lit(None).cast("int")
    if before:
        also = F.get(_constants(before.values()), F.array_position(
            _constants(before, "bigint"), order).cast("int") - 1)
    own = F.struct(place.alias("part"), F.lit(False).alias("extra"))
    extra = F.struct(also.alias("part"), F.lit(True).alias("extra"))
    rows = df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"), order.alias("k"),
                     F.explode(F.when(also.isNull(), F.array(own)).otherwise(
                         F.array(own, extra))).alias("at"))
    span = F.xxhash64(*[F.col(f"row.`{c}`") for c in df.columns])
    w = Window.partitionBy("at.part").orderBy("at.extra", "k", span)
    return (rows.select("row", "at", *[F.lead(f"row.`{c}`").over(w).alias(n)
                                      for n, c in columns.items()])
            .filter("NOT at.extra").select("row.*", *columns))
