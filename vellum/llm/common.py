"""What the text operators share: reading documents, and running Python over whole texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegralType, NullType, StructType

from vellum.session import ensure_checkpoint_dir

#: Texts that one call of a text function gets, so that a batch of long ones stays small.
ROWS_AT_ONCE = 256


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def settled(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


#: Most bits of the map that :func:`split_by_keys` sends to all tasks: 32 MB.
MOST_BITS = 2 ** 28


def split_by_keys(rows: DataFrame, key: Column, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows whose ``key`` may be among ``keys``, and rows whose key surely is not; nothing is shuffled.

    ``key`` is a hash (long), ``keys`` one column of such hashes. They are marked
    in a map of bits that grows with their number up to ``MOST_BITS``. Where the
    map is full, more rows count as possible ones, and the caller's join decides.
    """
    bits = min(MOST_BITS, 2 ** max(20, (16 * keys.count()).bit_length()))
    marked = keys.select(F.pmod(F.col(keys.columns[0]), F.lit(bits)).alias("bit"))
    maps = settled(marked.groupBy(F.bitmap_bucket_number("bit").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("map")))
    bit = F.pmod(key, F.lit(bits))
    columns = F.struct(*[F.col(f"`{c}`") for c in rows.columns])  # no column can clash with the map's
    met = rows.select(columns.alias("row"), F.bitmap_bucket_number(bit).alias("bucket"),
                      F.bitmap_bit_position(bit).alias("at")).join(F.broadcast(maps), "bucket", "left")
    byte = "cast(conv(hex(substring(map, cast(at div 8 as int) + 1, 1)), 16, 10) as int)"
    held = F.expr(f"coalesce(shiftright({byte}, cast(at % 8 as int)) & 1 = 1, false)")
    met = met.select("row", held.alias("held"))
    return met.filter("held").select("row.*"), met.filter("NOT held").select("row.*")


def id_remainder(doc_id: str, divisor: int) -> Column:
    """CRC-32 of an id as text, modulo ``divisor``; a NULL id counts as empty text."""
    text = F.coalesce(F.col(doc_id).cast("string"), F.lit(""))
    return F.crc32(text.cast("binary")) % divisor


def whole_ids(df: DataFrame, name: str) -> Column:
    """The id column as long; other than whole numbers are refused before anything runs."""
    kind = df.schema[name].dataType
    if not isinstance(kind, (IntegralType, NullType)):
        raise TypeError(f"{name} must be a whole number, not {kind.simpleString()}")
    return F.col(name).cast("long").alias(name)


#: Everything but digits, letters and non-ASCII bytes separates words; A-Z count as a-z.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
              for b in range(256))


def folded_words(text: str) -> list[bytes]:
    """A text's words in UTF-8: runs of letters, digits and non-ASCII characters."""
    return text.encode().translate(_FOLD).split()


def per_text(docs: DataFrame, new: str, compute: Callable[[Sequence[str]], Sequence[Sequence]],
             text: str = "text") -> DataFrame:
    """Replace the column ``text`` by columns computed from it, in tasks' Python workers.

    ``new`` declares the columns; ``compute`` gets some hundred whole texts
    (NULL as the empty text) and returns one list or Arrow array per column.
    All other columns pass through unchanged; one named like a new column is an error.
    """
    kept = docs.drop(text).schema
    added = StructType.fromDDL(new)
    clash = {n.lower() for n in kept.names} & {n.lower() for n in added.names}
    if clash:
        raise ValueError(f"rename these columns first, the result has its own: {sorted(clash)}")
    schema = to_arrow_schema(StructType(kept.fields + added.fields))
    names = kept.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                columns = compute([x or "" for x in batch.column(text).to_pylist()])
                arrays = [batch.column(n) for n in names]
                arrays += [c if isinstance(c, pa.Array) else pa.array(c, schema.field(i).type)
                           for i, c in enumerate(columns, len(names))]
                yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    return docs.mapInArrow(run, StructType(kept.fields + added.fields))
