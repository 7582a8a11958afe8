"""Byte-order marks and text codecs for configuration files.

UTF-8 (the common case) decodes on the JVM. UTF-16 and UTF-32 go through a
vectorised (Arrow-batched) helper because Spark's ``decode`` raises on
malformed UTF-16 and does not replace malformed UTF-32 with U+FFFD; only rows
of those encodings reach it.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Byte-order marks in the order they are tested (the 4-byte UTF-32LE mark
# starts with the 2-byte UTF-16LE mark, so it must be tested first):
# (BomType, hex prefix, mark length, FromEncoding, Python codec of the body).
BOMS = [
    ("UTF32BE", "0000FEFF", 4, "utf-32BE", "utf-32-be"),
    ("UTF32LE", "FFFE0000", 4, "utf-32", "utf-32-le"),
    ("UTF8BOM", "EFBBBF", 3, "utf-8", "utf-8"),
    ("UTF16LE", "FFFE", 2, "utf-16", "utf-16-le"),
    ("UTF16BE", "FEFF", 2, "utf-16BE", "utf-16-be"),
]
NO_BOM_ENCODING = "utf-8"


def bom_type(content: Column) -> Column:
    """BomType of the leading bytes, NULL when there is no mark."""
    head = F.hex(F.substring(content, 1, 4))
    out = None
    for name, prefix, _, _, _ in BOMS:
        cond = head.startswith(prefix)
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out


def _by_bom(bom: Column, pick, default) -> Column:
    out = None
    for entry in BOMS:
        cond = bom == entry[0]
        out = F.when(cond, pick(entry)) if out is None else out.when(cond, pick(entry))
    return out.otherwise(default)


def bom_length(bom: Column) -> Column:
    return _by_bom(bom, lambda e: F.lit(e[2]), F.lit(0))


def from_encoding(bom: Column) -> Column:
    return _by_bom(bom, lambda e: F.lit(e[3]), F.lit(NO_BOM_ENCODING))


def python_codec(bom: Column) -> Column:
    return _by_bom(bom, lambda e: F.lit(e[4]), F.lit("utf-8"))


@pandas_udf(T.StringType())
def _decode_udf(body: pd.Series, codec: pd.Series) -> pd.Series:
    return pd.Series([None if b is None else bytes(b).decode(c, errors="replace")
                      for b, c in zip(body, codec)], dtype=object)


@pandas_udf(T.BinaryType())
def _encode_udf(text: pd.Series, codec: pd.Series) -> pd.Series:
    return pd.Series([None if t is None else t.encode(c, errors="surrogatepass")
                      for t, c in zip(text, codec)], dtype=object)


# Non-deterministic marks keep each codec call evaluated once per row, as its own
# column: the optimiser then never inlines it into the higher-order functions
# that later scan the text (Python calls cannot be evaluated inside those).
_decode_once = _decode_udf.asNondeterministic()
_encode_once = _encode_udf.asNondeterministic()


def _wide(bom: Column) -> Column:
    return bom.isin("UTF32BE", "UTF32LE", "UTF16LE", "UTF16BE")


def decode_text(content: Column, bom: Column) -> Column:
    """Text after the mark; invalid sequences become U+FFFD; nothing fails."""
    body = F.substring(content, bom_length(bom) + 1, F.length(content) + 1)
    utf8 = F.make_valid_utf8(body.cast("string"))
    wide = _decode_once(F.when(_wide(bom), body), python_codec(bom))
    return F.when(_wide(bom), wide).otherwise(utf8)


def mark_bytes(bom: Column) -> Column:
    return _by_bom(bom, lambda e: F.unhex(F.lit(e[1])), F.unhex(F.lit("")))


def encode_text(text: Column, bom: Column) -> Column:
    """Text in the encoding of ``bom`` with its mark (UTF-8 without mark when none)."""
    wide = _encode_once(F.when(_wide(bom), text), python_codec(bom))
    body = F.when(_wide(bom), wide).otherwise(F.encode(text, "UTF-8"))
    return F.concat(mark_bytes(bom), body)
