"""Locating and rewriting XML start tags inside configuration text, on the JVM.

Offsets are 0-based character (code point) positions. Comments are blanked to
spaces of the same length first, so offsets found in the blanked text apply to
the original. Every helper is a composition of Spark built-ins (``split``,
``regexp_extract_all``, higher-order array functions); no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COMMENT_RX = r"<!--[\s\S]*?-->"


def java_quote(s: str) -> str:
    """Quote a literal for a Java regular expression."""
    return "\\Q" + s.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` (a lambda over Columns).

    The optimiser inlines named intermediate columns into every place that
    uses them (filters pushed below projections included); binding through a
    one-element ``transform`` keeps each costly expression evaluated once and
    the plan size linear.
    """
    return F.get(F.transform(F.array(value), body), 0)


def mask_comments(text: Column) -> Column:
    """Replace every ``<!-- ... -->`` with spaces of the same length; an unclosed one stays."""
    def blank(t: Column) -> Column:
        pieces = F.split(t, COMMENT_RX, -1)
        comments = F.regexp_extract_all(t, F.lit(f"({COMMENT_RX})"), 1)
        rest = F.zip_with(comments, F.slice(pieces, 2, F.size(pieces)),
                          lambda c, p: F.concat(F.repeat(F.lit(" "), F.length(c)), p))
        return F.when(F.size(comments) == 0, t).otherwise(
            F.concat(F.get(pieces, 0), F.array_join(rest, "")))
    return let(text, blank)


TAG_TYPE = "array<struct<start:int,len:int,text:string>>"


def find_tags(blanked: Column, tag_rx: str) -> Column:
    """All matches of ``tag_rx``: array<struct<start:int, len:int, text:string>>, in order.

    Start offsets accumulate the lengths of the text between matches and of
    the matches before, in one ``aggregate`` pass.
    """
    def spans(b: Column) -> Column:
        parts = F.struct(F.split(b, tag_rx, -1).alias("p"),
                         F.regexp_extract_all(b, F.lit(f"({tag_rx})"), 1).alias("t"))

        def walk(pt: Column) -> Column:
            p, t = pt["p"], pt["t"]
            init = F.struct(F.array().cast(TAG_TYPE).alias("acc"), F.lit(0).alias("pos"))

            def step(acc: Column, i: Column) -> Column:
                start = acc["pos"] + F.length(F.get(p, i))
                tag = F.get(t, i)
                item = F.struct(start.cast("int").alias("start"),
                                F.length(tag).cast("int").alias("len"), tag.alias("text"))
                return F.struct(F.concat(acc["acc"], F.array(item)).alias("acc"),
                                (start + F.length(tag)).alias("pos"))

            return F.when(F.size(t) > 0, F.aggregate(
                F.sequence(F.lit(0), F.size(t) - 1), init, step, lambda acc: acc["acc"])
            ).otherwise(F.array().cast(TAG_TYPE))

        return let(parts, walk)
    return let(blanked, spans)


def start_tag_rx(element: str) -> str:
    """A start tag of ``element`` (ignoring case, whole word) up to the first '>'."""
    return rf"(?i)<\s*{java_quote(element)}\b[^>]*>"


def attribute_rx(name: str) -> str:
    """White space, the name, '=', a value in matching quotes not spanning lines."""
    return rf"(?id)\s{java_quote(name)}\s*=\s*(['\"])(.*?)\1"


def first_attribute_rx(name: str) -> str:
    """As :func:`attribute_rx`, anchored so that a replace touches the first occurrence only."""
    return rf"(?id)^([\s\S]*?)(\s{java_quote(name)}\s*=\s*)(['\"])(.*?)\3"


CLOSE_RX = r"(\s*/?>)$"


def java_replacement(s: str) -> str:
    return s.replace("\\", "\\\\").replace("$", "\\$")


def set_first_attribute(tag: Column, name: str, value: str) -> Column:
    """Put ``value`` into the first occurrence of attribute ``name``, keeping quotes and spacing."""
    return F.regexp_replace(tag, F.lit(first_attribute_rx(name)),
                            F.lit("$1$2$3" + java_replacement(value) + "$3"))


def insert_attribute(tag: Column, name: str, value: str) -> Column:
    """Insert `` name="value"`` before the closing '>' or '/>' and the white space before it."""
    return F.regexp_replace(tag, F.lit(CLOSE_RX),
                            F.lit(java_replacement(f' {name}="{value}"') + "$1"))


def attribute_value(tag: Column, name: str) -> Column:
    """Value of the first occurrence of attribute ``name``; NULL when absent."""
    rx = attribute_rx(name)
    return F.when(tag.rlike(rx), F.regexp_extract(tag, rx, 2))
