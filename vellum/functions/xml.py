"""XML columns: one parser that both checks a document and reads its values.

Documents come from many writers and some are broken, and a broken document
must not stop a job. So every document is parsed once, in Arrow batches, with
the standard library's expat parser: :func:`xml_values` returns the values a
query asks for, or NULL arrays where the document is not well-formed.
"""

from __future__ import annotations

import sys
from xml.parsers import expat

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# Ship this module's task-side helpers inside the task closures, so executors
# need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def parse_xml(text: str, paths: tuple[str, ...] = ()) -> tuple[str | None, list[list]]:
    """(problem, values): why a text is not well-formed XML (else None), and what it holds.

    Well-formed: one root element, an optional XML declaration first, and
    only white space outside them. So a document type declaration, a comment,
    a processing instruction or a byte-order mark character outside the root
    element disqualifies it; that also keeps every accepted document free of
    external DTDs and entities. The declared encoding is ignored: the text is
    already decoded.

    A path names elements ``a/b/c`` by local name, ``a`` at any depth. Its
    values, one for each such element in document order, are the elements'
    texts, or with ``/@name`` at the end that attribute (None where missing).
    """
    if text.startswith("\ufeff"):
        return "text before the root element: a byte-order mark character", []
    wanted = []
    for path in paths:
        steps, _, attribute = path.partition("/@")
        wanted.append((steps.split("/"), attribute, []))
    parser = expat.ParserCreate(encoding="UTF-8")
    parser.buffer_text = True
    names: list[str] = []
    reading: list[tuple[int, list]] = []  # (depth, pieces of text) of the wanted open elements
    outside: list[str] = []

    def start(name, attributes):
        names.append(name.rpartition(":")[2])
        for steps, attribute, found in wanted:
            if names[-len(steps):] == steps:
                if attribute:
                    found.append(attributes.get(attribute))
                else:
                    found.append([])
                    reading.append((len(names), found[-1]))

    def end(name):
        while reading and reading[-1][0] == len(names):
            reading.pop()
        names.pop()

    def characters(data):
        for _, pieces in reading:
            pieces.append(data)

    def at_top(kind):
        def handler(*args):
            if not names:
                outside.append(kind)
        return handler

    parser.StartElementHandler = start
    parser.EndElementHandler = end
    if wanted:
        parser.CharacterDataHandler = characters
    parser.CommentHandler = at_top("a comment")
    parser.ProcessingInstructionHandler = at_top("a processing instruction")
    parser.StartDoctypeDeclHandler = at_top("a document type declaration")
    try:
        parser.Parse(text.encode("utf-8", "surrogatepass"), True)
    except expat.ExpatError as e:
        return f"not well-formed XML: {e}", []
    except (ValueError, UnicodeError) as e:
        return f"unreadable text: {e}", []
    if outside:
        return f"content outside the root element: {outside[0]}", []
    return None, [["".join(v) if isinstance(v, list) else v for v in found]
                  for _, _, found in wanted]


def xml_problem(text: str | None) -> str | None:
    """Why a document is not well-formed XML, or None when it is (or is NULL)."""
    return None if text is None else parse_xml(text)[0]


def is_well_formed(text: str | None) -> bool | None:
    return None if text is None else xml_problem(text) is None


@pandas_udf(T.StringType())
def _xml_problem_udf(s: pd.Series) -> pd.Series:
    return s.map(xml_problem, na_action="ignore")


# The parsing functions are marked non-deterministic so that the optimiser runs
# them once per row, however many columns and filters read their result.
_xml_problem_once = _xml_problem_udf.asNondeterministic()


def xml_problem_col(c: Column | str) -> Column:
    """The parser's reason a document is not well-formed; NULL when it is, or when NULL."""
    return _xml_problem_once(F.col(c) if isinstance(c, str) else c)


def xml_values(c: Column | str, **paths: str) -> Column:
    """A struct with one array of texts per path (see :func:`parse_xml`), from one parse.

    All arrays are NULL where the document is NULL or not well-formed, and
    empty where it holds no such element.
    """
    fields, wanted = list(paths), tuple(paths.values())

    def read(s: pd.Series) -> pd.DataFrame:
        rows = []
        for text in s:
            problem, values = ("no document", []) if text is None else parse_xml(text, wanted)
            rows.append(values if problem is None else [None] * len(wanted))
        return pd.DataFrame(rows, columns=fields, dtype=object)

    read.__annotations__ = {"s": pd.Series, "return": pd.DataFrame}
    kind = T.StructType([T.StructField(f, T.ArrayType(T.StringType())) for f in fields])
    return pandas_udf(read, kind).asNondeterministic()(F.col(c) if isinstance(c, str) else c)


def first_value(values: Column) -> Column:
    """The first value that is there; NULL when there is none."""
    return F.get(F.filter(values, lambda v: v.isNotNull()), F.lit(0))
