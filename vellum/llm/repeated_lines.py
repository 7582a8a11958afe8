"""Remove passages that repeat across documents, found as windows of consecutive lines.

A single repeated line may be chance ("Introduction"); three in a row are a copied
passage. Windows overlap, so a passage of any length is covered from its first
line to its last. Everything runs on Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.llm.common import settled, split_by_keys


def _window_hashes(lines: Column, window: int) -> Column:
    """Two hashes of each run of ``window`` lines; NULL where all of them are blank.

    With 128 bits, even 10^15 windows hold no two different ones that look equal.
    """
    def one(i: Column) -> Column:
        run = [F.get(lines, i + k) for k in range(window)]
        return F.when(F.concat(*[F.trim(x) for x in run]) != "",
                      F.struct(F.xxhash64(*run), F.xxhash64(F.lit("second"), *run)))

    last = F.size(lines) - window
    # "last" uses the lines a second time, so they are split once, not for every window.
    return F.when(last >= 0, F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), one))


def drop_repeated_lines(docs: DataFrame, window: int = 3, removed: str | None = None) -> DataFrame:
    """Remove every later occurrence of ``window`` consecutive lines seen before.

    ``docs`` needs ``doc_id`` and ``text``; all columns stay, and ``removed``
    names an extra one for the number of lines taken out. The occurrence with the
    smallest id (then text hash, then position) stays; within one document, too,
    only the first does. Lines are compared to the last character. Texts shorter than the window,
    NULL and empty texts are unchanged, and a document of which nothing new is left
    becomes an empty text. Rows that repeat both id and text are treated as one, so
    they keep the same lines. An empty table gives no rows.

    A passage that a third of all documents share costs no more than others:
    occurrences are counted with partial sums, and the join that finds the later
    ones can be split anywhere. Only texts that lose lines are shuffled.
    """
    key = [F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id_text"),
           F.xxhash64("text").alias("text_hash")]
    cut = docs.select("doc_id", *key, F.split("text", "\n").alias("lines"))
    windows = settled(cut.select(
        "doc_id", "id_text", "text_hash",
        F.posexplode(_window_hashes(F.col("lines"), window)).alias("at", "hash"))
        .filter("hash IS NOT NULL"))
    place = F.struct("doc_id", "id_text", "text_hash", "at")
    # Counting places, not rows, keeps a repeated row from being its own copy.
    repeated = (windows.groupBy("hash").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                .filter("first <> last").select("hash", "first"))
    covered = (windows.join(settled(repeated), "hash").filter(~place.eqNullSafe(F.col("first")))
               .groupBy("id_text", "text_hash").agg(F.collect_set("at").alias("starts")))

    covered = settled(covered)
    cut_texts, whole = split_by_keys(docs, F.xxhash64(*key), covered.select(
        F.xxhash64("id_text", "text_hash")))
    columns = [F.col(f"`{c}`") for c in docs.columns]
    rows = cut_texts.select(*key, F.struct(*columns).alias("row"))  # no column can clash with a key
    joined = rows.join(covered, ["id_text", "text_hash"], "left")
    lines = F.split("row.text", "\n")
    gone = F.flatten(F.transform("starts", lambda s: F.sequence(s, s + (window - 1))))
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)
    joined = joined.select("row", "starts", lines.alias("lines"),
                           F.when(F.col("starts").isNotNull(), kept).alias("kept"))
    text = F.when(F.col("kept").isNull(), F.col("row.text")).otherwise(
        F.array_join(F.transform("kept", lambda i: F.get("lines", i)), "\n"))
    out = [text.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns]
    if removed:
        n = F.when(F.col("kept").isNull(), 0).otherwise(F.size("lines") - F.size("kept"))
        out.append(n.cast("long").alias(removed))
        whole = whole.select(*columns, F.lit(0).cast("long").alias(removed))
    return joined.select(*out).union(whole)
