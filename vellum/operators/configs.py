"""Configuration compliance over the files collected from many application hosts.

A corpus row is one listed file ``(host, path, content)``. Discovery, backup
lookup and the summaries exchange data (joins and aggregates keyed by host);
everything from decoding to re-encoding is one narrow stage of built-in
expressions per file, so the work spreads over all tasks however many hosts
there are. Files are never written over: patched bytes and backups come out as
new rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.functions import codecs
from vellum.functions.keys import ntz_literal
from vellum.functions.tags import (CLOSE_RX, attribute_rx, attribute_value, find_tags,
                                   first_attribute_rx, insert_attribute, java_quote,
                                   java_replacement, let, mask_comments, set_first_attribute,
                                   start_tag_rx)

# Install roots of the product on an application host.
PRODUCT_ROOTS = [
    r"C:\Program Files (x86)\Paperloom\Authentication Server",
    r"C:\Program Files\Paperloom\Web",
    r"C:\Program Files\Paperloom\Background Process Service",
    r"C:\Program Files\Paperloom\Server Manager",
    r"C:\Program Files (x86)\Paperloom\Setup Components",
    r"C:\Program Files (x86)\Paperloom\Power Tools",
]
MARKER_DLL = "Paperloom.DAL.dll"  # the data-access library a config must sit beside

# Desired data-settings attributes, applied (and appended when missing) in this order.
DESIRED_SETTINGS = {
    "AutoTempTableListSize": "200",
    "LongCommandTimeout": "1800",
    "UsePerformanceCounters": "true",
    "UseAutoParameters": "true",
    "ConnectionTimeout": "600",
    "CommandTimeout": "600",
}
PROVIDERS = ("SqlClient", "MySQLClient")  # selectable data providers
LOOKAHEAD_CHARS = 20000

SETTINGS_TAG_RX = start_tag_rx("dataSettings")
PROVIDERS_OPEN_RX = r"(?i)<\s*dataProviders\b"
PROVIDER_TAG_RX = start_tag_rx("dataProvider")


# --------------------------------------------------------------------------- discovery

def discover_configs(files: DataFrame, roots: list[str] | None = None,
                     marker: str = MARKER_DLL) -> DataFrame:
    """(host, Path) of ``<marker>.config`` files that sit beside the marker under a root.

    Only (host, path) is read, so the file contents stay in storage.
    """
    roots = roots or PRODUCT_ROOTS
    listing = files.select("host", "path").distinct()
    lp = F.lower("path")
    name = F.regexp_extract(lp, r"[^\\]*$", 0)
    under = None
    for r in roots:
        c = lp.startswith(r.lower().rstrip("\\") + "\\")
        under = c if under is None else (under | c)
    markers = listing.filter((name == marker.lower()) & under).select(
        "host", F.concat("path", F.lit(".config")).alias("Path"))
    present = listing.select(F.col("host").alias("h"), F.lower("path").alias("lp"))
    found = markers.join(present, (markers.host == present.h)
                         & (F.lower(markers.Path) == present.lp), "left_semi")
    return found.distinct().orderBy("host", "Path")


def _listed(files: DataFrame, file_name: str) -> DataFrame:
    """(h, lp, p, content) of the listed files of that name; repeated rows count once.

    Copies collapse map-side before anything is shuffled or joined, and no other
    file's bytes are read past the scan.
    """
    return (files.filter(F.lower("path").endswith("\\" + file_name.lower()))
            .groupBy(F.col("host").alias("h"), F.lower("path").alias("lp"), F.col("path").alias("p"))
            .agg(F.first("content").alias("content")))


def config_files(files: DataFrame, discovered: DataFrame, marker: str = MARKER_DLL) -> DataFrame:
    """Discovered configs with their bytes (the listed row at the path, ignoring case).

    Rows equal in (host, path) are copies; if paths differ only in case, the
    exactly spelled one wins, then the smallest spelling.
    """
    f = _listed(files, f"{marker}.config")
    j = discovered.join(f, (discovered.host == f.h) & (F.lower(discovered.Path) == f.lp))
    pref = F.struct((F.col("p") != F.col("Path")).alias("other_case"), F.col("p"))
    return j.groupBy("host", "Path").agg(F.min_by("content", pref).alias("content"))


def restore_backups(files: DataFrame, discovered: DataFrame,
                    marker: str = MARKER_DLL) -> DataFrame:
    """Each config with the bytes of its one-time backup: (host, Path, status, new_content).

    Of paths that differ only in case the smallest counts. Bytes are compared
    and copied as they are.
    """
    def smallest(file_name: str, alias: str) -> DataFrame:
        return (_listed(files, file_name).groupBy(F.col("h").alias("host"), "lp")
                .agg(F.min_by(F.struct("content"), "p").alias(alias)))
    d = (discovered.withColumn("lp", F.lower("Path"))
         .join(smallest(f"{marker}.config", "now"), ["host", "lp"])
         .withColumn("lp", F.concat("lp", F.lit(".bak")))
         .join(smallest(f"{marker}.config.bak", "saved"), ["host", "lp"], "left"))
    same = F.col("saved.content").eqNullSafe(F.col("now.content"))
    return d.select(
        "host", "Path",
        F.when(F.col("saved").isNull(), "NoBackup").when(same, "AlreadyOriginal")
        .otherwise("Restored").alias("status"),
        F.when(F.col("saved").isNull(), F.col("now.content"))
        .otherwise(F.col("saved.content")).alias("new_content"))


def decode_configs(cfg: DataFrame) -> DataFrame:
    """BomType, FromEncoding and text (without the mark) per config file."""
    bom = codecs.bom_type(F.col("content"))
    return cfg.select(
        "host", "Path", "content", bom.alias("BomType"),
        codecs.from_encoding(bom).alias("FromEncoding"),
        codecs.decode_text(F.col("content"), bom).alias("text"))


# --------------------------------------------------------------------------- locating tags

LOCATED_FIELDS = ["tag_start", "tag_end", "tag_text"]


def _locate(text: Column, tag_rx: str, choose) -> Column:
    """struct<tag_start, tag_end, tag_text> of the chosen tag (all NULL when none).

    ``choose(blanked, tags)`` returns the index of the chosen tag or NULL.
    """
    def with_blank(b: Column) -> Column:
        def with_tags(tags: Column) -> Column:
            def at(idx: Column) -> Column:
                t = F.get(tags, idx)
                return F.struct(t["start"].alias("tag_start"),
                                (t["start"] + t["len"] - 1).cast("int").alias("tag_end"),
                                F.substring(text, t["start"] + 1, t["len"]).alias("tag_text"))
            return let(choose(b, tags), at)
        return let(find_tags(b, tag_rx), with_tags)
    return let(mask_comments(text), with_blank)


def _first_index(tags: Column, ok) -> Column:
    """Index of the first tag satisfying ``ok`` (NULL when none)."""
    idx = F.filter(F.sequence(F.lit(0), F.size(tags) - 1), lambda i: ok(F.get(tags, i)))
    return F.when(F.size(tags) > 0, F.get(idx, 0))


def settings_tag(text: Column, lookahead: int = LOOKAHEAD_CHARS) -> Column:
    """The active ``<dataSettings ...>`` start tag: the first one followed by
    ``<dataProviders`` within ``lookahead`` characters of its end, else the first one."""
    def choose(blank: Column, tags: Column) -> Column:
        def active(t: Column) -> Column:
            after = F.substring(blank, t["start"] + t["len"] + 1, lookahead)
            return after.rlike(PROVIDERS_OPEN_RX)
        return F.coalesce(_first_index(tags, active), F.when(F.size(tags) > 0, F.lit(0)))
    return _locate(text, SETTINGS_TAG_RX, choose)


def provider_name_rx(provider: str) -> str:
    return rf"(?i)\sname\s*=\s*(['\"]){java_quote(provider)}\1"


def provider_tag(text: Column, provider: str = "SqlClient") -> Column:
    """The first uncommented ``<dataProvider ...>`` whose name is ``provider`` (no fallback)."""
    rx = provider_name_rx(provider)
    return _locate(text, PROVIDER_TAG_RX,
                   lambda blank, tags: _first_index(tags, lambda t: t["text"].rlike(rx)))


def _expand(df: DataFrame, loc: Column) -> DataFrame:
    return df.select("*", loc.alias("_loc")).select(
        *df.columns, *[F.col("_loc")[f].alias(f) for f in LOCATED_FIELDS])


def locate_settings_tag(texts: DataFrame, lookahead: int = LOOKAHEAD_CHARS) -> DataFrame:
    """Each config with the span and text of its active data-settings start tag."""
    return _expand(texts, settings_tag(F.col("text"), lookahead))


def locate_provider_tag(texts: DataFrame, provider: str = "SqlClient") -> DataFrame:
    """Each config with the span and text of the chosen data-provider start tag."""
    return _expand(texts, provider_tag(F.col("text"), provider))


# --------------------------------------------------------------------------- rewriting tags

def _desired_array(desired: dict[str, str]) -> Column:
    return F.array(*[F.struct(
        F.lit(k).alias("name"), F.lit(v).alias("value"),
        F.lit(attribute_rx(k)).alias("rx"), F.lit(first_attribute_rx(k)).alias("first_rx"),
        F.lit("$1$2$3" + java_replacement(v) + "$3").alias("repl"),
        F.lit(java_replacement(f' {k}="{v}"') + "$1").alias("ins")) for k, v in desired.items()])


def enforce_attributes(tag: Column, desired: dict[str, str]) -> Column:
    """Fold the desired attributes over a tag: struct<new_tag:string, changed:boolean>.

    One ``aggregate`` over the attribute list keeps the plan size linear in the
    number of attributes.
    """
    def step(acc: Column, a: Column) -> Column:
        t = acc["new_tag"]
        found = F.regexp_like(t, a["rx"])
        cur = F.call_function("regexp_extract", t, a["rx"], F.lit(2))
        new = F.when(found, F.regexp_replace(t, a["first_rx"], a["repl"])).otherwise(
            F.regexp_replace(t, F.lit(CLOSE_RX), a["ins"]))
        moved = ~found | (F.lower(cur) != F.lower(a["value"]))  # a new attribute is a change
        return F.struct(new.alias("new_tag"), (acc["changed"] | moved).alias("changed"))

    init = F.struct(tag.alias("new_tag"), F.lit(False).alias("changed"))
    return F.aggregate(_desired_array(desired), init, step)


def settings_rewrite(tag: Column, desired: dict[str, str] | None = None) -> Column:
    """struct<new_tag, changed, status> for a located data-settings tag."""
    return let(enforce_attributes(tag, desired or DESIRED_SETTINGS), lambda r: F.struct(
        r["new_tag"].alias("new_tag"), r["changed"].alias("changed"),
        F.when(r["changed"], "Patched").otherwise("AlreadyCompliant").alias("status")))


def enforce_settings(located: DataFrame, desired: dict[str, str] | None = None) -> DataFrame:
    """Rewrite each located data-settings tag to carry the desired attributes."""
    r = located.filter(F.col("tag_text").isNotNull()).select(
        "host", "Path", settings_rewrite(F.col("tag_text"), desired).alias("r"))
    return r.select("host", "Path", "r.new_tag", "r.changed", "r.status")


CHECK_VERSION = "checkVersion"


def provider_rewrite(tag: Column, value: str = "true", add_missing: bool = False,
                     attribute: str = CHECK_VERSION) -> Column:
    """struct<new_tag, changed, missing, status> for a located data-provider tag."""
    def body(t: Column) -> Column:
        found = t.rlike(attribute_rx(attribute))
        cur = attribute_value(t, attribute)
        changed_existing = found & (F.lower(cur) != F.lit(value.lower()))
        missing = ~found
        if add_missing:
            changed = changed_existing | missing
            new_tag = (F.when(changed_existing, set_first_attribute(t, attribute, value))
                       .when(missing, insert_attribute(t, attribute, value)).otherwise(t))
        else:
            changed = changed_existing
            new_tag = F.when(changed, set_first_attribute(t, attribute, value)).otherwise(t)
        status = (F.when(changed, "Patched").when(missing, "MissingCheckVersion")
                  .otherwise("AlreadyCompliant"))
        return F.struct(new_tag.alias("new_tag"), changed.alias("changed"),
                        (missing & F.lit(not add_missing)).alias("missing"),
                        status.alias("status"))
    return let(tag, body)


def set_provider_attribute(located: DataFrame, value: str = "true", add_missing: bool = False,
                           attribute: str = CHECK_VERSION) -> DataFrame:
    """Set ``checkVersion`` on each located provider tag; report tags that lack it."""
    r = located.filter(F.col("tag_text").isNotNull()).select(
        "host", "Path", provider_rewrite(F.col("tag_text"), value, add_missing, attribute)
        .alias("r"))
    return r.select("host", "Path", "r.new_tag", "r.changed", "r.missing", "r.status")


# --------------------------------------------------------------------------- writing back

def final_text(text: Column, start: Column, tag_text: Column, new_tag: Column,
               patched: Column) -> Column:
    """The decoded text with the new tag spliced over the located span when patched."""
    return F.when(patched, F.overlay(text, new_tag, start + 1, F.length(tag_text))).otherwise(text)


def encoding_outcome(text: Column, original: Column, bom: Column, patched: Column,
                     strip_bom: bool) -> tuple[Column, Column]:
    """(EncodingStatus, final bytes) for one file."""
    has_bom = bom.isNotNull()
    utf8 = F.encode(text, "UTF-8")
    if strip_bom:
        status = F.when(has_bom, "Converted_ToUtf8NoBOM").otherwise("Skipped_NoBOM")
        content = F.when(has_bom | patched, utf8).otherwise(original)
    else:
        status = F.lit("NotRequested")
        content = F.when(patched, codecs.encode_text(text, bom)).otherwise(original)
    return status, content


def _rewritten(dec: DataFrame, locate, rewrite) -> DataFrame:
    """Decoded configs with the located tag and its rewrite (``_rw``), in one narrow stage."""
    d = locate(dec)
    return d.withColumn("_rw", F.when(F.col("tag_text").isNotNull(), rewrite(F.col("tag_text"))))


def _final(d: DataFrame, strip_bom: bool) -> tuple[Column, Column, Column]:
    patched = F.coalesce(F.col("_rw.status") == "Patched", F.lit(False))
    text = final_text(F.col("text"), F.col("tag_start"), F.col("tag_text"),
                      F.col("_rw.new_tag"), patched)
    status, content = encoding_outcome(text, F.col("content"), F.col("BomType"), patched,
                                       strip_bom)
    return patched, status, content


def encode_configs(decoded: DataFrame, strip_bom: bool = True, locate=None,
                   rewrite=None) -> DataFrame:
    """Bytes of each non-empty config's final text (timeout rule by default)."""
    d = _rewritten(decoded, locate or locate_settings_tag, rewrite or settings_rewrite)
    d = d.filter(F.length("content") > 0)
    _, status, content = _final(d, strip_bom)
    return d.select("host", "Path", status.alias("EncodingStatus"), content.alias("new_content"))


def backup_flags(discovered: DataFrame, files: DataFrame) -> DataFrame:
    """(host, Path, BackupCreated): true when no ``<Path>.bak`` is listed on the host."""
    baks = files.select(F.col("host").alias("h"), F.lower("path").alias("lp")).distinct()
    d = discovered.join(baks, (discovered.host == baks.h)
                        & (F.lower(F.concat(discovered.Path, F.lit(".bak"))) == baks.lp), "left")
    return d.select("host", "Path", F.col("h").isNull().alias("BackupCreated"))


def backup_once(discovered: DataFrame, files: DataFrame, cfg: DataFrame) -> DataFrame:
    """BackupCreated per config, with the original bytes where a backup is created."""
    j = backup_flags(discovered, files).join(cfg.select("host", "Path", "content"),
                                             ["host", "Path"], "left")
    return j.select("host", "Path", "BackupCreated",
                    F.when(F.col("BackupCreated"), F.col("content")).alias("backup_content"))


# --------------------------------------------------------------------------- runs

LOG_COLUMNS = ["host", "Path", "PatchStatus", "EncodingStatus", "BomType", "FromEncoding",
               "BackupCreated", "Timestamp", "ErrorMessage", "new_content"]
EMPTY_FILE_ERROR = "Empty file: nothing to decode or patch"


def _run(files: DataFrame, run_ts, locate, rewrite, missing_status: str, strip_bom: bool,
         roots, marker, backups: DataFrame | None) -> DataFrame:
    """One outcome row per discovered config: decode, locate, rewrite and encode in one
    narrow stage; the backup lookup is the only join after discovery."""
    discovered = discover_configs(files, roots, marker)
    dec = decode_configs(config_files(files, discovered, marker))
    flags = backup_flags(discovered, files) if backups is None else backups
    d = _rewritten(dec, locate, rewrite).join(
        flags.select("host", "Path", "BackupCreated"), ["host", "Path"], "left")
    empty = F.length("content") == 0
    _, enc_status, new_content = _final(d, strip_bom)
    converted = enc_status == "Converted_ToUtf8NoBOM"
    patch_status = F.coalesce(F.col("_rw.status"), F.lit(missing_status))
    return d.select(
        "host", "Path",
        F.when(empty, "Error").otherwise(patch_status).alias("PatchStatus"),
        F.when(empty, "Error").otherwise(enc_status).alias("EncodingStatus"),
        F.when(~empty & converted, F.col("BomType")).alias("BomType"),
        F.when(~empty & converted, F.col("FromEncoding")).alias("FromEncoding"),
        F.coalesce("BackupCreated", F.lit(False)).alias("BackupCreated"),
        ntz_literal(run_ts).alias("Timestamp"),
        F.when(empty, F.lit(EMPTY_FILE_ERROR)).alias("ErrorMessage"),
        F.when(empty, F.col("content")).otherwise(new_content).alias("new_content"))


def timeout_patch_log(files: DataFrame, run_ts, desired: dict[str, str] | None = None,
                      strip_bom: bool = True, roots=None, marker: str = MARKER_DLL,
                      backups: DataFrame | None = None) -> DataFrame:
    """One outcome row per discovered config for the timeout rule (nothing is applied).

    ``backups`` are the :func:`backup_once` rows of the run, if it has taken any.
    """
    return _run(files, run_ts, locate_settings_tag, lambda t: settings_rewrite(t, desired),
                "MissingDataSettings", strip_bom, roots, marker, backups)


def provider_patch_log(files: DataFrame, run_ts, provider: str = "SqlClient",
                       value: str = "true", add_missing: bool = False, strip_bom: bool = True,
                       roots=None, marker: str = MARKER_DLL,
                       backups: DataFrame | None = None) -> DataFrame:
    """One outcome row per discovered config for the provider checkVersion rule."""
    value = value.lower()
    log = _run(files, run_ts, lambda dec: locate_provider_tag(dec, provider),
               lambda t: provider_rewrite(t, value, add_missing),
               "MissingSelectedDataProvider", strip_bom, roots, marker, backups)
    return log.select("host", "Path", F.lit(provider).alias("SelectedProvider"),
                      F.lit(value).alias("DesiredCheckVersion"), *LOG_COLUMNS[2:])


def patch_summary(logs: dict[str, DataFrame]) -> DataFrame:
    """Counts per rule and status (patch and encoding), plus rows in error per rule.

    Each log is read once: a log row gives one row per status, counted in one
    grouping. The number of errors is reported even when it is zero.
    """
    failed = (F.col("PatchStatus") == "Error") | (F.col("EncodingStatus") == "Error")
    def status(column: str, value: Column, files: Column) -> Column:
        return F.struct(F.lit(column).alias("status_column"), value.alias("status"),
                        files.cast("bigint").alias("files"))
    no_errors = next(iter(logs.values())).sparkSession.createDataFrame(
        [(rule, "AnyError", "Error", 0) for rule in logs],
        "rule string, status_column string, status string, files bigint")
    rows = no_errors
    for rule, log in logs.items():
        rows = rows.unionByName(log.select(F.lit(rule).alias("rule"), F.inline(F.array(
            status("PatchStatus", F.col("PatchStatus"), F.lit(1)),
            status("EncodingStatus", F.col("EncodingStatus"), F.lit(1)),
            status("AnyError", F.lit("Error"), F.coalesce(failed, F.lit(False)).cast("int"))))))
    return rows.groupBy("rule", "status_column", "status").agg(F.sum("files").alias("files"))


def config_drift_report(located: DataFrame, desired: dict[str, str] | None = None) -> DataFrame:
    """Per config with a settings tag and desired attribute: value found and compliance."""
    desired = desired or DESIRED_SETTINGS
    attrs = F.array(*[F.struct(F.lit(k).alias("attribute"), F.lit(v).alias("desired_value"),
                               F.lit(attribute_rx(k)).alias("rx"))
                      for k, v in desired.items()])
    x = (located.filter(F.col("tag_text").isNotNull())
         .select("host", "Path", "tag_text", F.explode(attrs).alias("a")))
    t = F.col("tag_text")
    cur = F.when(F.regexp_like(t, F.col("a.rx")),
                 F.call_function("regexp_extract", t, F.col("a.rx"), F.lit(2)))
    return x.select("host", "Path", F.col("a.attribute").alias("attribute"),
                    cur.alias("current_value"), F.col("a.desired_value").alias("desired_value"),
                    F.coalesce(F.lower(cur) == F.lower(F.col("a.desired_value")), F.lit(False))
                    .alias("compliant"))


def host_compliance_summary(log: DataFrame) -> DataFrame:
    """Per host with configs: how many comply, need the patch, lack settings, carry a mark, fail."""
    ps, es = F.col("PatchStatus"), F.col("EncodingStatus")
    return log.groupBy("host").agg(
        F.count(F.lit(1)).alias("configs"),
        F.count_if(ps == "AlreadyCompliant").alias("compliant"),
        F.count_if(ps == "Patched").alias("needs_patch"),
        F.count_if(ps == "MissingDataSettings").alias("missing_settings"),
        F.count_if(es == "Converted_ToUtf8NoBOM").alias("with_bom"),
        F.count_if(ps == "Error").alias("errors"))
