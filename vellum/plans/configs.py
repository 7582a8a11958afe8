"""Configuration-compliance jobs over the host file listing of an installation folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.operators import configs as ops
from vellum.session import new_run_dir
from vellum.sources.files import read_config_trees, read_host_tree, write_host_tree
from vellum.sources.snapshot import write_report
from vellum.sources.tables import read_table
from vellum.sources.versioned import VersionedTable

RUN_TS = dt.datetime(2025, 4, 7, 0, 0, 0)  # default run time stamped on every log row
PROVIDER = "SqlClient"
DESIRED_CHECK_VERSION = "true"


def _files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "host_files")


def _decoded(spark: SparkSession, root: str) -> DataFrame:
    files = _files(spark, root)
    return ops.decode_configs(ops.config_files(files, ops.discover_configs(files)))


def discover_configs(spark: SparkSession, root: str) -> DataFrame:
    """(host, Path) of data-access configs beside the library under the install roots."""
    return ops.discover_configs(_files(spark, root))


def decode_configs(spark: SparkSession, root: str) -> DataFrame:
    """Byte-order mark, source encoding and decoded text of every discovered config."""
    return _decoded(spark, root).select("host", "Path", "BomType", "FromEncoding", "text")


def locate_settings_tag(spark: SparkSession, root: str) -> DataFrame:
    """Span and text of the active data-settings start tag of every config."""
    return ops.locate_settings_tag(_decoded(spark, root)).select(
        "host", "Path", "tag_start", "tag_end", "tag_text")


def locate_provider_tag(spark: SparkSession, root: str, provider: str = PROVIDER) -> DataFrame:
    """Span and text of the chosen data-provider start tag of every config."""
    return ops.locate_provider_tag(_decoded(spark, root), provider).select(
        "host", "Path", "tag_start", "tag_end", "tag_text")


def enforce_settings(spark: SparkSession, root: str) -> DataFrame:
    """The data-settings tag rewritten to the desired attributes, with its status."""
    return ops.enforce_settings(ops.locate_settings_tag(_decoded(spark, root)))


def set_provider_attribute(spark: SparkSession, root: str, provider: str = PROVIDER,
                           value: str = DESIRED_CHECK_VERSION) -> DataFrame:
    """The provider tag with checkVersion set, with its status."""
    return ops.set_provider_attribute(ops.locate_provider_tag(_decoded(spark, root), provider),
                                      value.lower())


def encode_configs(spark: SparkSession, root: str, strip_bom: bool = True) -> DataFrame:
    """Final bytes of every non-empty config after the timeout rule."""
    return ops.encode_configs(_decoded(spark, root), strip_bom)


def save_backups(spark: SparkSession, files: DataFrame, store: str) -> DataFrame:
    """Keep the bytes of every config that has no backup yet, on its host or in ``store``.

    ``store`` is a folder that outlives the run: a config saved there once is
    never saved again, so the first original stays. It holds file rows (host,
    path beside the original, content). Each call commits its new backups whole
    or not at all, and reports what it wrote: one row per config.
    """
    table = VersionedTable(spark, store)
    version, meta, saved = table.latest()
    listing = files.select("host", "path")
    if saved is not None:
        listing = listing.unionByName(saved.select("host", "path"))
    discovered = ops.discover_configs(files)
    beside = F.concat("Path", F.lit(".bak")).alias("path")
    new = (ops.backup_once(discovered, listing, ops.config_files(files, discovered))
           .filter("BackupCreated").select("host", beside, F.col("backup_content").alias("content")))
    if version is None:
        written = table.commit(0, new)
    else:
        written = table.commit_append(version + 1, meta, new)
    written = written.select(F.col("host").alias("h"), F.col("path").alias("bak"), "content")
    found = (F.col("host") == F.col("h")) & (F.concat("Path", F.lit(".bak")) == F.col("bak"))
    return discovered.join(written, found, "left").select(
        "host", "Path", F.col("h").isNotNull().alias("BackupCreated"),
        F.col("content").alias("backup_content"))


def backup_once(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Save each config that has no backup yet; whether it was saved, and the bytes.

    Name the installation's backup ``store`` to keep backups across runs; by
    default a run starts a store of its own.
    """
    return save_backups(spark, _files(spark, root), store or new_run_dir(spark, "backup_once"))


def config_rollback_run(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Put every config back to the bytes of its one-time backup.

    Writes the outcome (``log``) and the restored files as a new file set
    (``files``); the backups are only read.
    """
    files = _files(spark, root)
    out_dir = out_dir or new_run_dir(spark, "config_rollback_run")
    log = ops.restore_backups(files, ops.discover_configs(files))
    log.write.mode("errorifexists").parquet(f"{out_dir}/log")
    written = spark.read.parquet(f"{out_dir}/log")
    (written.filter(F.col("status") == "Restored")
     .select("host", F.col("Path").alias("path"), F.col("new_content").alias("content"))
     .write.mode("errorifexists").parquet(f"{out_dir}/files"))
    return written


def stored_originals(spark: SparkSession, store: str) -> DataFrame:
    """``host, Path, content`` of every config with an original in ``store``, to put it back."""
    originals = VersionedTable(spark, f"{store}/originals").latest()[2]
    contents = VersionedTable(spark, f"{store}/contents").latest()[2]
    return originals.join(contents, "content_sha256").select("host", "Path", "content")


def keep_originals(spark: SparkSession, files: DataFrame, store: str, staging: str) -> DataFrame:
    """Add the original of every config that has none in ``store`` yet; returns all references.

    The original is the config's backup or, without one, its present bytes. Equal
    bytes are stored once, under their SHA-256, however many hosts have them.
    Contents are committed first and compared with what each config must get back;
    only then do the references to them (``host, Path, content_sha256``) appear.
    ``staging`` is a new folder for the originals of this run.
    """
    contents, originals = (VersionedTable(spark, f"{store}/{t}") for t in ("contents", "originals"))
    found = ops.restore_backups(files, ops.discover_configs(files)).select(
        "host", "Path", F.col("new_content").alias("content"))
    _, _, known = originals.latest()
    if known is not None:
        found = found.join(known, ["host", "Path"], "left_anti")
    found.withColumn("content_sha256", F.sha2("content", 256)).write.parquet(staging)
    found = spark.read.parquet(staging)

    def add(table: VersionedTable, rows: DataFrame) -> None:
        version, meta, _ = table.latest()
        if version is None:
            table.commit(0, rows)
        elif not rows.isEmpty():
            table.commit_append(version + 1, meta, rows)

    new = found.groupBy("content_sha256").agg(F.first("content").alias("content"))
    _, _, held = contents.latest()
    if held is not None:
        new = new.join(held, "content_sha256", "left_anti")
    add(contents, new.withColumn("size", F.octet_length("content").cast("long")))
    stored = contents.latest()[2].select("content_sha256", F.col("content").alias("stored"))
    wrong = found.join(stored, "content_sha256", "left").filter(~F.col("content").eqNullSafe(F.col("stored")))
    if not wrong.isEmpty():
        raise RuntimeError("the store gives other bytes back than were put in")
    add(originals, found.select("host", "Path", "content_sha256"))
    return originals.latest()[2]


def config_backup_store(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Keep every config's original in one store; how many configs and hosts share each.

    Name the installation's ``store`` to keep originals across runs: a config that
    has one keeps it, also once it has changed. By default a run starts its own.
    """
    store = store or new_run_dir(spark, "config_store")
    kept = keep_originals(spark, _files(spark, root), store, new_run_dir(spark, "config_originals"))
    sizes = VersionedTable(spark, f"{store}/contents").latest()[2].select("content_sha256", "size")
    return (kept.groupBy("content_sha256").agg(F.count("*").alias("configs"),
                                               F.countDistinct("host").alias("hosts"))
            .join(sizes, "content_sha256").select("content_sha256", "size", "configs", "hosts"))


def config_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Per config and desired attribute: value found and whether it complies."""
    return ops.config_drift_report(ops.locate_settings_tag(_decoded(spark, root)))


def timeout_log(spark: SparkSession, root: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """The timeout rule's outcome per config, computed and not applied."""
    return ops.timeout_patch_log(_files(spark, root), run_ts)


def checkversion_log(spark: SparkSession, root: str, run_ts: dt.datetime = RUN_TS,
                     provider: str = PROVIDER, value: str = DESIRED_CHECK_VERSION) -> DataFrame:
    """The provider rule's outcome per config, computed and not applied."""
    return ops.provider_patch_log(_files(spark, root), run_ts, provider, value)


def host_compliance_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per host: configs, compliant, needing the patch, lacking settings, marked, failing."""
    return ops.host_compliance_summary(timeout_log(spark, root))


def patch_summary(spark: SparkSession, root: str) -> DataFrame:
    """Outcome counts of both configuration rules."""
    return ops.patch_summary({"timeouts": timeout_log(spark, root),
                              "checkversion": checkversion_log(spark, root)})


def apply_run(spark: SparkSession, log: DataFrame, out_dir: str, report_name: str,
              run_ts: dt.datetime, rule: str) -> DataFrame:
    """Write a run's outputs below ``out_dir`` and return its log as written.

    Order: the log (the run's record), the changed files as a new file set,
    then the CSV report and the CSV of outcome counts. Nothing is written over
    an input. The run's backups have been saved before.
    """
    log.write.mode("errorifexists").parquet(f"{out_dir}/log")
    written = spark.read.parquet(f"{out_dir}/log")
    (written.filter((F.col("PatchStatus") == "Patched")
                    | (F.col("EncodingStatus") == "Converted_ToUtf8NoBOM"))
     .select("host", F.col("Path").alias("path"), F.col("new_content").alias("content"))
     .write.mode("errorifexists").parquet(f"{out_dir}/files"))
    write_report(written.drop("new_content"), f"{out_dir}/reports", report_name, run_ts)
    # The summary has one row per status: a single file is enough.
    write_report(ops.patch_summary({rule: written}).coalesce(1), f"{out_dir}/reports",
                 f"{report_name}_summary", run_ts)
    return written


def dal_timeout_patch_run(spark: SparkSession, root: str, run_ts: dt.datetime = RUN_TS,
                          out_dir: str | None = None, store: str | None = None) -> DataFrame:
    """Back up, patch the data-settings timeouts, strip marks, log every file.

    ``store`` holds the one-time backups of all runs (see :func:`save_backups`);
    by default they go below ``out_dir``.
    """
    files = _files(spark, root)
    out_dir = out_dir or new_run_dir(spark, "dal_timeout_patch_run")
    backups = save_backups(spark, files, store or f"{out_dir}/backups")
    return apply_run(spark, ops.timeout_patch_log(files, run_ts, backups=backups), out_dir,
                     "dal_timeout_patch_log", run_ts, "timeouts")


def host_tree_patch_run(spark: SparkSession, trees: str, run_ts: dt.datetime = RUN_TS,
                        out_dir: str | None = None) -> DataFrame:
    """Run the timeout rule on collected host files; write what must go back to the hosts.

    ``trees`` holds a folder per host (see ``vellum.sources.files``) and is only
    read. Below ``out_dir`` the run writes its log and reports like
    :func:`dal_timeout_patch_run`, and ``trees``: each config that changed, and
    the original of each config without a backup as ``<Path>.bak``. Once these are
    copied over the hosts' files, another run has nothing to write.
    Returns the files written, read back: ``host, Path, content``.
    """
    out_dir = out_dir or new_run_dir(spark, "host_tree_patch_run")
    # Many small files are slow to open; the run needs them several times.
    read_config_trees(spark, trees).write.mode("errorifexists").parquet(f"{out_dir}/collected")
    files = spark.read.parquet(f"{out_dir}/collected")
    log = apply_run(spark, ops.timeout_patch_log(files, run_ts), out_dir, "dal_timeout_patch_log",
                    run_ts, "timeouts")
    old = ops.config_files(files, log.select("host", "Path")).select("host", "Path", "content")
    changed = F.when(~F.col("new_content").eqNullSafe(F.col("content")), F.struct(
        F.col("Path").alias("path"), F.col("new_content").alias("content")))
    saved = F.when(F.col("BackupCreated"), F.struct(
        F.concat("Path", F.lit(".bak")).alias("path"), "content"))
    back = log.join(old, ["host", "Path"]).select("host", F.inline(F.array_compact(F.array(changed, saved))))
    write_host_tree(back, f"{out_dir}/trees")
    return read_host_tree(spark, f"{out_dir}/trees").select("host", F.col("path").alias("Path"), "content")


def provider_checkversion_run(spark: SparkSession, root: str, run_ts: dt.datetime = RUN_TS,
                              provider: str = PROVIDER, value: str = DESIRED_CHECK_VERSION,
                              out_dir: str | None = None, store: str | None = None) -> DataFrame:
    """Back up, set checkVersion on the chosen provider, strip marks, log every file.

    ``store`` as for :func:`dal_timeout_patch_run`.
    """
    files = _files(spark, root)
    out_dir = out_dir or new_run_dir(spark, "provider_checkversion_run")
    backups = save_backups(spark, files, store or f"{out_dir}/backups")
    log = ops.provider_patch_log(files, run_ts, provider, value, backups=backups)
    return apply_run(spark, log, out_dir, "provider_checkversion_log", run_ts, "checkversion")
