"""Health-report jobs over an installation folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vellum.operators import health as ops
from vellum.session import new_run_dir
from vellum.sources.error_log import read_error_logs
from vellum.sources.tables import read_table


def log_digest(spark: SparkSession, root: str) -> DataFrame:
    """The listening lines of the server log joined into one text.

    The log is read at once, because a damaged file shows only then. When it
    cannot be read, the one row says so and why.
    """
    try:
        digest = ops.log_digest(read_table(spark, root, "server_log")).first()
    except Exception as e:  # a missing or damaged log is reported, not fatal
        return ops.unreadable_digest(spark, e)
    return spark.createDataFrame([digest], "Info string")


def load_error_logs(spark: SparkSession, logs: str, out_dir: str | None = None) -> DataFrame:
    """Load a folder of raw error log files into a log table; returns it as written.

    Below ``out_dir`` the table is ``server_log.parquet``, so that folder can be
    given to the jobs that read the server log. ``rejected`` beside it lists the
    files that could not be decoded, with the reason.
    """
    out_dir = out_dir or new_run_dir(spark, "error_logs")
    entries, problems = read_error_logs(spark, logs, f"{out_dir}/lines")
    problems.write.mode("errorifexists").parquet(f"{out_dir}/rejected")
    entries.write.mode("errorifexists").parquet(f"{out_dir}/server_log.parquet")
    return read_table(spark, out_dir, "server_log")


def database_login_failures(spark: SparkSession, root: str) -> DataFrame:
    """Who fails to log in to the database server, from where, and the worst hour."""
    return ops.database_login_failures(read_table(spark, root, "server_log"))


def database_backup_gaps(spark: SparkSession, root: str) -> DataFrame:
    """When each database's log was last backed up, and how long it ever went without."""
    return ops.database_backup_gaps(read_table(spark, root, "server_log"))


def listening_endpoints(spark: SparkSession, root: str) -> DataFrame:
    """Distinct listening endpoints with first and last time seen."""
    return ops.listening_endpoints(read_table(spark, root, "server_log"))


def settings_restore_script(spark: SparkSession, root: str) -> DataFrame:
    """Per settings document, the text of a statement that restores it."""
    return ops.settings_restore_script(read_table(spark, root, "system_settings"))


def task_backlog(spark: SparkSession, root: str) -> DataFrame:
    """The health sheet's task section: totals and the clean-up statement."""
    return ops.task_backlog(read_table(spark, root, "task_queue"))


def task_backlog_by_type(spark: SparkSession, root: str) -> DataFrame:
    """The task backlog per task type."""
    return ops.task_backlog_by_type(read_table(spark, root, "task_queue"))


def task_error_digest(spark: SparkSession, root: str) -> DataFrame:
    """Retried tasks grouped by type and the first line of their last error."""
    return ops.task_error_digest(read_table(spark, root, "task_queue"))


def web_connections(spark: SparkSession, root: str) -> DataFrame:
    """The health sheet's web-connection rows."""
    return ops.web_connections(read_table(spark, root, "system_settings"))


def database_connections(spark: SparkSession, root: str) -> DataFrame:
    """The health sheet's database-connection rows."""
    return ops.database_connections(read_table(spark, root, "system_settings"))


def server_setup(spark: SparkSession, root: str) -> DataFrame:
    """The health sheet's server-setup rows."""
    return ops.server_setup_section(read_table(spark, root, "server_setup"))


def health_report(spark: SparkSession, root: str, include_server_setup: bool = False) -> DataFrame:
    """The whole health sheet; an unreadable server log is reported in it, not fatal."""
    def t(name: str) -> DataFrame:
        return read_table(spark, root, name)
    return ops.health_report(t("task_queue"), t("system_settings"), log_digest(spark, root),
                             t("org_versions"), t("organizations"), t("system_users"),
                             t("server_setup") if include_server_setup else None,
                             include_server_setup)


def settings_credential_scan(spark: SparkSession, root: str) -> DataFrame:
    """Settings documents that store non-empty passwords (values never shown)."""
    return ops.settings_credential_scan(read_table(spark, root, "system_settings"))


def settings_xml_quarantine(spark: SparkSession, root: str,
                            out_dir: str | None = None) -> DataFrame:
    """Write the malformed settings documents to their own table and return it."""
    q = ops.settings_xml_quarantine(read_table(spark, root, "system_settings"))
    path = out_dir or new_run_dir(spark, "settings_xml_quarantine")
    q.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def database_server_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Database servers named in the settings, with documents and databases."""
    return ops.database_server_inventory(read_table(spark, root, "system_settings"))
