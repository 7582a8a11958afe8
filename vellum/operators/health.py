"""Health report: versions, task backlog, settings documents and the server log.

The report is a stack of sections sharing eight text columns. Every section
is its own small plan; the log digest is a one-row DataFrame used as a scalar
subquery, never a collected value.
Each settings document is parsed once; broken ones are left out of the sections.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vellum.functions.keys import hour_start
from vellum.functions.xml import first_value, xml_problem_col, xml_values

REPORT_COLUMNS = ["SourceTable", "Info and Guids", "Info", "Web Connection Name", "Http Root",
                  "Machine", "Connection Information", "Query Text"]

LISTENING_NEEDLE = "listening on"
DIGEST_NOT_FOUND = ("SQL Server TCP listening information was not found in the current "
                    "error log.")
DIGEST_MISSING = "SQL Server TCP listening information was not found."
DIGEST_UNREADABLE = "Unable to read SQL Server listening information. "
CRLF = "\r\n"

TASK_CLEANUP = "DELETE FROM [dwsystem].[dbo].[DWTasks] WHERE [TRYCOUNT] > 0;"
SETTINGS_TABLE = "[dwsystem].[dbo].[DWSystemSettings]"


def _section(df: DataFrame, source: str, **cols: Column) -> DataFrame:
    """Project a section onto the eight report columns; unused cells are NULL text."""
    names = dict(zip(["info_guids", "info", "web_name", "http_root", "machine", "conn",
                      "query"], REPORT_COLUMNS[1:]))
    out = [F.lit(source).alias("SourceTable")]
    for key, col_name in names.items():
        c = cols.get(key)
        out.append((c if c is not None else F.lit(None)).cast("string").alias(col_name))
    return df.select(*out)


# --------------------------------------------------------------------------- server log

def listening_lines(log: DataFrame, needle: str = LISTENING_NEEDLE) -> DataFrame:
    return log.filter(F.lower("text").contains(needle.lower()))


def unreadable_digest(spark, error: Exception) -> DataFrame:
    """The digest row when the server log cannot be read: the reason instead of lines."""
    reason = str(error).strip().splitlines()[0] if str(error).strip() else type(error).__name__
    return spark.createDataFrame([(DIGEST_UNREADABLE + "Error: " + reason,)], "Info string")


def log_digest(log: DataFrame, needle: str = LISTENING_NEEDLE) -> DataFrame:
    """One row: matching lines joined with CR LF in (log_date, text) order, or a not-found text."""
    lines = listening_lines(log, needle)
    ordered = F.sort_array(F.collect_list(F.struct("log_date", "text")))
    joined = F.array_join(F.transform(ordered, lambda s: s["text"]), CRLF)
    return lines.agg(F.when(F.count(F.lit(1)) > 0, joined).alias("Info")).select(
        F.coalesce(F.nullif("Info", F.lit("")), F.lit(DIGEST_NOT_FOUND)).alias("Info"))


# Only the phrase is matched ignoring case; the protocol tag is literal.
ENDPOINT_RX = (r"(?i:listening on)[\s\S]*?\[\s*(?:'([^']*)'|([^\s'\]]+))\s+<(ipv4|ipv6)>\s+(\d+)\s*\]")


def listening_endpoints(log: DataFrame) -> DataFrame:
    """Distinct (address, protocol, port) endpoints with first and last time seen."""
    t = F.col("text")
    lines = log.filter(t.rlike(ENDPOINT_RX))
    quoted = F.regexp_extract(t, ENDPOINT_RX, 1)
    bare = F.regexp_extract(t, ENDPOINT_RX, 2)
    parsed = lines.select(
        F.when(bare != "", bare).otherwise(quoted).alias("address"),
        F.regexp_extract(t, ENDPOINT_RX, 3).alias("protocol"),
        F.expr(f"try_cast(regexp_extract(text, '{_sql_str(ENDPOINT_RX)}', 4) AS INT)")
        .alias("port"),
        "log_date")
    return parsed.groupBy("address", "protocol", "port").agg(
        F.min("log_date").alias("first_seen"), F.max("log_date").alias("last_seen"),
        F.count(F.lit(1)).alias("lines"))


def _sql_str(s: str) -> str:
    return s.replace("\\", "\\\\").replace("'", "\\'")


FAILED_LOGIN_RX = r"^(?i:Login failed for user ')([^']*)'"
FAILED_CLIENT_RX = FAILED_LOGIN_RX + r"[\s\S]*?(?i:\[CLIENT: )([^\]]*)\]"


def database_login_failures(log: DataFrame) -> DataFrame:
    """Failed logins to the database server per (login, client), with the worst clock hour.

    Lines are counted per hour first (combined before the shuffle), so a login
    under attack is a few rows by the time its hours meet.
    """
    t = F.col("text")
    client = F.when(t.rlike(FAILED_CLIENT_RX), F.trim(F.regexp_extract(t, FAILED_CLIENT_RX, 2)))
    hours = (log.filter(t.rlike(FAILED_LOGIN_RX))
             .groupBy(F.lower(F.regexp_extract(t, FAILED_LOGIN_RX, 1)).alias("login"),
                      client.alias("client"), hour_start(F.col("log_date")).alias("hour"))
             .agg(F.count(F.lit(1)).alias("lines"), F.min("log_date").alias("first"),
                  F.max("log_date").alias("last")))
    in_hour = F.when(F.col("hour").isNotNull(), F.col("lines")).otherwise(0)
    return hours.groupBy("login", "client").agg(
        F.sum("lines").alias("failures"), F.min("first").alias("first_failure"),
        F.max("last").alias("last_failure"), F.max(in_hour).alias("worst_hour_failures"))


BACKUP_LINE = "log was backed up. database: "


def database_backup_gaps(log: DataFrame) -> DataFrame:
    """Per database: its log backups, and the longest time it ever went without one.

    The last backup is followed by the end of the whole log. Gaps are found
    within days first and then between days, so the backups of one database are
    never sorted in one piece.
    """
    rest = F.substring("text", len(BACKUP_LINE) + 1, 2**31 - 1)
    backups = (log.filter(F.lower("text").startswith(BACKUP_LINE) & rest.contains(","))
               .select(F.lower(F.trim(F.substring_index(rest, ",", 1))).alias("database_name"),
                       F.col("log_date").alias("at")).distinct()
               .withColumn("day", F.col("at").cast("date")))
    in_day = Window.partitionBy("database_name", "day").orderBy("at")
    days = (backups.withColumn("next", F.lead("at").over(in_day))
            .groupBy("database_name", "day").agg(
                F.count("*").alias("n"), F.min("at").alias("first"), F.max("at").alias("last"),
                _longest(F.col("at"), F.col("next")).alias("inside")))
    following = F.lead("first").over(Window.partitionBy("database_name").orderBy("day"))
    days = days.withColumn("next", F.coalesce(following, log.agg(F.max("log_date")).scalar()))
    gaps = days.groupBy("database_name").agg(
        F.sum("n").alias("backups"), F.min("first").alias("first_backup"),
        F.max("last").alias("last_backup"), F.max("inside").alias("inside"),
        _longest(F.col("last"), F.col("next")).alias("between"))
    longest = F.greatest("inside", "between")
    return gaps.select("database_name", "backups", "first_backup", "last_backup",
                       F.floor(longest["micros"] / 1_000_000).cast("long").alias("longest_gap_seconds"),
                       F.timestamp_add("MICROSECOND", -longest["before"], F.lit(_EPOCH).cast(
                           "timestamp_ntz")).alias("gap_start"))


_EPOCH = "1970-01-01 00:00:00"


def _longest(start: Column, end: Column) -> Column:
    """The longest gap of a group as (micros, before); of equal ones the earliest.

    ``before`` is the start as microseconds before 1970, so that earlier is greater.
    """
    micros = F.timestamp_diff("MICROSECOND", start, end)
    before = F.timestamp_diff("MICROSECOND", start, F.lit(_EPOCH).cast("timestamp_ntz"))
    return F.max(F.when(end.isNotNull(), F.struct(micros.alias("micros"), before.alias("before"))))


# --------------------------------------------------------------------------- sections

def version_section(versions: DataFrame, digest: DataFrame) -> DataFrame:
    """One row per version row, with the log digest beside it (no version, no digest).

    The digest (one row) is attached as a scalar subquery.
    """
    j = versions.withColumn("digest", digest.select("Info").scalar())
    return _section(j, "DWOrgDBVersion",
                    info_guids=F.concat(F.lit("DW Version: "),
                                        F.coalesce(F.col("version"), F.lit(""))),
                    info=F.coalesce("digest", F.lit(DIGEST_MISSING)))


def organization_section(orgs: DataFrame) -> DataFrame:
    return _section(orgs, "DWOrganizationDB",
                    info_guids=F.concat(F.lit("Org Guid: "),
                                        F.coalesce(F.col("guid"), F.lit(""))),
                    info=F.concat(F.lit("Org Name: "),
                                  F.coalesce(F.col("organization"), F.lit(""))))


def task_backlog(tasks: DataFrame) -> DataFrame:
    """Always one row: total tasks, retried tasks, and the clean-up statement as text."""
    g = tasks.agg(F.count(F.lit(1)).alias("n"),
                  F.count_if(F.coalesce("trycount", F.lit(0)) > 0).alias("retried"))
    return _section(g, "DWTasks",
                    info_guids=F.concat(F.lit("Total task count: "), F.col("n").cast("string")),
                    info=F.concat(F.lit("Tasks where TRYCOUNT > 0: "),
                                  F.coalesce(F.col("retried"), F.lit(0)).cast("string")),
                    query=F.lit(TASK_CLEANUP))


def system_user_section(system_users: DataFrame) -> DataFrame:
    return _section(system_users, "DWSystemUser", info_guids=F.col("name"),
                    info=F.col("user_id").cast("string"))


def server_setup_section(setup: DataFrame) -> DataFrame:
    return _section(setup, "DWServerSetup", info_guids=F.col("key"), info=F.col("value"))


def sql_quote(c: Column) -> Column:
    """Text as the body of an N'...' literal: every ' doubled."""
    return F.replace(c, F.lit("'"), F.lit("''"))


def restore_statement(guid: Column, settings: Column) -> Column:
    """Three-line UPDATE that would put ``settings`` back for ``guid``; never executed."""
    return F.concat(
        F.lit(f"UPDATE {SETTINGS_TABLE}{CRLF}SET [settings] = N'"), sql_quote(settings),
        F.lit(f"'{CRLF}WHERE [guid] = N'"), sql_quote(guid), F.lit("';"))


def settings_restore_script(settings: DataFrame) -> DataFrame:
    """Per settings document (well-formed or not): its restore statement."""
    return (settings.filter(F.col("settings").isNotNull())
            .select("guid", restore_statement(F.coalesce("guid", F.lit("")), F.col("settings"))
                    .alias("statement")))


CONNECTION = "DatabaseConnection/Connection"
SETTINGS_VALUES = {
    "web": "WebConnection",
    "web_name": "WebConnection/@name",
    "http_root": "WebConnection/@httpRoot",
    "machine": "WebConnection/@machine",
    "database_connection": "DatabaseConnection",
    "server": f"{CONNECTION}/Server",
    "name": f"{CONNECTION}/Name",
    "database": f"{CONNECTION}/Database",
    "port": f"{CONNECTION}/Port",
    "login": f"{CONNECTION}/Login/UserName",
}


def _settings_values(settings: DataFrame, *names: str) -> DataFrame:
    """Settings documents with arrays ``x.<name>`` of their values, from one parse each."""
    return (settings.filter(F.col("settings").isNotNull())
            .withColumn("x", xml_values("settings", **{n: SETTINGS_VALUES[n] for n in names})))


def _value(name: str) -> Column:
    return first_value(F.col(f"x.{name}"))


def _connection_rows(d: DataFrame, with_query_text: bool, **cols: Column) -> DataFrame:
    return _section(
        d, "DWSystemSettings",
        info_guids=F.concat(F.lit("Guid: "), F.coalesce(F.col("guid"), F.lit(""))),
        info=F.col("type"), web_name=_value("web_name"), http_root=_value("http_root"),
        query=(restore_statement(F.coalesce(F.col("guid"), F.lit("")), F.col("settings"))
               if with_query_text else None), **cols)


def web_connections(settings: DataFrame, with_query_text: bool = True) -> DataFrame:
    """Documents with a WebConnection: guid, type, first name, httpRoot and machine."""
    d = _settings_values(settings, "web", "web_name", "http_root", "machine")
    return _connection_rows(d.filter(F.size("x.web") > 0), with_query_text,
                            machine=_value("machine"))


def database_connections(settings: DataFrame, with_query_text: bool = True) -> DataFrame:
    """Documents with a DatabaseConnection: server and 'Name=..; Database=..; Port=..; Login=..'."""
    d = _settings_values(settings, "database_connection", "web_name", "http_root", "server",
                         "name", "database", "port", "login")
    info = F.concat_ws("", F.lit("Name="), _value("name"), F.lit("; Database="),
                       _value("database"), F.lit("; Port="), _value("port"),
                       F.lit("; Login="), _value("login"))
    return _connection_rows(d.filter(F.size("x.database_connection") > 0), with_query_text,
                            machine=_value("server"), conn=info)


def health_report(tasks: DataFrame, settings: DataFrame, digest: DataFrame | None = None,
                  versions: DataFrame | None = None, orgs: DataFrame | None = None,
                  system_users: DataFrame | None = None, setup: DataFrame | None = None,
                  include_server_setup: bool = False, with_query_text: bool = True) -> DataFrame:
    """Stack the sections (unsorted). Sections whose source table is absent are left out.

    ``digest`` is the :func:`log_digest` row shown beside the versions.
    """
    parts = []
    if versions is not None:
        if digest is None:
            digest = versions.sparkSession.createDataFrame([(None,)], "Info string")
        parts.append(version_section(versions, digest))
    if orgs is not None:
        parts.append(organization_section(orgs))
    parts.append(task_backlog(tasks))
    if system_users is not None:
        parts.append(system_user_section(system_users))
    if include_server_setup and setup is not None:
        parts.append(server_setup_section(setup))
    parts.append(web_connections(settings, with_query_text))
    parts.append(database_connections(settings, with_query_text))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --------------------------------------------------------------------------- task queue

def task_backlog_by_type(tasks: DataFrame) -> DataFrame:
    """Per task type: tasks, retried, unknown retry counts, worst retry count, oldest task."""
    tc = F.col("trycount")
    return tasks.groupBy("task_type").agg(
        F.count(F.lit(1)).alias("tasks"), F.count_if(tc > 0).alias("retried"),
        F.count_if(tc.isNull()).alias("unknown_trycount"),
        F.max(tc).cast("int").alias("max_trycount"), F.min("created").alias("oldest_created"))


def error_head(c: Column) -> Column:
    """First line of a text (up to the first CR or LF), surrounding white space removed."""
    first = F.regexp_extract(c, r"^([^\r\n]*)", 1)
    return F.regexp_replace(first, r"^\s+|\s+$", "")


def task_error_digest(tasks: DataFrame) -> DataFrame:
    """Retried tasks grouped by type and first line of their last error."""
    r = tasks.filter((F.col("trycount") > 0) & F.col("last_error").isNotNull())
    return r.groupBy("task_type", error_head(F.col("last_error")).alias("error_head")).agg(
        F.count(F.lit(1)).alias("tasks"), F.max("trycount").cast("int").alias("max_trycount"),
        F.max("created").alias("newest_created"))


# --------------------------------------------------------------------------- settings scans

def settings_credential_scan(settings: DataFrame) -> DataFrame:
    """Well-formed settings that store non-empty passwords; the values never leave the scan."""
    x = xml_values("settings", user_name="Login/UserName", passwords="Password")
    filled = F.size(F.filter(F.col("x.passwords"), lambda p: p != ""))
    d = settings.filter(F.col("settings").isNotNull()).withColumn("x", x)
    return (d.select("guid", "type", _value("user_name").alias("user_name"),
                     filled.alias("password_elements"))
            .filter(F.col("password_elements") > 0))


def settings_xml_quarantine(settings: DataFrame) -> DataFrame:
    """Non-NULL settings documents that are not well-formed XML."""
    s = settings.withColumn("problem", xml_problem_col("settings"))
    return s.filter(F.col("problem").isNotNull()).select(
        "guid", "type", F.length("settings").alias("settings_length"), "settings")


def database_server_inventory(settings: DataFrame) -> DataFrame:
    """Per database server named in the settings: documents using it and its databases."""
    d = (_settings_values(settings, "database_connection", "server", "database")
         .filter(F.size("x.database_connection") > 0)
         .select(_value("server").alias("server"), _value("database").alias("database")))
    return d.groupBy("server").agg(
        F.count(F.lit(1)).alias("documents"),
        F.array_sort(F.collect_set("database")).alias("databases"))
