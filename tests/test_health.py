"""Health report and settings scans on hand-made rows."""

import datetime as dt

from tests.helpers import table
from vellum.operators import health as ops

# Made-up settings documents for the tests; the password is invented.
WEB_DB = ("<Settings><WebConnection name=\"web1\" httpRoot=\"https://host1.example.test\" "
          "machine=\"host1\"/><DatabaseConnection><Connection><Name>O&apos;Hara</Name>"
          "<Server>db1</Server><Database>data</Database><Login><UserName>svc</UserName>"
          "<Password>pw-123</Password></Login></Connection></DatabaseConnection></Settings>")
NS = ('<?xml version="1.0"?><Settings xmlns="urn:x"><DatabaseConnection><Connection>'
      "<Server>db2</Server><Database>b</Database><Port>1433</Port><Login><UserName>u</UserName>"
      "<Password></Password></Login></Connection></DatabaseConnection></Settings>")
BROKEN = "<Settings><WebConnection name='x'"


def settings(spark):
    t = dt.datetime(2025, 1, 1)
    return table(spark, "system_settings", [("G-1", "Web", WEB_DB, t), ("g-2", "Db", NS, t),
                                            ("g'3", "Bad", BROKEN, t), ("g-4", "Null", None, t)])


def test_log_digest_orders_and_falls_back(spark):
    t = dt.datetime(2025, 1, 1)
    log = table(spark, "server_log", [(t, "s", "Server is listening on [ 'any' <ipv4> 1433]."),
                                      (t, "s", "Server is Listening On [ ::1 <ipv6> 1434]."),
                                      (t, "s", "listening locally on port 1434"),
                                      (t, "s", None)])
    (r,) = ops.log_digest(log).collect()
    assert r.Info == ("Server is Listening On [ ::1 <ipv6> 1434].\r\n"
                      "Server is listening on [ 'any' <ipv4> 1433].")
    (r,) = ops.log_digest(log.filter("text is null")).collect()
    assert r.Info == ops.DIGEST_NOT_FOUND
    eps = sorted(tuple(x)[:3] for x in ops.listening_endpoints(log).collect())
    assert eps == [("::1", "ipv6", 1434), ("any", "ipv4", 1433)]


def test_task_backlog_always_one_row(spark):
    (r,) = ops.task_backlog(table(spark, "task_queue", [])).collect()
    assert r["Info and Guids"] == "Total task count: 0"
    assert r["Info"] == "Tasks where TRYCOUNT > 0: 0"


def test_connections_and_concat_of_missing_port(spark):
    db = {r["Info and Guids"]: r for r in ops.database_connections(settings(spark)).collect()}
    assert db["Guid: G-1"]["Connection Information"] == "Name=O'Hara; Database=data; Port=; Login=svc"
    assert db["Guid: G-1"]["Web Connection Name"] == "web1"
    assert db["Guid: g-2"]["Machine"] == "db2"
    web = ops.web_connections(settings(spark)).collect()
    assert [(r["Http Root"], r["Machine"]) for r in web] == [("https://host1.example.test", "host1")]
    rep = ops.health_report(table(spark, "task_queue", []), settings(spark))
    assert rep.count() == 4


def test_restore_statement_round_trips_quotes(spark):
    rows = {r.guid: r.statement for r in ops.settings_restore_script(settings(spark)).collect()}
    assert set(rows) == {"G-1", "g-2", "g'3"}
    st = rows["g'3"]
    assert st.split("\r\n")[2] == "WHERE [guid] = N'g''3';"
    body = st.split("\r\n", 1)[1].rsplit("\r\n", 1)[0]
    assert body[len("SET [settings] = N'"):-1].replace("''", "'") == BROKEN


def test_scans_skip_or_quarantine_broken_documents(spark):
    creds = {r.guid: r for r in ops.settings_credential_scan(settings(spark)).collect()}
    assert set(creds) == {"G-1"} and creds["G-1"].user_name == "svc"
    assert creds["G-1"].password_elements == 1
    assert "pw-123" not in str(creds["G-1"])
    (q,) = ops.settings_xml_quarantine(settings(spark)).collect()
    assert (q.guid, q.settings_length) == ("g'3", len(BROKEN))
    inv = {r.server: (r.documents, list(r.databases))
           for r in ops.database_server_inventory(settings(spark)).collect()}
    assert inv == {"db1": (1, ["data"]), "db2": (1, ["b"])}


def test_task_digests(spark):
    t = dt.datetime(2025, 1, 1)
    tasks = table(spark, "task_queue", [
        (1, "Index", 2, t, 3, "  Timeout expired.\r\nstack line"),
        (2, "Index", 5, t, None, "Timeout expired.\nother"),
        (3, "Index", None, t, 3, "x"), (4, "Mail", -1, t, 1, None)])
    d = {(r.task_type, r.error_head): (r.tasks, r.max_trycount)
         for r in ops.task_error_digest(tasks).collect()}
    assert d == {("Index", "Timeout expired."): (2, 5)}
    b = {r.task_type: (r.tasks, r.retried, r.unknown_trycount, r.max_trycount)
         for r in ops.task_backlog_by_type(tasks).collect()}
    assert b == {"Index": (3, 2, 1, 5), "Mail": (1, 0, 0, -1)}


def test_endpoint_protocol_tag_is_literal(spark):
    t = dt.datetime(2025, 1, 1)
    log = table(spark, "server_log", [(t, "s", "SERVER IS LISTENING ON [ 'any' <IPv4> 1433]."),
                                      (t, "s", "Server is listening on [ 10.0.0.1 <ipv4> 1433]."),
                                      (t, "s", "Server is listening on [ \\\\.\\pipe\\x ].")])
    eps = [tuple(x)[:3] for x in ops.listening_endpoints(log).collect()]
    assert eps == [("10.0.0.1", "ipv4", 1433)]


def test_digest_reports_an_unreadable_log(spark):
    from vellum.plans import health as jobs
    from vellum.session import new_run_dir
    (r,) = jobs.log_digest(spark, new_run_dir(spark, "no-log")).collect()
    assert r.Info.startswith("Unable to read SQL Server listening information. Error: ")


def test_long_names_and_guids_come_through_whole(spark):
    long = "v" * 300
    versions = spark.createDataFrame([(long,)], "version string")
    (r,) = ops.version_section(versions, spark.createDataFrame([("d",)], "Info string")).collect()
    assert r["Info and Guids"] == "DW Version: " + long
    t = dt.datetime(2025, 1, 1)
    s = table(spark, "system_settings", [("g" * 300, "T" * 300, WEB_DB, t)])
    (w,) = ops.web_connections(s).collect()
    assert w["Info and Guids"] == "Guid: " + "g" * 300 and w["Info"] == "T" * 300
    assert w[-1].endswith("N'" + "g" * 300 + "';")
    (full,) = ops.settings_restore_script(s).collect()
    assert full.statement.endswith("N'" + "g" * 300 + "';")
