"""Hand-derived cases: storage footprint, import hours, health sections, CSV reports, re-encoding."""

import csv
import datetime as dt
import glob

from pyspark.sql import functions as F

from tests.helpers import table
from vellum.operators import catalog, configs, health, throughput
from vellum.session import new_run_dir
from vellum.sources.snapshot import write_report


def test_footprint_counts_heap_rows_and_all_pages(spark):
    stats = spark.createDataFrame(
        [("dwdata", "dbo", "T_AUD", 1, 10, 4000), ("dwdata", "dbo", "T_AUD", 2, 10, 96)],
        "database_name string, schema_name string, table_name string, index_id int, "
        "row_count bigint, reserved_page_count bigint")
    (r,) = catalog.table_footprint(stats).collect()
    assert r.total_rows == 10 and float(r.total_size_gb) == 0.0313
    stats2 = spark.createDataFrame(
        [("dwdata", "dbo", "CabXAUD", 0, 1, 1), ("dwdata", "dbo", "DWTB_AUD", 0, 1, 1),
         ("dwdata", "dbo", "a]b_aud", 0, 1, 1), ("dwsystem", "dbo", "DWTasks", 0, 1, 1),
         ("dwdata", "dbo", "DWTasks", 0, 1, 1)], stats.schema)
    got = {r.table_name: r.how_to_shrink
           for r in catalog.storage_space_report(catalog.table_footprint(stats2)).collect()}
    assert got == {"DWTB_AUD": "TRUNCATE TABLE [dbo].[DWTB_AUD]",
                   "a]b_aud": "TRUNCATE TABLE [dbo].[a]]b_aud]",
                   "DWTasks": "TRUNCATE TABLE [dbo].[DWTasks]"}


def test_import_hour_is_local_and_partial_hours_divide_by_3600(spark):
    t = dt.datetime(2024, 1, 11, 3, 30)
    rows = [(i, t, "svc", None, None, "pdf", 1, 1, None, None) for i in range(7)]
    rows.append((8, dt.datetime(2024, 1, 10, 3, 59), "svc", None, None, "pdf", 1, 1, None, None))
    rows.append((9, None, "svc", None, None, "pdf", 1, 1, None, None))
    docs = table(spark, "cabinet_docs", rows)
    got = [tuple(r) for r in throughput.import_throughput(
        docs, dt.datetime(2024, 1, 10, 4, 0)).collect()]
    assert len(got) == 1
    d, h, n, fps = got[0]
    assert (d, h, n, str(fps)) == (dt.date(2024, 1, 10), 23, 7, "0.001944")


def test_version_org_user_and_setup_sections(spark):
    versions = spark.createDataFrame([("7.9",)], "version string")
    orgs = spark.createDataFrame([("org-1", "Acme")], "guid string, organization string")
    users = spark.createDataFrame([("sysadmin", 5)], "name string, user_id int")
    setup = spark.createDataFrame([("Port", "9000")], "key string, value string")
    t = dt.datetime(2025, 1, 1)
    log = table(spark, "server_log", [(t, "s", "Server is listening on [ 'any' <ipv4> 1433].")])
    tasks = table(spark, "task_queue", [(1, "a", 3, t, 1, None)])
    settings = table(spark, "system_settings", [])
    digest = health.log_digest(log)
    rep = health.health_report(tasks, settings, digest, versions, orgs, users, setup)
    rows = {r.SourceTable: r for r in rep.collect()}
    assert set(rows) == {"DWOrgDBVersion", "DWOrganizationDB", "DWTasks", "DWSystemUser"}
    assert rows["DWOrgDBVersion"]["Info and Guids"] == "DW Version: 7.9"
    assert rows["DWOrgDBVersion"]["Info"] == "Server is listening on [ 'any' <ipv4> 1433]."
    assert rows["DWOrganizationDB"]["Info"] == "Org Name: Acme"
    assert rows["DWSystemUser"]["Info"] == "5"
    with_setup = health.health_report(tasks, settings, digest, versions, orgs, users, setup,
                                      include_server_setup=True)
    assert with_setup.filter(F.col("SourceTable") == "DWServerSetup").count() == 1
    empty = health.health_report(tasks, settings, digest, versions.limit(0))
    assert empty.filter(F.col("SourceTable") == "DWOrgDBVersion").count() == 0
    assert rep.columns == health.REPORT_COLUMNS


def test_csv_report_round_trips_crlf_and_quotes(spark):
    text = 'line "one"\r\nline, two'
    df = spark.createDataFrame([("a", text)], "k string, v string")
    path = write_report(df.coalesce(1), new_run_dir(spark, "csv-test"), "report",
                        dt.datetime(2025, 4, 7, 1, 2, 3))
    assert path.endswith("report_20250407_010203")
    (part,) = glob.glob(path + "/part-*.csv")
    with open(part, newline="", encoding="utf-8") as fh:
        rows = list(csv.reader(fh))
    assert rows == [["k", "v"], ["a", text]]


def test_kept_marks_re_encode_in_the_original_encoding(spark):
    # Made-up configuration text for the test.
    body = "<configuration><dataSettings CommandTimeout='1'><dataProviders/></dataSettings></configuration>"
    marks = {"UTF32LE": (b"\xff\xfe\x00\x00", "utf-32-le"), "UTF16BE": (b"\xfe\xff", "utf-16-be"),
             "UTF32BE": (b"\x00\x00\xfe\xff", "utf-32-be"), "UTF8BOM": (b"\xef\xbb\xbf", "utf-8")}
    rows = []
    for name, (mark, codec) in marks.items():
        rows += [("h", rf"C:\Program Files\Paperloom\Web\{name}\Paperloom.DAL.dll", 2, None, b"MZ"),
                 ("h", rf"C:\Program Files\Paperloom\Web\{name}\Paperloom.DAL.dll.config", 1, None,
                  mark + body.encode(codec))]
    files = table(spark, "host_files", [(h, p, s, dt.datetime(2025, 1, 1), c) for h, p, s, _, c in rows])
    dec = configs.decode_configs(configs.config_files(files, configs.discover_configs(files)))
    out = {r.Path.split("\\")[-2]: r for r in configs.encode_configs(dec, strip_bom=False).collect()}
    for name, (mark, codec) in marks.items():
        r = out[name]
        assert r.EncodingStatus == "NotRequested"
        raw = bytes(r.new_content)
        assert raw.startswith(mark)
        assert "CommandTimeout='600'" in raw[len(mark):].decode(codec)
