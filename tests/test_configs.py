"""Configuration compliance: hand-made odd files and a brute-force check over sf0.01."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from tests.helpers import table
from vellum.operators import configs as ops

ROOT = r"C:\Program Files\Paperloom\Web"
RUN_TS = dt.datetime(2025, 4, 7)

# Made-up configuration text for the tests, modelled on the product's data-access file.
SAMPLE = """<configuration>
  <!-- <dataSettings CommandTimeout="1"> -->
  <dataSettings CommandTimeout='30'>
    <dataProviders><dataProvider name="SqlClient" checkVersion="True"/></dataProviders>
  </dataSettings>
</configuration>
"""
OLD_TAG = "<dataSettings CommandTimeout='30'>"
NEW_TAG = ("<dataSettings CommandTimeout='600' AutoTempTableListSize=\"200\" "
           "LongCommandTimeout=\"1800\" UsePerformanceCounters=\"true\" "
           "UseAutoParameters=\"true\" ConnectionTimeout=\"600\">")


def files(spark, entries):
    """host_files rows: each entry (host, path, bytes)."""
    return table(spark, "host_files", [(h, p, len(b), RUN_TS, b) for h, p, b in entries])


def install(name, content, host="h1", dll="Paperloom.DAL.dll", bak=False, folder=ROOT):
    rows = [(host, rf"{folder}\{name}\{dll}", b"MZ"),
            (host, rf"{folder}\{name}\Paperloom.DAL.dll.config", content)]
    if bak:
        rows.append((host, rf"{folder}\{name}\Paperloom.DAL.dll.config.bak", b"old"))
    return rows


def log_of(spark, entries, **kw):
    rows = ops.timeout_patch_log(files(spark, entries), RUN_TS, **kw).collect()
    return {r.Path.split("\\")[-2]: r for r in rows}


def test_discovery_needs_the_dll_beside_and_a_root(spark):
    entries = (install("a", b"x") + install("b", b"x", dll="paperloom.dal.dll")
               + [("h1", r"C:\Program Files\Paperloom\Web\c\Paperloom.DAL.dll.config", b"x")]
               + install("d", b"x", folder=r"C:\Temp")
               + install("a", b"x"))  # repeated listing rows
    got = [r.Path.split("\\")[-2] for r in ops.discover_configs(files(spark, entries)).collect()]
    assert got == ["a", "b"]


@pytest.mark.parametrize("mark,name,codec", [
    (b"\x00\x00\xfe\xff", "UTF32BE", "utf-32-be"), (b"\xff\xfe\x00\x00", "UTF32LE", "utf-32-le"),
    (b"\xef\xbb\xbf", "UTF8BOM", "utf-8"), (b"\xff\xfe", "UTF16LE", "utf-16-le"),
    (b"\xfe\xff", "UTF16BE", "utf-16-be"), (b"", None, "utf-8")])
def test_every_mark_decodes_and_converts(spark, mark, name, codec):
    content = mark + SAMPLE.replace("é", "é").encode(codec)
    r = log_of(spark, install("a", content))["a"]
    assert r.PatchStatus == "Patched"
    assert r.EncodingStatus == ("Converted_ToUtf8NoBOM" if name else "Skipped_NoBOM")
    assert r.BomType == name
    assert bytes(r.new_content).decode() == SAMPLE.replace(OLD_TAG, NEW_TAG)


def test_invalid_bytes_become_replacement_characters(spark):
    content = b"<a>\xff\xfe</a>"  # made-up corrupt file: UTF-16LE mark then an odd byte count
    dec = ops.decode_configs(ops.config_files(files(spark, install("a", content)),
                                              ops.discover_configs(files(spark, install("a", content)))))
    (r,) = dec.collect()
    assert r.BomType is None and "\ufffd" in r.text
    odd = b"\xff\xfe<\x00a\x00>"  # UTF-16LE with a dangling final byte
    (r2,) = ops.decode_configs(ops.config_files(files(spark, install("b", odd)),
                                                ops.discover_configs(files(spark, install("b", odd))))).collect()
    assert r2.BomType == "UTF16LE" and r2.text == "<a\ufffd"


def test_sample_config_patch_keeps_comment_and_quotes(spark):
    r = log_of(spark, install("a", SAMPLE.encode()))["a"]
    text = bytes(r.new_content).decode()
    assert '<!-- <dataSettings CommandTimeout="1"> -->' in text
    assert "CommandTimeout='600'" in text
    assert ('<dataSettings CommandTimeout=\'600\' AutoTempTableListSize="200" '
            'LongCommandTimeout="1800" UsePerformanceCounters="true" UseAutoParameters="true" '
            'ConnectionTimeout="600">') in text
    assert text.replace("<dataSettings CommandTimeout='600' AutoTempTableListSize=\"200\" "
                        "LongCommandTimeout=\"1800\" UsePerformanceCounters=\"true\" "
                        "UseAutoParameters=\"true\" ConnectionTimeout=\"600\">",
                        "<dataSettings CommandTimeout='30'>") == SAMPLE


def test_provider_rule_cases(spark):
    f = files(spark, install("a", SAMPLE.encode()))
    r = ops.provider_patch_log(f, RUN_TS).collect()[0]
    assert r.PatchStatus == "AlreadyCompliant" and bytes(r.new_content) == SAMPLE.encode()
    r = ops.provider_patch_log(f, RUN_TS, provider="MySQLClient").collect()[0]
    assert r.PatchStatus == "MissingSelectedDataProvider"
    no_attr = SAMPLE.replace(' checkVersion="True"', "").encode()
    r = ops.provider_patch_log(files(spark, install("a", no_attr)), RUN_TS).collect()[0]
    assert r.PatchStatus == "MissingCheckVersion"
    r = ops.provider_patch_log(f, RUN_TS, value="false").collect()[0]
    assert r.PatchStatus == "Patched" and b'checkVersion="false"' in bytes(r.new_content)


def test_utf16_without_tag_empty_file_and_backups(spark):
    entries = (install("a", b"\xff\xfe" + "<configuration/>".encode("utf-16-le"))
               + install("b", b"", bak=True) + install("c", SAMPLE.encode(), bak=True))
    log = log_of(spark, entries)
    a, b, c = log["a"], log["b"], log["c"]
    assert (a.PatchStatus, a.EncodingStatus, a.BackupCreated) == (
        "MissingDataSettings", "Converted_ToUtf8NoBOM", True)
    assert (a.BomType, a.FromEncoding) == ("UTF16LE", "utf-16")
    assert (b.PatchStatus, b.EncodingStatus, b.BomType) == ("Error", "Error", None)
    assert b.ErrorMessage and bytes(b.new_content) == b"" and b.BackupCreated is False
    assert c.BackupCreated is False and c.Timestamp == RUN_TS


def test_offsets_count_characters_not_utf16_units(spark):
    text = "<!-- 😀 -->😀<dataSettings a='1'><dataProviders/></dataSettings>"
    d = spark.createDataFrame([("h", "p", text)], "host string, Path string, text string")
    (r,) = ops.locate_settings_tag(d).collect()
    assert (r.tag_start, r.tag_end) == (text.index("<dataS"), text.index("<dataS") + 19)
    assert r.tag_text == "<dataSettings a='1'>"


def test_far_providers_fall_back_to_first_tag(spark):
    text = ("<dataSettings a='1'>" + " " * 20001 + "<dataProviders/>"
            + "<dataSettings b='2'><dataProviders/>")
    d = spark.createDataFrame([("h", "p", text)], "host string, Path string, text string")
    (r,) = ops.locate_settings_tag(d).collect()
    assert r.tag_text == "<dataSettings b='2'>"
    (r,) = ops.locate_settings_tag(d, lookahead=20020).collect()  # window reaches the tag
    assert r.tag_text == "<dataSettings a='1'>"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_patched_files_change_nothing_but_the_tag(spark, data_dir, folder):
    import os
    from vellum.sources.tables import read_table
    hf = read_table(spark, os.path.join(data_dir, folder), "host_files")
    found = ops.decode_configs(ops.config_files(hf, ops.discover_configs(hf)))
    before = {(r.host, r.Path): r.text for r in found.collect()}
    tags = {(r.host, r.Path): r for r in ops.locate_settings_tag(found).collect()}
    log = ops.timeout_patch_log(hf, RUN_TS).collect()
    assert len(log) == len(before) > 0
    for r in log:
        text, tag = before[r.host, r.Path], tags[r.host, r.Path]
        if r.PatchStatus != "Patched":
            continue
        new = bytes(r.new_content).decode()
        after = tag.tag_end + 1  # the end is the tag's last character
        assert text[tag.tag_start:after] == tag.tag_text
        rest = len(text) - after
        assert new[:tag.tag_start] == text[:tag.tag_start]
        assert new[len(new) - rest:] == text[after:]
        for name, value in ops.DESIRED_SETTINGS.items():
            held = rf"""\s{name}\s*=\s*['"]{value}['"]"""
            assert re.search(held, new[tag.tag_start:len(new) - rest], re.I), r.Path


def test_second_run_patches_nothing(spark, sf001):
    from vellum.sources.tables import read_table
    hf = read_table(spark, sf001, "host_files")
    first = ops.timeout_patch_log(hf, RUN_TS).select(
        F.col("host").alias("h2"), F.col("Path").alias("p2"), F.col("new_content"))
    patched = (hf.join(first, (F.col("host") == F.col("h2")) & (F.col("path") == F.col("p2")),
                       "left")
               .select("host", "path", "size", "modified",
                       F.coalesce("new_content", "content").alias("content")))
    again = ops.timeout_patch_log(patched, RUN_TS)
    statuses = {r.PatchStatus for r in again.collect()}
    assert "Patched" not in statuses and "AlreadyCompliant" in statuses


def test_patch_run_writes_backups_files_log_and_reports(spark, sf001):
    import glob
    from vellum.plans import configs as jobs
    from vellum.session import new_run_dir
    from vellum.sources.versioned import VersionedTable
    out = new_run_dir(spark, "patch-run-test")
    log = jobs.dal_timeout_patch_run(spark, sf001, out_dir=out)
    n = log.count()
    backups = VersionedTable(spark, f"{out}/backups").latest()[2]
    assert backups.count() == log.filter("BackupCreated").count()
    assert backups.filter(~F.col("path").endswith(".config.bak")).count() == 0
    changed = log.filter("PatchStatus = 'Patched' OR EncodingStatus = 'Converted_ToUtf8NoBOM'")
    assert spark.read.parquet(f"{out}/files").count() == changed.count()
    reports = sorted(glob.glob(out.replace("file:", "") + "/reports/*"))
    assert [r.rsplit("/", 1)[1] for r in reports] == [
        "dal_timeout_patch_log_20250407_000000", "dal_timeout_patch_log_summary_20250407_000000"]
    csv_rows = spark.read.option("header", True).csv(reports[0]).count()
    assert csv_rows == n
