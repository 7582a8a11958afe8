"""Raw error log files, made up for the tests: entries over several lines and over file splits."""

import datetime as dt
import os
import random
from collections import Counter

from vellum.plans import health
from vellum.session import new_run_dir

T0 = dt.datetime(2025, 1, 6, 9, 0, 0, 123000)


def write_log(folder, name, rows, encoding="utf-16-le", mark="﻿", before="", end="\r\n"):
    os.makedirs(folder, exist_ok=True)
    text = "\r\n".join(f"{t:%Y-%m-%d %H:%M:%S.%f} {p}\t{x}" for t, p, x in rows)
    with open(os.path.join(folder, name), "wb") as f:
        f.write((mark + before + text + end).encode(encoding, "surrogatepass"))


def rows_of(df):
    return Counter(tuple(r) for r in df.collect())


def test_entries_survive_any_split(spark):
    rnd = random.Random(4)
    lines = ["", " ", "\t", "dump 0x00", "\n", "2025-01-06 09:00 no full time", "\r", "äΩ\U0001f600", "x" * 300,
             "9999-99-99 99:99:99.999999 no time"]
    rows = [(T0 + dt.timedelta(seconds=i // 3), f"spid{i % 7}",
             "\r\n".join(rnd.choice(lines) for _ in range(rnd.choice([1, 1, 2, 5, 40])))) for i in range(400)]
    rows += rows[:5]
    logs = new_run_dir(spark, "logs %20")
    write_log(logs, "ERRORLOG", rows[:300])
    write_log(f"{logs}/older", "ERRORLOG [1]", rows[300:], end="")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    for size in ("20001", before):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        spark.conf.set("spark.sql.files.openCostInBytes", "1")
        try:
            assert rows_of(health.load_error_logs(spark, logs)) == Counter(rows)
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", before)
            spark.conf.unset("spark.sql.files.openCostInBytes")


def test_files_that_cannot_be_decoded_are_reported(spark):
    logs, out = new_run_dir(spark, "logs"), new_run_dir(spark, "loaded")
    row = (T0, "Server", "Server is listening on [ 'any' <ipv4> 1433 ].")
    write_log(logs, "good", [row], before="a line before the first entry\r\n")
    write_log(logs, "big-endian", [row], encoding="utf-16-be")
    write_log(logs, "utf-8", [row], encoding="utf-8")
    write_log(logs, "half", [row, (T0, "p", "\ud800 half a character")])
    write_log(logs, "no-mark", [row], mark="")
    write_log(logs, "empty", [], mark="", end="")
    assert rows_of(health.load_error_logs(spark, logs, out)) == {row: 3}
    rejected = {os.path.basename(r.file) for r in spark.read.parquet(f"{out}/rejected").collect()}
    assert rejected == {"half", "no-mark", "empty"}
    assert health.listening_endpoints(spark, out).first().lines == 3
