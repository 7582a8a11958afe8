"""Sizes measured on files, with broken, empty and nested ones among them."""

import os

from vellum.plans import catalog
from vellum.session import new_run_dir


def test_sizes_equal_counts_and_file_sizes(spark, sf001):
    from vellum.sources.tables import INSTALLATION_TABLES, read_table
    rows = catalog.installation_table_sizes(spark, sf001).collect()
    assert [r.table_name for r in rows] == sorted(
        INSTALLATION_TABLES, key=lambda n: (-os.path.getsize(f"{sf001}/{n}.parquet"), n))
    for r in rows:
        assert r.total_bytes == os.path.getsize(f"{sf001}/{r.table_name}.parquet")
        assert r.total_rows == read_table(spark, sf001, r.table_name).count()
        assert (r.files, r.unreadable_files) == (1, 0)


def test_broken_hidden_and_missing_files(spark):
    root = new_run_dir(spark, "odd sizes %20+")
    table = f"{root}/accounts.parquet"
    spark.range(1000).repartition(3).write.parquet(f"{table}/day=1")
    spark.range(0).write.parquet(f"{root}/server_log.parquet")
    for name, content in (("broken.parquet", b"PAR1 made up, no footer PAR1"), ("empty.parquet", b""),
                          ("_ignored", b"12345"), (".hidden", b"12345")):
        with open(f"{table}/{name}", "wb") as f:
            f.write(content)
    # Data pages are never read: this file is valid by its footer only.
    part = next(f for f in sorted(os.listdir(f"{table}/day=1")) if f.startswith("part"))
    with open(f"{table}/day=1/{part}", "r+b") as f:
        f.seek(8)
        f.write(b"\xff" * 40)
    names = ["accounts", "server_log", "task_queue"]
    rows = {r.table_name: r for r in catalog.installation_table_sizes(spark, root, names).collect()}
    sizes = sum(os.path.getsize(f"{table}/day=1/{f}") for f in os.listdir(f"{table}/day=1")
                if f.startswith("part")) + 28
    assert tuple(rows["accounts"])[1:5] == (5, 2, 1000, sizes)
    assert tuple(rows["server_log"])[1:4] == (1, 0, 0)
    assert tuple(rows["task_queue"])[1:5] == (0, 0, 0, 0)
    none = catalog.installation_table_sizes(spark, root, ["task_queue"]).collect()
    assert [tuple(r)[:5] for r in none] == [("task_queue", 0, 0, 0, 0)]
