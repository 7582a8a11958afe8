"""Host files written as real trees and read back, and the configuration run on them."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from vellum.plans import configs
from vellum.session import new_run_dir
from vellum.sources.files import read_config_trees, read_host_tree, write_host_tree
from vellum.sources.tables import read_table

PATHS = ["C:\\a.txt", "C:\\_hidden\\.x", "C:\\a\\\\b", "\\\\server\\share\\f", "relative\\f", "plain", "c:\\A.txt",
         "D:\\100% + 5%25\\ä\U0001f600 [1]{2}*?.config", "C:\\..\\.\\x", "C:\\dir/with/slash", "C:f", "C:\\x y"]


def test_any_path_comes_back_exactly(spark):
    rows = [(h, p, f"{h}{p}".encode() if i % 3 else b"") for h in ("srv1", "_h", "10.0.0.1:80", "a+b%2F")
            for i, p in enumerate(PATHS)]
    df = spark.createDataFrame(rows, "host string, path string, content binary")
    root = new_run_dir(spark, "trees")
    write_host_tree(df.repartition(5), root)
    got = read_host_tree(spark, root).collect()
    assert sorted((r.host, r.path, bytes(r.content)) for r in got) == sorted(rows)
    assert all(r.size == len(r.content) for r in got)
    assert os.listdir(os.path.dirname(root)) == [os.path.basename(root)]  # no draft is left
    with pytest.raises(FileExistsError):
        write_host_tree(df, root)
    empty = new_run_dir(spark, "no-trees")
    write_host_tree(df.limit(0), empty)
    assert read_host_tree(spark, empty).collect() == []


def test_the_driver_holds_no_list_of_the_files(spark):
    root = new_run_dir(spark, "many-files")
    write_host_tree(spark.range(200).select(
        F.concat(F.lit("h"), F.col("id") % 50).alias("host"), F.concat(F.lit("C:\\"), "id").alias("path"),
        F.lit(b"x").alias("content")), root)
    for read in (read_host_tree, read_config_trees):
        files = read(spark, root)
        assert files.inputFiles() == []
        assert files.count() == 200


def test_a_store_that_only_spark_opens_reads_alike(spark):
    root = new_run_dir(spark, "store").removeprefix("file:")
    for name in ("h/C/a.config", "h/C/x/b.txt.gz", "h/C/empty.config", "h/C/.hidden", "h/C/_hidden/c", "h/D/_k=1"):
        os.makedirs(os.path.dirname(f"{root}/{name}"), exist_ok=True)
        with open(f"{root}/{name}", "wb") as file:
            file.write(b"" if "empty" in name else name.encode())
    spark._jsc.hadoopConfiguration().set("fs.viewfs.mounttable.trees.link./in", f"file://{root}")
    for read in (read_host_tree, read_config_trees):
        got, same = (sorted(map(tuple, read(spark, r).collect())) for r in (root, "viewfs://trees/in"))
        assert got == same and [r[1] for r in got] == ["C:\\a.config", "C:\\empty.config", "C:\\x\\b.txt.gz", "D:\\_k=1"]


def test_a_failed_run_shows_nothing(spark):
    root = new_run_dir(spark, "failed-trees")
    df = spark.range(20).select(
        F.lit("h").alias("host"), F.concat(F.lit("C:\\"), "id").alias("path"),
        F.when(F.col("id") == 19, F.raise_error(F.lit("stopped"))).otherwise(F.lit(b"x")).alias("content"))
    with pytest.raises(Exception, match="stopped"):
        write_host_tree(df, root)
    assert not os.path.exists(root)


def test_patched_trees_need_no_second_patch(spark, sf0001):
    files = read_table(spark, sf0001, "host_files").dropDuplicates(["host", "path"])
    first, trees = new_run_dir(spark, "run"), new_run_dir(spark, "collected")
    write_host_tree(files, trees)
    written = configs.host_tree_patch_run(spark, trees, out_dir=first).collect()
    want = configs.dal_timeout_patch_run(spark, sf0001).collect()
    log = {(r.host, r.Path): r for r in spark.read.parquet(f"{first}/log").collect()}
    assert {k: tuple(r) for k, r in log.items()} == {(r.host, r.Path): tuple(r) for r in want}
    old = {(r.host, r.path.lower()): bytes(r.content) for r in files.collect()}
    changed = {k for k, r in log.items() if bytes(r.new_content) != old[k[0], k[1].lower()]}
    backups = {(h, p + ".bak") for (h, p), r in log.items() if r.BackupCreated}
    assert {(r.host, r.Path) for r in written} == changed | backups and backups
    for r in written:
        same = old[r.host, r.Path.lower().removesuffix(".bak")] if r.Path.endswith(".bak") else (
            log[r.host, r.Path].new_content)
        assert bytes(r.content) == bytes(same)

    there = {os.path.relpath(os.path.join(d, f), trees).lower(): os.path.join(d, f)
             for d, _, names in os.walk(trees) for f in names}
    for d, _, names in os.walk(f"{first}/trees"):
        for f in names:
            source = os.path.join(d, f)
            place = os.path.relpath(source, f"{first}/trees")
            target = there.get(place.lower(), os.path.join(trees, place))
            os.makedirs(os.path.dirname(target), exist_ok=True)
            shutil.copy(source, target)
    assert configs.host_tree_patch_run(spark, trees).collect() == []
