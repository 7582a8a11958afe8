"""File-tree source: collected host folders read as a listing feed the configuration jobs."""

import datetime as dt
import os

from vellum.operators import configs
from vellum.session import new_run_dir
from vellum.sources.files import read_host_tree

# Made-up configuration text for the test.
CONFIG = "<configuration><dataSettings CommandTimeout='30'><dataProviders/></dataSettings></configuration>"


def _write(root, host, rel, data):
    p = os.path.join(root, host, *rel.split("/"))
    os.makedirs(os.path.dirname(p), exist_ok=True)
    with open(p, "wb") as fh:
        fh.write(data)


def test_tree_reads_as_listing_and_feeds_the_timeout_rule(spark):
    root = new_run_dir(spark, "host-tree").replace("file:", "")
    web = "C/Program Files/Paperloom/Web/bin"
    _write(root, "srv1", f"{web}/Paperloom.DAL.dll", b"MZ")
    _write(root, "srv1", f"{web}/Paperloom.DAL.dll.config", b"\xef\xbb\xbf" + CONFIG.encode())
    _write(root, "srv2", "C/Temp/Paperloom.DAL.dll", b"MZ")
    _write(root, "srv2", "C/Temp/Paperloom.DAL.dll.config", CONFIG.encode())
    files = read_host_tree(spark, root)
    listing = {(r.host, r.path): r.size for r in files.collect()}
    assert listing[("srv1", r"C:\Program Files\Paperloom\Web\bin\Paperloom.DAL.dll.config")] == 3 + len(CONFIG)
    assert ("srv2", r"C:\Temp\Paperloom.DAL.dll") in listing
    (r,) = configs.timeout_patch_log(files, dt.datetime(2025, 4, 7)).collect()
    assert (r.host, r.PatchStatus, r.EncodingStatus, r.BomType) == (
        "srv1", "Patched", "Converted_ToUtf8NoBOM", "UTF8BOM")


def test_tree_below_a_folder_whose_name_repeats(spark):
    root = new_run_dir(spark, "host-tree").replace("file:", "") + "/data/x/data"
    _write(root, "h1", "C/data/a.config", b"x")
    for spelling in (root, root + "/", "file://" + root):
        (r,) = read_host_tree(spark, spelling).collect()
        assert (r.host, r.path) == ("h1", "C:\\data\\a.config")


def test_catalog_jobs_read_the_session_catalog(spark, sf001):
    from vellum.plans import catalog
    from vellum.sources.tables import INSTALLATION_TABLES, read_table
    for name in INSTALLATION_TABLES:
        read_table(spark, sf001, name).createOrReplaceTempView(name)
    for job in (catalog.uid_search, catalog.ingest_validation_report, catalog.key_tables):
        assert sorted(job(spark, "catalog:").collect()) == sorted(job(spark, sf001).collect())


def test_jobs_read_tables_from_the_session_catalog(spark, sf001):
    import pytest
    from vellum.plans import identity
    from vellum.sources.tables import read_table
    for name in ("accounts", "access_roles", "access_groups", "account_roles", "account_groups",
                 "group_roles"):
        read_table(spark, sf001, name).createOrReplaceTempView(name)
    from_catalog = identity.effective_roles(spark, "catalog:")
    from_files = identity.effective_roles(spark, sf001)
    assert sorted(from_catalog.collect()) == sorted(from_files.collect())
    spark.createDataFrame([(1, "x")], "uid string, name string").createOrReplaceTempView("access_roles")
    with pytest.raises(ValueError):
        read_table(spark, "catalog:", "access_roles")


def test_a_marker_is_whole_and_never_replaced(spark):
    import pytest
    from vellum.session import new_run_dir
    from vellum.sources.snapshot import exists, read_text_file, write_text_file
    path = new_run_dir(spark, "marker") + "/_DONE"
    write_text_file(spark, path, "first")
    with pytest.raises(Exception, match="exist"):
        write_text_file(spark, path, "second")
    assert exists(spark, path) and read_text_file(spark, path) == "first"
    open(path.replace("file:", "") + "2", "w").close()
    assert not exists(spark, path + "2")  # an empty marker marks nothing


def test_table_sizes_round_half_up_once(spark):
    from vellum.operators.catalog import table_footprint
    rows = [("d", "s", f"t{n}", 1, 5, n) for n in (190, 308, 557)]
    stats = spark.createDataFrame(rows, "database_name string, schema_name string, table_name "
                                  "string, index_id int, row_count long, reserved_page_count long")
    sizes = {r.table_name: str(r.total_size_gb) for r in table_footprint(stats).collect()}
    assert sizes == {"t190": "0.0014", "t308": "0.0023", "t557": "0.0042"}
