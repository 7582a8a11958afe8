"""Physical plans: filters and column pruning reach the scan; no row-at-a-time Python."""

from vellum.operators.catalog import CatalogTable, find_key
from vellum.plans import activity, configs, identity, throughput
from vellum.sources.tables import read_table


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_import_throughput_pushes_time_filter_and_prunes(spark, sf001):
    p = plan(throughput.import_throughput(spark, sf001))
    assert "PushedFilters: [IsNotNull(dwstoredatetime), GreaterThanOrEqual(dwstoredatetime" in p
    assert "ReadSchema: struct<dwstoredatetime:timestamp_ntz>" in p


def test_key_search_pushes_key_equality_into_each_scan(spark, sf001):
    tables = [CatalogTable("sys", "dbo", n, read_table(spark, sf001, n))
              for n in ("accounts", "task_queue")]
    p = plan(find_key(spark, tables, 3)[0])
    assert p.count("EqualTo(uid,3)") == 2


def test_config_discovery_does_not_read_file_contents(spark, sf001):
    p = plan(configs.discover_configs(spark, sf001))
    assert "content" not in p.split("ReadSchema")[1].split("\n")[0]


def test_no_row_at_a_time_python_anywhere(spark, sf001):
    for df in (identity.user_audit_report(spark, sf001), activity.login_sessions(spark, sf001),
               configs.timeout_log(spark, sf001)):
        p = plan(df)
        assert "BatchEvalPython" not in p
        assert "BroadcastNestedLoopJoin" not in p and "CartesianProduct" not in p


def test_audit_fold_happens_before_the_alias_join(spark, sf001):
    p = plan(identity.user_activity(spark, sf001))
    assert "partial_max" in p and "partial_min" in p
