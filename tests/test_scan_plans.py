"""Plans that must not grow more scans or shuffles than they need."""

from tests.helpers import table, ts
from vellum.plans import audit_log, catalog


def _final_plan(df):
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]


def test_validation_shuffles_row_hashes_once(spark, tmp_path):
    path = str(tmp_path / "t")
    table(spark, "account_roles", [(1, 1), (1, 1), (2, 2)]).write.parquet(path)
    plan = _final_plan(catalog.table_counts("t", spark.read.parquet(path), True))
    assert plan.count("FileScan") - plan.count("ReusedExchange") <= 2


def test_loading_shuffles_whole_rows_once(spark):
    raw = table(spark, "settings_audit", [(i, 2, 3, "a", None, ts(i), "<a/>") for i in range(9)])
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(threshold, "-1")  # as for tables whose size Spark takes to be large
    try:
        plan = _final_plan(audit_log.distinct_by_day(raw, rows_per_file=2))
    finally:
        spark.conf.unset(threshold)
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(shuffles) == 2  # the counts per day, and the rows themselves
    assert len([s for s in shuffles if "bucket" in s]) == 1
