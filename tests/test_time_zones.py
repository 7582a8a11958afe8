"""Zone-less timestamps give the same answers whatever the session time zone."""

import datetime as dt

from vellum.functions.keys import hour_start, ntz_literal
from vellum.plans import activity, throughput


def _in_zone(spark, zone, fn):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        return fn()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_hour_start_and_literals_ignore_the_session_zone(spark):
    rows = [(dt.datetime(2025, 3, 9, 2, 30, 5, 7),), (dt.datetime(1969, 12, 31, 23, 59, 59),),
            (None,)]
    df = spark.createDataFrame(rows, "t timestamp_ntz")

    def run():
        return [tuple(r) for r in df.select(
            hour_start(df.t), ntz_literal(dt.datetime(2025, 2, 1, 4, 0, 0, 250))).collect()]
    for zone in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
        assert _in_zone(spark, zone, run) == [
            (dt.datetime(2025, 3, 9, 2, 0), dt.datetime(2025, 2, 1, 4, 0, 0, 250)),
            (dt.datetime(1969, 12, 31, 23, 0), dt.datetime(2025, 2, 1, 4, 0, 0, 250)),
            (None, dt.datetime(2025, 2, 1, 4, 0, 0, 250))]


def test_reports_are_the_same_in_another_session_zone(spark, sf001):
    jobs = [throughput.import_throughput, throughput.import_volume_forecast,
            activity.login_sessions, activity.audit_event_rollup]
    for job in jobs:
        utc = sorted((tuple(r) for r in job(spark, sf001).collect()), key=repr)
        other = _in_zone(spark, "America/Los_Angeles",
                         lambda: sorted((tuple(r) for r in job(spark, sf001).collect()), key=repr))
        assert utc == other, job.__name__
