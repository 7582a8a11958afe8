"""Login analytics over the settings audit log.

The audit log is the largest table and one service login owns a large share
of it. Counting is by distinct audit_id (re-sent rows carry the same id), and
every count-distinct is planned by Spark as a two-level aggregate whose first
shuffle is keyed by (name, audit_id), so a hot name spreads over all tasks.
Ordered per-name work (sessions) runs in (name, hour) windows with a small
join across window boundaries instead of one window per name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vellum.functions.keys import hour_start, match_key
from vellum.operators.identity import EV_LOGIN, EV_LOGOUT, USER_OBJECT


def user_events(audit: DataFrame, types: tuple[int, ...]) -> DataFrame:
    """User audit rows of the given event types with a name, keyed by name."""
    return (audit.filter((F.col("object_type") == USER_OBJECT) & F.col("event_type").isin(*types)
                         & F.col("object_name").isNotNull())
            .withColumn("name_key", match_key("object_name")))


def login_counts(audit: DataFrame) -> DataFrame:
    """(name_key, logins): distinct login audit_ids per name key."""
    return (user_events(audit, (EV_LOGIN,)).groupBy("name_key")
            .agg(F.count_distinct("audit_id").alias("logins")))


def top_login_names(audit: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` names with the most logins, ranked (ties by name, binary order)."""
    top = login_counts(audit).orderBy(F.col("logins").desc(), F.col("name_key")).limit(n)
    w = Window.orderBy(F.col("logins").desc(), F.col("name_key"))  # at most n rows
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "name_key", "logins")


def approx_top_login_names(audit: DataFrame, support: float = 0.01) -> DataFrame:
    """Names holding at least ``support`` of all logins, with their login counts.

    One scan of the log: per-name distinct counts from the two-level
    aggregate, the total as their sum (each audit_id has exactly one name),
    used as a scalar subquery. The counts are exact, which is within
    any approximation tolerance.
    """
    per = login_counts(audit)
    total = per.agg(F.sum("logins")).scalar()
    return (per.filter(F.col("logins") >= F.lit(support) * total)
            .select("name_key", F.col("logins").cast("double").alias("approx_logins")))


def approx_daily_active_users(audit: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct login names per day (HyperLogLog++, relative error ``rsd``)."""
    e = user_events(audit, (EV_LOGIN,)).filter(F.col("event_logged_date").isNotNull())
    return e.groupBy(F.to_date("event_logged_date").alias("event_day")).agg(
        F.approx_count_distinct("name_key", rsd).cast("double").alias("approx_users"))


def audit_event_rollup(audit: DataFrame) -> DataFrame:
    """Distinct events per (day, object type, event type), per day, and in total.

    The log is counted once, at the finest level; the totals add up those counts.
    """
    d = (audit.select("audit_id", "object_type", "event_type",
                      F.to_date("event_logged_date").alias("event_day"))
         .dropDuplicates(["audit_id"]))
    detail = d.groupBy("event_day", "object_type", "event_type").agg(F.count(F.lit(1)).alias("n"))
    g = detail.groupingSets([["event_day", "object_type", "event_type"], ["event_day"], []],
                       "event_day", "object_type", "event_type").agg(
        F.sum("n").alias("events"), F.grouping_id().alias("gid"))
    level = F.when(F.col("gid") == 0, "detail").when(F.col("gid") == 3, "day").otherwise("all")
    return g.select(level.alias("level"), "event_day", "object_type", "event_type",
                    F.col("events").cast("bigint"))


def _next_in_key(events: DataFrame, key: str, ts: str, tie: str, cols: list[str]) -> DataFrame:
    """Attach the next event (by ts, tie) of the same key as ``next_<col>`` columns.

    Windows run per (key, clock hour) so one busy key is spread over many
    tasks; the last event of an hour takes the first event of the key's next
    non-empty hour, found in a window over one row per (key, hour).
    """
    b = hour_start(F.col(ts)).alias("_bucket")
    e = events.select(*events.columns, b)
    w = Window.partitionBy(key, "_bucket").orderBy(ts, tie)
    e = e.select("*", *[F.lead(c).over(w).alias(f"next_{c}") for c in cols])
    heads = e.groupBy(key, "_bucket").agg(
        F.min_by(F.struct(*cols), F.struct(ts, tie)).alias("_head"))
    hw = Window.partitionBy(key).orderBy("_bucket")
    heads = heads.select(key, "_bucket", F.lead("_head").over(hw).alias("_nxt"))
    j = e.join(heads, [key, "_bucket"], "left")
    last = F.col(f"next_{tie}").isNull()
    return j.select(*events.columns, *[
        F.when(last, F.col("_nxt")[c]).otherwise(F.col(f"next_{c}")).alias(f"next_{c}")
        for c in cols])


def login_sessions(audit: DataFrame) -> DataFrame:
    """Each login with the logout that closes it (next event of the name, if a logout)."""
    e = (user_events(audit, (EV_LOGIN, EV_LOGOUT))
         .filter(F.col("event_logged_date").isNotNull())
         .select("name_key", "audit_id", "event_type", "event_logged_date")
         .dropDuplicates(["audit_id"]))
    n = _next_in_key(e, "name_key", "event_logged_date", "audit_id",
                     ["event_type", "event_logged_date", "audit_id"])
    logins = n.filter(F.col("event_type") == EV_LOGIN)
    out = F.when(F.col("next_event_type") == EV_LOGOUT, F.col("next_event_logged_date"))
    return logins.select(
        "name_key", F.col("audit_id").alias("login_audit_id"),
        F.col("event_logged_date").alias("login_at"), out.alias("logout_at"),
        F.floor(F.timestamp_diff("MICROSECOND", F.col("event_logged_date"), out) / 1_000_000)
        .cast("bigint").alias("duration_seconds"))


def _around_each_hour(counts: DataFrame, *keys: str) -> DataFrame:
    """Logins in each hour of day and its two neighbours (circularly), per key."""
    spread = counts.select(*keys, "n", F.explode(F.array(
        *[(F.col("login_hour") + d) % 24 for d in (23, 0, 1)])).alias("login_hour"))
    return spread.groupBy(*keys, "login_hour").agg(F.sum("n").alias("near_logins"))


def login_hour_anomalies(audit: DataFrame, known_keys: DataFrame | None = None,
                         prior_logins: float = 5, max_share: float = 0.03) -> DataFrame:
    """Logins at an hour of day that is rare for that name, learned from its own history.

    A login is judged by the name's other logins: the share of them in its hour
    and the two neighbouring hours (circularly). The hours of all names together
    count like ``prior_logins`` more logins of the name, so a name with a short
    history is judged too, mostly by what is usual. Shares below ``max_share``
    are flagged.
    """
    e = (user_events(audit, (EV_LOGIN,)).filter(F.col("event_logged_date").isNotNull())
         .select("name_key", "audit_id", "event_logged_date").dropDuplicates(["audit_id"])
         .withColumn("login_hour", F.hour("event_logged_date")))
    hist = e.groupBy("name_key", "login_hour").agg(F.count(F.lit(1)).alias("n"))
    totals = hist.groupBy("name_key").agg(F.sum("n").alias("user_logins"))
    by_hour = hist.groupBy("login_hour").agg(F.sum("n").alias("n"))
    usual = _around_each_hour(by_hour).select(
        "login_hour", (F.col("near_logins") / by_hour.agg(F.sum("n")).scalar()).alias("usual_share"))
    share = ((F.col("near_logins") - 1 + prior_logins * F.col("usual_share"))
             / (F.col("user_logins") - 1 + prior_logins))
    flagged = (hist.join(_around_each_hour(hist, "name_key"), ["name_key", "login_hour"])
               .join(totals, "name_key").join(usual, "login_hour")
               .withColumn("near_share", share).filter(F.col("near_share") < max_share))
    out = e.join(flagged, ["name_key", "login_hour"])
    if known_keys is not None:
        out = out.join(known_keys.select("name_key").distinct(), "name_key", "left_semi")
    return out.select("name_key", F.col("audit_id").alias("login_audit_id"),
                      F.col("event_logged_date").alias("login_at"), "login_hour",
                      F.col("n").alias("hour_logins"), F.col("user_logins").cast("bigint"),
                      F.round("near_share", 6).alias("near_share"))
