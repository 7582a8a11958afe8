"""Login-analytics jobs over the settings audit log of an installation folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.functions.keys import match_key
from vellum.operators import activity as ops
from vellum.operators import identity as ident
from vellum.operators import scoring
from vellum.sources.tables import read_table


def _audit(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "settings_audit")


def top_login_names(spark: SparkSession, root: str) -> DataFrame:
    """The 20 names with the most logins (distinct audit ids), ranked."""
    return ops.top_login_names(_audit(spark, root))


def approx_top_login_names(spark: SparkSession, root: str) -> DataFrame:
    """Names holding at least 1% of all logins, with their login counts."""
    return ops.approx_top_login_names(_audit(spark, root))


def approx_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct login names per day (HyperLogLog++)."""
    return ops.approx_daily_active_users(_audit(spark, root))


def audit_event_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Distinct audit events per day, object type and event type, per day, and in total."""
    return ops.audit_event_rollup(_audit(spark, root))


def login_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Each login with the logout that closes it and the session length."""
    return ops.login_sessions(_audit(spark, root))


def login_hour_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Unusual-hour logins of names that belong to some account."""
    accounts, audit = read_table(spark, root, "accounts"), _audit(spark, root)
    aliases = ident.user_aliases(accounts, ident.rename_history(accounts, audit))
    known = aliases.filter(F.col("MatchName").isNotNull()).select(
        match_key("MatchName").alias("name_key"))
    return ops.login_hour_anomalies(audit, known)


def inactive_account_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Held-out probability per account of being inactive, from its audit activity."""
    accounts, audit = read_table(spark, root, "accounts"), _audit(spark, root)
    aliases = ident.user_aliases(accounts, ident.rename_history(accounts, audit))
    return scoring.inactive_account_scoring(scoring.activity_features(accounts, aliases, audit))
