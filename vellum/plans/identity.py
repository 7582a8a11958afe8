"""Identity-audit jobs over an installation folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vellum.operators import identity as ops
from vellum.operators import linkage
from vellum.sources.tables import load_tables


def _access(t, known_accounts_only: bool = True):
    return (t.accounts if known_accounts_only else None, t.access_roles, t.account_roles,
            t.access_groups, t.account_groups, t.group_roles)


def _roles_by_uid(t, known_accounts_only: bool = True) -> DataFrame:
    return ops.role_summary(ops.effective_roles(*_access(t, known_accounts_only)))


# Jobs below that left-join these summaries from accounts pass
# known_accounts_only=False: the join from accounts already drops unknown uids.


def rename_history(spark: SparkSession, root: str) -> DataFrame:
    """Former names one rename back from each account's current name."""
    t = load_tables(spark, root)
    return ops.rename_history(t.accounts, t.settings_audit)


def audit_property_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every property change recorded in the audit log, one row each."""
    return ops.audit_property_changes(load_tables(spark, root).settings_audit)


def user_aliases(spark: SparkSession, root: str) -> DataFrame:
    """Every name an account may appear under in the audit log."""
    t = load_tables(spark, root)
    return ops.user_aliases(t.accounts, ops.rename_history(t.accounts, t.settings_audit))


def user_activity(spark: SparkSession, root: str) -> DataFrame:
    """Latest login and logout and earliest creation per account, under any alias."""
    t = load_tables(spark, root)
    return ops.account_activity(t.accounts, t.settings_audit)


def effective_roles(spark: SparkSession, root: str) -> DataFrame:
    """Distinct active roles per account, direct or through active groups."""
    return ops.effective_roles(*_access(load_tables(spark, root)))


def access_changes(spark: SparkSession, earlier_root: str, later_root: str) -> DataFrame:
    """Who gained or lost which role between two copies of an installation's tables."""
    return ops.access_changes(effective_roles(spark, earlier_root),
                              effective_roles(spark, later_root))


def role_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per account: its roles as one text and the Administrator / Designer flags."""
    return _roles_by_uid(load_tables(spark, root))


def group_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per account: the names of its active groups as one text."""
    t = load_tables(spark, root)
    return ops.group_summary(t.accounts, t.account_groups, t.access_groups)


def classify_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Status and account type of every account."""
    t = load_tables(spark, root)
    return ops.classify_accounts(t.accounts, _roles_by_uid(t, known_accounts_only=False))


def user_audit_report(spark: SparkSession, root: str, offset_hours: int = -5) -> DataFrame:
    """The audit report: one row per account, from all seven identity tables."""
    t = load_tables(spark, root)
    return ops.user_audit_report(
        t.accounts, ops.account_activity(t.accounts, t.settings_audit),
        _roles_by_uid(t, known_accounts_only=False),
        ops.group_summary(None, t.account_groups, t.access_groups), offset_hours)


def dormant_accounts(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """Active accounts with no login in the last 30 days of the audit log."""
    t = load_tables(spark, root)
    classes = ops.classify_accounts(t.accounts, _roles_by_uid(t, known_accounts_only=False))
    return ops.dormant_accounts(t.accounts, ops.account_activity(t.accounts, t.settings_audit),
                                classes, t.settings_audit, days)


def password_age_report(spark: SparkSession, root: str) -> DataFrame:
    """Password age in whole days at the end of the audit period, per account."""
    t = load_tables(spark, root)
    classes = ops.classify_accounts(t.accounts, _roles_by_uid(t, known_accounts_only=False))
    return ops.password_age_report(t.accounts, classes, t.settings_audit)


def alias_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Names that identify several accounts, with the audit rows filed under them."""
    t = load_tables(spark, root)
    aliases = ops.user_aliases(t.accounts, ops.rename_history(t.accounts, t.settings_audit))
    return ops.alias_collisions(aliases, t.settings_audit)


def orphan_memberships(spark: SparkSession, root: str) -> DataFrame:
    """Membership edges pointing at accounts, roles or groups that do not exist."""
    t = load_tables(spark, root)
    return ops.orphan_memberships(t.accounts, t.access_roles, t.access_groups, t.account_roles,
                                  t.account_groups, t.group_roles)


def role_holder_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per active role name: holders directly, through groups, in total, and active."""
    t = load_tables(spark, root)
    return ops.role_holder_counts(t.accounts, ops.role_grants(*_access(t)))


def group_member_counts(spark: SparkSession, root: str) -> DataFrame:
    """Existing and active members of every group."""
    t = load_tables(spark, root)
    return ops.group_member_counts(t.accounts, t.access_groups, t.account_groups)


def rename_chain_resolution(spark: SparkSession, root: str) -> DataFrame:
    """All former names of each account through any number of renames."""
    t = load_tables(spark, root)
    return linkage.rename_chain_resolution(t.accounts, t.settings_audit)


def alias_collision_components(spark: SparkSession, root: str) -> DataFrame:
    """Accounts linked directly or indirectly by shared names."""
    t = load_tables(spark, root)
    aliases = ops.user_aliases(t.accounts, ops.rename_history(t.accounts, t.settings_audit))
    return linkage.alias_collision_components(aliases)


def user_changes_by_non_admins(spark: SparkSession, root: str) -> DataFrame:
    """Changes to other people's accounts by anyone who is no active administrator."""
    t = load_tables(spark, root)
    aliases = ops.user_aliases(t.accounts, ops.rename_history(t.accounts, t.settings_audit))
    classes = ops.classify_accounts(t.accounts, _roles_by_uid(t, known_accounts_only=False))
    return ops.user_changes_by_non_admins(t.accounts, t.settings_audit, aliases, classes)
