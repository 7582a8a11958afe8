"""Identity and access audit: who each account is, what it may do, when it was seen.

Accounts appear in the audit log under whatever name was typed at the time:
display name, e-mail, login or a former name recovered from rename entries.
The operators build those aliases, fold the (large, skewed) audit log by name
key *before* joining it to accounts, and resolve roles through direct grants
and one level of groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.functions.keys import cut, local_time, match_key, whole_days_between
from vellum.functions.xml import xml_values

# Audit codes: object type of a user, and the event types the audit reads.
USER_OBJECT = 2
EV_CREATE, EV_CHANGE, EV_LOGIN, EV_LOGOUT = 0, 1, 3, 4

RENAME_PROPERTY = "UsernameAudit.Property"
NAME_CAP = 256  # names are compared as 256-character texts

ADMIN_KEY, DESIGNER_KEY = "administrator", "designer"


def _joined_list(values: Column) -> Column:
    """Sort a collected list ascending (binary order) and join it with '; '; NULL if empty."""
    return F.when(F.size(values) > 0, F.array_join(F.array_sort(values), "; "))


# --------------------------------------------------------------------------- renames

def _changed_values(event_data: Column) -> Column:
    """array<struct<property, old_value, new_value>> of an audit document's changes, in order."""
    return xml_values(event_data, property="AuditEntryValue/@name",
                      old_value="AuditEntryValue/@oldValue", new_value="AuditEntryValue/@newValue")


def _zipped(x: str) -> Column:
    return F.arrays_zip(*[F.col(f"{x}.{f}") for f in ("property", "old_value", "new_value")])


def audit_property_changes(audit: DataFrame) -> DataFrame:
    """One row per changed property: what went from which value to which, when and by whom.

    Rows with the same audit_id are copies and count once. ``entry_no`` numbers
    the changes of a document from 1; a missing attribute gives NULL. Rows
    whose document is NULL or not well-formed give nothing.
    """
    about = ["audit_id", "object_type", "event_type", "object_name", "user_initiated",
             "event_logged_date"]
    docs = (audit.filter(F.col("event_data").isNotNull()).dropDuplicates(["audit_id"])
            .select(*about, _changed_values(F.col("event_data")).alias("x")))
    e = docs.select(*about, F.posexplode(_zipped("x")).alias("pos", "change"))
    return e.select("audit_id", (F.col("pos") + 1).alias("entry_no"), *about[1:], "change.*")


def rename_entries(audit: DataFrame) -> DataFrame:
    """(old, new) value pairs of every well-formed rename entry, values decoded and capped.

    Only user-change rows are parsed; the filter reaches the Parquet scan.
    """
    docs = (audit
            .filter((F.col("object_type") == USER_OBJECT) & (F.col("event_type") == EV_CHANGE)
                    & F.col("event_data").isNotNull())
            .select(_changed_values(F.col("event_data")).alias("x")))
    e = docs.select(F.explode(_zipped("x")).alias("change")).select("change.*")
    return (e.filter((F.col("property") == RENAME_PROPERTY) & F.col("old_value").isNotNull()
                     & F.col("new_value").isNotNull())
            .select(cut("old_value", NAME_CAP).alias("old"), cut("new_value", NAME_CAP).alias("new")))


def rename_edges(audit: DataFrame) -> DataFrame:
    """Distinct rename edges keyed by name: (new_key, old_key, old spelling)."""
    e = rename_entries(audit)
    return (e.select(match_key("new").alias("new_key"), match_key("old").alias("old_key"),
                     F.col("old"))
            .distinct())


def rename_history(accounts: DataFrame, audit: DataFrame) -> DataFrame:
    """Former names one hop back from each account's current name: (uid, OldUserName)."""
    edges = rename_edges(audit)
    acc = (accounts.filter(F.col("name").isNotNull())
           .select("uid", match_key("name").alias("name_key")))
    j = edges.join(acc, edges.new_key == acc.name_key)
    return (j.groupBy("uid", "old_key").agg(F.min("old").alias("OldUserName"))
            .select("uid", "OldUserName"))


# --------------------------------------------------------------------------- aliases & activity

def user_aliases(accounts: DataFrame, renames: DataFrame) -> DataFrame:
    """Every name an account may appear under: (uid, MatchName), one row per name key."""
    own = accounts.select("uid", F.explode(F.array("name", "email", "shortname")).alias("v"))
    former = renames.select("uid", F.col("OldUserName").alias("v"))
    c = own.unionByName(former).select("uid", cut("v", NAME_CAP).alias("v"))
    return (c.groupBy("uid", match_key("v").alias("k")).agg(F.min("v").alias("MatchName"))
            .select("uid", "MatchName"))


def _audit_by_name(audit: DataFrame) -> DataFrame:
    """Fold user audit rows per object-name key: one row per key, before any join.

    Map-side partial aggregation collapses hot names (service logins) inside
    each task, so the shuffle carries at most one row per key per task.
    """
    a = audit.filter((F.col("object_type") == USER_OBJECT) & F.col("object_name").isNotNull())
    et, ts = F.col("event_type"), F.col("event_logged_date")
    return a.groupBy(match_key("object_name").alias("k")).agg(
        F.max(F.when(et == EV_LOGIN, ts)).alias("LastLogin_UTC"),
        F.max(F.when(et == EV_LOGOUT, ts)).alias("LastLogout_UTC"),
        F.min(F.when(et == EV_CREATE, ts)).alias("CreationDate_UTC"),
        F.min(F.when(et == EV_CREATE, F.col("object_name"))).alias("CreationMatchedObjectName"),
        F.min(F.when(et == EV_CREATE, F.col("user_initiated"))).alias("CreationInitiatedBy"))


def user_activity(aliases: DataFrame, audit: DataFrame) -> DataFrame:
    """Per uid: latest login and logout, earliest creation, under any alias.

    The three creation fields are independent extremes and may come from
    different audit rows.
    """
    per_key = _audit_by_name(audit)
    keys = (aliases.filter(F.col("MatchName").isNotNull())
            .select("uid", match_key("MatchName").alias("k")).distinct())
    j = keys.join(per_key, "k")
    return j.groupBy("uid").agg(
        F.max("LastLogin_UTC").alias("LastLogin_UTC"),
        F.max("LastLogout_UTC").alias("LastLogout_UTC"),
        F.min("CreationDate_UTC").alias("CreationDate_UTC"),
        F.min("CreationMatchedObjectName").alias("CreationMatchedObjectName"),
        F.min("CreationInitiatedBy").alias("CreationInitiatedBy"))


def account_activity(accounts: DataFrame, audit: DataFrame) -> DataFrame:
    """user_activity computed from the raw tables (renames, aliases, fold, join)."""
    return user_activity(user_aliases(accounts, rename_history(accounts, audit)), audit)


# --------------------------------------------------------------------------- roles & groups

def _active(df: DataFrame) -> DataFrame:
    return df.filter(F.col("active") == 1)


def _known(edges: DataFrame, accounts: DataFrame | None) -> DataFrame:
    """Edges whose uid is an account; unchanged when the caller joins from accounts anyway."""
    return edges if accounts is None else edges.join(accounts.select("uid"), "uid", "left_semi")


def role_grants(accounts: DataFrame | None, roles: DataFrame, account_roles: DataFrame,
                groups: DataFrame, account_groups: DataFrame,
                group_roles: DataFrame) -> DataFrame:
    """(uid, role_key, RoleName, direct) for every grant path to an active, named role.

    Edges to missing groups or roles drop out in the inner joins; edges to
    missing accounts drop out in a semi-join with ``accounts`` (pass None when
    the result is left-joined from accounts later, which drops them anyway and
    saves shuffling the edge tables).
    """
    live_roles = _active(roles).filter(F.col("name").isNotNull()).select("rid", "name")
    direct = (_known(account_roles, accounts).join(live_roles, "rid")
              .select("uid", "name", F.lit(True).alias("direct")))
    group_role_names = (group_roles.join(_active(groups).select("gid"), "gid", "left_semi")
                        .join(live_roles, "rid").select("gid", "name").distinct())
    via = (_known(account_groups, accounts).join(group_role_names, "gid")
           .select("uid", "name", F.lit(False).alias("direct")))
    return (direct.unionByName(via)
            .select("uid", match_key("name").alias("role_key"), F.col("name").alias("RoleName"),
                    "direct"))


def effective_roles(accounts: DataFrame | None, roles: DataFrame, account_roles: DataFrame,
                    groups: DataFrame, account_groups: DataFrame,
                    group_roles: DataFrame) -> DataFrame:
    """Distinct active roles per uid (by name key, smallest spelling): (uid, RoleName)."""
    g = role_grants(accounts, roles, account_roles, groups, account_groups, group_roles)
    return g.groupBy("uid", "role_key").agg(F.min("RoleName").alias("RoleName")).select(
        "uid", "RoleName")


def access_changes(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Roles gained or lost between two states: (uid, RoleName, change).

    Both inputs are :func:`effective_roles` rows. Roles are the same when their
    names compare equal; the spelling is that of the state that holds the role.
    """
    held = (earlier.withColumn("change", F.lit("lost"))
            .unionByName(later.withColumn("change", F.lit("gained"))))
    return (held.groupBy("uid", match_key("RoleName").alias("role_key"))
            .agg(F.min("RoleName").alias("RoleName"), F.min("change").alias("change"),
                 F.max("change").alias("other"))
            .filter(F.col("change") == F.col("other")).select("uid", "RoleName", "change"))


def role_summary(eff_roles: DataFrame) -> DataFrame:
    """Per uid: AllRoles joined with '; ' and 0/1 Administrator / Designer flags."""
    k = match_key("RoleName")
    return eff_roles.groupBy("uid").agg(
        _joined_list(F.collect_list("RoleName")).alias("AllRoles"),
        F.max(F.when(k == ADMIN_KEY, 1).otherwise(0)).cast("int").alias("IsAdministrator"),
        F.max(F.when(k == DESIGNER_KEY, 1).otherwise(0)).cast("int").alias("IsDesigner"))


def group_summary(accounts: DataFrame | None, account_groups: DataFrame,
                  groups: DataFrame) -> DataFrame:
    """Per uid: names of its active groups (one per distinct gid) joined with '; '.

    ``accounts`` None skips the existence semi-join (see :func:`role_grants`).
    """
    mem = (_known(account_groups.select("uid", "gid").distinct(), accounts)
           .join(_active(groups).select("gid", "name"), "gid"))
    return mem.groupBy("uid").agg(_joined_list(F.collect_list("name")).alias("AllGroups"))


def _classes(active: Column, is_admin: Column, is_designer: Column) -> list[Column]:
    """UserStatus, AccountType and the two 0/1 flags (missing flags count as 0)."""
    adm = F.coalesce(is_admin, F.lit(0)).cast("int")
    des = F.coalesce(is_designer, F.lit(0)).cast("int")
    return [F.when(active == 1, "Active").otherwise("Inactive").alias("UserStatus"),
            F.when((adm == 1) & (des == 1), "Admin / Designer").when(adm == 1, "Admin")
            .when(des == 1, "Designer").otherwise("User").alias("AccountType"),
            adm.alias("IsAdministrator"), des.alias("IsDesigner")]


def classify_accounts(accounts: DataFrame, roles_by_uid: DataFrame) -> DataFrame:
    """UserStatus and AccountType per account from its active flag and role flags."""
    j = accounts.select("uid", "active").join(
        roles_by_uid.select("uid", "IsAdministrator", "IsDesigner"), "uid", "left")
    return j.select("uid", *_classes(F.col("active"), F.col("IsAdministrator"),
                                     F.col("IsDesigner")))


# --------------------------------------------------------------------------- reports

def user_audit_report(accounts: DataFrame, activity: DataFrame, roles_by_uid: DataFrame,
                      groups_by_uid: DataFrame, offset_hours: int = -5) -> DataFrame:
    """One 20-column row per account, ordered by UserName (NULL first), then AccountType.

    All four inputs are at most one row per uid, so every join is a left join
    on uid that neither drops nor repeats accounts.
    """
    j = (accounts.join(roles_by_uid, "uid", "left")
         .join(groups_by_uid, "uid", "left")
         .join(activity, "uid", "left"))
    cls = _classes(F.col("active"), F.col("IsAdministrator"), F.col("IsDesigner"))

    def shift(c: str) -> Column:
        return local_time(F.col(c), offset_hours)

    return j.select(
        "uid", F.col("shortname").alias("UserLogin"), F.col("name").alias("UserName"), "email",
        *cls, "AllGroups", "AllRoles",
        "CreationDate_UTC", shift("CreationDate_UTC").alias("CreationDate_CDT"),
        F.when(F.col("CreationDate_UTC").isNotNull(), "Audit - Created Event")
         .otherwise("No Create Event Found").alias("CreationDateSource"),
        "CreationMatchedObjectName", "CreationInitiatedBy",
        "LastLogin_UTC", shift("LastLogin_UTC").alias("LastLogin_CDT"),
        "LastLogout_UTC", shift("LastLogout_UTC").alias("LastLogout_CDT"),
        F.col("password_change").alias("LastPasswordSet"),
    ).orderBy(F.col("UserName").asc_nulls_first(), F.col("AccountType").asc_nulls_first())


def audit_as_of(audit: DataFrame) -> Column:
    """The latest non-NULL event time of the audit log (the report date), as a scalar subquery."""
    return audit.agg(F.max("event_logged_date")).scalar()


def dormant_accounts(accounts: DataFrame, activity: DataFrame, classes: DataFrame,
                     audit: DataFrame, days: int = 30) -> DataFrame:
    """Active accounts with no login in the last ``days`` days before the report date."""
    j = (accounts.filter(F.col("active") == 1).select("uid", "shortname")
         .join(classes.select("uid", "AccountType"), "uid", "left")
         .join(activity.select("uid", "LastLogin_UTC"), "uid", "left")
         .withColumn("as_of", audit_as_of(audit)))
    cutoff = F.col("as_of") - F.make_dt_interval(F.lit(days))
    return j.filter(F.col("LastLogin_UTC").isNull() | (F.col("LastLogin_UTC") < cutoff)).select(
        "uid", F.col("shortname").alias("UserLogin"), "AccountType", "LastLogin_UTC",
        whole_days_between(F.col("LastLogin_UTC"), F.col("as_of")).alias("days_since_login"))


def password_age_report(accounts: DataFrame, classes: DataFrame, audit: DataFrame) -> DataFrame:
    """Password age in whole days at the report date, with status and type, per account."""
    j = (accounts.select("uid", "shortname", "password_change")
         .join(classes.select("uid", "UserStatus", "AccountType"), "uid", "left")
         .withColumn("as_of", audit_as_of(audit)))
    return j.select(
        "uid", F.col("shortname").alias("UserLogin"), "UserStatus", "AccountType",
        F.col("password_change").alias("LastPasswordSet"),
        whole_days_between(F.col("password_change"), F.col("as_of")).alias("password_age_days"))


def alias_collisions(aliases: DataFrame, audit: DataFrame) -> DataFrame:
    """Name keys that identify two or more accounts, with the audit rows filed under them."""
    keyed = (aliases.filter(F.col("MatchName").isNotNull())
             .select("uid", match_key("MatchName").alias("name_key")).distinct())
    shared = (keyed.groupBy("name_key")
              .agg(F.count("uid").alias("accounts"),
                   F.array_sort(F.collect_list("uid")).alias("uid_list"))
              .filter(F.col("accounts") >= 2))
    rows = (audit.filter((F.col("object_type") == USER_OBJECT) & F.col("object_name").isNotNull())
            .select(match_key("object_name").alias("name_key"), "audit_id")
            .join(shared.select("name_key"), "name_key", "left_semi")
            .groupBy("name_key").agg(F.count_distinct("audit_id").alias("audit_rows")))
    return (shared.join(rows, "name_key", "left")
            .select("name_key", F.col("accounts").cast("bigint"), "uid_list",
                    F.coalesce("audit_rows", F.lit(0)).cast("bigint").alias("audit_rows")))


def orphan_memberships(accounts: DataFrame, roles: DataFrame, groups: DataFrame,
                       account_roles: DataFrame, account_groups: DataFrame,
                       group_roles: DataFrame) -> DataFrame:
    """Distinct membership edges with a missing end, and how often each appears."""
    ids = {"uid": accounts.select(F.col("uid").alias("id")),
           "rid": roles.select(F.col("rid").alias("id")),
           "gid": groups.select(F.col("gid").alias("id"))}
    specs = [("account_roles", account_roles, "uid", "rid"),
             ("account_groups", account_groups, "uid", "gid"),
             ("group_roles", group_roles, "gid", "rid")]
    parts = []
    for name, edges, a, b in specs:
        e = edges.groupBy(F.col(a).alias("from_id"), F.col(b).alias("to_id")).agg(
            F.count(F.lit(1)).alias("copies"))
        fa = ids[a].distinct().select(F.col("id").alias("from_id"), F.lit(True).alias("from_ok"))
        tb = ids[b].distinct().select(F.col("id").alias("to_id"), F.lit(True).alias("to_ok"))
        j = e.join(fa, "from_id", "left").join(tb, "to_id", "left")
        miss = (F.when(F.col("from_ok").isNull() & F.col("to_ok").isNull(), "both")
                .when(F.col("from_ok").isNull(), "from").when(F.col("to_ok").isNull(), "to"))
        parts.append(j.select(F.lit(name).alias("edge_table"), "from_id", "to_id",
                              miss.alias("missing"), "copies")
                     .filter(F.col("missing").isNotNull()))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def role_holder_counts(accounts: DataFrame, grants: DataFrame) -> DataFrame:
    """Per role-name key: distinct holders directly, through groups, in total, and active."""
    act = accounts.select("uid", (F.col("active") == 1).alias("is_active"))
    per = (grants.groupBy("role_key", "uid")
           .agg(F.min("RoleName").alias("RoleName"), F.max(F.col("direct").cast("int")).alias("d"),
                F.max((~F.col("direct")).cast("int")).alias("g"))
           .join(act, "uid", "left"))
    return per.groupBy("role_key").agg(
        F.min("RoleName").alias("RoleName"),
        F.sum("d").cast("bigint").alias("direct_holders"),
        F.sum("g").cast("bigint").alias("group_holders"),
        F.count(F.lit(1)).cast("bigint").alias("holders"),
        F.count_if(F.col("is_active")).cast("bigint").alias("active_holders"),
    ).drop("role_key")


def group_member_counts(accounts: DataFrame, groups: DataFrame,
                        account_groups: DataFrame) -> DataFrame:
    """Every group with its distinct existing members and active members."""
    act = accounts.select("uid", (F.col("active") == 1).alias("is_active"))
    mem = (account_groups.select("uid", "gid").distinct().join(act, "uid")
           .groupBy("gid").agg(F.count(F.lit(1)).alias("members"),
                               F.count_if(F.col("is_active")).alias("active_members")))
    return (groups.select("gid", "name", "active").join(mem, "gid", "left")
            .select("gid", "name", "active",
                    F.coalesce("members", F.lit(0)).cast("bigint").alias("members"),
                    F.coalesce("active_members", F.lit(0)).cast("bigint").alias("active_members")))


CHANGE_COUNTS = {0: "created", 1: "changed", 2: "deleted"}  # by event type


def user_changes_by_non_admins(accounts: DataFrame, audit: DataFrame, aliases: DataFrame,
                               classes: DataFrame) -> DataFrame:
    """Who creates, changes or deletes other people's accounts without being an active administrator.

    One row per actor: ``actor_key, actor_status, created, changed, deleted, last_change``.
    Changes to the actor's own accounts, under any of their ``aliases``, do not
    count. ``classes`` are :func:`classify_accounts` rows. Changes are folded per
    actor and object before they meet the directory, so one busy actor is few rows.
    """
    changes = (audit.filter((F.col("object_type") == 2) & F.col("event_type").isin(*CHANGE_COUNTS))
               .select("audit_id", "event_type", match_key("user_initiated").alias("actor_key"),
                       match_key("object_name").alias("object_key"), "event_logged_date")
               .dropDuplicates(["audit_id"]))
    folded = changes.groupBy("actor_key", "object_key").agg(
        *[F.count_if(F.col("event_type") == kind).alias(name) for kind, name in CHANGE_COUNTS.items()],
        F.max("event_logged_date").alias("last_change"))
    logins = accounts.select("uid", match_key("shortname").alias("actor_key"))
    own = logins.join(aliases, "uid").select("actor_key", match_key("MatchName").alias("object_key")).distinct()
    active = F.col("UserStatus") == "Active"
    actors = logins.join(classes, "uid").groupBy("actor_key").agg(
        F.max(active).alias("active"), F.max(active & (F.col("IsAdministrator") == 1)).alias("admin"))
    totals = folded.join(own, ["actor_key", "object_key"], "left_anti").groupBy("actor_key").agg(
        *[F.sum(name).alias(name) for name in CHANGE_COUNTS.values()],
        F.max("last_change").alias("last_change"))
    status = (F.when(F.col("active").isNull(), "Missing").when(F.col("active"), "NotAdministrator")
              .otherwise("Inactive"))
    return (totals.join(actors, "actor_key", "left").filter(~F.coalesce("admin", F.lit(False)))
            .select("actor_key", status.alias("actor_status"), *CHANGE_COUNTS.values(), "last_change"))
