"""Randomised accounts and audit rows against the brute-force identity rules.

Names, logins and rename entries are made up for the test; the small pool
makes names collide, repeat with other case or trailing spaces, and chain.
"""

import datetime as dt
import random

import pandas as pd

from tests import identity_rules as rules
from tests.helpers import rename_xml, table
from vellum.operators import identity as ops
from vellum.operators import linkage

BASES = ["Ann Lee", "Bo", "Cé Dur", "Dee", "Eve Ng", "Fay", "Gus"]


def _variant(rnd, name):
    v = rnd.choice([name, name.upper(), name.lower(), name + " ", name + "  "])
    return v


def _world(seed):
    rnd = random.Random(seed)
    t0 = dt.datetime(2025, 1, 1)
    accounts = []
    for uid in range(1, 13):
        name = None if rnd.random() < 0.1 else _variant(rnd, rnd.choice(BASES))
        email = None if rnd.random() < 0.3 else _variant(rnd, rnd.choice(BASES))
        accounts.append((uid, f"u{uid}", name, email, rnd.choice([0, 1, None]), None))
    audit = []
    for aid in range(1, 160):
        et = rnd.choice([0, 1, 3, 4, 5])
        ot = rnd.choice([2, 2, 2, 1])
        name = None if rnd.random() < 0.05 else _variant(rnd, rnd.choice(BASES + ["u3", "u7"]))
        when = None if rnd.random() < 0.05 else t0 + dt.timedelta(hours=rnd.randint(0, 500))
        data = None
        if et == 1 and rnd.random() < 0.7:
            old, new = rnd.sample(BASES, 2)
            data = rename_xml(_variant(rnd, old), _variant(rnd, new), ns=rnd.random() < 0.3)
        row = (aid, ot, et, name, rnd.choice(["admin", "zed", "amy"]), when, data)
        audit.append(row)
        if rnd.random() < 0.1:
            audit.append(row)  # an exact repeat
    return accounts, audit


def test_random_worlds_match_brute_force(spark):
    for seed in range(4):
        acc_rows, audit_rows = _world(seed)
        acc, audit = table(spark, "accounts", acc_rows), table(spark, "settings_audit", audit_rows)
        acc_pdf = pd.DataFrame(acc_rows, columns=acc.columns).astype(object)
        audit_pdf = pd.DataFrame(audit_rows, columns=audit.columns).astype(object)
        audit_pdf = audit_pdf.where(audit_pdf.notna(), None)
        acc_pdf = acc_pdf.where(acc_pdf.notna(), None)
        renames = ops.rename_history(acc, audit)
        assert {tuple(r) for r in renames.collect()} == rules.rename_history(acc_pdf, audit_pdf)
        aliases = ops.user_aliases(acc, renames)
        want_aliases = rules.user_aliases(acc_pdf, audit_pdf)
        assert {tuple(r) for r in aliases.collect()} == want_aliases
        want = rules.user_activity(acc_pdf, audit_pdf)
        got = {r.uid: r for r in ops.user_activity(aliases, audit).collect()}
        assert set(got) == set(want)
        for uid, w in want.items():
            g = got[uid]
            assert (g.LastLogin_UTC, g.LastLogout_UTC, g.CreationDate_UTC,
                    g.CreationMatchedObjectName, g.CreationInitiatedBy) == (
                w["login"], w["logout"], w["created"], w["cobj"], w["cinit"]), (seed, uid)
        chains = {tuple(r) for r in linkage.rename_chain_resolution(acc, audit).collect()}
        assert chains == rules.rename_chains(acc_pdf, audit_pdf), seed
        comps = {tuple(r) for r in linkage.alias_collision_components(aliases).collect()}
        assert comps == rules.components(want_aliases), seed
