"""Randomised documents through the XML guard: never a failed job, always the brute-force answer.

The documents are made up for the test from valid and broken fragments.
"""

import random

import pandas as pd

from tests import identity_rules as rules
from tests.helpers import table, ts
from vellum.operators import identity as ops

NODE = '<AuditEntryValue name="UsernameAudit.Property" oldValue="{o}" newValue="{n}"/>'
FRAGMENTS = [
    "<A>", "</A>", "<B xmlns='urn:x'>", "</B>", "<p:C xmlns:p='urn:p'>", "</p:C>",
    NODE.format(o="old &amp; one", n="Ada"), NODE.format(o="two", n="ada "),
    NODE.format(o="&#x41;&#66;", n="ADA"), '<AuditEntryValue name="UsernameAudit.Property" oldValue="x"/>',
    "<p:AuditEntryValue name='UsernameAudit.Property' oldValue='pfx' newValue='Ada'/>",
    "<![CDATA[<A>]]>", "<!-- note -->", "<?pi data?>", "&undefined;", "<", ">", "&", "'", '"',
    "text", " ", "\n", "\u0001", "😀", '<?xml version="1.0" encoding="utf-16"?>',
    "<!DOCTYPE A>", "﻿",
]


def _docs(n, seed=2):
    rnd = random.Random(seed)
    docs = []
    for _ in range(n):
        parts = [rnd.choice(FRAGMENTS) for _ in range(rnd.randint(1, 8))]
        if rnd.random() < 0.5:  # many documents get a proper root around the fragments
            parts = ["<Root>"] + parts + ["</Root>"]
        if rnd.random() < 0.2:
            parts.insert(0, '<?xml version="1.0"?>')
        docs.append("".join(parts))
    return docs


def test_random_documents_never_fail_and_match_brute_force(spark):
    docs = _docs(800)
    acc_rows = [(1, "u1", "Ada", None, 1, None)]
    audit_rows = [(i, 2, 1, "Ada", "admin", ts(0), d) for i, d in enumerate(docs)]
    acc, audit = table(spark, "accounts", acc_rows), table(spark, "settings_audit", audit_rows)
    got = {tuple(r) for r in ops.rename_history(acc, audit).collect()}
    acc_pdf = pd.DataFrame(acc_rows, columns=acc.columns)
    audit_pdf = pd.DataFrame(audit_rows, columns=audit.columns)
    assert got == rules.rename_history(acc_pdf, audit_pdf)
    assert got  # some random documents do carry renames
