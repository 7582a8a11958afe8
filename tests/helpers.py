"""Small DataFrame builders for hand-made test rows."""

import datetime as dt

from vellum.sources.tables import declared_schema

T0 = dt.datetime(2025, 1, 6, 9, 0, 0)


def table(spark, name, rows):
    """A DataFrame with the declared schema of table ``name``."""
    return spark.createDataFrame(rows, declared_schema(name))


def ts(days=0, hours=0, minutes=0):
    return T0 + dt.timedelta(days=days, hours=hours, minutes=minutes)


def rename_xml(old, new, ns=False, decl=False):
    root = '<AuditEntries xmlns="urn:example:audit">' if ns else "<AuditEntries>"
    head = '<?xml version="1.0" encoding="utf-16"?>' if decl else ""
    return (f'{head}{root}<AuditEntryValue name="UsernameAudit.Property" oldValue="{old}" '
            f'newValue="{new}"/></AuditEntries>')
