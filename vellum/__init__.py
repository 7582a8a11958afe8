"""vellum: Spark jobs that audit and maintain the operational data of a
document-management installation.

The package is a set of DataFrame-in, DataFrame-out operators grouped by
family (identity audit, ingest throughput, catalog search, bulk changes,
health report, configuration compliance) plus the jobs in ``vellum.plans``
that read an installation's tables and run those operators end to end.
"""

__version__ = "0.1.0"
