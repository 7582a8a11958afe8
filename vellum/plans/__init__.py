"""Jobs: each reads an installation folder's tables and runs one report end to end.

Every job has the signature ``job(spark, root) -> DataFrame`` where ``root`` is
the folder holding the installation's Parquet tables.
"""

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Reference SQL (DuckDB dialect) kept beside the jobs, one ``<query>.sql`` file each.

    Each statement restates what its job computes over the installation's
    tables (registered as views under their names); the tests run both and
    compare the results.
    """
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
