"""Reference SQL (DuckDB dialect) stating the result of queries plain SQL can express.

Each file lives beside the code of the query it describes and reads the
stored input tables under their own names.  Tests run them through DuckDB
and compare the answers with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def read(package: str, name: str) -> str:
    """Text of ``name`` in the ``candlewick.<package>`` folder."""
    return resources.files(f"candlewick.{package}").joinpath(name).read_text()
