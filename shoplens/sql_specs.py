"""Plain SQL statements of what each analysis returns, for cross-checking.

Each ``.sql`` file beside the analyses states one analysis as a single
brute-force statement over the raw tables (registered as views under their
own names). They are written for DuckDB and are used by the test-suite to
check the Spark plans on small data; they are not used at run time.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent
_FOLDERS = (_HERE / "operators" / "sql", _HERE / "plans" / "sql", _HERE / "streaming" / "sql")


def sql_specs() -> dict[str, str]:
    """Analysis name → SQL text, for every ``.sql`` file shipped with the package."""
    out: dict[str, str] = {}
    for folder in _FOLDERS:
        for path in sorted(folder.glob("*.sql")):
            out[path.stem] = path.read_text()
    return out
