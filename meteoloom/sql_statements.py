"""Plain-SQL statements of what some jobs return.

Each ``<job>.sql`` file beside a job's code states that job's result over the
stored tables (registered as views under their table names) in portable SQL.
They document the semantics and let the tests check the Spark plans against
an independent engine. Jobs whose result depends on parsing documents,
HTTP exchanges or streaming state have no such file.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).resolve().parent


def statements() -> dict[str, str]:
    """Map of job name to its SQL text, for every ``.sql`` file in the package."""
    found: dict[str, str] = {}
    for path in sorted(_PACKAGE.rglob("*.sql")):
        found[path.stem] = path.read_text()
    return found
