"""Reference SQL (DuckDB dialect) that states what some jobs return.

Each ``<job>.sql`` file sits beside the module that implements the job and reads the input
tables as views named after them. A name in braces, as in ``WITH posts AS ({unified_posts})``, stands for
the query of that file; files whose names start with an underscore are only used in this way. Tests run
the SQL and the Spark job on the same tables and compare the results.
"""

from __future__ import annotations

import re
from importlib import resources


def _sql_files() -> dict[str, str]:
    found: dict[str, str] = {}
    stack = [resources.files("threadlens")]
    while stack:
        folder = stack.pop()
        for entry in folder.iterdir():
            if entry.is_dir() and not entry.name.startswith("__"):
                stack.append(entry)
            elif entry.name.endswith(".sql"):
                found[entry.name[: -len(".sql")]] = entry.read_text()
    return found


def reference_sql() -> dict[str, str]:
    """Map job name -> complete SQL text, for every ``.sql`` file that states a job's result."""
    files = _sql_files()

    def complete(name: str) -> str:
        return re.sub(r"\{([a-z_]+)\}", lambda m: "\n" + complete(m[1]) if m[1] in files else m[0], files[name])

    return {name: complete(name) for name in sorted(files) if not name.startswith("_")}
