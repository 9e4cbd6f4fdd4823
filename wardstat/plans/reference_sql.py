"""Reference SQL of the jobs whose result SQL can state, for DuckDB over
the raw extracts registered as views under their table names.

Each job's SQL is its own ``sql/<job>.sql`` file. A line
``-- uses: <job> AS <name>`` makes another job's result available as a
common table expression, so composite jobs state only their last step.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_USES = re.compile(r"^--\s*uses:\s*(\w+)\s+AS\s+(\w+)\s*$", re.MULTILINE)


@cache
def reference_sql(job: str) -> str:
    """The SQL text of ``job`` with the results it uses expanded."""
    body = (SQL_DIR / f"{job}.sql").read_text()
    uses = _USES.findall(body)
    if not uses:
        return body
    ctes = ",\n".join(f"{alias} AS (\n{reference_sql(dep)}\n)" for dep, alias in uses)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"


def jobs_with_sql() -> list[str]:
    """Names of all jobs that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
