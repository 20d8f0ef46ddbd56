"""DuckDB SQL that states what a job returns, kept beside the job's code.

Each ``<package>/sql/<name>.sql`` file is an independent formulation of the job
``name`` over the stored tables registered as views under their own names. Tests
run both and compare the rows. In a file, ``@name`` stands for the rows of job ``name``.
"""

from __future__ import annotations

import re
from importlib import resources

_PACKAGES = ("filingstat.plans", "filingstat.operators", "filingstat.sources")

# Jobs whose result is by definition that of another job.
ALIASES = {
    "named_aggregate_sql": "loans_to_local_authorities",
    "flash_report_refresh": "bank_group_report",
}


def expected_sql(name: str) -> str | None:
    """The SQL stating job ``name``'s result, or None when there is none."""
    name = ALIASES.get(name, name)
    for package in _PACKAGES:
        path = resources.files(package) / "sql" / f"{name}.sql"
        if path.is_file():
            return re.sub(r"@(\w+)", lambda used: f"({expected_sql(used[1])})", path.read_text())
    return None


def all_expected_sql() -> dict[str, str]:
    """Every job name with SQL, aliases included."""
    names = set(ALIASES)
    for package in _PACKAGES:
        folder = resources.files(package) / "sql"
        names.update(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
    return {n: expected_sql(n) for n in sorted(names)}
