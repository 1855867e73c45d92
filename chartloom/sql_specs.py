"""Reference SQL queries that specify each job's output, stored in the ``sql`` directory next to the job's code.

The queries target DuckDB, favor clarity over scalability, and use the default dates. Jobs never run them; the
tests compare each job's output with its reference query. A query can depend on the results of other queries
by listing them in a ``-- uses: a, b`` line.
"""

import re
from pathlib import Path


def get_sql_specs() -> dict[str, str]:
    """Return all reference queries keyed by name, with their dependencies inlined as CTEs."""
    queries = {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }

    def inline_dependencies(name: str) -> str:
        uses_match = re.search(r"^-- uses: (.+)$", queries[name], re.MULTILINE)
        if not uses_match:
            return queries[name]
        ctes = ",\n".join(
            f"{dependency} AS (\n{inline_dependencies(dependency)})"
            for dependency in uses_match.group(1).split(", ")
        )
        return f"WITH {ctes}\nSELECT * FROM (\n{queries[name]})\n"

    return {name: inline_dependencies(name) for name in queries}
