"""Independent DuckDB SQL reference implementations that the tests compare with the query results.

Each file is named after its query and reads the tables through views of the same name. The SQL favors
clarity and correctness over performance. ``$name`` expands to the contents of ``shared/<name>.sql``.
"""

from __future__ import annotations

import re
from importlib.resources import files


def expected_results_sql() -> dict[str, str]:
    """Return all available reference SQL statements, fully rendered and keyed by query name."""
    scripts = sorted(
        (entry for entry in files(__name__).iterdir() if entry.name.endswith(".sql")),
        key=str,
    )
    return {
        script.name.removesuffix(".sql"): _render_sql(script.name) for script in scripts
    }


def _render_sql(script_path: str) -> str:
    template = files(__name__).joinpath(script_path).read_text("utf-8").strip()
    return re.sub(
        r"\$(\w+)", lambda match: _render_sql(f"shared/{match[1]}.sql"), template
    )
