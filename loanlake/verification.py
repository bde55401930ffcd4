"""DuckDB SQL equivalents of jobs, used to verify their results against an independent engine.

Each statement is named after its job and stored in a ``sql`` folder next to it. Use ``{{name}}``
to include another statement, or a shared fragment whose name starts with an underscore.
"""

import re
from pathlib import Path


def get_equivalent_sql() -> dict[str, str]:
    """Return the expanded SQL by job name. Statements query views named after the input tables."""
    templates = {
        path.stem: path.read_text("utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }

    def expand(name: str) -> str:
        return re.sub(
            r"\{\{(\w+)\}\}", lambda match: f"(\n{expand(match[1])})", templates[name]
        )

    return {
        name: expand(name) for name in sorted(templates) if not name.startswith("_")
    }
