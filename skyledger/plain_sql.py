"""Reference implementations of the queries in DuckDB SQL, used by tests to verify results.

Each statement lives in ``sql/<name>.sql`` next to the code it describes. It references input
tables by name, and a ``{{other}}`` placeholder expands to another statement as a subquery. The SQL
favours clarity over performance, and no job runs it.
"""

import re
from pathlib import Path


def load_statements(*extra_dirs: Path) -> dict[str, str]:
    """Load all SQL statements by name, with subquery placeholders expanded."""
    search_dirs = (Path(__file__).parent, *extra_dirs)
    files = (
        file for directory in search_dirs for file in directory.glob("*/sql/*.sql")
    )
    templates = {file.stem: file.read_text(encoding="utf-8") for file in files}

    def expand(name: str) -> str:
        return re.sub(
            r"\{\{(\w+)\}\}", lambda match: f"(\n{expand(match[1])})", templates[name]
        )

    return {name: expand(name) for name in sorted(templates)}
