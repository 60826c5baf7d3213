"""Reference DuckDB SQL for validating each plan's output over the same input tables.

The SQL defines the expected result and is not optimized for scale. A ``$name`` placeholder
expands to the common table expressions in ``fragments/name.sql``.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_FRAGMENTS_DIR = Path(__file__).with_name("fragments")


def load_plan_sql(plan: Callable) -> str | None:
    """Load the reference SQL from the plan's directory, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(plan)).with_name(f"{plan.__name__}.sql")
    return read_sql(path) if path.exists() else None


def read_sql(path: Path) -> str:
    """Read a SQL file and recursively expand its fragment placeholders."""
    text = path.read_text(encoding="utf-8").strip()
    return re.sub(
        r"\$([a-z_]+)", lambda match: read_sql(_FRAGMENTS_DIR / f"{match[1]}.sql"), text
    )
