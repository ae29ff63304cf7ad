"""Safe formatting of identifiers and literals in Spark SQL strings."""

from __future__ import annotations

import math


def quoted(name: str) -> str:
    """Quote a column name so that it can contain dots, spaces or any other character."""
    return "`" + name.replace("`", "``") + "`"


def double(value: float | None) -> str:
    """Format ``value`` as a SQL double literal without loss of precision."""
    if value is None:
        return "CAST(NULL AS DOUBLE)"
    if not math.isfinite(value):
        return f"CAST('{value}' AS DOUBLE)"
    return f"({float(value)!r}D)"
