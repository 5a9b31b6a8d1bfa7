"""Format SQL identifiers and numeric literals for generated per-column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def quoted(name: str) -> str:
    """Quote a column name so it is safe in SQL, even if it is a keyword or contains a dot."""
    return "`" + name.replace("`", "``") + "`"


def number(value: float | None) -> str:
    """Format a value as a SQL double literal that round-trips exactly."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def as_column(value: Column | str) -> Column:
    """Convert an exact column name to a Column, or return an existing Column unchanged."""
    return expr(quoted(value)) if isinstance(value, str) else value
