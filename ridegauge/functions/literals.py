"""Format Python values as Spark SQL literals."""

from collections.abc import Iterable, Mapping


def quoted(text: str) -> str:
    """Escape ``text`` as a string literal, including ``${...}``, which Spark would otherwise substitute."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def double(value: float) -> str:
    """Format a DOUBLE literal; without the suffix, Spark parses 0.1 as a DECIMAL."""
    return f"{float(value)!r}D"


def sql_string_list(values: Iterable[str]) -> str:
    """Format comma-separated string literals for ``IN (...)`` and ``array(...)``."""
    return ", ".join(map(quoted, values))


def named_struct(fields: Mapping[str, str]) -> str:
    """Build a struct from named SQL expressions."""
    return f"named_struct({_format_key_value_pairs(fields)})"


def sql_map(entries: Mapping[str, str]) -> str:
    """Build a map from literal keys to SQL expressions."""
    return f"map({_format_key_value_pairs(entries)})"


def _format_key_value_pairs(entries: Mapping[str, str]) -> str:
    return ", ".join(f"{quoted(name)}, {sql}" for name, sql in entries.items())
